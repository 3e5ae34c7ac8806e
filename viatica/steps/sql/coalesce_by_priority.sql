SELECT * EXCLUDE (relational, document) FROM {{merged_sources}}
