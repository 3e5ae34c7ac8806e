SELECT * FROM {{costed_facts}} WHERE continente IS NOT NULL AND cost IS NOT NULL
