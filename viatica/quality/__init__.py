"""Data quality checks and audits that report what a load would reject, drop, duplicate or silently override."""
