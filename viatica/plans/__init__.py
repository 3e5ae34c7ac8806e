"""Batch jobs for source seeding, warehouse refresh, analysis and table maintenance."""
