"""Individual steps of the seed, refresh and analysis jobs, exposed as standalone queries.

Use these to inspect intermediate results when a country is missing from a report or a value looks
wrong. They are built from the same functions as the jobs and never modify their input.
"""
