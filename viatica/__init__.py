"""Viatica: a travel-cost data warehouse on Spark.

It loads country indicators from CSV files, reconciles them with two document collections,
publishes a star schema and analyses daily tourist costs. README.md lists every job.
"""

__version__ = "0.1.0"
