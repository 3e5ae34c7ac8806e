"""Warehouse and document history reports. Each returns a DataFrame with the data for a chart."""
