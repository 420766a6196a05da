"""Evaluate data quality rules, store the results and raise alerts."""
