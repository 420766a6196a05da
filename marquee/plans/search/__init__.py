"""Catalog search with model-generated filters, and recommendations based on the results."""
