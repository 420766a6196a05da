"""Scheduled pipelines that refresh the published catalog from raw responses."""
