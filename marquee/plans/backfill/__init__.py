"""Resumable backfill and maintenance jobs over year ranges."""
