"""Incrementally refresh details and offers: find stale titles, merge updates and deduplicate."""
