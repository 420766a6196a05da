"""Operational reports on catalogue coverage, providers and links between titles."""
