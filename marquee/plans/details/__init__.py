"""Flatten the nested per-title API responses for details and offers."""
