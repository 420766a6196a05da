"""Replay the app's request log to evaluate rate limits, lockouts and the filter cache."""
