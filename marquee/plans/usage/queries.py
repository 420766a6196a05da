"""Queries that replay the request log in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.usage import cache, limits
from marquee.sources.inputs import InputTables
from marquee.sources.schemas import APP_REQUESTS


def request_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, return the client's recent attempt count and when the oldest expires."""
    return limits.compute_window_counts(InputTables(spark, data_dir).read(APP_REQUESTS))


def rate_limit_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rate limit and lockout decisions, with the wait time for rejected requests."""
    return limits.evaluate_rate_limits(
        InputTables(spark, data_dir).read(APP_REQUESTS)
    ).drop("ts")


def preference_cache_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the searches served from the one-hour filter cache without a model call."""
    return cache.compute_cache_hits(InputTables(spark, data_dir).read(APP_REQUESTS))
