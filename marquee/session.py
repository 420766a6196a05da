"""Spark session configuration for the catalogue jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each task writes only a few partitions, so keeping a writer open for each avoids a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Recording a Python call site for every column costs more than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One run generates several hundred classes, and its stages share many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# For a short-lived local JVM running many small jobs, where the optimizing JIT would not pay off.
SHORT_LIVED_JVM_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
}


def build_session(
    cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the cluster session, or a local session sized to ``cores`` if given."""
    builder = SparkSession.builder.appName("marquee").config(map=_SETTINGS)
    if cores:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
    return builder.config(map=settings or {}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    The changes are visible to other threads, so use this only for settings read in one place.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which is the largest useful salt factor for a hot key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
