"""Concurrent execution of independent Spark jobs and per-item failure isolation."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import Any

from py4j.protocol import Py4JNetworkError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MAX_THREADS = 8
_JVM_INFRASTRUCTURE_ERRORS = {
    "java.io.IOException",
    "java.lang.InterruptedException",
    "java.lang.OutOfMemoryError",
}
# The scheduler aborts these jobs without an exception cause, so match on the message.
_CLUSTER_FAILURE = re.compile(
    r"(?s)Job (\d+ cancelled|aborted due to stage failure: .*(ExecutorLostFailure|FetchFailed))"
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def map_concurrently[Item, Result](
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to independent items concurrently, so that their jobs share the cluster.

    Waits for all items to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        # Each item gets its own copy of the caller's scratch scope, job group and scheduler pool.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results."""
    return map_concurrently(spark, lambda step: step(), steps)


def _jvm_causes(error: Exception) -> Iterator[Any]:
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        yield cause
        cause = cause.getCause()


def _class_names(instance: Any) -> Iterator[str]:
    java_class = instance.getClass()
    while java_class is not None:
        yield java_class.getName()
        java_class = java_class.getSuperclass()


def is_infrastructure_failure(error: Exception) -> bool:
    """Return whether the error came from storage or the cluster, not from data or an expression."""
    if isinstance(
        error, ConnectionError | PermissionError | TimeoutError | Py4JNetworkError
    ):
        return True
    causes = list(_jvm_causes(error))
    if any(
        not _JVM_INFRASTRUCTURE_ERRORS.isdisjoint(_class_names(cause))
        for cause in causes
    ):
        return True
    return bool(causes and _CLUSTER_FAILURE.match(causes[-1].getMessage() or ""))


def is_unreadable_file(error: Exception) -> bool:
    """Return whether the error came from a scan failing to read a file."""
    return any(
        "org.apache.spark.SparkException" in _class_names(cause)
        and (cause.getCondition() or "").startswith("FAILED_READ_FILE")
        for cause in _jvm_causes(error)
    )


def run_with_failure_isolation[Item, Result](
    process_batch: Callable[[Sequence[Item]], Result],
    items: Sequence[Item],
    blames_items: Callable[
        [Exception], bool
    ] = lambda error: not is_infrastructure_failure(error),
) -> tuple[list[Result], dict[Item, Exception]]:
    """Process all items as one batch, bisecting on failure to isolate the failing items.

    Returns the results of the successful batches and the error of each item that failed on its own.
    Errors that ``blames_items`` does not attribute to the items are re-raised.
    """
    if not items:
        return [], {}
    try:
        return [process_batch(items)], {}
    except Exception as error:
        if not blames_items(error):
            raise
        if len(items) == 1:
            return [], {items[0]: error}
    mid = len(items) // 2
    left_results, left_failures = run_with_failure_isolation(
        process_batch, items[:mid], blames_items
    )
    right_results, right_failures = run_with_failure_isolation(
        process_batch, items[mid:], blames_items
    )
    return left_results + right_results, left_failures | right_failures
