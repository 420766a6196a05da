"""Helpers for collecting table partitions and building partition pruning predicates."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from marquee.functions.sql import literal, is_in
from marquee.sources.schemas import MEDIA_TYPES, PARTITION

# Partition column values as strings: (media type, year) for most tables.
Partition = tuple[str, ...]


def partition_predicate(
    partitions: Iterable[Partition], columns: Sequence[str] = tuple(PARTITION)
) -> str:
    """Build a SQL predicate that matches exactly the given partitions."""
    values_by_prefix = defaultdict(list)
    for *prefix, last_value in sorted(partitions):
        values_by_prefix[tuple(prefix)].append(last_value)
    disjuncts = []
    for prefix, values in values_by_prefix.items():
        conditions = [
            f"{column} = {literal(value)}" for column, value in zip(columns, prefix)
        ]
        disjuncts.append(" AND ".join([*conditions, is_in(columns[-1], values)]))
    return f"({' OR '.join(disjuncts) or 'false'})"


def media_year_predicate(
    media_types: Iterable[str] = MEDIA_TYPES, years: Iterable[int | str] | None = None
) -> str:
    """Build a SQL predicate for the given media types and years (all years if None)."""
    predicate = is_in("media_type", media_types)
    return (
        predicate
        if years is None
        else f"{predicate} AND {is_in('year', map(str, years))}"
    )


def collect_partitions(
    df: DataFrame, columns: Sequence[str] = tuple(PARTITION)
) -> set[Partition]:
    """Collect the distinct partition values. Only one row per partition reaches the driver."""
    values = df.selectExpr(*(f"CAST({column} AS STRING)" for column in columns))
    return {tuple(row) for row in values.distinct().collect()}
