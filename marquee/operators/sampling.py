"""Deterministic random sampling from ranked pools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def sample_ranks(
    df: DataFrame, id_cols: Sequence[str], sample_size: str, seed: int
) -> DataFrame:
    """Uniformly sample ``sample_size`` distinct ranks from 1 to ``pool_size`` for each row.

    Returns one row per sampled ``pool_rank``, with a zero-based ``position`` in rank order. The
    sample is derived from a hash of the seed and the row's ``id_cols``, so it is stable across task
    retries and independent of row order and partitioning.
    """
    hash_expr = f"xxhash64(CAST({seed:d} AS BIGINT), {', '.join(id_cols)}, place)"
    hashed_ranks = f"transform(sequence(1, pool_size), place -> struct({hash_expr} AS ticket, place))"
    sampled_ranks = (
        f"sort_array(slice(sort_array({hashed_ranks}), 1, {sample_size}).place)"
    )
    return df.filter("pool_size > 0").selectExpr(
        "*", f"posexplode({sampled_ranks}) AS (position, pool_rank)"
    )
