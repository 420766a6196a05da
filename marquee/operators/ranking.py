"""Per-key row selection: the top row, the top N rows or the latest cohort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marquee.functions.sql import columns, to_column_map, quoted


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return each key's first ``limit`` rows by SQL ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies a rank limit of up to 1000 both before and after the shuffle, so each task
    shuffles at most ``limit`` rows per key, regardless of skew.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS {rank_col}"
    return df.selectExpr("*", rank_expr).filter(f"{rank_col} <= {limit}")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return each key's first row by SQL ``order_by``. Null keys form their own group."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def max_per_key_with_count(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], count: str
) -> DataFrame:
    """Return each key's row with the greatest ``order_cols`` (nulls lowest) and its row count."""
    value_cols = ", ".join(quoted(name) for name in df.columns if name not in keys)
    max_row_expr = f"max_by(struct({value_cols}), struct({', '.join(order_cols)}))"
    grouped = df.groupBy(*keys).agg(*columns(_best=max_row_expr, **{count: "count(*)"}))
    return grouped.selectExpr(*keys, "_best.*", count)


def get_latest_cohort(
    df: DataFrame, keys: Sequence[str], member_cols: Sequence[str], cohort: str
) -> DataFrame:
    """Return the distinct ``member_cols`` values in each key's latest ``cohort``.

    Partial aggregation removes a member's duplicates and older cohorts before the shuffle.
    """
    last_seen = df.groupBy(*keys, *member_cols).agg(*columns(_last=f"max({cohort})"))
    latest_expr = f"max(_last) OVER (PARTITION BY {', '.join(keys)})"
    latest = last_seen.withColumns(to_column_map(_newest=latest_expr)).filter(
        "_last = _newest"
    )
    return latest.selectExpr(*keys, *member_cols)
