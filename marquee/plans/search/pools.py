"""Candidate pools: the most popular titles that match a filter."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from marquee.functions.sql import columns, typed_literal, literal, evaluate_once
from marquee.operators.execution import (
    is_infrastructure_failure,
    is_unreadable_file,
    run_with_failure_isolation,
    union_all,
)
from marquee.operators.ranking import top_n_per_key
from marquee.plans.search.conditions import (
    SPARK_ERRORS,
    FilterCompiler,
    InvalidFilter,
    summarize_error,
)
from marquee.plans.search.screening import verdict
from marquee.sources.schemas import TITLE_KEY_ID_FIRST, TITLE_KEY, declare_table
from marquee.sources.scratch import materialize, create_literal_df
from marquee.sources.tables import create_empty_df

log = logging.getLogger(__name__)

# Pools are larger than the result limit so that repeating a search can return different titles.
MAX_RESULTS = 15
POOL_FACTOR = 3
MAX_POOL = 30
FILTERS_PER_PASS = 500

BY_POPULARITY = "popularity DESC NULLS LAST, media_type, id"

POOL_COLUMNS = ("filter_text", "rank", "matches")
POOLS = declare_table(
    "pools", "filter_text, rank INT, media_type, id BIGINT, title, matches BIGINT"
)
INVALID_FILTERS = declare_table("invalid_filters", "filter_text, error")


class CandidatePools(NamedTuple):
    """Candidate ``titles`` for all valid filters, and the ``invalid`` filters with their errors."""

    titles: DataFrame
    invalid: DataFrame


def clamp_limit(limit: int) -> int:
    return max(1, min(limit, MAX_RESULTS))


def pool_size(limit: int) -> int:
    return min(POOL_FACTOR * clamp_limit(limit), MAX_POOL)


def _is_filter_error(error: Exception) -> bool:
    return isinstance(error, SPARK_ERRORS) and not (
        is_infrastructure_failure(error) or is_unreadable_file(error)
    )


def search(
    catalog: DataFrame,
    filter_text: str,
    limit: int = MAX_RESULTS,
    output_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the candidate pool for one filter, with a 1-based ``rank``.

    On the published table, the filter is pushed down to prune media type and year partitions. Each
    task emits only its top rows, projected to ``output_columns`` (all columns by default).

    Raises ``InvalidFilter`` if the filter is rejected or fails to compile or run.
    """
    outcome = catalog.sparkSession.sql(
        f"VALUES (({verdict(literal(filter_text))}))"
    ).first()[0]
    if outcome != "accepted":
        raise InvalidFilter(f"the filter is rejected: {outcome}")
    compiler = FilterCompiler(catalog)
    matches = compiler.rows.filter(compiler.of(filter_text.strip()))
    pool = matches.orderBy(desc_nulls_last("popularity"), *TITLE_KEY).limit(
        pool_size(limit)
    )
    rank_expr = f"row_number() OVER (ORDER BY {BY_POPULARITY}) AS rank"
    ranked = pool.selectExpr(rank_expr, *(output_columns or catalog.columns))
    try:
        return catalog.sparkSession.createDataFrame(ranked.toArrow(), ranked.schema)
    except SPARK_ERRORS as error:
        if not _is_filter_error(error):
            raise
        raise InvalidFilter(summarize_error(error)) from None


def build_candidate_pools(
    catalog: DataFrame, filters: DataFrame, filters_per_pass: int = FILTERS_PER_PASS
) -> CandidatePools:
    """Build a maximum-size pool and count ``matches`` for each distinct, screened ``filter_text``.

    Filters must be compiled into the query plan, so they are streamed to the driver in batches.
    Each batch is evaluated in a single catalog scan and its results are materialized, so only one
    batch is held at a time. The catalog is rescanned per batch, so it should be materialized too.
    A filter that fails to compile or run is reported without affecting the others.
    """
    spark = catalog.sparkSession
    compiler = FilterCompiler(catalog)
    texts = (
        row.filter_text for row in filters.toLocalIterator(prefetchPartitions=True)
    )
    pool_dfs = [create_empty_df(spark, POOLS)]
    invalid_dfs = [create_empty_df(spark, INVALID_FILTERS)]
    for batch in batched(texts, filters_per_pass):
        conditions, errors = compiler.of_all(batch)
        batch_pools, failures = run_with_failure_isolation(
            partial(_build_pools_in_one_scan, compiler.rows, conditions),
            sorted(conditions),
            blames_items=_is_filter_error,
        )
        pool_dfs += batch_pools
        errors |= {text: summarize_error(error) for text, error in failures.items()}
        for text, error in errors.items():
            log.warning("the filter %r is invalid and gives no titles: %s", text, error)
        if errors:
            invalid_dfs.append(
                materialize(
                    create_literal_df(spark, errors.items(), INVALID_FILTERS.ddl)
                )
            )
    return CandidatePools(union_all(pool_dfs), union_all(invalid_dfs))


def get_pooled_titles(catalog: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the catalog rows in each filter's candidate pool, with ``POOL_COLUMNS`` added.

    The catalog is read twice, so it should be materialized.
    """
    return catalog.join(
        build_candidate_pools(catalog, filters).titles.drop("title"), TITLE_KEY_ID_FIRST
    )


def _build_pools_in_one_scan(
    rows: DataFrame, conditions: Mapping[str, str], texts: Sequence[str]
) -> DataFrame:
    match_exprs = ", ".join(
        f"if({conditions[text]}, {index}, -1)" for index, text in enumerate(texts)
    )
    # The higher-order function keeps the predicates out of codegen, where they would form a single
    # method too large for the JVM to compile.
    hits_expr = f"filter(array({match_exprs}), number -> number >= 0)"
    evaluated_rows = rows.selectExpr(
        *TITLE_KEY, "title", "popularity", f"{evaluate_once(hits_expr)} AS hits"
    )
    matching_rows = materialize(evaluated_rows.filter("size(hits) > 0"))
    hits = matching_rows.selectExpr(
        *TITLE_KEY, "title", "popularity", "explode(hits) AS number"
    )
    counts = hits.groupBy("number").agg(*columns(matches="count(*)"))
    top_titles = top_n_per_key(hits, ["number"], BY_POPULARITY, MAX_POOL).join(
        counts, "number"
    )
    filter_text_expr = f"{typed_literal(texts, 'ARRAY<STRING>')}[number] AS filter_text"
    return materialize(
        top_titles.selectExpr(filter_text_expr, "rank", *TITLE_KEY, "title", "matches")
    )
