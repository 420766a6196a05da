"""Recommendation job: validate filters, sample candidate pools, build cards and attach reasons."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marquee.functions.sql import to_column_map, literal, named
from marquee.functions.text import strip
from marquee.operators.lookups import join_stored_table
from marquee.operators.sampling import sample_ranks
from marquee.plans.cards.badges import with_badges
from marquee.plans.cards.shaping import cards
from marquee.plans.run import Run
from marquee.plans.search.pools import (
    MAX_POOL,
    MAX_RESULTS,
    POOL_COLUMNS,
    POOL_FACTOR,
    clamp_limit,
    get_pooled_titles,
    search,
)
from marquee.plans.search.reasons import reason_at, parse_reply_reasons
from marquee.plans.search.screening import (
    HIGHLIGHTED_TERMS,
    accepted_filters,
    asked_terms,
    searches,
)
from marquee.session import shuffle_partitions
from marquee.sources.schemas import APP_REQUESTS, TableSpec
from marquee.sources.scratch import materialize

DEFAULT_SEED = 42


def recommend(
    catalog: DataFrame,
    filter_text: str,
    today: date,
    limit: int = MAX_RESULTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample one filter's candidate pool and return cards with labels and badges, in rank order."""
    sample_key = expr(f"xxhash64(CAST({seed:d} AS BIGINT), media_type, id)")
    sampled = (
        search(catalog, filter_text, limit)
        .orderBy(sample_key)
        .limit(clamp_limit(limit))
    )
    badged = with_badges(
        sampled,
        genre_terms=asked_terms(literal(filter_text), "genre_names"),
        provider_terms=asked_terms(literal(filter_text), "streaming_providers"),
    )
    cards_df = cards(
        badged, today, "availability", "genre_badges", "provider_badges", "rank"
    )
    return cards_df.orderBy("rank").withColumnRenamed("rank", "pool_rank")


def prepare_searches(requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated searches with their filter, limit, search terms and ``extra_columns``.

    Each search expands to up to fifteen wide rows, so the partition count is set explicitly
    instead of being derived from the small input size.
    """
    deduped = searches(requests, "where_clause", "max_results", *extra_columns)
    repartitioned = deduped.repartition(
        shuffle_partitions(requests.sparkSession), "request_id"
    )
    return repartitioned.withColumns(to_column_map(**HIGHLIGHTED_TERMS))


def sample_titles(
    requests: DataFrame, pools: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample titles for each search from its filter's candidate pool, keeping all title columns.

    ``pools`` is materialized before the join with the request log, so it is computed once rather
    than once per search. It is broadcast if small; otherwise the join is salted for very common
    filters.
    """
    pools = materialize(pools)
    sample_size = (
        f"least(greatest(coalesce(max_results, {MAX_RESULTS}), 1), {MAX_RESULTS})"
    )
    pool_size = f"int(least({POOL_FACTOR} * {sample_size}, {MAX_POOL}, matches))"
    searches_df = requests.withColumns(to_column_map(filter_text=strip("where_clause")))
    match_counts = pools.filter("rank = 1").selectExpr("filter_text", "matches")
    matched = join_stored_table(
        searches_df, match_counts, ["filter_text"], ["request_id"], "inner"
    )
    with_pool_size = matched.withColumns(to_column_map(pool_size=pool_size))
    titles = pools.drop("matches").withColumnRenamed("rank", "pool_rank")
    sampled = sample_ranks(with_pool_size, ["request_id"], sample_size, seed)
    return join_stored_table(
        sampled, titles, ["filter_text", "pool_rank"], ["request_id"], "inner"
    )


def recommendations(
    requests: DataFrame, catalog: DataFrame, today: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return one full card per search and sampled title, with highlighted terms and a reason.

    Searches with a rejected or invalid filter have no candidate pool and produce no rows.
    """
    cards_df = cards(
        get_pooled_titles(catalog, accepted_filters(requests)), today, *POOL_COLUMNS
    )
    searches_df = prepare_searches(requests, "reply")
    searches_df = searches_df.withColumns(
        to_column_map(reasons=parse_reply_reasons("reply"))
    )
    return sample_titles(searches_df, cards_df, seed).selectExpr(
        "request_id",
        "position",
        "pool_size",
        "pool_rank",
        *(name for name in cards_df.columns if name not in POOL_COLUMNS),
        *named(
            highlighted_genres="genre_terms",
            highlighted_providers="provider_terms",
            reason=reason_at("reasons", "position"),
        ),
    )


def run_recommendations(
    run: Run, catalog: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Overwrite ``recommendations`` with the cards for all logged searches and return the table."""
    df = recommendations(run.inputs.read(APP_REQUESTS), catalog, run.date, seed)
    table = run.warehouse.table(TableSpec("recommendations", dict(df.dtypes)))
    table.overwrite(df)
    return table.read()
