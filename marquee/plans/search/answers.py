"""End-to-end search job that turns wishes (free-text search requests) into result cards.

Generates and validates a filter, searches the catalog, samples titles and adds reasons.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from marquee.functions.sql import to_column_map, named
from marquee.language.services import TextService
from marquee.plans.cards.shaping import cards
from marquee.plans.run import Run
from marquee.plans.search.pools import POOL_COLUMNS, build_candidate_pools
from marquee.plans.search.reasons import with_reasons
from marquee.plans.search.recommend import DEFAULT_SEED, sample_titles
from marquee.plans.search.screening import asked_terms
from marquee.plans.search.wishes import generate_filters
from marquee.session import shuffle_partitions
from marquee.sources.schemas import TITLE_KEY_ID_FIRST, TableSpec
from marquee.sources.scratch import materialize


class SearchResults(NamedTuple):
    """The ``wishes`` with their filters and validation verdicts, and their sampled ``cards``."""

    wishes: DataFrame
    cards: DataFrame


def run_wish_searches(
    run: Run,
    wishes: DataFrame,
    catalog: DataFrame,
    filter_writer: TextService,
    reason_writer: TextService | None = None,
    seed: int = DEFAULT_SEED,
) -> SearchResults:
    """Run a search per (request_id, wish) row and write the wish_filters and wish_cards tables.

    If a wish's filter is missing, rejected or 'invalid', its ``verdict`` records that and it gets
    no cards; other wishes are unaffected. Without a ``reason_writer``, reasons are built from
    catalog attributes. The catalog is read twice, so it should be materialized.
    """
    generated_filters = materialize(generate_filters(wishes, filter_writer))
    accepted_filters = generated_filters.filter("filter_text IS NOT NULL")
    pools = build_candidate_pools(
        catalog, accepted_filters.select("filter_text").distinct()
    )
    # Cluster by filter so each task writes few distinct cards, which suits Parquet's dictionary
    # encoding.
    requests = (
        accepted_filters.repartitionByRange(
            shuffle_partitions(run.spark), "filter_text", "request_id"
        )
        .sortWithinPartitions("filter_text", "request_id")
        .selectExpr(
            "request_id",
            "wish AS preference",
            "where_clause",
            "int(NULL) AS max_results",
        )
    )
    candidates = catalog.join(pools.titles.drop("title"), TITLE_KEY_ID_FIRST)
    wish_cards = _build_sampled_cards(
        requests, candidates, run.date, reason_writer, seed
    )
    wish_filters = generated_filters.join(
        pools.invalid, "filter_text", "left"
    ).withColumns(to_column_map(verdict="if(error IS NULL, verdict, 'invalid')"))
    return SearchResults(
        _write_and_read_back(run, "wish_filters", wish_filters),
        _write_and_read_back(run, "wish_cards", wish_cards),
    )


def _build_sampled_cards(
    requests: DataFrame,
    candidates: DataFrame,
    today: date,
    reason_writer: TextService | None,
    seed: int,
) -> DataFrame:
    """Sample titles for each request and build their full cards, with reasons and highlights.

    Only model-generated reasons depend on the wish. Without a ``reason_writer``, each candidate's
    card is built before sampling, once for all requests that share its filter.
    """
    highlights = named(
        highlighted_genres="genre_terms", highlighted_providers="provider_terms"
    )
    candidates = candidates.withColumns(
        to_column_map(
            genre_terms=asked_terms("filter_text", "genre_names"),
            provider_terms=asked_terms("filter_text", "streaming_providers"),
        )
    )

    def build_cards(titles: DataFrame, *passthrough_columns: str) -> DataFrame:
        return cards(
            with_reasons(titles, reason_writer),
            today,
            *passthrough_columns,
            "reason",
            *highlights
        )

    sample_columns = ("request_id", "position", "pool_size")
    if reason_writer is not None:
        return build_cards(sample_titles(requests, candidates, seed), *sample_columns)
    candidate_cards = build_cards(candidates, *POOL_COLUMNS)
    column_replacements = dict(zip(POOL_COLUMNS, sample_columns, strict=True))
    output_columns = [
        column_replacements.get(name, name) for name in candidate_cards.columns
    ]
    return sample_titles(requests, candidate_cards, seed).select(*output_columns)


def _write_and_read_back(run: Run, name: str, df: DataFrame) -> DataFrame:
    table = run.warehouse.table(TableSpec(name, dict(df.dtypes)))
    return table.read() if table.overwrite(df) else df.limit(0)
