"""Build each title's watch providers as aligned lists of names and logos."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from marquee.functions.lists import join_aligned
from marquee.functions.sql import columns, typed_literal, literal, named
from marquee.functions.text import add_prefix
from marquee.operators.execution import union_all
from marquee.operators.ranking import first_per_key
from marquee.plans.catalog.titles import IMAGE_HOST
from marquee.sources.inputs import TableSource
from marquee.sources.schemas import LISTING_KEY_ID_FIRST, TITLE_KEY_ID_FIRST, PROVIDERS
from marquee.sources.scratch import create_literal_df

UNRANKED_PRIORITY = 999
MAX_PROVIDERS_AS_BITS = 1024

_WORD_BITS = 64
_DISPLAY_ORDER = ("priority", "name", "logo_url")
_OFFER_GROUPS = {
    "streaming": "provider_type = 'flatrate'",
    "rent_buy": "provider_type IN ('rent', 'buy')",
}


def build_provider_lookup(tables: TableSource) -> DataFrame:
    """Return the display ``name`` and ``logo_url`` of each provider id's highest-priority row."""
    priority_expr = f"coalesce(display_priority_br, {UNRANKED_PRIORITY}) AS priority"
    providers = union_all(
        tables.read(table).selectExpr(
            "*", priority_expr, f"{literal(media_type)} AS media_type"
        )
        for media_type, table in PROVIDERS.items()
    )
    order_by = "priority, media_type, provider_name, logo_path NULLS LAST"
    logo_url = add_prefix(f"{IMAGE_HOST}/w45", "logo_path")
    return first_per_key(providers, ["provider_id"], order_by).selectExpr(
        "provider_id",
        "provider_name",
        "priority",
        *named(name="canonical_name", logo_url=f"coalesce({logo_url}, '')"),
    )


def build_provider_lists(
    offers: DataFrame,
    provider_lookup: DataFrame,
    max_as_bits: int = MAX_PROVIDERS_AS_BITS,
) -> DataFrame:
    """Return the streaming and rent/buy providers, in display order, for each title with offers.

    Each group uses only the offers from its latest year, even if their providers are missing from
    the lookup. Offers is the largest table, so both groups share one scan, and each title's offers
    are partially aggregated into a provider set before the shuffle. For a lookup of up to
    ``max_as_bits`` rows the set is a bitmask; a larger lookup uses a join and ``collect_set``.
    """
    flagged_offers = offers.filter(" OR ".join(_OFFER_GROUPS.values())).selectExpr(
        *LISTING_KEY_ID_FIRST, "provider_name", *named(**_OFFER_GROUPS)
    )
    lookup_rows = provider_lookup.orderBy(*_DISPLAY_ORDER).take(max_as_bits + 1)
    if len(lookup_rows) <= max_as_bits:
        providers = _aggregate_as_bitmasks(flagged_offers, lookup_rows)
    else:
        providers = _aggregate_as_sets(flagged_offers, provider_lookup)

    list_exprs = {}
    for group in _OFFER_GROUPS:
        list_exprs[f"{group}_providers"] = join_aligned(f"{group}.name")
        list_exprs[f"{group}_provider_logos"] = join_aligned(f"{group}.logo_url")
    distinct_exprs = {group: f"array_distinct({group})" for group in _OFFER_GROUPS}
    deduplicated_df = providers.selectExpr(
        *TITLE_KEY_ID_FIRST, *named(**distinct_exprs)
    )
    return deduplicated_df.selectExpr(*TITLE_KEY_ID_FIRST, *named(**list_exprs))


def _aggregate_as_bitmasks(offers: DataFrame, lookup_rows: Sequence[Row]) -> DataFrame:
    """Aggregate each group's providers using a bitmask with one bit per lookup row.

    Offers are hash-aggregated, which avoids sorting them.
    """
    bit_positions = create_literal_df(
        offers.sparkSession,
        [
            (row.provider_name, *divmod(index, _WORD_BITS))
            for index, row in enumerate(lookup_rows)
        ],
        "provider_name STRING, word INT, bit INT",
    )
    entries = [{"name": row.name, "logo_url": row.logo_url} for row in lookup_rows]
    entries_by_word = list(batched(entries, _WORD_BITS)) or [()]
    lookup_literal = typed_literal(
        entries_by_word, "ARRAY<ARRAY<STRUCT<name STRING, logo_url STRING>>>"
    )

    def encode_bitmask(group: str) -> str:
        word_masks = ", ".join(
            f"bit_or(if({group} AND word = {word_index}, shiftleft(1L, bit), 0L))"
            for word_index in range(len(entries_by_word))
        )
        return f"if(bool_or({group}), struct(year, array({word_masks}) AS bits), NULL)"

    def decode_bitmask(group: str) -> str:
        matching_entries = "filter(entries, (entry, bit) -> getbit(word, bit) = 1)"
        return f"""flatten(zip_with({group}.bits, {lookup_literal},
            (word, entries) -> if(word = 0, array(), {matching_entries})))"""

    return (
        offers.join(broadcast(bit_positions), "provider_name", "left")
        .groupBy(*LISTING_KEY_ID_FIRST)
        .agg(*columns(**{group: encode_bitmask(group) for group in _OFFER_GROUPS}))
        .groupBy(*TITLE_KEY_ID_FIRST)
        .agg(*columns(**{group: f"max({group})" for group in _OFFER_GROUPS}))
        .selectExpr(
            *TITLE_KEY_ID_FIRST,
            *named(**{group: decode_bitmask(group) for group in _OFFER_GROUPS}),
        )
    )


def _aggregate_as_sets(offers: DataFrame, provider_lookup: DataFrame) -> DataFrame:
    """Collect each group's providers and years into a set per title, keeping the latest year."""
    provider_struct = f"struct({', '.join(_DISPLAY_ORDER)}, year)"
    agg_exprs, latest_provider_exprs = {}, {}
    for group in _OFFER_GROUPS:
        agg_exprs[f"{group}_year"] = f"max(if({group}, year, NULL))"
        agg_exprs[group] = (
            f"collect_set(if({group} AND priority IS NOT NULL, {provider_struct}, NULL))"
        )
        latest_provider_exprs[group] = f"""transform(
            sort_array(filter({group}, entry -> entry.year = {group}_year)),
            entry -> struct(entry.name AS name, entry.logo_url AS logo_url))"""
    return (
        offers.join(provider_lookup, "provider_name", "left")
        .groupBy(*TITLE_KEY_ID_FIRST)
        .agg(*columns(**agg_exprs))
        .selectExpr(*TITLE_KEY_ID_FIRST, *named(**latest_provider_exprs))
    )
