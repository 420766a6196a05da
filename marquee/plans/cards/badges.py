"""Genre and provider badges for cards, with matches for the user's search terms sorted first."""

from pyspark.sql import DataFrame

from marquee.functions.lists import filter_non_empty, split_stripped
from marquee.functions.sql import to_column_map, record

MAX_BADGES = 6


def _zip_names_and_logos(names: str, logos: str) -> str:
    """Build SQL that zips non-empty names with logos by position, padding missing logos with ''."""
    pairs = f"""zip_with({filter_non_empty(split_stripped(names))}, {split_stripped(logos)},
        (name, logo) -> struct(name, coalesce(logo, '') AS logo_url, lower(name) AS folded))"""
    return f"filter({pairs}, pair -> pair.name IS NOT NULL)"


def _top_badges_expr(candidates: str, terms: str) -> str:
    """Build SQL for the top ``MAX_BADGES`` badges, sorting names that contain a term first."""
    matches_term = f"exists({terms}, term -> contains(badge.folded, lower(term)))"
    sorted_badges = f"""sort_array(transform({candidates},
        (badge, place) -> struct(NOT {matches_term} AS plain, place, badge)))"""
    badge_struct = record(
        name="entry.badge.name",
        logo_url="entry.badge.logo_url",
        highlighted="NOT entry.plain",
    )
    return (
        f"transform(slice({sorted_badges}, 1, {MAX_BADGES}), entry -> {badge_struct})"
    )


def with_badges(titles: DataFrame, genre_terms: str, provider_terms: str) -> DataFrame:
    """Add the ``genre_badges`` and ``provider_badges`` arrays, given SQL arrays of search terms.

    Providers are deduplicated by name, preferring the streaming badge over the rent/buy badge.
    """
    streaming_badges = _zip_names_and_logos(
        "streaming_providers", "streaming_provider_logos"
    )
    rent_buy_badges = _zip_names_and_logos(
        "rent_buy_providers", "rent_buy_provider_logos"
    )
    deduplicated_providers = """filter(_providers,
        (badge, place) -> array_position(_providers.folded, badge.folded) = place + 1)"""
    badge_cols = to_column_map(
        genre_badges=_top_badges_expr(
            _zip_names_and_logos("genre_names", "string(NULL)"), genre_terms
        ),
        provider_badges=_top_badges_expr(deduplicated_providers, provider_terms),
    )
    candidates_df = titles.withColumns(
        to_column_map(_providers=f"concat({streaming_badges}, {rent_buy_badges})")
    )
    return candidates_df.withColumns(badge_cols).drop("_providers")
