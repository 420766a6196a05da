"""Logical table names that users, rules and checkpoints use to refer to stored tables.

Films and series share the listing, details and offers tables, but are validated and backfilled
separately. A name like ``details_tv`` therefore identifies a logical table: either one media type
of a physical table, or the whole table.
"""

from typing import NamedTuple

from marquee.functions.sql import literal, map_codes_to_labels
from marquee.sources import schemas
from marquee.sources.schemas import TableSpec

TABLE_PREFIX = "tb_catalog_"


class LogicalTable(NamedTuple):
    """A physical table, optionally filtered to one media type."""

    table: TableSpec
    media_type: str | None = None

    @property
    def predicate(self) -> str:
        """SQL predicate that selects this logical table's rows."""
        return f"media_type = {literal(self.media_type)}" if self.media_type else "true"


LOGICAL_TABLES = {
    "discover_movie": LogicalTable(schemas.LISTING, "movie"),
    "discover_tv": LogicalTable(schemas.LISTING, "tv"),
    "details_movie": LogicalTable(schemas.DETAILS, "movie"),
    "details_tv": LogicalTable(schemas.DETAILS, "tv"),
    "watch_providers_movie": LogicalTable(schemas.OFFERS, "movie"),
    "watch_providers_tv": LogicalTable(schemas.OFFERS, "tv"),
    "genre_movie": LogicalTable(schemas.GENRES["movie"]),
    "genre_tv": LogicalTable(schemas.GENRES["tv"]),
    "language": LogicalTable(schemas.LANGUAGES),
    "country": LogicalTable(schemas.COUNTRIES),
    "providers_movie": LogicalTable(schemas.PROVIDERS["movie"]),
    "providers_tv": LogicalTable(schemas.PROVIDERS["tv"]),
    "now_playing": LogicalTable(schemas.NOW_PLAYING),
    "discover_unified": LogicalTable(schemas.CATALOG),
    "data_quality": LogicalTable(schemas.QUALITY_RESULTS),
}


def get_logical_tables(*tables: TableSpec) -> dict[str, LogicalTable]:
    """Return the logical tables backed by the given physical tables, keyed by name."""
    return {
        name: logical
        for name, logical in LOGICAL_TABLES.items()
        if logical.table in tables
    }


def logical_table_name_sql(table: TableSpec) -> str:
    """Return a SQL expression for the name of the logical table that each row belongs to."""
    names = {
        logical.media_type: name for name, logical in get_logical_tables(table).items()
    }
    return (
        literal(names[None])
        if None in names
        else map_codes_to_labels("media_type", names)
    )


def full_table_name(name: str, environment: str) -> str:
    """Return the environment-qualified table name, e.g. ``tb_catalog_details_tv_prod``."""
    return f"{TABLE_PREFIX}{name}_{environment}"


def short_table_name(name: str, environment: str) -> str:
    """Strip the prefix and environment suffix from a table name, if present."""
    return name.removeprefix(TABLE_PREFIX).removesuffix(f"_{environment}")
