"""Resolve recommended and similar titles to their catalog names."""

from pyspark.sql import DataFrame

from marquee.functions.lists import join_list, split_list
from marquee.functions.sql import columns, to_column_map, named, evaluate_once
from marquee.functions.text import digits_to_number
from marquee.operators.lookups import salted_join
from marquee.sources.schemas import TITLE_KEY_ID_FIRST, TITLE_KEY

RELATIONS = ("recommended", "similar")


def linked_names(titles: DataFrame, link_targets: DataFrame) -> DataFrame:
    """Build a ``linked_names`` map from related title ID to catalog name for each title.

    Both inputs must have one row per title. Only IDs are shuffled for the lookup, and only matched
    names are shuffled back. The join is salted to handle skew, as nearly every title may recommend
    the same popular title.
    """
    related_ids_expr = (
        f"concat_ws(', ', {', '.join(f'{relation}_ids' for relation in RELATIONS)})"
    )
    exploded_ids = titles.selectExpr(
        *TITLE_KEY, f"explode(array_distinct({split_list(related_ids_expr)})) AS item"
    )
    links = exploded_ids.selectExpr(
        "*", *named(target=evaluate_once(digits_to_number("item")))
    )
    name_lookup = link_targets.selectExpr(
        "media_type", "id AS target", "trim(title) AS name"
    )
    return (
        salted_join(
            links,
            name_lookup.filter("name != ''"),
            ["target", "media_type"],
            ["id"],
            "inner",
        )
        .groupBy(*TITLE_KEY_ID_FIRST)
        .agg(
            *columns(linked_names="map_from_entries(collect_list(struct(item, name)))")
        )
    )


def with_related_names(titles: DataFrame, name_maps: DataFrame) -> DataFrame:
    """Update ``recommended_titles`` and ``similar_titles`` with the names in ``name_maps``.

    Stored IDs and English names are zipped by position and truncated to the shorter list. Each
    entry uses the catalog name, falling back to the English name. If there are no IDs, the English
    names are left unchanged.
    """

    def related_names_expr(relation: str) -> str:
        ids_column = f"{relation}_ids"
        titles_column = f"{relation}_titles"
        resolved_names = f"""zip_with({split_list(ids_column)}, {split_list(titles_column)}, (item, name) ->
            CASE WHEN item IS NOT NULL AND name IS NOT NULL
            THEN coalesce(try_element_at(linked_names, item), name) END)"""
        return f"coalesce({join_list(resolved_names)}, {titles_column})"

    related_columns = to_column_map(
        **{f"{relation}_titles": related_names_expr(relation) for relation in RELATIONS}
    )
    return (
        titles.join(name_maps, TITLE_KEY_ID_FIRST, "left")
        .withColumns(related_columns)
        .drop("linked_names")
    )
