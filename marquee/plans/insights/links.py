"""Graph analysis of links between similar and recommended titles."""

from pyspark.sql import DataFrame

from marquee.functions.lists import split_list
from marquee.functions.sql import columns, named, evaluate_once
from marquee.functions.text import digits_to_number
from marquee.operators.graphs import connected_components, shortest_distances
from marquee.operators.lookups import salted_join
from marquee.plans.catalog.titles import (
    get_latest_details,
    get_listed_titles,
    with_theater_status,
)
from marquee.sources.schemas import TITLE_KEY_ID_FIRST
from marquee.sources.scratch import materialize

_NODE_KEY = ["node", "space"]
_TITLE_AS_NODE = named(space="media_type", node="id")
_NODE_AS_TITLE = named(media_type="space", id="node")


def _build_edges(nodes: DataFrame) -> DataFrame:
    """Build edges from each node's ``ids`` list, dropping self-loops and invalid or unknown IDs."""
    exploded_ids = nodes.selectExpr(
        "space", "node AS src", f"explode({split_list('ids')}) AS item"
    )
    edges = exploded_ids.selectExpr(
        "space", "src", *named(dst=evaluate_once(digits_to_number("item")))
    )
    targets = nodes.selectExpr("space", "node AS dst")
    return salted_join(
        edges.filter("src != dst"), targets, ["dst", "space"], ["src"], "inner"
    )


def find_similar_title_components(listing: DataFrame, details: DataFrame) -> DataFrame:
    """Return each listed title with the minimum ID and size of its connected component."""
    titles = get_listed_titles(listing).join(
        get_latest_details(details), TITLE_KEY_ID_FIRST, "left"
    )
    nodes = materialize(titles.selectExpr(*_TITLE_AS_NODE, "similar_ids AS ids"))
    members = nodes.join(connected_components(_build_edges(nodes)), _NODE_KEY, "left")
    members = materialize(
        members.selectExpr(*_NODE_KEY, "coalesce(component, node) AS component")
    )
    component_key = ["component", "space"]
    component_stats = members.groupBy(*component_key).agg(
        *columns(group_id="min(node)", group_size="count(*)")
    )
    members_with_stats = salted_join(
        members, component_stats, component_key, spread_by=["node"]
    )
    return members_with_stats.selectExpr(*_NODE_AS_TITLE, "group_id", "group_size")


def compute_recommendation_distances(
    listing: DataFrame, details: DataFrame, now_playing: DataFrame
) -> DataFrame:
    """Compute each title's minimum recommendation hops from a now-playing film or airing series."""
    titles = get_listed_titles(listing).join(
        get_latest_details(details), TITLE_KEY_ID_FIRST, "left"
    )
    is_showing = "in_theaters OR (media_type = 'tv' AND next_episode_air_date != '')"
    nodes = materialize(
        with_theater_status(titles, now_playing).selectExpr(
            *_TITLE_AS_NODE, *named(ids="recommended_ids", showing=is_showing)
        )
    )
    distances = nodes.join(
        shortest_distances(_build_edges(nodes), nodes.filter("showing")),
        _NODE_KEY,
        "left",
    )
    return distances.selectExpr(*_NODE_AS_TITLE, "hops", "start AS start_id")
