"""Connected components and shortest distances in graphs.

Nodes are (``space``, ``node``) and edges are (``space``, ``src``, ``dst``); edges never cross
spaces. Both algorithms use iterative joins and materialize each iteration to the shared folder, so
the query plan does not grow with the graph. Every join is between materialized tables, so Spark
either broadcasts a small side or splits the skewed partition of a high-degree node at run time.
"""

from itertools import count

from pyspark.sql import DataFrame

from marquee.functions.sql import columns, named
from marquee.operators.execution import union_all
from marquee.sources.scratch import materialize

# Candidate labels, cycled per iteration. A single endpoint contracts a whole star in one step.
_CANDIDATE_ENDPOINTS = (("src",), ("dst",), ("src", "dst"))
_MAX_SEPARATE_LEVELS = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each edge endpoint with ``component``, a representative of its undirected component.

    In each iteration, every node takes the candidate label with the lowest hash among its edges,
    and edges within a label are dropped. Using both endpoints as candidates removes a constant
    fraction of the nodes from any graph, even a long chain (randomised contraction; Bögeholz,
    Brand and Todor, 2020).
    """
    edges = materialize(edges.selectExpr("space", "src", "dst"))
    label_history = []
    for iteration in count():
        label_history.append(materialize(_select_min_labels(edges, iteration)))
        edges = materialize(_contract_edges(edges, label_history[-1]))
        if edges.count() == 0:
            break

    components = label_history.pop().withColumnRenamed("label", "component")
    for labels in reversed(label_history):
        label_components = components.selectExpr("space", "node AS label", "component")
        joined = labels.join(label_components, ["label", "space"], "left")
        components = materialize(
            joined.selectExpr(
                "space", "node", "coalesce(component, label) AS component"
            )
        )
    return components


def _select_min_labels(edges: DataFrame, iteration: int) -> DataFrame:
    endpoints = _CANDIDATE_ENDPOINTS[iteration % len(_CANDIDATE_ENDPOINTS)]
    first, last = endpoints[0], endpoints[-1]
    label_expr = f"if(xxhash64({first}, {iteration}) < xxhash64({last}, {iteration}), {first}, {last})"
    candidates = edges.selectExpr(
        "space", "explode(array(src, dst)) AS node", f"{label_expr} AS offer"
    )
    min_label_expr = f"min_by(offer, xxhash64(offer, {iteration}))"
    return candidates.groupBy("node", "space").agg(*columns(label=min_label_expr))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        endpoint_labels = labels.selectExpr(
            "space", f"node AS {endpoint}", f"label AS {endpoint}_label"
        )
        edges = edges.join(endpoint_labels, [endpoint, "space"])
    endpoint_exprs = named(src="src_label", dst="dst_label")
    return (
        edges.filter("src_label != dst_label")
        .selectExpr("space", *endpoint_exprs)
        .distinct()
    )


def shortest_distances(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` to each node reachable from ``start_nodes`` by directed edges.

    ``start`` is the smallest start node at that distance. The breadth-first search has no depth
    limit and runs one iteration per hop. It periodically merges the visited levels and drops the
    edges that lead into them.
    """
    edges = materialize(edges.selectExpr("space", "src", "dst"))
    first_level = start_nodes.selectExpr(
        "space", "node", "node AS start", "0 AS hops"
    ).distinct()
    frontier = materialize(first_level)
    levels = [frontier]
    for hops in count(1):
        outgoing_edges = edges.join(
            frontier.withColumnRenamed("node", "src"), ["src", "space"]
        )
        unvisited = _drop_incoming_edges(outgoing_edges, union_all(levels)).groupBy(
            "space", *columns(node="dst")
        )
        frontier = materialize(
            unvisited.agg(*columns(start="min(start)", hops=str(hops)))
        )
        if frontier.isEmpty():
            return union_all(levels)
        levels.append(frontier)
        if len(levels) > _MAX_SEPARATE_LEVELS:
            levels = [materialize(union_all(levels))]
            edges = materialize(_drop_incoming_edges(edges, levels[0]))


def _drop_incoming_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    return edges.join(
        nodes.selectExpr("space", "node AS dst"), ["dst", "space"], "left_anti"
    )
