"""Compare the generic operators with brute-force results, forcing their distributed code paths."""

import random
from collections import defaultdict

import pytest

from marquee.operators import admission, lookups
from marquee.operators.budget import apply_budget
from marquee.operators.execution import run_with_failure_isolation
from marquee.operators.graphs import connected_components, shortest_distances
from marquee.operators.lookups import (
    CodeNameLookup,
    KeyFilter,
    join_stored_table,
    salted_join,
)
from marquee.operators.merging import deduplicate_table, replace_rows_by_key
from marquee.operators.ranking import first_per_key
from marquee.operators.sampling import sample_ranks
from marquee.operators.timelines import trailing_counts
from marquee.sources.schemas import PARTITION, declare_table
from marquee.sources.scratch import materialize, create_literal_df
from marquee.sources.tables import Table
from tests import brute_force
from tests.support import get_physical_plan, values

EVENT_SCHEMA = (
    "key STRING, event_id BIGINT, at BIGINT, eligible BOOLEAN, slots INT, span BIGINT"
)
EDGE_SCHEMA = "space STRING, src BIGINT, dst BIGINT"


def make_skewed_events() -> list[tuple]:
    """Generate events with sustained load, an instant burst, tied timestamps and sparse keys."""
    rng = random.Random(3)
    timelines = {
        ("flood", 3, 10_000): [rng.randrange(100_000) for _ in range(6000)],
        ("burst", 2, 100): [500] * 300 + [rng.randrange(1000) for _ in range(100)],
        ("ties", 5, 10): [rng.randrange(60) for _ in range(600)],
        ("single", 1, 700): [rng.randrange(9000) for _ in range(2000)],
        **{(f"quiet{index}", 1, 10): [0, 9, 10, 20] for index in range(20)},
    }
    events = [
        (key, ts, slots, span)
        for (key, slots, span), times in timelines.items()
        for ts in times
    ]
    rng.shuffle(events)
    return [
        (key, 2**60 + index, ts, rng.random() < 0.9, slots, span)
        for index, (key, ts, slots, span) in enumerate(events)
    ]


def sort_events(events: list[tuple]) -> list[tuple]:
    return sorted(events, key=lambda event: (event[2], event[1]))


@pytest.mark.parametrize("block_rows", [4, 1024])
def test_rate_limit_matches_sequential_replay(spark, block_rows):
    expected, admissions = [], defaultdict(list)
    for key, event_id, ts, eligible, slots, span in sort_events(make_skewed_events()):
        active = [entry for entry in admissions[key] if ts - entry[0] < span]
        admitted = eligible and len(active) < slots
        expected.append(
            (event_id, admitted, len(active), *(active[0] if active else (None, None)))
        )
        admissions[key] = active + [(ts, event_id)] * admitted
    decisions_df = admission.apply_rate_limit(
        create_literal_df(spark, make_skewed_events(), EVENT_SCHEMA),
        ["key"],
        block_rows,
    )
    assert values(
        decisions_df, "event_id", "admitted", "held", "oldest_at", "oldest_id"
    ) == sorted(expected)


def test_rate_limit_skips_most_blocks_of_a_hot_key(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(admission, "materialize", materialize_spy)
    events_df = spark.range(200_000).selectExpr(
        "'k' key",
        "id event_id",
        "pmod(xxhash64(id), 10000000) at",
        "true eligible",
        "3 slots",
        "1000000L span",
    )
    assert (
        admission.apply_rate_limit(events_df, ["key"], block_rows=128)
        .filter("admitted")
        .count()
        == 30
    )
    expanded_flags = values(materialized_dfs[-1], "wanted")
    assert sum(expanded_flags) < len(expanded_flags) / 10


@pytest.mark.parametrize("block_rows", [4, 1024])
def test_trailing_counts_match_brute_force(spark, block_rows):
    expected, history = [], defaultdict(list)
    for key, event_id, ts, _, _, span in sort_events(make_skewed_events()):
        recent = [prior_ts for prior_ts in history[key] if ts - prior_ts < span]
        expected.append((event_id, ts, len(recent), min(recent, default=None)))
        history[key] = [*recent, ts]
    counts_df = trailing_counts(
        create_literal_df(spark, make_skewed_events(), EVENT_SCHEMA),
        ["key"],
        block_rows,
    )
    assert values(counts_df, "event_id", "at", "recent", "oldest_at") == sorted(
        expected
    )


def test_budget_matches_greedy_allocation(spark):
    rng = random.Random(5)
    runs = {
        "mixed": [rng.randint(1, 150) for _ in range(2000)],
        "equal": [7] * 500 + [2],
        "exact": [100, 1],
        "too_long": [101, 500],
    }
    items = [
        (run, index, cost)
        for run, costs in runs.items()
        for index, cost in enumerate(costs)
    ]
    expected = [
        (run, index, *decision)
        for run, costs in runs.items()
        for index, decision in enumerate(brute_force.spend(costs, 100))
    ]
    decisions_df = apply_budget(
        create_literal_df(spark, items, "run STRING, turn INT, cost INT"), ["run"], 100
    )
    assert values(decisions_df, "run", "turn", "admitted", "remaining") == sorted(
        expected
    )


def test_connected_components_of_chain_star_and_cycles(spark):
    edges = [("tv", node, node + 1) for node in range(100)]
    edges += [("movie", 0, node) for node in range(40)] + [
        ("movie", 90, 91),
        ("movie", 91, 90),
    ]
    edges += [("movie", 95, 95)]
    expected = brute_force.components(
        [((space, src), (space, dst)) for space, src, dst in edges]
    )
    nodes_by_component = defaultdict(set)
    components_df = connected_components(create_literal_df(spark, edges, EDGE_SCHEMA))
    for space, node, component in values(components_df, "space", "node", "component"):
        nodes_by_component[space, component].add((space, node))
    assert set(map(frozenset, nodes_by_component.values())) == set(expected.values())


def test_shortest_distances_break_ties_by_lowest_source_id(spark):
    rng = random.Random(11)
    edges = [("movie", rng.randrange(80), rng.randrange(80)) for _ in range(200)]
    edges += [("tv", 1, 2), ("tv", 2, 1)]
    edges += [("tv", node, node + 1) for node in range(100, 120)]
    edges += [
        ("tv", src, dst) for n in range(200, 500) for src, dst in ((105, n), (n, 105))
    ]
    sources = [("movie", node) for node in (3, 1, 40, 41, 500)] + [("tv", 100)]
    nearest_sources = brute_force.find_nearest_sources(
        [((space, src), (space, dst)) for space, src, dst in edges], sources
    )
    distances_df = shortest_distances(
        create_literal_df(spark, edges, EDGE_SCHEMA),
        create_literal_df(spark, sources, "space STRING, node BIGINT"),
    )
    expected = [
        (*node, hops, source[1]) for node, (hops, source) in nearest_sources.items()
    ]
    assert values(distances_df, "space", "node", "hops", "start") == sorted(expected)


def test_rank_limit_is_applied_before_the_shuffle(spark):
    top_df = first_per_key(
        spark.range(100).selectExpr("id", "id % 2 AS key"), ["key"], "id DESC"
    )
    assert "Partial" in get_physical_plan(top_df).split("Exchange")[1]


def test_salted_join_distributes_hot_key_and_matches_plain_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(9000).selectExpr(
        "id", "CASE id % 10 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 5 END key"
    )
    lookup_df = session.range(5000).selectExpr("id AS key", "-id AS found")
    joined_df = salted_join(df, lookup_df, ["key"], ["id"], hot_key_rows=100)
    assert values(joined_df, "id", "found") == values(
        df.join(lookup_df, "key", "left"), "id", "found"
    )
    partition_counts_df = (
        joined_df.selectExpr("spark_partition_id() AS task", "found")
        .groupBy("task")
        .count()
    )
    assert max(values(partition_counts_df, "count")) < 9000 / 2


@pytest.mark.parametrize("max_bytes", [0, 2**20], ids=["salted", "broadcast"])
def test_stored_table_join_avoids_skew_regardless_of_table_size(
    spark, monkeypatch, max_bytes
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", max_bytes)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(40_000).selectExpr("id", "if(id % 10 = 0, id, 5) AS key")
    lookup_df = materialize(session.range(5000).selectExpr("id AS key", "-id AS found"))
    joined_df = join_stored_table(df, lookup_df, ["key"], ["id"])
    assert values(joined_df, "id", "found") == values(
        df.join(lookup_df, "key", "left"), "id", "found"
    )
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == (max_bytes == 0)
    partition_counts_df = (
        joined_df.selectExpr("spark_partition_id() AS task", "found")
        .groupBy("task")
        .count()
    )
    assert max(values(partition_counts_df, "count")) < 40_000 / 2


@pytest.mark.parametrize("max_bytes", [0, 2**20], ids=["salted", "broadcast"])
def test_replace_and_deduplicate_handle_skewed_key(
    spark, tmp_path, monkeypatch, max_bytes
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", max_bytes)
    id_expr = "CASE WHEN id < 3 THEN id WHEN id < 5 THEN NULL ELSE 7 END AS id"
    stored_df = materialize(
        spark.range(30_000).selectExpr("'tv' media_type", "'2025' year", id_expr)
    )
    spec = declare_table("things", "media_type, year, id BIGINT", PARTITION)
    table = Table(spark, str(tmp_path), spec, lambda: stored_df)

    requested_df = materialize(stored_df.filter("id IN (1, 7)").distinct())
    replaced_df = replace_rows_by_key(
        table, requested_df.filter("id = 7"), requested_df
    )
    assert values(replaced_df, "id") == [None, None, 0, 2, 7]
    duplicates_df = deduplicate_table(table, spec.columns, "id")
    assert values(duplicates_df, "id", "removed") == [(None, 1), (7, 29_994)]
    assert values(table.read(), "id") == [None, 0, 1, 2, 7]


def test_table_size_check_handles_special_characters_in_path(spark, tmp_path):
    path = str(tmp_path / "50% of é")
    spark.range(2).write.parquet(path)
    joined_df = join_stored_table(
        spark.range(4), spark.read.parquet(path), ["id"], ["id"], "inner"
    )
    assert values(joined_df, "id") == [0, 1]


@pytest.mark.parametrize("max_broadcast", [3, 2])
def test_key_filter_keeps_only_matching_rows_regardless_of_key_count(
    spark, max_broadcast
):
    key_filter = KeyFilter(
        create_literal_df(spark, zip([1, 3, 3]), "id BIGINT"), ["id"], max_broadcast
    )
    df = spark.range(8).selectExpr("id AS row", "id % 4 AS id")
    assert values(key_filter.narrow(df, ["row"])) == [(1, 1), (3, 3), (5, 1), (7, 3)]


@pytest.mark.parametrize("max_inlined", [0, 10])
def test_code_names_are_the_same_inlined_and_joined(spark, max_inlined):
    entries = [
        ("land", "BR", "Brasil"),
        ("land", "O'", 'a"\\'),
        ("land", "XX", None),
        ("other", "ZZ", "z"),
    ]
    lookup = CodeNameLookup(
        create_literal_df(spark, entries, "kind STRING, code STRING, name STRING"),
        max_inlined,
    )
    rows = [(1, ["ZZ", "BR", None, "O'", "XX", "BR"]), (2, []), (3, None)]
    resolved_df = lookup.resolve(
        create_literal_df(spark, rows, "id INT, codes ARRAY<STRING>"),
        found=("land", "codes"),
    )
    expected = [
        (1, [None, "Brasil", None, 'a"\\', None, "Brasil"]),
        (2, None),
        (3, None),
    ]
    assert values(resolved_df, "id", "found") == expected


def test_sampled_ranks_are_uniform_ordered_and_deterministic(spark):
    pools_df = spark.range(3000).selectExpr("id", "6 AS pool_size")
    samples = values(
        sample_ranks(pools_df, ["id"], "2", seed=1), "id", "position", "pool_rank"
    )
    pairs = [
        (first[2], second[2]) for first, second in zip(samples[::2], samples[1::2])
    ]
    assert all(first < second for first, second in pairs)
    assert len(set(pairs)) == 15
    assert all(140 < pairs.count(pair) < 260 for pair in set(pairs))
    assert samples == values(
        sample_ranks(pools_df.repartition(5), ["id"], "2", 1),
        "id",
        "position",
        "pool_rank",
    )
    assert samples != values(
        sample_ranks(pools_df, ["id"], "2", seed=2), "id", "position", "pool_rank"
    )


def test_failure_isolation_identifies_failing_items():
    def compute_reciprocals(numbers):
        return [1 / number for number in numbers]

    results, failures = run_with_failure_isolation(compute_reciprocals, [1, 2, 0, 4])
    assert results == [[1, 0.5], [0.25]]
    assert list(failures) == [0]
    with pytest.raises(ZeroDivisionError):
        run_with_failure_isolation(
            compute_reciprocals, [1, 0], blames_items=lambda error: False
        )
