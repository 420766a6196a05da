"""Test rate limits and the filter cache against a sequential replay and at expiry boundaries."""

import hashlib
from datetime import timedelta

from marquee.plans.usage import cache, limits, queries
from marquee.sources.schemas import APP_REQUESTS
from tests import brute_force
from tests.support import (
    NOON,
    assert_same_rows,
    database,
    fetch_rows,
    make_df,
    records,
    values,
)


def make_request_log(spark, kind: str, *offset_seconds: float):
    """Build synthetic requests for one client at the given offsets in seconds from noon."""
    request = {
        "client_ip": "local",
        "kind": kind,
        "preference": "terror",
        "where_clause": "true",
    }
    times = enumerate(NOON + timedelta(seconds=offset) for offset in offset_seconds)
    return make_df(
        spark,
        APP_REQUESTS,
        [request | {"request_id": id, "ts": ts} for id, ts in times],
    )


def test_rate_limit_decisions_match_sequential_replay(spark, data_dir):
    expected = brute_force.rate_limit_decisions(
        fetch_rows(database(data_dir), "FROM app_requests")
    )
    for decision in expected:
        del decision["ts"]
    assert_same_rows(records(queries.rate_limit_decisions(spark, data_dir)), expected)
    assert not all(decision["admitted"] for decision in expected)


def test_cache_hits_match_sequential_replay(spark, data_dir):
    searches = fetch_rows(
        database(data_dir),
        "FROM app_requests WHERE kind = 'search' AND preference NOT NULL",
    )
    entries, expected = {}, []
    for search in brute_force.deduplicate_and_sort_requests(searches):
        key = hashlib.md5(
            search["preference"][:150].strip().lower().encode()
        ).hexdigest()
        is_hit = key in entries and search["ts"] - entries[key]["ts"] <= timedelta(
            hours=1
        )
        expected.append(
            (
                search["request_id"],
                key,
                is_hit,
                entries[key]["request_id"] if is_hit else None,
            )
        )
        if not is_hit and search["where_clause"] is not None:
            entries[key] = search
    assert values(queries.preference_cache_hits(spark, data_dir)) == sorted(expected)
    assert any(is_hit for _, _, is_hit, _ in expected)


def test_request_expires_after_exactly_one_window(spark):
    requests_df = make_request_log(spark, "reset_code", 0, 59.999999, 60)
    assert values(
        limits.evaluate_rate_limits(requests_df), "request_id", "wait_seconds"
    ) == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]
    counts = values(
        limits.compute_window_counts(requests_df), "request_id", "recent", "expires_in"
    )
    assert counts == [(0, 0, 0), (1, 1, 1), (2, 1, 60)]


def test_cache_ttl_is_inclusive_and_not_refreshed_on_hit(spark):
    hits_df = cache.compute_cache_hits(
        make_request_log(spark, "search", 0, 3600, 3600.000001)
    )
    assert values(hits_df, "request_id", "cached_request_id") == [
        (0, None),
        (1, 0),
        (2, None),
    ]
