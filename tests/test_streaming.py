"""Test that streaming results are independent of batching, row order and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marquee.plans.statements import load_statement
from marquee.sources import schemas
from marquee.sources.scratch import get_scratch_dir
from marquee.sources.tables import Table
from marquee.streaming import catalog, counters, queries, requests, responses
from tests import brute_force
from tests.support import (
    assert_same_rows,
    database,
    fetch_rows,
    list_data_files,
    records,
    values,
)


def table_reader(spec):
    return lambda warehouse: warehouse.read(spec)


# Query name -> (streaming job, source table, static tables, result reader).
STREAMS = {
    "stream_discover_ingest": (
        responses.follow_listing,
        schemas.LISTING_PAGES,
        [],
        table_reader(responses.LIVE_LISTING),
    ),
    "stream_details_upsert": (
        responses.follow_details,
        schemas.DETAIL_RESPONSES,
        [schemas.DETAILS],
        responses.live_details,
    ),
    "stream_offers_replace": (
        responses.follow_offers,
        schemas.OFFER_RESPONSES,
        [schemas.OFFERS],
        responses.live_offers,
    ),
    "stream_weekly_changes": (
        counters.follow_weekly_changes,
        schemas.LISTING_PAGES,
        [schemas.LISTING],
        table_reader(counters.WEEKLY_CHANGES),
    ),
    "stream_quality_metrics": (
        counters.follow_offer_metrics,
        schemas.OFFERS,
        [],
        table_reader(counters.OFFER_METRICS),
    ),
    "stream_rate_limits": (
        requests.follow_rate_limits,
        schemas.APP_REQUESTS,
        [],
        requests.CLIENT_TOTALS.current,
    ),
}


def expected_rows(query_name: str, data_dir: str) -> list[dict]:
    if query_name == "stream_rate_limits":
        return brute_force.client_totals(
            fetch_rows(database(data_dir), "FROM app_requests")
        )
    return fetch_rows(database(data_dir), load_statement(query_name))


def run_stream(scenario, stream_job, *sources):
    run = scenario.run()
    stream_job(run, *map(run.inputs.stream, sources))
    return run.warehouse


@pytest.mark.parametrize("name", STREAMS)
def test_recovers_from_post_write_crash_with_shuffled_batches(
    scenario, rough_dir, monkeypatch, name
):
    stream_job, source, static_tables, read_result = STREAMS[name]
    for spec in static_tables:
        scenario.add(spec, pq.read_table(f"{rough_dir}/{spec.name}.parquet"))
    rows = pq.read_table(f"{rough_dir}/{source.name}.parquet")
    shuffled_indices = random.Random(1).sample(range(len(rows)), len(rows))
    scenario.add(source, rows.take(shuffled_indices[::2]))
    run_stream(scenario, stream_job, source)

    def inject_crash_after(write):
        def write_and_crash(table, *args, **kwargs):
            write(table, *args, **kwargs)
            raise ConnectionError

        return write_and_crash

    scenario.add(source, rows.take(shuffled_indices[1::2]))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ConnectionError"
    ):
        for method in ("replace_partitions", "append"):
            patch.setattr(Table, method, inject_crash_after(getattr(Table, method)))
        run_stream(scenario, stream_job, source)

    expected = expected_rows(name, rough_dir)
    result_df = read_result(run_stream(scenario, stream_job, source))
    assert_same_rows(records(result_df.selectExpr(*expected[0])), expected)


def test_rate_limit_totals_in_one_batch(spark, sample_dir):
    totals_df = queries.stream_rate_limits(spark, sample_dir)
    assert_same_rows(
        records(totals_df), expected_rows("stream_rate_limits", sample_dir)
    )


def test_empty_refetched_page_clears_only_its_year_partition(scenario):
    scenario.list_page(1)
    scenario.list_page(2, year="2024")
    run_stream(scenario, responses.follow_listing, schemas.LISTING_PAGES)
    files_2024 = {
        name for name in list_data_files(scenario.warehouse_path) if "year=2024" in name
    }
    scenario.list_page(minute=1)
    warehouse = run_stream(scenario, responses.follow_listing, schemas.LISTING_PAGES)
    assert values(warehouse.read(responses.LIVE_LISTING), "id") == [2]
    assert files_2024 <= list_data_files(scenario.warehouse_path)


def test_late_response_does_not_restore_deleted_offers(scenario):
    scenario.store(schemas.OFFERS, {"id": 1, "provider_id": 10}, {"id": 2})
    scenario.offer(1, minute=5)
    run_stream(scenario, responses.follow_offers, schemas.OFFER_RESPONSES)
    scenario.offer(1, 11, minute=4)
    warehouse = run_stream(scenario, responses.follow_offers, schemas.OFFER_RESPONSES)
    assert values(responses.live_offers(warehouse), "id") == [2]


def test_stream_cleans_up_scratch_files(spark, scenario):
    scenario.offer(1, 10)
    files_before = list_data_files(Path(get_scratch_dir(spark)))
    warehouse = run_stream(scenario, responses.follow_offers, schemas.OFFER_RESPONSES)
    assert list_data_files(Path(get_scratch_dir(spark))) == files_before
    assert values(responses.live_offers(warehouse), "provider_id") == [10]


def test_returns_stored_rows_before_first_response(spark, scenario):
    for table in (schemas.LISTING, schemas.DETAILS, schemas.OFFERS):
        scenario.store(table, {"id": 1})
    for query in (queries.stream_details_upsert, queries.stream_offers_replace):
        assert values(query(spark, scenario.folder), "id") == [1]
    assert values(responses.live_offers(scenario.run().warehouse), "id") == [1]


def test_batch_writes_only_updated_titles_and_compaction_preserves_rows(scenario):
    def run_catalog_stream():
        sources = (schemas.DETAIL_RESPONSES, schemas.OFFER_RESPONSES)
        return run_stream(scenario, catalog.follow_catalog, *sources)

    for table in (schemas.LISTING, schemas.DETAILS, schemas.OFFERS):
        scenario.store(table, *({"id": id} for id in range(500)))
    provider = {"provider_id": 8, "media_type": "tv", "provider_name": "P8"}
    scenario.add(schemas.PROVIDER_REFS, [provider])
    assert catalog.read_live_catalog(run_catalog_stream()).count() == 500

    files_before = list_data_files(scenario.warehouse_path)
    body = {"release_date": "1999", "overview": "the cat"}
    scenario.respond(schemas.DETAIL_RESPONSES, body, id=3)
    scenario.offer(3, 8)
    warehouse = run_catalog_stream()
    new_files = list_data_files(scenario.warehouse_path) ^ files_before
    assert (
        sum(pq.read_metadata(scenario.warehouse_path / f).num_rows for f in new_files)
        == 3
    )

    columns = ("id", "overview", "streaming_providers")
    expected = [
        (id, "o gato", "P8") if id == 3 else (id, None, None) for id in range(500)
    ]
    assert values(catalog.read_live_catalog(warehouse), *columns) == expected
    responses.STREAMED_OFFERS.compact(warehouse)
    catalog.rebuild_live_catalog(warehouse)
    assert values(warehouse.read(catalog.LIVE_CATALOG.spec), *columns) == expected
