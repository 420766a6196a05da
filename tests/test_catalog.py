"""Tests for the published catalog's contents (using hand-built rows) and its physical plan."""

from datetime import date

import pytest

from marquee.plans.catalog import queries
from marquee.plans.catalog.providers import build_provider_lookup, build_provider_lists
from marquee.plans.catalog.titles import IMAGE_HOST
from marquee.plans.catalog.unify import publish_catalog, build_catalog_lazily
from marquee.plans.run import Run
from marquee.sources.inputs import InputTables
from marquee.sources.schemas import (
    CATALOG,
    DETAILS,
    LISTING,
    NOW_PLAYING,
    OFFERS,
    PROVIDER_REFS,
    REFERENCE_NAMES,
)
from marquee.sources.scratch import create_literal_df
from tests.support import assert_same_rows, make_df, get_physical_plan, records, values

PROVIDER_DIRECTORY_SCHEMA = (
    "provider_name STRING, priority INT, name STRING, logo_url STRING"
)
parametrize_sets_and_bits = pytest.mark.parametrize(
    "max_as_bits", [0, 1024], ids=["sets", "bits"]
)


def make_offers_df(spark, *offers: tuple):
    columns = ("id", "year", "provider_type", "provider_name")
    return make_df(
        spark, OFFERS, [dict(zip(columns, offer), media_type="tv") for offer in offers]
    )


@parametrize_sets_and_bits
def test_provider_lists_use_latest_year_per_group_in_display_order(spark, max_as_bits):
    lookup_rows = [
        ("Sol", 2, "Sol", "sol.png"),
        ("Sol Premium", 0, "Sol", "sol.png"),
        ("Rio", 1, "Rio", ""),
        ("Rio", 5, "Rio", "rio.png"),
    ]
    offers_df = make_offers_df(
        spark,
        *[
            (1, "2025", "flatrate", name)
            for name in ("Rio", "Sol", "Sol", "Sol Premium", None)
        ],
        (1, "2024", "buy", "Sol"),
        (1, "2023", "rent", "Rio"),
        (2, "2024", "flatrate", "Sol"),
        (2, "2025", "flatrate", "Unknown"),
        (2, "2026", "ads", "Sol"),
    )
    provider_lists_df = build_provider_lists(
        offers_df,
        create_literal_df(spark, lookup_rows, PROVIDER_DIRECTORY_SCHEMA),
        max_as_bits,
    )
    assert values(provider_lists_df.drop("media_type")) == [
        (1, "Sol, Rio, Rio", "sol.png, , rio.png", "Sol", "sol.png"),
        (2, None, None, None, None),
    ]


@pytest.mark.parametrize("size", [0, 64, 130])
def test_each_provider_lookup_entry_maps_to_unique_bit(spark, size):
    names = [f"P{index}" for index in range(size)]
    lookup_df = create_literal_df(
        spark,
        [(name, int(name[1:]), name, "") for name in names],
        PROVIDER_DIRECTORY_SCHEMA,
    )
    offers = [(id, "2025", "rent", name) for id, name in enumerate([*names, "Unknown"])]
    provider_lists_df = build_provider_lists(make_offers_df(spark, *offers), lookup_df)
    assert values(provider_lists_df, "id", "rent_buy_providers") == list(
        enumerate([*names, None])
    )


def test_set_and_bitmask_aggregation_produce_same_provider_lists(spark, rough_dir):
    inputs = InputTables(spark, rough_dir)
    offers_df = inputs.read(OFFERS)
    lookup_df = build_provider_lookup(inputs)
    set_based_df = build_provider_lists(offers_df, lookup_df, max_as_bits=0)
    assert_same_rows(
        records(set_based_df), records(build_provider_lists(offers_df, lookup_df))
    )


def test_related_ids_and_titles_are_zipped_to_shorter_list(spark, scenario):
    listing_rows = [
        {"id": 1, "title": " Um "},
        {"id": 2, "title": " "},
        {"id": 3},
        {"id": 4},
    ]
    scenario.store(
        LISTING, *listing_rows, {"id": 9, "media_type": "tv", "title": "Série"}
    )
    scenario.store(
        DETAILS,
        {
            "id": 1,
            "recommended_ids": "01, 2, x, 9, 1",
            "recommended_titles": "a, b, , d, e, f",
        },
        {"id": 2, "recommended_titles": "a, b", "similar_ids": "1"},
        {"id": 3, "similar_ids": "1, 1, 1", "similar_titles": "a, b"},
    )
    assert values(
        queries.title_related_names(spark, scenario.folder).drop("media_type")
    ) == [
        (1, "Um, b, , d, Um", None),
        (2, "a, b", None),
        (3, None, "Um, Um"),
        (4, None, None),
        (9, None, None),
    ]


def test_catalog_joins_all_tables_without_mixing_media_types(spark, scenario):
    movie = {"id": 1, "title": " ", "original_title": "Tide", "genre_ids": [7, 99, 7]}
    movie |= {
        "overview": "In English",
        "overview_detected_language": "en",
        "vote_average": 7.125,
    }
    scenario.store(
        LISTING, movie, {"id": 1, "year": "2024"}, {"id": 1, "media_type": "tv"}
    )
    details = {"id": 1, "processed_date": date(2026, 1, 1), "overview_pt": "Maré"}
    details |= {
        "poster_path_en": "/t.jpg",
        "production_countries_iso": ["ZZ", None, "BR"],
    }
    scenario.store(
        DETAILS, details | {"status": "Released"}, {"id": 1, "status": "Planned"}
    )
    scenario.store(
        OFFERS, {"id": 1, "provider_type": "flatrate", "provider_name": "Sol with Ads"}
    )
    scenario.add(NOW_PLAYING, [{"id": 1}])
    provider = {"provider_id": 1, "media_type": "tv", "provider_name": "Sol with Ads"}
    scenario.add(PROVIDER_REFS, [provider])
    genre = {"row_id": 1, "kind": "genre_tv", "code": "7", "name": "Drama"}
    country = {"row_id": 2, "kind": "country", "code": "BR", "name_pt": "Brasil"}
    scenario.add(REFERENCE_NAMES, [genre, country])

    rows = records(queries.unified_catalog(spark, scenario.folder))
    actual = [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]
    expected_movie = {
        "id": 1,
        "media_type": "movie",
        "year": "2025",
        "title": "Tide",
        "original_title": "Tide",
        "overview": "Maré",
        "genre_ids": [7, 99, 7],
        "genre_names": "Drama, Drama",
        "poster_url": f"{IMAGE_HOST}/w342/t.jpg",
        "vote_average": 7.13,
        "title_status": "Lançado",
        "production_countries": "ZZ, Brasil",
        "streaming_providers": "Sol",
        "streaming_provider_logos": "",
        "in_theaters": True,
    }
    expected_series = {
        "id": 1,
        "media_type": "tv",
        "year": "2025",
        "in_theaters": False,
    }
    assert_same_rows(actual, [expected_movie, expected_series])


def test_empty_result_does_not_overwrite_published_catalog(spark, scenario):
    warehouse = Run.isolated(spark, scenario.folder).warehouse
    published_df = make_df(
        spark, CATALOG, [{"id": 1, "media_type": "tv", "year": "2025"}]
    )
    warehouse.table(CATALOG).overwrite(published_df)
    assert not publish_catalog(warehouse)
    assert values(warehouse.read(CATALOG), "id") == [1]


@pytest.fixture(scope="module")
def catalog(spark, sample_dir):
    return queries.unified_catalog(spark, sample_dir)


def test_plan_has_no_cross_join_python_udf_or_single_partition(catalog):
    plan = get_physical_plan(catalog)
    for operator in ("CartesianProduct", "NestedLoopJoin", "Python", "SinglePartition"):
        assert operator not in plan


def test_listing_and_details_are_ranked_once_and_offers_scanned_once(catalog):
    plan = get_physical_plan(catalog)
    scan_counts = [
        plan.count(f"{table.name}.parquet") for table in (LISTING, DETAILS, OFFERS)
    ]
    assert scan_counts == [0, 0, 1]
    assert "Window" not in plan


def test_lazy_catalog_supports_column_pruning_and_predicate_pushdown(spark, sample_dir):
    catalog_df = build_catalog_lazily(InputTables(spark, sample_dir))
    plan = get_physical_plan(
        catalog_df.filter("media_type = 'tv'").selectExpr("title", "director")
    )
    assert OFFERS.name not in plan
    assert "overview" not in plan
    pushed_filters = [
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    ]
    assert len(pushed_filters) == 2
    assert all("EqualTo(media_type,tv)" in line for line in pushed_filters)
