"""Tests for filter validation, candidate pools, sampling, and parsing and generating reasons."""

import json
import re
from collections import defaultdict

import duckdb
import pytest

from marquee.language.services import SingleTextService
from marquee.plans.cards import shaping
from marquee.plans.run import DEFAULT_RUN_DATE
from marquee.plans.search import pools, queries, recommend, wishes
from marquee.plans.search.answers import run_wish_searches
from marquee.plans.search.conditions import InvalidFilter
from marquee.plans.statements import load_statement
from marquee.sources.schemas import APP_REQUESTS, CATALOG, LISTING
from marquee.sources.scratch import materialize, create_literal_df
from tests.support import NOON, database, make_df, values

RUNTIME_ERROR_FILTERS = [
    "date_format(air_date, '%Y') = '2020'",
    "title > 5",
    "title LIKE '%a!b%' ESCAPE '!'",
]


@pytest.fixture(scope="module")
def catalog(spark):
    titles = [
        {"id": 1, "title": "It's ${a}", "popularity": 3.0, "origin_country": ["BR"]},
        {"id": 2, "title": "AÇÃO\\", "popularity": 2.0, "genre_names": "Drama, Terror"},
        {"id": 3, "title": "table -- reflect", "air_date": "2020-01-02"},
    ]
    movie_defaults = {"media_type": "movie", "year": "2020", "in_theaters": False}
    return materialize(
        make_df(spark, CATALOG, [movie_defaults | title for title in titles])
    )


def add_search_requests(scenario, column: str, texts: list, **fields) -> None:
    defaults = {"client_ip": "local", "kind": "search", "ts": NOON, **fields}
    scenario.add(
        APP_REQUESTS,
        [defaults | {"request_id": id, column: text} for id, text in enumerate(texts)],
    )


@pytest.mark.parametrize(
    ("text", "ids"),
    [
        ("title = 'It''s ${a}'", [1]),
        ("lower(\"title\") LIKE '%ação\\'", [2]),
        ("contains(origin_country, 'BR') OR contains(LOWER(Title), 'ção')", [1, 2]),
        ("title /* it's ( */ LIKE '%table -- reflect' -- the end", [3]),
    ],
)
def test_filters_follow_standard_sql(catalog, text, ids):
    assert values(pools.search(catalog, text), "id") == ids


@pytest.mark.parametrize(
    "text",
    # Synthetic malformed and malicious filters.
    [
        "id = 1; id = 2",
        "mood = 'calm'",
        "id = 1) OR (true",
        "id = 1 alias",
        "title",
        "count(*) > 0",
        "title = 'open",
        "java_method('java.lang.System', 'getenv', 'HOME') != ''",
        "\"reflect\"('java.lang.System', 'getenv', 'HOME') != ''",
        "/* ' */ reflect('java.lang.System', 'getenv', 'HOME') != '' /* ' */",
        "id IN (FROM range(3))",
        "_lower_title = 'a'",
        "id < ${spark.sql.shuffle.partitions}",
        *RUNTIME_ERROR_FILTERS,
    ],
)
def test_rejects_filters_that_are_not_valid_catalog_predicates(catalog, text):
    with pytest.raises(InvalidFilter):
        pools.search(catalog, text)


def test_limit_is_clamped():
    assert [pools.pool_size(limit) for limit in (-2, 1, 5, 10, 50)] == [
        3,
        3,
        15,
        30,
        30,
    ]


def test_filter_runtime_error_does_not_affect_other_filters(spark, catalog):
    filter_texts = ["id > 1", "title > 5", "id = 1", "mood", "id < 0"]
    filters_df = create_literal_df(
        spark, [(text,) for text in filter_texts], "filter_text STRING"
    )
    candidate_pools = pools.build_candidate_pools(
        catalog, filters_df, filters_per_pass=3
    )
    assert values(candidate_pools.titles, "filter_text", "id") == [
        ("id = 1", 1),
        ("id > 1", 2),
        ("id > 1", 3),
    ]
    assert values(candidate_pools.invalid, "filter_text") == ["mood", "title > 5"]


def test_catalog_read_error_is_not_reported_as_invalid_filter(spark, tmp_path):
    # Deliberately corrupt test file.
    (tmp_path / "part-0.parquet").write_text("not a Parquet file")
    catalog_df = spark.read.schema(CATALOG.ddl).parquet(str(tmp_path))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        pools.build_candidate_pools(
            catalog_df, create_literal_df(spark, [("id = 1",)], "filter_text STRING")
        )


def test_single_search_returns_cards_with_requested_genre_first(catalog):
    cards_df = recommend.recommend(
        catalog, "lower(genre_names) LIKE '%terror%'", DEFAULT_RUN_DATE
    )
    assert values(cards_df, "genre_badges.name", "genre_badges.highlighted") == [
        (["Terror", "Drama"], [True, False])
    ]


def test_recommendation_job_writes_complete_cards(scenario, catalog):
    add_search_requests(scenario, "where_clause", ["lower(genre_names) LIKE '%drama%'"])
    recommend.run_recommendations(scenario.run(), catalog)
    stored_df = scenario.spark.read.parquet(
        str(scenario.warehouse_path / "recommendations")
    )
    card_columns = (
        "genres",
        "meta_line",
        "highlighted_genres",
        "highlighted_providers",
    )
    assert values(stored_df, *card_columns) == [
        (["Drama", "Terror"], "Filme · (2020)", ["drama"], [])
    ]


def test_search_pool_samples_are_ordered_and_unbiased(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    ranked_pools = database(data_dir).sql(
        f"""SELECT media_type, year, list(id ORDER BY popularity DESC NULLS LAST, id)[:30]
        FROM ({load_statement("current_titles")}) GROUP BY ALL"""
    )
    samples = defaultdict(list)
    for media_type, year, *row in values(queries.sample_search_pools(spark, data_dir)):
        samples[media_type, year].append(tuple(row))
    full_pool_ranks = []
    for media_type, year, pool in ranked_pools.fetchall():
        ranks = sorted({rank for _, _, rank, _ in samples[media_type, year]})
        assert len(ranks) == min(15, len(pool))
        expected = [
            (position, len(pool), rank, pool[rank - 1])
            for position, rank in enumerate(ranks)
        ]
        assert samples[media_type, year] == expected
        full_pool_ranks += ranks if len(pool) == 30 else []
    assert abs(sum(full_pool_ranks) / len(full_pool_ranks) - 15.5) < 1.5


def test_wish_search_uses_custom_writers_and_reports_invalid_filters(
    spark, scenario, catalog
):
    # Stub models: one echoes the wish, the other returns a reason for the last title only.
    def explain_last_title(prompt: str) -> str:
        wish, titles = prompt.split("Wish: ")[1].split("\nTitles: ")
        return json.dumps([{"id": json.loads(titles)[-1]["id"], "reason": wish}])

    echo_model = SingleTextService(
        lambda prompt: prompt.split("Wish: ")[1].replace("silence", "")
    )
    texts = ["id > 1", "drop it", "mood = 1", "silence"]
    requests_df = create_literal_df(
        spark, enumerate(texts), "request_id BIGINT, wish STRING"
    )
    writer = wishes.build_llm_filter_writer(echo_model)
    results = run_wish_searches(
        scenario.run(),
        requests_df,
        catalog,
        writer,
        SingleTextService(explain_last_title),
    )
    verdicts = values(results.wishes, "request_id", "verdict")
    assert verdicts == list(enumerate(["accepted", "keyword", "invalid", "empty"]))
    assert values(results.cards, "request_id", "id", "genres", "reason") == [
        (0, 2, ["Drama", "Terror"], ""),
        (0, 3, [], "id > 1"),
    ]


def test_card_is_built_once_for_wishes_sharing_a_filter(
    spark, scenario, catalog, monkeypatch
):
    title_counts = []

    def cards_spy(titles_df, *args):
        title_counts.append(titles_df.count())
        return shaping.cards(titles_df, *args)

    monkeypatch.setattr("marquee.plans.search.answers.cards", cards_spy)
    writer = SingleTextService(lambda wish: " lower(genre_names) LIKE '%terror%' ")
    requests_df = create_literal_df(
        spark, enumerate("abcabc"), "request_id BIGINT, wish STRING"
    )
    results = run_wish_searches(scenario.run(), requests_df, catalog, writer)
    assert title_counts == [1]
    assert values(
        results.cards, "request_id", "meta_line", "reason", "highlighted_genres"
    ) == [
        (id, "Filme · (2020)", "Filme de terror, de 2020.", ["terror"])
        for id in range(6)
    ]


def test_trained_filter_writer_handles_negation_and_keeps_both_range_bounds(
    spark, scenario
):
    horror_filter = "lower(genre_names) LIKE '%terror%'"
    default_filter = wishes.DEFAULT_CONDITION
    no_horror_filter = horror_filter.replace("LIKE", "NOT LIKE")
    logged_filters = {
        "terror": horror_filter,
        "anos noventa": "year >= '1990' AND year <= '1999'",
        "antigos": "year < '1960'",
        "calmo": "mood = 'calm'",
    }
    training_pairs = [*logged_filters.items()] * 9 + [*logged_filters.items()][:2]
    defaults = {"client_ip": "local", "kind": "search", "ts": NOON}
    scenario.add(
        APP_REQUESTS,
        [
            defaults
            | {"request_id": id, "preference": wish, "where_clause": filter_text}
            for id, (wish, filter_text) in enumerate(training_pairs)
        ],
    )
    expected = {
        "terror calmo": f"{horror_filter} AND {default_filter}",
        "algo sem terror cósmico": f"{no_horror_filter} AND {default_filter}",
        "terror, mas sem terror": f"{no_horror_filter} AND {default_filter}",
        "antigos dos anos noventa": f"{default_filter} AND year <= '1999' AND year >= '1990'",
    }
    writer = wishes.train_filter_writer(scenario.run().inputs.read(APP_REQUESTS))
    filters_df = writer(
        create_literal_df(spark, zip(expected), "wish STRING"), {"filter": "wish"}
    )
    assert dict(values(filters_df, "wish", "filter")) == expected
