"""Tests for routing texts to detectors and translators, and for trained model accuracy."""

import threading
from itertools import groupby
from operator import itemgetter

import pytest

from marquee.language import resolution
from marquee.language.classifier import TextClassifier
from marquee.language.lexicon import Lexicon
from marquee.language.resolution import OVERVIEW
from marquee.language.services import (
    CharacterBudget,
    ChunkedTranslator,
    BatchTextService,
    SingleTextService,
    detector_with_fallback,
    translator_with_fallback,
)
from marquee.plans.statements import load_statement
from marquee.plans.translation import queries
from marquee.sources.inputs import InputTables
from marquee.sources.schemas import DETAILS, LEXICON, LISTING
from marquee.sources.scratch import create_literal_df
from tests import brute_force
from tests.support import (
    LEXICON_ROWS,
    database,
    fetch_rows,
    make_df,
    get_physical_plan,
    records,
    values,
)

STATE_SCHEMA = """id INT, overview_en STRING, overview_pt STRING, overview_detected_language_pt STRING,
    overview_translation_attempts INT"""


class TextServiceSpy:
    """Text service wrapper that records the non-empty texts it receives."""

    def __init__(self, service):
        self.service = service
        self.asked = []

    def __call__(self, rows, text_columns):
        for column in text_columns.values():
            self.asked += filter(None, values(rows, column))
        return self.service(rows, text_columns)


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon(make_df(spark, LEXICON, LEXICON_ROWS))


@pytest.fixture
def ask(spark):
    def call_service(service, texts) -> dict:
        df = create_literal_df(spark, [(text,) for text in texts], "text STRING")
        return dict(values(service(df, {"answer": "text"}), "text", "answer"))

    return call_service


@pytest.mark.parametrize("max_broadcast", [0, 100], ids=["joined", "broadcast"])
def test_lexicon_detects_and_translates(spark, ask, max_broadcast):
    lexicon = Lexicon(make_df(spark, LEXICON, LEXICON_ROWS), max_broadcast)
    languages = {
        "THE1cat gato": "en",
        "o o cat": "pt",
        "cat hund": "de",
        "cao": None,
        "": None,
        None: None,
    }
    translations = {
        "The Cat,\n2 dogs 🍿 Dog": "o gato,\n2 dogs 🍿 Dog",
        " ": " ",
        None: None,
    }
    assert ask(lexicon.detector(), languages) == languages
    assert ask(lexicon.translator(), translations) == translations


def test_service_error_affects_only_the_failing_text(ask):
    assert ask(
        SingleTextService(lambda text: str(6 // int(text))), ["2", "0", "x"]
    ) == {
        "2": "3",
        "0": None,
        "x": None,
    }


def test_remote_service_calls_run_concurrently(spark):
    def load_model():
        barrier = threading.Barrier(3, timeout=30)
        return lambda texts: [str(barrier.wait())]

    texts_df = create_literal_df(spark, zip("abc"), "text STRING").coalesce(1)
    service = BatchTextService(load_model, texts_per_call=1, calls_at_once=3)
    assert values(service(texts_df, {"answer": "text"}), "answer") == ["0", "1", "2"]


@pytest.mark.parametrize(
    "query",
    [
        queries.retry_stored_translations,
        queries.translate_texts,
        queries.detect_missing_languages,
    ],
)
def test_lexicon_plan_has_no_python_udf_or_shuffle(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert "Python" not in plan and "Exchange" not in plan
    assert "_known_" not in plan


def test_only_failed_texts_reach_the_fallback(lexicon, ask):
    fallback = TextServiceSpy(lexicon.translator("fallback_pt"))
    translator = translator_with_fallback(lexicon.translator(), fallback)
    assert ask(translator, ["cat", "dog", "zebra"]) == {
        "cat": "gato",
        "dog": "cão",
        "zebra": None,
    }
    assert fallback.asked == ["dog", "zebra"]


def test_fallback_budget_is_shared_across_calls(lexicon, ask):
    budget = CharacterBudget(10, [], "text")
    detector = detector_with_fallback(
        lexicon.detector(), SingleTextService(lambda text: "xx"), budget
    )
    first_result = ask(detector, ["cat", "far too long a text", "aaaa", "bbbb", "cccc"])
    assert (first_result["cat"], first_result["far too long a text"]) == ("en", None)
    assert list(first_result.values()).count("xx") == 2
    assert ask(detector, ["ddd", "ee"]) == {"ddd": None, "ee": "xx"}


def test_labelled_rows_skip_detection_unless_redetect_is_set(spark, lexicon):
    df = create_literal_df(
        spark, [("cat", "fr"), ("dog", ""), ("gato", None)], "text STRING, label STRING"
    )
    detector = TextServiceSpy(lexicon.detector())
    filled_df = resolution.detect_languages(df, {"label": "text"}, detector)
    assert values(filled_df) == [("cat", "fr"), ("dog", "en"), ("gato", "pt")]
    assert detector.asked == ["dog", "gato"]
    redetected_df = resolution.detect_languages(
        df, {"label": "text"}, detector, redetect=True
    )
    assert values(redetected_df, "label") == ["en", "en", "pt"]


def test_resolve_translations_updates_text_attempts_and_flags(spark, lexicon):
    stored_rows = [
        (1, "o gato", None, None, None),
        (2, "the cat", "hund", None, 2),
        (3, "cat", "cat", "en", 3),
        (4, "zebra", None, None, 0),
        (5, "dog", "cão", None, 1),
        (6, "", None, None, None),
    ]
    translator = TextServiceSpy(lexicon.translator())
    df = create_literal_df(spark, stored_rows, STATE_SCHEMA)
    resolved_df = resolution.resolve_translations(
        df, [OVERVIEW], lexicon.detector(), translator
    )
    output_columns = (
        OVERVIEW.target,
        OVERVIEW.attempts,
        OVERVIEW.was_translated,
        OVERVIEW.needs_translation,
    )
    assert values(resolved_df, "id", *output_columns) == [
        (1, "o gato", 0, False, False),
        (2, "o gato", 3, True, False),
        (3, "cat", 3, False, True),
        (4, "zebra", 1, False, True),
        (5, "cão", 1, False, False),
        (6, None, 0, False, False),
    ]
    assert translator.asked == ["the cat", "zebra"]


def test_cache_reuses_only_latest_row_when_source_is_unchanged(spark):
    fetched = [
        (1, "a", None),
        (2, "new", None),
        (3, "a", "own"),
        (4, "a", None),
        (5, "a", None),
    ]
    fetched = create_literal_df(
        spark, fetched, "id INT, overview_en STRING, overview_pt STRING"
    )
    stored = [(1, 1, "a", "old"), (2, 1, "a", "x"), (3, 2, "a", "x"), (4, 3, "a", "x")]
    stored += [(5, 4, "a", "x"), (6, 4, "a", "")]
    stored = create_literal_df(
        spark, stored, "row_id INT, id INT, overview_en STRING, overview_pt STRING"
    )

    def get_translations(cache_df):
        df = resolution.reuse_translations(fetched, cache_df, ["id"], [OVERVIEW])
        return [text for _, text in values(df, "id", "overview_pt")]

    assert get_translations(stored) == ["x", None, "own", None, None]
    assert get_translations(stored.drop("overview_pt")) == [
        None,
        None,
        "own",
        None,
        None,
    ]


def test_fallback_budget_matches_greedy_allocation(spark, data_dir):
    pending_rows = fetch_rows(
        database(data_dir),
        f"""SELECT * FROM ({load_statement("stored_text_states")})
        WHERE source != '' AND target_language IS DISTINCT FROM 'pt'
        ORDER BY media_type, year, field_order, row_id""",
    )
    expected = []
    for _, partition_rows in groupby(pending_rows, itemgetter("media_type", "year")):
        texts = [
            (row["row_id"], row["field"], len(row["source"])) for row in partition_rows
        ]
        decisions = brute_force.spend([chars for _, _, chars in texts], 6000)
        expected += [text + decision for text, decision in zip(texts, decisions)]
    decisions_df = queries.fallback_budget(spark, data_dir)
    assert values(
        decisions_df, "row_id", "field", "chars", "admitted", "remaining"
    ) == sorted(expected)
    assert not all(admitted for _, _, _, admitted, _ in expected)


def test_budget_is_per_partition_and_texts_at_max_attempts_are_skipped(spark, scenario):
    scenario.store(
        DETAILS,
        {"row_id": 1, "overview_en": "dog dog", "overview_translation_attempts": 3},
        {"row_id": 2, "overview_en": "the cat", "tagline": "dog"},
        {"row_id": 3, "overview_en": "zebra", "keywords": "o gato"},
        {"row_id": 4, "overview_en": "dog dog"},
        {"row_id": 5, "overview_en": "dog dog", "year": "2024"},
    )
    translated_df = queries.translate_within_budget(spark, scenario.folder, budget=8)
    assert values(
        translated_df, "row_id", "field", "text_pt", "outcome", "remaining"
    ) == [
        (2, "overview", "o gato", "primary", None),
        (2, "tagline", "cão", "fallback", 0),
        (3, "keywords", "o gato", "copy", None),
        (3, "overview", "zebra", "failed", 3),
        (4, "overview", "dog dog", "over_budget", 3),
        (5, "overview", "cão cão", "fallback", 1),
    ]


def test_long_text_is_fully_translated_in_chunks(ask):
    bracket_translator = SingleTextService(
        lambda chunk: None if "?" in chunk else f"[{chunk}]"
    )
    translations = {
        "Short. Text.": "[Short. Text.]",
        "One. Two and three\nfour.": "[One.] [Two and] [three\nfour.]",
        "🍿" * 13: f"[{'🍿' * 12}][🍿]",
        "This part. But this?": None,
    }
    assert (
        ask(ChunkedTranslator(bracket_translator, max_chars=12), translations)
        == translations
    )


def test_model_with_length_limit_receives_chunks(spark, scenario):
    scenario.store(DETAILS, {"id": 1, "overview_en": "First one. Then two."})
    model = SingleTextService(lambda chunk: f"[{chunk}]")
    translated_df = queries.translate_with_model(
        spark, scenario.folder, model, max_chars=12
    )
    assert values(translated_df, "text_pt") == ["[First one.] [Then two.]"]


def test_failed_batch_is_retried_one_text_at_a_time(spark):
    # Stub model that returns the batch size for each text.
    def stub_model(texts):
        if "broken" in texts:
            raise ValueError
        return [str(len(texts))] * len(texts)

    texts_df = create_literal_df(
        spark, zip(["a", "bb", "a", "ccc", "broken", ""]), "text STRING"
    )
    service = BatchTextService(lambda: stub_model, texts_per_call=2)
    results = dict(values(service(texts_df.coalesce(1), {"answer": "text"})))
    assert results == {"a": "2", "bb": "2", "ccc": "1", "broken": None, "": None}


def test_custom_translation_model_is_used(spark, sample_dir):
    translated_df = queries.translate_with_model(
        spark, sample_dir, SingleTextService(lambda text: f"{text}!")
    )
    assert set(
        values(translated_df, "text_pt = concat(source_text, '!')", "translated_by")
    ) == {(True, "model")}


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.85), ("sf0.1", 0.95)])
def test_trained_detector_is_accurate_on_holdout_set(spark, data_root, scale, accuracy):
    rows = records(queries.learn_language_detector(spark, str(data_root / scale)))
    holdout_matches = [
        row["predicted"] == row["label"] for row in rows if row["split"] == "test"
    ]
    assert sum(holdout_matches) / len(holdout_matches) >= accuracy
    assert all((row["predicted"] is None) == (row["split"] == "none") for row in rows)


def test_trained_detector_fills_missing_languages(spark, rough_dir):
    detector = queries.train_language_detector(
        InputTables(spark, rough_dir).read(LISTING)
    )
    detected_df = queries.detect_missing_languages(spark, rough_dir, detector).filter(
        "detected"
    )
    assert (
        {"pt"}
        <= set(values(detected_df, "language"))
        <= {None, *values(detector.labels, "label")}
    )


@pytest.mark.parametrize(("examples", "answer"), [([], None), ([("a b", "x")], "x")])
def test_classifier_handles_zero_or_one_label(spark, ask, examples, answer):
    classifier = TextClassifier(
        create_literal_df(spark, examples, "text STRING, label STRING")
    )
    assert ask(classifier, ["unseen", "12"]) == {"unseen": answer, "12": None}


def test_classifier_keeps_every_label_and_phrase(spark, ask):
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    rare_examples = {str(n).translate(digits_to_letters): str(n) for n in range(1500)}
    examples = [*rare_examples.items(), *[("common", "x")] * 5]
    classifier = TextClassifier(
        create_literal_df(spark, examples, "text STRING, label STRING")
    )
    assert ask(classifier, [*rare_examples, "unseen"]) == rare_examples | {
        "unseen": "x"
    }


def test_undetected_overviews_use_fallback_within_budget(spark, scenario):
    scenario.store(
        LISTING, *({"overview": text} for text in ("cat", "xyz", "far too long"))
    )
    fallback = SingleTextService(lambda text: "xx")
    detected_df = queries.detect_missing_languages(
        spark, scenario.folder, fallback=fallback, budget=5
    )
    assert [row[1] for row in values(detected_df)] == ["en", "xx", None]
