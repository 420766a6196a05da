"""Unit tests for the SQL expression builders, including edge cases."""

from datetime import date, datetime

import pytest

from marquee.functions import dates, lists, providers, text
from marquee.functions.json import explode_json_object, is_json_object, json_value
from marquee.functions.sql import literal, is_in, map_codes_to_labels
from marquee.sources.scratch import create_literal_df
from tests.support import values

TODAY = date(2026, 1, 1)

VALID_JSON_OBJECTS = [
    "{}",
    ' {"a": [1, {"b": null}]}\n',
    '{"a": 1, "a": 2}',
    '{"a": "]}"}',
]
# Synthetic inputs: deliberately malformed JSON, and valid JSON that is not an object.
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "[{}]",
    '"x"',
    '""',
    '{"a": 1',
    '{"a": 1} x',
    "{}{}",
    "{},{}",
]
INVALID_JSON_OBJECTS += [
    "{}]",
    "{}}",
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 1,}',
    '{"a": 01}',
    '{"a": "x\ny"}',
]
INVALID_JSON_OBJECTS += [
    '{"a": {"b": [1 2]}}',
    '{"a": {"b": [tru]}}',
    '{"a": {"b": [',
    "{}]}",
]
INVALID_JSON_OBJECTS += [
    '{"n":1}],"x":[1',
    '{}],"items":[{}',
    '{},{"__end_of_text__":true}]',
]
VALID_JSON_OBJECTS += ['{"__end_of_text__": true}']


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on ``x`` maps each ``cases`` key to its value."""

    def assert_expression(
        expression: str, cases: dict, input_type: str = "STRING"
    ) -> None:
        df = spark.createDataFrame(
            [(case,) for case in cases], f"x {input_type}"
        ).coalesce(1)
        assert (
            dict(zip(cases, (row[0] for row in df.selectExpr(expression).collect())))
            == cases
        )

    return assert_expression


def test_literals_round_trip(spark):
    literal_values = [
        "it's",
        "back\\slash\\",
        "${spark.master}",
        "\\'; --",
        "%_\n\t🍿",
        "",
        7,
        True,
        TODAY,
    ]
    assert (
        list(spark.range(1).selectExpr(*map(literal, literal_values)).first())
        == literal_values
    )


def test_label_mapping_and_membership(check):
    check(
        map_codes_to_labels("x", {"Ended": "Encerrada"}),
        {"Ended": "Encerrada", "ended": "ended", None: None},
    )
    check(map_codes_to_labels("x", {}), {"a": "a"})
    check(is_in("x", []), {"a": False})


def test_json_validation_is_strict(check):
    check(
        is_json_object("x"),
        dict.fromkeys(VALID_JSON_OBJECTS, True)
        | dict.fromkeys(INVALID_JSON_OBJECTS, False),
    )
    check(json_value("x"), {"[1]": "[1]", "[1] x": None, "1,2": None, "[1]]": None})


def test_valid_json_objects_are_parsed_despite_field_type_mismatch(spark):
    n_by_json = {'{"a": {"b": [1]}, "n": 1}': 1, '{"a": {"b": "x"}, "n": 2}': 2}
    json_df = create_literal_df(
        spark,
        [
            (payload,)
            for payload in [*VALID_JSON_OBJECTS, *INVALID_JSON_OBJECTS, *n_by_json]
        ],
        "x STRING",
    )
    fields_expr = explode_json_object("x", "a STRUCT<b ARRAY<INT>>, n INT")
    parsed_df = json_df.selectExpr("x", f"{fields_expr} AS fields")
    assert (
        dict(values(parsed_df, "x", "fields.n"))
        == dict.fromkeys(VALID_JSON_OBJECTS) | n_by_json
    )


def test_strip_removes_unicode_whitespace(check):
    padded = "\N{NO-BREAK SPACE}\t a b\n\N{IDEOGRAPHIC SPACE}"
    check(text.strip("x"), {padded: "a b", "\n": "", "é": "é", None: None})


def test_trim_or_default_returns_first_non_blank_value(check):
    check(
        text.trim_or_default("x", "NULL", "'other'"),
        {" a ": "a", "\ta": "\ta", " ": "other", None: "other"},
    )


def test_digits_to_number_accepts_only_digits(check):
    invalid_inputs = ["", "-1", "+1", " 1", "1\n", "1.0", "None", "9" * 30, None]
    check(text.digits_to_number("x"), {"007": 7} | dict.fromkeys(invalid_inputs))


def test_tokenization_and_ngrams(check):
    check(
        text.words("x"),
        {"Ação2GO e\N{COMBINING ACUTE ACCENT}s": ["ação", "go", "e", "s"], "1": []},
    )
    check(text.word_ngrams("x", 2), {"A b, c": ["a", "b", "c", "a b", "b c"], "": []})


def test_list_expressions(check):
    array_type = "ARRAY<STRING>"
    check(
        lists.join_names("x"),
        {("a", None, "", " b"): "a,  b", ("",): None, None: None},
        array_type,
    )
    check(
        lists.non_empty_codes("x"),
        {("a", None, ""): ["a"], (None,): None, (): None},
        array_type,
    )
    check(
        lists.join_aligned("x"),
        {(None, "a", None): ", a, ", (None,): "", (): None},
        array_type,
    )
    check(lists.split_stripped("x"), {"a ,, b": ["a", "", "b"], None: []})


def test_month_label(check):
    valid_cases = dict.fromkeys(["1980-05-23", "1980-05", "1980-05-99"], "Mai de 1980")
    check(
        dates.format_month_label("x"),
        valid_cases | dict.fromkeys(["1980", "1980-13-01", "1980-055", "", None]),
    )


def test_adaptive_date_format_switches_after_ninety_days(check):
    within_window = {"2026-04-01": "01/04", "2025-10-03": "03/10"}
    outside_window = {"2026-04-02": "Abr de 2026", "2025-10-02": "Out de 2025"}
    invalid_dates = dict.fromkeys(
        ["2026-02-30", "2026-01", "2026-1-1", " 2026-01-05", None]
    )
    check(
        dates.format_adaptive_date("x", TODAY),
        within_window | outside_window | invalid_dates,
    )
    check(
        dates.format_upcoming_date("x", TODAY),
        {"2026-01-01": None, "2026-01-02": "02/01"},
    )


def test_microseconds_round_trip(check):
    timestamp = datetime(2026, 3, 8, 2, 30, 0, 999_999)
    check(
        dates.from_epoch_micros(dates.epoch_micros("x")),
        {timestamp: timestamp},
        "TIMESTAMP_NTZ",
    )


def test_canonical_provider_name(check):
    cases = {
        " Rio Amazon Channels\n": "Rio",
        "Rio apple tv channel": "Rio",
        "Rio Plus Premium": "Rio",
        "Rio Standard with Ads": "Rio",
        "Rio Premium with Ads": "Rio Premium",
        "Premium": "Premium",
        "Sol Plus Amazon Channel": "Sol+",
        "sol plus": "sol plus",
    }
    check(providers.canonical_name("x", {"Sol Plus": "Sol+"}), cases)


def test_regional_priority(check):
    null_cases = dict.fromkeys(
        ['{"US": 1}', '{"BR": "x"}', '{"BR": 3', "[3]", "", None]
    )
    check(providers.regional_priority("x"), {'{"US": 1, "BR": 0}': 0} | null_cases)
