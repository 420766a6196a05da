"""Tests for regex secret detection and Markov classification of unseen keys and identifiers.

All credentials in this module are fake test data.
"""

import random
import re
import string
from hashlib import sha256

import pytest

from marquee.llm.queries import secret_spans
from marquee.llm.secret_scan import (
    find_secrets,
    generate_labelled_samples,
    redact_text,
    train_randomness_model,
)
from marquee.sources.scratch import create_literal_df
from tests.llm.support import (
    index_by_id,
    documents,
    preserves_conflicting_columns,
    make_edge_case_documents,
    uses_python_udf,
)
from tests.support import get_physical_plan, values

SECRET_NAME_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
SECRET_PATTERNS = (
    (
        "assign",
        SECRET_NAME_PATTERN + """["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)
IDENTIFIERS = """
    calculateMonthlyInterestRate MAXIMUM_RETRY_ATTEMPTS_ALLOWED internationalization_support
    AbstractSingletonProxyFactoryBean docs/guides/getting-started-2024 usr/share/doc/python3
    onBeforeUnloadListenerRemoved quarterly-report-2023-11-05-final 12345678901234567890123
    Donaudampfschifffahrtskapitaen pneumonoultramicroscopicsilicovolcanoconiosis
    ------------------------------
""".split()


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    return train_randomness_model(generate_labelled_samples(docs))


def expected_spans(text: str, whole_matches: bool = False) -> list[str]:
    spans = [
        (start, pattern_index, f"{kind}:{start}:{end}")
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
        for start, end in [match.span(0 if whole_matches else group)]
    ]
    return [span for _, _, span in sorted(spans)]


def test_detects_known_secret_formats_in_edge_case_texts(spark, model):
    rng = random.Random(2)
    fragments = ["Token", "API_KEY", "paſſword", "secret", "=", ": ", "'", "😀 "]
    fragments += ["AKIA", "X1" * 6, "ab12" * 4]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    texts.append(f"é {'0f' * 16} " * 5000)
    result = find_secrets(documents(spark, texts), model)
    rows_by_id = index_by_id(result)
    for id, text in enumerate(texts):
        spans = [
            "{kind}:{start}:{end}".format(**span) for span in rows_by_id[id]["secrets"]
        ]
        assert [
            span for span in spans if not span.startswith("random")
        ] == expected_spans(text)
    assert not uses_python_udf(result) and "Exchange" not in get_physical_plan(result)


def test_sample_spans_and_digests_match_with_no_false_positives(
    spark, sample_dir, sample_texts
):
    rows_by_id = index_by_id(secret_spans(spark, sample_dir))
    for id, text in sample_texts.items():
        expected = ",".join(expected_spans(text, whole_matches=True))
        assert rows_by_id[id]["spans"] == expected
        assert rows_by_id[id]["base_sha256"] == sha256(expected.encode()).hexdigest()
        assert all(
            rows_by_id[id][f"n_{kind}"] == expected.count(kind)
            for kind, *_ in SECRET_PATTERNS
        )


def test_reported_assignment_span_starts_at_secret_name(spark, tmp_path):
    expected = {
        f'😀 Token = "{"ab12" * 8}"': "assign:2:43,hex:11:43",
        f"my_api_key:AKIA{'Q7' * 6} secret=short": "assign:3:27,access:11:27",
        "passwd=Zx81kQp0LmN3vB7tR5yW2qJ9": "assign:0:31",
        None: "",
    }
    documents(spark, expected).write.parquet(str(tmp_path / "documents.parquet"))
    assert values(
        secret_spans(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    ) == [
        (id, spans, sha256(spans.encode()).hexdigest())
        for id, spans in enumerate(expected.values())
    ]


def test_detects_held_out_keys_and_ignores_identifiers(spark, model):
    rng = random.Random(4)
    alphabets = (
        string.ascii_letters,
        string.ascii_lowercase,
        string.ascii_uppercase,
        "ABCDEF",
    )
    keys = [
        "".join(rng.choices(alphabet + string.digits, k=rng.randint(24, 48)))
        for alphabet in alphabets * 100
    ]
    rows_by_id = index_by_id(
        find_secrets(
            documents(spark, [f"é {t}." for t in [*IDENTIFIERS, *keys]]), model
        )
    )
    assert [
        name for id, name in enumerate(IDENTIFIERS) if rows_by_id[id]["secrets"]
    ] == []
    detected = [
        rows_by_id[id]["secrets"]
        == [{"start": 2, "end": 2 + len(key), "kind": "random"}]
        for id, key in enumerate(keys, len(IDENTIFIERS))
    ]
    assert sum(detected) >= 0.97 * len(keys)


def test_randomness_scores_follow_training_labels(spark):
    rows = [
        ("xyxy" * 50, True),
        ("xxyy" * 50, False),
        (None, True),
        ("xy", None),
        ("é", False),
    ]
    samples = create_literal_df(spark, rows, "sample STRING, is_random BOOLEAN")
    tokens = create_literal_df(spark, [("xyxyxy",), ("xxxxxx",)], "token STRING")
    scores = dict(
        values(
            tokens, "token", train_randomness_model(samples).score("token") + " AS s"
        )
    )
    assert scores["xxxxxx"] < 0 < scores["xyxyxy"]
    assert not any(train_randomness_model(samples.limit(0)).log_ratios)


def test_training_sample_size_is_bounded(spark):
    samples = generate_labelled_samples(
        documents(spark, ["some words", None] * 20), 5, 3
    )
    assert (
        values(samples.filter("sample != ''"), "is_random")
        == [False] * 15 + [True] * 15
    )


def test_redacts_overlapping_secrets_with_one_placeholder(spark, model):
    texts = [f"😀 token = '{'ab12' * 10}.x' and AKIA{'Q7' * 8}", "nothing here", None]
    scanned_df = find_secrets(documents(spark, texts), model)
    assert values(scanned_df.select("doc_id", redact_text("#").alias("text"))) == [
        (0, "😀 token = '#' and #"),
        (1, "nothing here"),
        (2, None),
    ]


def test_handles_edge_case_rows_and_empty_input(spark, model):
    result = find_secrets(make_edge_case_documents(spark, "passwd=opensesame"), model)
    assert values(result, "secrets.start") == [[]] * 2 + [[7]] * 4
    assert preserves_conflicting_columns(result)
    empty_df = documents(spark, [])
    assert find_secrets(
        empty_df, train_randomness_model(generate_labelled_samples(empty_df))
    ).isEmpty()
