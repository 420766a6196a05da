"""Quality metrics match a reference implementation, and boilerplate is detected per host."""

import re
from collections import Counter

from pyspark.sql.functions import lit

from marquee.llm.quality import QualityRules, apply_quality_rules
from marquee.llm.queries import document_quality
from marquee.sources.scratch import create_literal_df
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    index_by_id,
    documents,
    preserves_conflicting_columns,
    make_edge_case_documents,
    generate_words,
    uses_python_udf,
)
from tests.support import values

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def expected_metrics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def generate_sentence(seed: int, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def test_metrics_match_reference_for_edge_case_texts(spark):
    eight_words = generate_sentence(0, 8)
    texts = [
        None,
        " \t\n\n",
        "a " * 8,
        "a " * 9,
        f"{eight_words} x {eight_words}\n{eight_words.upper()}",
        "<😀> |\x0b#\r\nline\n\nline\n \n \nline ",
        f"{generate_sentence(1, 15)} {generate_sentence(2, 70)} {generate_sentence(1, 15)}",
        f"{generate_sentence(1, 15)} {generate_sentence(2, 69)} {generate_sentence(1, 15)}",
        f"{generate_sentence(3, 60_000)}\n{generate_sentence(3, 500)}",
    ]
    result = apply_quality_rules(documents(spark, texts).withColumn("source", lit("s")))
    expected = [(id, *expected_metrics(text or "")) for id, text in enumerate(texts)]
    assert values(result, "doc_id", *METRIC_COLUMNS) == expected
    assert not uses_python_udf(result)


def test_sample_metrics_match_reference(spark, sample_dir, sample_texts):
    rows_by_id = index_by_id(document_quality(spark, sample_dir))
    for id, text in sample_texts.items():
        assert tuple(
            rows_by_id[id][name] for name in METRIC_COLUMNS
        ) == expected_metrics(text)
    kept_flags = [row["kept"] for row in rows_by_id.values() if not row["base_failed"]]
    assert (
        sum(row["kept"] for row in rows_by_id.values())
        == sum(kept_flags)
        > 0.98 * len(kept_flags)
    )


def test_removes_boilerplate_lines_and_rejects_documents_with_too_little_text_left(
    spark,
):
    banner = generate_sentence(0, 12)
    rows = [
        (0, f"{banner} page 1\n{generate_sentence(1, 90)}\n\n{banner} page 22", "a"),
        (1, f"{generate_sentence(2, 30)}\n  {banner.upper()}\tPage  3\r", "a"),
        (2, f"{banner} page 4\n{generate_sentence(3, 19)}", "a"),
        (
            3,
            f"{banner} page 5\n{generate_sentence(4, 19)}\n{banner} page 5\n{generate_sentence(7, 60)}",
            "b",
        ),
        (4, f"{banner} page 6\n{generate_sentence(5, 19)}", "b"),
        *((id, generate_sentence(6, 25), "a") for id in range(5, 9)),
    ]
    docs = create_literal_df(spark, rows, f"{DOCUMENT_SCHEMA}, host STRING")
    rows_by_id = index_by_id(
        apply_quality_rules(docs, "host", QualityRules(max_line_docs=2))
    )
    assert [rows_by_id[id]["n_removed_words"] for id in range(9)] == [
        28,
        14,
        14,
        0,
        0,
        0,
        0,
        0,
        0,
    ]
    assert [id for id in rows_by_id if not rows_by_id[id]["kept"]] == [2]
    assert rows_by_id[0]["clean_text"] == f"{generate_sentence(1, 90)}\n"
    assert rows_by_id[3]["clean_text"] == rows[3][1]

    lenient_df = apply_quality_rules(
        docs, "host", QualityRules(max_line_docs=2, max_line_share=0.75)
    )
    assert set(values(lenient_df, "n_removed_lines")) == {0}


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark, generate_sentence(0, 30)).withColumn(
        "source", lit(None).cast("string")
    )
    result = apply_quality_rules(docs, rules=QualityRules(max_line_docs=1))
    expected = [(None, True), (1, True), (1, True), (2, True), (3, False), (4, False)]
    assert values(result, "doc_id", "kept") == expected
    assert preserves_conflicting_columns(result)
    stripped_df = apply_quality_rules(docs, rules=QualityRules(max_line_docs=0))
    assert values(stripped_df, "n_removed_words") == [0, 0, 30, 30, 30, 30]
    assert apply_quality_rules(docs.limit(0)).isEmpty()


def test_removes_lines_with_very_high_document_count_regardless_of_max_line_share(
    spark,
):
    footers = ["all rights reserved"] * 1001 + ["thanks for reading"] * 1000
    texts = (
        f"{generate_sentence(id, 19)}\n{footer}" for id, footer in enumerate(footers)
    )
    docs = documents(spark, texts).withColumn("source", lit("s"))
    result = apply_quality_rules(docs, rules=QualityRules(max_line_share=0.75))
    expected = [(id, int(id < 1001), id >= 1001) for id in range(len(footers))]
    assert values(result, "doc_id", "n_removed_lines", "kept") == expected
