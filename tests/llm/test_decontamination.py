"""Test the automaton against a brute-force n-gram lookup and check its match offsets."""

from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from marquee.llm.decontamination import find_contamination
from marquee.llm.queries import benchmark_contamination
from marquee.sources.scratch import create_literal_df
from tests.llm.support import (
    index_by_id,
    documents,
    preserves_conflicting_columns,
    make_edge_case_documents,
    split_words,
)
from tests.support import get_physical_plan, values

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM_SCHEMA = "item_id BIGINT, text STRING"


def test_sample_matches_brute_force_ngram_lookup(spark, sample_dir, sample_texts):
    ngram_index = defaultdict(set)
    for item in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist():
        words = split_words(item["text"], WORD_PATTERN)
        for start in range(max(len(words) - 9, 1)):
            ngram_index[tuple(words[start : start + 10])].add(str(item["item_id"]))
    expected = []
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in sorted(sample_texts.items()):
        words = split_words(text, WORD_PATTERN)
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        digest = sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert (
        values(benchmark_contamination(spark, sample_dir).drop("matches")) == expected
    )


@pytest.mark.parametrize("max_automaton_bytes", [10_000, 40])
def test_question_and_answer_offsets_refer_to_original_text(spark, max_automaton_bytes):
    items = [
        (9, "Who wrote the café song?", "Zoë"),
        (10, "the café song was long", None),
    ]
    benchmark_df = create_literal_df(
        spark, items * 2, "item_id INT, question STRING, answer STRING"
    )
    texts = [
        "😀 -- WHO  wrote,\nthe café song... was it? (Zoë)",
        "who wrote the cafés; Zoëy, the CAFÉ song was",
        "filler " * 200_000 + "zoë zoë",
    ]
    result_df = find_contamination(
        documents(spark, texts),
        benchmark_df,
        4,
        ("question", "answer"),
        max_automaton_bytes,
    )
    rows_by_id = index_by_id(result_df)
    assert [
        (m["item_id"], texts[0][m["start"] : m["end"]])
        for m in rows_by_id[0]["matches"]
    ] == [
        ("9", "WHO  wrote,\nthe café song"),
        ("10", "the café song... was"),
        ("9", "Zoë"),
    ]
    assert [
        (rows_by_id[doc_id]["n_hit"], rows_by_id[doc_id]["item_ids"])
        for doc_id in range(3)
    ] == [
        (7, ["10", "9"]),
        (0, []),
        (2, ["9"]),
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark, "a short answer")
    benchmark_df = create_literal_df(
        spark, [(None, "Short answer"), (1, None), (2, "?!")], ITEM_SCHEMA
    )
    result_df = find_contamination(docs_df, benchmark_df)
    hit = (3, 2, [""])
    expected = [
        (None, *hit),
        (1, *hit),
        (1, *hit),
        (2, *hit),
        (3, 0, 0, []),
        (4, 0, 0, []),
    ]
    assert values(result_df, "doc_id", "n_words", "n_hit", "item_ids") == expected
    assert preserves_conflicting_columns(result_df)
    assert (
        values(find_contamination(docs_df, benchmark_df.limit(0)), "contaminated")
        == [False] * 6
    )
    assert find_contamination(documents(spark, []), benchmark_df).isEmpty()
