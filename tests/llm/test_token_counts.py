"""Prefix token counts match the result of tokenizing each prefix separately."""

import json
import random

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from marquee.llm import chunks, token_counts
from marquee.llm.chunks import read_tokenizer_definition, get_tokenizer_path
from marquee.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    document_token_counts,
)
from marquee.llm.token_counts import (
    count_prefix_tokens,
    truncate_to_token_budget,
    with_prefix_counts,
)
from tests.llm.support import (
    index_by_id,
    documents,
    preserves_conflicting_columns,
    make_edge_case_documents,
)
from tests.support import values

TEXT_FRAGMENTS = [
    *" \n\t\r  \x1c\0.,'|<éÉßİΣḲ́中😀각aeSt17",
    *(
        "  ",
        " the",
        "international",
        "'re",
        "'ll",
        "ing",
        "<|endoftext|>",
        "<|startoftext|>",
    ),
]


def counts(tokenizer_name: str, texts: list[str]) -> list[int]:
    encodings = Tokenizer.from_file(get_tokenizer_path(tokenizer_name)).encode_batch(
        texts, False, False
    )
    return list(map(len, encodings))


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_prefix_counts_match_tokenizer_for_edge_case_texts(
    spark, name, sample_texts, monkeypatch
):
    monkeypatch.setattr(token_counts, "MAX_REMEMBERED_STATES", 500)
    monkeypatch.setattr(chunks, "MAX_REMEMBERED_CHUNKS", 50)
    rng = random.Random(5)
    non_whitespace = [
        fragment for fragment in TEXT_FRAGMENTS if not fragment[0].isspace()
    ]
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(600)
    ]
    texts += ["é".join(rng.choices(non_whitespace, k=60)) for _ in range(20)]
    texts += [text[:300] for text in list(sample_texts.values())[:20]] + [
        "a" * 300,
        "'" * 99,
    ]
    rows_by_id = index_by_id(
        with_prefix_counts(documents(spark, texts), get_tokenizer_path(name))
    )
    expected = iter(
        counts(name, [text[:end] for text in texts for end in range(len(text) + 1)])
    )
    for id, text in enumerate(texts):
        assert rows_by_id[id]["prefix_tokens"] == [
            next(expected) for _ in range(len(text) + 1)
        ], text


def test_sample_token_counts_and_truncation_offsets(spark, sample_dir, sample_texts):
    rows_by_id = index_by_id(document_token_counts(spark, sample_dir))
    rows = [rows_by_id[id] for id in sample_texts]
    texts = list(sample_texts.values())
    assert [row["n_tokens"] for row in rows] == counts(COUNTING_TOKENIZER, texts)
    assert [row["n_bytes"] for row in rows] == [len(text.encode()) for text in texts]
    truncations = [
        (t, row["chars_within_limit"])
        for t, row in zip(texts, rows)
        if row["over_limit"]
    ]
    assert (
        max(counts(COUNTING_TOKENIZER, [text[:end] for text, end in truncations]))
        == 2048
    )
    assert (
        min(counts(COUNTING_TOKENIZER, [text[: end + 1] for text, end in truncations]))
        > 2048
    )


def test_truncation_and_prefix_lookup_handle_non_monotonic_counts(spark):
    texts = ["an international team", "xq" * 100_000]
    counts_df = with_prefix_counts(
        documents(spark, texts), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    result = counts_df.select(
        "doc_id",
        truncate_to_token_budget(2).alias("cut"),
        count_prefix_tokens(lit(10**9)).alias("whole"),
        count_prefix_tokens(lit(13)).alias("midway"),
    )
    rows_by_id = index_by_id(result)
    assert rows_by_id[0]["cut"] == "an international "
    assert rows_by_id[0]["midway"] == counts(COUNTING_TOKENIZER, [texts[0][:13]])[0] > 2
    assert [rows_by_id[id]["whole"] for id in (0, 1)] == counts(
        COUNTING_TOKENIZER, texts
    )


def test_rejects_unsupported_tokenizer_type(tmp_path):
    definition = read_tokenizer_definition(get_tokenizer_path(PACKING_TOKENIZER))
    path = tmp_path / "other.json"
    path.write_text(json.dumps(definition | {"pre_tokenizer": {"type": "Metaspace"}}))
    with pytest.raises(ValueError, match="byte-level BPE"):
        read_tokenizer_definition(str(path))


def test_handles_edge_case_rows_and_empty_input(spark):
    path = get_tokenizer_path(COUNTING_TOKENIZER)
    result = with_prefix_counts(make_edge_case_documents(spark, "a b"), path)
    assert (
        values(result, "n_tokens", "prefix_tokens")
        == [(0, [0])] * 2 + [(2, [0, 1, 1, 2])] * 4
    )
    assert preserves_conflicting_columns(result)
    assert with_prefix_counts(documents(spark, []), path).isEmpty()
