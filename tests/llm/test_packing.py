"""Test that packing keeps each token exactly once and is about as dense as sequential best fit."""

import random
import struct
import zlib
from bisect import bisect_left, insort
from collections import Counter

import pytest
from tokenizers import Tokenizer

from marquee.llm.chunks import get_tokenizer_path
from marquee.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from marquee.llm.queries import PACKING_TOKENIZER, packed_pieces
from marquee.sources.scratch import create_literal_df
from tests.llm.support import documents, make_edge_case_documents
from tests.support import records, values


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def sequential_best_fit(lengths: list[int], capacity: int) -> int:
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_capacities, length)
        insort(
            free_capacities,
            (free_capacities.pop(index) if index < len(free_capacities) else capacity)
            - length,
        )
    return len(free_capacities)


def count_contiguous_sequences(pieces: list[dict], capacity: int) -> int:
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_sample_pieces_match_tokenizer_output(spark, sample_dir, sample_texts, encode):
    pieces = records(packed_pieces(spark, sample_dir))
    expected = []
    for doc_id, text in sample_texts.items():
        token_ids = encode(text)
        ends = range((len(token_ids) - 1) % 1024 + 1, len(token_ids) + 1, 1024)
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(
                struct.pack(f"<{end - start}I", *token_ids[start:end])
            )
            expected.append((doc_id, piece_index, start, end - start, checksum))
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == sorted(expected)
    baseline_count = sequential_best_fit([piece["length"] for piece in pieces], 1024)
    assert count_contiguous_sequences(pieces, 1024) <= 1.005 * baseline_count


def test_documents_round_trip_through_packed_sequences(spark, path, encode):
    rng = random.Random(1)
    fragments = [*" \n\t  \u0085\x1c.'|é😀a1", "  ", "'re", "word", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)]
    texts += [None, "ab" * 20_000]
    restored = {doc_id: {} for doc_id in range(len(texts))}
    packed_df = pack_documents(documents(spark, texts), path, 32, 2, with_ids=True)
    sequences = dict(values(assemble_sequences(packed_df), "sequence_id", "input_ids"))
    for piece in records(packed_df):
        token_ids = sequences[piece["sequence_id"]][piece["offset"] :][
            : piece["length"]
        ]
        restored[piece["doc_id"]].update(enumerate(token_ids, piece["start"]))
    assert list(restored.values()) == [dict(enumerate(encode(text))) for text in texts]


@pytest.mark.parametrize(
    "lengths",
    [
        [70, 60, 55, 45, 40, 30],
        [1] * 2000,
        [60] * 50 + [2] * 1000,
        [34] * 99,
        [*range(1, 101)] * 9,
    ],
    ids=["pairs", "tiny", "two sizes", "thirds", "all sizes"],
)
def test_sequence_count_matches_sequential_best_fit(spark, lengths):
    df = create_literal_df(spark, zip(lengths), "length BIGINT").selectExpr(
        "*", "7 size", "7 offset"
    )
    pieces = records(pack_best_fit(df, 100))
    assert sorted(piece["length"] for piece in pieces) == sorted(lengths)
    assert count_contiguous_sequences(pieces, 100) == sequential_best_fit(lengths, 100)


@pytest.mark.parametrize("length", [0, 101, None])
def test_rejects_invalid_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 100"):
        pack_best_fit(create_literal_df(spark, [(length,)], "length BIGINT"), 100)


def test_handles_edge_case_rows_and_empty_input(spark, path):
    packed_df = pack_documents(
        make_edge_case_documents(spark, "two words"), path, 16, 2
    )
    expected = [(None, 3, 0), (1, 3, 0), (1, 3, 0), (2, 3, 0), (3, 1, 0), (4, 1, 0)]
    assert values(packed_df, "doc_id", "length", "sequence_id") == expected
    assert pack_documents(documents(spark, []), path, 16, 2).isEmpty()
