"""Test the tokenization, prefix sum, batching and deduplication helpers."""

from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm.arrays import TokenizedWords
from marquee.llm.expressions import prefix_sums
from marquee.llm.frames import deduplicate_by_id, batch_slices
from marquee.sources.scratch import create_literal_df
from tests.llm.support import DOCUMENT_SCHEMA, split_words
from tests.support import values


@settings(deadline=None, database=None)
@given(st.lists(st.text("aaaaAé\0 \n 😀", max_size=60), min_size=1, max_size=6))
def test_word_hashes_match_iff_words_match(texts):
    words = TokenizedWords(pa.array(["cut off", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.joined()[0].tobytes().decode() == " ".join(["", *expected, ""])
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_prefix_sums_across_block_boundaries(spark):
    arrays = [list(range(size)) for size in (0, 1, 255, 256, 257, 700)]
    df = create_literal_df(spark, zip(arrays), "sizes ARRAY<INT>")
    assert values(df, prefix_sums("sizes")) == [
        list(accumulate(a, initial=0)) for a in arrays
    ]


def test_batch_slices_do_not_split_texts():
    texts = pa.array(["a" * 5_000_000, "", "b", "c" * 3_000_000, "d"])
    assert list(batch_slices(texts)) == [slice(0, 1), slice(1, 4), slice(4, 5)]
    assert list(batch_slices(texts[:0])) == []


def test_deduplication_keeps_max_text_per_id(spark):
    docs_df = create_literal_df(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c")], DOCUMENT_SCHEMA
    )
    assert values(deduplicate_by_id(docs_df)) == [(1, "b"), (2, None)]
