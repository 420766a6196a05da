"""Detect benchmark questions and answers in documents using an Aho-Corasick automaton.

Benchmarks and documents are normalised the same way: A-Z is lowercased, and each run of
non-alphanumeric ASCII characters is collapsed to one space. The automaton indexes every word n-gram
of the benchmark items, so a single scan of a text finds all matches.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, sort_array

from marquee.functions.sql import to_column_map, quoted
from marquee.llm.arrays import PUNCTUATION_TABLE, TokenizedWords, is_code_point_start
from marquee.llm.frames import (
    checkpoint,
    cache_per_worker,
    unique_column_name,
    with_text_fields,
)

# The automaton uses about 400 bytes of memory per byte of benchmark text.
MAX_AUTOMATON_TEXT_BYTES = 1_000_000

_RESULT_SCHEMA = (
    "n_words BIGINT,"
    " matches ARRAY<STRUCT<first_word: INT, end_word: INT, start: INT, end: INT, item_id: STRING>>"
)
_COVERED_WORDS_EXPR = """aggregate(
    matches,
    struct(0L AS words, 0 AS reach),
    (seen, hit) -> struct(
        seen.words + greatest(hit.end_word - greatest(hit.first_word, seen.reach), 0) AS words,
        greatest(hit.end_word, seen.reach) AS reach
    )
).words"""


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = 10,
    fields: Sequence[str] = ("text",),
    max_automaton_bytes: int = MAX_AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Annotate documents with ``matches`` of the benchmark ``fields``, such as question and answer.

    Fields are indexed as n-grams of ``ngram_size`` words, or whole if shorter. A match merges one
    item's overlapping or adjacent n-grams, with word and code point ranges in the original text.
    Also adds ``n_words``, ``n_hit`` (matched word count), sorted ``item_ids`` and ``contaminated``.

    Rows are processed independently, so null ids and duplicates are preserved. Null or empty texts
    and fields never match, and a null ``item_id`` is reported as an empty string. Documents are not
    shuffled. A benchmark larger than ``max_automaton_bytes`` is sharded, with one scan per shard.
    """
    field_exprs = ", ".join(f"string({quoted(field)})" for field in fields)
    items_df = benchmark_df.selectExpr(
        "coalesce(string(item_id), '') AS item_id",
        f"explode(array({field_exprs})) AS text",
    ).filter("text != ''")
    total_bytes = items_df.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    num_shards = total_bytes // max_automaton_bytes + 1

    def scan_shard(df: DataFrame, shard: int) -> DataFrame:
        shard_df = items_df.filter(
            f"pmod(xxhash64(item_id, text), {num_shards}) = {shard}"
        ).distinct()
        get_scanner = cache_per_worker(
            df.sparkSession,
            lambda items: _ContaminationScanner(items, ngram_size),
            [tuple(item) for item in shard_df.collect()],
        )
        return with_text_fields(
            df, lambda texts: get_scanner().scan(texts), _RESULT_SCHEMA
        )

    result_df = scan_shard(docs_df, 0)
    prev_matches_col = unique_column_name(docs_df, "earlier")
    for shard in range(1, num_shards):
        result_df = scan_shard(
            checkpoint(result_df).withColumnRenamed("matches", prev_matches_col), shard
        )
        result_df = result_df.withColumn(
            "matches", concat(prev_matches_col, "matches")
        ).drop(prev_matches_col)
    return result_df.withColumn("matches", sort_array("matches")).withColumns(
        to_column_map(
            n_hit=_COVERED_WORDS_EXPR,
            item_ids="sort_array(array_distinct(matches.item_id))",
            contaminated="size(matches) > 0",
        )
    )


class _ContaminationScanner:
    def __init__(self, items: Iterable[tuple[str, str]], ngram_size: int):
        item_ids_by_ngram = defaultdict(set)
        for item_id, text in items:
            if words := text.encode().translate(PUNCTUATION_TABLE).split():
                for start in range(max(len(words) - ngram_size, 0) + 1):
                    item_ids_by_ngram[b" ".join(words[start : start + ngram_size])].add(
                        item_id
                    )
        self._automaton = ahocorasick.Automaton()
        for ngram, item_ids in item_ids_by_ngram.items():
            # Latin-1 maps each byte to one character, so match positions are byte offsets.
            self._automaton.add_word(
                f" {ngram.decode('latin-1')} ", (ngram.count(b" ") + 1, item_ids)
            )
        self._automaton.make_automaton()

    def scan(self, texts: pa.Array) -> dict:
        words = TokenizedWords(texts, PUNCTUATION_TABLE)
        joined_bytes, space_offsets = words.joined()
        joined_text = joined_bytes.tobytes().decode("latin-1")
        matches = []
        for text_index, (start, stop) in enumerate(
            pairwise(space_offsets[words.bounds].tolist())
        ):
            hits = (
                list(self._automaton.iter(joined_text[start : stop + 1]))
                if self._automaton
                else []
            )
            if hits:
                end_words = np.searchsorted(
                    space_offsets, [start + end for end, _ in hits]
                ).tolist()
                hits = _to_original_offsets(
                    _runs(end_words, (ngram for _, ngram in hits)), words, text_index
                )
            matches.append(hits)
        return {"n_words": words.counts, "matches": matches}


def _runs(
    end_words: list[int], ngrams: Iterator[tuple[int, set]]
) -> list[tuple[int, int, str]]:
    """Merge each item's overlapping or adjacent hits into (start word, end word, item id) spans.

    Hits must be sorted by end position.
    """
    spans_by_item = defaultdict(list)
    for end, (size, item_ids) in zip(end_words, ngrams):
        for item_id in item_ids:
            spans, start = spans_by_item[item_id], end - size
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, end, item_id))
    return [span for spans in spans_by_item.values() for span in spans]


def _to_original_offsets(
    spans: list[tuple[int, int, str]], words: TokenizedWords, text_index: int
) -> list[tuple]:
    """Convert batch-level spans to word and code point offsets within the original text."""
    byte_offset = words.text_bounds[text_index]
    word_offset = words.bounds[text_index]
    utf8 = words.folded[byte_offset : words.text_bounds[text_index + 1]]
    code_point_starts = np.flatnonzero(is_code_point_start(utf8)) + byte_offset
    return [
        (
            start - word_offset,
            end - word_offset,
            *np.searchsorted(
                code_point_starts, (words.starts[start], words.ends[end - 1])
            ),
            item_id,
        )
        for start, end, item_id in spans
    ]
