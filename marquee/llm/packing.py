"""Pack tokenised documents into training sequences with bulk-synchronous best-fit bin packing.

Pieces and gaps (the free space in open sequences) are range-sorted by size. Each iteration sweeps
the sizes in descending order and pushes gaps onto a stack. Each piece pops the top gap, which is
the smallest free one that fits. Pieces of equal size are assigned by rank, and any left when the
stack is empty are deferred to the next iteration.

A row's stack height can be computed from its rank and the row count per size. The sweep is
therefore a shuffle by height, with at most two rows per size in each group, and only the counts
are collected to the driver.
"""

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from marquee.functions.sql import columns, typed_literal
from marquee.llm.arrays import sizes_to_offsets, to_list_array, concat_ranges
from marquee.llm.chunks import read_tokenizer_definition
from marquee.llm.encoding import Encoder
from marquee.llm.frames import (
    TextBatches,
    checkpoint,
    map_text_partitions,
    cache_per_worker,
)
from marquee.operators.execution import union_all
from marquee.sources.scratch import create_literal_df

_PIECE_SCHEMA = (
    "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_token_id: int,
    with_ids: bool = False,
) -> DataFrame:
    """Return one row per document piece, with its assigned ``sequence_id`` and ``offset``.

    ``eos_token_id`` is appended to every document, so a null or empty one has one token. Only
    documents longer than ``capacity`` are split: the first piece holds the remainder and the rest
    fill whole sequences. All rows are packed, including duplicates and rows with a null id; other
    columns are dropped. ``with_ids`` adds each piece's ``ids``, for :func:`assemble_sequences`.
    """
    return pack_best_fit(
        tokenize_and_split(docs, tokenizer_path, capacity, eos_token_id, with_ids),
        capacity,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build each sequence's ``input_ids``, with the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces_expr = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    return (
        packed.groupBy("sequence_id")
        .agg(*columns(pieces=pieces_expr))
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS input_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_token_id: int,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise the documents and split them into pieces of at most ``capacity`` tokens."""
    get_encoder = cache_per_worker(
        docs.sparkSession, Encoder, read_tokenizer_definition(tokenizer_path)
    )

    def split_documents(batches: TextBatches) -> Iterator[dict]:
        for doc_ids, texts in batches:
            encoded, text_offsets = get_encoder().encode(texts)
            token_ids = np.insert(encoded, text_offsets[1:], eos_token_id)
            doc_lengths = np.diff(text_offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            end = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            length = np.minimum(end, capacity)
            piece_offsets = sizes_to_offsets(length)
            yield {
                "doc_id": doc_ids.take(doc_idx),
                "piece": piece_idx,
                "start": end - length,
                "length": length,
                "ids_crc32": list(
                    map(zlib.crc32, np.split(token_ids, piece_offsets[1:-1]))
                ),
                "ids": to_list_array(token_ids.view("<i4"), piece_offsets),
            }

    return map_text_partitions(
        docs, split_documents, _PIECE_SCHEMA + (", ids ARRAY<INT>" if with_ids else "")
    )


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``."""
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    # Checkpoint first, because range partitioning reads its input twice.
    sized = checkpoint(pieces).selectExpr(
        "CAST(length AS INT) AS size", "struct(*) AS piece"
    )
    ranked, size_counts = _rank_within_size(sized, "piece")
    if not all(size and 0 < size <= capacity for size in size_counts):
        raise ValueError(f"every length must be between 1 and {capacity}")

    pending_counts, n_sequences = size_counts, 0
    gaps = _RankedRows(
        create_literal_df(spark, [], "size INT, sequence_id BIGINT, rank BIGINT"),
        Counter(),
    )
    assignments = [ranked.limit(0).selectExpr("0L AS sequence_id", "size", "piece")]
    while pending_counts:
        n_new = _count_required_sequences(pending_counts, gaps.counts, capacity)
        new_gaps = spark.range(n_new).selectExpr(
            f"{capacity} AS size", f"id + {n_sequences} AS sequence_id", "id AS rank"
        )
        n_sequences += n_new
        gaps = _RankedRows(
            gaps.rows.unionByName(new_gaps), gaps.counts + Counter({capacity: n_new})
        )
        matches, matched_counts = _match_pieces_to_gaps(
            _RankedRows(ranked, pending_counts), gaps, capacity
        )
        assignments.append(checkpoint(matches))
        pending_counts = pending_counts - matched_counts
        if pending_counts:
            gaps = _rank_within_size(
                _get_remaining_gaps(gaps.rows, assignments[-1], min(pending_counts)),
                "sequence_id",
            )

    window_spec = (
        "PARTITION BY sequence_id ORDER BY size DESC, piece ROWS UNBOUNDED PRECEDING"
    )
    return union_all(assignments).selectExpr(
        "piece.*", "sequence_id", f"sum(size) OVER ({window_spec}) - size AS offset"
    )


class _RankedRows(NamedTuple):
    """Rows with a ``size`` and a zero-based ``rank``; ranks below ``counts[size]`` are active."""

    rows: DataFrame
    counts: Counter


def _rank_within_size(df: DataFrame, tiebreak_col: str) -> _RankedRows:
    """Rank rows within each size, using a range sort to spread skewed sizes across tasks.

    The number of equal-size runs is at most the number of sizes plus partition boundaries.
    """
    sorted_df = df.repartitionByRange("size", tiebreak_col).sortWithinPartitions(
        "size", tiebreak_col
    )
    indexed = checkpoint(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS place",
        )
    )
    runs = indexed.groupBy("size", "part").agg(
        *columns(first="min(place)", rows="count(*)")
    )
    counts, rank_offsets = Counter(), []
    for run in sorted(runs.collect(), key=lambda run: run.first):
        rank_offsets.append((run.size, run.part, counts[run.size] - run.first))
        counts[run.size] += run.rows
    offsets_df = create_literal_df(
        df.sparkSession, rank_offsets, "size INT, part INT, shift BIGINT"
    )
    joined = indexed.join(broadcast(offsets_df), ["size", "part"])
    return _RankedRows(
        joined.selectExpr("size", tiebreak_col, "place + shift AS rank"), counts
    )


def _count_required_sequences(
    pending_counts: Counter, gap_counts: Counter, capacity: int
) -> int:
    """Return a lower bound on new sequences, from token and slot counts at each size threshold."""
    sizes = np.arange(capacity + 1)
    n_pieces, n_gaps = (
        np.array([counts[size] for size in sizes])
        for counts in (pending_counts, gap_counts)
    )
    n_required = 0
    for size in pending_counts:
        pieces, gaps = n_pieces[size:], n_gaps[size:]
        spare_tokens = (gaps - pieces) @ sizes[size:]
        spare_slots = gaps @ (sizes[size:] // size) - pieces.sum()
        n_required = max(
            n_required,
            -(spare_tokens // capacity),
            -(spare_slots // (capacity // size)),
        )
    return int(n_required)


def _match_pieces_to_gaps(
    pieces: _RankedRows, gaps: _RankedRows, capacity: int
) -> tuple[DataFrame, Counter]:
    """Match pieces to gaps; return (sequence_id, size, piece) rows and the match count per size.

    A gap that fits the largest piece several times is split into that many slots, with the
    remainder added to the first, so that small pieces do not need one iteration each.
    """
    slot_size = max(pieces.counts)
    first_slot_offsets, extra_slot_offsets, piece_offsets, matched_counts = (
        _compute_stack_offsets(pieces.counts, gaps.counts, slot_size)
    )

    def lookup_by_size(values: dict[int, int]) -> str:
        table = [values.get(size, 0) for size in range(capacity + 1)]
        return f"{typed_literal(table, 'ARRAY<BIGINT>')}[size]"

    n_extra_slots = f"greatest(size DIV {slot_size} - 1, 0)"
    slots = gaps.rows.selectExpr(
        "*", f"explode(sequence(0, {n_extra_slots})) AS slot"
    ).selectExpr(
        f"if(slot = 0, {lookup_by_size(first_slot_offsets)} + rank,"
        f" {lookup_by_size(extra_slot_offsets)} + rank * {n_extra_slots} + slot - 1) AS height",
        f"int(if(slot = 0, size - {n_extra_slots} * {slot_size}, {slot_size})) AS size",
        "sequence_id",
    )
    reverse_rank = f"{lookup_by_size(pieces.counts)} - 1 - rank"
    matched_pieces = pieces.rows.filter(
        f"{reverse_rank} BETWEEN 0 AND {lookup_by_size(matched_counts)} - 1"
    ).selectExpr(
        f"{lookup_by_size(piece_offsets)} - ({reverse_rank}) AS height", "size", "piece"
    )
    window_spec = "PARTITION BY height ORDER BY size DESC, sequence_id NULLS LAST"
    assignments = slots.unionByName(
        matched_pieces, allowMissingColumns=True
    ).selectExpr(
        f"lag(sequence_id) OVER ({window_spec}) AS sequence_id", "size", "piece"
    )
    return assignments.filter("piece IS NOT NULL"), matched_counts


def _compute_stack_offsets(
    pending_counts: Counter, gap_counts: Counter, slot_size: int
) -> tuple[dict, dict, dict, Counter]:
    """Return per-size stack offsets of first slots, extra slots and pieces, plus match counts."""
    first_slot_offsets = {}
    extra_slot_offsets = {}
    piece_offsets = {}
    matched_counts = Counter()
    slots = defaultdict(list)
    for size, count in sorted(gap_counts.items()):
        n_extra_slots = max(size // slot_size - 1, 0)
        slots[size - n_extra_slots * slot_size].append(
            (first_slot_offsets, size, count)
        )
        slots[slot_size].append((extra_slot_offsets, size, count * n_extra_slots))
    height = 0
    for size in sorted(slots.keys() | pending_counts.keys(), reverse=True):
        for offsets, gap_size, count in slots[size]:
            offsets[gap_size] = height
            height += count
        piece_offsets[size], matched_counts[size] = height - 1, min(
            pending_counts[size], height
        )
        height -= matched_counts[size]
    return first_slot_offsets, extra_slot_offsets, piece_offsets, matched_counts


def _get_remaining_gaps(
    gaps: DataFrame, matches: DataFrame, min_piece_size: int
) -> DataFrame:
    used = matches.selectExpr("sequence_id", "-size AS size")
    by_sequence = gaps.drop("rank").unionByName(used).groupBy("sequence_id")
    return by_sequence.agg(*columns(size="int(sum(size))")).filter(
        f"size >= {min_piece_size}"
    )
