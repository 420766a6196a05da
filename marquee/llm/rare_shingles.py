"""Lossless prefix filtering for passages: two similar passages share one of their rarest shingles.

A text's ``settled`` ranges hold the passage starts already matched to a source. A shingle is a
*candidate* if it could be shared by an unsettled passage and an earlier text, or by an unlinked
text and any other text. Keys are generated only for passages made up mostly of candidate shingles,
so known duplicates need no further work.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, spark_partition_id

from marquee.functions.sql import named
from marquee.llm.arrays import (
    TokenizedWords,
    to_binary_array,
    sizes_to_offsets,
    count_interval_coverage,
    flatten_bytes,
    mixed,
    segment_ids,
)
from marquee.llm.frames import TEXT_EXPR, checkpoint, batch_slices

_GROUP_BYTES = 2**22
_STARTS_PER_BATCH = 2**14
_ROUNDING_TOLERANCE = 1e-9
_KEYS_SCHEMA = """key BIGINT, sought BIGINT, doc_id BIGINT, first BIGINT, end BIGINT, centre BIGINT,
    recurs BOOLEAN, least_size BIGINT, largest_partner BIGINT, context BIGINT"""

# Each group reports one byte per shingle: these two flags in the low bits, its document count above.
_WANTED_HERE, _UNSETTLED, _FLAG_BITS = 1, 2, 2
_MAX_REPORTED = 255 >> _FLAG_BITS


def build_passage_keys(
    texts_df: DataFrame, shingle_words: int, width: int, similarity: float
) -> DataFrame:
    """Build join keys, each a rare shingle at ``centre`` for passages starting in ``[first, end)``.

    If two similar passages of ``width`` shingles still need a link, each has a ``key`` equal to a
    ``sought`` value of the other. ``recurs`` is true if the shingle also occurs nearby. The
    passages have at least ``least_size`` distinct shingles, and on this key can only match passages
    with at most ``largest_partner``. Rows with the same key and ``context`` differ only in rarer
    shingles, so they have the same matches among passages with which they share no rarer shingle.

    The input must include ``settled``, an array of (opens, closes) that is null for unlinked texts.
    """
    grouped_df, n_groups = _group_by_id_range(texts_df)
    buckets = np.arange(n_groups + 1, dtype=np.uint64)

    def build_reports(docs: pa.Table) -> pa.Table:
        group = _ShingleGroup(docs, shingle_words, width)
        bounds = np.searchsorted((group.distinct >> 32) * buckets[-1] >> 32, buckets)
        reports = {
            "group": np.full(n_groups, docs["group"][0].as_py()),
            "bucket": np.arange(n_groups),
            "hashes": to_binary_array(group.distinct.astype(np.uint32), bounds).cast(
                pa.binary()
            ),
            "reports": to_binary_array(group.reports(), bounds).cast(pa.binary()),
        }
        return pa.table(reports).filter(np.diff(bounds) > 0)

    def build_keys(docs: pa.Table, weights_table: pa.Table) -> pa.Table:
        weights, _ = flatten_bytes(
            weights_table.sort_by("bucket")["weights"].combine_chunks()
        )
        return _ShingleGroup(docs, shingle_words, width).keys(weights, similarity)

    routing_schema = "group BIGINT, bucket BIGINT"
    weights_df = checkpoint(
        grouped_df.groupBy("group")
        .applyInArrow(build_reports, f"{routing_schema}, hashes BINARY, reports BINARY")
        .groupBy("bucket")
        .applyInArrow(_compute_frequency_weights, f"{routing_schema}, weights BINARY")
    )
    return (
        grouped_df.groupBy("group")
        .cogroup(weights_df.groupBy("group"))
        .applyInArrow(build_keys, _KEYS_SCHEMA)
    )


def _group_by_id_range(texts_df: DataFrame) -> tuple[DataFrame, int]:
    """Assign texts to id-ordered groups of a few megabytes, and return them with the group count."""
    texts_df = texts_df.selectExpr(
        *named(doc_id="bigint(doc_id)", text=TEXT_EXPR), "settled"
    )
    sizes_df = checkpoint(texts_df.selectExpr("doc_id", "octet_length(text) AS size"))
    n_groups = (sizes_df.agg(F.sum("size")).first()[0] or 0) // _GROUP_BYTES + 1
    if n_groups == 1:
        return texts_df.withColumn("group", expr("bigint(0)")), 1
    weighted_ids_df = sizes_df.selectExpr(
        "explode(array_repeat(doc_id, int(size / 1024) + 1)) AS doc_id"
    )
    partitioned_df = weighted_ids_df.repartitionByRange(n_groups, "doc_id").withColumn(
        "n", spark_partition_id()
    )
    upper_bounds = np.sort(
        [row[1] for row in partitioned_df.groupBy("n").agg(F.max("doc_id")).collect()]
    )

    @arrow_udf("BIGINT")
    def assign_group(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(upper_bounds, ids.to_numpy()))

    return texts_df.withColumn("group", assign_group("doc_id")), n_groups


def _find_run_starts(*sorted_arrays: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in every array."""
    is_run_start = np.ones(len(sorted_arrays[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in sorted_arrays]
    )
    return np.flatnonzero(is_run_start)


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of 32-bit values using a plain sort, which is much faster."""
    packed = values.astype(np.uint64) << 32 | np.arange(len(values), dtype=np.uint64)
    return np.sort(packed).astype(np.uint32).astype(np.int64)


def _compute_frequency_weights(bucket: pa.Table) -> pa.Table:
    """Return one byte per report: 0 for non-candidates, otherwise rising with document frequency.

    Shingles whose truncated hashes collide share a weight, which can only add keys.
    """
    bucket = bucket.sort_by("group")
    hashes = flatten_bytes(bucket["hashes"].combine_chunks())[0].view(np.uint32)
    reports, bounds = flatten_bytes(bucket["reports"].combine_chunks())
    order = _stable_argsort(hashes)
    reports = reports[order]
    run_starts = _find_run_starts(hashes[order])
    doc_counts = np.add.reduceat(reports >> _FLAG_BITS, run_starts, dtype=np.int64)
    flags = reports & (_WANTED_HERE | _UNSETTLED)
    flags[run_starts] &= _WANTED_HERE
    hash_weights = (8 * np.log2(doc_counts)).astype(np.uint8) * (
        np.maximum.reduceat(flags, run_starts) > 0
    )
    weights = np.empty(len(order), np.uint8)
    weights[order] = np.repeat(hash_weights, np.diff(run_starts, append=len(order)))
    encoded_weights = to_binary_array(weights, bounds).cast(pa.binary())
    return bucket.select(["group", "bucket"]).append_column("weights", encoded_weights)


class _ShingleGroup:
    """Shingles for a group of texts, with their sort ``order`` by hash and ``distinct`` hashes."""

    def __init__(self, docs: pa.Table, shingle_words: int, width: int):
        self.docs = docs.sort_by("doc_id")
        self.width = width
        texts = self.docs["text"].combine_chunks()
        batches = [
            TokenizedWords(texts[batch_slice]).shingles(shingle_words)
            for batch_slice in batch_slices(texts)
        ]
        self.bounds = sizes_to_offsets(
            np.concatenate([np.diff(bounds) for _, bounds in batches])
        )
        self.text = segment_ids(self.bounds)
        shingles = np.concatenate([hashes for hashes, _ in batches])
        high_bits_order = _stable_argsort(shingles >> 32)
        self.order = high_bits_order[
            np.argsort(shingles[high_bits_order], kind="stable")
        ]
        sorted_shingles = shingles[self.order]
        self.heads = _find_run_starts(sorted_shingles)
        self.distinct = sorted_shingles[self.heads]

    def reports(self) -> np.ndarray:
        """Pack each distinct shingle's document count and flags into a byte for global aggregation."""
        settled = self.docs["settled"].combine_chunks()
        n_shingles = len(self.text)
        doc_offsets = self.bounds[settled.value_parent_indices().to_numpy()]
        settled_starts, settled_ends = (
            doc_offsets + field.to_numpy() for field in settled.flatten().flatten()
        )
        starts = np.flatnonzero(
            self._is_start()
            & (count_interval_coverage(settled_starts, settled_ends, n_shingles) == 0)
        )
        is_unsettled = (
            count_interval_coverage(starts, starts + self.width, n_shingles) > 0
        )[self.order]

        doc_indices = self.text[self.order]
        in_earlier_doc = doc_indices > np.repeat(
            doc_indices[self.heads], np.diff(self.heads, append=n_shingles)
        )
        is_unlinked = settled.is_null().to_numpy(zero_copy_only=False)[doc_indices]
        flags = is_unsettled * (
            (in_earlier_doc | is_unlinked) * np.uint8(_WANTED_HERE) | _UNSETTLED
        )
        is_new_doc = np.diff(doc_indices, prepend=-1) != 0
        is_new_doc[self.heads] = True
        doc_counts = np.add.reduceat(is_new_doc, self.heads).clip(max=_MAX_REPORTED)
        return doc_counts.astype(np.uint8) << _FLAG_BITS | np.maximum.reduceat(
            flags, self.heads
        )

    def keys(self, weights: np.ndarray, similarity: float) -> pa.Table:
        """Return this group's :func:`build_passage_keys` rows, given each distinct shingle's weight."""
        shingle_ids = np.empty(len(self.text), np.int64)
        shingle_ids[self.order] = segment_ids(np.append(self.heads, len(shingle_ids)))
        is_candidate = weights[shingle_ids] > 0
        gaps = self._gaps()
        starts = self._possible_starts(is_candidate, gaps, similarity)
        prefix_batches = [np.empty((8, 0), np.int64)]
        prefix_batches += self._prefixes(starts, shingle_ids, weights, gaps, similarity)
        (
            role,
            first_start,
            centre,
            min_size,
            last_start,
            last_centre,
            max_match_size,
            context,
        ) = np.hstack(prefix_batches)
        shingle = self.distinct[shingle_ids[centre]].view(np.int64)
        return pa.table(
            {
                "key": shingle ^ role,
                "sought": shingle ^ (-role % 3),
                "doc_id": self.docs["doc_id"].take(self.text[centre]),
                "first": first_start - (doc_offsets := self.bounds[self.text[centre]]),
                "end": last_start + 1 - doc_offsets,
                "centre": centre - doc_offsets,
                "recurs": centre != last_centre,
                "least_size": min_size,
                "largest_partner": max_match_size,
                "context": context,
            }
        )

    def _is_start(self) -> np.ndarray:
        return np.arange(len(self.text)) + self.width <= self.bounds[self.text + 1]

    def _gaps(self) -> np.ndarray:
        """Return the distance to each shingle's previous occurrence, capped at ``width``."""
        distances = np.diff(self.order, prepend=0)
        distances[self.heads] = self.width
        nearby_repeats = np.flatnonzero(distances < self.width)
        gaps = np.full(len(distances), self.width)
        gaps[self.order[nearby_repeats]] = distances[nearby_repeats]
        return gaps

    def _possible_starts(
        self, is_candidate: np.ndarray, gaps: np.ndarray, similarity: float
    ) -> np.ndarray:
        """Return passage starts where at least ``similarity`` of distinct shingles are candidates."""
        n_shingles = len(gaps)
        interval_ends = np.arange(1, n_shingles + 1)
        interval_starts = np.maximum(interval_ends - gaps, 0)
        candidate_counts = count_interval_coverage(
            interval_starts[is_candidate], interval_ends[is_candidate], n_shingles
        )
        required_counts = (
            similarity
            * count_interval_coverage(interval_starts, interval_ends, n_shingles)
            - _ROUNDING_TOLERANCE
        )
        return np.flatnonzero(self._is_start() & (candidate_counts >= required_counts))

    def _prefixes(
        self,
        starts: np.ndarray,
        shingle_ids: np.ndarray,
        weights: np.ndarray,
        gaps: np.ndarray,
        similarity: float,
    ) -> Iterator[np.ndarray]:
        """Yield batches of prefix-filter entries for the passages' rarest shingles.

        Each entry holds the role; the minimum start, position and set size; the maximum start,
        position and match size; and the context. The context is a hash of those passages' gaps and
        of their shingles that are no rarer than this one. It is independent of the text and group.

        The rarest shingle shared by two similar sets is in the short prefix of the smaller set and
        the long prefix of the other. Role 0 (the short prefix) therefore joins with itself, while
        role 1 (the rest of the long prefix) joins only with role 2 (the short prefix of a set with
        fewer than ``width`` shingles).
        """
        width = self.width
        frequency_keys = (
            weights[shingle_ids].astype(np.int64) * len(weights) + shingle_ids
        )
        offsets = np.arange(2 * width - 1)
        hash_multipliers = mixed(offsets.view(np.uint64) + 1) | 1
        gap_hashes = mixed(gaps.view(np.uint64))
        frequency_windows, gap_windows, content_windows = (
            sliding_window_view(np.pad(values, (0, len(offsets))), len(offsets))
            for values in (
                frequency_keys,
                gap_hashes,
                gap_hashes + self.distinct[shingle_ids],
            )
        )
        for batch_offset in range(0, len(starts), _STARTS_PER_BATCH):
            batch_starts = starts[batch_offset : batch_offset + _STARTS_PER_BATCH]
            packed = np.sort(
                sliding_window_view(frequency_keys, width)[batch_starts] * width
                + np.arange(width)
            )
            is_new = np.diff(packed // width, prepend=-1) != 0
            rank = np.cumsum(is_new, axis=1, dtype=np.int32)
            set_size = rank[:, -1]
            short_prefix_len, long_prefix_len = (
                set_size
                + 1
                - np.ceil(overlap_ratio * set_size - _ROUNDING_TOLERANCE).astype(
                    np.int32
                )
                for overlap_ratio in (2 * similarity / (1 + similarity), similarity)
            )
            row, column = np.nonzero(
                (rank <= long_prefix_len[:, None]) & (packed >= len(weights) * width)
            )
            role = (rank[row, column] > short_prefix_len[row]).astype(np.int64)
            small_set_indices = np.flatnonzero((role == 0) & (set_size[row] < width))
            row = np.append(row, row[small_set_indices])
            column = np.append(column, column[small_set_indices])
            role = np.append(role, np.full(len(small_set_indices), 2))
            start, position, set_size = (
                batch_starts[row],
                batch_starts[row] + packed[row, column] % width,
                set_size[row],
            )
            max_overlap = set_size - rank[row, column] + 1
            max_match_size = (
                max_overlap * (1 + 1 / similarity) - set_size + _ROUNDING_TOLERANCE
            ).astype(np.int64)

            block_start = start - (start - self.bounds[self.text[start]]) % width
            entry_keys = (block_start * len(weights) + shingle_ids[position]) * 3 + role
            order = np.argsort(entry_keys)
            run_starts = _find_run_starts(entry_keys[order])
            minima = [
                np.minimum.reduceat(values[order], run_starts)
                for values in (start, position, set_size)
            ]
            maxima = [
                np.maximum.reduceat(values[order], run_starts)
                for values in (start, position, max_match_size)
            ]
            first_start, centre = minima[:2]
            is_rarer = frequency_windows[first_start] < frequency_keys[centre, None]
            context_terms = np.where(
                is_rarer, gap_windows[first_start], content_windows[first_start]
            )
            context_terms *= offsets < (maxima[0] + width - first_start)[:, None]
            yield np.stack(
                (
                    role[order[run_starts]],
                    *minima,
                    *maxima,
                    (context_terms @ hash_multipliers).view(np.int64),
                )
            )
