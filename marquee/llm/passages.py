"""Find and remove passages that are near-duplicates of a passage in an earlier document.

Texts are tokenised into word shingles. For a given hash function, each node of a text's Cartesian
tree is a *compact window* (left, centre, right): every subsequence in it that contains the centre
has the centre's min-hash. Only about two in every ``width`` nodes are wide enough to contain a
passage (Peng, Wang and Deng, 2023). The min-hash collision probability of two subsequences equals
their Jaccard similarity, so two documents are compared where their windows overlap for enough hash
functions.

Each window is first paired with the earliest window of the same signature, which resolves most
duplicates in linear time. That window may share only a phrase, and votes can be missed, so an exact
search follows. Each passage that still has no source (a *query*) is compared with every earlier
passage that shares one of its rarest shingles (a *posting*). Queries from documents with no match
at all are also compared with later postings. Among postings that differ only in even rarer
shingles, the first and last are used as representatives.

Texts are compared in *bands*: the shingles in ``[first, end)`` are aligned with those in
``[source_first, source_end)`` at every shift from ``shift`` to ``last_shift``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, pmod, struct, when

from marquee.functions.sql import columns, to_column_map, named
from marquee.llm.arrays import (
    TokenizedWords,
    to_binary_array,
    sizes_to_offsets,
    count_interval_coverage,
    flatten_bytes,
    mixed,
    segment_ids,
    concat_ranges,
)
from marquee.llm.expressions import WHITE_SPACE, let, matches, total
from marquee.llm.frames import (
    TextBatches,
    checkpoint,
    checkpoint_and_clean_up,
    map_text_partitions,
    deduplicate_by_id,
    batch_slices_by_size,
    join_results,
)
from marquee.llm.rare_shingles import build_passage_keys
from marquee.operators.lookups import (
    hot_keys,
    is_broadcastable,
    join_stored_table,
    sample_by_hash,
    salted_join,
)

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_PASSAGE_SCHEMA = "doc_id BIGINT, source_id BIGINT, first BIGINT, end BIGINT, opens BIGINT, closes BIGINT"
_POSITION_COLUMNS = ("first", "end", "opens", "closes")
_BAND_COLUMNS = ("first", "end", "source_first", "source_end", "shift", "last_shift")
_LOTS = (1, 8)
# A band's shifts are searched coarse to fine; the final stride of 1 covers all remaining shifts.
_STRIDES = (64, 32, 16, 8, 4, 2, 1)
_POSTING_STRUCT = (
    "struct(doc_id, first, end, centre, recurs, least_size, largest_partner)"
)
# Approximate number of queries or postings in each shard of a shingle.
_SHARE_ROWS = 1024
# Maximum number of tasks used to sort the windows of a hot signature.
_NUM_SHARDS = 256


@dataclass(frozen=True)
class PassageDedupConfig:
    """Thresholds and search parameters for passage deduplication.

    Two runs of ``min_words`` consecutive words are duplicates if the Jaccard similarity of their
    shingle sets is at least ``similarity``. They are compared in the first pass if ``min_votes`` of
    the ``hashes`` agree; other pairs fall back to the exact search.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 6
    min_votes: int = 2

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def find_duplicate_passages(
    docs: DataFrame, rules: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return the word ranges ``[first, end)`` of ``doc_id`` that duplicate text in ``source_id``.

    The source always has the smaller id, so neither the first occurrence of a passage nor
    duplicates within one document are reported. Words are split on whitespace and compared ignoring
    ASCII case. Rows with a null id are skipped, and rows that share an id are deduplicated by
    keeping the greatest text.
    """
    texts = deduplicate_by_id(docs)
    candidates = checkpoint_and_clean_up(
        docs.sparkSession,
        lambda: _interval_join(_pair_windows_by_signature(texts, rules), rules),
    )
    minhash_matches = _verify_bands(_bundle_candidates(candidates, rules), texts, rules)
    return checkpoint(
        _merged(
            _add_missed_passages(minhash_matches, texts, rules), ["doc_id", "source_id"]
        )
    )


def remove_duplicate_passages(
    docs: DataFrame, rules: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove the passages found by :func:`find_duplicate_passages` from ``text``, keeping all rows.

    Adds ``removed`` (the word ranges, each with its earliest source), ``n_removed_words`` and
    ``shares_passage``, which is also true for sources. Other texts, including nulls, are unchanged.
    """
    passages = find_duplicate_passages(docs, rules)
    removal_ranges = _merged(passages, ["doc_id"], source_id="min(source_id)")
    ranges_and_sources = removal_ranges.selectExpr(
        "doc_id", "struct(first, end, source_id) AS cut"
    ).unionByName(
        passages.selectExpr("source_id AS doc_id").distinct(), allowMissingColumns=True
    )
    removals_by_doc = ranges_and_sources.groupBy("doc_id").agg(
        *columns(removed="sort_array(collect_list(cut))")
    )
    deduplicated_text = let(
        "concat_ws('', flatten(zip_with(starts, stops, (a, b) -> slice(words, a + 1, b - a))))",
        words=matches("text", f"[^{WHITE_SPACE}]+[{WHITE_SPACE}]*"),
        starts="array_prepend(removed.end, 0)",
        stops="array_append(removed.first, greatest(size(words), array_max(starts)))",
    )
    return join_results(docs, _broadcast_if_small(removals_by_doc)).withColumns(
        to_column_map(
            text=f"if(size(removed) > 0, {deduplicated_text}, text)",
            removed="coalesce(removed, array())",
            n_removed_words=f"coalesce({total('removed', 'item.end - item.first')}, 0)",
            shares_passage="removed IS NOT NULL",
        )
    )


def cartesian_tree_nodes(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (left, centre, right) for the Cartesian tree nodes spanning at least ``width`` values.

    Each segment of 32-bit values has its own tree, and all trees are built together, level by
    level. Any of several tied minima may be the parent. A span is split in one pass at tied minima
    about half a ``width`` apart, so repetitive text produces neither a deep tree nor extra nodes.
    """
    keys = np.append(
        values << 32 | np.arange(len(values), dtype=np.uint64), np.uint64(0)
    )
    reverse_index_keys = keys ^ _LOW_32_BITS_MASK
    left, right = offsets[:-1], offsets[1:]
    nodes = [np.empty((3, 0), np.int64)]
    while len(wide_idx := np.flatnonzero(right - left >= width)):
        # Order the spans right to left so that reduceat does no work on the gaps between them.
        wide_idx = wide_idx[np.argsort(-left[wide_idx])]
        left, right = left[wide_idx], right[wide_idx]
        spans = np.column_stack((left, right)).ravel()
        first = (np.minimum.reduceat(keys, spans)[::2] & _LOW_32_BITS_MASK).view(
            np.int64
        )
        last = (
            ~np.minimum.reduceat(reverse_index_keys, spans)[::2] & _LOW_32_BITS_MASK
        ).view(np.int64)

        positions = concat_ranges(first, last - first + 1)
        span_idx = segment_ids(sizes_to_offsets(last - first + 1))
        is_minimum = values[positions] == values[first][span_idx]
        centre = positions[is_minimum]
        span_idx = span_idx[is_minimum]
        block = first[span_idx] + (centre - first[span_idx]) // ((width + 1) // 2)
        is_block_start = np.diff(block, prepend=-1) != 0
        centre = centre[is_block_start]
        span_idx = span_idx[is_block_start]
        last = centre[np.diff(span_idx, append=-1) != 0]

        start = np.where(
            centre == first[span_idx], left[span_idx], np.roll(centre, 1) + 1
        )
        nodes.append(
            np.stack((start, centre, right[span_idx]))[
                :, right[span_idx] - start >= width
            ]
        )
        left = np.concatenate((start, last + 1))
        right = np.concatenate((centre, right))
    all_nodes = np.concatenate(nodes, axis=1)
    return tuple(all_nodes[:, np.argsort(all_nodes[1])])


def build_compact_windows(texts: DataFrame, rules: PassageDedupConfig) -> DataFrame:
    """Build each text's compact windows, clipped to the extent of a minimum-length passage."""

    def generate_windows(batches: TextBatches) -> Iterator[dict]:
        for doc_ids, batch_texts in batches:
            shingles, offsets = TokenizedWords(batch_texts).shingles(
                rules.shingle_words
            )
            multipliers = mixed(np.arange(1, rules.hashes + 1, dtype=np.uint64)) | 1
            for tree_idx, multiplier in enumerate(multipliers):
                hashes = shingles * multiplier
                left, centre, right = cartesian_tree_nodes(
                    hashes >> 32, offsets, rules.width
                )
                doc_idx = np.searchsorted(offsets, centre, "right") - 1
                yield {
                    "signature": hashes[centre].view(np.int64),
                    "doc_id": doc_ids.take(doc_idx),
                    "centre": centre - offsets[doc_idx],
                    "before": np.minimum(centre - left, rules.width - 1),
                    "after": np.minimum(right - 1 - centre, rules.width - 1),
                    "tree": np.full(len(centre), tree_idx, np.int32),
                }

    schema = (
        "signature BIGINT, doc_id BIGINT, centre INT, before INT, after INT, tree INT"
    )
    return map_text_partitions(texts, generate_windows, schema)


def _broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and broadcast up to a few megabytes, to avoid shuffling the texts."""
    checkpointed = checkpoint(rows)
    return broadcast(checkpointed) if is_broadcastable(checkpointed) else checkpointed


def _pair_windows_by_signature(
    texts: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Pair each window with the first window of its signature, if that is in another document.

    Windows are shuffled once, and only paired ones are checkpointed. Hot signatures are salted
    across shards, then joined to the first window over all shards. The hot-key estimate only
    affects partitioning, never which pairs are produced.
    """
    sampled_windows = build_compact_windows(
        sample_by_hash(texts, ["bigint(doc_id)"]), rules
    )
    is_hot = col("signature").isin(
        [row[0] for row in hot_keys(sampled_windows, ["signature"]).collect()]
    )
    source_cols = {"source_id": "doc_id"} | {
        f"source_{c}": c for c in ("centre", "before", "after")
    }
    window_spec = (
        "PARTITION BY signature, share ORDER BY doc_id, centre ROWS UNBOUNDED PRECEDING"
    )
    paired = checkpoint(
        build_compact_windows(texts, rules)
        .withColumn(
            "share", when(is_hot, pmod(F.hash("doc_id"), _NUM_SHARDS)).otherwise(0)
        )
        .withColumns(
            {
                name: expr(f"first({c}) OVER ({window_spec})")
                for name, c in source_cols.items()
            }
        )
        .filter(is_hot | expr("doc_id != source_id"))
        .select(
            when(is_hot, col("signature")).alias("hot"),
            *source_cols.values(),
            *source_cols,
        )
    )
    hot_windows = paired.filter("hot IS NOT NULL")
    first_windows = hot_windows.groupBy("hot").agg(
        F.min(struct(*source_cols)).alias("first")
    )
    return (
        hot_windows.drop(*source_cols)
        .join(broadcast(first_windows.select("hot", "first.*")), "hot")
        .filter("doc_id != source_id")
        .unionByName(paired.filter("hot IS NULL"))
    )


def _interval_join(window_pairs: DataFrame, rules: PassageDedupConfig) -> DataFrame:
    """Return candidate shingle ranges to compare with the source at an offset of ``shift``.

    Each pair of windows with the same signature votes for the interval of passage starts contained
    in both. A sweep line over the endpoints counts the votes. Ranges are padded because votes can
    be missed.
    """
    width = rules.width
    pair_keys = ["doc_id", "source_id", "shift"]
    votes = window_pairs.selectExpr(
        "doc_id",
        "source_id",
        *named(
            shift="source_centre - centre",
            opens="centre - least(before, source_before)",
            closes=f"centre + least(after, source_after) - {width} + 2",
        ),
    ).filter("opens < closes")
    endpoints_expr = "stack(2, opens, 1, closes, -1) AS (at, step)"
    # Within a duplicated passage, each interval starts where another ends, so their steps cancel.
    endpoints = (
        votes.repartition(*pair_keys)
        .selectExpr(*pair_keys, endpoints_expr)
        .groupBy(*pair_keys, "at")
        .agg(*columns(step="sum(step)"))
        .filter("step != 0")
    )
    window_spec = f"PARTITION BY {', '.join(pair_keys)} ORDER BY at"
    vote_counts = endpoints.selectExpr(
        *pair_keys,
        *named(
            first=f"greatest(at - {width}, -shift, 0)",
            end=f"lead(at) OVER ({window_spec}) + {2 * width}",
            votes=f"sum(step) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)",
        ),
    )
    return _merged(vote_counts.filter(f"votes >= {rules.min_votes}"), pair_keys)


def _add_missed_passages(
    found: DataFrame, texts: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Extend ``found`` with the duplicates that the min-hash pass missed, using an exact search.

    An unresolved passage is compared with the first posting of each of its rare shingles, then a
    few more, and finally those of every context. It is dropped once resolved, and the last round
    keeps two matches per start, which avoids listing all pairs of exact or near-duplicates.
    """
    start_ranges = found.selectExpr(
        "stack(2, doc_id, struct(opens, closes), source_id, NULL) AS (doc_id, starts)"
    )
    resolved = _broadcast_if_small(
        start_ranges.groupBy("doc_id").agg(*columns(settled="collect_set(starts)"))
    )
    annotated_texts = texts.join(resolved, "doc_id", "left")
    keys = checkpoint(
        build_passage_keys(
            annotated_texts, rules.shingle_words, rules.width, rules.similarity
        )
    )
    queries = checkpoint(_get_unresolved_keys(keys, found))
    postings = keys
    for n_buckets in _LOTS:
        pairs = checkpoint(
            _join_candidate_postings(
                queries,
                _get_first_and_last_postings(
                    postings, f"pmod(xxhash64(doc_id), {n_buckets})"
                ),
            )
        )
        if pairs.isEmpty():
            return found
        size_filtered_pairs = pairs.filter(
            "least_size <= other.largest_partner AND other.least_size <= largest_partner"
        )
        found = found.unionByName(
            _verify_bands(_aligned(size_filtered_pairs, rules), texts, rules)
        )
        queries = checkpoint(
            _get_unresolved_keys(pairs.select(*keys.columns).distinct(), found)
        )
        query_keys = checkpoint(queries.selectExpr("sought AS key").distinct())
        postings = join_stored_table(keys, query_keys, ["key"], ["doc_id"], "left_semi")
    pairs = _match_postings_sharded(
        queries, _get_first_and_last_postings(postings, "context"), texts, rules
    )
    return found.unionByName(_verify_bands(_aligned(pairs, rules), texts, rules))


def _get_unresolved_keys(keys: DataFrame, found: DataFrame) -> DataFrame:
    """Return keys with a start not covered by ``found``; ``is_alone`` flags unmatched documents."""
    start_ranges = _merged(
        found.selectExpr("doc_id", "opens AS first", "closes AS end"), ["doc_id"]
    )
    resolved = start_ranges.selectExpr(
        *named(cut_id="doc_id", opens="first", closes="end")
    )
    matched_docs = found.selectExpr(
        "explode(array(doc_id, source_id)) AS doc_id", "false AS is_alone"
    )
    return (
        keys.join(
            resolved,
            expr("doc_id = cut_id AND opens <= first AND end <= closes"),
            "left_anti",
        )
        .join(matched_docs.distinct(), "doc_id", "left")
        .fillna({"is_alone": True})
    )


def _get_first_and_last_postings(keys: DataFrame, lot: str) -> DataFrame:
    """Return the first and last posting per key and bucket; ``lot`` is the bucketing expression."""
    postings = keys.selectExpr(*named(sought="key", lot=lot, other=_POSTING_STRUCT))
    first_and_last = "array_distinct(array(min(other), max(other)))"
    return postings.groupBy("sought", "lot").agg(*columns(ends=first_and_last))


def _join_candidate_postings(queries: DataFrame, ends: DataFrame) -> DataFrame:
    """Join each query to its key's short posting list; later documents require ``is_alone``."""
    posting_lists = ends.groupBy("sought").agg(
        *columns(ends="flatten(collect_list(ends))")
    )
    return (
        salted_join(queries, posting_lists, ["sought"], ["doc_id"], "inner")
        .withColumn("other", explode("ends"))
        .filter("other.doc_id < doc_id OR (is_alone AND other.doc_id > doc_id)")
        .drop("ends", "is_alone")
    )


def _match_postings_sharded(
    queries: DataFrame, ends: DataFrame, texts: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Match queries to postings, keeping the first and the best match for each start.

    Unlike :func:`_join_candidate_postings`, this handles posting lists of any size. Both sides of
    a key are sharded, and every query shard is compared with every posting shard. Small shard pairs
    are batched into one group.
    """
    sides = checkpoint(
        queries.selectExpr(
            "sought", "true AS seeks", "is_alone", f"{_POSTING_STRUCT} AS passage"
        ).union(ends.selectExpr("sought", "false", "false", "explode(ends)"))
    )
    counts = sides.groupBy("sought").agg(
        *columns(
            n_seeking=f"ceil(count_if(seeks) / {_SHARE_ROWS})",
            n_holding=f"ceil(count_if(NOT seeks) / {_SHARE_ROWS})",
        )
    )
    shard_counts = checkpoint(counts)
    range_cols = to_column_map(
        text_id="passage.doc_id",
        start="passage.first",
        stop=f"passage.end + {rules.width - 1}",
    )
    shingled = checkpoint(
        _with_shingles(sides.withColumns(range_cols), texts, rules, ["sought"])
    )
    rows = join_stored_table(shingled, shard_counts, ["sought"], ["text_id"])
    n_rows = rows.selectExpr("sum(if(seeks, n_holding, n_seeking))").first()[0] or 0

    def assign_shards(is_own_side: str, n_shards: str) -> Column:
        own_shard = f"array(pmod(xxhash64(passage), {n_shards}))"
        return expr(
            f"explode(if({is_own_side}, {own_shard}, sequence(0, {n_shards} - 1)))"
        )

    passage_type = sides.schema["passage"].dataType.simpleString()
    return (
        rows.withColumn("seeking", assign_shards("seeks", "n_seeking"))
        .withColumn("holding", assign_shards("NOT seeks", "n_holding"))
        .selectExpr(
            "xxhash64(sought, seeking, holding) AS meeting", *sides.columns, "part"
        )
        .withColumn("group", pmod("meeting", n_rows // _SHARE_ROWS + 1))
        .groupBy("group")
        .applyInArrow(
            lambda group: _find_best_matches(group, rules),
            f"passage {passage_type}, start BIGINT, common BIGINT, other {passage_type}",
        )
        .groupBy("passage", "start")
        .agg(*columns(kept="array(min(other), min(struct(-common, other)).other)"))
        .selectExpr("passage.*", "explode(kept) AS other")
        .distinct()
    )


def _find_best_matches(rows: pa.Table, rules: PassageDedupConfig) -> pa.Table:
    """For each query start, return the first similar posting and the one with the largest overlap.

    Each start is compared only with the posting starts that :func:`_aligned` would align it with.
    """
    passages = rows["passage"].combine_chunks()
    fields = [field.to_numpy(zero_copy_only=False) for field in passages.flatten()]
    doc_id, first, end, centre, recurs, min_size, max_partner_size = fields
    shard_pair, is_query, is_unmatched = (
        rows[name].to_numpy() for name in ("meeting", "seeks", "is_alone")
    )
    n_starts = end - first
    centre_offset = centre - first
    data, byte_offsets = flatten_bytes(rows["part"].combine_chunks())
    vocab, shingle_ids = np.unique(data.view(np.uint32), return_inverse=True)

    # Build one row of 1-based shingle ids per start, with duplicates replaced by 0.
    shingle_sets = sliding_window_view(shingle_ids + 1, rules.width)[
        concat_ranges(byte_offsets[:-1] // 4, n_starts)
    ]
    shingle_sets.sort()
    shingle_sets[:, 1:] *= shingle_sets[:, 1:] != shingle_sets[:, :-1]
    sizes = np.count_nonzero(shingle_sets, axis=1)
    set_offsets = sizes_to_offsets(n_starts)
    order = np.lexsort(fields[::-1])
    postings = order[~is_query[order]]
    results = [np.empty((4, 0), np.int64)]
    for query in np.flatnonzero(is_query):
        candidates = postings[shard_pair[postings] == shard_pair[query]]
        candidates = candidates[
            (np.not_equal if is_unmatched[query] else np.less)(
                doc_id[candidates], doc_id[query]
            )
        ]
        candidates = candidates[
            (min_size[candidates] <= max_partner_size[query])
            & (min_size[query] <= max_partner_size[candidates])
        ]
        if not len(candidates):
            continue
        starts = np.arange(n_starts[query])
        posting = np.repeat(candidates, n_starts[candidates])
        query_rows = set_offsets[query] + starts
        posting_rows = concat_ranges(set_offsets[candidates], n_starts[candidates])
        overlap = _count_overlaps(
            shingle_sets[query_rows], shingle_sets[posting_rows], len(vocab)
        )
        shift = np.clip(
            centre_offset[posting] - centre_offset[query],
            1 - len(starts),
            n_starts[posting] - 1,
        )
        is_aligned = starts[:, None] == posting_rows - set_offsets[posting] - shift
        overlap *= is_aligned | recurs[posting] | recurs[query]
        overlap *= (
            overlap / (sizes[query_rows, None] + sizes[posting_rows] - overlap)
            >= rules.similarity
        )
        starts = starts[overlap.any(axis=1)]
        for match in (
            (overlap[starts] > 0).argmax(axis=1),
            overlap[starts].argmax(axis=1),
        ):
            match_overlap = overlap[starts, match].astype(np.int64)
            results.append(
                [np.full_like(starts, query), starts, match_overlap, posting[match]]
            )
    query, start, overlap, matched_posting = np.hstack(results)
    arrays = [passages.take(query), start, overlap, passages.take(matched_posting)]
    return pa.table(arrays, ["passage", "start", "common", "other"])


def _count_overlaps(own: np.ndarray, other: np.ndarray, max_id: int) -> np.ndarray:
    """Count the ids (1 to ``max_id``) shared by each pair of rows; ``own`` should be small."""
    own_ids = np.union1d(own, 0)
    id_to_column = np.zeros(max_id + 1, np.int64)
    id_to_column[own_ids] = np.arange(len(own_ids))

    def to_multi_hot(rows: np.ndarray) -> np.ndarray:
        is_member = np.zeros((len(rows), len(own_ids)), np.float32)
        is_member[np.arange(len(rows))[:, None], id_to_column[rows]] = 1
        return is_member[:, 1:]

    return to_multi_hot(own) @ to_multi_hot(other).T


def _bundle_candidates(candidates: DataFrame, rules: PassageDedupConfig) -> DataFrame:
    """Convert ranges to single-shift bands, grouping nearby ranges and shifts into a ``bundle``."""
    bucket_exprs = {
        name: f"floor({name} / {4 * rules.width})" for name in ("first", "shift")
    }
    return candidates.withColumns(
        to_column_map(
            source_first="first + shift",
            source_end="end + shift",
            last_shift="shift",
            bundle=f"struct({', '.join(named(**bucket_exprs))})",
        )
    )


def _aligned(pairs: DataFrame, rules: PassageDedupConfig) -> DataFrame:
    """Build one band for each pair of passages that share a rare shingle.

    Passages are aligned on that shingle, or at every shift if it recurs. Bands are padded to cover
    nearby edits, and overlapping or adjacent bands are grouped into a ``bundle``.
    """
    side_exprs = named(
        own=f"greatest({_POSTING_STRUCT}, other)",
        source=f"least({_POSTING_STRUCT}, other)",
    )
    min_shift = "source.first - own.end + 1"
    max_shift = "source.end - 1 - own.first"
    anchor_shift = (
        f"least(greatest(source.centre - own.centre, {min_shift}), {max_shift})"
    )
    shifted = pairs.selectExpr(*side_exprs).withColumns(
        to_column_map(
            shift=f"if(own.recurs OR source.recurs, {min_shift}, {anchor_shift})",
            last_shift=f"if(own.recurs OR source.recurs, {max_shift}, {anchor_shift})",
        )
    )
    width = rules.width
    pair_keys = ["doc_id", "source_id"]
    bands = shifted.selectExpr(
        "shift",
        "last_shift",
        *named(
            doc_id="own.doc_id",
            source_id="source.doc_id",
            first=f"greatest(greatest(own.first, source.first - last_shift) - {width}, 0)",
            end=f"least(own.end, source.end - shift) + {2 * width}",
            source_first=f"greatest(greatest(source.first, own.first + shift) - {width}, 0)",
            source_end=f"least(source.end, own.end + last_shift) + {2 * width}",
        ),
    )
    bands = _with_merged_interval_start(
        bands, pair_keys, "least_shift", "shift", "last_shift"
    )
    bands = _with_merged_interval_start(
        bands, [*pair_keys, "least_shift"], "least_first"
    )
    return bands.withColumn("bundle", struct("least_shift", "least_first"))


def _verify_bands(
    bands: DataFrame, texts: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Return the passages within the bands that are confirmed duplicates of their source.

    Each ``bundle`` of a document pair is collected into one row, so its shingles are shuffled once.
    """
    bundles = checkpoint(
        bands.groupBy("doc_id", "source_id", "bundle").agg(
            *columns(
                members=f"collect_list(struct({', '.join(_BAND_COLUMNS)}))",
                own="struct(min(first) AS start, max(end) AS stop)",
                source="struct(min(source_first) AS start, max(source_end) AS stop)",
            )
        )
    )
    sides_expr = (
        "stack(2, members, own.start, own.stop, NULL, source.start, source.stop)"
    )
    shingle_ranges = bundles.selectExpr(
        "doc_id", "source_id", "bundle", f"{sides_expr} AS (members, start, stop)"
    ).withColumns(to_column_map(text_id="if(members IS NULL, source_id, doc_id)"))
    paired = (
        _with_shingles(shingle_ranges, texts, rules, ["doc_id", "start"])
        .groupBy("doc_id", "source_id", "bundle")
        .agg(
            *columns(
                members="collect_list(members)[0]",
                own="collect_list(struct(start, part)) FILTER (WHERE members IS NOT NULL)[0]",
                source="collect_list(struct(start, part)) FILTER (WHERE members IS NULL)[0]",
            )
        )
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                passages.drop_columns("bundle")
                for passages in _search_bundles(batch, rules)
            )

    return checkpoint(paired.mapInArrow(verify_batches, _PASSAGE_SCHEMA))


def _with_merged_interval_start(
    intervals: DataFrame,
    keys: Sequence[str],
    name: str,
    first: str = "first",
    end: str = "end",
) -> DataFrame:
    """Add column ``name`` with the start of the merged interval that contains each row, per key."""
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {first}, {end}"
    prev_max_end = f"max({end}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_starts = intervals.withColumn(
        "opening", expr(f"if({first} <= {prev_max_end}, NULL, {first})")
    )
    return with_starts.withColumn(
        name, expr(f"max(opening) OVER ({window_spec})")
    ).drop("opening")


def _merged(intervals: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Merge overlapping or adjacent ``[first, end)`` intervals for each key."""
    grouped = _with_merged_interval_start(intervals, keys, "first").groupBy(
        *keys, "first"
    )
    return grouped.agg(*columns(end="max(end)", **aggregates))


def _with_shingles(
    wanted: DataFrame,
    texts: DataFrame,
    rules: PassageDedupConfig,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add a ``part`` column with the shingles of ``text_id`` in the range ``[start, stop)``."""

    def compute_shingles(batches: TextBatches) -> Iterator[dict]:
        for doc_ids, batch_texts in batches:
            shingles, offsets = TokenizedWords(batch_texts).shingles(
                rules.shingle_words
            )
            yield {
                "text_id": doc_ids,
                "shingles": to_binary_array(shingles.astype(np.uint32), offsets),
            }

    required_ids = _broadcast_if_small(
        wanted.selectExpr("text_id AS doc_id").distinct()
    )
    required_texts = texts.join(required_ids, "doc_id", "left_semi")
    shingles = map_text_partitions(
        required_texts, compute_shingles, "text_id BIGINT, shingles BINARY"
    )
    return (
        salted_join(wanted, shingles, ["text_id"], spread_by, "inner")
        .withColumn(
            "part", expr("substring(shingles, 4 * start + 1, 4 * (stop - start))")
        )
        .drop("shingles")
    )


def _search_bundles(
    bundles: pa.RecordBatch, rules: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each bundle's passages, via :func:`_find_covering_passages` for multi-shift bands."""
    bands = bundles["members"].flatten()
    shift_spans = bands.field("last_shift").to_numpy() - bands.field("shift").to_numpy()
    shift_spans = np.add.reduceat(
        shift_spans,
        sizes_to_offsets(bundles["members"].value_lengths().to_numpy())[:-1],
    )
    single_shift = bundles.filter(shift_spans == 0)
    multi_shift = bundles.filter(shift_spans > 0)
    yield from (
        _verified(batch, rules)
        for batch in _iter_alignment_batches(
            single_shift, _compute_alignments(single_shift)
        )
    )
    for batch_slice in batch_slices_by_size(
        8 * shift_spans[shift_spans > 0]
        + 4 * np.diff(_get_side_shingles(multi_shift, "own")[1])
    ):
        yield from _find_covering_passages(multi_shift[batch_slice], rules)


def _find_covering_passages(
    bundles: pa.RecordBatch, rules: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield passages that cover the same words and starts as verifying every alignment would.

    In repetitive text, most shifts produce redundant matches. An alignment is therefore verified
    only if its range has a shingle or start from :func:`_find_candidate_spans` not yet covered.
    """
    offsets = _get_side_shingles(bundles, "own")[1]
    base_offsets = offsets[:-1] - bundles["own"].field("start").to_numpy()

    def build_coverage_mask(positions: np.ndarray) -> np.ndarray:
        first, end, opens, closes = positions
        shingle_coverage = count_interval_coverage(
            first, end - rules.shingle_words + 1, offsets[-1]
        )
        return (
            np.stack(
                (shingle_coverage, count_interval_coverage(opens, closes, offsets[-1]))
            )
            > 0
        )

    is_uncovered = build_coverage_mask(_find_candidate_spans(bundles, rules))
    pending = _compute_alignments(bundles)
    for stride in _STRIDES:
        bundle_idx, shift = pending[:2]
        first, end = np.minimum(
            base_offsets[bundle_idx] + pending[2:], offsets[bundle_idx + 1]
        )
        n_uncovered_before = sizes_to_offsets(is_uncovered.any(axis=0))
        has_uncovered = n_uncovered_before[first] < n_uncovered_before[end]
        is_on_stride = shift % stride == 0
        for batch in _iter_alignment_batches(
            bundles, pending[:, has_uncovered & is_on_stride]
        ):
            passages = _verified(batch, rules)
            positions = np.stack(
                [passages[name].to_numpy() for name in _POSITION_COLUMNS]
            )
            is_uncovered &= ~build_coverage_mask(
                positions + base_offsets[passages["bundle"].to_numpy()]
            )
            yield passages
        pending = pending[:, has_uncovered & ~is_on_stride]


def _find_candidate_spans(
    bundles: pa.RecordBatch, rules: PassageDedupConfig
) -> np.ndarray:
    """Return the spans of each bundle's ``own`` side that could match at some shift.

    Calls :func:`_find_similar_spans` with an upper bound on each subsequence's similarity: the
    fraction of its distinct shingles that appear in the source.
    """
    sides = [_get_side_shingles(bundles, name) for name in ("own", "source")]
    own, source = (segment_ids(offsets) << 32 | shingles for shingles, offsets in sides)
    is_shared = np.isin(own, source)
    offsets = sides[0][1]
    positions = np.arange(len(own))
    order = np.argsort(own, kind="stable")
    prev_positions = np.full(len(own), -1)
    prev_positions[order[1:]] = np.where(np.diff(own[order]) == 0, order[:-1], -1)
    first_starts = np.maximum(prev_positions, positions - rules.width) + 1
    overlap = count_interval_coverage(
        first_starts[is_shared], positions[is_shared] + 1, len(own)
    )
    return _find_similar_spans(
        overlap / count_interval_coverage(first_starts, positions + 1, len(own)),
        is_shared,
        offsets,
        rules,
    )


def _get_side_shingles(
    bundles: pa.RecordBatch, side: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened shingles and per-bundle offsets of the ``own`` or ``source`` side."""
    data, byte_offsets = flatten_bytes(bundles[side].field("part"))
    return data.view(np.uint32), byte_offsets // 4


def _compute_alignments(bundles: pa.RecordBatch) -> np.ndarray:
    """Return (bundle, shift, first, end), merging overlapping or adjacent band ranges per shift."""
    bands = bundles["members"].flatten()
    first, end, source_first, source_end, min_shift, max_shift = (
        bands.field(f).to_numpy() for f in _BAND_COLUMNS
    )
    band_idx = segment_ids(sizes_to_offsets(max_shift - min_shift + 1))
    shift = concat_ranges(min_shift, max_shift - min_shift + 1)
    bundle_idx = segment_ids(
        sizes_to_offsets(bundles["members"].value_lengths().to_numpy())
    )[band_idx]
    first = np.maximum(first[band_idx], source_first[band_idx] - shift)
    end = np.minimum(end[band_idx], source_end[band_idx] - shift)

    # Sorting starts and ends independently changes the ranges but preserves their union.
    end = end[np.lexsort((end, shift, bundle_idx))]
    sorted_starts = np.stack((bundle_idx, shift, first))[
        :, np.lexsort((first, shift, bundle_idx))
    ]
    is_new_range = np.ones(len(end), bool)
    is_new_range[1:] = np.diff(sorted_starts[:2]).any(axis=0) | (
        sorted_starts[2, 1:] > end[:-1]
    )
    return np.vstack((sorted_starts[:, is_new_range], end[np.roll(is_new_range, -1)]))


def _iter_alignment_batches(
    bundles: pa.RecordBatch, alignments: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield alignments with their shingles from both texts, in batches of a few megabytes."""
    bundle_idx, shift, first, end = alignments
    sizes = end - first
    for batch_slice in batch_slices_by_size(4 * sizes):
        row_idx = bundle_idx[batch_slice]
        candidates = bundles.select(["doc_id", "source_id"]).take(row_idx)
        candidates = candidates.append_column("bundle", pa.array(row_idx))
        for side, start in {
            "own": first[batch_slice],
            "source": first[batch_slice] + shift[batch_slice],
        }.items():
            side_shingles, offsets = _get_side_shingles(bundles, side)
            flat_starts = (
                offsets[row_idx]
                + start
                - bundles[side].field("start").to_numpy()[row_idx]
            )
            lengths = np.clip(offsets[row_idx + 1] - flat_starts, 0, sizes[batch_slice])
            shingles = to_binary_array(
                side_shingles[concat_ranges(flat_starts, lengths)],
                sizes_to_offsets(lengths),
            )
            candidates = candidates.append_column(side, shingles)
        yield candidates.append_column("first", pa.array(first[batch_slice]))


def _verified(candidates: pa.RecordBatch, rules: PassageDedupConfig) -> pa.RecordBatch:
    """Return the spans where aligned ``own`` and ``source`` shingles meet the Jaccard threshold."""
    width = rules.width
    sides = [flatten_bytes(candidates[name]) for name in ("own", "source")]
    sizes = np.minimum(*(np.diff(byte_offsets) for _, byte_offsets in sides)) // 4
    own, source = (
        data.view(np.uint32)[concat_ranges(byte_offsets[:-1] // 4, sizes)]
        for data, byte_offsets in sides
    )
    offsets = sizes_to_offsets(sizes)
    candidate_idx = segment_ids(offsets)
    all_positions = np.arange(offsets[-1])

    # Sort by shingle, then position, so each occurrence follows the previous one in either text.
    interleaved = np.column_stack((own, source)).ravel().astype(np.uint64)
    sorted_keys = np.sort(
        interleaved << 32 | np.arange(len(interleaved), dtype=np.uint64)
    )
    shingles = sorted_keys >> 32
    positions = (sorted_keys & _LOW_32_BITS_MASK).view(np.int64) >> 1
    in_source = (sorted_keys & 1).astype(bool)

    def count_distinct(selection: np.ndarray | slice) -> np.ndarray:
        """Count the distinct selected shingles in each sliding window of ``width`` positions."""
        values = shingles[selection]
        selected_positions = positions[selection]
        prev_positions = np.append(
            -1, np.where(values[1:] == values[:-1], selected_positions[:-1], -1)
        )
        return count_interval_coverage(
            np.maximum(prev_positions, selected_positions - width) + 1,
            selected_positions + 1,
            len(all_positions),
        )

    union_size = count_distinct(slice(None))
    overlap = (
        count_distinct(np.flatnonzero(in_source))
        + count_distinct(np.flatnonzero(~in_source))
        - union_size
    )

    in_both = (np.diff(shingles) == 0) & np.diff(in_source)
    match_idx = np.flatnonzero(in_both & (np.diff(positions) < width))
    match_idx = match_idx[
        candidate_idx[positions[match_idx]] == candidate_idx[positions[match_idx + 1]]
    ]
    is_shared = np.zeros(len(all_positions), bool)
    is_shared[positions[match_idx + in_source[match_idx]]] = True

    spans = _find_similar_spans(overlap / union_size, is_shared, offsets, rules)
    matched_rows = candidate_idx[spans[0]]
    base_offsets = candidates["first"].to_numpy()[matched_rows] - offsets[matched_rows]
    passages = candidates.drop_columns(["own", "source", "first"]).take(matched_rows)
    for name, span_positions in zip(_POSITION_COLUMNS, spans):
        passages = passages.append_column(name, pa.array(span_positions + base_offsets))
    return passages


def _find_similar_spans(
    similarity: np.ndarray,
    is_shared: np.ndarray,
    offsets: np.ndarray,
    rules: PassageDedupConfig,
) -> np.ndarray:
    """Return the spans covered by similar subsequences, trimmed to shared shingles.

    Each span is (first, end, opens, closes), and its subsequences start in ``[opens, closes)``.
    """
    segment_idx = segment_ids(offsets)
    is_full_window = (
        np.arange(len(segment_idx)) + rules.width <= offsets[segment_idx + 1]
    )
    similar_starts = np.flatnonzero(is_full_window & (similarity >= rules.similarity))
    is_uncovered = (
        count_interval_coverage(
            similar_starts, similar_starts + rules.width, len(segment_idx)
        )
        == 0
    )
    shared_positions = np.flatnonzero(is_shared & ~is_uncovered)
    span_ids = np.cumsum(is_uncovered) + segment_idx
    unique_span_ids, first_idx, counts = np.unique(
        span_ids[shared_positions], return_index=True, return_counts=True
    )
    opens = similar_starts[np.searchsorted(span_ids[similar_starts], unique_span_ids)]
    closes = (
        similar_starts[
            np.searchsorted(span_ids[similar_starts], unique_span_ids, "right") - 1
        ]
        + 1
    )
    first = shared_positions[first_idx]
    end = shared_positions[first_idx + counts - 1] + rules.shingle_words
    return np.stack((first, end, opens, closes))[:, end - first >= rules.min_words]
