"""Exact Jaccard similarity join on documents' word shingle sets, using grouped prefix filtering.

Shingles are ordered by ascending corpus frequency. Two similar sets must share one of their first
few shingles, their *prefix*. Sets are grouped by size and prefix, group pairs are filtered, and
only the remaining candidates are expanded to members and verified (Bouros, Ge and Mamoulis, 2012).
Identical sets are deduplicated to one member, so exact duplicates are never paired.

Words are split on whitespace and are ASCII case-insensitive. A text shorter than a shingle forms
one shingle, and a text with no words matches nothing. Shingles are compared by 64-bit hashes. Rows
with a null id are ignored, and rows that share an id are deduplicated by keeping ``max(text)``.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from marquee.functions.sql import columns, named, evaluate_once
from marquee.llm.arrays import (
    TokenizedWords,
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    to_list_array,
    segment_ids,
)
from marquee.llm.frames import (
    TextBatches,
    checkpoint,
    map_text_partitions,
    deduplicate_by_id,
    cache_per_worker,
    join_results,
)
from marquee.operators.graphs import connected_components
from marquee.operators.lookups import KeyFilter, salted_join
from marquee.session import shuffle_partitions

MAX_HOT_SHINGLES = 250_000
_HOT_SHINGLE_BATCH_THRESHOLD = 8
_POSTINGS_PER_BUCKET = 1_500_000


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    shingles, offsets = TokenizedWords(texts).shingles(shingle_words)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    unique_indices = np.flatnonzero(is_new)
    return shingles[unique_indices[:-1]].view(np.int64), np.searchsorted(
        unique_indices, offsets
    )


class JaccardJoin:
    """Self-join that links documents whose shingle sets meet the Jaccard ``similarity`` threshold.

    ``membership`` maps each document to ``n_shingles`` and ``set_id``, the minimum doc_id among
    documents with the same shingle set.
    """

    def __init__(
        self, docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
    ):
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        self._docs = docs
        self._shingle_words = shingle_words
        self._common, self._whole = (
            Fraction(similarity).limit_denominator().as_integer_ratio()
        )
        self._texts = deduplicate_by_id(docs)

        get_hot_index = cache_per_worker(
            docs.sparkSession, pd.Index, _find_hot_shingles(self._texts, shingle_words)
        )
        sets = checkpoint(
            _summarize_shingle_sets(self._texts, shingle_words, get_hot_index)
        )
        canonical_ids = sets.groupBy("digest").agg(*columns(first_id="min(doc_id)"))
        sets = checkpoint(
            salted_join(
                sets, canonical_ids, ["digest"], ["doc_id"], "inner"
            ).selectExpr(
                "doc_id",
                "n_shingles",
                "if(n_shingles > 0, first_id, doc_id) AS set_id",
                "hot",
            )
        )
        self.membership = sets.drop("hot")
        n_postings = sets.selectExpr("coalesce(sum(n_shingles), 0)").first()[0]
        shared_shingles = _find_shared_shingles(
            self._texts, shingle_words, get_hot_index, n_postings
        )
        self._members = checkpoint(
            self._grouped(sets.where("doc_id = set_id"), shared_shingles)
        )

    def links(self) -> DataFrame:
        """Return matching pairs of distinct sets, ``set_id`` < ``other_id``, with ``similarity``."""
        entries = self._entries(self._members.withColumn("family", lit(0)))
        group_pairs = _find_candidate_group_pairs(
            entries, entries, "group_id <= other_group"
        )
        pairs = group_pairs.join(
            self._members.select("group_id", "set_id"), "group_id"
        ).join(
            self._members.selectExpr("group_id AS other_group", "set_id AS other_id"),
            "other_group",
        )
        return self._verified(_deduplicate_pairs(pairs))

    def components(self) -> DataFrame:
        """Add ``n_shingles`` and ``component_id``, the minimum id in the row's connected component.

        A cluster (``family``) of near-duplicates has quadratically many edges, most of them
        redundant. Each set is therefore first compared only with the leader of each of its prefix
        shingles. All candidate pairs across the resulting clusters are then verified, which keeps
        the result exact.
        """
        members = self._members.withColumn("family", col("set_id"))
        leader_edges = self._verified(self._leader_pairs())
        members = checkpoint(
            _merge_linked_clusters(
                members, leader_edges.selectExpr("set_id", "other_id")
            )
        )
        cross_edges = checkpoint(self._verified(self._pairs_across_families(members)))
        if cross_edges.count():
            members = checkpoint(
                _merge_linked_clusters(
                    members, cross_edges.select("family", "other_family")
                )
            )

        min_ids = members.groupBy("family").agg(*columns(least_id="min(set_id)"))
        labels = salted_join(
            members.select("set_id", "family"), min_ids, ["family"], ["set_id"]
        )
        doc_components = salted_join(
            self.membership, labels, ["set_id"], ["doc_id"]
        ).selectExpr(
            "doc_id", "n_shingles", "coalesce(least_id, set_id) AS component_id"
        )
        return join_results(self._docs, doc_components)

    def _grouped(self, sets: DataFrame, shared_shingles: DataFrame) -> DataFrame:
        """Compute each set's group and prefix, omitting the ``n_own`` shingles unique to it.

        Sets whose prefix has only unique shingles cannot match and are dropped.
        """
        min_overlap = (
            f"(n_shingles * {self._common} + {self._whole - 1}) DIV {self._whole}"
        )
        return (
            sets.join(shared_shingles, "doc_id", "left")
            .withColumn("ordered", expr("concat(coalesce(shared, array()), hot)"))
            .withColumn("n_own", expr("n_shingles - size(ordered)"))
            .where(f"size(ordered) >= {min_overlap}")
            .withColumn(
                "prefix", expr(f"slice(ordered, 1, size(ordered) - {min_overlap} + 1)")
            )
            .selectExpr(
                "doc_id AS set_id",
                "xxhash64(n_shingles, prefix) AS group_id",
                "n_shingles",
                "n_own",
                "prefix",
            )
        )

    def _tokens(self, groups: DataFrame) -> DataFrame:
        """Explode prefixes into tokens, each with the maximum set size for a first match there."""
        remaining = "(n_shingles - n_own - position)"
        max_size = f"{remaining} * {self._common + self._whole} DIV {self._common} - n_shingles"
        tokens = groups.selectExpr("*", "posexplode(prefix) AS (position, token)")
        return tokens.withColumn("largest_partner", expr(max_size)).drop(
            "prefix", "position"
        )

    def _entries(self, members: DataFrame) -> DataFrame:
        """Build the prefix index, deduplicating members of the same group and cluster."""
        return self._tokens(members.drop("set_id").distinct())

    def _leader_pairs(self) -> DataFrame:
        """Pair each token's leader (set_id) with its candidate matches (other_id).

        The leader is the set with the fewest unique shingles among those with that prefix token.
        """
        groups = self._members.groupBy("group_id", "n_shingles", "n_own", "prefix")
        entries = self._tokens(groups.agg(*columns(set_id="min(set_id)")))
        leader_expr = "min(struct(n_own, set_id, n_shingles, largest_partner))"
        leaders = entries.groupBy("token").agg(*columns(leader=leader_expr))
        size_filter = "n_shingles <= leader.largest_partner AND leader.n_shingles <= largest_partner"
        joined = salted_join(entries, leaders, ["token"], ["group_id"], "inner")
        group_leaders = joined.where(size_filter).select("group_id", "leader.set_id")
        group_members = self._members.selectExpr("group_id", "set_id AS other_id")
        pairs = (
            group_leaders.distinct().join(group_members, "group_id").drop("group_id")
        )
        return pairs.where("set_id != other_id")

    def _pairs_across_families(self, members: DataFrame) -> DataFrame:
        """Return all candidate pairs that span two clusters.

        At least one side of each pair is outside the shared shingle's most common cluster.
        """
        entries = self._entries(members)
        main_clusters = (
            entries.groupBy("token", "family")
            .count()
            .groupBy("token")
            .agg(
                *columns(main="max(struct(count, family)).family", families="count(*)")
            )
            .where("families > 1")
        )
        shared_entries = checkpoint(
            salted_join(entries, main_clusters, ["token"], ["group_id"], "inner")
        )
        minority_entries = shared_entries.where("family != main")
        group_pairs = _find_candidate_group_pairs(
            minority_entries, shared_entries, "family != other_family"
        )
        left = members.select("group_id", "family", "set_id")
        right = left.toDF("other_group", "other_family", "other_id")
        pairs = group_pairs.join(left, left.columns[:2]).join(right, right.columns[:2])
        return _deduplicate_pairs(pairs, *_sorted_pair_exprs("family", "other_family"))

    @cached_property
    def _whole_sets(self) -> DataFrame:
        """The full shingle sets of the group members. Only their texts are shingled again."""
        shingle_words = self._shingle_words

        def compute_shingles(batches: TextBatches) -> Iterator[dict]:
            for doc_ids, texts in batches:
                yield {
                    "set_id": doc_ids,
                    "own": to_list_array(*shingle_sets(texts, shingle_words)),
                }

        member_filter = KeyFilter(
            self._members.selectExpr("set_id AS doc_id"), ["doc_id"]
        )
        texts = member_filter.narrow(self._texts, ["doc_id"])
        return checkpoint(
            map_text_partitions(
                texts, compute_shingles, "set_id BIGINT, own ARRAY<BIGINT>"
            )
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Keep pairs whose full sets meet the threshold. Leaders can skew the join on set_id."""
        pairs = checkpoint(pairs)
        overlap = evaluate_once("bigint(size(array_intersect(own, other)))")
        return (
            salted_join(pairs, self._whole_sets, ["set_id"], ["other_id"], "inner")
            .join(self._whole_sets.toDF("other_id", "other"), "other_id")
            .selectExpr(
                *pairs.columns,
                "size(own) + size(other) AS sizes",
                f"{overlap} AS overlap",
            )
            .where(f"overlap * {self._whole} >= (sizes - overlap) * {self._common}")
            .selectExpr(*pairs.columns, "overlap / (sizes - overlap) AS similarity")
        )


def _find_candidate_group_pairs(
    left: DataFrame, right: DataFrame, condition: str
) -> DataFrame:
    """Return the group pairs that share a prefix shingle and pass the positional filter."""
    right_cols = named(
        other_group="group_id",
        other_family="family",
        other_size="n_shingles",
        other_largest="largest_partner",
    )
    return (
        left.join(right.selectExpr("token", *right_cols), "token")
        .where(
            f"{condition} AND n_shingles <= other_largest AND other_size <= largest_partner"
        )
        .select("group_id", "family", "other_group", "other_family")
        .distinct()
    )


def _sorted_pair_exprs(first: str, second: str) -> list[str]:
    return [
        f"least({first}, {second}) AS {first}",
        f"greatest({first}, {second}) AS {second}",
    ]


def _deduplicate_pairs(pairs: DataFrame, *extra_exprs: str) -> DataFrame:
    id_exprs = _sorted_pair_exprs("set_id", "other_id")
    return (
        pairs.where("set_id != other_id").selectExpr(*id_exprs, *extra_exprs).distinct()
    )


def _merge_linked_clusters(members: DataFrame, cluster_pairs: DataFrame) -> DataFrame:
    """Assign the same ``family`` to all members of clusters connected by ``cluster_pairs``."""
    edges = cluster_pairs.toDF("src", "dst").withColumn("space", lit(0))
    components = connected_components(edges).selectExpr("node AS family", "component")
    joined = members.join(components, "family", "left")
    return joined.withColumn("family", coalesce("component", "family")).drop(
        "component"
    )


def _find_hot_shingles(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Return the shingles that are frequent within individual batches, most frequent last.

    They sort last in the global order and bypass the counting shuffle, where they would be hot
    keys. The join result is the same for any order, so capping this list loses no matches.
    """

    def count_hot_shingles(batches: TextBatches) -> Iterator[dict]:
        for _, batch in batches:
            shingles, counts = np.unique(
                shingle_sets(batch, shingle_words)[0], return_counts=True
            )
            is_hot = counts >= _HOT_SHINGLE_BATCH_THRESHOLD
            yield {"shingle": shingles[is_hot], "docs": counts[is_hot]}

    counts = (
        map_text_partitions(texts, count_hot_shingles, "shingle BIGINT, docs BIGINT")
        .groupBy("shingle")
        .sum("docs")
    )
    top_shingles = counts.orderBy(desc("sum(docs)"), "shingle").limit(MAX_HOT_SHINGLES)
    return top_shingles.toArrow()["shingle"].to_numpy()[::-1]


def _summarize_shingle_sets(
    texts: DataFrame, shingle_words: int, get_hot_index: Callable[[], pd.Index]
) -> DataFrame:
    """Return each document's set size, set digest, and the ranks of its hot shingles."""

    def summarize(batches: TextBatches) -> Iterator[dict]:
        for doc_ids, batch in batches:
            shingles, offsets = shingle_sets(batch, shingle_words)
            ranks = get_hot_index().get_indexer(shingles)
            by_text = np.sort((segment_ids(offsets) << 32 | ranks)[ranks >= 0])
            counts = np.bincount(by_text >> 32, minlength=len(batch))
            yield {
                "doc_id": doc_ids,
                "n_shingles": np.diff(offsets),
                "digest": list(
                    map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
                ),
                "hot": to_list_array(by_text & 0xFFFFFFFF, sizes_to_offsets(counts)),
            }

    schema = "doc_id BIGINT, n_shingles BIGINT, digest BINARY, hot ARRAY<BIGINT>"
    return map_text_partitions(texts, summarize, schema)


def _find_shared_shingles(
    texts: DataFrame,
    shingle_words: int,
    get_hot_index: Callable[[], pd.Index],
    n_postings: int,
) -> DataFrame:
    """Return each document's non-hot shingles that also occur in other documents, rarest first.

    Postings are packed and shuffled in size-bounded buckets. A shingle is identified by its bucket
    and 32 more hash bits, so collisions can add false candidates but never lose a match. A token's
    high bits hold its frequency band, so that tokens sort from rare to common.
    """
    n_buckets = max(
        shuffle_partitions(texts.sparkSession), n_postings // _POSTINGS_PER_BUCKET
    )

    def pack_postings(batches: TextBatches) -> Iterator[dict]:
        for doc_ids, batch in batches:
            shingles, offsets = shingle_sets(batch, shingle_words)
            cold_indices = np.flatnonzero(get_hot_index().get_indexer(shingles) < 0)
            by_bucket = np.sort(
                (shingles[cold_indices] >> 32) % n_buckets << 32 | cold_indices
            )
            bucket_ids, counts = np.unique(by_bucket >> 32, return_counts=True)
            order = by_bucket & 0xFFFFFFFF
            yield {
                "bucket": bucket_ids,
                "keys": to_binary_array(
                    shingles[order].astype(np.uint32), sizes_to_offsets(counts)
                ),
                "doc_ids": to_binary_array(
                    doc_ids.to_numpy()[segment_ids(offsets)[order]],
                    sizes_to_offsets(counts),
                ),
            }

    def find_shared_tokens(bucket: pa.Table) -> pa.Table:
        keys = flatten_bytes(bucket["keys"].combine_chunks())[0].view(np.uint32)
        doc_ids = flatten_bytes(bucket["doc_ids"].combine_chunks())[0].view(np.int64)
        sorted_postings = np.sort(keys.astype(np.int64) << 31 | np.arange(len(keys)))
        run_lengths = np.diff(
            np.flatnonzero(np.diff(sorted_postings >> 31, prepend=-1, append=-1))
        )
        frequency = np.repeat(run_lengths, run_lengths)
        shared_postings = sorted_postings[frequency > 1]
        band = (3 * np.log2(frequency[frequency > 1])).astype(np.int64)
        token = band << 56 | bucket["bucket"][0].as_py() << 32 | shared_postings >> 31
        return pa.table(
            {"doc_id": doc_ids[shared_postings & 0x7FFFFFFF], "token": token}
        )

    return (
        map_text_partitions(
            texts, pack_postings, "bucket BIGINT, keys BINARY, doc_ids BINARY"
        )
        .groupBy("bucket")
        .applyInArrow(find_shared_tokens, "doc_id BIGINT, token BIGINT")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(*columns(shared="sort_array(collect_list(token))"))
    )
