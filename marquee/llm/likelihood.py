"""Document scoring by masked pseudo-likelihood, with a model trained on the whole corpus.

Each token is masked in turn and predicted from its left and right context:

    P(token | context) = P(class | context) * P(token | class).

A window network predicts the first factor. Classes are frequency bands, and the most frequent words
each have their own class. The second factor is the word's exact relative frequency within its class
in the corpus. This also holds for the unbounded set of rare words, whose counts stay in a
DataFrame. Tokens are split on whitespace and are ASCII case-insensitive.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from marquee.functions.sql import columns, named
from marquee.llm.arrays import (
    TokenizedWords,
    sizes_to_offsets,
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
from marquee.llm.window_network import NetworkShape, WindowNetwork
from marquee.operators.lookups import salted_join

_BATCH_TOKENS = 2048
# Sum weights as fixed-point integers so that their mean does not depend on task order.
_WEIGHT_UNIT = 2.0**-14
_MERGED_AT_ONCE = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Model dimensions and training hyperparameters.

    The top ``vocabulary`` words are broadcast to the tasks. The top ``embedded`` of those have
    their own embedding, and the rest share one per class. Each of the ``epochs`` trains on every
    document once and averages the tasks' weights ``merges`` times.
    """

    vocabulary: int = 2**18
    embedded: int = 4096
    classes: int = 48
    radius: int = 2
    embedding: int = 12
    hidden: int = 24
    epochs: int = 1
    merges: int = 3
    learning_rate: float = 0.1
    seed: int = 0


class _Vocabulary:
    """Frequent words by rank, followed by an out-of-vocabulary entry and a padding entry."""

    def __init__(self, top_words: pa.Table, rare_total: int, config: TrainingConfig):
        counts = top_words["count"].to_numpy()
        self.index = pd.Index(top_words["word"].to_numpy())
        self.rare = len(counts)
        self.edge = len(counts) + 1
        bands = sizes_to_offsets(counts)[:-1] * config.classes // max(counts.sum(), 1)
        classes = np.unique(np.append(bands, config.classes), return_inverse=True)[1]
        counts = np.append(counts, rare_total)
        class_totals = np.bincount(classes, counts)

        ranks = np.arange(len(counts))
        n_embedded = min(config.embedded, self.rare)
        self.inputs = np.append(
            np.where(ranks < n_embedded, ranks, n_embedded + classes) + 1, 0
        )
        self.targets = np.append(classes, -1)
        self.log_share_of_class = np.log(counts / class_totals[classes])
        self.class_shares = class_totals / class_totals.sum()
        self.shape = NetworkShape(
            n_embedded + len(class_totals) + 1,
            len(class_totals),
            config.radius,
            config.embedding,
            config.hidden,
        )

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        indices = self.index.get_indexer(hashes)
        return np.where(indices < 0, self.rare, indices)

    def batches(self, stream: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (inputs, targets) batches from a stream of word ranks padded around each text."""
        inputs = self.inputs[stream]
        targets = self.targets[stream]
        radius = self.shape.radius
        for start in range(radius, len(stream) - radius, _BATCH_TOKENS):
            end = min(start + _BATCH_TOKENS, len(stream) - radius)
            yield inputs[start - radius : end + radius], targets[start:end]


@dataclass(frozen=True)
class MaskedModel:
    """A trained model. ``rare_total`` is the count of all rare words, plus one for unseen words."""

    vocabulary: _Vocabulary
    weights: np.ndarray
    word_counts: DataFrame
    rare_total: int


def train_masked_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Compute word counts and train the network on the full corpus.

    Each task trains a model replica on its partition, and the replicas are averaged, weighted by
    token count. The result depends on the input partitioning, but not on retries or timing.
    """

    def count_words(batches: TextBatches) -> Iterator[dict]:
        for _, texts in batches:
            words, counts = np.unique(
                TokenizedWords(texts).hashes(), return_counts=True
            )
            yield {"word": words.view(np.int64), "count": counts}

    partial_counts = map_text_partitions(docs, count_words, "word BIGINT, count BIGINT")
    counts = checkpoint(
        partial_counts.groupBy("word").agg(*columns(count="sum(count)"))
    )
    top_words, n_tokens = _get_top_words(counts, config.vocabulary)
    rare_total = n_tokens - int(top_words["count"].to_numpy().sum()) + 1
    vocabulary = _Vocabulary(top_words, rare_total, config)

    weights = vocabulary.shape.initial_weights(vocabulary.class_shares, config.seed)
    for epoch in range(config.epochs):
        for shard in range(config.merges):
            shard_df = docs.where(
                f"pmod(xxhash64(doc_id, {epoch}), {config.merges}) = {shard}"
            )
            weights = _train_epoch(shard_df, vocabulary, weights, config.learning_rate)
    return MaskedModel(vocabulary, weights, counts, rare_total)


def _get_top_words(counts: DataFrame, size: int) -> tuple[pa.Table, int]:
    """Return up to ``size`` words by descending count, and the total number of tokens.

    Words with tied counts are kept or dropped together. The count histogram is safe to collect
    because there are fewer than sqrt(2 * n_tokens) distinct counts.
    """
    histogram = counts.groupBy("count").agg(*columns(words="count(*)")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    count = histogram["count"].to_numpy()
    n_words = histogram["words"].to_numpy()
    cutoff = count[np.cumsum(n_words) > size].max(initial=0)
    top_words = counts.where(f"count > {cutoff}").toArrow()
    return top_words.sort_by([("count", "descending"), ("word", "ascending")]), int(
        count @ n_words
    )


def _train_epoch(
    docs: DataFrame, vocabulary: _Vocabulary, start: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Train for one pass and average the tasks' weights, using tree aggregation for many tasks."""
    get_model = cache_per_worker(docs.sparkSession, tuple, (vocabulary, start))

    def train_partition(batches: TextBatches) -> Iterator[dict]:
        vocab, weights = get_model()
        network = WindowNetwork(vocab.shape, weights)
        n_tokens = 0
        for _, texts in batches:
            words = TokenizedWords(texts)
            ranks = vocab.ranks(words.hashes().view(np.int64))
            for batch in vocab.batches(
                words.spaced(ranks, vocab.shape.radius, vocab.edge)[0]
            ):
                network.learn(*batch, learning_rate)
            n_tokens += len(ranks)
        n_steps = -(-n_tokens // _BATCH_TOKENS)
        scaled_weights = (
            np.rint(network.weights / _WEIGHT_UNIT).astype(np.int64) * n_steps
        )
        yield {"sums": [np.append(scaled_weights, n_steps).tobytes()]}

    def sum_weights(replicas: pa.Table) -> pa.Table:
        sums = sum(
            np.frombuffer(replica, np.int64) for replica in replicas["sums"].to_pylist()
        )
        return pa.table({"part": replicas["part"][:1], "sums": [sums.tobytes()]})

    replicas = map_text_partitions(docs, train_partition, "sums BINARY").withColumn(
        "part", spark_partition_id()
    )
    n_replicas = docs.rdd.getNumPartitions()
    while n_replicas > _MERGED_AT_ONCE:
        grouped = replicas.withColumn(
            "part", expr(f"part DIV {_MERGED_AT_ONCE}")
        ).groupBy("part")
        replicas = grouped.applyInArrow(sum_weights, "part BIGINT, sums BINARY")
        n_replicas = -(-n_replicas // _MERGED_AT_ONCE)
    sums = np.zeros(len(start) + 1, np.int64)
    for replica in replicas.collect():
        sums += np.frombuffer(replica.sums, np.int64)
    return (
        (sums[:-1] / sums[-1] * _WEIGHT_UNIT).astype(np.float32) if sums[-1] else start
    )


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_tokens``, the total ``log_likelihood`` in nats, and ``perplexity`` to each row.

    A text with no words has a log-likelihood of 0 and null perplexity. Words unseen in training
    get a count of 1. Rows with a null id get nulls, and rows that share an id all get the scores
    of their ``max(text)``.
    """
    get_model = cache_per_worker(
        docs.sparkSession, tuple, (model.vocabulary, model.weights)
    )

    def score_partition(batches: TextBatches) -> Iterator[dict]:
        vocab, weights = get_model()
        network = WindowNetwork(vocab.shape, weights)
        radius = vocab.shape.radius
        for doc_ids, texts in batches:
            words = TokenizedWords(texts)
            hashes = words.hashes().view(np.int64)
            ranks = vocab.ranks(hashes)
            stream, positions = words.spaced(ranks, radius, vocab.edge)
            predictions = [
                network.log_probabilities(*batch) for batch in vocab.batches(stream)
            ]
            class_log_probs = np.concatenate([np.zeros(radius), *predictions])[
                positions
            ]
            token_log_probs = class_log_probs + vocab.log_share_of_class[ranks]
            rare_indices = np.flatnonzero(ranks == vocab.rare)
            yield {
                "doc_id": doc_ids,
                "n_tokens": words.counts,
                "known": np.bincount(
                    segment_ids(words.bounds), token_log_probs, len(texts)
                ),
                "rare": to_list_array(
                    hashes[rare_indices], np.searchsorted(rare_indices, words.bounds)
                ),
            }

    schema = "doc_id BIGINT, n_tokens BIGINT, known DOUBLE, rare ARRAY<BIGINT>"
    partial_scores = checkpoint(
        map_text_partitions(deduplicate_by_id(docs), score_partition, schema)
    )
    rare_words = partial_scores.selectExpr("doc_id", "explode(rare) AS word")
    # Sum as decimals so that the result does not depend on row order.
    log_counts = (
        salted_join(
            rare_words,
            model.word_counts.where("count > 1"),
            ["word"],
            ["doc_id"],
            "inner",
        )
        .groupBy("doc_id")
        .agg(*columns(log_counts="double(sum(CAST(ln(count) AS DECIMAL(8, 6))))"))
    )
    score_expr = (
        f"known + coalesce(log_counts, 0) - size(rare) * ln({model.rare_total})"
    )
    scores = partial_scores.join(log_counts, "doc_id", "left").selectExpr(
        "doc_id",
        "n_tokens",
        *named(
            log_likelihood=score_expr,
            perplexity=f"exp(-try_divide({score_expr}, n_tokens))",
        ),
    )
    return join_results(docs, scores)
