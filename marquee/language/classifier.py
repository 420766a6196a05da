"""A text classifier with training and inference on Spark."""

from pyspark.sql import DataFrame

from marquee.functions.sql import columns, literal
from marquee.functions.text import has_letter, word_ngrams
from marquee.language.services import DistinctTextService
from marquee.operators.lookups import salted_join
from marquee.sources.scratch import materialize

_SMOOTHING = 0.1


def is_holdout(id_col: str) -> str:
    """Return an SQL predicate that selects, by id, the 20% holdout set used to measure accuracy."""
    return f"{id_col} % 5 = 0"


class TextClassifier(DistinctTextService):
    """Naive Bayes classifier over n-grams of up to ``phrase_words`` words.

    Trains on the ``text`` and ``label`` columns. The model is a table of counts applied with a
    join, so no labels or n-grams are pruned. It predicts the most likely label among those seen with
    any of the text's n-grams, falling back to the most frequent label. A trained classifier is a
    text service; it returns null if the text has no letters or the training set was empty.
    """

    def __init__(self, examples: DataFrame, phrase_words: int = 1):
        super().__init__(self._classify)
        self._phrases = (
            f"explode(array_distinct({word_ngrams('text', phrase_words)})) AS phrase"
        )
        examples = examples.filter("label IS NOT NULL")
        ngrams_df = examples.selectExpr("label", self._phrases)
        self._counts = materialize(ngrams_df.groupBy("phrase", "label").count())
        label_counts_df = examples.groupBy("label").agg(*columns(examples="count(*)"))
        ngram_totals_df = self._counts.groupBy("label").agg(
            *columns(total="sum(count)")
        )
        self.labels = materialize(
            label_counts_df.join(ngram_totals_df, "label", "left")
        )
        self._vocabulary = self._counts.selectExpr("count(DISTINCT phrase)").first()[0]
        self._commonest = self.labels.selectExpr(
            "min(struct(-examples, label)).label"
        ).first()[0]

    def _classify(self, texts_df: DataFrame) -> DataFrame:
        ngrams_df = texts_df.selectExpr("digest", self._phrases)
        # Decimal sums are independent of row order, which keeps results deterministic.
        evidence = f"sum(CAST(ln(1 + count / {_SMOOTHING}D) AS DECIMAL(8, 6)))"
        matched_df = materialize(
            salted_join(ngrams_df, self._counts, ["phrase"], ["digest"], "inner")
        )
        match_counts_df = matched_df.groupBy("digest").agg(
            *columns(known="count(DISTINCT phrase)")
        )
        score = f"ln(examples) + evidence - known * ln(total / {_SMOOTHING}D + {self._vocabulary})"
        predictions_df = (
            matched_df.groupBy("digest", "label")
            .agg(*columns(evidence=evidence))
            .join(match_counts_df, "digest")
            .join(self.labels, "label")
            .groupBy("digest")
            .agg(*columns(label=f"min(struct(-({score}), label)).label"))
        )
        prediction_expr = f"coalesce(label, {literal(self._commonest)}) AS answer"
        classifiable_df = texts_df.filter(has_letter("text"))
        return classifiable_df.join(predictions_df, "digest", "left").selectExpr(
            "digest", prediction_expr
        )
