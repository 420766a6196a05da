"""Language detection and word-by-word translation backed by a lookup table.

A word is a maximal run of Unicode letters, looked up in lowercase and without normalization.
"""

from collections.abc import Callable, Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame

from marquee.functions.sql import (
    bind,
    columns,
    to_column_map,
    literal,
    evaluate_once,
    record,
)
from marquee.functions.text import WORD, empty_to_null, words
from marquee.language.services import DistinctTextService, TextService
from marquee.operators.lookups import salted_join
from marquee.sources.scratch import create_literal_df

MAX_BROADCAST_WORDS = 200_000

_WORD_OR_GAP = rf"{WORD}|\P{{L}}+"


class Lexicon:
    """A lookup table with a unique ``word``, its ``lang``, and one column per translator.

    A lexicon of up to ``max_broadcast`` words is broadcast to the executors to avoid shuffling the
    texts. A larger one is joined to the tokenized texts, with identical results. Neither strategy
    runs Python on the executors.
    """

    def __init__(self, entries_df: DataFrame, max_broadcast: int = MAX_BROADCAST_WORDS):
        self._entries = entries_df
        self._max_broadcast = max_broadcast

    def detector(self) -> TextService:
        """Return a service that picks the language matching the most words, ties alphabetically."""
        if self._small_table is None:
            return DistinctTextService(self._detect_by_join)
        return self._in_place("lang", _detect_language_expr)

    def translator(self, column: str = "primary_pt") -> TextService:
        """Return a service that replaces words with their ``column`` value, if any, keeping the rest."""
        if self._small_table is None:
            return DistinctTextService(partial(self._translate_by_join, column))
        return self._in_place(column, _translate_expr)

    @cached_property
    def _small_table(self) -> dict[str, list] | None:
        hashed_df = self._entries.filter("word IS NOT NULL").selectExpr(
            "*", "hash(word) AS hash"
        )
        arrow_table = hashed_df.limit(self._max_broadcast + 1).toArrow()
        return (
            arrow_table.to_pydict()
            if arrow_table.num_rows <= self._max_broadcast
            else None
        )

    def _in_place(
        self, column: str, build_expr: Callable[[str, str], str]
    ) -> TextService:
        """Build an SQL-only service that gets the lexicon as a scalar subquery, once per task."""
        entries = self._small_table
        # Map lookups in Spark are linear scans, so use roughly one hash bucket per word.
        buckets = [{} for _ in range(len(entries["word"]) + 1)]
        for word, word_hash, value in zip(
            entries["word"], entries["hash"], entries[column]
        ):
            if value is not None:
                buckets[word_hash % len(buckets)][word] = value
        spark = self._entries.sparkSession
        lookup_df = create_literal_df(
            spark, [(buckets,)], "maps ARRAY<MAP<STRING, STRING>>"
        )

        def apply_lookup(df: DataFrame, text_exprs: Mapping[str, str]) -> DataFrame:
            # Directly above a generator, Spark inlines a column that is referenced only once, so
            # the lexicon is never copied into each row.
            input_df = df.selectExpr(
                "*", f"{evaluate_once(record(**text_exprs))} AS _asked"
            )
            lookup_cols = {name: f"_known_{name}" for name in text_exprs}
            subscript = f"[pmod(hash(word), {len(buckets)})][word]"
            result_exprs = {
                name: build_expr(f"_asked.{name}", lookup_cols[name] + subscript)
                for name in text_exprs
            }
            with_lookup_df = input_df.withColumns(
                dict.fromkeys(lookup_cols.values(), lookup_df.scalar())
            )
            return with_lookup_df.withColumns(to_column_map(**result_exprs)).drop(
                "_asked", *lookup_cols.values()
            )

        return apply_lookup

    def _detect_by_join(self, texts_df: DataFrame) -> DataFrame:
        words_df = texts_df.selectExpr("digest", f"explode({words('text')}) AS word")
        matched_df = salted_join(words_df, self._entries, ["word"], ["digest"], "inner")
        lang_counts_df = matched_df.groupBy("digest", "lang").count()
        return lang_counts_df.groupBy("digest").agg(
            *columns(answer="min(struct(-count, lang)).lang")
        )

    def _translate_by_join(self, column: str, texts_df: DataFrame) -> DataFrame:
        tokens = f"regexp_extract_all(text, {literal(_WORD_OR_GAP)}, 0)"
        tokens_df = texts_df.selectExpr(
            "digest", f"posexplode({tokens}) AS (place, piece)"
        )
        tokens_df = tokens_df.selectExpr("*", "lower(piece) AS word")
        indexed_token = f"struct(place, coalesce({column}, piece) AS piece)"
        return (
            salted_join(tokens_df, self._entries, ["word"], ["digest"])
            .groupBy("digest")
            .agg(
                *columns(
                    answer=f"array_join(sort_array(collect_list({indexed_token})).piece, '')"
                )
            )
        )


def _detect_language_expr(text: str, language_of_word: str) -> str:
    sort_key = "struct(size(array_remove(votes, language)), language)"
    most_frequent = (
        f"array_min(transform(array_distinct(votes), language -> {sort_key})).language"
    )
    votes = f"array_compact(transform({words(text)}, word -> {language_of_word}))"
    return bind("votes", votes, most_frequent)


def _translate_expr(text: str, translation_of_word: str) -> str:
    tokens = f"regexp_extract_all({empty_to_null(text)}, {literal(_WORD_OR_GAP)}, 0)"
    translated_token = (
        f"coalesce({bind('word', 'lower(piece)', translation_of_word)}, piece)"
    )
    return f"array_join(transform({tokens}, piece -> if(piece = ' ', ' ', {translated_token})), '')"
