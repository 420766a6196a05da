"""Compute the exact BPE token count of every prefix of a text using dynamic programming.

Dropping the last token of a word's encoding leaves the encoding of a shorter prefix. So

    count[i] = count[i - length(last[i])] + 1,

where ``last[i]`` is the unique vocabulary entry ending at ``i`` that BPE keeps separate from the
preceding token. Counts are not monotonic: one more character can complete a long token.
"""

import re
import sys
import unicodedata
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    least,
    reverse,
    transform,
    when,
)

from marquee.llm.arrays import (
    is_code_point_start,
    sizes_to_offsets,
    flatten_bytes,
    to_list_array,
)
from marquee.llm.chunks import (
    ChunkCache,
    build_tokenizer,
    get_bpe_merges,
    read_tokenizer_definition,
)
from marquee.llm.frames import cache_per_worker, with_text_fields

MAX_REMEMBERED_STATES = 150_000

# Safe as sentinels because neither is in the alphabet of a byte-level vocabulary.
_WORD_BREAK, _SPECIAL_TOKEN = " ", "\0"
# The vowels and final consonants that Unicode composes into Korean syllables.
_COMBINING_LETTERS = ("HANGUL JUNGSEONG", "HANGUL JONGSEONG")


def with_prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens`` and ``prefix_tokens``, whose element k counts tokens in the first k code points.

    Each count equals the result of tokenizing that prefix alone, without BOS or EOS tokens. Rows
    are processed independently, so null ids and duplicates are preserved. Null or empty text yields
    [0]. For long texts, note that the array takes four bytes per code point.
    """
    get_counter = cache_per_worker(
        docs.sparkSession,
        _PrefixTokenCounter,
        read_tokenizer_definition(tokenizer_path),
    )
    fields = "n_tokens BIGINT, prefix_tokens ARRAY<INT>"
    return with_text_fields(docs, lambda texts: get_counter().count(texts), fields)


def count_prefix_tokens(n_chars: Column) -> Column:
    """Return the token count of the first ``n_chars`` code points, or of the whole text if shorter."""
    return get("prefix_tokens", least(n_chars, F.size("prefix_tokens") - 1))


def max_prefix_length(budget: int) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens."""
    if budget < 0:
        raise ValueError("a token budget cannot be negative")
    within_budget = transform("prefix_tokens", lambda n_tokens: n_tokens <= budget)
    position_from_end = array_position(reverse(within_budget), True)
    return F.size("prefix_tokens") - when(col("n_tokens") <= budget, 1).otherwise(
        position_from_end
    )


def truncate_to_token_budget(budget: int) -> Column:
    """Return the longest prefix of ``text`` with at most ``budget`` tokens."""
    return F.left("text", max_prefix_length(budget).cast("int"))


class _PrefixState:
    """The state after reading part of a word, with its outgoing transitions cached in ``steps``.

    ``tail`` is the suffix that may still extend into a token, and ``cells`` holds the last token
    and the relative count of each prefix that ends within it.
    """

    __slots__ = ("tail", "cells", "steps")

    def __init__(self, tail: str, cells: tuple[tuple[str, int], ...]):
        self.tail, self.cells = tail, cells
        self.steps: dict[str, tuple[_PrefixState, int]] = {}


class _PrefixRecurrence:
    """Derives the token count of a word's next prefix from the counts of its shorter prefixes.

    Identical states are shared across words, so most symbols need only one lookup.
    """

    def __init__(self, model: dict):
        self._word_end = suffix = model["end_of_word_suffix"] or ""
        merges = get_bpe_merges(model)
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        symbols = (
            token for token in model["vocab"] if len(token.removesuffix(suffix)) == 1
        )
        self._made_by = dict.fromkeys(symbols, (-1, "", ""))
        for rank, (left, right) in enumerate(merges):
            if {left, right} <= self._made_by.keys() and self._stay_apart(
                left, right, rank
            ):
                self._made_by.setdefault(left + right, (rank, left, right))
        stems = {token.removesuffix(suffix) for token in self._made_by}
        self._growing = {stem[:size] for stem in stems for size in range(len(stem))}
        self._forget()

    def _forget(self) -> None:
        self._start = _PrefixState("", (("", 0),))
        self._states: dict[tuple, _PrefixState] = {}

    def _stay_apart(
        self, left: str, right: str, rank_limit: float = float("inf")
    ) -> bool:
        """Check that no merge crosses the token boundary by undoing merges in reverse order."""
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_edge = self._made_by[left]
            right_rank, right_edge, _ = self._made_by[right]
            if left_rank > right_rank:
                left, rank_limit = left_edge, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_edge, right_rank + 1
            else:
                return True
        return False

    def _cell(self, tail: str, cells: tuple) -> tuple[str, int]:
        for start, (prev_token, count) in enumerate(cells):
            token = tail[start:]
            if token in self._made_by and (
                not prev_token or self._stay_apart(prev_token, token)
            ):
                return sys.intern(token), count + 1
        raise ValueError(f"the vocabulary cannot spell {tail!r}")

    def _step(self, state: _PrefixState, symbol: str) -> tuple[_PrefixState, int]:
        if symbol in (_WORD_BREAK, _SPECIAL_TOKEN):
            return self._start, int(symbol == _SPECIAL_TOKEN)
        if len(self._states) >= MAX_REMEMBERED_STATES:
            self._forget()
        tail = state.tail + symbol
        # A prefix is tokenized as a complete word, so its last token may differ from the mid-word one.
        _, delta = self._cell(tail + self._word_end, state.cells)
        cells = (*state.cells, self._cell(tail, state.cells))
        start = next(
            start for start in range(len(cells)) if tail[start:] in self._growing
        )
        key = tail[start:], tuple(
            (token, count - delta) for token, count in cells[start:]
        )
        state.steps[symbol] = self._states.setdefault(key, _PrefixState(*key)), delta
        return state.steps[symbol]

    def walk(
        self, symbols: str, state: _PrefixState | None = None
    ) -> tuple[_PrefixState, list[int]]:
        """Consume ``symbols`` and return the final state and each symbol's token count delta."""
        state, deltas = state or self._start, []
        for symbol in symbols:
            state, delta = state.steps.get(symbol) or self._step(state, symbol)
            deltas.append(delta)
        return state, deltas


class _PrefixTokenCounter:
    """Computes prefix token counts for whole texts as cumulative sums of per-byte deltas."""

    def __init__(self, definition: dict):
        tokenizer = build_tokenizer(definition)
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._recurrence = _PrefixRecurrence(definition["model"])
        self._chunks = ChunkCache(definition, self._changes)
        special_tokens = [token["content"] for token in definition["added_tokens"]]
        special_tokens.sort(key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._lookahead = 1 + max(map(len, ["'re", *special_tokens]))
        self._spelling: dict[int, str] = {}
        self._unsteady = {"'", *(token[0] for token in special_tokens)}

    def count(self, texts: pa.Array) -> dict:
        deltas, text_bounds = self._chunks.apply(texts)
        code_point_offsets = np.flatnonzero(
            np.append(is_code_point_start(flatten_bytes(texts)[0]), True)
        )
        cumulative_counts = np.append(
            np.int32(0), np.cumsum(deltas.view(np.int8), dtype=np.int32)
        )[code_point_offsets]
        char_bounds = np.searchsorted(code_point_offsets, text_bounds)
        prefix_counts = [
            cumulative_counts[start : end + 1] - cumulative_counts[start]
            for start, end in pairwise(char_bounds)
        ]
        return {
            "n_tokens": np.diff(cumulative_counts[char_bounds]),
            "prefix_tokens": to_list_array(
                np.concatenate(prefix_counts),
                sizes_to_offsets(np.diff(char_bounds) + 1),
            ),
        }

    def _changes(self, chunks: list[str]) -> list[bytes]:
        for code_point in set(map(ord, set("".join(chunks)))) - self._spelling.keys():
            self._spelling[code_point] = self._symbols(chr(code_point))
            if not self._is_steady(chr(code_point)):
                self._unsteady.add(chr(code_point))
        return [array("b", self._chunk_changes(chunk)).tobytes() for chunk in chunks]

    def _is_steady(self, character: str) -> bool:
        """Check that normalising a character preserves its byte length and the preceding characters."""
        return (
            unicodedata.category(character)[0] in "LNPS"
            and not unicodedata.name(character, "").startswith(_COMBINING_LETTERS)
            and len(self._normalise(character).encode()) == len(character.encode())
        )

    def _chunk_changes(self, chunk: str) -> list[int]:
        if not self._unsteady.isdisjoint(chunk[chunk[0] in " \n" :]):
            return self._unsteady_changes(chunk)
        if chunk.removeprefix(" ").isalpha():
            _, deltas = self._recurrence.walk(chunk.translate(self._spelling))
        else:
            words = self._split(self._normalise(chunk))
            deltas = [
                delta for word, _ in words for delta in self._recurrence.walk(word)[1]
            ]
        dropped_space_bytes = len(chunk.encode()) - len(deltas)
        return [0] * dropped_space_bytes + deltas

    def _symbols(self, text: str) -> str:
        """Convert text to normalised byte-level BPE symbols, marking word breaks and special tokens."""
        parts = (
            self._split(self._normalise(part)) for part in self._special.split(text)
        )
        return _SPECIAL_TOKEN.join(
            _WORD_BREAK.join(word for word, _ in part) for part in parts
        )

    def _unsteady_changes(self, chunk: str) -> list[int]:
        """Compute per-byte deltas when a character can affect earlier ones, as with accents or "'re".

        Each prefix resumes from the state at the last position that later input cannot affect.
        """
        walk = self._recurrence.walk
        lookahead = self._lookahead
        deltas, prev_count = [], 0
        stable_end, stable_count, state = 0, 0, None
        for end, character in enumerate(chunk, 1):
            symbols = self._symbols(chunk[stable_end:end])
            count = stable_count + sum(walk(symbols, state)[1])
            deltas += [0] * (len(character.encode()) - 1) + [count - prev_count]
            prev_count = count

            split_index = end - lookahead
            if split_index - stable_end >= lookahead and not unicodedata.combining(
                chunk[split_index]
            ):
                before = self._symbols(chunk[stable_end:split_index])
                after = self._symbols(chunk[split_index:end])
                for prefix in (before, before + _WORD_BREAK):
                    if prefix + after == symbols:
                        state, prefix_deltas = walk(
                            prefix if after else prefix + _WORD_BREAK, state
                        )
                        stable_end = split_index
                        stable_count = stable_count + sum(prefix_deltas)
        return deltas
