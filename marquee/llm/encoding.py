"""Fast BPE encoding that produces the same token ids as the underlying tokenizer."""

from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa

from marquee.llm.arrays import to_binary_array, sizes_to_offsets, flatten_bytes
from marquee.llm.chunks import ChunkCache, build_tokenizer, get_bpe_merges

_MAX_PLAIN_WORD = 32
_NO_MERGE = 2**31 - 1
# Byte-level vocabularies map these bytes to themselves and the rest to code points from 256 upward.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Encoder:
    """Encodes texts to token ids, caching the result for each distinct chunk.

    Most uncached chunks are a short word with a leading space and need no pre-tokenization. These
    take a fast path that applies vectorised BPE merges. Other chunks fall back to the tokenizer.
    """

    def __init__(self, definition: dict):
        model = definition["model"]
        vocab = model["vocab"]
        merges = get_bpe_merges(model)
        self._tokenizer = build_tokenizer(definition)
        self._chunks = ChunkCache(definition, self._encode_chunks)
        self._takes_words_as_they_are = (
            definition["pre_tokenizer"]["type"] == "ByteLevel"
            and not (definition["normalizer"] or model["end_of_word_suffix"])
            and not any(
                token["content"].strip().isalpha()
                for token in definition["added_tokens"]
            )
        )
        extra_code_points = iter(range(256, 512))
        symbols = (
            chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points))
            for byte in range(256)
        )
        self._byte_ids = np.array([vocab[symbol] for symbol in symbols])
        self._pairs = pd.Index([vocab[a] << 32 | vocab[b] for a, b in merges])
        self._merged_ids = np.array([vocab[a + b] for a, b in merges])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids as a flat little-endian uint32 array, with per-text offsets."""
        encoded, byte_offsets = self._chunks.apply(texts)
        return encoded.view("<u4"), byte_offsets // 4

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        max_length = _MAX_PLAIN_WORD if self._takes_words_as_they_are else 0
        is_word = (
            len(chunk) <= max_length and chunk.removeprefix(" ").isalpha()
            for chunk in chunks
        )
        fast_path_mask = np.fromiter(is_word, bool)
        encoded = np.empty(len(chunks), object)
        for mask, encode in (
            (fast_path_mask, self._merged),
            (~fast_path_mask, self._tokenized),
        ):
            ids, offsets = encode(list(compress(chunks, mask)))
            encoded[mask] = to_binary_array(ids.astype("<u4"), offsets).to_numpy(
                zero_copy_only=False
            )
        return encoded.tolist()

    def _tokenized(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, int), minlength=len(chunks))
        return np.array(encoding.ids), sizes_to_offsets(sizes)

    def _merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE, merging each active word's leftmost lowest-rank pair on every iteration."""
        utf8, byte_offsets = flatten_bytes(pa.array(words, pa.string()))
        ids = self._byte_ids[utf8]
        positions = np.arange(len(ids))
        sizes = np.diff(byte_offsets)
        while len(positions):
            tokens = ids[positions]
            token_offsets = sizes_to_offsets(sizes)
            ranks = self._pairs.get_indexer(tokens << 32 | np.roll(tokens, -1))
            ranks[ranks < 0] = ranks[token_offsets[1:] - 1] = _NO_MERGE
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), token_offsets[:-1]
            )
            has_merge = best_merges >> 32 != _NO_MERGE
            merge_indices = best_merges[has_merge] & 0xFFFFFFFF
            ids[positions[merge_indices]], ids[positions[merge_indices + 1]] = (
                self._merged_ids[ranks[merge_indices]],
                -1,
            )
            positions = positions[np.repeat(has_merge, sizes) & (ids[positions] >= 0)]
            sizes = sizes[has_merge] - 1
        valid_positions = np.flatnonzero(ids >= 0)
        return ids[valid_positions], np.searchsorted(valid_positions, byte_offsets)
