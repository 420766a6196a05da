"""Vectorised word tokenization and shingling on flat NumPy arrays.

Each flat array is paired with ``offsets``: segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


def build_normalization_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps ASCII ``separators`` to spaces."""
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


WHITESPACE_TABLE = build_normalization_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = build_normalization_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def count_interval_coverage(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Count the half-open intervals that cover each of ``size`` positions."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size])


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a flat array to an Arrow binary array with one value per segment."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a flat array to an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def is_code_point_start(utf8: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that start a UTF-8 code point."""
    return (utf8 & 0xC0) != 0x80


class TokenizedWords:
    """The lowercased words of a batch of texts, with byte offsets into the concatenated texts."""

    def __init__(self, texts: pa.Array, table: bytes = WHITESPACE_TABLE):
        utf8, self.text_bounds = flatten_bytes(texts)
        # Pad with trailing spaces so that every word can be read in full 8-byte blocks.
        self.folded = np.frombuffer(
            utf8.tobytes().translate(table) + b" " * 8, np.uint8
        )
        in_word = self.folded != SPACE
        continues_word = np.append(False, in_word[1:] & in_word[:-1])
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word)
        self.ends = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words surrounded by single spaces, and the spaces' offsets."""
        space_offsets = sizes_to_offsets(self.ends - self.starts + 1)
        joined = np.full(space_offsets[-1] + 1, SPACE, np.uint8)
        in_word = np.ones(len(joined), bool)
        in_word[space_offsets] = False
        joined[in_word] = self.folded[self.folded != SPACE]
        return joined, space_offsets

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=(1,))
        sizes = self.ends - self.starts
        first_blocks = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mixed(first_blocks + sizes.view(np.uint64) * _HASH_MULTIPLIER)

        long_word_indices = np.flatnonzero(sizes > 8)
        extra_block_counts = (sizes[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_block_counts)
        block_offsets = 8 * concat_ranges(
            np.ones_like(extra_block_counts), extra_block_counts
        )
        extra_blocks = uint64_view[self.starts[word_indices] + block_offsets]
        extra_blocks &= _LOW_BYTE_MASKS[
            np.minimum(sizes[word_indices] - block_offsets, 8)
        ]
        np.add.at(
            hashes,
            word_indices,
            mixed(extra_blocks + block_offsets.view(np.uint64) * _HASH_MULTIPLIER),
        )
        return hashes

    def spaced(
        self, values: np.ndarray, pad_width: int, fill_value: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad per-word values around each text; return the padded array and the word positions."""
        positions = np.arange(len(values)) + pad_width * (segment_ids(self.bounds) + 1)
        padded = np.full(
            len(values) + pad_width * len(self.bounds), fill_value, values.dtype
        )
        padded[positions] = values
        return padded, positions

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all ``size``-word shingles in text order, and the offsets.

        A non-empty text with fewer than ``size`` words produces a single shingle.
        """
        word_hashes, positions = self.spaced(self.hashes(), size, 0)
        hashes = word_hashes[:-size].copy()
        for shift in range(1, size):
            hashes *= _HASH_MULTIPLIER
            hashes += word_hashes[shift : shift - size]
        counts = np.maximum(self.counts - size + 1, self.counts > 0)
        return mixed(
            hashes[positions[concat_ranges(self.bounds[:-1], counts)]]
        ), sizes_to_offsets(counts)
