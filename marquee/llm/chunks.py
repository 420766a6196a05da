"""Cutting texts where a tokenizer cuts them anyway, so that each distinct chunk is done once."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from marquee.llm.arrays import to_binary_array, flatten_bytes

MAX_REMEMBERED_CHUNKS = 500_000

_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalisers and splitters that never look across the cuts made here, by the settings that matter.
_LOCAL_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PRE_TOKENIZERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]
_BYTE_LEVEL_PRE_TOKENIZERS = [{"type": "ByteLevel", "add_prefix_space": False}]
# The last byte but one, in UTF-8, of every white space character outside ASCII.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


def get_tokenizer_path(name: str) -> str:
    """The path of a vocabulary in the folder that the variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> dict:
    """A ``tokenizers`` JSON file, without truncation or padding. Executors need no copy of it.

    Raises ValueError unless it is a byte-level BPE that splits texts into words first.
    """
    definition = json.loads(Path(path).read_text(encoding="utf-8"))

    def steps(part: str, members: str) -> list[dict]:
        return (
            definition[part].get(members, [definition[part]])
            if definition[part]
            else []
        )

    def one_of(step: dict, kinds: list[dict]) -> bool:
        return any(kind.items() <= step.items() for kind in kinds)

    model = definition["model"]
    splitters = steps("pre_tokenizer", "pretokenizers")
    if not (
        model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "ignore_merges", "continuing_subword_prefix"))
        )
        and all(
            one_of(step, _LOCAL_NORMALISERS)
            for step in steps("normalizer", "normalizers")
        )
        and len(splitters) in (1, 2)
        and one_of(splitters[0], _WORD_PRE_TOKENIZERS)
        and one_of(splitters[-1], _BYTE_LEVEL_PRE_TOKENIZERS)
    ):
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer that splits at words"
        )
    return definition | {"truncation": None, "padding": None}


def get_bpe_merges(model: dict) -> list[tuple[str, str]]:
    """The pairs that a BPE model joins, by rank; older files write each as one text."""
    return [
        tuple(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]


def build_tokenizer(definition: dict) -> Tokenizer:
    """The tokenizer of a definition, for use inside a task, which has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_str(json.dumps(definition))


class ChunkCache:
    """Applies ``convert``, from chunks to a byte string for each, to whole texts.

    A chunk ends before white space and between a word and punctuation, but never inside a special
    token. The cache starts afresh when it is full, which costs time and changes no result.
    """

    def __init__(self, definition: dict, convert: Callable[[list[str]], list[bytes]]):
        self._convert = convert
        self._known: dict[str, bytes] = {}
        visible = list(range(0x21, 0x7F))
        alphanumeric = [byte for byte in visible if chr(byte).isalnum()]
        cuts = np.zeros((256, 256), bool)
        cuts[np.ix_([*visible, *range(0x80, 0xC0)], list(b" \t\n\r"))] = True
        cuts[np.ix_(alphanumeric, np.setdiff1d(visible, alphanumeric))] = True
        for token in definition["added_tokens"]:
            content = list(token["content"].encode())
            cuts[content[:-1], content[1:]] = False
        self._cut_between = cuts.ravel()

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The converted chunks of all texts as one flat array of bytes, and the texts' bounds."""
        utf8, text_bounds = flatten_bytes(texts)
        cuts = self._cuts(utf8, text_bounds)
        chunks = to_binary_array(utf8, cuts).dictionary_encode()
        distinct = (
            chunks.dictionary.view(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

        if len(self._known) > MAX_REMEMBERED_CHUNKS:
            self._known.clear()
        results = list(map(self._known.get, distinct))
        new = [place for place, result in enumerate(results) if result is None]
        for place, result in zip(
            new, self._convert([distinct[place] for place in new])
        ):
            results[place] = self._known[distinct[place]] = result

        values, bounds = flatten_bytes(
            pa.array(results, pa.large_binary()).take(chunks.indices)
        )
        return values, bounds[np.searchsorted(cuts, text_bounds)]

    def _cuts(self, utf8: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(utf8) + 1, bool)
        cut[1:-1] = self._cut_between[utf8[:-1].astype(np.uint16) << 8 | utf8[1:]]
        after_wide = np.flatnonzero(cut[1:] & (utf8 >= 0x80)) + 1
        cut[after_wide] = ~np.isin(utf8[after_wide - 2], _WIDE_SPACE_BYTES)
        cut[text_bounds] = True
        return np.flatnonzero(cut)
