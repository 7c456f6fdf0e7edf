"""Count byte-level BPE tokens without generating the tokens themselves."""

import json
import os
import re
import sys
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

from barloom.llm.texts import flatten_bytes, run_offsets, map_text_batches
from barloom.llm.transducer import COUNT_BIAS, CountingTransducer
from barloom.settings import require

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
LETTER, NUMBER, OTHER, SPACE = 1, 2, 3, 4
# English contraction suffixes that the byte-level pre-tokenizer keeps attached to an apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@dataclass(frozen=True)
class ByteLevelBpe:
    """A tokenizer's `merges` in rank order and its `special` tokens."""

    merges: tuple[tuple[bytes, bytes], ...]
    special: tuple[str, ...] = ()

    def __post_init__(self):
        tokens = {bytes([byte]) for byte in range(256)}
        for left, right in self.merges:
            is_valid_merge = (
                left in tokens and right in tokens and left + right not in tokens
            )
            require(
                is_valid_merge, "each merge must make a new token of two earlier ones"
            )
            require(len(left + right) <= COUNT_BIAS, "a token is too long")
            tokens.add(left + right)

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "ByteLevelBpe":
        """Load a `tokenizers` JSON file from `directory`, which defaults to `$TOKENIZER_DIR`."""
        spec = json.loads(
            Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name).read_bytes()
        )
        model = spec["model"]
        splitter = spec["pre_tokenizer"] or {}
        added = spec["added_tokens"]
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        require(
            (model["type"], splitter.get("type")) == ("BPE", "ByteLevel")
            and splitter.get("use_regex", True)
            and not (spec["normalizer"] or splitter["add_prefix_space"])
            and not any(model.get(option) for option in unsupported)
            and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added),
            f"{name} is not a plain byte-level BPE tokenizer",
        )
        # The format stores visible bytes as themselves and remaps the rest to code points from 256.
        remapped = [
            byte
            for byte in range(256)
            if not chr(byte).isprintable() or byte == ord(" ")
        ]
        to_byte = dict(enumerate(remapped, 256))
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = (
            tuple(token.translate(to_byte).encode("latin-1") for token in p)
            for p in pairs
        )
        return cls(tuple(merges), tuple(token["content"] for token in added))


def with_token_counts(docs: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Add or replace `n_tokens`, the text's token count with no added tokens or truncation.

    A special token in the text counts as one. Null and empty texts have zero tokens, and long texts
    are counted in full. Rows are counted independently without a shuffle, so ids may be null or
    duplicated. Empty input gives an empty result.
    """
    return docs.withColumn(
        "n_tokens", map_text_batches(TokenCounter(tokenizer), "long")
    )


class TokenCounter:
    """Counts tokens in arrays of texts. Each task compiles its own transducer."""

    def __init__(self, tokenizer: ByteLevelBpe):
        self._tokenizer = tokenizer
        self._transducer = self._classes = None

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._transducer is None:
            self._transducer = CountingTransducer(self._tokenizer.merges)
            self._classes = np.zeros(sys.maxunicode + 1, np.uint8)
        segments = self._between_special(texts)
        data, offsets = flatten_bytes(segments.flatten())
        is_start = find_piece_starts(data, self._classes_of_bytes(data), offsets)
        cumulative = run_offsets(
            self._transducer.count(data, is_start, np.diff(offsets)) + 1
        )
        return pa.array(np.diff(cumulative[segments.offsets.to_numpy()]) - 1)

    def _between_special(self, texts: pa.Array) -> pa.ListArray:
        if not self._tokenizer.special:
            return pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)
        longest_first = sorted(self._tokenizer.special, key=len, reverse=True)
        return pc.split_pattern_regex(texts, "|".join(map(re.escape, longest_first)))

    def _classes_of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        classes = self._classes_of(np.arange(256)).take(data)
        non_ascii = np.flatnonzero(data > 127)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        classes[non_ascii] = self._classes_of(code_points)[
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return classes

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points using the tokenizer's own Unicode version, caching each result."""
        split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code in np.unique(code_points[self._classes[code_points] == 0]).tolist():
            probes = {LETTER: "a", NUMBER: "1", OTHER: "!"}
            matches = (
                kind
                for kind, probe in probes.items()
                if len(split(probe + chr(code))) == 1
            )
            self._classes[code] = next(matches, SPACE)
        return self._classes[code_points]


def find_piece_starts(
    data: np.ndarray, classes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the bytes that start a pre-tokenizer piece, using only local context.

    A piece is a run of one character class, or an apostrophe followed by one of `CONTRACTIONS`. The
    last character of a whitespace run becomes its own piece or, if it is a plain space, the prefix
    of the next piece.
    """
    is_boundary = np.zeros(len(data) + 3, bool)
    is_boundary[offsets] = True
    is_start = is_boundary.copy()
    is_start[1 : len(data)] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))

    is_space = classes == SPACE
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_boundary[1 : len(data)]
    )
    while (is_continuation := data[last_spaces] >> 6 == 0b10).any():
        last_spaces -= is_continuation
    is_start[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[: len(data)])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + step]]
            matches = matches[data[matches + step] == letter]
        is_start[matches + 1], is_start[matches + len(suffix) + 1] = False, True
    return is_start[: len(data)]
