"""A bit-sliced index that finds all words within edit distance 1 in a bounded vocabulary.

For each position and character, a bitset marks the words with that character at that position.
Scanning a query character by character then matches all words in parallel, 64 per machine word. One
bitset tracks the words that match exactly so far. Three more track those that have used their one
edit on a substitution, deletion or insertion, and continue matching against the bitsets of the
same, previous or next position, respectively.
"""

from collections.abc import Sequence

import numpy as np

# The padding sentinel (one past the last Unicode code point) and the number of bits per character.
END, LETTER_BITS = 0x110000, 21
# Maximum number of machine words in each bitset array for a batch of queries.
WORDS_PER_BATCH = 1 << 15


class PositionIndex:
    """An index of distinct words of length `size` or `size - 1`."""

    def __init__(self, words: Sequence[str], size: int):
        lengths = np.fromiter(map(len, words), int, len(words))
        code_points = (
            np.array(words, f"U{size + 1}").view(np.uint32).reshape(len(words), -1)
        )
        positions = np.arange(size + 1)
        code_points[positions >= lengths[:, np.newaxis]] = END
        self._size = size
        self._cells = positions << LETTER_BITS | code_points
        self._known, rows = np.unique(self._cells, return_inverse=True)
        # The extra bitset stays empty, for (position, character) pairs that occur in no word.
        self._bitsets = np.zeros(
            (len(self._known) + 1, (len(words) + 63) // 64), np.uint64
        )
        word_ids = np.arange(len(words), dtype=np.uint64)[:, np.newaxis]
        np.bitwise_or.at(
            self._bitsets, (rows, word_ids >> 6), np.uint64(1) << (word_ids & 63)
        )
        self._is_short = self._bitsets[
            self._rows(np.array((size - 1) << LETTER_BITS | END))
        ]

    def neighbours(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's number of neighbours at edit distance 1 and the index of the first.

        A pair counts only if its first mismatch is in `[start, stop)` and its longer word has
        length `size`. This avoids double counting across indexes of other ranges or sizes.
        """
        batch_size = max(WORDS_PER_BATCH // self._bitsets.shape[1], 1)
        counts, first_indices = [], []
        for offset in range(0, len(self._cells), batch_size):
            matches = self._near(self._cells[offset : offset + batch_size], start, stop)
            first_nonzero = (matches != 0).argmax(axis=1)
            bits = matches[np.arange(len(matches)), first_nonzero]
            counts.append(np.bitwise_count(matches).sum(axis=1, dtype=np.int64))
            first_indices.append(
                64 * first_nonzero + np.bitwise_count(~bits & (bits - 1))
            )
        return np.concatenate(counts), np.concatenate(first_indices)

    def _near(self, queries: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Return one bitset per query, marking the words at edit distance 1."""
        prev_rows, current_rows, next_rows = (
            self._rows(queries + (n << LETTER_BITS)).T for n in (-1, 0, 1)
        )
        substituted, deleted, inserted = np.zeros(
            (3, len(queries), self._bitsets.shape[1]), np.uint64
        )
        # Every word has `END` at the last position, so that bitset is the whole vocabulary.
        exact = self._bitsets[current_rows[self._size]]
        for position in range(self._size):
            char_matches = self._bitsets[current_rows[position]]
            if position >= start:
                first_mismatch = (
                    exact & ~char_matches if position < stop else np.uint64(0)
                )
                substituted = substituted & char_matches | first_mismatch
                deleted = deleted & self._bitsets[prev_rows[position]] | first_mismatch
                inserted = (inserted | first_mismatch) & self._bitsets[
                    next_rows[position]
                ]
            exact &= char_matches
        return substituted & ~self._is_short | deleted & self._is_short | inserted

    def _rows(self, keys: np.ndarray) -> np.ndarray:
        rows = np.searchsorted(self._known, keys)
        return np.where(
            self._known.take(rows, mode="clip") == keys, rows, len(self._known)
        )
