"""Approximate substring matching by edit distance, using pigeonhole filtering.

An item that allows k errors is split into k + 1 pieces, at least one of which must match exactly.
Short pieces also match by chance, so each hit is first checked against its *stretch*, a group of a
few adjacent pieces: some stretch of j pieces must have fewer than j errors (Navarro and
Baeza-Yates, 1999). This check and full verification use the bit-parallel algorithm of Myers (1999).

Pieces are indexed by rolling hash in flat arrays that use about ten bytes per item character, so a
large benchmark fits in one task's memory. A hash collision only adds a candidate to verify.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np

from barloom.llm.texts import run_offsets, run_ids, positions_in_runs, slice_by_size

STRETCH_PIECES = 3
# Maximum characters hashed per piece, maximum characters compared per stretch, and the number of
# character classes in that comparison. All three can add false positives but never lose a match.
KEY_LENGTH, STRETCH_LENGTH, CLASSES = 16, 30, 32
# Rolling hash multiplier: the golden ratio as a 32-bit fraction.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
HITS_AT_ONCE = 1 << 14
CHARACTERS_AT_ONCE = 1 << 20
SPACE = ord(" ")


def myers_distances(masks: Iterable, pattern_length):
    """Yield the pattern's minimum edit distance to a substring ending at each text position.

    Each text character's mask has a bit set wherever it occurs in the pattern. The masks and
    `pattern_length` are either arbitrary-size integers or arrays that vectorise many short searches.
    """
    all_ones = (1 << pattern_length) - 1
    high_bit = pattern_length - 1
    v_pos = all_ones
    v_neg = 0
    distance = pattern_length
    for mask in masks:
        diagonal = ((mask & v_pos) + v_pos ^ v_pos) | mask | v_neg
        h_pos = v_neg | ~(diagonal | v_pos) & all_ones
        h_neg = v_pos & diagonal
        distance = distance + (h_pos >> high_bit) - (h_neg >> high_bit)
        h_pos = h_pos << 1
        v_pos = (h_neg << 1 | ~(diagonal | h_pos)) & all_ones
        v_neg = h_pos & diagonal & all_ones
        yield distance


def find_closest_passage(pattern: str, text: str) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of `pattern` in `text`."""
    masks = defaultdict(int)
    for position, character in enumerate(pattern):
        masks[character] |= 1 << position
    distances = [
        len(pattern),
        *myers_distances(map(masks.__getitem__, text), len(pattern)),
    ]
    return min(distances), distances.index(min(distances))


class Normaliser:
    """Case-folds text and collapses each run of non-alphanumeric characters into one space."""

    def __init__(self):
        self._folded = np.zeros(sys.maxunicode + 1, np.uint32)

    def __call__(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised code points of the concatenated texts and their original offsets."""
        code_points = _to_code_points("".join(texts))
        folded = self._folded.take(code_points)
        if not folded.all():
            for code_point in np.unique(code_points[folded == 0]).tolist():
                char = chr(code_point)
                self._folded[code_point] = (
                    ord(char.casefold()[0]) if char.isalnum() else SPACE
                )
            folded = self._folded.take(code_points)
        keep_mask = folded != SPACE
        keep_mask[1:] |= folded[:-1] != SPACE
        positions = np.flatnonzero(keep_mask)
        return folded[positions], positions

    def item(self, text: str) -> str:
        return _from_code_points(self([text])[0]).strip()


class EditMatcher:
    """Searches texts for normalised `items`, allowing up to `error_rate` * item length edits."""

    def __init__(self, items: Sequence[str], error_rate: float):
        self._items, self._normalise = items, Normaliser()
        lengths = np.fromiter(map(len, items), np.int64, len(items))
        self._budgets = (error_rate * lengths + 1e-9).astype(np.int64)
        parts = [
            self._indexed(batch, lengths[batch])
            for batch in slice_by_size(lengths, CHARACTERS_AT_ONCE)
        ]
        keys, key_lengths, piece_offsets, self._stretches, self._masks = map(
            np.concatenate, zip(*parts)
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._key_lengths = set(np.unique(key_lengths).tolist())
        self._uses = np.column_stack(
            [np.cumsum(piece_offsets == 0, dtype=np.int32) - 1, piece_offsets]
        )[order]
        # Prefilter on the high bits to reject most text hashes without a binary search.
        self._shift = 32 - int(np.clip(len(keys).bit_length() + 6, 16, 25))
        self._is_used = np.zeros(1 << 32 - self._shift, bool)
        self._is_used[keys >> self._shift] = True

    def _indexed(self, batch: slice, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Build the index arrays for a batch of items.

        Return each piece's hash, hashed length and offset within its stretch, followed by each
        stretch's item, start, length and maximum edit distance, and the stretches' Myers masks.
        """
        code_points = _to_code_points("".join(self._items[batch]))
        num_pieces = self._budgets[batch] + 1
        item_idx = run_ids(num_pieces)
        piece_idx = positions_in_runs(num_pieces)
        first_piece = piece_idx - piece_idx % STRETCH_PIECES
        item_offset = run_offsets(lengths)[item_idx]
        end_piece = np.minimum(first_piece + STRETCH_PIECES, num_pieces[item_idx])
        bounds = (
            lengths[item_idx] * i // num_pieces[item_idx]
            for i in (piece_idx, piece_idx + 1, first_piece, end_piece)
        )
        start, end, stretch_start, stretch_end = bounds

        key_lengths = np.minimum(end - start, KEY_LENGTH)
        keys = np.ones(len(item_idx), np.uint32)
        for pos in range(key_lengths.max()):
            next_keys = (
                keys + code_points.take(item_offset + start + pos, mode="clip")
            ) * HASH_MULTIPLIER
            keys = np.where(pos < key_lengths, next_keys, keys)

        length = np.minimum(stretch_end - stretch_start, STRETCH_LENGTH)
        is_first = piece_idx == first_piece
        stretches = np.column_stack(
            [item_idx + batch.start, stretch_start, length, end_piece - first_piece - 1]
        )
        stretch_idx = run_ids(length[is_first])
        pos = positions_in_runs(length[is_first])
        char_classes = (
            code_points[(item_offset + stretch_start)[is_first][stretch_idx] + pos]
            % CLASSES
        )
        masks = np.bincount(
            stretch_idx * CLASSES + char_classes, 1 << pos, is_first.sum() * CLASSES
        )
        index_arrays = (key_lengths, start - stretch_start, stretches[is_first], masks)
        return keys, *(values.astype(np.int32) for values in index_arrays)

    def matches(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text index, item index, minimum distance, start, end) for each matching pair."""
        code_points, positions = self._normalise(texts)
        text_offsets = run_offsets([len(text) for text in texts])
        bounds = np.searchsorted(positions, text_offsets)
        normalised_text = _from_code_points(code_points)
        windows = defaultdict(list)
        for text_idx, item_idx, start in self._candidates(code_points, bounds):
            max_edits = self._budgets[item_idx]
            length = len(self._items[item_idx])
            window = max(start - max_edits, bounds[text_idx]), min(
                start + length + max_edits, bounds[text_idx + 1]
            )
            windows[text_idx, item_idx].append(window)
        for (text_idx, item_idx), spans in sorted(windows.items()):
            if best_match := self._verified(item_idx, normalised_text, _merged(spans)):
                distance, start, end = best_match
                first_pos, last_pos = (
                    positions[[start, end - 1]] - text_offsets[text_idx]
                )
                yield text_idx, item_idx, distance, int(first_pos), int(last_pos) + 1

    def _hits(self, code_points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text positions and piece indices of hash hits, in bounded batches."""
        hashes = np.ones(len(code_points), np.uint32)
        for length in range(1, min(max(self._key_lengths), len(code_points)) + 1):
            hashes = hashes[: len(code_points) - length + 1]
            hashes += code_points[length - 1 :]
            hashes *= HASH_MULTIPLIER
            if length in self._key_lengths:
                positions = np.flatnonzero(self._is_used.take(hashes >> self._shift))
                starts = np.searchsorted(self._keys, hashes[positions])
                counts = (
                    np.searchsorted(self._keys, hashes[positions], side="right")
                    - starts
                )
                positions, starts, counts = (
                    arr[counts > 0] for arr in (positions, starts, counts)
                )
                for batch in slice_by_size(counts, HITS_AT_ONCE):
                    piece_idx = np.repeat(
                        starts[batch], counts[batch]
                    ) + positions_in_runs(counts[batch])
                    yield np.repeat(positions[batch], counts[batch]), piece_idx

    def _candidates(self, code_points: np.ndarray, bounds: np.ndarray) -> set[tuple]:
        """Return (text index, item index, approximate start) for hits whose stretch matches."""
        char_classes = (code_points % CLASSES).astype(np.uint8)
        candidates = set()
        for positions, piece_idx in self._hits(code_points):
            stretch_idx, piece_offset = self._uses[piece_idx].T
            item_idx, stretch_start, length, max_edits = self._stretches[
                stretch_idx
            ].T.copy()
            mask_offset, scan_start = (
                stretch_idx.astype(np.int64) * CLASSES,
                positions - piece_offset - max_edits,
            )
            steps = range((length + 2 * max_edits).max())
            masks = (
                self._masks[
                    mask_offset + char_classes.take(scan_start + n, mode="clip")
                ]
                for n in steps
            )
            is_match = reduce(np.minimum, myers_distances(masks, length)) <= max_edits
            text_idx = np.searchsorted(bounds, positions[is_match], side="right") - 1
            start = (positions - piece_offset - stretch_start)[is_match]
            candidates.update(
                zip(text_idx.tolist(), item_idx[is_match].tolist(), start.tolist())
            )
        return candidates

    def _verified(
        self, item_idx: int, text: str, spans: list[list[int]]
    ) -> tuple | None:
        """Return the distance and span of the first best match within the edit limit, or None."""
        pattern = self._items[item_idx]
        max_edits = self._budgets[item_idx]
        best_match = None
        for span_start, span_end in spans:
            distance, end_offset = find_closest_passage(
                pattern, text[span_start:span_end]
            )
            if distance <= max_edits:
                end = span_start + end_offset
                window = text[max(span_start, end - len(pattern) - distance) : end]
                best_match = (
                    distance,
                    end - find_closest_passage(pattern[::-1], window[::-1])[1],
                    end,
                )
                if (max_edits := distance - 1) < 0:
                    break
        return best_match


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _from_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")


def _merged(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
