"""Byte-pair encoding as a deterministic finite-state transducer that counts tokens.

Appending a byte to a text only changes the end of its encoding: the byte merges with a token to its
left, the result may merge with another, and so on. A state therefore lists the pending merges, and
each transition outputs the change in token count, which is 1, 0 or negative. Token length is
bounded, so the number of states is finite. Transitions are compiled lazily on first use and are
table lookups from then on.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from barloom.llm.texts import run_offsets, run_ids, positions_in_runs

# A pending merge: the left token, the bytes read after it, the maximum rank at which it can still
# merge to the right, and the number of preceding tokens minus the text's current token count.
OpenMerge = tuple[bytes, bytes, int, int]

START = 0
# A compiled transition packs the next state into the high bits and a biased count into the rest.
COUNT_BITS, COUNT_BIAS = 9, 256
CHUNK_BYTES = 128
# Above this many states, the transition table is cleared before the next batch and recompiled.
MAX_STATES = 1 << 16


class CountingTransducer:
    """Counts the BPE tokens in pre-tokenized text, given `merges` in rank order."""

    def __init__(
        self, merges: Sequence[tuple[bytes, bytes]], max_states: int = MAX_STATES
    ):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._ranks_ahead = defaultdict(list)
        for rank, (left, right) in enumerate(merges):
            for length in range(len(right)):
                self._ranks_ahead[left, right[:length]].append(rank)
        self._max_states = max_states
        self._forget()

    def count(
        self,
        data: np.ndarray,
        is_start: np.ndarray,
        lengths: np.ndarray,
        chunk_bytes: int = CHUNK_BYTES,
    ) -> np.ndarray:
        """Count the tokens of each text in `data`. `is_start` marks the first byte of each piece.

        Texts are split into fixed-size chunks that are processed in lockstep. A chunk's state map
        gives the exit state and token count for each possible entry state. A prefix scan composes
        a text's maps in a logarithmic number of steps.
        """
        if len(self._states) > self._max_states:
            self._forget()
        num_chunks = -(-lengths // chunk_bytes)
        text_ids = run_ids(num_chunks)
        offsets = positions_in_runs(num_chunks) * chunk_bytes
        starts = run_offsets(lengths)[text_ids] + offsets
        remaining = lengths[text_ids] - offsets
        successors, counts = self._state_maps(
            data, is_start, starts, remaining, chunk_bytes
        )
        totals = np.zeros(len(lengths), np.int64)
        totals[num_chunks > 0] = compose_state_maps(successors, counts)[
            np.flatnonzero(offsets == 0)
        ]
        return totals

    def _state_maps(
        self,
        data: np.ndarray,
        is_start: np.ndarray,
        starts: np.ndarray,
        remaining: np.ndarray,
        size: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each state map entry's successor in the next chunk and its token count.

        Every chunk is run from `START`, and those entries come first. It is also run from each exit
        state of the previous chunk until no new states appear. All runs converge at a piece
        boundary, so this rarely takes more than two passes.
        """
        entries, exits, counts = (np.empty(0, np.int64) for _ in range(3))
        frontier = np.arange(len(starts)) << 32 | START
        while len(frontier):
            chunk = frontier >> 32
            state = frontier & 0xFFFFFFFF
            state, count = self._run(
                data, is_start, starts[chunk], remaining[chunk].clip(max=size), state
            )
            new_exits = np.where(remaining[chunk] > size, (chunk + 1) << 32 | state, -1)
            entries = np.append(entries, frontier)
            exits = np.append(exits, new_exits)
            counts = np.append(counts, count)
            frontier = np.setdiff1d(new_exits[new_exits >= 0], entries)
        order = np.argsort(entries)
        successors = order[np.searchsorted(entries, exits, sorter=order)]
        return np.where(exits >= 0, successors, -1), counts

    def _run(
        self,
        data: np.ndarray,
        is_start: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all chunks through the transducer in lockstep and return exit states and counts."""
        order = np.argsort(-sizes, kind="stable")
        starts = starts[order]
        states = states[order]
        counts = -COUNT_BIAS * sizes[order]
        for step, num_active in enumerate(
            np.searchsorted(-sizes[order], -np.arange(sizes.max()))
        ):
            positions = starts[:num_active] + step
            keys = (states[:num_active] * ~is_start[positions]) << 8 | data[positions]
            transitions = self._table[keys]
            if not transitions.all():
                for key in set(keys[transitions == 0].tolist()):
                    self._compile(key >> 8, key & 255)
                transitions = self._table[keys]
            states[:num_active] = transitions >> COUNT_BITS
            counts[:num_active] += transitions & (1 << COUNT_BITS) - 1
        inverse_order = np.argsort(order)
        return states[inverse_order], counts[inverse_order]

    def _forget(self) -> None:
        self._states: list[tuple[OpenMerge, ...]] = [()]
        self._numbers = {(): START}
        self._table = np.zeros(2 * self._max_states << 8, np.uint32)

    def _compile(self, state_id: int, byte: int) -> None:
        next_state, delta = self._step(self._states[state_id], bytes([byte]))
        next_id = self._numbers.setdefault(next_state, len(self._states))
        if next_id == len(self._states):
            self._states.append(next_state)
            if next_id << 8 == len(self._table):
                self._table = np.concatenate([self._table, np.zeros_like(self._table)])
        self._table[state_id << 8 | byte] = next_id << COUNT_BITS | delta + COUNT_BIAS

    def _step(
        self, state: tuple[OpenMerge, ...], byte: bytes
    ) -> tuple[tuple[OpenMerge, ...], int]:
        """Consume one byte and return the next state and the change in token count."""
        no_merge = len(self._ranks)
        token = byte
        token_offset = 0
        candidates = []
        while True:
            best_rank, best_merge = no_merge, None
            for left, suffix, max_rank, offset in state:
                if len(suffix) + 1 == len(token):
                    rank = self._ranks.get((left, token), no_merge)
                    if rank <= max_rank and rank < best_rank:
                        best_rank = rank
                        best_merge = (left + token, offset)
            # The token can merge to the right only until its own merge to the left consumes it.
            candidates.append((token, b"", best_rank - 1, token_offset))
            if best_merge is None:
                break
            token, token_offset = best_merge
        candidates += [
            (left, suffix + byte, limit, offset)
            for left, suffix, limit, offset in state
        ]

        delta = token_offset + 1
        pending = []
        active_lengths = {0}
        for left, suffix, max_rank, offset in candidates:
            ranks = (
                self._ranks_ahead.get((left, suffix))
                if len(suffix) in active_lengths
                else None
            )
            if ranks and ranks[0] <= max_rank:
                # Round down to a reachable rank so that equivalent states compare equal.
                max_rank = ranks[bisect_left(ranks, max_rank + 1) - 1]
                pending.append((left, suffix, max_rank, offset - delta))
                active_lengths.add(len(left) + len(suffix))
        return tuple(pending), delta


def compose_state_maps(successors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the counts from each state map entry to the end of its text, where `successors` is -1.

    Uses the scan of Hillis and Steele (1986): each step composes every map with its successor,
    doubling the span that each map covers.
    """
    successors = successors.copy()
    counts = counts.copy()
    while len(active := np.flatnonzero(successors >= 0)):
        next_entries = successors[active]
        counts[active] += counts[next_entries]
        successors[active] = successors[next_entries]
    return counts
