"""Shortest paths in layered graphs, breaking ties by the lexicographic order of their labels.

Dynamic programming first computes each node's cost-to-go, which identifies the optimal arcs.
Comparing full label sequences at each tie would be quadratic, so nodes are ranked by prefix
doubling (Karp, Miller and Rosenberg, 1972): a node's smallest prefix of length 2k is its smallest
prefix of length k, followed by that of the best-ranked node it reaches. Each round also doubles
the jump pointers, and paths are reconstructed by traversing the pointer levels top-down.

Arcs with the same label may reach different states, so a pointer holds a layer and a set of
states. Graphs are solved in batches, with their layers concatenated.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from barloom.llm.texts import run_offsets

# End-of-path sentinel. It pads all sequences and sorts before every other label.
END = 0
_INT32_MAX = np.iinfo(np.int32).max


class Pointers(NamedTuple):
    """Jump pointers: the `layer` and `states` bitmask reached by each node's smallest prefix.

    `best` is the subset of those states with the lexicographically smallest continuation.
    """

    layer: np.ndarray
    states: np.ndarray
    best: np.ndarray


class Paths(NamedTuple):
    """The arcs of one path per graph, in order: their `graph`, `layer`, `label` and `target`."""

    graph: np.ndarray
    layer: np.ndarray
    label: np.ndarray
    target: np.ndarray


@dataclass(frozen=True)
class Lattices:
    """A batch of graphs whose nodes are (layer, state) pairs. Each graph has `steps + 1` layers.

    An arc from state `s` to state `t` of the next layer costs `step_cost[layer, s, t]`, which is
    infinite in a graph's last layer. Layers flagged in `may_stay` also allow intra-layer arcs, at
    a positive `stay_cost`. `is_end` marks terminal nodes. Labels must be positive, and
    `stay_label` must differ from every step label.
    """

    steps: np.ndarray
    step_cost: np.ndarray
    step_label: np.ndarray
    stay_cost: np.ndarray
    stay_label: int
    may_stay: np.ndarray
    is_end: np.ndarray

    @cached_property
    def first_layers(self) -> np.ndarray:
        return run_offsets(self.steps + 1)[:-1]

    @cached_property
    def costs(self) -> np.ndarray:
        """The minimum cost from each node to a terminal node, or infinity if none is reachable."""
        stay_costs = np.where(
            np.eye(len(self.stay_cost), dtype=bool), 0, self.stay_cost
        )
        for via in range(len(stay_costs)):
            stay_costs = np.minimum(stay_costs, stay_costs[:, [via]] + stay_costs[via])
        costs = np.where(self.is_end, 0, np.inf)
        longest_first = np.argsort(-self.steps)
        last_layers = (self.first_layers + self.steps)[longest_first]
        active_counts = np.cumsum(np.bincount(self.steps)[::-1])[::-1]
        for offset, num_graphs in enumerate(active_counts.tolist()):
            layers = last_layers[:num_graphs] - offset
            if offset:
                costs[layers] = (
                    self.step_cost[layers] + costs[layers + 1, np.newaxis]
                ).min(axis=2)
            layers = layers[self.may_stay[layers]]
            costs[layers] = (stay_costs + costs[layers, np.newaxis]).min(axis=2)
        return costs

    @property
    def ranks(self) -> np.ndarray:
        """The global lexicographic rank of each node's smallest minimum-cost label sequence."""
        return self._doubling[0]

    def paths(self, start_states: np.ndarray) -> Paths:
        """Return each graph's lexicographically first shortest path from its first-layer state."""
        *levels, top = self._doubling[1]
        graph, layer, state = (
            np.arange(len(start_states)),
            self.first_layers,
            start_states,
        )
        target = self._members(top.best[layer, state]).argmax(axis=1)
        # Bisect each segment at a best-ranked state that reaches the segment's target.
        for level in reversed(levels):
            mid_layer = level.layer[layer, state]
            reaches_target = (
                level.states[mid_layer] >> target[:, np.newaxis] & 1
            ).astype(bool)
            mid_state = (
                self._members(level.best[layer, state]) & reaches_target
            ).argmax(axis=1)
            pairs = (
                (graph, graph),
                (layer, mid_layer),
                (state, mid_state),
                (mid_state, target),
            )
            segments = np.array([np.column_stack(pair).ravel() for pair in pairs])
            has_arcs = self._first_arcs[0][segments[1], segments[2]] != END
            graph, layer, state, target = segments[:, has_arcs]
        label = self._first_arcs[0][layer, state]
        return Paths(
            *(column[label != END] for column in (graph, layer, label, target))
        )

    @cached_property
    def _first_arcs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The smallest label among each node's optimal arcs, with its target layer and states."""
        costs = self.costs
        source_costs = self.costs[:, :, np.newaxis]
        is_optimal_step = (
            self.step_cost + np.roll(costs, -1, axis=0)[:, np.newaxis] == source_costs
        )
        is_optimal_stay = (
            self.stay_cost + costs[:, np.newaxis] == source_costs
        ) & self.may_stay.reshape(-1, 1, 1)
        step_labels = np.where(is_optimal_step, self.step_label, _INT32_MAX)
        labels = np.minimum(
            step_labels, np.where(is_optimal_stay, self.stay_label, _INT32_MAX)
        )
        label = labels.min(axis=2)
        states = self._as_bits(labels == label[..., np.newaxis])
        # Terminal nodes and dead ends point to themselves.
        is_sink = self.is_end | np.isinf(costs)
        label = np.where(is_sink, END, label)
        states = np.where(is_sink, self._bits, states)
        advances = (label != END) & (label != self.stay_label)
        return (
            label,
            np.arange(len(costs), dtype=np.int32)[:, np.newaxis] + advances,
            states,
        )

    @cached_property
    def _doubling(self) -> tuple[np.ndarray, list[Pointers]]:
        """The final ranks, and jump pointers over 1, 2, 4, ... labels until all paths terminate."""
        (ranks, layer, states), levels = self._first_arcs, []
        while True:
            candidate_ranks = np.where(self._members(states), ranks[layer], _INT32_MAX)
            min_rank = candidate_ranks.min(axis=2)
            is_best = candidate_ranks == min_rank[..., np.newaxis]
            levels.append(Pointers(layer, states, self._as_bits(is_best)))
            if (min_rank == END).all():
                return ranks, levels
            rank_pairs = ranks.astype(np.int64) << 32 | min_rank
            ranks = np.unique(rank_pairs, return_inverse=True)[1].astype(np.int32)
            states = np.bitwise_or.reduce(states[layer] * is_best, axis=2)
            layer = layer[layer, is_best.argmax(axis=2)]

    @cached_property
    def _bits(self) -> np.ndarray:
        return (1 << np.arange(len(self.stay_cost))).astype(np.uint16)

    def _members(self, states: np.ndarray) -> np.ndarray:
        return states[..., np.newaxis] & self._bits > 0

    def _as_bits(self, members: np.ndarray) -> np.ndarray:
        return members.astype(np.uint16) @ self._bits
