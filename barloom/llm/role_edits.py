"""Minimum-cost edits that give conversations a valid role order, computed within a task.

A conversation is modelled as a lattice with one layer per turn, where the state is the role of the
last retained turn. Each arc is an edit, labelled with the edit's initial. This module never reads
text: each turn is represented by its *kind*, an integer that encodes its role and its condition.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from barloom.llm.least_paths import Lattices
from barloom.llm.texts import run_offsets
from barloom.settings import require

DELETE, INSERT, KEEP, REROLE = b"DIKR"
EDIT_COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
# Turn conditions (intact, truncated, and blank or duplicate) and the cost of retaining each.
SOUND, TRUNCATED, WORTHLESS = range(3)
STAYING_COSTS = (0, 1, np.inf)
EDITS_TYPE = (
    "struct<cost: bigint, audit: string, sources: array<int>, roles: array<int>>"
)
CROSSINGS_TYPE = "struct<costs: array<double>, ranks: array<int>>"


@dataclass(frozen=True)
class RoleOrder:
    """A state machine of the roles allowed to open a conversation, follow each role, and close it.

    Edits only assign roles listed in `assignable`. Turns are matched to roles by initial. State 0
    is the start state and also a valid final state, and each role adds one more state.
    """

    opening: Sequence[str]
    following: Mapping[str, Sequence[str]]
    closing: Sequence[str]
    assignable: Sequence[str]

    def __post_init__(self):
        referenced_roles = {*self.opening, *self.closing, *self.assignable}.union(
            *self.following.values()
        )
        require(
            referenced_roles <= set(self.roles),
            "`following` must have an entry for every role",
        )
        initials = {role[:1] for role in self.roles} - {""}
        require(
            len(initials) == len(self.roles) < 16,
            "up to 15 roles need different initials",
        )

    @property
    def roles(self) -> list[str]:
        return list(self.following)

    @property
    def states(self) -> int:
        return len(self.following) + 1

    def edits(self, segments: pa.StructArray) -> pa.Array:
        """Compute each segment's edits from its `entry` state to its `exit` (any state if negative).

        A segment holds the `kinds` of its turns, the number of `copies` of each, and whether it
        `closes` its conversation. For each repaired turn, `sources` holds its index in the segment,
        or -1 if inserted, and `roles` holds the state of its new role, or 0 if unchanged.
        """
        entry_states, exit_states = (
            segments.field(name).to_numpy() for name in ("entry", "exit")
        )
        lattices, copies = self._lattices(segments, exit_states)
        path = lattices.paths(entry_states)
        num_segments = len(segments)
        repeats = np.where(path.label == INSERT, 1, copies[path.layer])
        edit_codes = np.repeat(path.label.astype(np.uint8), repeats)
        audit_offsets = run_offsets(
            np.bincount(path.graph, repeats, num_segments).astype(np.int64)
        )
        audits = pa.LargeStringArray.from_buffers(
            num_segments, *map(pa.py_buffer, (audit_offsets, edit_codes))
        )

        in_output = path.label != DELETE
        offsets = run_offsets(
            np.bincount(path.graph[in_output], minlength=num_segments)
        )
        sources = np.where(
            path.label == INSERT, -1, path.layer - lattices.first_layers[path.graph]
        )
        roles = np.where(path.label == KEEP, 0, path.target)
        lists = [
            pa.ListArray.from_arrays(offsets, values[in_output])
            for values in (sources, roles)
        ]
        costs = pa.array(
            lattices.costs[lattices.first_layers, entry_states].astype(np.int64)
        )
        names = ["cost", "audit", "sources", "roles"]
        return pa.StructArray.from_arrays([costs, audits, *lists], names)

    def crossings(self, segments: pa.StructArray) -> pa.Array:
        """Compute each segment's minimum cost and audit string rank per entry and exit state."""
        num_segments = len(segments)
        num_states = self.states
        exit_states = np.tile(np.arange(num_states), num_segments)
        lattices, _ = self._lattices(
            segments.take(np.repeat(np.arange(num_segments), num_states)), exit_states
        )
        costs, ranks = (
            values[lattices.first_layers]
            .reshape(num_segments, num_states, num_states)
            .swapaxes(1, 2)
            for values in (lattices.costs, lattices.ranks)
        )
        # Rank within each segment so the result is independent of the rest of the batch.
        ranks = (
            ranks.reshape(num_segments, -1, 1) >= ranks.reshape(num_segments, 1, -1)
        ).sum(axis=2)
        offsets = np.arange(num_segments + 1) * num_states**2
        lists = [
            pa.ListArray.from_arrays(offsets, values.ravel())
            for values in (costs, ranks)
        ]
        return pa.StructArray.from_arrays(lists, ["costs", "ranks"])

    def exits(self, transitions: pa.StructArray) -> np.ndarray:
        """Return the optimal exit state for each consecutive segment of a conversation.

        This is the same shortest-path problem, with one layer per segment and ranks as labels. The
        ranks order full audit strings correctly because, except in the last segment, none of a
        segment's audit strings is a prefix of another.
        """
        num_segments = len(transitions)
        num_states = self.states
        costs, ranks = (
            transitions.field(name)
            .flatten()
            .to_numpy()
            .reshape(num_segments, num_states, num_states)
            for name in ("costs", "ranks")
        )
        inf_costs = np.full((num_states, num_states), np.inf)
        is_last = np.arange(num_segments + 1) == num_segments
        costs = np.concatenate([costs, [inf_costs]])
        ranks = np.concatenate([ranks, ranks[:1]])
        is_end = np.repeat(is_last[:, np.newaxis], num_states, axis=1)
        can_insert = np.zeros_like(is_last)
        lattice = Lattices(
            np.array([num_segments]), costs, ranks, inf_costs, -1, can_insert, is_end
        )
        return lattice.paths(np.zeros(1, int)).target

    def _lattices(
        self, segments: pa.StructArray, exit_states: np.ndarray
    ) -> tuple[Lattices, np.ndarray]:
        """Build the segments' lattices and return them with the copy count of each layer's turn.

        Insertions attach to the following turn, so only a closing segment can end with one.
        """
        turn_counts = (
            segments.field("kinds").value_lengths().to_numpy().astype(np.int64)
        )
        is_closing = segments.field("closes").to_numpy(zero_copy_only=False)
        ends = run_offsets(turn_counts)[1:]
        last_layers = run_offsets(turn_counts + 1)[1:] - 1
        kinds = np.insert(segments.field("kinds").flatten().to_numpy(), ends, -1)
        copies = np.insert(segments.field("copies").flatten().to_numpy(), ends, 1)

        can_insert = np.ones(len(kinds), bool)
        is_end = np.zeros((len(kinds), self.states), bool)
        is_exit = (exit_states[:, np.newaxis] == np.arange(self.states)) | (
            exit_states[:, np.newaxis] < 0
        )
        is_final = self._among(self.closing) | (np.arange(self.states) == 0)
        can_insert[last_layers] = is_closing
        is_end[last_layers] = is_exit & (is_final | ~is_closing[:, np.newaxis])
        costs, labels = self._arcs
        insert_costs = np.where(
            self._moves & self._among(self.assignable), EDIT_COSTS[INSERT], np.inf
        )
        arcs = (costs[kinds] * copies.reshape(-1, 1, 1), labels[kinds])
        return (
            Lattices(turn_counts, *arcs, insert_costs, INSERT, can_insert, is_end),
            copies,
        )

    def _among(self, roles: Sequence[str]) -> np.ndarray:
        return np.array([False, *(role in roles for role in self.roles)])

    @cached_property
    def _moves(self) -> np.ndarray:
        return np.array(
            [self._among(roles) for roles in (self.opening, *self.following.values())]
        )

    @cached_property
    def _arcs(self) -> tuple[np.ndarray, np.ndarray]:
        """Cost and label of the cheapest edit per kind and state pair. The last kind has no edit."""
        identity = np.eye(self.states, dtype=bool)
        costs = []
        labels = []
        for role_mask in identity:
            for retain_cost in STAYING_COSTS:
                options = {
                    DELETE: np.where(identity, 0, np.inf),
                    KEEP: np.where(self._moves & role_mask, retain_cost, np.inf),
                    REROLE: np.where(
                        self._moves & self._among(self.assignable), retain_cost, np.inf
                    ),
                }
                total_costs = np.array(
                    [EDIT_COSTS[edit] + penalty for edit, penalty in options.items()]
                )
                costs.append(total_costs.min(axis=0))
                labels.append(
                    np.array(list(options), np.int32)[total_costs.argmin(axis=0)]
                )
        return np.array([*costs, np.full(identity.shape, np.inf)]), np.array(
            [*labels, labels[0]]
        )
