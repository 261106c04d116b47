"""Vectorized search for the minimum-cost edits that make turn sequences conform to a grammar.

A *node* is a position between two turns paired with a grammar state, and each edit is an arc.
Dynamic programming computes every node's cost-to-go, which identifies the arcs on minimum-cost
paths. To break ties, nodes are ranked by the lexicographically smallest *audit* (the string of edit
initials) they can produce in 1, 2, 4, ... arcs. As in prefix doubling for suffix arrays, each
ranking is built from pairs of previous ranks, so audits are never compared character by character.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from citylake.llm import arrays

# Edit initials in ASCII order. Rank 0 represents the empty audit.
EDIT_CODES = " DIKR"
DELETE, INSERT, KEEP, REROLE = range(1, 5)

# A turn is encoded as condition + 3 * role ID. Unknown roles have ID 0.
SOUND, TRUNCATED, UNWANTED = range(3)

_NO_RANK = np.iinfo(np.int64).max


@dataclass(frozen=True)
class RoleGrammar:
    """The valid role sequences and the cost of each edit.

    ``moves`` lists the (state, role, next state) transitions of an automaton that starts in state 0
    and must end in a ``final`` state. Roles are identified by their initials. Edits can only assign
    roles listed in ``assignable``.
    """

    moves: Sequence[tuple[int, str, int]] = (
        (0, "system", 1),
        (0, "user", 2),
        (1, "user", 2),
        (2, "assistant", 3),
        (3, "user", 2),
    )
    final: Sequence[int] = (0, 3)
    assignable: Sequence[str] = ("user", "assistant")
    rerole_cost: int = 1
    delete_cost: int = 2
    insert_cost: int = 5
    truncated_cost: int = 5

    def __post_init__(self):
        if self.insert_cost <= 0:
            raise ValueError(
                "Without a cost for inserting, a cheapest repair need not end."
            )

    @property
    def states(self) -> int:
        return 1 + max(max(source, target) for source, _, target in self.moves)

    @property
    def roles(self) -> list[str]:
        return sorted({role for _, role, _ in self.moves})

    @property
    def legal_pairs(self) -> list[str]:
        """The valid pairs of consecutive roles, as two-character strings of role initials."""
        pairs = (
            (first, second)
            for first in self.moves
            for second in self.moves
            if first[2] == second[0]
        )
        return sorted({first[1][0] + second[1][0] for first, second in pairs})


class Ranking(NamedTuple):
    """The smallest audit of a given number of edits from each (position, state) node.

    ``rank`` orders the audits lexicographically. ``place`` is the position where each audit ends,
    and ``ends`` is a bitmask of its possible end states: equal audits consume the same turns but
    may assign them different roles.
    """

    rank: np.ndarray
    place: np.ndarray
    ends: np.ndarray

    def onward(self, *node) -> np.ndarray:
        """Return the continuation rank per end state of a node's audit, or ``_NO_RANK`` if unreachable."""
        is_end_state = self.ends[node][..., None] >> np.arange(self.rank.shape[1]) & 1
        return np.where(is_end_state, self.rank[self.place[node]], _NO_RANK)

    def doubled(self) -> "Ranking":
        next_ranks = self.onward()
        min_next_rank = next_ranks.min(axis=2)
        _, rank = np.unique(
            self.rank * (self.rank.max() + 1) + min_next_rank, return_inverse=True
        )
        end_masks = np.where(
            next_ranks == min_next_rank[..., None], self.ends[self.place], 0
        )
        return Ranking(
            rank.reshape(self.rank.shape),
            self.place[self.place, next_ranks.argmin(axis=2)],
            np.bitwise_or.reduce(end_masks, axis=2),
        )


class EditLattice:
    """The lattice of edit paths for ``sequences`` of turn codes, each with a required exit state.

    An exit state of ``grammar.states`` marks the end of a conversation: any final state is
    accepted, and turns may be inserted after the last one. Otherwise, trailing insertions are
    deferred to the next sequence.
    """

    def __init__(
        self,
        grammar: RoleGrammar,
        sequences: Sequence[bytes],
        exit_states: Sequence[int],
    ):
        self._grammar = grammar
        lengths = np.array([len(seq) for seq in sequences])
        self._firsts = arrays.counts_to_offsets(lengths + 1)[:-1]
        self._lasts = self._firsts + lengths

        self._cut = 3 * (len(grammar.roles) + 1)
        self._open = self._cut + 1
        self._codes = np.frombuffer(b"\0".join([*sequences, b""]), np.uint8).copy()
        self._codes[self._lasts] = np.where(
            np.equal(exit_states, grammar.states), self._open, self._cut
        )

        self._cost = self._costs_to_go(np.asarray(exit_states))
        self._rankings = [self._first_edits()]
        while self._rankings[-1].onward(self._firsts).min(axis=2).any():
            self._rankings.append(self._rankings[-1].doubled())

    @property
    def costs(self) -> np.ndarray:
        """The minimum cost per (sequence, entry state); infinite if the exit state is unreachable."""
        return self._cost[self._firsts]

    @property
    def ranks(self) -> np.ndarray:
        """The lexicographic rank of the smallest minimum-cost audit per (sequence, entry state)."""
        return self._rankings[-1].rank[self._firsts]

    def least_paths(self, entry_states: np.ndarray) -> tuple[np.ndarray, ...]:
        """Reconstruct the optimal paths that start in ``entry_states``.

        Returns the sequence index, edit, turn index and assigned role index of each step. Rankings
        are applied from longest to shortest, and each one bisects every path segment.
        """
        pos, state = self._firsts, entry_states
        end_state = self._rankings[-1].onward(pos, state).argmin(axis=1)
        for ranking in reversed(self._rankings):
            mid_pos = ranking.place[pos, state]
            reaches_end = ranking.ends[mid_pos] >> end_state[:, None] & 1
            mid_state = np.where(
                reaches_end, ranking.onward(pos, state), _NO_RANK
            ).argmin(axis=1)
            segments = np.stack(
                [(pos, state, mid_state), (mid_pos, mid_state, end_state)], axis=2
            )
            segments = segments.reshape(3, -1)
            pos, state, end_state = segments[
                :, ranking.rank[segments[0], segments[1]] > 0
            ]

        role_by_transition = np.zeros((self._grammar.states,) * 2, int)
        for source, role, target in self._grammar.moves:
            if role in self._grammar.assignable:
                role_by_transition[source, target] = self._grammar.roles.index(role)
        seq_idx = np.searchsorted(self._lasts, pos)
        edits = self._rankings[0].rank[pos, state]
        return (
            seq_idx,
            edits,
            pos - self._firsts[seq_idx],
            role_by_transition[state, end_state],
        )

    def _arcs(self) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Yield each arc's edit, source state, target state and costs indexed by next turn code."""
        grammar = self._grammar
        codes = np.arange(self._open + 1)
        role_ids, conditions = np.divmod(codes, 3)
        is_turn = codes < self._cut
        penalties = np.choose(conditions, [0, grammar.truncated_cost, np.inf])
        keep_costs = np.where(is_turn, penalties, np.inf)
        insert_costs = np.where(codes == self._cut, np.inf, grammar.insert_cost)
        for state in range(grammar.states):
            yield DELETE, state, state, np.where(is_turn, grammar.delete_cost, np.inf)
        for source, role, target in grammar.moves:
            role_matches = role_ids == grammar.roles.index(role) + 1
            yield KEEP, source, target, np.where(role_matches, keep_costs, np.inf)
            if role in grammar.assignable:
                yield REROLE, source, target, np.where(
                    role_matches, np.inf, keep_costs + grammar.rerole_cost
                )
                yield INSERT, source, target, insert_costs

    def _costs_to_go(self, exit_states: np.ndarray) -> np.ndarray:
        num_states = self._grammar.states
        identity = np.where(np.eye(num_states), 0, np.inf)
        insert_costs = identity.copy()
        consume_costs = np.full((self._open + 1, num_states, num_states), np.inf)
        for edit, source, target, arc_costs in self._arcs():
            if edit == INSERT:
                insert_costs[source, target] = min(
                    insert_costs[source, target], arc_costs[self._open]
                )
            else:
                consume_costs[:, source, target] = np.minimum(
                    consume_costs[:, source, target], arc_costs
                )
        for via in range(num_states):
            insert_costs = np.minimum(
                insert_costs, insert_costs[:, [via]] + insert_costs[[via]]
            )
        step_costs = (insert_costs[None, :, :, None] + consume_costs[:, None]).min(
            axis=2
        )

        cost = np.empty((len(self._codes), num_states))
        terminal_costs = insert_costs[:, list(self._grammar.final)].min(axis=1)
        cost[self._lasts] = np.vstack([identity, terminal_costs])[exit_states]
        pos, start_pos = self._lasts, self._firsts
        while (active := pos > start_pos).any():
            pos = pos[active] - 1
            start_pos = start_pos[active]
            cost[pos] = (step_costs[self._codes[pos]] + cost[pos + 1, None]).min(axis=2)
        return cost

    def _first_edits(self) -> Ranking:
        """Build the single-edit ranking. A node with no minimum-cost arc points to itself."""
        cost = self._cost
        next_cost = np.roll(self._cost, -1, axis=0)
        pos, state = np.indices(cost.shape)
        rank = np.zeros_like(pos)
        end_masks = np.zeros_like(pos)
        for edit, source, target, arc_costs in sorted(
            self._arcs(), key=lambda arc: arc[0]
        ):
            total_cost = (
                arc_costs[self._codes]
                + (cost if edit == INSERT else next_cost)[:, target]
            )
            is_min_edit = (rank[:, source] == 0) | (rank[:, source] == edit)
            selected = (
                is_min_edit & (total_cost == cost[:, source]) & (total_cost < np.inf)
            )
            rank[selected, source] = edit
            end_masks[selected, source] |= 1 << target
        consumes_turn = (rank > 0) & (rank != INSERT)
        return Ranking(
            rank, pos + consumes_turn, np.where(rank > 0, end_masks, 1 << state)
        )
