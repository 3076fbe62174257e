"""Lookup tables for minimum-cost conversation repair, using the Four Russians method.

A well-formed conversation is either empty or an optional system turn followed by user/assistant pairs, which a
four-state automaton recognizes. A backward dynamic programming pass tracks a vector of the minimum remaining cost from
each state. After subtracting its minimum, this cost vector has only a few hundred possible values, so its transitions
are precomputed for every block of four turns and the pass needs one lookup per block. A forward pass then reconstructs
the edits from the remaining costs, breaking ties by choosing the lexicographically smallest edit at each step.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cached_property

import numpy as np

# Each turn is encoded as one digit: its role's index in `ROLE_INITIALS` (3 if unknown), plus `TRUNCATED` if truncated.
ROLE_INITIALS = "sua"
TRUNCATED = 4
MUST_DELETE = 8
_NO_TURN = 9
_SYMBOLS = range(10)
_BLOCK = 4

START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)
# Id of the terminal cost vector, which applies after a conversation's last turn.
END = 0


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a turn is free, but undeleted truncated turns add a `truncated` penalty."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "No cost may be negative, and an insertion must cost something"
            )


class RepairTables:
    """Lookup tables for one set of costs. Edit codes combine the operation and resulting role initials, e.g. `Ru`."""

    def __init__(self, costs: EditCosts = EditCosts()):
        self._costs = costs
        vectors = [(0, 2 * costs.insert, costs.insert, 0)]
        vector_to_id = {vectors[END]: END}
        # Indexed by next vector id and turn symbol: the previous vector id, and each state's best edits and next state.
        self._before: list[list[int]] = []
        self._choices: list[list[list[tuple[str, int]]]] = []
        while len(self._before) < len(vectors):
            remaining_costs, prev_vector_ids, choices = (
                vectors[len(self._before)],
                [],
                [],
            )
            for symbol in _SYMBOLS:
                best_transitions = [
                    min(self._ways(state, symbol, remaining_costs)) for state in _STATES
                ]
                vector = tuple(
                    cost - min(best_transitions)[0] for cost, _, _ in best_transitions
                )
                if vector not in vector_to_id:
                    vector_to_id[vector] = len(vectors)
                    vectors.append(vector)
                prev_vector_ids.append(vector_to_id[vector])
                choices.append([transition[1:] for transition in best_transitions])
            self._before.append(prev_vector_ids)
            self._choices.append(choices)

    def trace(
        self, symbols: str, state: int = START, end_vector_id: int | None = None
    ) -> list[str]:
        """Return the edit codes for each turn, including any insertions before it, starting from `state`.

        `end_vector_id` identifies the cost vector after the last turn. If it is omitted, the conversation ends here,
        and any insertions needed to complete it are appended to the last turn's edits.
        """
        blocks = [
            symbols[i : i + _BLOCK].ljust(_BLOCK, str(_NO_TURN))
            for i in range(0, len(symbols), _BLOCK)
        ]
        boundary_ids = [END if end_vector_id is None else end_vector_id]
        for block in blocks[:0:-1]:
            boundary_ids.append(
                self._before_block.item(boundary_ids[-1], int(block[::-1]))
            )

        edits = []
        for block, boundary_id in zip(blocks, reversed(boundary_ids)):
            turns = list(map(int, block))
            vector_ids = [boundary_id]
            for symbol in turns[:0:-1]:
                vector_ids.append(self._before[vector_ids[-1]][symbol])
            for symbol, vector_id in zip(turns, reversed(vector_ids)):
                edit_codes, state = self._choices[vector_id][symbol][state]
                edits.append(edit_codes)
        del edits[len(symbols) :]
        if end_vector_id is None and edits:
            edits[-1] += {_AFTER_SYSTEM: "IuIa", _AFTER_USER: "Ia"}.get(state, "")
        return edits

    def crossing(self, symbols: str) -> tuple[np.ndarray, np.ndarray]:
        """Map each cost vector after these turns to the vector id before them and the exit state per entry state."""
        vector_ids = np.arange(len(self._before))
        exit_states = np.tile(_STATES, (len(vector_ids), 1))
        prev_ids = np.array(self._before)
        rows = vector_ids[:, None]
        for i in reversed(range(0, len(symbols), _BLOCK)):
            reversed_block = symbols[i : i + _BLOCK].ljust(_BLOCK, str(_NO_TURN))[::-1]
            ids = vector_ids
            for symbol in map(int, reversed_block):
                exit_states = exit_states[rows, self._next_states[ids, symbol]]
                ids = prev_ids[ids, symbol]
            vector_ids = self._before_block[vector_ids, int(reversed_block)]
        return vector_ids, exit_states

    @cached_property
    def _before_block(self) -> np.ndarray:
        """The cost vector id before a block, indexed by the vector id after it and the block's reversed digits."""
        single_turn_table = table = np.array(
            self._before, np.min_scalar_type(len(self._before))
        )
        for _ in range(_BLOCK - 1):
            table = single_turn_table[table].reshape(len(single_turn_table), -1)
        return table

    @cached_property
    def _next_states(self) -> np.ndarray:
        return np.array(
            [
                [[state for _, state in transitions] for transitions in choices]
                for choices in self._choices
            ]
        )

    def _ways(
        self, state: int, symbol: int, remaining_costs: tuple[int, ...]
    ) -> Iterator[tuple[int, str, int]]:
        """Yield the total remaining cost, edit codes and next state of each possible transition for one turn."""
        if symbol == _NO_TURN:
            yield remaining_costs[state], "", state
            return
        costs, insertions = self._costs, ""
        role = f"{ROLE_INITIALS}?"[symbol % TRUNCATED]
        penalty = costs.truncated * (symbol >= TRUNCATED)
        # Try at most two insertions, since a third would reach the same state as the first.
        for insert_cost in (0, costs.insert, 2 * costs.insert):
            expected_role, next_state = (
                ("a", _AFTER_ASSISTANT) if state == _AFTER_USER else ("u", _AFTER_USER)
            )
            yield insert_cost + costs.delete + remaining_costs[
                state
            ], f"{insertions}D-", state
            if symbol != MUST_DELETE:
                yield insert_cost + penalty + costs.rerole + remaining_costs[
                    next_state
                ], f"{insertions}R{expected_role}", next_state
                if role == expected_role:
                    yield insert_cost + penalty + remaining_costs[
                        next_state
                    ], f"{insertions}K{expected_role}", next_state
                if role == "s" and state == START:
                    yield penalty + remaining_costs[_AFTER_SYSTEM], "Ks", _AFTER_SYSTEM
            insertions = f"{insertions}I{expected_role}"
            state = next_state
