"""Single-pass Viterbi search for the minimum-cost edits that make a conversation's role sequence valid.

A valid conversation is either empty or an optional system turn followed by user/assistant turn pairs.
A four-state automaton recognises this pattern, so the search keeps at most four paths. Each turn
produces one byte of backpointers: two bits per state, encoding the previous state on its path.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
# The edits needed to complete a conversation that ends in each state.
_FINAL_EDITS = {
    _START: "",
    _AFTER_SYSTEM: INSERT * 2,
    _AFTER_USER: INSERT,
    _AFTER_ASSISTANT: "",
}
# Candidate edits for a turn. INSERT + DELETE is omitted: deleting first costs the same and wins the lexicographic tie.
_EDIT_OPTIONS = (DELETE, INSERT + KEEP, INSERT + REROLE, KEEP, REROLE)

# The surviving paths as (state, cost relative to the cheapest path), sorted lexicographically by edit sequence.
Frontier = tuple[tuple[int, int], ...]
INITIAL_FRONTIER: Frontier = ((_START, 0),)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a turn is free; a truncated turn that is not deleted incurs a penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("Edits cost at least 1, and a truncated turn at least 0")


class Edit(NamedTuple):
    """An edit's one-letter opcode, the role it assigns (if any), and its cost."""

    initial: str
    role: str | None
    cost: int


class RolePathSearch:
    """Minimum-cost path search for the given ``costs``. There are few distinct frontiers, so each step is memoized."""

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self.advance, self.edits, self.ending = map(
            cache, (self._advance, self._edits, self._ending)
        )

    def _advance(
        self, frontier: Frontier, role: str, fault: str | None
    ) -> tuple[Frontier, int]:
        """Return the next frontier and the backpointers for a turn. ``role`` is the first letter of its role."""
        best: dict[int, tuple[int, int, str, int]] = {}
        for rank, (state, cost) in enumerate(frontier):
            for edit_cost, opcodes, _, target in self._moves(state, role, fault):
                candidate = (cost + edit_cost, rank, opcodes, state)
                best[target] = min(candidate, best.get(target, candidate))
        min_cost = min(best.values())[0]
        # Any path can follow another's continuation for at most this extra cost, so costlier paths are safe to prune.
        prune_margin = self._costs.delete + 2 * self._costs.insert
        sorted_paths = (
            (target, best[target][0] - min_cost)
            for target in sorted(best, key=lambda s: best[s][1:])
        )
        backpointers = sum(
            candidate[-1] << 2 * target for target, candidate in best.items()
        )
        return (
            tuple(path for path in sorted_paths if path[1] <= prune_margin),
            backpointers,
        )

    def _edits(
        self, state: int, target: int, role: str, fault: str | None
    ) -> list[Edit]:
        """Return the cheapest edits for a turn's transition from ``state`` to ``target``."""
        return min(
            transition
            for transition in self._moves(state, role, fault)
            if transition[-1] == target
        )[2]

    def _ending(self, frontier: Frontier) -> tuple[int, list[Edit]]:
        """Return the best path's state after the last turn, and the inserts needed to complete the conversation."""
        state, _ = min(
            frontier,
            key=lambda path: path[1] + self._costs.insert * len(_FINAL_EDITS[path[0]]),
        )
        return state, self._follow(state, _FINAL_EDITS[state], "", None)[0]

    def _moves(
        self, state: int, role: str, fault: str | None
    ) -> Iterator[tuple[int, str, list[Edit], int]]:
        for opcodes in (DELETE,) if fault in (BLANK, DUPLICATE) else _EDIT_OPTIONS:
            if result := self._follow(state, opcodes, role, fault):
                yield sum(edit.cost for edit in result[0]), opcodes, *result

    def _follow(
        self, state: int, opcodes: str, role: str, fault: str | None
    ) -> tuple[list[Edit], int] | None:
        """Apply ``opcodes`` and return the edits and resulting state, or None if the role sequence is invalid."""
        penalty = self._costs.truncated * (fault == TRUNCATED)
        edits = []
        for opcode in opcodes:
            next_role, next_state = (
                ("assistant", _AFTER_ASSISTANT)
                if state == _AFTER_USER
                else ("user", _AFTER_USER)
            )
            if opcode == DELETE:
                edit = Edit(DELETE, None, self._costs.delete)
                next_state = state
            elif opcode == INSERT:
                edit = Edit(INSERT, next_role, self._costs.insert)
            elif opcode == REROLE:
                edit = Edit(REROLE, next_role, self._costs.rerole + penalty)
            elif (state, role) == (_START, "s"):
                edit = Edit(KEEP, None, penalty)
                next_state = _AFTER_SYSTEM
            elif role == next_role[0]:
                edit = Edit(KEEP, None, penalty)
            else:
                return None
            edits.append(edit)
            state = next_state
        return edits, state


def backtrack(backpointers: bytes, end_state: int) -> bytearray:
    """Follow ``backpointers`` from ``end_state`` and return the path's states before and after each turn."""
    states = bytearray([end_state])
    for packed in reversed(backpointers):
        states.append(packed >> 2 * states[-1] & 3)
    return states[::-1]
