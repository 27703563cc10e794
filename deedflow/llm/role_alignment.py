"""Find the minimum-cost edits that make a conversation's role sequence valid, in linear space (Hirschberg, 1975).

A valid sequence is either empty, or an optional system turn followed by user/assistant pairs. A four-state automaton
recognises these sequences. A *step* lists, for each state, the transitions ``(next state, cost)`` that consume one row,
ordered by edit script. Consecutive rows can be composed into a single step of the same form, so the same search also
combines the blocks of a conversation that is too long for one task.

An edit script (audit) has one letter per edit: Delete, Insert, Keep or Rerole. An insert belongs to the following row,
so no script is a prefix of another for the same rows, and scripts can be compared by their first halves first.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# For each state, the next state keyed by the first letter of the role.
_TRANSITIONS = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)

# For each state, the role assigned to an inserted or reroled turn, and the inserts needed to complete the conversation.
EXPECTED_ROLE = ("user", "user", "assistant", "user")
CLOSING_EDITS = ("", "II", "I", "")

Step = Sequence[Sequence[Sequence[int]]]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation. Keeping a row is free; ``truncated`` is the penalty for retaining a truncated row."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError(
                "edits must cost something, and nothing can cost less than 0"
            )

    def to_end_in(self, state: int | None) -> list[float]:
        """Return per-state terminal costs that force a path to end in ``state``, or the closing insert costs if it is None."""
        if state is None:
            return [len(inserts) * self.insert for inserts in CLOSING_EDITS]
        return _single_state_costs(state)


def _single_state_costs(state: int) -> list[float]:
    return [0 if other == state else math.inf for other in STATES]


def after(state: int, role: str) -> int:
    return _TRANSITIONS[state][role[0]]


@cache
def row_moves(
    initial: str, must_go: bool, truncated: bool, costs: EditCosts
) -> tuple[dict[str, tuple[int, int]], ...]:
    """Return each state's transitions for one row, keyed and ordered by edit script. ``must_go`` forces a delete."""

    def build_retain_transitions(
        state: int, inserts: str
    ) -> dict[str, tuple[int, int]]:
        base_cost = len(inserts) * costs.insert + truncated * costs.truncated
        keep = (
            {f"{inserts}K": (_TRANSITIONS[state][initial], base_cost)}
            if initial in _TRANSITIONS[state]
            else {}
        )
        return keep | {
            f"{inserts}R": (
                after(state, EXPECTED_ROLE[state]),
                base_cost + costs.rerole,
            )
        }

    def build_transitions(state: int) -> dict[str, tuple[int, int]]:
        delete = {"D": (state, costs.delete)}
        return (
            delete
            if must_go
            else delete
            | build_retain_transitions(after(state, EXPECTED_ROLE[state]), "I")
            | build_retain_transitions(state, "")
        )

    return tuple(map(build_transitions, STATES))


def forward_costs(steps: Sequence[Step], start_state: int) -> dict[int, int]:
    """Return the minimum cost of each reachable state, ordered by the smallest edit script that achieves it."""
    best_costs = {start_state: 0}
    for step in steps:
        previous_costs, best_costs = best_costs, {}
        for state, path_cost in previous_costs.items():
            for target, cost in step[state]:
                if path_cost + cost < best_costs.get(target, math.inf):
                    best_costs.pop(target, None)
                    best_costs[target] = path_cost + cost
    return best_costs


def backward_costs(
    steps: Sequence[Step], remaining_costs: Sequence[float]
) -> Sequence[float]:
    """Return the minimum cost from each state to the end, given the costs remaining after the last step."""
    for step in reversed(steps):
        remaining_costs = [
            min(cost + remaining_costs[target] for target, cost in step[state])
            for state in STATES
        ]
    return remaining_costs


def as_one_step(steps: Sequence[Step]) -> Step:
    return [list(forward_costs(steps, state).items()) for state in STATES]


def best_states(
    steps: Sequence[Step], start_state: int, terminal_costs: Sequence[float]
) -> list[int]:
    """Return the state after each step on the minimum-cost path.

    Ties are broken by the lexicographically smallest edit script. ``steps`` must not be empty.
    """
    middle = (len(steps) + 1) // 2
    prefix_costs = forward_costs(steps[:middle], start_state)
    suffix_costs = backward_costs(steps[middle:], terminal_costs)
    mid_state = min(
        prefix_costs, key=lambda state: prefix_costs[state] + suffix_costs[state]
    )
    if len(steps) == 1:
        return [mid_state]
    return best_states(
        steps[:middle], start_state, _single_state_costs(mid_state)
    ) + best_states(steps[middle:], mid_state, terminal_costs)
