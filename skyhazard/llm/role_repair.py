"""State machine of valid chat role transitions, and minimum-cost repair of role sequences."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import permutations
from typing import NamedTuple

START, END = "start", "end"
ROLES = ("user", "assistant", "system", "tool")

# Maps each state (the role of the previous turn) to its valid next states.
ALLOWED_TRANSITIONS = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool", END),
    "tool": ("assistant", "tool"),
}

# Maps each state to its (next state, cost) transitions, in order of preference.
Step = Mapping[str, Sequence[tuple[str, float]]]


class Edit(NamedTuple):
    """A repair that merges a turn into the current message, or appends it after any inserted empty messages."""

    cost: float
    merged: bool
    inserted: tuple[str, ...]


@dataclass(frozen=True)
class RepairCosts:
    """Edit costs for merging a turn into the previous one, inserting an empty turn, and relabelling a turn's role."""

    merge: int = 3
    insert: int = 4
    relabel: int = 5

    @cached_property
    def edits(self) -> dict[tuple[str, str], Edit]:
        """The minimum-cost edit that makes each ``(state, target)`` transition valid."""
        best_edits = {}
        for state in ALLOWED_TRANSITIONS:
            for target in (*ROLES, END):
                insertions = (
                    roles for size in range(3) for roles in permutations(ROLES, size)
                )
                candidates = [
                    Edit(self.insert * len(roles), False, roles)
                    for roles in insertions
                    if is_valid_sequence((state, *roles, target))
                ]
                candidates = [Edit(self.merge, True, ())] * (
                    state == target
                ) + candidates
                if candidates:
                    best_edits[state, target] = min(
                        candidates, key=lambda edit: edit.cost
                    )
        return best_edits

    @cached_property
    def steps(self) -> dict[str | None, Step]:
        """The transition table for each role, for an unknown role (``None``), and for ``END``."""

        def build_step(role: str | None) -> Step:
            targets = (
                [END]
                if role == END
                else sorted(ROLES, key=lambda target: target != role)
            )
            return {
                state: [
                    (
                        target,
                        self.edits[state, target].cost
                        + self.relabel * (target != role),
                    )
                    for target in targets
                    if (state, target) in self.edits
                ]
                for state in ALLOWED_TRANSITIONS
            }

        return {role: build_step(role) for role in (*ROLES, None, END)}


def is_valid_sequence(states: Sequence[str]) -> bool:
    """Check whether every transition in the sequence is allowed."""
    return all(
        next_state in ALLOWED_TRANSITIONS[state]
        for state, next_state in zip(states, states[1:])
    )


def find_min_cost_path(
    steps: Sequence[Step], start_state: str, end_state: str
) -> tuple[float, list[int], list[str]]:
    """Return the minimum cost between two states, the transition index chosen at each step, and the states visited.

    Ties are broken in favour of the path that takes preferred transitions earliest. The cost is infinite if no
    path exists.
    """
    costs_to_go = [{end_state: 0.0}]
    for step in reversed(steps):
        next_costs = costs_to_go[-1]
        costs_to_go.append(
            {
                state: min(
                    (
                        cost + next_costs.get(target, math.inf)
                        for target, cost in transitions
                    ),
                    default=math.inf,
                )
                for state, transitions in step.items()
            }
        )
    total_cost = costs_to_go.pop().get(start_state, math.inf)
    choices = []
    states = [start_state]
    for step in steps if total_cost < math.inf else ():
        next_costs, transitions = costs_to_go.pop(), step[states[-1]]
        path_costs = [
            cost + next_costs.get(target, math.inf) for target, cost in transitions
        ]
        choices.append(path_costs.index(min(path_costs)))
        states.append(transitions[choices[-1]][0])
    return total_cost, choices, states[1:]


def compose_steps(steps: Sequence[Step]) -> Step:
    """Compose consecutive steps into one equivalent step, preserving the tie-breaking order."""
    composed = {}
    for start_state in ALLOWED_TRANSITIONS:
        paths = [
            (end_state, *find_min_cost_path(steps, start_state, end_state))
            for end_state in ROLES
        ]
        sorted_paths = sorted(paths, key=lambda path: path[2])
        composed[start_state] = [
            (end_state, cost)
            for end_state, cost, _, _ in sorted_paths
            if cost < math.inf
        ]
    return composed
