"""Find the minimum-cost repair of a conversation using iterative-deepening A* (Korf, 1985).

A well-formed conversation is either empty or an optional system turn followed by user/assistant
exchanges. The search represents a segment of consecutive turns by its *shape*, a string with two
characters per turn: the initial of its role, and the initial of its defect or ``-`` for none.

An *audit* is an edit script listing the operations in order: Delete, Insert, Keep and Rerole. An
inserted or reroled turn takes the only role that can come next, so the audit fully determines the
repair.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, product
from typing import NamedTuple

# The state is the role of the last repaired turn. FINISHED is a sentinel for any accepting state.
NOTHING, SYSTEM, USER, ASSISTANT, FINISHED = range(5)
STATES = (NOTHING, SYSTEM, USER, ASSISTANT)

DELETE_COST = 4
INSERT_COST = 3
REROLE_COST = 3
TRUNCATION_COST = 3

# Minimum cost of a turn, keyed by the initial of its defect: blank, duplicate, truncated or none.
_MIN_COST_BY_DEFECT = {"b": DELETE_COST, "d": DELETE_COST, "t": TRUNCATION_COST, "-": 0}
_ROLES = {USER: "user", ASSISTANT: "assistant"}


class Repair(NamedTuple):
    cost: int
    audit: str


class Transition(NamedTuple):
    """The minimum cost of repairing a segment from an entry state to an exit state."""

    entry: int
    exit: int
    cost: int


def _iter_candidate_edits(
    shape: str, position: int, state: int
) -> Iterator[tuple[str, int, int, int]]:
    """Yield ``(edit, cost, next_position, next_state)`` for each valid edit, in ASCII order."""
    expected_role = ASSISTANT if state == USER else USER
    turn = shape[2 * position : 2 * position + 2]
    if turn:
        yield "D", DELETE_COST, position + 1, state
    yield "I", INSERT_COST, position, expected_role
    if turn and turn[1] not in "bd":
        penalty = _MIN_COST_BY_DEFECT[turn[1]]
        if turn[0] == _ROLES[expected_role][0]:
            yield "K", penalty, position + 1, expected_role
        elif turn[0] == "s" and state == NOTHING:
            yield "K", penalty, position + 1, SYSTEM
        yield "R", REROLE_COST + penalty, position + 1, expected_role


class _RepairSearch:
    """IDA* search for one ``goal``. All runs share a transposition table of failed states."""

    def __init__(self, shape: str, goal: int):
        self.shape = shape
        self.goal = goal
        self.end = len(shape) // 2
        self.accepted = (NOTHING, ASSISTANT) if goal == FINISHED else (goal,)
        min_costs = [_MIN_COST_BY_DEFECT[defect] for defect in shape[::-2]]
        self.unavoidable = list(accumulate(min_costs, initial=0))[::-1]
        # Maps each failed (position, state) to the minimum budget at which it could still succeed.
        self.failed: dict[tuple[int, int], float] = {}

    def _needed(self, position: int, state: int) -> float:
        # Trailing inserts belong to the next segment, and no edit returns to NOTHING or SYSTEM.
        is_dead_end = position == self.end and self.goal not in (state, FINISHED)
        if is_dead_end or self.goal < min(state, USER):
            return math.inf
        return self.failed.get((position, state), self.unavoidable[position])

    def _descend(self, position: int, state: int, budget: float) -> str | None:
        """Search depth-first for the first audit that reaches an accepting state within budget."""
        if position == self.end and state in self.accepted:
            return ""
        min_budget = math.inf
        for edit, cost, *successor in _iter_candidate_edits(
            self.shape, position, state
        ):
            if cost + self._needed(*successor) <= budget:
                if (suffix := self._descend(*successor, budget - cost)) is not None:
                    return edit + suffix
            min_budget = min(min_budget, cost + self._needed(*successor))
        self.failed[position, state] = min_budget
        return None

    def run(self, entry: int) -> Repair | None:
        while (bound := self._needed(0, entry)) < math.inf:
            if (audit := self._descend(0, entry, bound)) is not None:
                return Repair(int(bound), audit)
        return None


def find_min_cost_repair(
    shape: str, entry: int = NOTHING, goal: int = FINISHED
) -> Repair | None:
    """Find the cheapest repair between two states, breaking ties lexicographically by audit."""
    return _RepairSearch(shape, goal).run(entry)


def apply_repair(
    shape: str, audit: str, entry: int
) -> list[tuple[int | None, str | None]]:
    """Return each repaired turn's original index (None if inserted) and new role (None if kept)."""
    turns, position, state = [], 0, entry
    for edit in audit:
        _, _, next_position, state = next(
            candidate
            for candidate in _iter_candidate_edits(shape, position, state)
            if candidate[0] == edit
        )
        if edit != "D":
            turns.append(
                (
                    None if edit == "I" else position,
                    None if edit == "K" else _ROLES[state],
                )
            )
        position = next_position
    return turns


def crossings(shape: str, is_last: bool) -> list[Transition]:
    """Return all feasible transitions for one segment of a long conversation, sorted by audit."""
    searches = [
        _RepairSearch(shape, goal) for goal in ((FINISHED,) if is_last else STATES)
    ]
    candidates = [
        (repair.audit, Transition(entry, search.goal, repair.cost))
        for search in searches
        for entry in STATES
        if (repair := search.run(entry))
    ]
    return [transition for _, transition in sorted(candidates)]


def find_transition_path(
    segments: list[list[Transition]], entry: int, goal: int
) -> list[Transition] | None:
    """Return one transition per segment along the minimum-cost path from ``entry`` to ``goal``.

    Ties are broken lexicographically by audit. Within a segment, no audit is a prefix of another
    from the same state, so the order of the transitions is enough to do this.
    """
    cost_to_goal, choices = {goal: 0}, []
    for segment in reversed(segments):
        best_cost, best_transition = {}, {}
        for transition in segment:
            cost = transition.cost + cost_to_goal.get(transition.exit, math.inf)
            if cost < best_cost.get(transition.entry, math.inf):
                best_cost[transition.entry], best_transition[transition.entry] = (
                    cost,
                    transition,
                )
        cost_to_goal = best_cost
        choices.append(best_transition)
    if entry not in cost_to_goal:
        return None
    path = [choices.pop()[entry]]
    while choices:
        path.append(choices.pop()[path[-1].exit])
    return path


def compose_transitions(segments: list[list[Transition]]) -> list[Transition]:
    """Combine the :func:`crossings` of consecutive segments into those of their concatenation."""
    candidates = []
    for entry, goal in product(
        STATES, {transition.exit for transition in segments[-1]}
    ):
        if path := find_transition_path(segments, entry, goal):
            sort_key = [
                segment.index(transition) for segment, transition in zip(segments, path)
            ]
            candidates.append(
                (
                    sort_key,
                    Transition(
                        entry, goal, sum(transition.cost for transition in path)
                    ),
                )
            )
    return [transition for _, transition in sorted(candidates)]
