"""Align a sequence of turns to the chat grammar ``(s?(ua)+)?``, where s, u and a are system, user and assistant.

Turns are encoded as a pattern with one character per turn: the role's initial or ``o`` for any other role, uppercased
if the turn is truncated, or ``-`` if it must be deleted. The pattern is aligned to the valid role sequence of each
feasible length using the Wagner-Fischer algorithm (1974), restricted to a diagonal band bounded by the best cost so far
(Ukkonen, 1985). The ``audit`` field is an edit script of D(elete), I(nsert), K(eep) and R(erole) operations. Ties go to
the lexicographically smallest script.

The state between two turns is the last role initial emitted, or ``START``. A long conversation can therefore be split
into segments, each aligned for every pair of entry and exit states, and the results chained.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import inf
from typing import NamedTuple

UNUSABLE = "-"
START, END = "", "."
STATES = (START, "s", "u", "a")
FINAL_STATES = (START, "a")
# Roles that an edit can assign.
ROLES = {"u": "user", "a": "assistant"}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free; ``truncated`` is added for each truncated turn that is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert, self.truncated + 1) < 1:
            raise ValueError(
                f"Each edit costs at least 1, and truncation at least 0: {self}"
            )

    @property
    def per_fault(self) -> int:
        """Minimum cost of a truncated or unusable turn."""
        return min(self.delete, self.truncated)

    def of_drift(self, length_diff: int) -> int:
        """Return a lower bound on the extra cost, given the target length minus the number of valid turns."""
        return (
            length_diff * min(self.insert, self.truncated - self.per_fault)
            if length_diff > 0
            else -length_diff * self.delete
        )


class Alignment(NamedTuple):
    """An edit script that goes from state ``entry`` to state ``exit`` and produces the role sequence ``target``."""

    cost: int
    audit: str
    target: str
    entry: str
    exit: str

    def written(self) -> list[tuple[str, int | None, str | None]]:
        """Return (edit, source index, new role) for each output turn, with None where a value does not apply."""
        source_indices = accumulate((edit != "I" for edit in self.audit), initial=0)
        steps = [
            (edit, index)
            for edit, index in zip(self.audit, source_indices)
            if edit != "D"
        ]
        return [
            (edit, None if edit == "I" else index, None if edit == "K" else ROLES[role])
            for (edit, index), role in zip(steps, self.target)
        ]


def find_best_alignment(
    pattern: str, costs: EditCosts, entry: str = START, exit: str = END
) -> Alignment | None:
    """Return the minimum-cost alignment between two states, or None. One always exists for a full conversation."""
    n_valid = sum(map(str.islower, pattern))
    base_cost = costs.per_fault * (len(pattern) - n_valid)
    # Upper bound for any reachable state: delete every turn except a system turn, then insert two.
    best = None
    upper_bound = costs.delete * len(pattern) + 2 * costs.insert + costs.truncated
    targets = _generate_targets(
        entry, exit, len(pattern) + upper_bound // costs.insert, "s" in pattern.lower()
    )
    for lower_bound, target in sorted(
        (base_cost + costs.of_drift(len(roles) - n_valid), roles) for roles in targets
    ):
        if lower_bound > upper_bound:
            break
        band_margin = (upper_bound - lower_bound) // (
            costs.of_drift(1) + costs.of_drift(-1)
        )
        table = _build_cost_table(
            pattern, target, costs, band_margin, may_append=exit == END
        )
        if table[0][0] <= upper_bound:
            candidate = Alignment(
                table[0][0],
                _backtrace_edits(table, pattern, target, costs),
                target,
                entry,
                exit,
            )
            best = min(best or candidate, candidate)
            upper_bound = candidate.cost
    return best


def find_segment_alignments(
    pattern: str, costs: EditCosts, is_last: bool
) -> list[Alignment]:
    """Return a segment's best alignment for each feasible (entry, exit) state pair, sorted by edit script."""
    exits = (END,) if is_last else STATES
    alignments = (
        find_best_alignment(pattern, costs, entry, exit)
        for entry in STATES
        for exit in exits
    )
    return sorted(filter(None, alignments), key=lambda alignment: alignment.audit)


def find_min_cost_chain(
    segments: Sequence[Sequence[tuple[str, str, int]]],
) -> list[int]:
    """Return the index of the alignment to use in each segment to minimize the total cost.

    Candidates are (entry, exit, cost) tuples sorted by edit script. Within a segment no script is a prefix of another,
    so taking the first candidate on a minimum-cost path gives the lexicographically smallest overall script.
    """
    suffix_costs = [{END: 0}]
    for candidates in reversed(segments):
        min_costs = {}
        for entry, exit, cost in candidates:
            min_costs[entry] = min(
                min_costs.get(entry, inf), cost + suffix_costs[-1].get(exit, inf)
            )
        suffix_costs.append(min_costs)

    choices, state = [], START
    for candidates in segments:
        total, next_costs = suffix_costs.pop()[state], suffix_costs[-1]
        is_optimal = [
            entry == state and cost + next_costs.get(exit, inf) == total
            for entry, exit, cost in candidates
        ]
        choices.append(is_optimal.index(True))
        state = candidates[choices[-1]][1]
    return choices


def _generate_targets(
    entry: str, exit: str, max_length: int, has_system: bool
) -> Iterator[str]:
    alternating = ("au" if entry == "u" else "ua") * (max_length // 2 + 1)
    for prefix in ("", "s") if entry == START and has_system else ("",):
        for length in range(max_length + 1):
            target = prefix + alternating[:length]
            if (entry + target)[-1:] in (FINAL_STATES if exit == END else (exit,)):
                yield target


def _build_cost_table(
    pattern: str, target: str, costs: EditCosts, band_margin: int, may_append: bool
) -> list[list[float]]:
    """Build the banded table in which ``table[i][j]`` is the cost of editing ``pattern[i:]`` into ``target[j:]``.

    Diagonals count valid turns only. The band extends ``band_margin`` beyond the diagonals between the two corners.
    """
    n_valid = sum(map(str.islower, pattern))
    target_len = len(target)
    min_diagonal = min(target_len - n_valid, 0) - band_margin
    max_diagonal = max(target_len - n_valid, 0) + band_margin
    table = [
        [
            (target_len - j) * costs.insert if may_append else inf
            for j in range(target_len)
        ]
        + [0]
    ]
    for turn in reversed(pattern):
        n_valid -= turn.islower()
        keep_cost = inf if turn == UNUSABLE else costs.truncated * turn.isupper()
        role = turn.lower()
        next_row = table[-1]
        row = [inf] * target_len + [table[-1][target_len] + costs.delete]
        for j in range(
            min(n_valid + max_diagonal, target_len - 1),
            max(n_valid + min_diagonal, 0) - 1,
            -1,
        ):
            if target[j] == "s":
                row[j] = min(
                    next_row[j] + costs.delete,
                    next_row[j + 1] + keep_cost if role == "s" else inf,
                )
            else:
                substitution_cost = (
                    next_row[j + 1] + keep_cost + costs.rerole * (role != target[j])
                )
                row[j] = min(
                    next_row[j] + costs.delete,
                    row[j + 1] + costs.insert,
                    substitution_cost,
                )
        table.append(row)
    return table[::-1]


def _backtrace_edits(
    table: list[list[float]], pattern: str, target: str, costs: EditCosts
) -> str:
    """Recover a minimum-cost edit script from the cost table, breaking ties alphabetically."""
    edits, i, j = [], 0, 0
    while i < len(pattern):
        if table[i][j] == table[i + 1][j] + costs.delete:
            edit = "D"
        elif target[j] != "s" and table[i][j] == table[i][j + 1] + costs.insert:
            edit = "I"
        else:
            edit = "K" if pattern[i].lower() == target[j] else "R"
        edits.append(edit)
        i, j = i + (edit != "I"), j + (edit != "D")
    return "".join(edits) + "I" * (len(target) - j)
