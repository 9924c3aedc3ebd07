"""Estimate the guesses needed to crack a password using common patterns (based on Wheeler, USENIX Security 2016).

Costs are base-10 logarithms of guess counts. A password's cost is that of its cheapest segmentation into dictionary
words, dates, repeats, keyboard walks, sequences and brute-force spans.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from itertools import chain, compress, groupby, pairwise
from math import log10
from operator import eq
from typing import NamedTuple

BRUTE_FORCE = "brute_force"
COST_PER_CHARACTER = 1.0
# For each segment after the first, the attacker also has to guess which pattern type comes next.
COST_PER_JOIN = log10(4)
MIN_PATTERN_LENGTH = 3
YEARS = range(1930, 2050)

# Unshifted and shifted US keyboard rows, and each row's indent in half-key units.
KEY_ROWS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_KEY_ROWS = ("~!@#$%^&*()_+", "QWERTYUIOP{}|", 'ASDFGHJKL:"', "ZXCVBNM<>?")
ROW_INDENTS = (0, 3, 4, 5)
KEY_POSITIONS = {
    key: (row, ROW_INDENTS[row] + 2 * column)
    for rows in (KEY_ROWS, SHIFTED_KEY_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
ADJACENT_KEY_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}

# Digits and symbols commonly substituted for letters.
LEET_SUBSTITUTIONS = str.maketrans("013457@$!", "oieastasi")
DATE_PATTERNS = [
    re.compile(f"(?=({pattern}))", re.ASCII)
    for year in (r"(?P<year>\d{4})", r"(?P<year>\d\d)")
    for pattern in (
        rf"{year}(?P<mark>[-/._]?)(?P<a>\d\d)(?P=mark)(?P<b>\d\d)",
        rf"(?P<a>\d\d?)(?P<mark>[-/._]?)(?P<b>\d\d?)(?P=mark){year}",
    )
]


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    cost: float


class GuessDictionary:
    """An attacker's dictionary as a trie, with word ranks under the empty key, plus a cache of repeat unit costs."""

    def __init__(self, word_ranks: Mapping[str, int]):
        self.trie: dict = {}
        self.unit_costs: dict[str, float] = {}
        for word, rank in word_ranks.items():
            node = self.trie
            for char in word:
                node = node.setdefault(char, {})
            node[""] = rank


def find_min_cost_segmentation(
    value: str, dictionary: GuessDictionary
) -> tuple[float, list[Segment]]:
    """Return the minimum cost of ``value`` and the corresponding segments, in near-linear time.

    ``min_costs[end]`` is the minimum cost of the first ``end`` characters. Brute-force spans have a constant cost per
    character, so only the best span start needs to be tracked. Patterns win ties against brute force.
    """
    segments_by_end = defaultdict(list)
    for segment in find_patterns(value, dictionary):
        segments_by_end[segment.end].append(segment)

    min_costs = [-COST_PER_JOIN]
    backpointers = []
    span_start = 0
    for end in range(1, len(value) + 1):
        if min_costs[end - 1] < min_costs[span_start] + COST_PER_CHARACTER * (
            end - 1 - span_start
        ):
            span_start = end - 1
        span = Segment(
            BRUTE_FORCE, span_start, end, COST_PER_CHARACTER * (end - span_start)
        )
        best = min(
            [*segments_by_end.pop(end, ()), span],
            key=lambda segment: min_costs[segment.start] + segment.cost,
        )
        min_costs.append(min_costs[best.start] + best.cost + COST_PER_JOIN)
        backpointers.append(best)

    segments, end = [], len(value)
    while end:
        segments.append(backpointers[end - 1])
        end = segments[-1].start
    return max(min_costs[-1], 0.0), segments[::-1]


def find_patterns(value: str, dictionary: GuessDictionary) -> Iterator[Segment]:
    """Find every substring that matches a pattern, with the cost of guessing it under that pattern."""
    return chain(
        _match_dictionary_words(value, dictionary),
        _match_dates(value),
        _match_repeats(value, dictionary),
        _match_keyboard_walks(value),
        _match_sequences(value),
    )


def spelling_variants(value: str) -> tuple[str, str, str]:
    """Return the lowercase variants used for dictionary lookup: forward, reversed and with leetspeak decoded."""
    lowercased = (
        value.lower() if value.isascii() else "".join(char.lower()[0] for char in value)
    )
    return lowercased, lowercased[::-1], lowercased.translate(LEET_SUBSTITUTIONS)


def _match_dictionary_words(
    value: str, dictionary: GuessDictionary
) -> Iterator[Segment]:
    length = len(value)
    for spelling, multiplier, is_reversed in zip(
        spelling_variants(value), (1, 2, 4), (False, True, False)
    ):
        for left in range(length):
            node, right = dictionary.trie, left
            while right < length and (node := node.get(spelling[right])):
                right += 1
                if "" in node and right - left >= MIN_PATTERN_LENGTH:
                    start, end = (
                        (length - right, length - left)
                        if is_reversed
                        else (left, right)
                    )
                    yield Segment(
                        "word",
                        start,
                        end,
                        log10(
                            node[""]
                            * multiplier
                            * _count_case_variants(value[start:end])
                        ),
                    )


def _count_case_variants(word: str) -> int:
    n_uppercase = sum(map(str.isupper, word))
    if not n_uppercase:
        return 1
    return (
        2
        if word.isupper() or word.istitle()
        else min(len(word) ** n_uppercase, 2 ** len(word))
    )


def _match_dates(value: str) -> Iterator[Segment]:
    for match in re.finditer(r"(?=([0-9]{4}))", value):
        if int(match[1]) in YEARS:
            yield Segment("date", *match.span(1), log10(len(YEARS)))
    for match in chain.from_iterable(
        pattern.finditer(value) for pattern in DATE_PATTERNS
    ):
        month, day = sorted((int(match["a"]), int(match["b"])))
        if (
            1 <= month <= 12
            and day <= 31
            and (len(match["year"]) == 2 or int(match["year"]) in YEARS)
        ):
            yield Segment(
                "date",
                *match.span(1),
                log10(365 * len(YEARS) * (4 if match["mark"] else 1)),
            )


def _match_repeats(value: str, dictionary: GuessDictionary) -> Iterator[Segment]:
    """Yield the longest whole-unit repeats in each periodic run, aligned to its start and to its end."""
    for run_start, run_end, period in find_periodic_runs(value):
        count, remainder = divmod(run_end - run_start, period)
        for start in {run_start, run_start + remainder}:
            if (unit := value[start : start + period]) not in dictionary.unit_costs:
                dictionary.unit_costs[unit] = find_min_cost_segmentation(
                    unit, dictionary
                )[0]
            yield Segment(
                "repeat",
                start,
                start + count * period,
                dictionary.unit_costs[unit] + log10(count),
            )


def find_periodic_runs(value: str) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, minimal period) for every maximal run in which a unit of any length occurs at least twice.

    Such a run covers two consecutive multiples of its period, so only those positions need to be compared.
    """
    reversed_value, length = value[::-1], len(value)
    run_by_pos = [(0, 1)] * length
    for period in range(1, length // 2 + 1):
        samples, end = value[::period], 0
        for pos in compress(range(0, length, period), map(eq, samples, samples[1:])):
            known_end, known_period = run_by_pos[pos]
            if pos + period < end or (
                pos + period < known_end and period % known_period == 0
            ):
                continue
            start = pos - _common_prefix_length(
                reversed_value, length - pos - period, length - pos
            )
            end = pos + period + _common_prefix_length(value, pos, pos + period)
            if (
                end - start >= 2 * period
                and value.find(value[start : start + period], start + 1)
                == start + period
            ):
                run_by_pos[start:end] = [(end, period)] * (end - start)
                yield start, end, period


def _common_prefix_length(text: str, left: int, right: int) -> int:
    """Return the common prefix length of the suffixes at two offsets (``left < right``), using galloping search."""
    length, step = 0, 1
    while step:
        chunk = text[right + length : right + length + step]
        if len(chunk) == step and text.startswith(chunk, left + length):
            length, step = length + step, 2 * step
        else:
            step //= 2
    return length


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    def get_key_step(a: str, b: str) -> tuple[int, int] | None:
        if a not in KEY_POSITIONS or b not in KEY_POSITIONS:
            return None
        step = (
            KEY_POSITIONS[b][0] - KEY_POSITIONS[a][0],
            KEY_POSITIONS[b][1] - KEY_POSITIONS[a][1],
        )
        return step if step in ADJACENT_KEY_OFFSETS else None

    for start, end, steps in _find_step_runs(value, get_key_step):
        n_straight_runs = sum(1 for _ in groupby(steps))
        n_shift_changes = (
            sum(
                1
                for _ in groupby(
                    any(key in row for row in KEY_ROWS) for key in value[start:end]
                )
            )
            - 1
        )
        # The attacker guesses the first key (shifted or not), the length, the direction of each straight run,
        # and the position of each turn and shift change.
        cost = (
            log10(len(KEY_POSITIONS))
            + n_straight_runs * log10(len(ADJACENT_KEY_OFFSETS))
            + (n_straight_runs + n_shift_changes) * log10(len(steps))
        )
        yield Segment("keyboard_walk", start, end, cost)


def _match_sequences(value: str) -> Iterator[Segment]:
    for direction in (1, -1):
        for start, end, _ in _find_step_runs(
            value, lambda a, b: (a + b).isalnum() and ord(b) - ord(a) == direction
        ):
            n_start_chars = 4 if value[start] in "aA01" else 26
            yield Segment(
                "sequence", start, end, log10(2 * n_start_chars * (end - start))
            )


def _find_step_runs(
    value: str, step_fn: Callable[[str, str], object]
) -> Iterator[tuple[int, int, list]]:
    """Yield maximal runs where ``step_fn`` is truthy for each adjacent character pair, then those with equal steps."""
    steps = [step_fn(a, b) for a, b in pairwise(value)]
    for key_fn in (bool, None):
        start = 0
        for is_step, group in groupby(steps, key_fn):
            run = list(group)
            if is_step and len(run) + 1 >= MIN_PATTERN_LENGTH:
                yield start, start + len(run) + 1, run
            start += len(run)
