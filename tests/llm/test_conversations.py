"""Test conversation repair against a brute-force reference. All turns are synthetic and many are deliberately malformed."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import astuple
from itertools import pairwise, product
from random import Random

import pytest

from emberwatch.llm import conversations
from emberwatch.llm.conversations import repair_conversations
from emberwatch.llm.turn_alignment import (
    EditCosts,
    find_best_alignment,
    find_min_cost_chain,
    find_segment_alignments,
)
from tests.llm.support import CONVERSATIONS_SCHEMA, to_sorted_tuples
from tests.support import make_df, values

COSTS = [
    EditCosts(),
    EditCosts(rerole=3, delete=4, insert=1, truncated=1),
    EditCosts(1, 1, 1, 0),
]
ROLE_NAMES = {"u": "user", "a": "assistant"}


def reference_best_repair(pattern: str, costs: EditCosts) -> tuple[int, str, str]:
    """Return the minimum (cost, audit, role initials), tracking the best candidate for each valid role sequence."""
    rerole, delete, insert, truncated = astuple(costs)

    def prune_candidates(candidates: list[tuple]) -> list[tuple]:
        valid = (
            candidate
            for candidate in sorted(candidates, reverse=True)
            if re.fullmatch("s?(ua)*u?", candidate[2])
        )
        return list({candidate[2]: candidate for candidate in valid}.values())

    def extend_candidates(candidates: list[tuple], edits: list[tuple]) -> list[tuple]:
        return [
            tuple(a + b for a, b in zip(candidate, edit))
            for candidate in candidates
            for edit in edits
        ]

    def with_inserts(candidates: list[tuple]) -> list[tuple]:
        return extend_candidates(
            candidates,
            [
                (insert * len(roles), "I" * len(roles), roles)
                for roles in ("", "u", "a", "ua", "au")
            ],
        )

    candidates = [(0, "", "")]
    for turn in pattern:
        edits = [(delete, "D", "")]
        if turn != "-":
            penalty = truncated * turn.isupper()
            edits += [
                (penalty, "K", turn.lower()),
                (penalty + rerole, "R", "u"),
                (penalty + rerole, "R", "a"),
            ]
        candidates = prune_candidates(
            extend_candidates(with_inserts(candidates), edits)
        )
    return min(
        candidate
        for candidate in with_inserts(candidates)
        if re.fullmatch("(s?(ua)+)?", candidate[2])
    )


def reference_repair_conversations(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[list[tuple], dict]:
    """Return the audit rows and the repaired (role, text) turns for each conversation."""
    turns_by_conv = defaultdict(list)
    audits = []
    repaired = {}
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in turns_by_conv.items():
        messages, faults, pattern = [turn[2:] for turn in sorted(turns)], [], ""
        for position, (role, text) in enumerate(messages):
            last_char = text.rstrip(" \t\n\v\f\r")[-1:]
            faults.append(
                [
                    not last_char,
                    (role, text) in messages[:position],
                    last_char not in ".!?",
                    True,
                ].index(True)
            )
            initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
            pattern += ["-", "-", initial.upper(), initial][faults[-1]]
        cost, audit, target = reference_best_repair(pattern, costs)
        turn_numbers = {turn[1] for turn in turns if turn[0]}
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
        )
        audits.append(
            (
                conv_id,
                n_gaps,
                *map(faults.count, range(3)),
                n_invalid_transitions,
                cost,
                audit,
            )
        )
        message_iter, initials, repaired[conv_id] = iter(messages), iter(target), []
        for edit in audit:
            role, text = ("", "") if edit == "I" else next(message_iter)
            if edit != "D":
                initial = next(initials)
                repaired[conv_id].append(
                    (role if edit == "K" else ROLE_NAMES[initial], text)
                )
    return audits, repaired


@pytest.mark.parametrize("costs", COSTS)
def test_banded_alignment_matches_reference_cost_and_audit(costs):
    random = Random(1)
    patterns = [
        "".join(turns)
        for length in range(4)
        for turns in product("suaoSUA-", repeat=length)
    ]
    patterns += [
        "".join(random.choices("suuuaaaoSUA-", k=random.randrange(4, 16)))
        for _ in range(200)
    ]
    assert [find_best_alignment(pattern, costs)[:3] for pattern in patterns] == [
        reference_best_repair(pattern, costs) for pattern in patterns
    ]


@pytest.mark.parametrize("costs", COSTS)
def test_chained_segment_alignments_match_full_alignment(costs):
    random = Random(2)
    for _ in range(150):
        segments = [
            "".join(random.choices("ssuuuaaaoSUA--", k=random.randint(1, 5)))
            for _ in range(random.randint(1, 5))
        ]
        segment_options = [
            find_segment_alignments(segment, costs, n == len(segments))
            for n, segment in enumerate(segments, start=1)
        ]
        choices = find_min_cost_chain(
            [
                [(option.entry, option.exit, option.cost) for option in options]
                for options in segment_options
            ]
        )
        audit = "".join(
            options[choice].audit for options, choice in zip(segment_options, choices)
        )
        assert audit == find_best_alignment("".join(segments), costs).audit


def test_repairs_duplicate_mislabeled_and_truncated_turns(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi?"),
        ("user", "Hi?"),
        ("user", "Hello! "),
        ("user", "And th"),
    ]
    repairs = repair_conversations(
        make_df(
            spark,
            CONVERSATIONS_SCHEMA,
            [(1, 2 * n, *turn) for n, turn in enumerate(messages)],
        )
    )
    assert to_sorted_tuples(repairs.audits()) == [(1, 4, 0, 1, 1, 3, 5, "KKDRD")]
    assert values(repairs.turns(), "turn", "role", "text", "edit", "old_turn") == [
        (0, "system", "Be brief.", "K", 0),
        (1, "user", "Hi?", "K", 2),
        (2, "assistant", "Hello! ", "R", 6),
    ]


@pytest.mark.parametrize(
    ("session", "costs", "segment_turns"),
    [("spark", COSTS[0], None), ("spark_without_broadcasts", COSTS[1], 3)],
)
def test_edge_cases_and_long_conversation_match_brute_force(
    request, monkeypatch, session, costs, segment_turns
):
    if segment_turns:
        monkeypatch.setattr(conversations, "MAX_WHOLE_TURNS", segment_turns)
        monkeypatch.setattr(conversations, "SEGMENT_TURNS", segment_turns)
    random = Random(3)
    roles = [
        *["user", "assistant"] * 6,
        "system",
        "system",
        "tool",
        "User",
        "agent",
        "",
        None,
        "😀",
    ]
    texts = [
        None,
        "",
        " \t\v\n",
        "Same.",
        "cut off",
        "Done?\r\n",
        "no break.\N{NBSP}",
        "é!",
    ]

    def make_turn(conv_id: int | None, turn_number: int) -> tuple:
        text = random.choice(texts) if random.random() < 0.3 else f"Turn {turn_number}."
        return (
            conv_id,
            random.choice([turn_number] * 8 + [None, turn_number + 1]),
            random.choice(roles),
            text,
        )

    rows = [
        make_turn(conv_id, n)
        for conv_id in [None, *range(70)]
        for n in range(random.randint(1, 9))
    ]
    rows += [
        *(make_turn(100, n) for n in range(180)),
        *rows[:9],
        (101, None, "user", "long " * 200_000 + "."),
    ]
    conflicting_columns = (
        f"'mine' AS {name}"
        for name in ("chat", "turns", "segment", "count", "faults", "_place", "first")
    )
    turns_df = (
        make_df(request.getfixturevalue(session), CONVERSATIONS_SCHEMA, rows)
        .repartition(3)
        .selectExpr("*", *conflicting_columns)
    )

    repairs, (expected_audits, repaired) = repair_conversations(
        turns_df, costs
    ), reference_repair_conversations(rows, costs)
    assert to_sorted_tuples(repairs.audits()) == to_sorted_tuples(expected_audits)
    expected_turns = [
        (conv_id, n, *message)
        for conv_id, messages in repaired.items()
        for n, message in enumerate(messages)
    ]
    assert to_sorted_tuples(
        repairs.turns().select("conv_id", "turn", "role", "text")
    ) == to_sorted_tuples(expected_turns)


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)
