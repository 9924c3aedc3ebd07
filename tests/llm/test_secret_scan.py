"""Tests for secret span detection and guess cost estimation. All credentials here are fake."""

from __future__ import annotations

import hashlib
import re
from functools import cache
from math import log10
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberwatch.llm.guess_cost import (
    COST_PER_CHARACTER,
    COST_PER_JOIN,
    GuessDictionary,
    find_min_cost_segmentation,
    find_patterns,
    find_periodic_runs,
)
from emberwatch.llm.jobs import secret_spans
from emberwatch.llm.secret_scan import (
    COMMON_RANKS,
    SecretScanner,
    find_secrets,
    learn_dictionary,
    redact_secrets,
)
from tests.llm.support import (
    assert_columns_preserved,
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
)
from tests.support import values

GUESSER = GuessDictionary(COMMON_RANKS)
SCANNER = SecretScanner()


def reference_fixed_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_fixed_pattern_spans_use_code_point_offsets_and_appear_in_full_span_list(
    spark, tmp_path
):
    rng = Random(6)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀é",
        "x!",
    ]
    fragments += ["AKIA", "Q7" * 4, "0a" * 6]
    rows = [
        *(
            (n, "".join(rng.choices(fragments, k=rng.randrange(60))))
            for n in range(1500)
        ),
        *make_edge_case_rows(),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    expected, expected_spans = [], {}
    for doc_id, text in rows:
        spans = reference_fixed_spans(text or "")
        expected_spans[doc_id] = [":".join(map(str, span)) for span in spans]
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(",".join(expected_spans[doc_id]).encode()).hexdigest(),
            )
        )
    actual = secret_spans(spark, str(tmp_path)).collect()
    assert all(any(row[index] for row in expected) for index in (1, 2, 3))
    assert to_sorted_tuples(row[:5] for row in actual) == to_sorted_tuples(expected)
    assert all(
        re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans)
        == expected_spans[row.doc_id]
        for row in actual
    )


def test_assignment_span_includes_key_but_only_value_is_scored(spark, tmp_path):
    documents(spark, [(1, f"é api_key = '{'0a' * 12}'")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    (row,) = secret_spans(spark, str(tmp_path)).collect()
    assert row.spans == "assign:2:37,hex:13:37"
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
    assert [cost[:3] for cost in row.guess_costs] == [("assign", 13, 37)]


@pytest.mark.parametrize(
    ("text", "secret"),
    [
        ("My password is xK9#mQ2$vL.", "xK9#mQ2$vL"),
        ("postgres://app:r7Gq%2Fz81@db.test/main", "r7Gq%2Fz81"),
        ("login --password 'blue vortex 9 kettles' --verbose", "blue vortex 9 kettles"),
        ("Authorization: Bearer eyJhbGciOi.Jq83Lx", "eyJhbGciOi.Jq83Lx"),
        ("DB_PWD := j!8Tq^w3", "j!8Tq^w3"),
        ("SECRET_KEY = 'u#8!kq0z'", "u#8!kq0z"),
        ("The wifi password was Summer2024.", "Summer2024"),
        ("The password is incorrect.", None),
        ("The password is wrong!", None),
        ("pwd: ************", None),
        ("pwd = ${DB_PASSWORD}", None),
        ("pwd: <your-own-here>", None),
        ("pwd: qwertyuiop", None),
        ("pwd: P@ssw0rd", None),
        ("A token of thanks: xK9#mQ2$vL", None),
    ],
)
def test_contextual_matches_are_flagged_only_if_hard_to_guess(text, secret):
    assert [text[span["start"] : span["end"]] for span in SCANNER.spans_in(text)] == [
        secret
    ] * bool(secret)


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("Dragon1987", ["word", "date"]),
        ("m0nk3y24.12.1999", ["word", "date"]),
        ("zxcvbnm,kq7kq7kq7", ["keyboard_walk", "repeat"]),
        ("lmnopqrsj#8Qwodahs", ["sequence", "brute_force", "word"]),
        ("", []),
    ],
)
def test_segmentation_identifies_pattern_kinds(value, kinds):
    assert [
        segment.kind for segment in find_min_cost_segmentation(value, GUESSER)[1]
    ] == kinds


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            ["admin", "R00t", "1999", "0102", "asdf", "aa", "xyz", "#", "k", "İ"]
        ),
        max_size=6,
    )
)
def test_segmentation_has_minimum_cost(fragments):
    value = "".join(fragments)
    patterns = list(find_patterns(value, GUESSER))

    @cache
    def compute_min_cost(start: int) -> float:
        candidates = [
            (end, COST_PER_CHARACTER * (end - start))
            for end in range(start + 1, len(value) + 1)
        ]
        candidates += [
            (pattern.end, pattern.cost)
            for pattern in patterns
            if pattern.start == start
        ]
        return min(
            (
                cost + COST_PER_JOIN * bool(start) + compute_min_cost(end)
                for end, cost in candidates
            ),
            default=0,
        )

    cost, segments = find_min_cost_segmentation(value, GUESSER)
    assert cost == pytest.approx(compute_min_cost(0))
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


def test_long_value_is_scored_without_truncation():
    value = Random(1).randbytes(10_000).hex().upper() + "Z" * 20_000
    (span,) = SCANNER.spans_in(f"token={value}")
    assert span["end"] == 40_006 and 15_000 < span["log10_guesses"] < 20_100


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("ab", max_size=40))
def test_periodic_runs_match_brute_force(value):
    min_periods = {}
    for period in range(len(value) // 2, 0, -1):
        match_mask = "".join(
            "=" if a == b else " " for a, b in zip(value, value[period:])
        )
        min_periods |= {
            (run.start(), run.end() + period): period
            for run in re.finditer(f"={{{period},}}", match_mask)
        }
    assert sorted(find_periodic_runs(value)) == sorted(
        (*span, period) for span, period in min_periods.items()
    )


@pytest.mark.parametrize("size", [32, 33, 500])
def test_repeat_cost_is_at_most_unit_cost_plus_log_repeat_count(size):
    unit = "".join(Random(size).choices("GHJKQWXZ#%&*", k=size))
    assert find_min_cost_segmentation(unit * 4, GUESSER)[
        0
    ] <= find_min_cost_segmentation(unit, GUESSER)[0] + log10(4)


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_learned_dictionary_lowers_guess_cost_of_frequent_words_only(request, session):
    long_word = "donaudampfschifffahrtsgesellschaft"
    texts = [
        *[f"Passwort: abgelaufen {long_word} uhu"] * 10,
        "Passwort: zwirbelkauz",
        f"pwd: {long_word}",
        "pwd: nefualegba",
    ]
    texts += ["pwd: 4bg3lauf3nUhu#kq", "nothing here"]
    docs = documents(request.getfixturevalue(session), enumerate(texts))
    dictionary_df = learn_dictionary(docs)
    secrets_df = find_secrets(docs, dictionary=dictionary_df)
    assert values(secrets_df.filter("size(spans) > 0"), "doc_id") == [10, 13]
    full_dictionary = dict(dictionary_df.collect())
    expected = [
        (
            doc_id,
            [span["log10_guesses"] for span in SCANNER.spans_in(text, full_dictionary)],
        )
        for doc_id, text in enumerate(texts)
    ]
    assert values(secrets_df, "doc_id", "spans.log10_guesses") == expected


def test_dictionary_retains_word_seen_in_ten_documents_of_large_corpus(spark):
    filler = " ".join(a + b + "x" for a in "abcdefghij" for b in "abcdefghij")
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", f"IF(id < 10, 'Passwort: abgelaufen', '{filler}') AS text"
    )
    assert (
        find_secrets(docs, dictionary=learn_dictionary(docs))
        .filter("size(spans) > 0")
        .isEmpty()
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    text = f'😀 token = "{"0a" * 20}" and passwd=Ab3xQ9!z#k, id AKIA{"Q7" * 8}'
    expected_text = '😀 token = "[REDACTED]" and passwd=[REDACTED], id [REDACTED]'
    docs = documents(spark, [(1, text), *make_edge_case_rows()])
    redacted_df = redact_secrets(docs, SCANNER)
    assert to_sorted_tuples(redacted_df.select("doc_id", "text")) == to_sorted_tuples(
        [(1, expected_text), *make_edge_case_rows()]
    )
    assert redacted_df.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()
    assert SCANNER.spans_in(expected_text) == []
    assert_columns_preserved(redacted_df, docs)
