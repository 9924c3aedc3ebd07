"""Tests for the quality rules against reference counts, the log-ratio formula and held-out labels."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise
from math import log
from random import Random
from statistics import fmean

import pytest

from emberwatch.llm.corpus import read_table, read_texts, get_trusted_ids
from emberwatch.llm.jobs import quality_verdicts
from emberwatch.llm.quality_rules import (
    QualityRules,
    fit_log_ratios,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.support import (
    assert_columns_preserved,
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
)
from tests.support import make_df, values


def reference_quality_counts(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_counts_match_reference_and_only_base_rules_apply_without_target_docs(spark):
    rng = Random(1)
    fragments = [
        "a",
        "b",
        "c#",
        "|",
        "é😀",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\N{NBSP}",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(200)))) for n in range(200)
    ]
    rows += [
        (200 + n, " ".join(rng.choices("abc"[: 1 + n % 3], k=n))) for n in range(60)
    ] + make_edge_case_rows()
    docs = documents(spark, rows)
    log_ratios = fit_log_ratios(docs, make_df(spark, "doc_id BIGINT", [(None,), (-5,)]))
    expected = [
        (*counts, not counts[-1], 0.0)
        for counts in (reference_quality_counts(*row) for row in rows)
    ]
    assert to_sorted_tuples(evaluate_quality(docs, log_ratios)) == to_sorted_tuples(
        expected
    )

    filtered_df = filter_by_quality(docs, log_ratios)
    assert to_sorted_tuples(filtered_df.select("doc_id", "text")) == to_sorted_tuples(
        row for row in rows if not reference_quality_counts(*row)[-1]
    )
    assert_columns_preserved(filtered_df, docs)


def test_thresholds_are_inclusive(spark):
    def make_distinct_words(count: int) -> str:
        return " ".join(f"w{n}" for n in range(count))

    texts = [
        make_distinct_words(9),
        make_distinct_words(10),
        f"a b c d e {make_distinct_words(40)} a b c d e",
        f"a b c d e {make_distinct_words(39)} a b c d e",
    ]
    evaluated_df = evaluate_quality(
        documents(spark, enumerate(texts)), [0], QualityRules(min_log_ratio=0)
    )
    assert values(evaluated_df, "doc_id", "kept") == [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
    ]


def test_score_is_mean_log_ratio_of_smoothed_multinomials(spark):
    texts = ["the cat sat, the cat", "the dog sat", "BUY!! BUY!! the"]
    ngrams_by_doc = [
        [*tokens, *pairwise(tokens)]
        for tokens in (re.findall(r"\w+|[^\w\s]+", text) for text in texts)
    ]
    target_counts = Counter(ngrams_by_doc[0] + ngrams_by_doc[1])
    raw_counts = Counter(sum(ngrams_by_doc, []))
    target_fraction = target_counts.total() / raw_counts.total()
    expected = [
        fmean(
            log(
                (target_counts[ngram] + 0.5)
                / (raw_counts[ngram] * target_fraction + 0.5)
            )
            for ngram in ngrams
        )
        for ngrams in ngrams_by_doc
    ]

    docs = documents(spark, enumerate(texts))
    log_ratios = fit_log_ratios(
        docs, make_df(spark, "doc_id BIGINT", [(0,), (1,), (1,)]), smoothing=0.5
    )
    scores = dict(values(evaluate_quality(docs, log_ratios), "doc_id", "log_ratio"))
    assert list(scores.values()) == pytest.approx(expected, abs=1e-4)


def test_separates_low_quality_from_clean_documents_on_held_out_labels(
    spark, large_data
):
    docs = read_texts(spark, large_data)
    labels_df = read_table(spark, large_data, "labels")
    evaluated_df = evaluate_quality(
        docs, fit_log_ratios(docs, get_trusted_ids(labels_df.where("doc_id % 2 = 0")))
    )
    held_out_df = evaluated_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id").where(
        "NOT base_failed"
    )
    pass_rates = dict(
        held_out_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.995 and pass_rates[0] < 0.05


def test_query_plan_has_no_python_udfs_or_joins(spark, sample_data, capsys):
    quality_verdicts(spark, sample_data).explain()
    assert not re.search("Python|Pandas|Arrow|Join|RDD", capsys.readouterr().out)
