"""Tests for the label model on simulated labeling functions, and for the classifier on held-out labels."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from functools import cache
from itertools import pairwise
from math import exp, hypot
from random import Random

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF

from emberwatch.llm.corpus import read_table, read_texts
from emberwatch.llm.weak_labels import (
    FUNCTION_WORDS,
    LabelingFunction,
    classify_quality,
    estimate_accuracies,
    fit_label_model,
    train_scorer,
    with_weak_labels,
)
from tests.llm.support import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import values


def test_estimates_accuracies_from_vote_agreement_alone():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = np.where(rng.random((100_000, 1)) < 0.7, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((100_000, 5)) < accuracies, 1, -1)
        * (rng.random((100_000, 5)) < 0.6)
    )
    model = estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True),
        dict.fromkeys("abcde", LabelingFunction()),
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.01)
    assert model.good_share == pytest.approx(0.7, abs=0.01)


def test_scorer_agrees_with_true_labels_on_held_out_documents(spark, large_data):
    docs = read_texts(spark, large_data)
    labels_df = read_table(spark, large_data, "labels")
    unlabeled_df = docs.join(labels_df, "doc_id", "left_anti")
    scorer = train_scorer(unlabeled_df, fit_label_model(unlabeled_df), sample_size=4000)
    held_out_df = classify_quality(docs.join(labels_df, "doc_id"), scorer).join(
        labels_df, "doc_id"
    )
    pass_rates = dict(
        held_out_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.15


def test_keeps_clean_corpus_and_scores_all_edge_case_rows(spark):
    rng = Random(2)
    rows = [
        *((n, generate_prose(rng, rng.randrange(3, 300))) for n in range(150)),
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows)
    scored_rows = classify_quality(
        docs, train_scorer(docs, fit_label_model(docs))
    ).collect()
    assert to_sorted_tuples((row.doc_id,) for row in scored_rows) == to_sorted_tuples(
        (doc_id,) for doc_id, _ in rows
    )
    assert all(row.kept for row in scored_rows if row.doc_id in range(150))
    assert {
        tuple(row)[1:] for row in scored_rows if row.doc_id in (9001, 9002, 9003)
    } == {(0, False)}


def test_accepts_custom_labeling_functions_and_uses_prior_on_abstention(spark):
    docs = documents(spark, enumerate(["a", "a b", "a b c", "a b c d"]))
    model = fit_label_model(
        docs, {"length": LabelingFunction(junk="n_words < 2", good="n_words > 2")}
    )
    labels = values(with_weak_labels(docs, model), "votes[0]", "weak_label")
    assert (
        labels[0][1] < labels[1][1] == pytest.approx(model.good_share)
        and labels[1][1] < labels[2][1]
    )
    with pytest.raises(ValueError, match="labellers"):
        fit_label_model(docs, {})


def reference_votes(text: str) -> list[int]:
    words = text.split()
    n_words = max(len(words), 1)

    def compute_word_ratio(predicate: Callable[[str], object]) -> float:
        return sum(bool(predicate(word)) for word in words) / n_words

    symbol_ratio = len(re.findall(r"[#*$%&|<>{}=~^]+|[!?]{2,}", text)) / n_words
    alpha_ratio, function_word_ratio = compute_word_ratio(
        re.compile(r"[A-Za-z]+[.#]?").fullmatch
    ), compute_word_ratio(FUNCTION_WORDS.__contains__)
    sentence_end_ratio = compute_word_ratio(lambda word: word[-1] in ".?")
    repeat_ratio = sum(a == b for a, b in pairwise(words)) / n_words
    distinct_bigram_ratio = len(set(pairwise([*words, None]))) / n_words
    vote_conditions = [
        (symbol_ratio > 0.4, False),
        (compute_word_ratio(re.compile("[A-Z]{2}").match) > 0.4, False),
        (repeat_ratio > 0.3 and n_words >= 10, False),
        (len(set(words)) / n_words * n_words**0.5 < 2 and n_words >= 20, False),
        (not 3 <= len("".join(words)) / n_words <= 9 and n_words >= 20, False),
        (alpha_ratio < 0.6 and n_words >= 20, False),
        (
            distinct_bigram_ratio < 0.5,
            distinct_bigram_ratio > 0.8 and alpha_ratio > 0.9,
        ),
        (
            function_word_ratio < 0.04 and n_words >= 40,
            function_word_ratio > 0.12 and distinct_bigram_ratio > 0.6,
        ),
        (
            not 0.01 <= sentence_end_ratio <= 0.4 and n_words >= 60,
            0.03 <= sentence_end_ratio <= 0.35
            and symbol_ratio < 0.05
            and repeat_ratio < 0.1,
        ),
    ]
    return [-1 if is_junk else int(is_good) for is_junk, is_good in vote_conditions]


def test_votes_posteriors_and_scores_match_reference_and_threshold_is_inclusive(spark):
    # Synthetic prose, with two thirds of the documents deliberately corrupted.
    rng = Random(3)
    transforms = [
        str,
        str,
        str.upper,
        lambda text: text.replace(" ", " ## "),
        lambda text: text[:9] * 30,
        lambda _: "",
    ]
    texts = [
        transforms[n % 6](generate_prose(rng, rng.randrange(5, 90))) for n in range(120)
    ]
    docs = documents(spark, enumerate(texts))
    votes = np.array([reference_votes(text) for text in texts])
    model = fit_label_model(docs)

    def compute_likelihood(label: int) -> np.ndarray:
        return np.where(
            votes == 0,
            1,
            np.where(votes == label, model.accuracies, 1 - model.accuracies),
        ).prod(axis=1)

    joint_good = model.good_share * compute_likelihood(1)
    joint_junk = (1 - model.good_share) * compute_likelihood(-1)
    posteriors = joint_good / (joint_good + joint_junk)
    expected_correct_votes = posteriors @ (votes == 1) + (1 - posteriors) @ (
        votes == -1
    )
    assert model.accuracies == pytest.approx(
        np.maximum((expected_correct_votes + 3) / ((votes != 0).sum(axis=0) + 4), 0.5)
    )
    rows_by_text = {row.text: row for row in with_weak_labels(docs, model).collect()}
    assert [rows_by_text[text].votes for text in texts] == votes.tolist()
    assert [rows_by_text[text].weak_label for text in texts] == pytest.approx(
        posteriors
    )

    scorer = train_scorer(docs, model)
    get_feature_index = cache(HashingTF(numFeatures=scorer.numFeatures).indexOf)
    weights = scorer.coefficients.toArray()
    scores = dict(values(classify_quality(docs, scorer), "doc_id", "quality_score"))
    for doc_id, text in enumerate(texts[:5]):
        tokens = re.findall(r"\w+|[^\s\w]+", text)
        counts = Counter(
            get_feature_index("the same again" if a == b else b)
            for a, b in pairwise([None, *tokens])
        )
        margin = sum(weights[index] * count for index, count in counts.items()) / hypot(
            *counts.values()
        )
        assert scores[doc_id] == pytest.approx(
            1 / (1 + exp(-margin - scorer.intercept)), abs=1e-6
        )
    assert values(
        classify_quality(docs.filter("doc_id = 0"), scorer, threshold=scores[0]), "kept"
    ) == [True]
