"""A weakly supervised quality classifier that needs no labeled documents.

Overlapping labeling functions vote on every document. Expectation-maximization estimates their accuracies from how
they agree (Dawid and Skene, 1979). The resulting soft labels train a logistic regression on hashed tokens, which
generalizes to documents where the labeling functions abstain or conflict.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberwatch.llm.corpus import TEXT, TOKENS, WORDS, let
from emberwatch.operators.learning import fit_without_summary
from emberwatch.workspace import stage

GOOD, ABSTAIN, JUNK = 1, 0, -1
# Vote patterns are collected to the driver, and n labeling functions can produce up to 3**n of them.
MAX_LABELING_FUNCTIONS = 12

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = (
    """the of and to a in is that it for on was with as be by this are at from
    der die und den von zu das mit ist im ein eine nicht für auf dem
    de la le et les des en un du une que est pour qui dans pas
    el y los del se las por con no una para es""".split()
)

# Metrics available to labeling functions, as SQL over ``text`` and ``words``. Each is later divided by the word count.
TEXT_METRICS = {
    "word_length": "length(concat_ws('', words))",
    "symbols": r"regexp_count(text, '[#*$%&|<>{}=~^]++|[!?]{2,}+')",
    "plain_words": r"size(filter(words, word -> word RLIKE '^\\p{L}++\\p{P}?$'))",
    "shouted_words": r"size(filter(words, word -> word RLIKE '^\\p{Lu}{2}'))",
    "function_words": f"size(filter(words, word -> word IN {tuple(FUNCTION_WORDS)}))",
    "sentences": "size(filter(words, word -> endswith(word, '.') OR endswith(word, '?')))",
    "doubled_words": "size(filter(words, (word, i) -> word = get(words, i - 1)))",
    "distinct_words": "size(array_distinct(transform(words, word -> xxhash64(word))))",
    "distinct_pairs": "size(array_distinct(transform(words, (word, i) -> xxhash64(word, get(words, i + 1)))))",
}


class LabelingFunction(NamedTuple):
    """SQL predicates over ``n_words`` and ``TEXT_METRICS``. The function abstains when neither matches."""

    junk: str = "false"
    good: str = "false"


# The absence of one defect does not imply quality, and short texts give little signal, so both lead to abstentions.
LABELING_FUNCTIONS = {
    "symbols": LabelingFunction(junk="symbols > 0.4"),
    "shouting": LabelingFunction(junk="shouted_words > 0.4"),
    "stuttering": LabelingFunction(junk="doubled_words > 0.3 AND n_words >= 10"),
    "small_vocabulary": LabelingFunction(
        junk="distinct_words * sqrt(n_words) < 2 AND n_words >= 20"
    ),
    "word_length": LabelingFunction(
        junk="word_length NOT BETWEEN 3 AND 9 AND n_words >= 20"
    ),
    "plain_words": LabelingFunction(junk="plain_words < 0.6 AND n_words >= 20"),
    "variety": LabelingFunction(
        junk="distinct_pairs < 0.5", good="distinct_pairs > 0.8 AND plain_words > 0.9"
    ),
    "function_words": LabelingFunction(
        junk="function_words < 0.04 AND n_words >= 40",
        good="function_words > 0.12 AND distinct_pairs > 0.6",
    ),
    "sentences": LabelingFunction(
        junk="sentences NOT BETWEEN 0.01 AND 0.4 AND n_words >= 60",
        good="sentences BETWEEN 0.03 AND 0.35 AND symbols < 0.05 AND doubled_words < 0.1",
    ),
}


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each labeling function's accuracy when it does not abstain."""

    labellers: Mapping[str, LabelingFunction]
    n_documents: int
    good_share: float
    accuracies: np.ndarray


def fit_label_model(
    docs_df: DataFrame,
    labeling_functions: Mapping[str, LabelingFunction] = LABELING_FUNCTIONS,
) -> LabelModel:
    """Estimate labeling function accuracies from vote pattern counts, aggregated in one full scan of ``docs_df``."""
    if not 0 < len(labeling_functions) <= MAX_LABELING_FUNCTIONS:
        raise ValueError(f"Give between 1 and {MAX_LABELING_FUNCTIONS} labellers.")
    pattern_counts = sorted(
        _with_votes(docs_df.selectExpr(TEXT), labeling_functions)
        .groupBy("votes")
        .count()
        .collect()
    )
    votes = np.array([pattern for pattern, _ in pattern_counts], int).reshape(
        -1, len(labeling_functions)
    )
    return estimate_accuracies(
        votes,
        np.array([count for _, count in pattern_counts], float),
        labeling_functions,
    )


def estimate_accuracies(
    votes: np.ndarray,
    counts: np.ndarray,
    labeling_functions: Mapping[str, LabelingFunction],
    max_iter: int = 500,
) -> LabelModel:
    """Run expectation-maximization on vote pattern counts, initialized with each pattern's fraction of good votes.

    Accuracies are smoothed with pseudocounts of three correct votes and one incorrect vote, so that no labeling
    function can veto the others. Functions that do no better than chance are ignored rather than inverted.
    """
    good_mask = votes == GOOD
    junk_mask = votes == JUNK
    voted_mask = good_mask | junk_mask
    posterior = (good_mask.sum(axis=1) + 0.01) / (voted_mask.sum(axis=1) + 0.02)
    for _ in range(max_iter):
        good_counts = counts * posterior
        junk_counts = counts * (1 - posterior)
        good_prior = (good_counts.sum() + 1) / (counts.sum() + 2)
        accuracies = np.maximum(
            (good_counts @ good_mask + junk_counts @ junk_mask + 3)
            / (counts @ voted_mask + 4),
            0.5,
        )
        previous = posterior
        posterior = 1 / (
            1 + np.exp(-_log_odds(good_prior) - votes @ _log_odds(accuracies))
        )
        if np.allclose(previous, posterior, rtol=0, atol=1e-9):
            break
    return LabelModel(
        labeling_functions, int(counts.sum()), float(good_prior), accuracies
    )


def with_weak_labels(texts_df: DataFrame, model: LabelModel) -> DataFrame:
    """Return ``text``, its ``votes`` and ``weak_label``, the posterior probability that the text is good."""
    vote_terms = (
        f"{weight}D * votes[{i}]"
        for i, weight in enumerate(_log_odds(model.accuracies))
    )
    log_odds = " + ".join([f"{_log_odds(model.good_share)}D", *vote_terms])
    votes_df = _with_votes(texts_df.selectExpr(TEXT), model.labellers)
    return votes_df.withColumn("weak_label", expr(f"1 / (1 + exp(-({log_odds})))"))


def train_scorer(
    docs_df: DataFrame,
    label_model: LabelModel,
    sample_size: int = 20_000,
    n_features: int = 2**13,
    reg_param: float = 0.01,
) -> LogisticRegressionModel | None:
    """Train the scorer on a weakly labeled sample, or return None if the sample is empty.

    Distinct texts are sampled by hash at a rate of ``sample_size`` / document count. This caps the sample at roughly
    ``sample_size`` rows at any scale and makes it independent of partitioning. Each text yields a positive example
    weighted by ``weak_label`` and a negative example weighted by ``1 - weak_label``.
    """
    fraction = min(sample_size / max(label_model.n_documents, 1), 1)
    sample_df = (
        docs_df.selectExpr(TEXT)
        .filter(f"pmod(xxhash64(text), {2**48}) < {int(fraction * 2**48)}")
        .distinct()
    )
    train_df = stage(
        _with_features(with_weak_labels(sample_df, label_model), n_features).select(
            "features", "weak_label"
        )
    )
    if train_df.isEmpty():
        return None
    weighted_df = train_df.selectExpr(
        "features", "stack(2, 1D, weak_label, 0D, 1 - weak_label) AS (label, weight)"
    )
    return fit_without_summary(
        LogisticRegression(
            weightCol="weight", regParam=reg_param, maxIter=50, tol=1e-4
        ),
        weighted_df,
    )


def classify_quality(
    docs_df: DataFrame, scorer: LogisticRegressionModel | None, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``quality_score`` (0 to 1) and ``kept`` (true if the score is at least ``threshold``).

    Every row is scored, including those with null or duplicate ids. Null and blank texts score 0. If ``scorer`` is
    None, all other texts score 1. Texts are never truncated, and empty input produces an empty result.
    """
    texts_df = docs_df.selectExpr("doc_id", TEXT)
    if scorer is None:
        scored_df = texts_df.withColumn("score", expr("1D"))
    else:
        predictions_df = scorer.transform(_with_features(texts_df, scorer.numFeatures))
        scored_df = predictions_df.withColumn(
            "score", vector_to_array("probability")[1]
        )
    rounded_df = scored_df.selectExpr(
        "doc_id", r"IF(text RLIKE '\\S', round(score, 6), 0D) AS quality_score"
    )
    return rounded_df.withColumn("kept", expr(f"quality_score >= {threshold}D"))


def _with_votes(
    texts_df: DataFrame, labeling_functions: Mapping[str, LabelingFunction]
) -> DataFrame:
    ratio_exprs = (
        f"{count_expr} / greatest(size(words), 1) AS {name}"
        for name, count_expr in TEXT_METRICS.items()
    )
    metrics_expr = let(
        "words", WORDS, f"struct(size(words) AS n_words, {', '.join(ratio_exprs)})"
    )
    vote_exprs = (
        f"IF({junk}, {JUNK}, IF({good}, {GOOD}, {ABSTAIN}))"
        for junk, good in labeling_functions.values()
    )
    metrics_df = texts_df.selectExpr("text", f"inline(array({metrics_expr}))")
    return metrics_df.selectExpr("text", f"array({', '.join(vote_exprs)}) AS votes")


def _with_features(texts_df: DataFrame, n_features: int) -> DataFrame:
    """Add L2-normalized hashed term frequencies. Consecutive repeats of any token map to one shared marker token."""
    mark_repeats_expr = "transform(tokens, (token, i) -> IF(token = get(tokens, i - 1), 'the same again', token))"
    tokenized_df = texts_df.withColumn(
        "tokens", expr(let("tokens", TOKENS, mark_repeats_expr))
    )
    counts_df = HashingTF(
        inputCol="tokens", outputCol="counts", numFeatures=n_features
    ).transform(tokenized_df)
    return Normalizer(inputCol="counts", outputCol="features").transform(counts_df)


def _log_odds(probability: np.ndarray | float) -> np.ndarray | float:
    return np.log(probability / (1 - probability))
