"""Test cross-entropy scoring against two in-memory reference bigram models."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from itertools import pairwise
from math import log2
from random import Random
from statistics import fmean

import pytest

from emberwatch.llm import cross_entropy
from emberwatch.llm.corpus import read_table, read_texts, get_trusted_ids
from emberwatch.llm.cross_entropy import score_documents, train_language_models
from tests.llm.support import documents, make_edge_case_rows, generate_prose
from tests.support import make_df, values

PUNCTUATION = re.escape(string.punctuation)


class ReferenceBigramModel:
    def __init__(self, bigrams: list[tuple], n_words: int, discount: float):
        self.counts = Counter(bigrams)
        self.n_words = n_words
        self.discount = discount
        self.words = Counter(word for _, word in bigrams)
        self.total = len(bigrams)
        self.contexts = Counter(context for context, _ in bigrams)
        self.reserved = Counter()
        for (context, _), count in self.counts.items():
            self.reserved[context] += min(count, discount)

    def probability(self, context: str, word: str) -> float:
        unigram_prob = (self.words[word] + 1) / (self.total + self.n_words)
        if not self.contexts[context]:
            return unigram_prob
        discounted_count = max(self.counts[context, word] - self.discount, 0)
        return (
            discounted_count + self.reserved[context] * unigram_prob
        ) / self.contexts[context]


def reference_entropies(
    rows: list[tuple], trusted_ids: set[int], discount: float
) -> dict:
    tokenized_docs = [
        (
            doc_id,
            re.findall(
                rf"(?a)[{PUNCTUATION}]+|[^\s{PUNCTUATION}]+", (text or "").lower()
            ),
        )
        for doc_id, text in rows
    ]
    token_counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if doc_id in trusted_ids
        for token in tokens
    )
    vocabulary = {
        " edge",
        " unknown",
        *(token for token, count in token_counts.items() if count > 1),
    }
    bigrams = defaultdict(list)
    for doc_id, tokens in tokenized_docs:
        bigrams[doc_id] += pairwise(
            [" edge", *(t if t in vocabulary else " unknown" for t in tokens), " edge"]
        )
    models = [
        ReferenceBigramModel(
            [pair for doc_id in ids for pair in bigrams[doc_id]],
            len(vocabulary),
            discount,
        )
        for ids in (trusted_ids, list(bigrams))
    ]
    assert all(
        sum(model.probability("the", word) for word in vocabulary) == pytest.approx(1)
        for model in models
    )
    return {
        doc_id: (
            len(doc_bigrams),
            *(
                fmean(-log2(model.probability(*pair)) for pair in doc_bigrams)
                for model in models
            ),
        )
        for doc_id, doc_bigrams in bigrams.items()
    }


@pytest.mark.parametrize(
    ("n_trusted", "discount", "broadcast_share"),
    [(30, 3, 1e-4), (30, 0.75, 1), (30, 0.5, 1e-9), (0, 1, 1e-3)],
)
def test_scores_match_reference_regardless_of_broadcast_share(
    spark_without_broadcasts, n_trusted, discount, broadcast_share
):
    random = Random(3)
    trusted_ids = set(range(n_trusted))
    rows = [
        *((n, generate_prose(random, random.randrange(200))) for n in range(60)),
        *make_edge_case_rows(),
    ]
    docs = documents(spark_without_broadcasts, rows)
    trusted_df = make_df(
        spark_without_broadcasts,
        "doc_id BIGINT",
        [(doc_id,) for doc_id in [None, *trusted_ids, *trusted_ids]],
    )
    scores = score_documents(
        docs, train_language_models(docs, trusted_df, 1e-6, discount, broadcast_share)
    ).collect()

    expected = reference_entropies(rows, trusted_ids, discount)
    assert len(scores) == len(expected)
    for doc_id, *actual, difference in scores:
        assert actual == pytest.approx(expected[doc_id], abs=2e-4)
        assert difference == actual[1] - actual[2]


@pytest.mark.parametrize(
    ("session", "word_share", "filter_bytes"),
    [("spark", 1e-3, 2**20), ("spark_without_broadcasts", 1, 64)],
)
def test_words_seen_twice_stay_in_vocabulary_with_small_broadcast(
    request, monkeypatch, session, word_share, filter_bytes
):
    monkeypatch.setattr(cross_entropy, "MAX_FILTER_BYTES", filter_bytes)
    spark = request.getfixturevalue(session)
    random = Random(4)
    trusted_ids = set(range(30))
    rows = [(n, generate_prose(random, random.randrange(200))) for n in range(60)]
    docs = documents(spark, rows)
    trusted_df = make_df(spark, "doc_id BIGINT", [(doc_id,) for doc_id in trusted_ids])
    scores = score_documents(
        docs, train_language_models(docs, trusted_df, word_share, 0.75, 5e-4)
    ).collect()

    expected = reference_entropies(rows, trusted_ids, 0.75)
    assert len(scores) == len(expected)
    for doc_id, *actual, _ in scores:
        assert actual == pytest.approx(expected[doc_id], abs=2e-4)


def test_low_quality_documents_score_worse_than_held_out_clean_documents(
    spark, large_data
):
    docs = read_texts(spark, large_data)
    labels = read_table(spark, large_data, "labels")
    docs = docs.groupBy("text").min("doc_id").toDF("text", "doc_id")
    scores = score_documents(
        docs,
        train_language_models(docs, get_trusted_ids(labels.filter("doc_id % 4 > 0"))),
    )
    held_out = values(
        scores.join(labels.filter("doc_id % 4 = 0"), "doc_id"),
        "quality",
        "entropy_difference",
    )
    low_quality_scores, clean_scores = (
        [score for quality, score in held_out if quality == label] for label in (0, 1)
    )
    assert (
        fmean(bad > good for bad in low_quality_scores for good in clean_scores) > 0.9
    )
