"""Test passage deduplication against a brute-force comparison of every passage with every earlier one."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from emberwatch.llm import passage_join, shared_windows
from emberwatch.llm.compact_windows import CartesianForest, band_signatures
from emberwatch.llm.corpus import read_texts
from emberwatch.llm.passages import (
    PassageSearchConfig,
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.support import (
    assert_columns_preserved,
    to_sorted_tuples,
    documents,
    generate_words,
    make_edge_case_rows,
)
from tests.support import values


def get_word_windows(text: str, size: int) -> list[tuple]:
    words = text.lower().split()
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def find_exact_duplicate_words(rows: list[tuple], size: int) -> set[tuple[int, int]]:
    seen, duplicates = set(), set()
    for doc_id, text in sorted(rows):
        windows = get_word_windows(text, size)
        duplicates |= {
            (doc_id, start + n)
            for start, window in enumerate(windows)
            if window in seen
            for n in range(size)
        }
        seen.update(windows)
    return duplicates


def collect_removed_words(
    docs, config: PassageSearchConfig = PassageSearchConfig()
) -> set[tuple[int, int]]:
    spans = (
        find_repeated_passages(docs, config)
        .selectExpr("doc_id", "inline(passages)")
        .collect()
    )
    return {
        (span.doc_id, word)
        for span in spans
        for word in range(span.start_word, span.end_word)
    }


@pytest.mark.parametrize("width", [1, 4, 30])
def test_each_passage_maps_to_one_window_with_min_rank_pivot(width):
    random = Random(width)
    texts = [
        "",
        "a " * 200,
        "a b c " * 70,
        *(" ".join(generate_words(random, n)) for n in (3, 29, 30, 900)),
    ]
    texts.append(" ".join(random.choices("abcdefgh", k=400)))
    tokens = PassageSearchConfig(shingle_words=1).shingles(pa.array(texts))
    forest = CartesianForest(tokens, width)
    for hash_index in range(3):
        ranks = forest.ranks(hash_index)
        starts = [
            n
            for low, high in zip(tokens.bounds, tokens.bounds[1:])
            for n in range(low, high - width + 1)
        ]
        actual = [
            (n, pivot)
            for first, last, pivot in zip(*forest.windows(hash_index))
            for n in range(first, last + 1)
        ]
        assert actual == [(n, n + np.argmin(ranks[n : n + width])) for n in starts]


def test_packed_windows_return_all_shared_signatures_with_counts_and_positions(
    spark, monkeypatch
):
    monkeypatch.setattr(shared_windows, "WINDOWS_PER_BUCKET", 200)
    random = Random(19)
    config = PassageSearchConfig()
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    passage = generate_words(random, 80)
    texts = [
        [],
        ["loop"] * 300,
        *(generate_words(random, 9 * n) + passage * (n % 3) for n in range(30)),
    ]
    rows = list(enumerate(map(" ".join, texts)))
    postings_by_signature = defaultdict(list)
    for doc_id, text in rows:
        shingles = config.shingles(pa.array([text]))
        for signatures, band_windows in band_signatures(
            shingles, config.width, config.n_bands, config.band_size
        ):
            for signature, first, last, pivot in zip(
                *(column.tolist() for column in (signatures, *band_windows))
            ):
                postings_by_signature[signature].append(
                    (doc_id, pivot, (pivot - first) * config.width + last - first)
                )
    shared = {
        signature: postings
        for signature, postings in postings_by_signature.items()
        if postings[0][0] != postings[-1][0]
    }

    docs = documents(session, rows).selectExpr("doc_id", "0 AS variant", "text")
    windows, counts = shared_windows.find_shared_windows(docs, config)
    assert shared and values(counts, "signature", "n") == sorted(
        (key, len(postings)) for key, postings in shared.items()
    )
    actual = [
        row
        for row in values(windows, "signature", "doc_id", "pivot", "extent")
        if row[0] in shared
    ]
    assert actual == sorted(
        (signature, *posting)
        for signature, postings in shared.items()
        for posting in postings
    )


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_removes_duplicate_passages_at_exact_offsets_and_preserves_edge_case_rows(
    request, session
):
    random = Random(7)
    passage, a, b, c, d = (
        generate_words(random, count) for count in (300, 500, 20, 30, 40)
    )
    edited = [*passage[:150], "edited", *passage[151:]]
    texts = [
        a + passage,
        b + passage[:50] + c,
        d + passage[100:149],
        [word.upper() for word in edited] + d[::-1],
    ]
    rows = [
        *enumerate(map(" ".join, [*texts, texts[1]])),
        (None, " ".join(passage)),
        *make_edge_case_rows(),
    ]
    docs = documents(request.getfixturevalue(session), rows)

    spans = find_repeated_passages(docs).selectExpr(
        "doc_id", "n_removed_words", "inline(passages)"
    )
    assert values(
        spans, "doc_id", "start_word", "end_word", "source_doc_id", "n_removed_words"
    ) == [
        (1, 20, 70, 0, 50),
        (3, 0, 300, 0, 300),
        (4, 0, 100, 1, 100),
    ]
    cleaned = remove_repeated_passages(docs)
    changed_texts = {1: " ".join(b + c), 3: " ".join(d[::-1]), 4: ""}
    assert to_sorted_tuples(cleaned.select("doc_id", "text")) == to_sorted_tuples(
        (n, changed_texts.get(n, text)) for n, text in rows
    )
    assert_columns_preserved(cleaned, docs)


def test_signature_collisions_cause_no_missed_exact_duplicates_or_false_positives(
    spark,
):
    # With a small vocabulary, most signatures first occur in an unrelated passage.
    random = Random(8)
    config = PassageSearchConfig(min_words=14, shingle_words=2, n_bands=1, band_size=1)
    passage_pool = [" ".join(random.choices("abcdefgh", k=14)) for _ in range(25)]
    rows = [
        (
            n,
            " ".join(
                [*random.choices("abcdefgh", k=n % 9), *random.sample(passage_pool, 2)]
            ),
        )
        for n in range(40)
    ]
    passages = [
        (n, k, set(zip(window, window[1:])))
        for n, text in rows
        for k, window in enumerate(get_word_windows(text, 14))
    ]
    near_duplicates = {
        (n, start + offset)
        for n, start, shingles in passages
        if any(
            m < n and len(shingles & other) / len(shingles | other) >= 0.8
            for m, _, other in passages
        )
        for offset in range(14)
    }
    assert (
        find_exact_duplicate_words(rows, 14)
        <= collect_removed_words(documents(spark, rows), config)
        <= near_duplicates
    )


def test_chained_near_duplicates_at_threshold_reach_95_percent_recall(spark):
    # Each copy changes one more word, so of the earlier copies only the previous one meets the threshold, and only just.
    random, rows = Random(9), []
    for n in range(100):
        passage = generate_words(random, 50)
        for generation, position in enumerate((10, 20, 30, 40)):
            passage[position] = "edited"
            rows.append(
                (
                    1000 * generation + n,
                    " ".join(
                        [*generate_words(random, 9), *passage, f"end{generation}"]
                    ),
                )
            )
    flagged_ids = {
        doc_id for doc_id, _ in collect_removed_words(documents(spark, rows))
    }
    assert min(flagged_ids) >= 1000 and len(flagged_ids) >= 0.95 * 300


def test_finds_all_exact_duplicates_in_sample_with_few_extra_removals(
    spark, sample_data
):
    docs = read_texts(spark, sample_data)
    exact_duplicates = find_exact_duplicate_words(
        docs.select("doc_id", "text").collect(), 50
    )
    removed = collect_removed_words(docs)
    assert (
        exact_duplicates
        and exact_duplicates <= removed
        and len(removed) < 1.3 * len(exact_duplicates)
    )


def test_heavily_duplicated_passage_links_to_first_source_document(
    spark_without_broadcasts,
):
    random = Random(10)
    passage = generate_words(random, 60)
    rows = [
        (
            n,
            " ".join(
                [f"a{n}", *(generate_words(random, 60) if n % 3 else passage), f"z{n}"]
            ),
        )
        for n in range(6000)
    ]
    result = find_repeated_passages(documents(spark_without_broadcasts, rows)).filter(
        "n_passages > 0"
    )
    assert values(result, "doc_id", "n_removed_words", "source_doc_ids") == [
        (n, 60, [0]) for n in range(3, 6000, 3)
    ]


def test_finds_exact_duplicates_slightly_longer_than_boilerplate(spark):
    random, texts = Random(15), []
    boilerplate = generate_words(random, 48)
    for n in range(60):
        suffix = [f"end{n}x{k}" for k in range(2 + n % 3)]
        texts += [boilerplate, boilerplate + suffix, boilerplate, boilerplate + suffix]
    rows = [
        (n, " ".join([f"a{n}", *words, *(f"z{n}x{k}" for k in range(6))]))
        for n, words in enumerate(texts)
    ]
    assert collect_removed_words(documents(spark, rows)) == find_exact_duplicate_words(
        rows, 50
    )


@pytest.mark.parametrize(
    ("session", "line_words"), [("spark", 40), ("spark_without_broadcasts", 46)]
)
def test_finds_near_duplicates_containing_frequent_boilerplate(
    request, session, line_words
):
    # Synthetic passages with one word deliberately replaced. Boilerplate-only documents come before and between them.
    random, texts, duplicate_ids = Random(16), [], []
    boilerplate = generate_words(random, line_words)
    for n in range(150):
        unique_words = [f"own{n}x{k}" for k in range(55 - line_words)]
        duplicate = [*unique_words[: n % 8], *boilerplate, *unique_words[n % 8 :]]
        source = [*duplicate[:25], f"edited{n}", *duplicate[26:]]
        duplicate_ids.append(len(texts) + 3)
        texts += [
            boilerplate,
            source,
            boilerplate,
            duplicate,
            *(generate_words(random, 50) for _ in range(8)),
        ]
    padded = (
        [*(f"a{n}x{k}" for k in range(9)), *words, *(f"z{n}x{k}" for k in range(9))]
        for n, words in enumerate(texts)
    )
    result = find_repeated_passages(
        documents(request.getfixturevalue(session), enumerate(map(" ".join, padded)))
    )
    spans = result.selectExpr("doc_id", "inline(passages)")
    assert (
        values(spans, "doc_id") == duplicate_ids
        and spans.filter("start_word < 9 OR end_word > 64").isEmpty()
    )


def find_near_duplicate_words(rows: list[tuple]) -> set[tuple[int, int]]:
    """Return the (doc_id, word index) pairs to remove by comparing each passage with all those in earlier documents."""
    inverted_index = defaultdict(list)
    seen_passages = []
    removed = set()
    for doc_id, text in sorted(rows):
        shingles, mask = get_word_windows(text, 5), bytearray(len(text.split()))
        passages = [shingles[start : start + 46] for start in range(len(shingles) - 45)]
        for start, passage in enumerate(passages):
            distinct = set(passage)
            for candidate, overlap in Counter(
                n for shingle in distinct for n in inverted_index[shingle]
            ).items():
                if (
                    overlap / (len(distinct) + len(seen_passages[candidate]) - overlap)
                    >= 0.8
                ):
                    first, *_, last = (
                        start + offset
                        for offset, shingle in enumerate(passage)
                        if shingle in seen_passages[candidate]
                    )
                    mask[first : last + 5] = b"x" * (last + 5 - first)
        removed |= {
            (doc_id, word)
            for run in re.finditer(b"x{50,}", mask)
            for word in range(*run.span())
        }
        for passage in map(set, passages):
            for shingle in passage:
                inverted_index[shingle].append(len(seen_passages))
            seen_passages.append(passage)
    return removed


def test_near_duplicate_recall_reaches_90_percent_with_skewed_signatures(spark):
    # Synthetic passages with one word deliberately replaced, built around boilerplate or from a three-symbol vocabulary.
    random, texts = Random(17), []
    boilerplate = generate_words(random, 38)
    for n in range(120):
        filler = generate_words(random, 14)
        source = (
            random.choices("012", k=60)
            if n % 2
            else [*filler[: n % 14], *boilerplate, *filler[n % 14 :]]
        )
        texts += [
            source,
            [*source[:25], f"edited{n}", *source[26:]],
            boilerplate if n % 2 else random.choices("012", k=60),
        ]
    random.shuffle(texts)
    rows = [
        (n, " ".join([f"a{n}", *words, *(f"z{n}x{k}" for k in range(11))]))
        for n, words in enumerate(texts)
    ]
    actual = collect_removed_words(documents(spark, rows))
    expected = find_near_duplicate_words(rows)
    assert (
        len(expected) > 5000
        and actual <= expected
        and len(actual) >= 0.9 * len(expected)
    )


def test_digit_sequences_produce_few_candidate_pairs(spark, monkeypatch):
    random = Random(18)
    pair_counts = []
    candidate_pairs = passage_join.candidate_pairs

    def spy_candidate_pairs(*args):
        result = candidate_pairs(*args)
        pair_counts.append(result[0].count())
        return result

    monkeypatch.setattr(passage_join, "candidate_pairs", spy_candidate_pairs)
    rows = [(n, " ".join(random.choices("0123", k=100))) for n in range(1600)]
    assert not collect_removed_words(documents(spark, rows)) and pair_counts[0] < len(
        rows
    )


@pytest.mark.parametrize("n_symbols", [30, 2**32])
def test_sketch_prefilter_has_no_false_negatives(n_symbols):
    random = np.random.default_rng(5)
    config = PassageSearchConfig()
    left, edits = random.integers(
        n_symbols, size=(2, 5000, config.width), dtype=np.uint32
    )
    right = np.where(
        random.random(left.shape) < random.random((len(left), 1)), edits, left
    )
    expected = np.array(
        [
            len(set(a) & set(b)) / len({*a, *b})
            for a, b in zip(left.tolist(), right.tolist())
        ]
    )
    actual, *_ = passage_join.jaccard_similarities(left, right, config)
    assert (
        (actual == expected) | (actual == 0) & (expected < config.min_similarity)
    ).all()
