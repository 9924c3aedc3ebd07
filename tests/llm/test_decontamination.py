"""Test benchmark leak detection against a brute-force comparison of every window with every item."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from emberwatch.llm.corpus import read_table
from emberwatch.llm.decontamination import (
    WINDOW_BATCH_SIZE,
    HammingIndex,
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    find_unsearchable_items,
)
from emberwatch.llm.jobs import benchmark_leaks
from tests.llm.support import (
    assert_columns_preserved,
    to_sorted_tuples,
    documents,
    generate_words,
    make_edge_case_rows,
)
from tests.support import make_df, values

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def reference_weights(words: list[str]) -> Counter:
    weights = Counter()
    for start in range(len(words) - 4):
        weights[tuple(words[start : start + 5])] += len(
            "".join(words[start : start + 5])
        )
    return weights


def best_similarity(text: list[str], item: list[str]) -> float:
    windows = (
        reference_weights(text[start : start + len(item)])
        for start in range(max(len(text) - len(item), 0) + 1)
    )
    item_weights = reference_weights(item)
    return max(
        (window & item_weights).total() / (window | item_weights).total()
        for window in windows
    )


@pytest.mark.parametrize("radius", [0, 2, 3, 6, 11, 13])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    random = Random(radius)
    fingerprints = [random.getrandbits(64) for _ in range(20)] * 2
    # Bit flips spread evenly across the four blocks are the worst case.
    probes = [
        random.choice(fingerprints)
        ^ sum(1 << 16 * ((n + trial) % 4) + bit for n, bit in enumerate(bit_positions))
        for trial in range(400)
        for bit_positions in [random.sample(range(16), radius + trial % 3)]
    ]
    actual = HammingIndex(
        np.array(fingerprints, np.uint64), LeakSearchConfig(radius=radius)
    ).near(np.array(probes, np.uint64))
    expected = [
        (i, j)
        for i, a in enumerate(probes)
        for j, b in enumerate(fingerprints)
        if (a ^ b).bit_count() <= radius
    ]
    assert expected and sorted(actual) == expected


def test_exhaustive_search_finds_all_near_duplicates_with_exact_similarity(spark):
    random = Random(11)
    items = [generate_words(random, random.randrange(15, 90)) for _ in range(150)]
    texts = []
    for item in items:
        edited = item.copy()
        edited[random.choice([0, 2, -1, len(item) // 2])] = "edited"
        texts.append([*generate_words(random, 5), *edited, *generate_words(random, 5)])
    expected = {
        n: best
        for n, pair in enumerate(zip(texts, items))
        if (best := best_similarity(*pair)) >= 0.8
    }

    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = enumerate(map(" ".join, items))
    result = find_leaks(
        docs, make_df(spark, ITEMS_SCHEMA, benchmark), LeakSearchConfig(exhaustive=True)
    )
    leaks = result.selectExpr("doc_id", "inline(leaks)").collect()
    assert all(
        leak.item_id == leak.doc_id and leak.similarity == expected[leak.doc_id]
        for leak in leaks
    )
    assert 100 < len(expected) < 150 and len(leaks) == len(expected)


def test_fingerprint_search_reaches_90_percent_recall_near_threshold(spark):
    # Synthetic items, each quoted with one word deliberately replaced.
    random = Random(15)
    items = [generate_words(random, random.randrange(50, 66)) for _ in range(600)]
    texts = [["before", *item[:20], "edited", *item[21:], "after"] for item in items]
    similarities = [best_similarity(*pair) for pair in zip(texts, items)]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = enumerate(map(" ".join, items))
    leaks = (
        find_leaks(docs, make_df(spark, ITEMS_SCHEMA, benchmark))
        .selectExpr("doc_id", "inline(leaks)")
        .collect()
    )
    assert all(
        leak.item_id == leak.doc_id
        and leak.similarity == similarities[leak.doc_id] >= 0.8
        for leak in leaks
    )
    borderline_ids = {n for n, value in enumerate(similarities) if 0.8 <= value < 0.85}
    assert len(borderline_ids) > 400 and len(
        borderline_ids & {leak.doc_id for leak in leaks}
    ) >= 0.9 * len(borderline_ids)


def test_similarity_ties_resolve_to_earliest_window(spark):
    item = " ".join(generate_words(Random(16), 20))
    result = find_leaks(
        documents(spark, [(1, f"so {item} and {item}")]),
        make_df(spark, ITEMS_SCHEMA, [(1, item)]),
    )
    assert values(result, "leaks.start_word") == [[1]]


@pytest.mark.parametrize("min_similarity", [0.5, 0.8, 1])
def test_finds_all_leaks_regardless_of_threshold_word_length_and_repetition(
    spark, min_similarity
):
    # Synthetic items with a common prefix, each quoted with one word deliberately replaced, deleted or inserted.
    random, items, texts = Random(14), [], []
    prefix = generate_words(random, 12)
    for n in range(60):
        body = generate_words(random, 44) if n % 3 else generate_words(random, 4) * 11
        items.append([*prefix, *body, "long" * (1 + n % 4 * 20)])
        edited = items[-1].copy()
        position = random.randrange(57)
        edited[position : position + 1] = random.choice(
            [["edited"], ["edited"], [], ["edited", edited[position]]]
        )
        texts.append(
            [*generate_words(random, n % 3), *edited, *generate_words(random, n % 2)]
        )
    texts.append(items[0])
    pairs = [
        (n, k, best_similarity(text, item))
        for n, text in enumerate(texts)
        for k, item in enumerate(items)
    ]

    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = enumerate(map(" ".join, items))
    result = find_leaks(
        docs,
        make_df(spark, ITEMS_SCHEMA, benchmark),
        LeakSearchConfig(min_similarity=min_similarity, exhaustive=True),
    )
    leaks = values(
        result.selectExpr("doc_id", "inline(leaks)"), "doc_id", "item_id", "similarity"
    )
    assert leaks and leaks == [pair for pair in pairs if pair[2] >= min_similarity]


@pytest.mark.parametrize(
    ("session", "index_bytes", "exhaustive"),
    [
        ("spark", 2**26, False),
        ("spark_without_broadcasts", 4_000, True),
        ("spark_without_broadcasts", 40_000, False),
    ],
)
def test_finds_items_in_any_format_or_position_and_keeps_edge_case_rows(
    request, session, index_bytes, exhaustive
):
    spark = request.getfixturevalue(session)
    random = Random(12)
    long_item, short_item, filler = (
        generate_words(random, count) for count in (30, 5, WINDOW_BATCH_SIZE - 10)
    )
    items = [
        (1, " ".join(long_item)),
        (1, " ".join(long_item)),
        (None, " ".join(long_item)),
        (2, " ".join(["é", *short_item])),
    ]
    benchmark = make_df(
        spark, ITEMS_SCHEMA, [*items, (3, None), (4, ""), (5, "one")]
    ).selectExpr("*", "0 AS content")
    contaminated_rows = [
        (1, "”,\n“".join(long_item).upper()),
        (2, " ".join([*filler, *long_item, "É", *short_item])),
        (3, " ".join(long_item[:-1])),
        (None, " ".join(["é", *short_item, "and", "so", "on"])),
    ]
    clean_rows = [
        (2, " ".join(long_item[:15])),
        (5, " ".join(long_item[15:])),
        *make_edge_case_rows(),
    ]
    docs = documents(spark, contaminated_rows + clean_rows)
    config = LeakSearchConfig(exhaustive=exhaustive, index_bytes=index_bytes)

    result = find_leaks(docs, benchmark, config)
    assert values(result, "contaminated") == [False] * len(clean_rows) + [True] * len(
        contaminated_rows
    )
    assert values(
        result.selectExpr("doc_id", "inline(leaks)"),
        "doc_id",
        "item_id",
        "start_word",
        "end_word",
    ) == [
        (None, 2, 0, 6),
        (1, None, 0, 30),
        (1, 1, 0, 30),
        (2, None, len(filler), len(filler) + 30),
        (2, 1, len(filler), len(filler) + 30),
        (2, 2, len(filler) + 30, len(filler) + 36),
        (3, None, 0, 29),
        (3, 1, 0, 29),
    ]
    assert values(find_unsearchable_items(benchmark), "item_id") == [3, 4, 5]
    clean_df = drop_contaminated(docs, benchmark, config)
    assert to_sorted_tuples(clean_df.select("doc_id", "text")) == to_sorted_tuples(
        clean_rows
    )
    assert_columns_preserved(clean_df, docs)
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(
        contaminated_rows + clean_rows
    )


@pytest.mark.parametrize("operator", [find_leaks, drop_contaminated])
def test_plan_has_one_scan_one_udf_and_no_shuffle(
    spark_without_broadcasts, sample_data, operator
):
    tables = (
        read_table(spark_without_broadcasts, sample_data, name)
        for name in ("documents", "benchmark")
    )
    plan = operator(*tables)._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("FileScan"),
        plan.count("ArrowEvalPython"),
        plan.count("Exchange"),
    ) == (1, 1, 0)
    assert len(set(re.findall(r"pythonUDF\d+#\d+", plan))) == 1


def test_preserves_string_item_ids_with_heavily_duplicated_text(spark):
    random = Random(13)
    texts = [" ".join(generate_words(random, 20)) for _ in range(300)]
    items = [(f"quiz/{n:03}", texts[n if n % 3 else 0]) for n in range(300)]
    result = find_leaks(
        documents(spark, enumerate(texts[:4])),
        make_df(spark, "item_id STRING, text STRING", items),
    )
    assert values(result, "doc_id", "leaks.item_id") == [
        (0, [item_id for item_id, _ in items[::3]]),
        (1, ["quiz/001"]),
        (2, ["quiz/002"]),
        (3, []),
    ]


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_data
):
    def read_normalized_texts(table: str, id_column: str) -> list[tuple]:
        rows = read_table(spark, sample_data, table).select(id_column, "text").collect()
        return [
            (row_id, " {} ".format(" ".join(re.findall(r"\w+", text.lower()))))
            for row_id, text in rows
        ]

    items = read_normalized_texts("benchmark", "item_id")
    expected = [
        (n, item_id)
        for n, text in read_normalized_texts("documents", "doc_id")
        for item_id, item in items
        if item in text
    ]
    actual = benchmark_leaks(spark, sample_data).selectExpr(
        "doc_id", "explode(leaks.item_id)"
    )
    assert expected and to_sorted_tuples(actual) == to_sorted_tuples(expected)
