"""Small synthetic corpora and shared helpers for the LLM tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"
CONVERSATIONS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"

# Column and variable names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = """row key_id key_hash new_text is_trusted words tokens kept log_ratio n_words fingerprint component
    mask votes features label probability bigram n_tokens piece bucket spans passages variant content original leaks
    chunk map payload ids _salt _place a.b""".split()

SYLLABLES = "ba ke li mo nu ra se ti vo wa den gor lim pas tur".split()
STOP_WORDS = "the of and to in is that for with".split()


def generate_words(random: Random, count: int) -> list[str]:
    return [
        "".join(random.choices(SYLLABLES, k=random.randint(2, 3))) for _ in range(count)
    ]


def generate_prose(random: Random, n_words: int) -> str:
    """Generate synthetic sentences in which every third word is a stop word."""
    words = [
        word if n % 3 else random.choice(STOP_WORDS)
        for n, word in enumerate(generate_words(random, n_words))
    ]
    return " ".join(
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, n_words, 11)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, unusual characters, very long text, duplicate rows and duplicate IDs."""
    random = Random(99)
    duplicate_text = generate_prose(random, 70)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "one"),
        (
            9005,
            "Straße ÉCOLE İstanbul ΟΔΟΣ 漢字 😀\N{NBSP}no\N{EM SPACE}break\x00nul\x1cfs e\N{COMBINING ACUTE ACCENT}",
        ),
        (9006, generate_prose(random, 120_000)),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9008, generate_prose(random, 60)),
        (9008, generate_prose(random, 65)),
        (None, generate_prose(random, 75)),
        (None, None),
        (-(2**63), "x" * 100_000),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition documents DataFrame with ``n_chars`` and all ``CONFLICTING_COLUMN_NAMES`` columns."""
    extra_columns = (f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    return (
        make_df(spark, DOCUMENTS_SCHEMA, rows)
        .repartition(3)
        .selectExpr("*", "bigint(length(text)) AS n_chars", *extra_columns)
    )


def assert_columns_preserved(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    assert result.filter(
        " OR ".join(
            f"`{name}` IS DISTINCT FROM 'mine'" for name in CONFLICTING_COLUMN_NAMES
        )
    ).isEmpty()


def to_sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
