"""Pre-filtering of rows against a key set that is too large to broadcast, so only probable matches are shuffled.

Spark injects a runtime Bloom filter only into joins that can drop unmatched rows, and exposes no API for it. This one
supports splits that keep both sides. It is a blocked Bloom filter (Putze, Sanders and Singler, 2007) using built-in
functions: all bits of a key fall in one 64-bit word, and the words are stored in a table of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from emberwatch.workspace import stage

KEYS_PER_WORD = 4
BITS_PER_KEY = 6
WORDS_PER_ROW = 64


class BloomFilter:
    """A Bloom filter built from ``keys``, which is scanned twice.

    The false positive rate is about 0.5%. The size is capped at ``max_bytes``, so the rate rises once there are more
    than ``max_bytes / 2`` keys. There are no false negatives.
    """

    def __init__(self, keys: DataFrame, max_bytes: int = 64 * 2**20):
        n_words = max(min(keys.count() // KEYS_PER_WORD, max_bytes // 8), 1)
        columns = ", ".join(
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in keys.schema
        )
        bits = (
            f"shiftleft(1L, int(shiftright(xxhash64(1, {columns}), {6 * n}) & 63))"
            for n in range(BITS_PER_KEY)
        )
        word_index = f"pmod(xxhash64({columns}), {n_words})"
        self._row = f"{word_index} DIV {WORDS_PER_ROW} AS _bloom_row"
        self._place = f"int({word_index} % {WORDS_PER_ROW})"
        self._mask = f"({' | '.join(bits)})"
        dense_words = f"transform(sequence(0, {WORDS_PER_ROW - 1}), place -> coalesce(try_element_at(filled, place), 0L))"
        self.table = stage(
            keys.groupBy(expr(self._row), expr(f"{self._place} AS _place"))
            .agg(expr(f"bit_or({self._mask}) AS word"))
            .groupBy("_bloom_row")
            .agg(expr("map_from_entries(collect_list(struct(_place, word))) AS filled"))
            .selectExpr("_bloom_row", f"{dense_words} AS _bloom_words")
        )

    def mark(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add ``output_column``, which is false for rows definitely not in the key set. Requires no shuffle."""
        joined = df.selectExpr("*", self._row).join(
            broadcast(self.table), "_bloom_row", "left"
        )
        return joined.selectExpr(
            *df.columns,
            f"({self._mask} & ~_bloom_words[{self._place}]) <=> 0 AS {output_column}",
        )
