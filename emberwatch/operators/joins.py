"""Broadcast and salted joins for skewed join keys.

``spread_by`` names columns that vary among rows with the same join key. The salt is derived from their hash, so
it is deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

BROADCAST_LIMIT_SETTING = "spark.emberwatch.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# A large lookup table is replicated per salt, so use few salts and let AQE split any remaining skewed partitions.
LOOKUP_SALTS = 8
SUMMARY_SALTS = 128

# Conservative size estimate for the few numeric aggregates in a summary row.
SUMMARY_ROW_BYTES = 512


class LookupTable:
    """A lookup table that uses a broadcast join if its estimated size allows, and a salted join otherwise.

    Estimating the size costs an extra scan, so pass a table that is stored or checkpointed.
    """

    def __init__(self, table: DataFrame):
        size_bytes = _estimate_table_bytes(table)
        self.table = table
        self.is_empty = size_bytes == 0
        self.is_small = size_bytes <= _get_broadcast_limit(table)

    def join_to(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        *,
        spread_by: Sequence[str],
    ) -> DataFrame:
        """Join a batch or streaming ``df`` to the table. Supports inner, left, left_semi and left_anti joins."""
        if self.is_small:
            return df.join(broadcast(self.table), list(on), how)
        return _salted_join(
            df, self.table.hint("merge"), on, how, spread_by, LOOKUP_SALTS
        )


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join each row to its group's summary. Intended for a few large groups, such as sources.

    The summary's size is estimated first, reading only its key columns. A small summary is broadcast to avoid
    shuffling ``df``; otherwise a salted join spreads each group over many tasks.
    """
    if _estimate_table_bytes(
        summary.select(*on), SUMMARY_ROW_BYTES
    ) <= _get_broadcast_limit(summary):
        return df.join(broadcast(summary), list(on), how)
    return _salted_join(df, summary, on, how, spread_by, SUMMARY_SALTS)


def _estimate_table_bytes(table: DataFrame, extra_bytes_per_row: int = 0) -> int:
    row_bytes = " + ".join(
        [*map(_column_size_expr, table.schema.fields), str(extra_bytes_per_row)]
    )
    return table.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]


def _get_broadcast_limit(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )


def _salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    salt_count: int,
) -> DataFrame:
    salted_df = left_df.selectExpr(
        "*", f"pmod(hash({', '.join(spread_by)}), {salt_count}) AS _salt"
    )
    replicated_df = right_df.selectExpr(
        "*", f"explode(sequence(0, {salt_count - 1})) AS _salt"
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def _column_size_expr(column: StructField) -> str:
    """Return a SQL expression that estimates a value's size in bytes in a broadcast hash table."""
    if isinstance(column.dataType, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length(`{column.name}`), 0)"
    if isinstance(column.dataType, AtomicType):
        return "16L"
    return f"16L + 4L * coalesce(octet_length(to_json(`{column.name}`)), 0)"
