"""Assign sort positions and consecutive row numbers without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from emberwatch.workspace import checkpoint

# Number of low bits of ``_place`` that hold the row's offset within its partition. The high bits hold the partition ID.
POSITION_BITS = 33


def with_sort_position(
    df: DataFrame, order_by: Sequence[str], ascending: bool = True
) -> DataFrame:
    """Sort the rows globally and add ``_place``, which increases monotonically but has gaps between partitions.

    The checkpoint pins the sampled range boundaries, so positions stay stable if an executor is lost.
    """
    sorted_df = df.orderBy(*order_by, ascending=ascending)
    return checkpoint(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _place")
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str, first: int = 1
) -> DataFrame:
    """Add row numbers from ``first`` as ``output_column``, offsetting each partition by the sizes of earlier ones."""
    sorted_df = with_sort_position(df, order_by)
    partition_expr = f"int(shiftright(_place, {POSITION_BITS}))"
    partition_sizes = dict(
        sorted_df.selectExpr(f"{partition_expr} AS part")
        .groupBy("part")
        .count()
        .collect()
    )
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=first,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}]"
    )
    return sorted_df.selectExpr(
        f"{offset_expr} + _place % {2**POSITION_BITS} AS {output_column}", *df.columns
    )
