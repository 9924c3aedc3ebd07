"""IP address indexing and sanitising for raw log lines, including unparseable ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberwatch.functions.addresses import extract_ip_candidates, is_ipv4_address
from emberwatch.functions.text import escape_unsafe


def extract_address_mentions(lines: DataFrame) -> DataFrame:
    """Return one row per line and distinct IPv4 ``address`` in it, with its ``mentions`` count. Does not shuffle."""
    # explode_outer avoids the inferred filter on empty arrays, which would search every line a second time.
    return (
        lines.selectExpr("*", f"{extract_ip_candidates('line')} AS found")
        .selectExpr("*", "explode_outer(array_distinct(found)) AS address")
        .filter(is_ipv4_address("address"))
        .selectExpr(
            *lines.columns,
            "address",
            "size(found) - size(array_remove(found, address)) AS mentions",
        )
    )


def sanitize(lines: DataFrame) -> DataFrame:
    """Add ``safe_line``, with control and invisible characters escaped, and their count as ``unsafe_count``."""
    # Each escape sequence is five characters longer than the character it replaces.
    return lines.selectExpr("*", f"{escape_unsafe('line')} AS safe_line").selectExpr(
        "*",
        "coalesce(int((length(safe_line) - length(line)) DIV 5), 0) AS unsafe_count",
    )
