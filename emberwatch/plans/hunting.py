"""Threat hunting jobs that run on raw log lines, so they also cover lines that could not be parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberwatch.functions.text import quote
from emberwatch.operators.raw_text import extract_address_mentions, sanitize
from emberwatch.operators.signatures import match_signatures
from emberwatch.sources.store import Table, publish
from emberwatch.sources.tables import read_lines, read_table
from emberwatch.workspace import checkpoint, output_folder


def signature_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the lines that match the patterns in ``signatures``.

    Invalid patterns and lines on which a pattern timed out are stored with the reason.
    """
    folder = output_folder(spark, output_dir)
    matches, invalid_signatures = match_signatures(
        read_lines(spark, data_dir), read_table(spark, data_dir, "signatures")
    )
    publish(invalid_signatures, f"{folder}/unusable_signatures")
    publish(matches.filter("problem IS NOT NULL"), f"{folder}/undecided_lines")
    return matches.filter("problem IS NULL").select(
        "line_id", "signature_id", "alert_type", "source_name", "received_at"
    )


def raw_log_address_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an index of all IPv4 addresses in the raw lines, for lookup with ``find_address``."""
    mentions = extract_address_mentions(read_lines(spark, data_dir)).selectExpr(
        "address", "line_id", "source_name", "date(received_at) AS day", "mentions"
    )
    # Checkpoint to avoid recomputation, since a global sort samples its input first.
    # Including line_id in the sort key lets Spark split a skewed address across partitions.
    sorted_mentions = checkpoint(mentions).orderBy("address", "line_id")
    return publish(sorted_mentions, f"{output_folder(spark, output_dir)}/address_index")


def find_address(spark: SparkSession, output_dir: str, address: str) -> DataFrame:
    """Look up an IP address in the index. The index is sorted, so Parquet statistics prune nearly all of it."""
    return (
        Table(spark, f"{output_dir}/address_index")
        .read()
        .filter(f"address = {quote(address)}")
    )


def sanitize_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize lines for display by escaping characters that could forge or hide log entries."""
    return sanitize(read_lines(spark, data_dir)).select(
        "line_id", "safe_line", "unsafe_count"
    )
