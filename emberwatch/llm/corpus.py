"""Corpus table readers and column expressions shared across operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from emberwatch.operators.joins import LookupTable
from emberwatch.session import session_defaults
from emberwatch.sources.filesystem import get_fs_and_path
from emberwatch.sources.tables import table_path
from emberwatch.workspace import stage

DOC_ID = "bigint(doc_id) AS doc_id"
# Null text becomes an empty string, and invalid UTF-8 bytes become replacement characters.
TEXT = "make_valid_utf8(coalesce(string(text), '')) AS text"
# Distinguishes rows with null or duplicate ids. Neither column is ever null, so both are safe join keys.
ROW_KEY = {
    "key_id": "coalesce(bigint(doc_id), 0)",
    "key_hash": "xxhash64(doc_id IS NULL, string(text))",
}
ROW_KEY_COLUMNS = [f"{value} AS {name}" for name, value in ROW_KEY.items()]

# Words are split on ASCII whitespace. Tokens are runs of letters and digits, or of other non-whitespace characters.
WORDS = r"array_remove(split(text, '\\s'), '')"
TOKENS = r"regexp_extract_all(text, '[\\p{L}\\p{N}]++|[^\\s\\p{L}\\p{N}]++', 0)"

SMALL_TABLE_BYTES_PER_CORE = 4 * 2**20
CORPUS_PASS_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it only if it is too small to give every core an input split."""
    filesystem, path = get_fs_and_path(spark, table_path(data_dir, name))
    df = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        filesystem.getContentSummary(path).getLength()
        < n_cores * SMALL_TABLE_BYTES_PER_CORE
    )
    return df.repartition(n_cores) if is_small else df


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of documents labelled as good quality and not flagged as toxic."""
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def mark_trusted(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return ``text`` and ``is_trusted`` for each row of ``docs``. Null and duplicate ``trusted_ids`` have no effect.

    Trusted ids are packed into bitmaps, each covering 64 consecutive ids. When ids are dense, up to 64 times as many
    fit in a broadcast, which avoids shuffling the texts.
    """
    block = "shiftright(doc_id, 6) AS block"
    bit_index = "int(doc_id & 63)"
    bitmaps = (
        trusted_ids.selectExpr(DOC_ID)
        .groupBy(expr(block))
        .agg(expr(f"bit_or(shiftleft(1L, {bit_index})) AS bitmap"))
    )
    texts = docs.selectExpr(DOC_ID, TEXT).selectExpr("*", block)
    joined = LookupTable(stage(bitmaps)).join_to(
        texts, ["block"], "left", spread_by=["text"]
    )
    return joined.selectExpr(
        "text", f"bit_get(bitmap, {bit_index}) <=> 1 AS is_trusted"
    )


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns. Unpack with ``row.*``."""
    return struct("*").alias("row")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct and add the ``ROW_KEY`` columns."""
    return docs.select(pack_row(), *map(expr, ROW_KEY_COLUMNS))


def replace_text(df: DataFrame, new_text: Column) -> DataFrame:
    """Unpack ``row``, replacing its text where ``new_text`` is not null and updating ``n_chars`` if present."""
    row = expr("row").withField("text", expr("coalesce(new_text, row.text)"))
    field_types = {
        field.name: field.dataType.simpleString() for field in df.schema["row"].dataType
    }
    if "n_chars" in field_types:
        row = row.withField(
            "n_chars",
            expr(
                f"coalesce(CAST(length(new_text) AS {field_types['n_chars']}), row.n_chars)"
            ),
        )
    return (
        df.select("row", new_text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )


def let(name: str, value: str, body: str) -> str:
    """Build SQL for ``body`` with ``name`` bound to ``value``, which is evaluated once however often it is used."""
    return f"transform(array({value}), {name} -> {body})[0]"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize the result of a full-corpus pass, using small Arrow batches and eager shuffle file cleanup."""
    with session_defaults(df.sparkSession, CORPUS_PASS_SETTINGS):
        return stage(df)
