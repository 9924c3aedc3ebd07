"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or folder in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from emberwatch.functions.alerts import ENTRIES_TYPE

SCHEMAS = {
    "log_lines": "line_id BIGINT, source_name STRING, received_at TIMESTAMP_NTZ, line STRING",
    "log_files": """file_id BIGINT, source_name STRING, file_name STRING, modified_at TIMESTAMP_NTZ,
        content BINARY""",
    "log_sources": "source_name STRING, source_order BIGINT, log_type STRING, path STRING, enabled BOOLEAN",
    "security_events": """event_id BIGINT, source_name STRING, received_at TIMESTAMP_NTZ, log_type STRING,
        ts TIMESTAMP_NTZ, source_ip STRING, user_name STRING, action STRING, hostname STRING, port INT,
        auth_type STRING, method STRING, path STRING, status INT, bytes_sent BIGINT, event_code INT,
        description STRING""",
    "incoming_alerts": f"""submission_id BIGINT, alert_type STRING, severity STRING, ts TIMESTAMP_NTZ,
        received_at TIMESTAMP_NTZ, source_ip STRING, description STRING, details {ENTRIES_TYPE},
        context {ENTRIES_TYPE}""",
    "alert_history": f"""alert_no BIGINT, alert_type STRING, severity STRING, ts TIMESTAMP_NTZ,
        source_ip STRING, details {ENTRIES_TYPE}, context {ENTRIES_TYPE}, verdict STRING""",
    "ip_reputation": """entry_id BIGINT, feed STRING, indicator STRING, category STRING, score INT,
        updated_at TIMESTAMP_NTZ, withdrawn BOOLEAN""",
    "incident_labels": """incident_id BIGINT, source_name STRING, source_ip STRING, start_ts TIMESTAMP_NTZ,
        end_ts TIMESTAMP_NTZ, attack_type STRING""",
    "host_inventory": "hostname STRING, host_ip STRING, team STRING",
    "report_archive": """report_id BIGINT, created_at TIMESTAMP_NTZ, report_format STRING, path STRING,
        size_bytes BIGINT""",
    "rule_settings": """setting_id BIGINT, rule_name STRING, source_name STRING, enabled BOOLEAN,
        threshold INT, window_minutes INT, severity STRING""",
    "signatures": "signature_id BIGINT, alert_type STRING, pattern STRING, enabled BOOLEAN",
}

# Per-core input limit for a micro-batch, so that a backlog is processed in restartable increments.
STREAM_BYTES_PER_CORE = 512 * 2**20

# How long a stream tracks processed file names. New files with an older modification time are ignored.
MAX_FILE_AGE_SETTING = "spark.emberwatch.stream.maxFileAge"
DEFAULT_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a reader that processes each file exactly once. By default, Spark only tracks files up to a week old."""
    max_batch_bytes = STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    max_file_age = spark.conf.get(MAX_FILE_AGE_SETTING, DEFAULT_MAX_FILE_AGE)
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=max_file_age
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream. Row order is not guaranteed."""
    # The braces turn the path into a glob, which a file stream requires in order to read a single file.
    return create_file_stream_reader(spark, SCHEMAS[name]).parquet(
        table_path(data_dir, f"{{{name}}}")
    )


def read_lines(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Read ``log_lines`` with enough parallelism for text processing, which costs far more than the scan.

    The table is repartitioned only if its input splits would leave at least half of the cores idle.
    """
    static_lines = read_table(spark, data_dir, "log_lines")
    num_cores = spark.sparkContext.defaultParallelism
    lines = stream_table(spark, data_dir, "log_lines") if streaming else static_lines
    return (
        lines.repartition(num_cores, "line_id")
        if 2 * static_lines.rdd.getNumPartitions() <= num_cores
        else lines
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any query plan."""
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")
