"""Parse raw lines into typed events, handling all sources and formats in one scan without a shuffle.

Input lines must have ``source_name`` and ``line`` columns; any other columns are passed through. Sources use the
schema of the ``log_sources`` table.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from emberwatch.functions.text import extract_groups, quote, unicode_pattern
from emberwatch.operators.joins import LookupTable
from emberwatch.sources.clocks import (
    TIME_GROUPS,
    TimestampStrategy,
    time_component_exprs,
    local_time_strategy,
)
from emberwatch.sources.formats import BUILT_IN_FORMATS, Formats, LogFormat, get_format
from emberwatch.sources.line_parsers import LineParser, run_parsers
from emberwatch.sources.tables import read_lines, read_table

# Columns shared by the built-in formats. A format leaves unused columns null and may add its own.
EVENT_COLUMNS = {
    "log_type": "STRING",
    "ts": "TIMESTAMP_NTZ",
    "source_ip": "STRING",
    "user_name": "STRING",
    "action": "STRING",
    "hostname": "STRING",
    "port": "INT",
    "auth_type": "STRING",
    "method": "STRING",
    "path": "STRING",
    "status": "INT",
    "bytes_sent": "BIGINT",
    "event_code": "INT",
    "description": "STRING",
}


def route_sources(
    sources_df: DataFrame, formats: Formats = BUILT_IN_FORMATS
) -> DataFrame:
    """Add each source's ``log_format`` and a ``problem`` column with the reason to skip it, if any."""
    return sources_df.selectExpr(
        "*",
        "lower(log_type) AS log_format",
        f"""CASE WHEN NOT enabled THEN 'disabled'
                 WHEN coalesce(path, '') = '' OR coalesce(log_type, '') = '' THEN 'incomplete'
                 WHEN lower(log_type) NOT IN ({", ".join(map(quote, formats))}) THEN 'unknown_type'
            END AS problem""",
    )


def parse_lines(
    lines_df: DataFrame,
    sources_df: DataFrame,
    formats: Formats = BUILT_IN_FORMATS,
    clock: TimestampStrategy | None = None,
) -> DataFrame:
    """Parse each line using its source's format.

    Successfully parsed lines have the event columns set and null ``line`` and ``reason``. Rejected lines keep their
    raw text and get the first applicable reason: unknown_source, inactive_source, unknown_type, blank, comment,
    no_match or bad_timestamp. If ``formats`` includes a ``LineParser``, the columns from ``run_parsers`` are added.
    """
    routes_df = route_sources(sources_df, formats).selectExpr(
        "source_name",
        "IF(problem IS NULL, log_format, NULL) AS _format",
        "IF(problem IN ('disabled', 'incomplete'), 'inactive_source', problem) AS _problem",
    )
    routed_df = LookupTable(routes_df).join_to(
        lines_df, ["source_name"], "left", spread_by=lines_df.columns
    )
    return _parse(routed_df, lines_df.columns, formats, clock)


def read_parsed_lines(
    spark: SparkSession,
    data_dir: str,
    clock: TimestampStrategy | None = None,
    formats: Formats = BUILT_IN_FORMATS,
) -> DataFrame:
    """Run ``parse_lines`` on the ``log_lines`` and ``log_sources`` tables in ``data_dir``."""
    return parse_lines(
        read_lines(spark, data_dir),
        read_table(spark, data_dir, "log_sources"),
        formats,
        clock,
    )


def parse_as(
    lines_df: DataFrame,
    log_type: str,
    formats: Formats = BUILT_IN_FORMATS,
    clock: TimestampStrategy | None = None,
) -> DataFrame:
    """Like ``parse_lines``, but parse every line as the given log type."""
    selected_formats = {log_type: get_format(log_type, formats)}
    routed_df = lines_df.selectExpr(
        "*", f"{quote(log_type)} AS _format", "string(NULL) AS _problem"
    )
    return _parse(routed_df, lines_df.columns, selected_formats, clock)


def filter_lines_by_type(
    lines_df: DataFrame, sources_df: DataFrame, log_type: str
) -> DataFrame:
    """Return the lines from all sources configured with ``log_type``, including disabled sources."""
    matching_sources_df = sources_df.filter(
        f"lower(log_type) = {quote(log_type.lower())}"
    ).select("source_name")
    return LookupTable(matching_sources_df).join_to(
        lines_df, ["source_name"], "left_semi", spread_by=lines_df.columns
    )


def select_events(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed events."""
    return parsed_df.filter("reason IS NULL").drop("reason", "line")


def select_rejects(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines, each with its ``reason``."""
    return parsed_df.filter("reason IS NOT NULL").select(
        parsed_df.columns[: parsed_df.columns.index("reason") + 1]
    )


def _parse(
    routed_df: DataFrame,
    passthrough_cols: list[str],
    formats: Formats,
    clock: TimestampStrategy | None,
) -> DataFrame:
    """Parse ``LineParser`` formats in Python and all other formats in the JVM."""
    python_parsers = {
        name: fmt for name, fmt in formats.items() if isinstance(fmt, LineParser)
    }
    if not python_parsers:
        return _parse_declarative_formats(routed_df, passthrough_cols, formats, clock)
    declarative_formats = {
        name: fmt for name, fmt in formats.items() if name not in python_parsers
    } or BUILT_IN_FORMATS
    uses_python = (
        f"coalesce(_format IN ({', '.join(map(quote, python_parsers))}), false)"
    )
    jvm_parsed_df = _parse_declarative_formats(
        routed_df.filter(f"NOT {uses_python}"),
        passthrough_cols,
        declarative_formats,
        clock,
    )
    return run_parsers(
        routed_df.filter(uses_python), passthrough_cols, python_parsers, EVENT_COLUMNS
    ).unionByName(
        jvm_parsed_df.selectExpr("*", "int(reason IS NULL) AS event_no"),
        allowMissingColumns=True,
    )


def _parse_declarative_formats(
    routed_df: DataFrame,
    passthrough_cols: list[str],
    formats: Formats,
    clock: TimestampStrategy | None,
) -> DataFrame:
    """Extract fields by ``_format``, parse timestamps and cast event columns, skipping lines with a ``_problem``."""
    content_pattern, comment_pattern = unicode_pattern(r"\A\s*+[^#]"), unicode_pattern(
        r"\A\s*+#"
    )
    skip_reason_expr = f"""CASE WHEN _format IS NULL THEN coalesce(_problem, 'unknown_source')
                       WHEN line RLIKE {content_pattern} THEN NULL
                       WHEN line RLIKE {comment_pattern} THEN 'comment' ELSE 'blank' END"""
    fields_expr = _build_format_case_expr(
        formats, "_format", lambda log_format: log_format.cut("line", log_format.fields)
    )

    df = _evaluate_once(routed_df, "_skipped", skip_reason_expr)
    df = _evaluate_once(df, "_fields", f"IF(_skipped IS NULL, {fields_expr}, NULL)")
    df = _evaluate_once(
        df,
        "_time",
        _build_format_case_expr(formats, "_format", _build_time_groups_expr),
    )
    df = df.selectExpr("*", *time_component_exprs("_time"))
    for name, expression in (clock or local_time_strategy()).items():
        df = _evaluate_once(df, name, expression)
    return df.selectExpr("*", "IF(_ts IS NULL, NULL, _format) AS _accepted").selectExpr(
        *(
            "IF(_ts IS NULL, line, NULL) AS line" if name == "line" else name
            for name in passthrough_cols
        ),
        """coalesce(_skipped, CASE WHEN _time IS NULL THEN 'no_match'
                                   WHEN _ts IS NULL THEN 'bad_timestamp' END) AS reason""",
        *(
            _build_event_column_expr(formats, name)
            for name in _event_column_names(formats)
        ),
    )


def _build_time_groups_expr(log_format: LogFormat) -> str:
    """Build an expression for the timestamp's regex groups, which is null if the line does not match the format."""
    groups_expr = extract_groups(
        "{time}", log_format.time_layout, TIME_GROUPS, separator=" "
    )
    return f"IF({{time}} != '' AND {{ip}} != '', {groups_expr}, NULL)"


def _event_column_names(formats: Formats) -> list[str]:
    format_columns = (
        name for log_format in formats.values() for name in log_format.columns
    )
    return list(dict.fromkeys([*EVENT_COLUMNS, *format_columns]))


def _build_event_column_expr(formats: Formats, name: str) -> str:
    formats_with_column = {
        type_name: fmt
        for type_name, fmt in formats.items()
        if name in _get_column_exprs(fmt)
    }
    value = (
        _build_format_case_expr(
            formats_with_column,
            "_accepted",
            lambda log_format: _get_column_exprs(log_format)[name],
        )
        if formats_with_column
        else "NULL"
    )
    return (
        f"CAST({value} AS {EVENT_COLUMNS[name]}) AS {name}"
        if name in EVENT_COLUMNS
        else f"{value} AS {name}"
    )


def _get_column_exprs(log_format: LogFormat) -> dict[str, str]:
    return {
        "log_type": quote(log_format.log_type),
        "ts": "_ts",
        "source_ip": "{ip}",
        **log_format.columns,
    }


def _build_format_case_expr(
    formats: Formats, format_column: str, build_expr: Callable[[LogFormat], str]
) -> str:
    """Build a CASE expression that selects the expression for the format named in ``format_column``."""
    cases = (
        f"WHEN {quote(name)} THEN {_substitute_fields(build_expr(fmt), fmt)}"
        for name, fmt in formats.items()
    )
    return f"CASE {format_column} {' '.join(cases)} END"


def _substitute_fields(expression: str, log_format: LogFormat) -> str:
    """Replace each ``{field}`` placeholder with a lookup into the ``_fields`` array."""
    field_exprs = {
        f"{{{name}}}": f"get(_fields, {index})"
        for index, name in enumerate(log_format.fields)
    }
    return re.sub(
        r"\{\w+\}", lambda match: field_exprs.get(match[0], match[0]), expression
    )


def _evaluate_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column via a single-row generator so that it is evaluated only once per row.

    Catalyst would inline a projected expression into every filter that references it, running the
    regex many times per line. It does not inline through a generator.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")
