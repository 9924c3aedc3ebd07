"""Custom Python parsers for log formats that a regex cannot parse.

A ``LineParser`` registered via ``with_format`` works anywhere a built-in format does: on tables, files and streams,
and in the full pipeline. Only lines from its own sources are sent to Python, in Arrow batches and without a shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARSE_RESULT_COLUMNS = {"event_no": "INT", "error": "STRING", "reason": "STRING"}
# Flush an output batch at this many rows. Checked after each line, since one line can produce any number of events.
ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class LineParser:
    """A custom parser. ``parse`` takes a stripped line and returns or yields zero or more events as column mappings.

    Events may use the common event columns and any extra ``columns``, declared by name and SQL type. Blank lines and
    comments are never passed to the parser. If it raises an exception or returns a value incompatible with the
    column type, only that line is rejected and all of its events are discarded.
    """

    log_type: str
    parse: Callable[[str], Iterable[Mapping[str, Any]] | None]
    columns: Mapping[str, str] = field(default_factory=dict)


def run_parsers(
    routed_df: DataFrame,
    passthrough_cols: Sequence[str],
    parsers: Mapping[str, LineParser],
    event_columns: Mapping[str, str],
) -> DataFrame:
    """Parse each ``line`` with the parser named in its ``_format`` column.

    ``event_no`` numbers each line's events from 1. A line with no events produces one row with ``event_no`` 0, its
    raw text, a ``reason`` (blank, comment, no_match or parser_error) and the ``error`` message, if any.
    """
    custom_columns = {
        name: sql_type
        for parser in parsers.values()
        for name, sql_type in parser.columns.items()
    }
    result_schema = StructType.fromDDL(
        ", ".join(
            map(
                " ".join,
                {**PARSE_RESULT_COLUMNS, **event_columns, **custom_columns}.items(),
            )
        )
    )
    arrow_type, allowed_columns, parsers = (
        to_arrow_type(result_schema),
        {*event_columns, *custom_columns},
        dict(parsers),
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, n_rows, results = 0, 0, []
            lines = batch["line"].cast(pa.large_binary()).to_pylist()
            for end, (name, line) in enumerate(
                zip(batch["_format"].to_pylist(), lines), start=1
            ):
                results.append(
                    _parse_line(
                        parsers[name],
                        (line or b"").decode(errors="ignore").strip(),
                        allowed_columns,
                    )
                )
                n_rows += len(results[-1])
                if n_rows >= ROWS_PER_BATCH or end == len(batch):
                    yield _build_result_batch(
                        batch[start:end].select(passthrough_cols), results, arrow_type
                    )
                    start, n_rows, results = end, 0, []

    lines_df = routed_df.select(*passthrough_cols, "_format")
    return lines_df.mapInArrow(
        parse_batches, StructType([*lines_df.schema.toNullable()[:-1], *result_schema])
    )


def _parse_line(parser: LineParser, line: str, allowed_columns: set[str]) -> list[dict]:
    if not line or line.startswith("#"):
        return _make_reject_rows("comment" if line else "blank")
    try:
        events = [dict(event) for event in parser.parse(line) or ()]
        if unknown_columns := set().union(*events) - allowed_columns:
            raise KeyError(f"The parser declares no columns {sorted(unknown_columns)}.")
    except (Exception, SystemExit) as error:
        return _make_reject_rows("parser_error", error)
    event_rows = [
        {"log_type": parser.log_type, **event, "event_no": n}
        for n, event in enumerate(events, start=1)
    ]
    return event_rows or _make_reject_rows("no_match")


def _make_reject_rows(reason: str, error: BaseException | None = None) -> list[dict]:
    message = (
        error
        and f"{type(error).__name__}: {error}".encode(
            errors="backslashreplace"
        ).decode()
    )
    return [{"event_no": 0, "reason": reason, "error": message}]


def _build_result_batch(
    lines: pa.RecordBatch, results: list[list[dict]], arrow_type: pa.StructType
) -> pa.RecordBatch:
    def validate_or_reject(result: list[dict]) -> list[dict]:
        try:
            pa.array(result, arrow_type)
        except (pa.ArrowException, TypeError, ValueError, OverflowError) as error:
            return _make_reject_rows("parser_error", error)
        return result

    try:
        rows = pa.array([row for result in results for row in result], arrow_type)
    except (pa.ArrowException, TypeError, ValueError, OverflowError):
        results = [validate_or_reject(result) for result in results]
        rows = pa.array([row for result in results for row in result], arrow_type)
    repeated_lines = lines.take(
        np.repeat(np.arange(len(lines)), [len(result) for result in results])
    )
    columns = dict(
        zip(
            [*lines.schema.names, *arrow_type.names],
            [*repeated_lines.columns, *rows.flatten()],
        )
    )
    return pa.record_batch(
        columns
        | {"line": pc.if_else(columns["reason"].is_valid(), columns["line"], None)}
    )
