"""Match raw log lines against user-defined regex signatures, ignoring case for ASCII letters only.

With user-supplied patterns and attacker-controlled input, the JVM's backtracking regex engine can hang or overflow
its stack. Matching therefore uses Arrow's RE2, which runs in linear time. Only patterns that RE2 does not support, such
as lookarounds, backreferences and repetition counts above 1,000, fall back to a backtracking engine in the Python
worker, where a timeout or out-of-memory error affects only that line and pattern.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, Row, SparkSession

from emberwatch.workspace import stage

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Larger signature tables are processed in chunks, with one pass over the lines per chunk.
SIGNATURES_PER_PASS = 10_000

# Number of patterns combined into a single alternation to prefilter the lines.
SIGNATURES_PER_SCREEN = 32

# RE2 has no ASCII-only case folding. Non-ASCII code points in both lines and patterns are therefore shifted by this
# offset into unassigned Unicode planes, where characters have no case and ranges keep their order.
CASELESS_SHIFT = 0x40000
NON_ASCII_PATTERN = f"[\x80-{chr(CASELESS_SHIFT - 1)}]"
ESCAPE_PATTERN = r"\\[xpP]\{[^}]*\}|\\[pP]?."

# Timeout for the backtracking engine, per line and pattern.
SECONDS_PER_ATTEMPT = 2.0

INVALID_SIGNATURE_SCHEMA = pa.schema(
    {"signature_id": pa.int64(), "pattern": pa.string(), "problem": pa.string()}
)


def match_signatures(
    lines: DataFrame, signatures: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the signature matches, and the invalid signatures with their ``problem``.

    The matches have one row per line and enabled signature found anywhere in it, with a null ``problem``. A match
    attempt that times out or errors also produces a row, with the reason in ``problem``. The lines are not shuffled.
    """
    enabled = (
        signatures.filter("enabled IS NOT FALSE")
        .select("signature_id", "alert_type", "pattern")
        .toLocalIterator()
    )
    chunk_results = []
    while (
        len(chunk := list(islice(enabled, SIGNATURES_PER_PASS))) == SIGNATURES_PER_PASS
    ):
        chunk_results.append([stage(df) for df in _match_chunk(lines, chunk)])
    matches, invalid_signatures = zip(*chunk_results, _match_chunk(lines, chunk))
    return reduce(DataFrame.union, matches), reduce(DataFrame.union, invalid_signatures)


def _match_chunk(
    lines: DataFrame, signatures: Sequence[Row]
) -> tuple[DataFrame, DataFrame]:
    re2_signatures = []
    backtracking_signatures = []
    invalid_signatures = []
    for signature_id, alert_type, pattern in signatures:
        if (
            pattern
            and not re.search(r"\\[pP]", pattern)
            and _is_re2_compatible(shifted := _shift_pattern(pattern))
        ):
            re2_signatures.append((signature_id, alert_type, shifted))
        elif error := _get_pattern_error(lines.sparkSession, pattern):
            invalid_signatures.append(
                {"signature_id": signature_id, "pattern": pattern, "problem": error}
            )
        else:
            backtracking_signatures.append((signature_id, alert_type, pattern))
    matches = _match_with_re2(lines, re2_signatures).selectExpr(
        "*", "string(NULL) AS problem"
    )
    if backtracking_signatures:
        matches = matches.union(
            stage(_match_with_backtracking(lines, backtracking_signatures))
        )
    return matches, lines.sparkSession.createDataFrame(
        pa.Table.from_pylist(invalid_signatures, INVALID_SIGNATURE_SCHEMA)
    )


def _match_with_re2(
    lines: DataFrame, signatures: Sequence[tuple[int, str, str]]
) -> DataFrame:
    prefilters = []
    for start in range(0, len(signatures), SIGNATURES_PER_SCREEN):
        group = signatures[start : start + SIGNATURES_PER_SCREEN]
        combined_pattern = "|".join(f"(?:{pattern})" for _, _, pattern in group)
        prefilters.append(
            (combined_pattern if _is_re2_compatible(combined_pattern) else "", group)
        )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def filter_by_pattern(batch: pa.RecordBatch, pattern: str) -> pa.RecordBatch:
            return batch.filter(
                pc.match_substring_regex(batch["_shifted"], pattern, ignore_case=True)
            )

        for batch in batches:
            shifted_batch = batch.append_column("_shifted", _shift_lines(batch["line"]))
            for prefilter, group in prefilters:
                candidates = filter_by_pattern(shifted_batch, prefilter)
                for signature_id, alert_type, pattern in group if candidates else ():
                    if matches := filter_by_pattern(candidates, pattern).drop_columns(
                        "_shifted"
                    ):
                        matches = matches.append_column(
                            "signature_id", pa.repeat(signature_id, len(matches))
                        )
                        yield matches.append_column(
                            "alert_type", pa.repeat(alert_type, len(matches))
                        )

    return lines.mapInArrow(
        match_batches, f"{lines.schema.toDDL()}, signature_id BIGINT, alert_type STRING"
    )


def _match_with_backtracking(
    lines: DataFrame, signatures: Sequence[tuple[int, str, str]]
) -> DataFrame:
    timeout_seconds = SECONDS_PER_ATTEMPT

    def search_lines(
        pattern: regex.Pattern, indexed_lines: list[tuple[int, str]]
    ) -> Iterator[tuple[int, str | None]]:
        for index, text in indexed_lines:
            try:
                if pattern.search(text, timeout=timeout_seconds):
                    yield index, None
            except (TimeoutError, MemoryError, regex.error) as error:
                yield index, f"{type(error).__name__}: {error}"

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [
            (signature_id, alert_type, _compile_pattern(pattern))
            for signature_id, alert_type, pattern in signatures
        ]
        for batch in batches:
            raw_lines = enumerate(batch["line"].cast(pa.large_binary()).to_pylist())
            indexed_lines = [
                (index, line.decode(errors="replace"))
                for index, line in raw_lines
                if line is not None
            ]
            for signature_id, alert_type, pattern in compiled:
                if results := dict(search_lines(pattern, indexed_lines)):
                    matches = batch.take(list(results)).append_column(
                        "signature_id", pa.repeat(signature_id, len(results))
                    )
                    matches = matches.append_column(
                        "alert_type", pa.repeat(alert_type, len(results))
                    )
                    yield matches.append_column(
                        "problem", pa.array(results.values(), pa.string())
                    )

    return lines.mapInArrow(
        match_batches,
        f"{lines.schema.toDDL()}, signature_id BIGINT, alert_type STRING, problem STRING",
    )


def _compile_pattern(pattern: str) -> regex.Pattern:
    """Compile with ASCII-only case folding. ASCII mode lacks Unicode properties, so they are expanded to ranges."""

    def expand_escape(escape: re.Match) -> str:
        if escape[0].startswith(r"\x{"):
            return rf"\U{int(escape[0][3:-1], 16):08x}"
        return (
            _expand_unicode_property(escape[0]) if escape[0][1] in "pP" else escape[0]
        )

    def rewrite_token(match: re.Match) -> str:
        expanded = re.sub(ESCAPE_PATTERN, expand_escape, match[0])
        return f"[{expanded}]" if match[0][:2] in (r"\p", r"\P") else expanded

    escapes_and_classes = rf"{ESCAPE_PATTERN}|\[\^?\]?(?:\\.|[^]\\])*\]"
    return regex.compile(
        re.sub(escapes_and_classes, rewrite_token, pattern),
        regex.IGNORECASE | regex.ASCII,
    )


def _expand_unicode_property(unicode_property: str) -> str:
    matches = regex.finditer(
        f"{unicode_property}+", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    return "".join(
        rf"\U{match.start():08x}-\U{match.end() - 1:08x}" for match in matches
    )


def _shift_lines(lines: pa.Array) -> pa.Array:
    is_non_ascii = pc.invert(pc.string_is_ascii(lines)).fill_null(False)
    decoded = (
        line.decode(errors="replace")
        for line in lines.filter(is_non_ascii).cast(pa.large_binary()).to_pylist()
    )
    shifted = [
        re.sub(
            NON_ASCII_PATTERN, lambda match: chr(ord(match[0]) + CASELESS_SHIFT), text
        )
        for text in decoded
    ]
    return pc.replace_with_mask(lines, is_non_ascii, pa.array(shifted, lines.type))


def _shift_pattern(pattern: str) -> str:
    def shift_code_point(match: re.Match) -> str:
        if not match.lastindex:
            return match[0]
        code_point = ord(match[4]) if match[4] else int(match[match.lastindex], 16)
        return (
            chr(code_point + CASELESS_SHIFT)
            if 0x80 <= code_point < CASELESS_SHIFT
            else rf"\x{{{code_point:x}}}"
        )

    escapes = r"\\x([0-9a-fA-F]{2})|\\x\{([0-9a-fA-F]+)\}|\\u([0-9a-fA-F]{4})"
    return re.sub(rf"{escapes}|\\?({NON_ASCII_PATTERN})|\\.", shift_code_point, pattern)


def _is_re2_compatible(pattern: str) -> bool:
    try:
        pc.match_substring_regex(pa.array([""]), pattern, ignore_case=True)
    except pa.ArrowInvalid:
        return False
    return True


def _get_pattern_error(spark: SparkSession, pattern: str | None) -> str | None:
    if not pattern:
        return "The pattern is empty"
    try:
        getattr(spark._jvm, "java.util.regex.Pattern").compile(pattern)
        _compile_pattern(pattern)
    except (IllegalArgumentException, regex.error) as error:
        return str(error).splitlines()[0]
    return None
