"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` are avoided because they convert through the session
time zone and shift timestamps that fall in a daylight saving gap.
"""

from __future__ import annotations

from datetime import date, datetime

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def timestamp_literal(ts: datetime) -> str:
    return f"TIMESTAMP_NTZ '{ts.isoformat(sep=' ')}'"


def date_literal(day: date) -> str:
    return f"DATE '{day.isoformat()}'"


def to_micros(ts: str) -> str:
    """Convert a timestamp to epoch microseconds (negative before 1970)."""
    return f"(({ts} - {EPOCH}) DIV INTERVAL '0.000001' SECOND)"


def from_micros(micros: str) -> str:
    """Convert epoch microseconds to a timestamp; the inverse of ``to_micros``."""
    return f"({EPOCH} + INTERVAL '0.000001' SECOND * ({micros}))"


def floor_div(value: str, divisor: int | str) -> str:
    """Divide integers and round down, unlike ``DIV``, which truncates towards zero."""
    return f"(({value} - pmod({value}, {divisor})) DIV {divisor})"


def floor_time(ts: str, minutes: int | str) -> str:
    """Round a timestamp down to a multiple of ``minutes`` since the epoch. ``minutes`` may vary by row."""
    remainder = (
        f"pmod({to_micros(ts)}, CAST({minutes} AS BIGINT) * {MICROS_PER_MINUTE})"
    )
    return f"({ts} - INTERVAL '0.000001' SECOND * {remainder})"


def format_iso_timestamp(ts: str) -> str:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss``, appending six-digit microseconds only if they are nonzero."""
    text = f"replace(CAST({ts} AS STRING), ' ', 'T')"
    return f"IF(contains({text}, '.'), rpad({text}, 26, '0'), {text})"


def format_timestamp(ts: str) -> str:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return f"substring_index(CAST({ts} AS STRING), '.', 1)"
