"""Timestamp parsing for log lines.

``time_component_exprs`` converts the capture groups of a format's time pattern into the columns ``_year``,
``_within_year`` and ``_offset``. A ``TimestampStrategy`` then adds columns in order, ending with ``_ts``: the event
timestamp, or null if the date or time is invalid.
"""

from __future__ import annotations

from collections.abc import Mapping

TimestampStrategy = Mapping[str, str]

# The default year for dates that omit one, and the month abbreviations those dates use.
DEFAULT_YEAR = 1900
MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

TIME_GROUPS = ("year", "month", "day", "clock", "offset")


def time_component_exprs(groups: str) -> list[str]:
    """Build the input columns for a timestamp strategy from an array of ``TIME_GROUPS``. A missing year stays empty."""
    year, month, day, time_of_day, offset = (
        f"{groups}[{index}]" for index in range(len(TIME_GROUPS))
    )
    month_number = f"IF(length({month}) = 3, string(find_in_set(lower({month}), '{MONTHS}')), {month})"
    return [
        f"nullif({year}, '0000') AS _year",
        f"concat('-', {month_number}, '-', nullif({day}, ''), ' ', {time_of_day}) AS _within_year",
        f"IF({offset} = '', 0, int({offset})) AS _offset",
    ]


def local_time_strategy(default_year: int = DEFAULT_YEAR) -> TimestampStrategy:
    """Return a strategy that keeps local time, ignoring UTC offsets and using ``default_year`` for a missing year."""
    return {"_ts": _timestamp_for_year(f"IF(_year = '', '{default_year:04d}', _year)")}


def utc_time_strategy() -> TimestampStrategy:
    """Return a strategy that normalizes timestamps of all formats to UTC. Requires a ``received_at`` column.

    A UTC offset is applied if present. A missing year is inferred as the one that puts the timestamp closest to
    ``received_at``, so a December line received in January gets the previous year.
    """
    initial_guess = _timestamp_for_year(
        "IF(_year = '', string(year(received_at)), _year)"
    )
    # Only 29 February can be missing from the year of arrival, and then at most one adjacent year is a leap year.
    leap_day = f"coalesce({_timestamp_for_year('year(received_at) - 1')}, {_timestamp_for_year('year(received_at) + 1')})"
    adjacent_year_ts = _timestamp_for_year(
        "year(_guess) + IF(_guess > received_at, -1, 1)"
    )
    adjacent_year_is_closer = (
        "(abs(_rival - received_at), _rival) < (abs(_guess - received_at), _guess)"
    )
    offset = "INTERVAL '1' MINUTE * (_offset DIV 100 * 60 + _offset % 100)"
    return {
        "_guess": f"coalesce({initial_guess}, IF(_year = '', {leap_day}, NULL))",
        "_rival": f"IF(_year = '' AND abs(_guess - received_at) > INTERVAL '180' DAY, {adjacent_year_ts}, NULL)",
        "_ts": f"IF(_rival IS NOT NULL AND {adjacent_year_is_closer}, _rival, _guess) - {offset}",
    }


def _timestamp_for_year(year: str) -> str:
    return f"try_cast(concat({year}, _within_year) AS TIMESTAMP_NTZ)"
