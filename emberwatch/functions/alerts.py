"""SQL expressions for alert severities, IDs and formatting.

An alert has ``alert_no``, ``alert_type``, ``severity``, ``ts``, ``source_ip``, and two ordered arrays of
name-value entries, ``details`` and ``context``.
"""

from __future__ import annotations

from emberwatch.functions.text import map_lookup, quote, title_case
from emberwatch.functions.times import format_timestamp

ENTRIES_TYPE = "ARRAY<STRUCT<name: STRING, value: STRING>>"
EMPTY_ENTRIES = f"CAST(array() AS {ENTRIES_TYPE})"

# Alert severities in ascending order, and the mapping from finding severity to alert severity.
SEVERITIES = ("INFO", "WARNING", "CRITICAL")
FINDING_TO_ALERT_SEVERITY = {
    "INFO": "INFO",
    "WARNING": "WARNING",
    "HIGH": "CRITICAL",
    "CRITICAL": "CRITICAL",
}

# Report formatting for alert IDs and null entry values.
ALERT_ID_FORMAT = "ALERT_%06d"
MISSING_VALUE = "None"


def alert_severity(finding_severity: str) -> str:
    """Map a finding severity to an alert severity, defaulting to INFO for unknown values."""
    return map_lookup(finding_severity, FINDING_TO_ALERT_SEVERITY, default="INFO")


def severities_at_or_above(min_severity: str) -> tuple[str, ...]:
    """Return the severities at or above ``min_severity``."""
    if min_severity not in SEVERITIES:
        raise ValueError(
            f"Unknown severity {min_severity!r}; choose from {', '.join(SEVERITIES)}."
        )
    return SEVERITIES[SEVERITIES.index(min_severity) :]


def severity_rank(severity: str) -> str:
    """Return the severity's rank, starting at 1 for the lowest, or 0 if it is unknown."""
    return f"array_position(array({', '.join(map(quote, SEVERITIES))}), {severity})"


def alert_id(alert_no: str = "alert_no") -> str:
    return f"printf({quote(ALERT_ID_FORMAT)}, {alert_no})"


def entry(name: str, value: str) -> str:
    """Build a name-value struct with a literal name."""
    return f"named_struct('name', {quote(name)}, 'value', CAST({value} AS STRING))"


def filter_named_entries(entries: str) -> str:
    """Drop entries with a null name, treating a null array as empty."""
    return (
        f"filter(coalesce({entries}, {EMPTY_ENTRIES}), given -> given.name IS NOT NULL)"
    )


def entries_to_map(entries: str) -> str:
    """Convert entries to an ordered map. Duplicate keys keep their first position and last value."""
    names = f"array_distinct({filter_named_entries(entries)}.name)"
    last_value = (
        f"element_at(filter({entries}, given -> given.name = wanted), -1).value"
    )
    return (
        f"map_from_entries(transform({names}, wanted -> struct(wanted, {last_value})))"
    )


def format_entry_value(value: str) -> str:
    """Format an entry value for reports, replacing null with ``MISSING_VALUE``."""
    return f"coalesce({value}, {quote(MISSING_VALUE)})"


def format_alert_text() -> str:
    """Format an alert as multiline text: heading, ID, time, details and any context."""
    label = title_case("replace(item.name, '_', ' ')")
    value = format_entry_value("item.value")
    return f"""concat_ws('\\n',
        concat('[', severity, '] ', upper(replace(alert_type, '_', ' '))),
        concat('  Alert ID: ', {alert_id()}),
        concat('  Time: ', {format_timestamp("ts")}),
        transform({filter_named_entries("details")}, item -> concat('  ', {label}, ': ', {value})),
        IF(size({filter_named_entries("context")}) > 0, '  Context:', NULL),
        transform({filter_named_entries("context")}, item -> concat('    - ', item.name, ': ', {value})))"""


def format_alert_count(count: str) -> str:
    """Format a pluralized alert count, such as ``1 alert`` or ``2 alerts``."""
    return f"concat({count}, IF({count} = 1, ' alert', ' alerts'))"
