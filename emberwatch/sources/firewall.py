"""Custom log format for firewall lines: a timestamp followed by key=value pairs."""

from __future__ import annotations

from collections.abc import Sequence

from emberwatch.functions.text import words
from emberwatch.sources.formats import LogFormat

# Maps each field name to its key in the log line.
FIELD_KEYS = {
    "ip": "src",
    "target": "dst",
    "action": "action",
    "protocol": "proto",
    "port": "dpt",
}

FIREWALL_TIME = r"(?<year>[0-9]{4})-(?<month>[0-9]{2})-(?<day>[0-9]{2})T(?<clock>[0-9]{2}:[0-9]{2}:[0-9]{2})\z"


def _extract_field(name: str) -> str:
    """Build a SQL expression that extracts a field. Keys may be in any order; a duplicate key uses its last value."""
    if name == "time":
        return "get(line_words, 0)"
    prefix = f"{FIELD_KEYS[name]}="
    last_match = (
        f"try_element_at(filter(line_words, word -> startswith(word, '{prefix}')), -1)"
    )
    return f"substr({last_match}, {len(prefix) + 1})"


def _cut(line: str, fields: Sequence[str]) -> str:
    """Build a SQL array of field values. The one-element transform binds ``line_words`` so the line is split once."""
    return f"transform(array({words(line)}), line_words -> array({', '.join(map(_extract_field, fields))}))[0]"


FIREWALL = LogFormat(
    log_type="firewall",
    fields=("time", *FIELD_KEYS),
    cut=_cut,
    time_layout=FIREWALL_TIME,
    columns={
        "target_ip": "nullif({target}, '')",
        "action": "nullif({action}, '')",
        "protocol": "nullif({protocol}, '')",
        "port": "IF({port} RLIKE '^[0-9]+$', try_cast({port} AS INT), NULL)",
    },
)
