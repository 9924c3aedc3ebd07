"""Log formats, defined as regex patterns and column expressions so that parsing stays in the JVM.

To add a format, define a ``LogFormat`` and pass ``with_format(name, your_format)`` to any job that accepts
``formats``. See ``emberwatch.sources.firewall`` for an example. For formats that a regex cannot parse, use a
``LineParser`` with custom Python code instead.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from types import MappingProxyType

from emberwatch.functions.text import extract_groups, map_lookup
from emberwatch.sources.line_parsers import LineParser

# Line and timestamp patterns for the built-in formats. Any text after a match is ignored.
WEB_LINE = (
    r"(?<ip>[0-9.]+)\s+[\w.-]+\s+(?<user>[\w.-]+)\s+\[(?<time>[^\]]+)\]\s+"
    r'"\s*+(?<method>[^"\s]*+)\s*+(?<path>[^"\s]*+)[^"]*"\s+(?<status>[0-9]+)\s+(?<size>[0-9]+|-)'
)
SSH_LINE = (
    r"(?<time>\w+\s+[0-9]+\s+[0-9:]+)\s+(?<host>\S+)\s+sshd\[[0-9]+\]:\s+"
    r"(?:Failed password for (?:invalid user )?|Accepted (?<method>\S+) for )"
    r"(?<user>\S+) from (?<ip>[0-9.]+) port (?<port>[0-9]+)"
)
WINDOWS_LINE = r'(?<time>[0-9-]+\s+[0-9:]+),(?<code>[0-9]+),"(?<text>[^"]+)",(?<ip>[0-9.]+),(?<user>\S+)'

# Each built-in line pattern, paired with a separator character that can only appear in its last field.
LINE_LAYOUTS = {
    "apache": (WEB_LINE, '"'),
    "ssh": (SSH_LINE, " "),
    "windows": (WINDOWS_LINE, '"'),
}

TIME_OF_DAY = r"(?<clock>[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})(?!\S)"
WEB_TIME = (
    r"(?<day>[0-9]{1,2})/(?<month>[A-Za-z]{3})/(?<year>[0-9]{4}):"
    + TIME_OF_DAY
    + r"(?:\s+(?<offset>[+-][0-9]{4})(?!\S))?"
)
SSH_TIME = r"(?<month>[A-Za-z]{3})\s+(?<day>[0-9]{1,2})\s+" + TIME_OF_DAY
WINDOWS_TIME = (
    r"(?<year>[0-9]{4})-(?<month>[0-9]{1,2})-(?<day>[0-9]{1,2})\s+" + TIME_OF_DAY
)

# Maps Windows security event codes to action names.
WINDOWS_ACTIONS = {
    4624: "successful_login",
    4625: "failed_login",
    4688: "process_creation",
    4697: "service_installed",
}


@dataclass(frozen=True)
class LogFormat:
    """Defines how to parse one type of log line into an event.

    ``cut(line, fields)`` returns a SQL expression that extracts ``fields`` as an array. The fields must include
    ``time`` and ``ip``; a line matches the format when both are non-empty. ``time_layout`` is a regex for ``time``
    with the named groups month, day and clock, plus year and offset if the format has them. ``columns`` maps
    the remaining event columns to SQL expressions with ``{field}`` placeholders.
    """

    log_type: str
    fields: Sequence[str]
    cut: Callable[[str, Sequence[str]], str]
    time_layout: str
    columns: Mapping[str, str]


def make_regex_extractor(
    pattern: str, separator: str
) -> Callable[[str, Sequence[str]], str]:
    """Build an extractor for the pattern's named groups. Only the last field may contain ``separator``."""
    return lambda line, fields: extract_groups(line, pattern, fields, separator)


APACHE = LogFormat(
    log_type="apache_access",
    fields=("ip", "user", "method", "path", "status", "size", "time"),
    cut=make_regex_extractor(*LINE_LAYOUTS["apache"]),
    time_layout=WEB_TIME,
    columns={
        "user_name": "nullif({user}, '-')",
        "method": "IF({method} = '', 'UNKNOWN', {method})",
        "path": "IF({path} = '', '/', {path})",
        "status": "try_cast({status} AS INT)",
        "bytes_sent": "IF({size} = '-', 0L, try_cast({size} AS BIGINT))",
    },
)

SSH = LogFormat(
    log_type="ssh_auth",
    fields=("host", "method", "user", "ip", "port", "time"),
    cut=make_regex_extractor(*LINE_LAYOUTS["ssh"]),
    time_layout=SSH_TIME,
    columns={
        "user_name": "{user}",
        "action": "IF({method} = '', 'failed_login', 'accepted_login')",
        "hostname": "{host}",
        "port": "try_cast({port} AS INT)",
        "auth_type": "nullif({method}, '')",
    },
)

WINDOWS = LogFormat(
    log_type="windows_event",
    fields=("time", "code", "text", "ip", "user"),
    cut=make_regex_extractor(*LINE_LAYOUTS["windows"]),
    time_layout=WINDOWS_TIME,
    columns={
        "user_name": "{user}",
        "action": map_lookup(
            "try_cast({code} AS INT)", WINDOWS_ACTIONS, default="unknown"
        ),
        "event_code": "try_cast({code} AS INT)",
        "description": "{text}",
    },
)

Formats = Mapping[str, LogFormat | LineParser]

BUILT_IN_FORMATS: Formats = MappingProxyType(
    {"apache": APACHE, "ssh": SSH, "windows": WINDOWS}
)


@dataclass(frozen=True)
class LeniencyOptions:
    """Options that let the built-in formats accept non-standard lines.

    Covers IPv6 addresses, SSH failures written as "for user NAME", and unquoted Windows descriptions.
    """

    allow_ipv6: bool = False
    allow_user_prefix: bool = False
    allow_unquoted: bool = False
    commas_in_unquoted: bool = True

    def applied_to(self, formats: Formats = BUILT_IN_FORMATS) -> Formats:
        """Return a copy of ``formats`` with these options applied to its built-in formats."""
        lenient_formats = dict(formats)
        for name, (pattern, separator) in LINE_LAYOUTS.items():
            if (
                formats.get(name) is BUILT_IN_FORMATS[name]
                and (lenient_pattern := self._widen(pattern)) != pattern
            ):
                lenient_formats[name] = replace(
                    formats[name], cut=make_regex_extractor(lenient_pattern, separator)
                )
        return MappingProxyType(lenient_formats)

    def _widen(self, pattern: str) -> str:
        if self.allow_ipv6:
            pattern = pattern.replace("(?<ip>", "(?<ip>[0-9a-fA-F]*:[0-9a-fA-F:.]+|")
        if self.allow_user_prefix:
            pattern = pattern.replace("(?:invalid user )?", "(?:invalid user |user )?")
        if self.allow_unquoted:
            unquoted_pattern = '[^"]+' if self.commas_in_unquoted else '[^",]+'
            pattern = pattern.replace(
                '"(?<text>[^"]+)"',
                f'"?(?<text>(?<=")[^"]+(?=")|(?<=,){unquoted_pattern}(?=,))"?',
            )
        return pattern


def with_format(
    name: str, log_format: LogFormat | LineParser, formats: Formats = BUILT_IN_FORMATS
) -> Formats:
    """Return a copy of ``formats`` with ``log_format`` registered as ``name``, the log type in its sources' config."""
    if name.lower() in formats:
        raise ValueError(f"The log type {name!r} is already registered.")
    return MappingProxyType({**formats, name.lower(): log_format})


def get_format(
    name: str, formats: Formats = BUILT_IN_FORMATS
) -> LogFormat | LineParser:
    """Look up a registered format by log type name (case-insensitive)."""
    if name.lower() not in formats:
        raise ValueError(
            f"Unknown log type {name!r}; choose from {', '.join(formats)}."
        )
    return formats[name.lower()]
