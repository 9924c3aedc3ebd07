"""Custom Python parser for SSH logs in which the logger collapses repeated messages into one line."""

from __future__ import annotations

import re
import sys
from datetime import datetime

from pyspark import cloudpickle

from emberwatch.sources.clocks import DEFAULT_YEAR, MONTHS
from emberwatch.sources.formats import SSH_LINE, SSH_TIME
from emberwatch.sources.line_parsers import LineParser

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOGIN, TIME = (
    re.compile(pattern.replace("(?<", "(?P<")) for pattern in (SSH_LINE, SSH_TIME)
)
FOLDED_LINE_PATTERN = re.compile(
    r"(?s)((?:\S++\s++){4}sshd\[[0-9]+\]:\s++)said ([1-9][0-9]{0,3}) times: \[ (.*)\]"
)
MONTH_NUMBERS = {name: number for number, name in enumerate(MONTHS.split(","), start=1)}


def parse_folded_ssh(line: str) -> list[dict]:
    """Parse a login line, expanding ``said N times: [ MESSAGE]`` into N events. Raises on an invalid timestamp."""
    repeat_match = FOLDED_LINE_PATTERN.fullmatch(line)
    if not (
        login := LOGIN.match(
            repeat_match[1] + repeat_match[3] if repeat_match else line
        )
    ):
        return []
    port = int(login["port"].lstrip("0")[:11] or 0)
    event = {
        "ts": _time(login["time"]),
        "hostname": login["host"],
        "user_name": login["user"],
        "source_ip": login["ip"],
        "port": port if port < 2**31 else None,
        "action": "accepted_login" if login["method"] else "failed_login",
        "auth_type": login["method"],
    }
    return [event] * (int(repeat_match[2]) if repeat_match else 1)


def _time(raw_timestamp: str) -> datetime:
    parts = TIME.fullmatch(raw_timestamp)
    if not parts or parts["month"].lower() not in MONTH_NUMBERS:
        raise ValueError(f"{raw_timestamp!r} is not a time.")
    day_and_time = map(int, [parts["day"], *parts["clock"].split(":")])
    return datetime(DEFAULT_YEAR, MONTH_NUMBERS[parts["month"].lower()], *day_and_time)


FOLDED_SSH = LineParser("ssh_auth", parse_folded_ssh)
