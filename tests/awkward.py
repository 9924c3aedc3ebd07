"""Generate small input tables that cover edge cases.

All data is synthetic, including the accounts, the attacks and the deliberately corrupted text. It is skewed:
one IP address accounts for over a third of the rows. Timestamps cluster around window boundaries, a
daylight saving time gap, a year boundary, a leap day and the Unix epoch.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from tests.support import Record

HOT_IP = "10.0.0.1"
ADDRESSES = [f"10.0.{n % 3}.{n}" for n in range(2, 40)]
EDGE_CASE_ADDRESSES = [
    None,
    "",
    " 10.0.0.1",
    "10.0.0.01",
    "10.0.0.256",
    "2001:db8::1",
    "10.0.0.1\n",
    "255.255.255.255",
]
ACCOUNTS = [
    "root",
    "Root",
    "ann",
    "žofie",
    "森",
    "",
    None,
    *(f"user{n}" for n in range(14)),
]
HOSTS = [f"host{n}" for n in range(30)]
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 1, 50),
    datetime(2024, 3, 10, 2, 55),
    datetime(2024, 2, 28, 23, 55),
    datetime(2024, 2, 18, 23, 55),
    datetime(2024, 2, 11, 23, 55),
    datetime(2023, 12, 31, 23, 55),
    datetime(2023, 11, 30, 23, 55),
    datetime(1969, 12, 31, 23, 55),
]
SOURCES = [
    ("web", 3, "Apache", "in/web", True),
    ("shop/eu %20é", 9, "apache", "in/shop", None),
    ("gate", 2, "ssh", "in/gate", True),
    ("007", 1, "SSH", "in/007", True),
    ("", 4, "windows", "in/desk", True),
    ("wall", 5, "FireWall", "in/wall", True),
    ("off", 6, "ssh", "in/off", False),
    ("nowhere", 7, "apache", "", True),
    ("untyped", 8, None, "in/untyped", True),
    ("silent", 10, "ssh", "in/silent", True),
    ("garbled", 11, "windows", "in/garbled", True),
]
ENTRY_NAMES = [
    "event_count",
    "http5xx_share",
    "sensorID",
    "sensorid",
    "a.b`c",
    'q"x,y',
    "über_größe",
    "",
    None,
]
ENTRY_VALUES = [
    "7",
    "",
    None,
    " padded ",
    'say "hi", \\ bye',
    "two\nlines",
    "cr\r\nlf\r",
    "深夜 😀",
    "${x}",
    "#",
]


def make_edge_case_tables(seed: int = 5) -> dict[str, list]:
    rng = Random(seed)
    return {
        "log_sources": SOURCES,
        "log_lines": _make_log_lines(rng) + _make_port_scan_lines(Random(seed)),
        "log_files": _make_log_files(rng),
        "security_events": _events(rng),
        "incoming_alerts": _make_submissions(rng),
        "alert_history": _make_alert_history(rng),
        "ip_reputation": _make_reputation_rows(rng),
        "incident_labels": _make_incidents(rng),
        "host_inventory": [
            (host, rng.choice([None, *ADDRESSES]), rng.choice(["ops", None]))
            for host in HOSTS[3:]
        ],
        "report_archive": [
            (
                n,
                datetime(2023, 3, 12)
                + timedelta(hours=12 * n, microseconds=-(n % 3 == 0)),
                "csv",
                "r",
                None,
            )
            for n in range(-6, 6)
        ],
        "rule_settings": [
            (1, "brute_force", None, None, None, None, None),
            (2, "brute_force", "gate", True, 0, 7, "INFO"),
            (3, "port_scan", None, True, 3, 90, None),
            (4, "http_errors", "web", True, None, 2_000_000_000, None),
            (5, "http_errors", "all", True, 0, 1, None),
            (6, "http_errors", None, True, 1, 0, None),
            (7, "brute_force", None, True, -1, 5, None),
            (8, "brute_force", None, False, 1, 5, None),
            (9, "Brute_Force", None, True, 1, 5, None),
            (10, "brute_force", "", True, 1, 1440, "HIGH"),
        ],
        "signatures": [
            (1, "injection", r"union(%20|\+)select", True),
            (2, "root", r"^\w+ +\d+ .* FOR root from", None),
            (3, "quote's", r"'|\$\{", True),
            (4, "ending", r"ssh2$", True),
            (5, "off", "GET", False),
            (6, "broken", "(unclosed[", True),
            (7, "empty", "", True),
            (8, "missing", None, True),
        ],
    }


def _time(rng: Random) -> datetime:
    """Return a random timestamp on or just off a coarse grid, so that ties and exact gaps are common."""
    base_ts = rng.choice([*EDGE_CASE_TIMESTAMPS[:2] * 3, *EDGE_CASE_TIMESTAMPS])
    seconds = rng.choice(
        [30 * rng.randrange(21), 30 * rng.randrange(21), 300 * rng.randrange(40)]
    )
    return base_ts + timedelta(
        seconds=seconds, microseconds=rng.choice([0, 0, 0, 0, 1, -1, 500_000])
    )


def _random_arrival_time(rng: Random, ts: datetime) -> datetime:
    delay = rng.choice([0, 0, 1, 2.5, 300, 300.000001, 3600, 3601, -300, -301, 200_000])
    return ts + timedelta(seconds=delay)


def _random_address(rng: Random) -> str | None:
    return rng.choice(
        rng.choices([[HOT_IP], ADDRESSES, EDGE_CASE_ADDRESSES], [5, 4, 1])[0]
    )


def _events(rng: Random) -> list[Record]:
    rows = []
    for _ in range(5000):
        row = {
            "ts": _time(rng),
            "source_ip": _random_address(rng),
            "user_name": rng.choice(ACCOUNTS),
        }
        if rng.random() < 0.5:
            row |= {
                "source_name": rng.choice(["web", "web", "web", "shop/eu %20é"]),
                "log_type": "apache_access",
                "status": rng.choice(
                    [200, 399, 400, 403, 404, 404, 404, 599, 600, 0, None]
                ),
                "path": rng.choice(
                    ["/", "/a", "/a?x=1", "/a?y", "/A", "?", "", "/é", None]
                ),
                "bytes_sent": rng.choice([0, 10, 2**40, None]),
            }
        else:
            row |= {
                "source_name": rng.choice(
                    ["gate", "gate", "gate", "007", "", "stranger"]
                ),
                "log_type": rng.choice(["ssh_auth", "windows_event"]),
                "action": rng.choice(
                    [
                        *["failed_login"] * 6,
                        "accepted_login",
                        "successful_login",
                        "FAILED_LOGIN",
                    ]
                ),
                "hostname": rng.choice([*HOSTS, None]),
                "port": rng.choice([rng.randrange(200), rng.randrange(200), None]),
                "status": rng.choice([*[None] * 30, 403]),
            }
        rows.append(row)
    base_event = {
        "source_name": "web",
        "log_type": "apache_access",
        "ts": EDGE_CASE_TIMESTAMPS[1],
        "status": 503,
        "path": "/a",
    }
    rows += [{**base_event, "source_ip": f"10.9.0.{n}"} for n in range(120)]
    rows += [
        {
            **base_event,
            "source_ip": f"10.9.0.{n % 2}",
            "status": 404,
            "path": f"/{n // 3}",
        }
        for n in range(101)
    ]
    rows.append({**base_event, "source_name": "single", "source_ip": HOT_IP})
    rows += [
        {**base_event, "source_name": "steady", "source_ip": HOT_IP, "ts": ts}
        for ts in EDGE_CASE_TIMESTAMPS
    ]
    for event_id, row in zip(rng.sample(range(-10, 10**6), len(rows)), rows):
        row |= {
            "event_id": event_id,
            "received_at": _random_arrival_time(rng, row["ts"]),
        }
    for row in rng.sample(rows[:5000], 100):
        row["ts"] = None
    return rows + rng.choices(rows[:5000], k=200) + [rows[0]] * 50


def _line(rng: Random, log_type: str, ts: datetime) -> str | None:
    ip = rng.choice([HOT_IP, HOT_IP, HOT_IP, "1..2", *ADDRESSES[:2]])
    user = rng.choice(["root", "-", "žofie", "a.b-c"])
    number = rng.choice(
        [*(str(rng.randrange(500)) for _ in range(8)), "0004625", "9" * 12, "9" * 25]
    )
    if log_type == "apache":
        utc_offset = rng.choice(
            [" +0000", " -0130", " +9999", " +01:00", "", "  +0200 x", ' "q"']
        )
        request = rng.choice(
            [
                "GET /a?q=1+UNION+select HTTP/1.1",
                "",
                " ",
                "GET",
                "\tPUT  /${x}'",
                "GET\x1f/b",
            ]
        )
        line = f'{ip} - {user} [{ts:%d/%b/%Y:%H:%M:%S}{utc_offset}] "{request}" {number} {rng.choice([number, "-"])}'
    elif log_type == "ssh":
        message = rng.choice(
            [
                *["Failed password for"] * 4,
                "Failed password for invalid user",
                "Accepted key for",
            ]
        )
        line = f"{ts:%b} {ts.day:2d} {ts:%H:%M:%S} box sshd[7]: {message} {user} from {ip} port {number} ssh2"
    elif log_type == "windows":
        event_code = rng.choice(["4625", "4625", "4624", "4688", "4697", number])
        description = rng.choice(
            ['"Sign-in, refused"', '"Sign-in"', '" "', '""', "unquoted"]
        )
        line = (
            f"{ts:%Y-%m-%d %H:%M:%S},{event_code},{description},{ip},{user}"
            + rng.choice(["", ',"x",y z'])
        )
    else:
        pairs = [
            f"src={ip}",
            "src=",
            "dst=a=b",
            "action=deny",
            "xsrc=1",
            "SRC=2",
            "proto",
            f"dpt={number}",
            "dpt=+1",
        ]
        line = " ".join([f"{ts:%Y-%m-%dT%H:%M:%S}", *rng.sample(pairs, 5)])
    if rng.random() < 0.7:
        return line
    corrupted_lines = [
        None,
        "",
        " \t",
        f" # {line}",
        line[: rng.randrange(len(line))],
        line.upper(),
        f"\xa0\t{line} ",
    ]
    corrupted_lines += [
        f"\N{ZERO WIDTH NO-BREAK SPACE}{line}",
        f"{line}\x00\x1b[0m\N{RIGHT-TO-LEFT OVERRIDE}😀\\",
    ]
    replacements = [
        (":00", ":60"),
        (":0", ":"),
        ("23:", "24:"),
        ("Mar", "mAR"),
        ("Mar", "Mrz"),
        ("Feb", "Apr"),
    ]
    replacements += [
        ("Dec", "Nov"),
        ("-12-", "-13-"),
        ("-03-", "-3-"),
        ("-03-", "-003-"),
        (" ", "\N{IDEOGRAPHIC SPACE}"),
    ]
    return rng.choice(
        corrupted_lines + [line.replace(old, new, 1) for old, new in replacements]
    )


def _get_actual_log_types() -> dict[str, str]:
    """Return the log type each source actually emits, which may differ from its configured type."""
    log_types = {
        name: (log_type or "ssh").lower()
        for name, _, log_type, _, _ in SOURCES
        if name != "silent"
    }
    return log_types | {"garbled": "ssh", "unlisted": "apache"}


def _make_log_lines(rng: Random) -> list[tuple]:
    log_types, rows = _get_actual_log_types(), []
    for line_id in rng.sample(range(10**6), 5000):
        source = rng.choice([*log_types, *["gate", "007"] * 5, "web", ""])
        ts = _time(rng)
        received_at = _random_arrival_time(rng, ts) + timedelta(
            days=rng.choice([*[0] * 30, 183, 800])
        )
        rows.append((line_id, source, received_at, _line(rng, log_types[source], ts)))
    return rows


def _make_port_scan_lines(rng: Random) -> list[tuple]:
    """Generate firewall lines from a few addresses, some with just enough distinct ports to count as a scan."""
    rows = []
    for line_id in range(10**6, 10**6 + 500):
        ts = rng.choice(EDGE_CASE_TIMESTAMPS[1::6])
        action = rng.choice(["allow", "ALLOW", "deny", ""])
        pairs = f"action={action} src={rng.choice('abc')} dst={rng.choice(ADDRESSES)} dpt={rng.randrange(75)}"
        rows.append(
            (
                line_id,
                "wall",
                EDGE_CASE_TIMESTAMPS[0],
                f"{ts:%Y-%m-%dT%H:%M:%S} {pairs}",
            )
        )
    return rows


def _make_log_files(rng: Random) -> list[tuple]:
    log_types, rows = _get_actual_log_types(), []
    line_endings = [b"\n", b"\n", b"\r\n", b"\r", b"\n\r"]
    line_endings += [
        b"\r\xff\n",
        b"\xe2\x82\n",
        b"\x0c\xe2\x80\xa8",
        b"\xef\xbf\xbd~1\n",
    ]
    for file_id in range(60):
        source = rng.choice(list(log_types))
        lines = [
            _line(rng, log_types[source], _time(rng)) or ""
            for _ in range(rng.choice([0, 1, 30, 30]))
        ]
        content = b"".join(
            line.encode() + rng.choice(line_endings) for line in lines
        ).removesuffix(b"\n")
        rows.append(
            (
                file_id,
                source,
                "same name.log",
                EDGE_CASE_TIMESTAMPS[0],
                None if file_id % 15 == 0 else content,
            )
        )
    return rows


def _make_entries(rng: Random) -> list[Record] | None:
    if rng.random() < 0.1:
        return None
    names = rng.choices(ENTRY_NAMES, k=rng.randrange(5))
    return [{"name": name, "value": rng.choice(ENTRY_VALUES)} for name in names]


def _make_submissions(rng: Random) -> list[Record]:
    rows = []
    for submission_id in rng.sample(range(10**6), 900):
        ts = _time(rng) + timedelta(days=rng.choice([0, 0, 0, 1]))
        rows.append(
            {
                "submission_id": submission_id,
                "alert_type": rng.choice([*["scan"] * 8, "Scan", "", None]),
                "severity": rng.choice(
                    ["INFO", "WARNING", "HIGH", "CRITICAL", "high", " HIGH", None]
                ),
                "ts": None if rng.random() < 0.03 else ts,
                "received_at": _random_arrival_time(rng, ts),
                "source_ip": _random_address(rng),
                "description": rng.choice(ENTRY_VALUES),
                "details": _make_entries(rng),
                "context": _make_entries(rng),
            }
        )
    return rows


def _make_alert_history(rng: Random) -> list[Record]:
    rows = [
        {
            "alert_no": alert_no,
            "alert_type": rng.choice(["scan", "Scan", "bad_login", "c2, beacon"]),
            "severity": rng.choice(["INFO", "WARNING", "CRITICAL", "warning"]),
            "ts": _time(rng),
            "source_ip": _random_address(rng),
            "details": _make_entries(rng),
            "context": _make_entries(rng),
            "verdict": rng.choice(["true_positive", "false_positive", "unsure", None]),
        }
        for alert_no in rng.sample(range(2, 1_500_000), 300)
    ]
    return [
        *rows,
        {
            "alert_no": 1,
            "alert_type": "lone",
            "severity": "WARNING",
            "ts": datetime(2023, 12, 12),
        },
    ]


def _make_reputation_rows(rng: Random) -> list[tuple]:
    networks = [
        "10.0.1.77/24",
        "10.0.1.0/24",
        "10.0.0.0/22",
        "0.0.0.0/0",
        f"{HOT_IP}/32",
        "10.0.2.0/024",
        "10.0.2.0/33",
    ]
    indicators = [HOT_IP, *ADDRESSES[:3], *networks, "", "10.0.0.01"]
    rows = [
        (
            entry_id,
            rng.choice(["north", "south", "west"]),
            rng.choice(indicators),
            rng.choice(["botnet", None]),
            rng.choice([10, 90, None]),
            _time(rng),
            rng.random() < 0.4,
        )
        for entry_id in rng.sample(range(10**4), 250)
    ]
    return rows + rows[:20]


def _make_incidents(rng: Random) -> list[tuple]:
    rows = []
    for incident_id in range(150):
        start = _time(rng)
        end = start + timedelta(seconds=rng.choice([0, -30, 1, 300, 4000, 10**9]))
        label = rng.choice(["benign", "brute_force", "ddos", None])
        rows.append(
            (
                incident_id,
                rng.choice(["gate", "web"]),
                _random_address(rng) or HOT_IP,
                start,
                end,
                label,
            )
        )
    return rows
