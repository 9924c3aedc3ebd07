"""Small boundary-condition tests for the jobs, with hand-calculated expected rows. All input is synthetic."""

from __future__ import annotations

from datetime import date, datetime
from math import sqrt

import pytest

from emberwatch.catalog import discover_jobs
from tests.support import Record, at, make_event_rows, values, write_tables

DAY = date(2024, 3, 10)
FAILED = {"action": "failed_login"}
ACCEPTED = {"action": "accepted_login"}
ONE_MICROSECOND = 0.000001


@pytest.fixture
def job(spark, tmp_path_factory):
    """Run a job on event groups and other tables; return the named columns in order, rounding doubles to six places."""

    def run_job(
        name: str,
        columns: str,
        *events: list[Record],
        where: str = "true",
        **tables: list,
    ) -> list:
        data_dir = write_tables(
            tmp_path_factory.mktemp(name),
            security_events=make_event_rows(*events),
            **tables,
        )
        df = discover_jobs()[name](spark, data_dir).filter(where)
        return values(
            df,
            *(
                f"round({c}, 6)" if (c, "double") in df.dtypes else c
                for c in columns.split()
            ),
        )

    return run_job


def repeat_event(count: int, ts: datetime | None, **fields) -> list[Record]:
    return [{"ts": ts, **fields}] * count


def windows(*counts: int, **fields) -> list[Record]:
    """Build events for consecutive five-minute windows, with the given count in each."""
    return [
        event
        for n, count in enumerate(counts)
        for event in repeat_event(count, at(300 * n), **fields)
    ]


def make_alert_history(*rows: Record) -> list[Record]:
    return [
        {"alert_no": n, "alert_type": "t", "severity": "INFO", "ts": at(0), **row}
        for n, row in enumerate(rows)
    ]


def make_submissions(*rows: Record) -> list[Record]:
    return [
        {"submission_id": n, "alert_type": "t", "received_at": at(n), **row}
        for n, row in enumerate(rows)
    ]


def feed(*rows: Record) -> list[Record]:
    return [
        {"entry_id": n, "feed": "f", "updated_at": at(0), "withdrawn": False, **row}
        for n, row in enumerate(rows)
    ]


def test_counts_by_action(job):
    events = repeat_event(
        2, at(300 - ONE_MICROSECOND), source_ip=None, **FAILED
    ) + repeat_event(1, at(300), **FAILED)
    other_events = (
        repeat_event(1, at(0), action="FAILED_LOGIN")
        + repeat_event(1, at(0))
        + repeat_event(1, None, **FAILED)
    )
    assert job(
        "counts_by_action", "window_start action event_count", events, other_events
    ) == [
        (at(0), "FAILED_LOGIN", 1),
        (at(0), "failed_login", 2),
        (at(300), "failed_login", 1),
    ]


def test_series_statistics(job):
    columns = "source_name window_count mean std min_count max_count q25 median q75 iqr"
    assert job(
        "series_statistics",
        columns,
        windows(1, 0, 2, 4, 9),
        windows(3, source_name="one"),
    ) == [
        ("gate", 4, 4, round(sqrt(38 / 3), 6), 1, 9, 1.75, 3, 5.25, 3.5),
        ("one", 1, 3, None, 3, 3, 3, 3, 3, 0),
    ]


def test_ml_feature_table(job):
    columns = "event_count hour_of_day day_of_week scaled_count scaled_hour scaled_day"
    assert job(
        "ml_feature_table",
        columns,
        repeat_event(1, at(hours=2)),
        repeat_event(3, at(0)),
    ) == [
        (1, 2, 6, -1, 1, 0),
        (3, 0, 6, 1, -1, 0),
    ]


def test_statistical_alert_run(job):
    spikes = repeat_event(20, at(0), source_ip="10.0.0.9") + repeat_event(
        21, at(0), source_ip="10.0.0.10"
    )
    columns = "ts alert_type severity event_count suppressed"
    assert job(
        "statistical_alert_run",
        columns,
        windows(*[1] * 40),
        spikes,
        windows(5, 5, source_name="flat"),
    ) == [(at(0), "statistical_anomaly", "WARNING", 21, 1)]


def test_rolling_averages(job):
    columns = "window_start hour_windows hour_events rolling_mean count_change"
    assert job("rolling_averages", columns, windows(4, *[0] * 10, 2, 1)) == [
        (at(0), 1, 4, 4, None),
        (at(minutes=55), 2, 6, 3, None),
        (at(minutes=60), 2, 3, 1.5, -1),
    ]


def test_traffic_trends(job):
    events = (
        repeat_event(7, at(days=-7))
        + repeat_event(14, at(days=-6))
        + repeat_event(7, at(0))
    )
    assert job("traffic_trends", "day week_mean week_slope week_ratio", events) == [
        (date(2024, 3, 3), 1, 0.75, None),
        (date(2024, 3, 4), 3, 2, None),
        (DAY, 3, -0.75, 3),
    ]


def test_unusual_traffic_per_address(job):
    short_history = windows(1, 1, 1, 1, 9, source_ip="b")
    below_threshold = windows(2, 2, 2, 2, 2, 7, source_ip="c")
    columns = "source_ip event_count earlier_windows baseline deviation_percent"
    assert job(
        "unusual_traffic_per_address",
        columns,
        windows(1, 3, 2, 2, 2, 0, 8),
        short_history,
        below_threshold,
    ) == [("10.0.0.1", 8, 5, 2, 300)]


def test_seasonal_anomalies(job):
    counts = {
        "edge": [5, 1, 2, 3],
        "flat": [9, 2, 2],
        "new": [1],
        "over": [6, 1, 2, 3],
        "pair": [9, 1],
    }
    events = (
        repeat_event(count, at(weeks=-n), source_name=name)
        for name in counts
        for n, count in enumerate(counts[name])
    )
    columns = "source_name peer_count peer_mean z_score is_anomaly"
    assert job(
        "seasonal_anomalies", columns, *events, where="day(hour_start) = 10"
    ) == [
        ("edge", 3, 2, 3, False),
        ("flat", 2, 2, 0, False),
        ("new", 0, None, None, False),
        ("over", 3, 2, 4, True),
        ("pair", 1, 1, None, False),
    ]


def test_detector_agreement(job):
    events = windows(*[1] * 12, 11, **FAILED), windows(
        1, 1, 1, 1, 10, source_name="few", **FAILED
    )
    columns = "source_name by_zscore by_iqr by_rule votes"
    assert job(
        "detector_agreement", columns, *events, windows(11, source_name="one", **FAILED)
    ) == [
        ("few", False, True, False, 1),
        ("gate", True, True, True, 3),
        ("one", False, False, True, 1),
    ]


def test_zscore_threshold_sweep(job):
    # A single outlier among n otherwise equal counts has a z-score of (n - 1) / sqrt(n): 3.18 for n = 12.
    columns = "window_minutes threshold window_count anomaly_count"
    assert job("zscore_threshold_sweep", columns, windows(*[1] * 11, 5)) == [
        *[(5, 2, 12, 1), (5, 3, 12, 1), (5, 4, 12, 0), (5, 5, 12, 0)],
        *[(60, 2, 1, 0), (60, 3, 1, 0), (60, 4, 1, 0), (60, 5, 1, 0)],
    ]


def test_anomaly_timeline(job):
    assert job(
        "anomaly_timeline",
        "hour_start hour_events anomaly_count max_z_score",
        windows(*[1] * 15, 5),
    ) == [
        (at(0), 12, 0, -0.25),
        (at(hours=1), 8, 1, 3.75),
        *((at(hours=hour), 0, 0, None) for hour in range(2, 24)),
    ]


def test_http_error_spikes(job):
    errors = (
        windows(49, 50, status=400)
        + windows(1, status=499, source_ip=None)
        + windows(1, status=599)
    )
    non_errors = windows(1, 1, status=399) + windows(1, 1, status=600) + windows(1, 1)
    columns = "window_start error_count client_errors server_errors request_count"
    assert job("http_error_spikes", columns, errors, non_errors) == [
        (at(0), 51, 50, 1, 53)
    ]


def test_reconnaissance_spikes(job):
    probes = windows(49, 50, status=404, path="/a") + repeat_event(
        1, at(5), status=403, path="/a?b"
    )
    columns = "probe_count forbidden_count distinct_paths first_ts last_ts"
    assert job(
        "reconnaissance_spikes",
        columns,
        probes,
        repeat_event(1, at(9), status=404),
        windows(1, 1, status=401),
    ) == [(51, 1, 2, at(0), at(9))]


def test_unique_ip_surges(job):
    ips_by_hour = {0: range(100), 1: [*range(60, 161), 60, None]}
    events = [
        {"ts": at(hours=hour), "source_ip": n if n is None else str(n)}
        for hour in ips_by_hour
        for n in ips_by_hour[hour]
    ]
    assert job(
        "unique_ip_surges", "window_start unique_ips new_ips event_count", events
    ) == [(at(3600), 101, 61, 102)]


def test_hot_endpoints(job):
    calls = (
        windows(99, 100, path="/a")
        + windows(1, path="/a?x?y", source_ip=None)
        + windows(1, 1, path="/A")
    )
    columns = "window_start endpoint call_count unique_ips"
    assert job(
        "hot_endpoints", columns, calls, windows(1, path="/a?", source_ip="b")
    ) == [(at(0), "/a", 101, 2)]


def test_sliding_brute_force(job):
    cross_window = (
        repeat_event(10, at(200), **FAILED)
        + repeat_event(2, at(500 - ONE_MICROSECOND), **FAILED)
        + repeat_event(11, at(800 - ONE_MICROSECOND), **FAILED)
    )
    below_threshold = repeat_event(10, at(200), source_ip="b", **FAILED) + repeat_event(
        1, at(500), source_ip="b", **FAILED
    )
    assert job(
        "sliding_brute_force",
        "first_hot_ts last_hot_ts hot_failures peak_count",
        cross_window,
        below_threshold,
    ) == [
        (at(500 - ONE_MICROSECOND), at(500 - ONE_MICROSECOND), 2, 12),
        (at(800 - ONE_MICROSECOND), at(800 - ONE_MICROSECOND), 11, 11),
    ]


def test_password_spraying(job):
    accounts_by_ip = {"a": [*"abcdefghijA", "a", None], "b": [*"abcdefghij", None]}
    events = [
        {
            "ts": at(n),
            "source_name": f"s{n % 2}",
            "source_ip": ip,
            "user_name": account,
            **FAILED,
        }
        for ip in accounts_by_ip
        for n, account in enumerate(accounts_by_ip[ip])
    ]
    assert job(
        "password_spraying",
        "source_ip account_count failed_logins source_count",
        events,
    ) == [("a", 11, 12, 2)]


def test_login_after_failures(job):
    failures = repeat_event(10, at(0), **FAILED) + repeat_event(1, at(100), **FAILED)
    logins = repeat_event(1, at(100), **ACCEPTED) + repeat_event(
        2, at(300), event_id=99, **ACCEPTED
    )
    columns = "event_id failed_logins last_failure_ts"
    assert job(
        "login_after_failures",
        columns,
        failures,
        logins,
        repeat_event(1, at(300 + ONE_MICROSECOND), **ACCEPTED),
    ) == [(99, 11, at(100))]


def test_cross_source_correlation(job):
    web_fields = {"source_name": "web", "log_type": "apache_access"}
    same_day = (
        repeat_event(2, at(5), **FAILED)
        + repeat_event(1, at(9), status=403, **web_fields)
        + repeat_event(1, at(20), status=500, **web_fields)
    )
    columns = "day log_types source_count failed_logins web_probes first_ts last_ts"
    assert job(
        "cross_source_correlation",
        columns,
        same_day,
        repeat_event(1, at(-1), status=404, **web_fields),
    ) == [(DAY, ["apache_access", "ssh_auth"], 2, 2, 1, at(5), at(9))]


def test_brute_force_backtest(job):
    cases = [
        (at(299), at(300), "brute_force"),
        (at(300), at(600), "brute_force"),
        (at(599), at(601), "benign"),
    ]
    labels = [
        (n, "gate", "10.0.0.1", *case)
        for n, case in enumerate([*cases, (at(0), at(9), None)])
    ]
    columns = "threshold true_positives false_positives false_negatives true_negatives precision recall"
    assert job(
        "brute_force_backtest",
        columns,
        windows(20, 0, 10, **FAILED),
        incident_labels=labels,
    ) == [
        (5, 1, 1, 1, 0, 0.5, 0.5),
        (10, 1, 0, 1, 1, 1, 0.5),
        (20, 0, 0, 2, 1, None, 0),
        (40, 0, 0, 2, 1, None, 0),
    ]


def test_alert_statistics(job):
    alerts = make_alert_history({}, {"severity": "CRITICAL"}, {"alert_type": "T"})
    assert job("alert_statistics", "scope name alert_count", alert_history=alerts) == [
        ("severity", "CRITICAL", 1),
        ("severity", "INFO", 2),
        ("total", "all", 3),
        ("type", "T", 1),
        ("type", "t", 2),
    ]


def test_alert_storm_audit(job):
    alerts = make_submissions(
        *({"ts": at(seconds)} for seconds in (0, 200, 400, 399, 400, 700)), {}
    )
    assert job(
        "alert_storm_audit",
        "submission_id outcome kept_submission_id storm_size",
        incoming_alerts=alerts,
    ) == [
        *[(0, "kept", 0, 2), (1, "duplicate", 0, 2)],
        *[(2, "kept", 2, 3), (3, "stale", 2, 3), (4, "duplicate", 2, 3)],
        (5, "kept", 5, 1),
    ]


def test_previous_incidents(job):
    same_ip_alerts = [
        {"source_ip": "a", **row}
        for row in ({"ts": at(9)}, {}, {"alert_type": "other"})
    ]
    columns = "alert_no previous_incidents previous_same_type last_incident_ts"
    assert job(
        "previous_incidents",
        columns,
        alert_history=make_alert_history(*same_ip_alerts, {}, {"ts": at(9)}),
    ) == [
        (0, 2, 1, at(0)),
        *((n, 0, 0, None) for n in (1, 2, 3, 4)),
    ]


def test_false_positive_rates(job):
    verdicts_by_month = {
        1: ["false_positive", "true_positive", None],
        2: ["unsure"],
        3: ["false_positive"],
        5: ["true_positive"],
    }
    alerts = make_alert_history(
        *(
            {"ts": datetime(2024, m, 28), "verdict": verdict}
            for m in verdicts_by_month
            for verdict in verdicts_by_month[m]
        )
    )
    columns = "month_start alert_count false_positive_rate previous_rate"
    assert job("false_positive_rates", columns, alert_history=alerts) == [
        (date(2024, 1, 1), 3, 0.5, None),
        (date(2024, 2, 1), 1, None, 0.5),
        (date(2024, 3, 1), 1, 1, None),
        (date(2024, 5, 1), 1, 0, None),
    ]


def test_address_block_list(job):
    severity_by_ts = {
        at(0): "HIGH",
        at(days=1): "CRITICAL",
        at(days=2): "WARNING",
        at(ONE_MICROSECOND, days=2): "HIGH",
    }
    alerts = make_submissions(
        *(
            {"ts": ts, "severity": severity, "source_ip": "10.0.0.1"}
            for ts, severity in severity_by_ts.items()
        )
    )
    events = (
        repeat_event(2, at(0))
        + repeat_event(1, at(days=1), **ACCEPTED)
        + repeat_event(1, at(days=2))
        + repeat_event(1, None)
    )
    columns = "block_start block_end alert_count stopped_events stopped_logins"
    assert job("address_block_list", columns, events, incoming_alerts=alerts) == [
        (at(0), at(days=2), 2, 3, 1),
        (at(ONE_MICROSECOND, days=2), at(ONE_MICROSECOND, days=3), 1, 0, 0),
    ]


def test_reputation_enrichment(job):
    changes = [{"score": 70}, {"feed": "g"}, {"updated_at": at(9), "withdrawn": True}]
    alerts = make_submissions(
        *(
            {"source_ip": "a", "ts": ts}
            for ts in (at(-ONE_MICROSECOND), at(0), at(9), None)
        )
    )
    tables = {
        "incoming_alerts": alerts,
        "ip_reputation": feed(*({"indicator": "a", **row} for row in changes)),
    }
    assert job(
        "reputation_enrichment", "submission_id listing_feeds feed score", **tables
    ) == [
        (0, 0, None, None),
        (1, 2, "f", 70),
        (2, 1, "g", None),
        (3, 0, None, None),
    ]


def test_threat_list_matches(job):
    withdrawn = {"indicator": "b"}, {"indicator": "b", "withdrawn": True}
    entries = feed(
        {"indicator": "a"},
        {"indicator": "a", "feed": "g"},
        {"indicator": "10.0.0.0/8"},
        *withdrawn,
    )
    events = repeat_event(2, None, source_ip="a", event_id=7) + [
        {"source_ip": ip} for ip in ("b", " a", "10.0.0.1", None)
    ]
    assert job(
        "threat_list_matches", "event_id source_ip", events, ip_reputation=entries
    ) == [(7, "a"), (7, "a")]


def test_threat_network_matches(job):
    networks = (
        "10.0.0.0/8",
        "10.1.2.9/24",
        "10.1.2.0/24",
        "10.1.2.3/032",
        "10.1.2.3/33",
        "10.9.9.9",
    )
    events = [
        {"source_ip": ip}
        for ip in (
            "10.1.2.3",
            "10.1.2.3",
            "10.1.3.0",
            "10.9.9.9",
            "10.01.2.3",
            "11.0.0.0",
        )
    ]
    columns = "source_ip indicator prefix_length matching_indicators event_count"
    entries = feed(*({"indicator": network} for network in networks))
    assert job("threat_network_matches", columns, events, ip_reputation=entries) == [
        ("10.1.2.3", "10.1.2.0/24", 24, 3, 2),
        ("10.1.3.0", "10.0.0.0/8", 8, 1, 1),
        ("10.9.9.9", "10.9.9.9", 32, 2, 1),
    ]


def test_address_profiles(job):
    web_events = repeat_event(
        2, at(0), source_name="web", path="/b", status=599, bytes_sent=5
    ) + repeat_event(2, None, path="/a", status=999)
    logins = repeat_event(1, at(-1), user_name="u", **FAILED) + repeat_event(
        1, at(7), user_name="u", **ACCEPTED
    )
    columns = """event_count first_seen last_seen active_days source_count account_count failed_logins successful_logins
        http_errors bytes_sent top_path"""
    assert job(
        "address_profiles",
        columns,
        web_events,
        logins,
        [{"source_ip": "quiet"}, {"source_ip": None}],
    ) == [
        (1, None, None, 0, 1, 0, 0, 0, 0, 0, None),
        (6, at(-1), at(7), 2, 2, 1, 1, 1, 2, 10, "/a"),
    ]


def test_top_talkers(job):
    events = [{"ts": at(0), "source_ip": str(n)} for n in [*range(1, 12), *[9] * 9]]
    assert job("top_talkers", "position source_ip share", events) == [
        (1, "9", 0.5),
        *(
            (rank, ip, 0.05)
            for rank, ip in enumerate("1 10 11 2 3 4 5 6 7".split(), start=2)
        ),
    ]


def test_traffic_rollup(job):
    events = repeat_event(1, at(0), **FAILED) + repeat_event(
        1, at(300), source_name="door"
    )
    events += repeat_event(1, at(0), source_ip=None, status=400)
    columns = "grain name period_start event_count failed_logins http_errors unique_ips"
    assert job(
        "traffic_rollup",
        columns,
        events,
        repeat_event(1, None),
        where="scope = 'total' OR grain = 'day'",
    ) == [
        ("5min", "all", at(0), 2, 1, 1, 1),
        ("5min", "all", at(300), 1, 0, 0, 1),
        ("day", "all", at(0), 3, 1, 1, 1),
        ("day", "door", at(0), 1, 0, 0, 1),
        ("day", "gate", at(0), 2, 1, 1, 1),
        ("day", "ssh_auth", at(0), 3, 1, 1, 1),
        ("hour", "all", at(0), 3, 1, 1, 1),
    ]


def test_login_audit_trail(job):
    initial_attempts = repeat_event(2, at(0), event_id=50, **FAILED) + repeat_event(
        1, at(1), event_id=52, **ACCEPTED
    )
    later_attempts = repeat_event(1, at(1), event_id=53, **FAILED) + repeat_event(
        1, at(2), **ACCEPTED
    )
    events = [
        {"user_name": "u", **event}
        for event in initial_attempts
        + later_attempts
        + repeat_event(1, at(3), source_ip=None, **ACCEPTED)
    ]
    assert job(
        "login_audit_trail", "ts previous_login_ts failures_since new_address", events
    ) == [
        (at(1), None, 1, True),
        (at(2), at(1), 1, False),
        (at(3), at(2), 0, None),
    ]


def test_source_health(job):
    timestamps = [
        (at(-1), at(-1)),
        (at(0), at(300)),
        (at(0), at(300.5)),
        (at(302), at(301)),
        (None, at(302)),
    ]
    events = [
        {"event_id": n, "ts": ts, "received_at": received_at}
        for n, (ts, received_at) in enumerate(timestamps)
    ]
    columns = (
        "day event_count redelivered incomplete late clock_ahead longest_gap_seconds"
    )
    assert job("source_health", columns, events, events[2:3] * 2) == [
        (date(2024, 3, 9), 1, 0, 0, 0, 0, None),
        (DAY, 4, 2, 1, 1, 1, 301),
    ]


def test_alert_evidence(job):
    template = "Jan  9 08:15:00 edge sshd[81]: {} for root from 10.0.0.9 port 22 ssh2"
    arrival_times = (
        at(-3600 - ONE_MICROSECOND),
        at(-3600),
        at(0),
        at(3600),
        at(3600 + ONE_MICROSECOND),
    )
    lines = [
        (100 + n, "gate", at(n), template.format("Failed password")) for n in range(11)
    ]
    lines += [
        (n, "gate", received_at, template.format("Accepted password"))
        for n, received_at in enumerate(arrival_times)
    ]
    tables = {"log_lines": lines, "log_sources": [("gate", 1, "ssh", "/log", True)]}
    assert job("alert_evidence", "position line_id role", **tables) == [
        *[(1, 1, "context"), (2, 2, "context")],
        *((3 + n, 100 + n, "trigger") for n in range(11)),
        (14, 3, "context"),
    ]


def test_service_exposure_run(job):
    template = "2024-03-10T00:00:{:02d} action={} src={} dst=t dpt={}"
    attempts = [
        (port, ip)
        for ip, port_count in (("scanner", 51), ("client", 50))
        for port in range(port_count)
    ]
    lines = [
        template.format(port, "allow" if port == 22 else "deny", ip, port)
        for port, ip in attempts
    ]
    tables = {
        "log_lines": [
            (n, "wall", at(0), line) for n, line in enumerate([*lines, lines[22]])
        ],
        "log_sources": [("wall", 1, "firewall", "/log", True)],
        "host_inventory": [
            ("h1", "t", "red"),
            ("h2", "t", "blue"),
            ("h3", "t", "red"),
            ("h4", "t", None),
        ],
    }
    columns = "target_ip port allowed_connections client_count scan_connections scanner_count first_scanned_at teams"
    assert job("service_exposure_run", columns, **tables) == [
        ("t", 22, 3, 2, 2, 1, at(22), ["blue", "red"])
    ]
