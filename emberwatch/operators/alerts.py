"""Alert lifecycle: creation from findings, deduplication, numbering, filtering, counts and follow-up metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberwatch.functions.alerts import (
    EMPTY_ENTRIES,
    alert_severity,
    entry,
    severities_at_or_above,
)
from emberwatch.functions.text import quote
from emberwatch.operators.joins import LookupTable
from emberwatch.operators.numbering import number_rows
from emberwatch.operators.suppression import deduplicate_within_window
from emberwatch.operators.timeline import (
    MergeableAggregate,
    count_by_timestamp,
    with_preceding_totals,
)
from emberwatch.workspace import checkpoint

DEDUP_KEY = ("alert_type", "source_ip")
DEDUP_WINDOW_SECONDS = 300

# Processing order for submissions and for the findings of a single run.
SUBMISSION_ORDER = ("received_at", "submission_id")
FINDING_ORDER = ("source_order", "rule_order", "ts", "subject_order")

COMPLETE_SUBMISSION = "(alert_type IS NOT NULL AND ts IS NOT NULL)"

# Core columns of a finding; all other columns become alert details.
FINDING_BASE_COLUMNS = {
    "source_name",
    "source_order",
    "rule_order",
    "alert_type",
    "severity",
    "window_start",
    "description",
}
DESCRIPTION_ENTRY = entry("description", "coalesce(description, '')")


def submissions_to_alerts(submissions: DataFrame) -> DataFrame:
    """Convert complete submissions to alerts, normalising severity and prepending the description to the context."""
    return submissions.filter(COMPLETE_SUBMISSION).selectExpr(
        "submission_id",
        "received_at",
        "alert_type",
        f"{alert_severity('severity')} AS severity",
        "ts",
        "source_ip",
        f"coalesce(details, {EMPTY_ENTRIES}) AS details",
        f"concat(array({DESCRIPTION_ENTRY}), coalesce(context, {EMPTY_ENTRIES})) AS context",
    )


def get_rejected_submissions(submissions: DataFrame) -> DataFrame:
    """Return submissions that lack an alert type or timestamp, with the rejection ``reason``."""
    return submissions.filter(f"NOT {COMPLETE_SUBMISSION}").selectExpr(
        "*", "IF(alert_type IS NULL, 'missing_type', 'missing_time') AS reason"
    )


def findings_to_alerts(findings: DataFrame) -> DataFrame:
    """Convert findings to alerts, keeping rule-specific columns and copying their non-null values to ``details``."""
    details = ", ".join(
        entry(name, name)
        for name in findings.columns
        if name not in FINDING_BASE_COLUMNS
    )
    return findings.selectExpr(
        "* EXCEPT (severity, window_start)",
        f"{alert_severity('severity')} AS severity",
        "window_start AS ts",
        f"filter(array({details}), detail -> detail.value IS NOT NULL) AS details",
        f"array({DESCRIPTION_ENTRY}) AS context",
    ).selectExpr(
        "*", "concat(array(source_ip, alert_type), details.value) AS subject_order"
    )


def raise_alerts(
    candidates: DataFrame,
    order_by: Sequence[str] = SUBMISSION_ORDER,
    window_seconds: float = DEDUP_WINDOW_SECONDS,
    key: Sequence[str] = DEDUP_KEY,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate candidates by ``key`` and assign a sequential ``alert_no``, both in the given order.

    If ``stored`` is given, suppression and numbering resume from it. It can hold the existing alerts, or just the
    maximum timestamp and alert number per key.
    """
    last_alert_no = (
        0
        if stored is None
        else stored.selectExpr("coalesce(max(alert_no), 0)").first()[0]
    )
    deduplicated = deduplicate_within_window(
        candidates, key, order_by, window_seconds, already_kept=stored
    )
    return number_rows(deduplicated, order_by, "alert_no", first=last_alert_no + 1)


def build_run_alerts(
    findings: DataFrame,
    sources: DataFrame,
    window_seconds: float = DEDUP_WINDOW_SECONDS,
) -> DataFrame:
    """Build a run's alerts, processing findings in configured source order, then by rule, time and IP address.

    Findings with an IP address are deduplicated across sources. Findings without one are deduplicated only within
    their own source and, if present, endpoint.
    """
    source_orders = LookupTable(sources.select("source_name", "source_order"))
    candidates = findings_to_alerts(
        source_orders.join_to(
            findings, ["source_name"], spread_by=["window_start", "source_ip"]
        )
    )
    scope_columns = ", ".join(
        name for name in ("source_name", "endpoint") if name in findings.columns
    )
    scoped = candidates.selectExpr(
        "*", f"IF(source_ip IS NULL, array({scope_columns}), NULL) AS scope"
    )
    alerts = raise_alerts(
        scoped, FINDING_ORDER, window_seconds, key=[*DEDUP_KEY, "scope"]
    )
    return alerts.drop("source_order", "rule_order", "subject_order", "scope")


def audit_deduplication(
    submissions: DataFrame, window_seconds: float = DEDUP_WINDOW_SECONDS
) -> DataFrame:
    """Return each submission's deduplication outcome, the kept submission it maps to, and the size of that group.

    The ``outcome`` of a dropped submission is stale if it is older than the kept one, otherwise duplicate.
    """
    complete = submissions.filter(COMPLETE_SUBMISSION).select(
        *SUBMISSION_ORDER, *DEDUP_KEY, "ts"
    )
    deduplicated = deduplicate_within_window(
        complete, DEDUP_KEY, SUBMISSION_ORDER, window_seconds
    ).selectExpr(*SUBMISSION_ORDER, "struct(received_at, submission_id, ts) AS kept")
    flagged = checkpoint(complete.join(deduplicated, list(SUBMISSION_ORDER), "left"))
    aggregates = {"last_kept": MergeableAggregate("max", "kept")}
    outcomes = checkpoint(
        with_preceding_totals(
            flagged, DEDUP_KEY, SUBMISSION_ORDER, aggregates
        ).selectExpr(
            "submission_id",
            *DEDUP_KEY,
            "ts",
            """CASE WHEN kept IS NOT NULL THEN 'kept'
                    WHEN ts < last_kept.ts THEN 'stale' ELSE 'duplicate' END AS outcome""",
            "coalesce(kept, last_kept).submission_id AS kept_submission_id",
        )
    )
    storm_sizes = (
        outcomes.groupBy("kept_submission_id")
        .agg(expr("count(*) AS storm_size"))
        .filter("storm_size > 1")
    )
    return (
        LookupTable(checkpoint(storm_sizes))
        .join_to(outcomes, ["kept_submission_id"], "left", spread_by=["submission_id"])
        .selectExpr(*outcomes.columns, "coalesce(storm_size, 1) AS storm_size")
    )


def filter_by_min_severity(alerts: DataFrame, min_severity: str) -> DataFrame:
    """Return alerts at or above ``min_severity``."""
    return alerts.filter(
        f"severity IN ({', '.join(map(quote, severities_at_or_above(min_severity)))})"
    )


def count_alerts(alerts: DataFrame) -> DataFrame:
    """Count alerts in total, by severity and by type. The total row is present even when the count is 0."""
    counts = alerts.groupBy("severity", "alert_type").agg(expr("count(*) AS alerts"))
    total = counts.selectExpr(
        "'total' AS scope", "'all' AS name", "coalesce(sum(alerts), 0) AS alert_count"
    )
    return total.unionByName(
        counts.selectExpr(
            "stack(2, 'severity', severity, 'type', alert_type) AS (scope, name)",
            "alerts",
        )
        .groupBy("scope", "name")
        .agg(expr("sum(alerts) AS alert_count"))
    )


def with_previous_incidents(alerts: DataFrame) -> DataFrame:
    """Add counts of strictly earlier alerts for the same IP, overall and of the same type, and the latest one's time."""
    # Explode each alert into two groups: one per IP address, and one per IP address and alert type.
    scoped = alerts.filter("source_ip IS NOT NULL").selectExpr(
        "alert_no", "source_ip", "ts", "explode(array(NULL, alert_type)) AS only_type"
    )
    key = ["source_ip", "only_type"]
    aggregates = {
        "earlier": MergeableAggregate("sum", "alerts"),
        "last_ts": MergeableAggregate("max", "counted_ts"),
    }
    counts_by_ts = count_by_timestamp(scoped, key, alerts="true").selectExpr(
        "*", "ts AS counted_ts"
    )
    # Alert rows have a null count, so they sort before the count row for their own timestamp.
    timeline = scoped.unionByName(counts_by_ts, allowMissingColumns=True)
    history = (
        with_preceding_totals(timeline, key, ["ts", "alerts", "alert_no"], aggregates)
        .filter("alert_no IS NOT NULL AND earlier IS NOT NULL")
        .groupBy("alert_no")
        .agg(
            expr("max(earlier) AS any_type"),
            expr("max(earlier) FILTER (WHERE only_type IS NOT NULL) AS same_type"),
            expr("max(last_ts) AS last_incident_ts"),
        )
    )
    return alerts.join(history, "alert_no", "left").selectExpr(
        *alerts.columns,
        "coalesce(any_type, 0) AS previous_incidents",
        "coalesce(same_type, 0) AS previous_same_type",
        "last_incident_ts",
    )


def compute_monthly_false_positive_rates(alerts: DataFrame) -> DataFrame:
    """Compute the false positive rate of reviewed alerts per month and type, alongside the previous month's rate."""
    monthly_window = "OVER (PARTITION BY alert_type ORDER BY month_start)"
    return (
        alerts.groupBy(expr("trunc(date(ts), 'MONTH') AS month_start"), "alert_type")
        .agg(
            expr("count(*) AS alert_count"),
            expr("count_if(verdict = 'true_positive') AS true_positives"),
            expr("count_if(verdict = 'false_positive') AS false_positives"),
        )
        .selectExpr(
            "*",
            "try_divide(false_positives, true_positives + false_positives) AS false_positive_rate",
        )
        .selectExpr(
            "*",
            f"""IF(lag(month_start) {monthly_window} = add_months(month_start, -1),
                   lag(false_positive_rate) {monthly_window}, NULL) AS previous_rate""",
        )
    )
