"""Pipeline configuration. Omitted settings use their defaults.

Settings are validated on load, so an invalid configuration fails before any data is read.
"""

from __future__ import annotations

import inspect
import json
import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberwatch.functions.alerts import severities_at_or_above
from emberwatch.operators.alerts import DEDUP_WINDOW_SECONDS
from emberwatch.operators.forest import ForestSettings
from emberwatch.operators.rules import DEFAULT_RULE_NAMES, DEFAULT_RULES, RULES, Rule
from emberwatch.operators.statistical import check_method
from emberwatch.sources.clocks import DEFAULT_YEAR
from emberwatch.sources.formats import BUILT_IN_FORMATS, Formats, LeniencyOptions
from emberwatch.sources.report_files import REPORT_FORMATS, check_formats
from emberwatch.sources.tables import SCHEMAS

logger = logging.getLogger(__name__)

# Aliases for rule settings that are accepted in configuration files.
RULE_SETTING_NAMES = {
    "failed_login_threshold": "threshold",
    "failed_login_window": "window_minutes",
    "unique_ports_threshold": "threshold",
    "error_spike_threshold": "threshold",
    "unique_ips_threshold": "threshold",
}

Section = TypeVar("Section")


@dataclass(frozen=True)
class LogSource:
    """A file, directory or glob containing logs of a single type."""

    name: str
    type: str | None = None
    path: str | None = None
    enabled: bool = True


@dataclass(frozen=True)
class StatisticalSettings:
    """Statistical detector settings. Anomalies are always stored; ``raise_alerts`` also emits warning alerts."""

    method: str = "zscore"
    zscore_threshold: float = 3.0
    window_minutes: int = 5
    raise_alerts: bool = False

    def __post_init__(self) -> None:
        check_method(self.method)
        if self.window_minutes < 1 or self.zscore_threshold < 0:
            raise ValueError(
                "The window lasts at least one minute, and the threshold is not negative."
            )


@dataclass(frozen=True)
class AlertSettings:
    """Alerting settings. ``destinations["file"]`` sets the report path; other destinations are not supported."""

    dedup_window_seconds: float = DEDUP_WINDOW_SECONDS
    min_severity_to_report: str = "WARNING"
    output_formats: Sequence[str] = tuple(REPORT_FORMATS)
    destinations: Mapping[str, Any] = field(default_factory=dict, hash=False)

    def __post_init__(self) -> None:
        severities_at_or_above(self.min_severity_to_report)
        check_formats(self.output_formats)
        if self.dedup_window_seconds < 0:
            raise ValueError("The de-duplication window cannot be negative.")
        for name in ("email", "slack"):
            if self.destinations.get(name):
                logger.warning("Nothing is sent to the destination %r.", name)

    def report_place(self, output_dir: str) -> str:
        """Return the report path without its format extension, resolving relative paths against ``output_dir``."""
        path = re.sub(
            r"\.(json|csv|txt)$", "", str(self.destinations.get("file") or "reports")
        )
        return path if path.startswith("/") or ":/" in path else f"{output_dir}/{path}"


@dataclass(frozen=True)
class RetentionSettings:
    raw_logs_days: int = 30
    alerts_days: int = 90
    reports_days: int = 365

    def __post_init__(self) -> None:
        if min(self.raw_logs_days, self.alerts_days, self.reports_days) < 0:
            raise ValueError("A retention period cannot be negative.")


@dataclass(frozen=True)
class Config:
    """Top-level configuration. Disable a detector by setting it to None or, for ``rules``, to an empty list."""

    sources: Sequence[LogSource] = ()
    formats: Formats = field(default_factory=lambda: BUILT_IN_FORMATS)
    default_year: int = DEFAULT_YEAR
    statistical: StatisticalSettings | None = StatisticalSettings()
    forest: ForestSettings | None = ForestSettings()
    rules: Sequence[Rule] = DEFAULT_RULES
    alerting: AlertSettings = AlertSettings()
    retention: RetentionSettings = RetentionSettings()

    def active_sources(self) -> list[LogSource]:
        """Return the enabled sources that have a path and a supported type."""
        return [
            src
            for src in self.sources
            if src.enabled and src.path and str(src.type).lower() in self.formats
        ]

    def source_table(self, spark: SparkSession) -> DataFrame:
        """Return all sources as a DataFrame with the ``log_sources`` schema."""
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS["log_sources"]))
        rows = [
            (src.name, order, src.type, src.path, src.enabled)
            for order, src in enumerate(self.sources)
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
        )


ConfigLike = Config | Mapping[str, Any] | str | Path | None


def load_config(
    config: ConfigLike = None,
    rules: Mapping[str, Rule] = RULES,
    formats: Formats = BUILT_IN_FORMATS,
) -> Config:
    """Load settings from a mapping or a YAML or JSON file, using defaults for None or a missing or empty file.

    ``rules`` and ``formats`` are the registries that the configuration can reference by name.
    """
    if isinstance(config, Config):
        return config
    raw_config = (
        _read_file(Path(config)) if isinstance(config, (str, Path)) else config
    ) or {}
    detection = _get_section(raw_config, "detection")
    sources = _get_section(raw_config, "log_sources")
    parsing = _get_section(raw_config, "parsing")
    default_year = int(parsing.pop("default_year", DEFAULT_YEAR))
    return Config(
        sources=tuple(
            _build_settings(
                LogSource, {**_get_section(sources, name), "name": str(name)}
            )
            for name in sources
        ),
        formats=_build_settings(LeniencyOptions, parsing).applied_to(formats),
        default_year=default_year,
        statistical=_build_detector_settings(
            StatisticalSettings, _get_section(detection, "statistical")
        ),
        forest=_build_detector_settings(ForestSettings, _get_section(detection, "ml")),
        rules=_resolve_rules(_get_section(detection, "rules"), rules),
        alerting=_build_settings(AlertSettings, _get_section(raw_config, "alerting")),
        retention=_build_settings(
            RetentionSettings, _get_section(raw_config, "retention")
        ),
    )


def _read_file(path: Path) -> Mapping[str, Any] | None:
    if not path.is_file():
        logger.warning("There is no configuration at %s; the defaults apply.", path)
        return None
    text = path.read_text(encoding="utf-8")
    if not text.strip():
        return None
    if path.suffix == ".json":
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "Reading YAML needs PyYAML; install it, or give the configuration as JSON."
        ) from error
    return yaml.safe_load(text)


def _get_section(raw_config: Mapping[str, Any], name: str) -> dict[str, Any]:
    return dict(raw_config.get(name) or {})


def _build_settings(settings_cls: type[Section], values: Mapping[str, Any]) -> Section:
    field_names = {setting.name for setting in fields(settings_cls)}
    for name in values.keys() - field_names:
        logger.warning("The setting %r has no effect.", name)
    return settings_cls(
        **{
            name: value
            for name, value in values.items()
            if name in field_names and value is not None
        }
    )


def _build_detector_settings(
    settings_cls: type[Section], values: dict[str, Any]
) -> Section | None:
    return (
        None
        if values.pop("enabled", True) is False
        else _build_settings(settings_cls, values)
    )


def _resolve_rules(
    values: dict[str, Any], registry: Mapping[str, Rule]
) -> tuple[Rule, ...]:
    """Return the default and explicitly configured rules, excluding any that are disabled."""
    if values.pop("enabled", True) is False:
        return ()
    if unknown := values.keys() - registry.keys():
        raise ValueError(
            f"Unknown rules {sorted(unknown)}; choose from {', '.join(registry)}."
        )
    enabled_rules = []
    for name, rule in registry.items():
        settings = {
            RULE_SETTING_NAMES.get(key, key): value
            for key, value in _get_section(values, name).items()
        }
        if (
            settings.pop("enabled", name in values or name in DEFAULT_RULE_NAMES)
            is False
        ):
            continue
        if unknown := settings.keys() - inspect.signature(rule.find).parameters.keys():
            raise ValueError(f"The rule {name} has no settings {sorted(unknown)}.")
        settings = {key: value for key, value in settings.items() if value is not None}
        if settings.get("threshold", 0) < 0 or settings.get("window_minutes", 1) < 1:
            raise ValueError(
                f"The rule {name} needs a threshold of at least 0 and a window of at least 1 minute."
            )
        enabled_rules.append(rule.configured(**settings))
    return tuple(enabled_rules)
