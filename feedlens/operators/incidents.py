"""Turning batch metrics into incidents.

Each numeric metric is compared with a two-tier threshold (critical checked
first, strict comparisons); schema drift raises a warning and a failed job a
critical. One metrics row unpivots into zero to seven incident rows in a
single projection (``inline`` over an array of structs), so raising incidents
adds no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from numbers import Real

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.schemas import BATCH_KEY

# Numeric checks: metric, threshold key, breach direction, compare the absolute value.
NUMERIC_CHECKS = (
    ("completeness_rate", "completeness_rate_min", "below", False),
    ("freshness_lag_minutes", "freshness_lag_minutes_max", "above", False),
    ("duplicate_rate", "duplicate_rate_max", "above", False),
    ("null_rate", "null_rate_max", "above", False),
    ("record_count_delta", "record_count_delta_abs_max", "above", True),
)

THRESHOLD_KEYS = tuple(key for _, key, _, _ in NUMERIC_CHECKS)

# Default two-tier thresholds.
DEFAULT_WARNING = {
    "completeness_rate_min": 0.95,
    "freshness_lag_minutes_max": 180,
    "duplicate_rate_max": 0.02,
    "null_rate_max": 0.03,
    "record_count_delta_abs_max": 0.35,
}
DEFAULT_CRITICAL = {
    "completeness_rate_min": 0.85,
    "freshness_lag_minutes_max": 720,
    "duplicate_rate_max": 0.10,
    "null_rate_max": 0.15,
    "record_count_delta_abs_max": 0.70,
}


#: Smallest and largest value a limit may have.
ALLOWED_LIMITS = {
    "completeness_rate_min": (0.0, 1.0),
    "duplicate_rate_max": (0.0, 1.0),
    "null_rate_max": (0.0, 1.0),
    "freshness_lag_minutes_max": (math.ulp(0.0), math.inf),
    "record_count_delta_abs_max": (0.0, math.inf),
    "failed_jobs_count_max": (0.0, math.inf),
}


def _limit_problem(key: str, value) -> str | None:
    """Why ``value`` can't be the limit ``key``."""
    if type(value) is bool or not isinstance(value, Real) or not math.isfinite(value):
        return f"is {value!r}, not a number"
    low, high = ALLOWED_LIMITS[key]
    return None if low <= value <= high else f"is {value}, outside {low:g} to {high:g}"


@dataclass(frozen=True)
class Thresholds:
    """The limits from which a metric is a warning or critical, and the allowed number of failed jobs.

    Each tier needs exactly the keys of ``THRESHOLD_KEYS``. Critical limits may
    not be reached before those for a warning. A ``ValueError`` names
    everything that is wrong at once.
    """

    warning: Mapping[str, float] = field(default_factory=lambda: dict(DEFAULT_WARNING))
    critical: Mapping[str, float] = field(default_factory=lambda: dict(DEFAULT_CRITICAL))
    failed_jobs_count_max: float = 0

    def __post_init__(self):
        tiers = {"warning": self.warning, "critical": self.critical}
        given = {("failed jobs", "failed_jobs_count_max"): self.failed_jobs_count_max}
        wrong = {}
        for tier, limits in tiers.items():
            limits = limits if isinstance(limits, Mapping) else {}
            wrong |= {(tier, key): "is missing" for key in THRESHOLD_KEYS if key not in limits}
            wrong |= {(tier, key): "is unknown" for key in limits if key not in THRESHOLD_KEYS}
            given |= {(tier, key): value for key, value in limits.items() if key in THRESHOLD_KEYS}
        wrong |= {place: why for place, value in given.items() if (why := _limit_problem(place[1], value))}
        for _, key, direction, _ in NUMERIC_CHECKS:
            pair = [("warning", key), ("critical", key)]
            if not wrong.keys() & set(pair):
                first, last = (given[place] for place in (pair if direction == "above" else pair[::-1]))
                if first > last:
                    wrong["critical", key] = "is reached before the warning"
        if wrong:
            raise ValueError("thresholds: " + "; ".join(f"{tier} {key} {why}" for (tier, key), why in wrong.items()))

    @classmethod
    def from_mapping(cls, config: Mapping) -> "Thresholds":
        """Build from ``{"severity": {"warning": {...}, "critical": {...}}, "global": {"failed_jobs_count_max": n}}``."""
        severity = config.get("severity", {}) if isinstance(config, Mapping) else {}
        glob = config.get("global", {}) if isinstance(config, Mapping) else {}
        return cls(
            warning=severity.get("warning", {}),
            critical=severity.get("critical", {}),
            failed_jobs_count_max=glob.get("failed_jobs_count_max", 0),
        )


def threshold_text(value: Column) -> Column:
    """A threshold as the shortest decimal that reads back to it, in plain notation: 180.0, 0.1, 0.0001."""
    plain = F.regexp_replace(value.cast("decimal(38,18)").cast("string"), "0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    shortest = value.cast("string")
    return F.when(shortest.rlike("[eE]"), plain).otherwise(shortest)


def _tier(metric: str, key: str, direction: str, use_abs: bool, thresholds: Thresholds) -> Column:
    raw = F.col(metric).cast("double")
    value = F.abs(raw) if use_abs else raw
    crit, warn = float(thresholds.critical[key]), float(thresholds.warning[key])
    breach = (lambda limit: value < F.lit(limit)) if direction == "below" else (lambda limit: value > F.lit(limit))
    tier = F.when(breach(crit), F.struct(F.lit("critical").alias("severity"), F.lit(crit).alias("threshold_value")))
    tier = tier.when(breach(warn), F.struct(F.lit("warning").alias("severity"), F.lit(warn).alias("threshold_value")))
    return tier


def _check(metric: str, value: Column, tier: Column) -> Column:
    return F.struct(
        F.lit(metric).alias("metric_name"),
        value.cast("double").alias("metric_value"),
        tier.getField("threshold_value").cast("double").alias("threshold_value"),
        tier.getField("severity").cast("string").alias("severity"),
    )


def _numeric_checks(thresholds: Thresholds, names: tuple[str, ...] | None = None) -> list[Column]:
    return [
        _check(metric, F.col(metric), _tier(metric, key, direction, use_abs, thresholds))
        for metric, key, direction, use_abs in NUMERIC_CHECKS
        if names is None or metric in names
    ]


def _drift_check() -> Column:
    tier = F.when(
        F.col("schema_drift_flag"),
        F.struct(F.lit("warning").alias("severity"), F.lit(0.0).alias("threshold_value")),
    )
    return _check("schema_drift_flag", F.lit(1.0), tier)


def _failed_check(thresholds: Thresholds) -> Column:
    limit = float(thresholds.failed_jobs_count_max)
    tier = F.when(
        F.col("failed_jobs_count") > F.lit(limit),
        F.struct(F.lit("critical").alias("severity"), F.lit(limit).alias("threshold_value")),
    )
    return _check("failed_jobs_count", F.col("failed_jobs_count"), tier)


def _unpivot(metrics: DataFrame, checks: list[Column]) -> DataFrame:
    return metrics.select(*BATCH_KEY, F.inline(F.array(*checks)))


def classify_thresholds(
    metrics: DataFrame, thresholds: Thresholds | None = None, names: tuple[str, ...] | None = None
) -> DataFrame:
    """One row per batch and numeric metric with the severity reached and its threshold (NULL when fine).

    ``names`` limits the metrics; the columns of the others may then be missing.
    """
    out = _unpivot(metrics, _numeric_checks(thresholds or Thresholds(), names))
    return out.select(*BATCH_KEY, "metric_name", "metric_value", "threshold_value", "severity")


def schema_drift_incidents(batches: DataFrame) -> DataFrame:
    """A warning (value 1.0, threshold 0.0) for every batch whose declared signature drifted."""
    drifted = batches.where(~F.col("schema_hash").eqNullSafe(F.col("expected_schema_hash")))
    return drifted.select(
        *BATCH_KEY,
        F.lit("schema_drift_flag").alias("metric_name"),
        F.lit(1.0).alias("metric_value"),
        F.lit(0.0).alias("threshold_value"),
        F.lit("warning").alias("severity"),
    )


def failed_job_incidents(batches: DataFrame, failed_jobs_count_max: float = 0) -> DataFrame:
    """A critical for every batch whose failed-job count (0 or 1) exceeds the allowed maximum."""
    limit = float(Thresholds(failed_jobs_count_max=failed_jobs_count_max).failed_jobs_count_max)
    count = F.when(F.col("job_status") == "failed", F.lit(1.0)).otherwise(F.lit(0.0))
    return batches.where(count > F.lit(limit)).select(
        *BATCH_KEY,
        F.lit("failed_jobs_count").alias("metric_name"),
        count.alias("metric_value"),
        F.lit(limit).alias("threshold_value"),
        F.lit("critical").alias("severity"),
    )


def breaches(metrics: DataFrame, thresholds: Thresholds | None = None) -> DataFrame:
    """All breached checks of every metrics row: key, metric, signed value, threshold, severity."""
    thresholds = thresholds or Thresholds()
    checks = [*_numeric_checks(thresholds), _drift_check(), _failed_check(thresholds)]
    return _unpivot(metrics, checks).where(F.col("severity").isNotNull())


def render_incidents(incidents: DataFrame, sources: DataFrame) -> DataFrame:
    """Add title, details and the initial status 'open' to breach rows, naming the source verbatim."""
    named = incidents.join(sources.select("source_id", "source_name"), "source_id")
    title = F.concat(F.upper(F.col("severity")), F.lit(": "), F.col("source_name"), F.lit(" breached "), F.col("metric_name"))
    details = F.concat(
        F.lit("Source "),
        F.col("source_name"),
        F.lit(" breached "),
        F.col("metric_name"),
        F.lit(" on "),
        F.date_format(F.col("batch_date"), "yyyy-MM-dd"),
        F.lit(". Observed value: "),
        F.format_string("%.4f", F.col("metric_value")),
        F.lit("; threshold: "),
        threshold_text(F.col("threshold_value")),
        F.lit("."),
    )
    return named.select(
        F.col("source_id").cast("bigint").alias("source_id"),
        "batch_date",
        "metric_name",
        "metric_value",
        "threshold_value",
        "severity",
        title.alias("title"),
        details.alias("details"),
        F.lit("open").alias("status"),
    )


def build_incidents(metrics: DataFrame, sources: DataFrame, thresholds: Thresholds | None = None) -> DataFrame:
    """Zero to seven incident rows per metrics row: threshold breaches, drift and failed jobs, with text."""
    rendered = render_incidents(breaches(metrics, thresholds), sources)
    return rendered.select(
        "source_id", "batch_date", "metric_name", "metric_value", "threshold_value",
        "severity", "status", "title", "details",
    )


def breach_matrix(incidents: DataFrame) -> DataFrame:
    """Incidents and distinct sources per (metric, severity) pair that occurs."""
    return incidents.groupBy("metric_name", "severity").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_distinct("source_id").alias("sources"),
    )


def breach_streaks(incidents: DataFrame) -> DataFrame:
    """Runs of consecutive calendar days on which a source breached the same metric.

    Gaps and islands: within one (source, metric) the day number minus the
    row number is constant along a run. The window holds one row per breached
    day of one source and metric, so its size is bounded by the calendar.
    """
    order = Window.partitionBy("source_id", "metric_name").orderBy("batch_date")
    day = F.datediff(F.col("batch_date"), F.lit("1970-01-01").cast("date"))
    runs = incidents.select(
        "source_id", "metric_name", "batch_date", "severity",
        (day - F.row_number().over(order)).alias("_run"),
    )
    return runs.groupBy("source_id", "metric_name", "_run").agg(
        F.min("batch_date").alias("first_date"),
        F.max("batch_date").alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.count_if(F.col("severity") == "critical").cast("int").alias("critical_days"),
    ).drop("_run")
