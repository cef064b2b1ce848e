"""Run, data-quality and alert logs, and the alerts derived from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.dates import iso_week_start, utc_date, utc_instant, zone_date, zone_wall_clock

TOKYO_OFFSET_HOURS = 9

RUN_LOG_COLUMNS = [
    "run_id", "pipeline_name", "batch_id", "layer", "source_object", "target_object", "status",
    "rows_read", "rows_written", "rows_rejected", "started_at", "completed_at", "duration_seconds",
    "error_message", "error_stacktrace", "catalog_name", "environment", "run_metadata",
]

DQ_LOG_COLUMNS = [
    "check_id", "run_id", "batch_id", "check_name", "target_table", "column_name", "check_status",
    "expected_value", "actual_value", "row_count", "checked_at", "pipeline_name", "severity",
    "rows_checked", "message",
]

ALERT_LOG_COLUMNS = [
    "alert_id", "run_id", "alert_type", "severity", "pipeline_name", "batch_id", "message",
    "notify_email", "notification_status", "sla_target", "actual_time", "created_at", "environment",
]


def runs_on_day(run_log: DataFrame, day: dt.date) -> DataFrame:
    """A day's runs (UTC) in start order; the range filter reaches the scan."""
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    return run_log.where((F.col("started_at") >= utc_instant(start)) & (F.col("started_at") < utc_instant(end))).orderBy("started_at", "run_id")


def recent_failures(dq_log: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Failed checks from ``as_of`` minus ``days`` onwards, newest first."""
    since = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())
    return dq_log.where(
        (F.col("check_status") == "FAILED") & (F.col("checked_at") >= utc_instant(since))
    ).orderBy(F.desc("checked_at"), "check_id")


def with_baseline(run_log: DataFrame, window: int = 7) -> DataFrame:
    """Adds ``baseline``: the mean of the rows written by the target's ``window`` previous runs.

    A target's runs are averaged day by day, and each day starts with the last
    runs before it, so that the log of one target is shared out over many tasks.
    """
    order = ["started_at", "run_id"]
    runs = run_log.withColumns(
        {"_day": F.coalesce(F.floor(F.unix_seconds("started_at") / 86400), F.lit(-(1 << 40))), "_carried": F.lit(False)}
    )
    backwards = Window.partitionBy("target_object", "_day").orderBy(F.desc("started_at"), F.desc("run_id"))
    last = runs.withColumn("_back", F.row_number().over(backwards)).where(F.col("_back") <= window)
    ends = last.groupBy("target_object", "_day").agg(F.collect_list(F.struct(*order, "rows_written")).alias("_runs"))
    # Each of these days has a run, so the last ``window`` runs lie within as many days.
    days_before = Window.partitionBy("target_object").orderBy("_day").rowsBetween(-window, -1)
    before = F.reverse(F.array_sort(F.flatten(F.collect_list("_runs").over(days_before))))
    starts = ends.select("target_object", "_day", F.slice(before, 1, window).alias("_runs"))
    carried = starts.select("target_object", "_day", F.inline("_runs"), F.lit(True).alias("_carried"))
    by_day = Window.partitionBy("target_object", "_day").orderBy(F.desc("_carried"), *order).rowsBetween(-window, -1)
    both = runs.unionByName(carried, allowMissingColumns=True)
    averaged = both.withColumn("baseline", F.avg(F.col("rows_written").cast("double")).over(by_day))
    return averaged.where(~F.col("_carried")).select(*run_log.columns, "baseline")


def row_count_anomalies(run_log: DataFrame, window: int = 7, threshold: float = 0.5) -> DataFrame:
    """Runs whose rows written deviate from the mean of the target's previous runs."""
    base = with_baseline(run_log.select("run_id", "target_object", "started_at", "rows_written"), window)
    dev = F.abs(F.col("rows_written") - F.col("baseline"))
    return base.where(
        F.col("rows_written").isNotNull() & (F.col("baseline") > 0) & (dev > F.lit(threshold) * F.col("baseline"))
    ).select(
        "run_id", "target_object", "started_at", "rows_written", "baseline",
        (dev / F.col("baseline")).alias("deviation"),
        F.lit("ROW_COUNT_ANOMALY").alias("alert_type"),
    )


def sla_breaches(
    run_log: DataFrame,
    layers: tuple[str, ...] = ("gold", "resolution"),
    cutoff: dt.time = dt.time(6, 0),
    offset_hours: int = TOKYO_OFFSET_HOURS,
) -> DataFrame:
    """Business days (at the given UTC offset) whose last Gold run finished after ``cutoff``."""
    runs = run_log.where(F.col("layer").isin(*layers) & F.col("completed_at").isNotNull())
    per_day = runs.groupBy(zone_date("started_at", offset_hours).alias("business_date")).agg(
        F.max("completed_at").alias("last_completed_at")
    )
    cutoff_seconds = cutoff.hour * 3600 + cutoff.minute * 60 + cutoff.second - offset_hours * 3600
    deadline = F.timestamp_seconds(
        F.unix_date("business_date").cast("bigint") * 86400 + F.lit(cutoff_seconds)
    )
    return per_day.where(F.col("last_completed_at") > deadline).select(
        "business_date",
        "last_completed_at",
        F.lit(f"{cutoff.strftime('%H:%M')}+{offset_hours:02d}:00").alias("sla_target"),
        zone_wall_clock("last_completed_at", offset_hours).alias("actual_time"),
        F.lit("SLA_BREACH").alias("alert_type"),
    )


def dq_failure_alerts(dq_log: DataFrame) -> DataFrame:
    """One alert per run with at least one failed error-severity check."""
    failed = dq_log.where((F.col("check_status") == "FAILED") & (F.col("severity") == "error"))
    return failed.groupBy("run_id").agg(
        F.min("pipeline_name").alias("pipeline_name"),
        F.count(F.lit(1)).alias("failed_checks"),
        F.min("checked_at").alias("first_failed_at"),
    ).select("run_id", "pipeline_name", "failed_checks", "first_failed_at", F.lit("DQ_FAILURE").alias("alert_type"))


def job_failure_alerts(run_log: DataFrame) -> DataFrame:
    """One alert per run with status FAILED."""
    return run_log.where(F.col("status") == "FAILED").select(
        "run_id", "pipeline_name", "batch_id", "started_at",
        F.col("error_message").alias("message"),
        F.lit("PIPELINE_FAILURE").alias("alert_type"),
    )


def dq_weekly_trend(dq_log: DataFrame) -> DataFrame:
    """Per ISO week (Monday) and check: results, failures, warnings, failed rows."""
    week = iso_week_start(utc_date("checked_at"))
    failed = F.col("check_status") == "FAILED"
    return dq_log.groupBy(week.alias("week"), "check_name").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(failed).alias("failed"),
        F.count_if(F.col("check_status") == "WARNING").alias("warnings"),
        F.sum(F.when(failed, F.coalesce(F.col("row_count"), F.lit(0))).otherwise(0)).cast("bigint").alias("failed_rows"),
    )


def alert_rows(alerts: DataFrame, now: dt.datetime, environment: str = "prod") -> DataFrame:
    """Alert-log rows for alerts of any type, ready to append."""
    cols = set(alerts.columns)

    def pick(name: str):
        return F.col(name).cast("string") if name in cols else F.lit(None).cast("string")

    message = F.coalesce(pick("message"), F.to_json(F.struct(*[F.col(c) for c in alerts.columns])))
    return alerts.select(
        F.expr("uuid()").alias("alert_id"),
        pick("run_id").alias("run_id"),
        F.col("alert_type"),
        F.lit("high").alias("severity"),
        pick("pipeline_name").alias("pipeline_name"),
        pick("batch_id").alias("batch_id"),
        message.alias("message"),
        F.lit(None).cast("string").alias("notify_email"),
        F.lit("PENDING").alias("notification_status"),
        pick("sla_target").alias("sla_target"),
        pick("actual_time").alias("actual_time"),
        utc_instant(now).alias("created_at"),
        F.lit(environment).alias("environment"),
    )
