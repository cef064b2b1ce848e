"""Operational queries over the run and data-quality logs, and the alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starmill import jobs, session
from starmill.operators import audit
from starmill.plans.replay import run_clock
from starmill.sources.files import read_table
from starmill.warehouse import Warehouse

RUN_DAY = dt.date(2025, 10, 20)
FAILURE_AS_OF = dt.date(2026, 6, 30)


def runs_on_day(spark: SparkSession, folder: str, day: dt.date = RUN_DAY) -> DataFrame:
    """One UTC day's runs in start order."""
    runs = read_table(spark, folder, "run_log_raw")
    return audit.runs_on_day(runs, day).select(
        "run_id", "pipeline_name", "batch_id", "status", "rows_read", "rows_written", "rows_rejected",
        "started_at", "duration_seconds",
    )


def recent_dq_failures(spark: SparkSession, folder: str, as_of: dt.date = FAILURE_AS_OF) -> DataFrame:
    """Failed checks of the seven days before ``as_of`` and later, newest first."""
    checks = read_table(spark, folder, "dq_log_raw")
    return audit.recent_failures(checks, as_of).select(
        "check_id", "pipeline_name", "target_table", "check_name", "column_name", "row_count",
        "severity", "message", "checked_at",
    )


def _raised(spark: SparkSession, alerts: DataFrame) -> DataFrame:
    """Append ``alerts`` to the alert log of a new warehouse and return them."""
    wh = Warehouse(spark, session.scratch_root(spark))
    wh.bootstrap()
    jobs.raise_alerts(wh, alerts, run_clock())
    return alerts


def alert_row_count_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose rows written deviate by more than half from the previous seven."""
    return _raised(spark, audit.row_count_anomalies(read_table(spark, folder, "run_log_raw")))


def alert_sla_breach(spark: SparkSession, folder: str) -> DataFrame:
    """Business days whose Gold refresh finished after 06:00 Tokyo time."""
    return _raised(spark, audit.sla_breaches(read_table(spark, folder, "run_log_raw")))


def alert_dq_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Runs with at least one failed error-severity check."""
    return _raised(spark, audit.dq_failure_alerts(read_table(spark, folder, "dq_log_raw")))


def alert_job_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Failed runs with their error messages."""
    return _raised(spark, audit.job_failure_alerts(read_table(spark, folder, "run_log_raw")))


def dq_failure_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly data-quality results per check name."""
    return audit.dq_weekly_trend(read_table(spark, folder, "dq_log_raw"))


# Expected-result SQL (DuckDB) for the queries above, over the landed tables as views.

RUNS_ON_DAY_SQL = """
SELECT run_id, pipeline_name, batch_id, status, rows_read, rows_written, rows_rejected, started_at, duration_seconds
FROM run_log_raw
WHERE started_at >= TIMESTAMPTZ '2025-10-20 00:00:00+00' AND started_at < TIMESTAMPTZ '2025-10-21 00:00:00+00'
ORDER BY started_at, run_id
"""

RECENT_DQ_FAILURES_SQL = """
SELECT check_id, pipeline_name, target_table, check_name, column_name, row_count, severity, message, checked_at
FROM dq_log_raw
WHERE check_status = 'FAILED' AND checked_at >= TIMESTAMPTZ '2026-06-23 00:00:00+00'
ORDER BY checked_at DESC, check_id
"""

ROW_COUNT_ANOMALY_SQL = """
WITH b AS (
  SELECT run_id, target_object, started_at, rows_written,
         AVG(CAST(rows_written AS DOUBLE)) OVER (
           PARTITION BY target_object ORDER BY started_at, run_id
           ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline
  FROM run_log_raw)
SELECT run_id, target_object, started_at, rows_written, baseline,
       abs(rows_written - baseline) / baseline AS deviation, 'ROW_COUNT_ANOMALY' AS alert_type
FROM b
WHERE rows_written IS NOT NULL AND baseline > 0 AND abs(rows_written - baseline) > 0.5 * baseline
"""

SLA_BREACH_SQL = """
WITH r AS (
  SELECT CAST((started_at AT TIME ZONE 'UTC') + INTERVAL 9 HOUR AS DATE) AS business_date, completed_at
  FROM run_log_raw
  WHERE layer IN ('gold', 'resolution') AND completed_at IS NOT NULL),
d AS (SELECT business_date, max(completed_at) AS last_completed_at FROM r GROUP BY business_date)
SELECT business_date, last_completed_at, '06:00+09:00' AS sla_target,
       strftime((last_completed_at AT TIME ZONE 'UTC') + INTERVAL 9 HOUR, '%H:%M:%S') AS actual_time,
       'SLA_BREACH' AS alert_type
FROM d
WHERE (last_completed_at AT TIME ZONE 'UTC') + INTERVAL 9 HOUR > business_date + INTERVAL 6 HOUR
"""

DQ_FAILURE_ALERT_SQL = """
SELECT run_id, min(pipeline_name) AS pipeline_name, count(*) AS failed_checks,
       min(checked_at) AS first_failed_at, 'DQ_FAILURE' AS alert_type
FROM dq_log_raw
WHERE check_status = 'FAILED' AND severity = 'error'
GROUP BY run_id
"""

JOB_FAILURE_ALERT_SQL = """
SELECT run_id, pipeline_name, batch_id, started_at, error_message AS message, 'PIPELINE_FAILURE' AS alert_type
FROM run_log_raw
WHERE status = 'FAILED'
"""

DQ_WEEKLY_TREND_SQL = """
SELECT CAST(date_trunc('week', CAST(checked_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week, check_name,
       count(*) AS checks,
       count(*) FILTER (WHERE check_status = 'FAILED') AS failed,
       count(*) FILTER (WHERE check_status = 'WARNING') AS warnings,
       CAST(coalesce(sum(CASE WHEN check_status = 'FAILED' THEN coalesce(row_count, 0) ELSE 0 END), 0) AS BIGINT)
         AS failed_rows
FROM dq_log_raw
GROUP BY ALL
"""
