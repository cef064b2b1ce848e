"""Jobs: read, run operators, write tables, and log every run.

A job never stops at the first failure silently: it records a FAILED run
row with the error and re-raises.  Counts that go to the logs are computed
as DataFrames; only batch lists and scalars reach the Spark driver.
"""

from __future__ import annotations

import datetime as dt
import json
import traceback
import uuid
import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import as_utc, utc_instant
from starmill.operators import quality
from starmill.operators.standardize import LANDING_COLUMNS, stamp_batch, standardize, undeclared_columns
from starmill.sources.files import read_declared, with_source_file
from starmill.specs import DatasetSpec
from starmill.warehouse import Warehouse


@dataclass
class JobResult:
    run_id: str
    status: DataFrame  # one row per batch: batch_id, status and counts
    checks: DataFrame  # data-quality results of the run


def _run_rows(
    wh: Warehouse,
    per_batch: DataFrame,
    run_id: str,
    pipeline: str,
    layer: str,
    source: str,
    target: str,
    started: dt.datetime,
    completed: dt.datetime,
) -> DataFrame:
    """Run-log rows from (batch_id, status, rows_read, rows_written, rows_rejected)."""
    return per_batch.select(
        F.lit(run_id).alias("run_id"),
        F.lit(pipeline).alias("pipeline_name"),
        "batch_id",
        F.lit(layer).alias("layer"),
        F.lit(source).alias("source_object"),
        F.lit(target).alias("target_object"),
        "status",
        F.col("rows_read").cast("bigint"),
        F.col("rows_written").cast("bigint"),
        F.col("rows_rejected").cast("bigint"),
        utc_instant(started).alias("started_at"),
        utc_instant(completed).alias("completed_at"),
        F.lit((completed - started).total_seconds()).alias("duration_seconds"),
        F.lit(None).cast("string").alias("error_message"),
        F.lit(None).cast("string").alias("error_stacktrace"),
        F.lit(wh.prefix).alias("catalog_name"),
        F.lit("prod").alias("environment"),
        F.to_json(F.struct(F.lit(run_id).alias("run_id"))).alias("run_metadata"),
        F.lit(started.date()).alias("run_date"),
    )


def log_run(
    wh: Warehouse, run_id: str, pipeline: str, batch_id: str, target: str, status: str, started: dt.datetime,
    counts: tuple[int | None, int | None, int | None], metadata: dict | None = None,
) -> None:
    """Log one finished Gold run with its rows read, written and rejected."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = (
        run_id, pipeline, batch_id, "gold", target, target, status, *counts, as_utc(started), as_utc(now),
        (now - started).total_seconds(), None, None, wh.prefix, "prod", json.dumps(metadata or {"run_id": run_id}), started.date(),
    )
    write_log(wh, wh.spark.createDataFrame([row], wh.tables[("audit", "pipeline_run_log")].schema), "pipeline_run_log")


def log_table_checks(wh: Warehouse, checks: DataFrame, pipeline: str, now: dt.datetime) -> None:
    """Append results of table rules (see ``quality.table_checks``) with their ``table_name`` to the log of checks."""
    rows = checks.select(
        F.expr("uuid()").alias("check_id"),
        F.lit(str(uuid.uuid4())).alias("run_id"),
        "check_name",
        F.col("table_name").alias("target_table"),
        "check_status",
        F.col("rows_failed").alias("row_count"),
        utc_instant(now).alias("checked_at"),
        F.lit(pipeline).alias("pipeline_name"),
        "severity",
        "rows_checked",
        "message",
        F.lit(now.date()).alias("check_date"),
    )
    write_log(wh, rows, "dq_check_log")


def log_failure(
    wh: Warehouse, run_id: str, pipeline: str, layer: str, source: str, target: str,
    started: dt.datetime, exc: BaseException, batch_id: str | list[str] | None = None,
) -> None:
    """Record a failed run, one row per batch it was loading; never raises itself."""
    try:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        batch_ids = batch_id if isinstance(batch_id, list) and batch_id else [batch_id]
        rows = [(
            run_id, pipeline, b, layer, source, target, "FAILED", None, None, None, as_utc(started), as_utc(now),
            (now - started).total_seconds(), str(exc), traceback.format_exc(),
            wh.prefix, "prod", None, started.date(),
        ) for b in batch_ids]
        wh.append(wh.spark.createDataFrame(rows, wh.tables[("audit", "pipeline_run_log")].schema), "audit", "pipeline_run_log")
    except Exception:
        pass


def write_log(wh: Warehouse, rows: DataFrame, table: str) -> None:
    """Append to an audit log; if that fails, the load it tells of stands and the error is reported."""
    try:
        wh.append(rows, "audit", table)
    except Exception as error:
        warnings.warn(f"{table} was not written: {error}", RuntimeWarning, stacklevel=2)


def load_files(wh: Warehouse, folder: str, spec: DatasetSpec, now: dt.datetime) -> JobResult:
    """Load the files of ``folder`` that a dataset declares, each as its own batch.

    Files are chosen by the declared name pattern and read with the declared
    options and columns; nothing is inferred.  A file loaded before is replaced.
    """
    wh.add_dataset(spec)
    rows = read_declared(wh.spark, folder, spec.file_format, spec.source_schema, spec.reader_options, spec.file_glob)
    return standardize_batches(wh, with_source_file(rows), spec, now)


def standardize_batches(
    wh: Warehouse,
    landed: DataFrame,
    spec: DatasetSpec,
    now: dt.datetime,
    batch_column: str = "source_file",
    pipeline: str | None = None,
    mode: str = "copy",
) -> JobResult:
    """Load every batch in ``landed`` (one per ``batch_column`` value) to Silver.

    Steps: Bronze snapshot of the latest batch replaces the Bronze table;
    Silver partitions of the batches are replaced; rows breaking an
    error-severity rule go to the error table (its partitions of these
    batches are replaced, and cleared where a batch is now clean); DQ
    results and one run row per batch go to the audit logs.

    Source columns that the dataset doesn't declare pass through as they are,
    and the first load that brings a column adds it to the tables.

    ``mode="copy"`` keeps rejected rows in Silver too; ``mode="divert"``
    keeps only clean rows there, and the Silver row count is then checked as
    kept plus rejected rows.
    """
    if mode not in ("copy", "divert"):
        raise ValueError(f"unknown quarantine mode {mode!r}")
    pipeline = pipeline or f"standardize_{spec.name}"
    run_id = str(uuid.uuid4())
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    batches: list[str] = []
    try:
        batches = sorted(r[0] for r in landed.select(batch_column).distinct().collect())
        if not batches:
            return JobResult(run_id, wh.spark.createDataFrame([], "batch_id string, status string"), wh.spark.createDataFrame([], "batch_id string"))
        rules = spec.rules or quality.default_rules(spec)
        silver = standardize(landed, spec, F.col(batch_column), now, keep=undeclared_columns(landed, spec, batch_column))
        rejected = None
        if mode == "divert":
            bad = quality.any_error(rules)
            rejected = silver.where(bad)
            silver = silver.where(~bad)
        wh.replace_partitions(silver, "silver", spec.silver_table, evolve=True)

        latest = batches[-1]
        bronze = stamp_batch(landed.where(F.col(batch_column) == latest).drop(batch_column, *LANDING_COLUMNS), latest, now)
        wh.evolve(bronze, "bronze", spec.bronze_table)
        wh.overwrite(bronze, "bronze", spec.bronze_table)

        written = wh.read("silver", spec.silver_table).where(F.col("batch_id").isin(batches))
        checked = written if rejected is None else written.unionByName(rejected, allowMissingColumns=True)
        errors = quality.quarantine(checked, rules, now)
        wh.replace_partitions(errors, "silver", spec.bad_record_table, evolve=True)
        with_errors = {r[0] for r in errors.select("batch_id").distinct().collect()}
        stale = set(wh.partitions("silver", spec.bad_record_table)) & (set(batches) - with_errors)
        for batch in sorted(stale):
            wh.clear_partition("silver", spec.bad_record_table, batch)

        source_counts = landed.groupBy(F.col(batch_column).alias("batch_id")).agg(
            F.count(F.lit(1)).alias("source_rows")
        )
        silver_counts = checked.groupBy("batch_id").agg(F.count(F.lit(1)).alias("silver_rows"))
        # Bronze holds the latest batch alone, so only that one can be counted there.
        stored = wh.read("bronze", spec.bronze_table).where(F.col("batch_id") == latest).count()
        counts = (
            source_counts.join(silver_counts, "batch_id", "left")
            .withColumn("bronze_rows", F.when(F.col("batch_id") == latest, F.lit(stored)).otherwise(F.col("source_rows")))
            .cache()
        )
        report = quality.batch_report(
            checked, rules, counts.select("batch_id", "source_rows"), counts.select("batch_id", "bronze_rows", "silver_rows")
        ).cache()
        checked_at = utc_instant(now)
        dq_rows = report.join(counts.select("batch_id", "source_rows"), "batch_id").select(
            F.expr("uuid()").alias("check_id"),
            F.lit(run_id).alias("run_id"),
            "batch_id",
            "check_name",
            F.lit(spec.silver_table).alias("target_table"),
            "column_name",
            "check_status",
            "expected_value",
            "actual_value",
            "row_count",
            checked_at.alias("checked_at"),
            F.lit(pipeline).alias("pipeline_name"),
            "severity",
            F.col("source_rows").cast("bigint").alias("rows_checked"),
            F.lit(None).cast("string").alias("message"),
            F.lit(now.date()).alias("check_date"),
        )
        write_log(wh, dq_rows, "dq_check_log")

        # Per-batch run counts come from the report (a few rows per batch):
        # rejected rows are one per broken error-severity row rule.
        is_error_rule = (F.col("severity") == "error") & ~F.col("check_name").startswith("row_count")
        per_batch = (
            report.groupBy("batch_id")
            .agg(
                F.max("batch_status").alias("status"),
                F.sum(F.when(is_error_rule, F.col("row_count")).otherwise(0)).cast("bigint").alias("rows_rejected"),
            )
            .join(counts, "batch_id", "left")
            .select(
                "batch_id",
                "status",
                F.col("source_rows").alias("rows_read"),
                F.coalesce(F.col("silver_rows"), F.lit(0)).alias("rows_written"),
                "rows_rejected",
            )
            .cache()
        )
        completed = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        runs = _run_rows(wh, per_batch, run_id, pipeline, "silver", "landing", spec.silver_table, started, completed)
        write_log(wh, runs, "pipeline_run_log")
        for frame in (per_batch, report, counts):
            frame.unpersist()
        return JobResult(run_id, per_batch, report)
    except Exception as exc:
        log_failure(wh, run_id, pipeline, "silver", "landing", spec.silver_table, started, exc, batches)
        raise


def rollback_batch(wh: Warehouse, spec: DatasetSpec, batch_id: str) -> None:
    """Remove one batch from the Silver and error tables and log the rollback."""
    run_id = str(uuid.uuid4())
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    pipeline = f"rollback_{spec.name}"
    try:
        removed = wh.read("silver", spec.silver_table).where(F.col("batch_id") == batch_id).count()
        wh.clear_partition("silver", spec.silver_table, batch_id)
        wh.clear_partition("silver", spec.bad_record_table, batch_id)
        completed = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        per_batch = wh.spark.createDataFrame(
            [(batch_id, "ROLLED_BACK", 0, removed, 0)],
            "batch_id string, status string, rows_read bigint, rows_written bigint, rows_rejected bigint",
        )
        wh.append(
            _run_rows(wh, per_batch, run_id, pipeline, "silver", spec.silver_table, spec.silver_table, started, completed),
            "audit", "pipeline_run_log",
        )
    except Exception as exc:
        log_failure(wh, run_id, pipeline, "silver", spec.silver_table, spec.silver_table, started, exc, batch_id)
        raise



def raise_alerts(wh: Warehouse, alerts: DataFrame, now: dt.datetime, environment: str = "prod") -> None:
    """Append alerts of any type to the alert log."""
    from starmill.operators.audit import alert_rows

    rows = alert_rows(alerts, now, environment).withColumn("alert_date", F.lit(now.date()))
    wh.append(rows, "audit", "alert_log")
