"""The nightly Gold refresh, one night at a time against stored tables.

Order within a night: calendar, customer and product dimensions (that
night's master files), the sales fact (that night's sales files), then
late-key repair against the dimensions as they now stand.  Dimensions are
written before facts, and in repair the fact before the bridge, so a run
that stops part-way converges when repeated.  Each finished step writes a
run-log row naming the night and step, with its rows read, written and
rejected and the outcome of its table checks; a restarted night skips the steps
already logged and resumes at the first unfinished one.  Late-key repair can
also run alone.

Next states are computed from the stored tables, written under the
checkpoint folder, and only then replace the tables they were computed from.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill import fact_places, jobs, session
from starmill.functions.dates import date_key, file_date, utc_instant
from starmill.model import (
    CALENDAR_END,
    CALENDAR_START,
    CUSTOMER_DATASET,
    CUSTOMER_DIMENSION,
    PRODUCT_DATASET,
    PRODUCT_DIMENSION,
    SALES_DATASET,
    SALES_FACT,
)
from starmill.operators import facts as fx
from starmill.operators import quality
from starmill.operators.calendar import date_dimension
from starmill.operators.scd2 import apply_batches, stage_versions
from starmill.specs import SEVERITY_ERROR, DatasetSpec, Scd2Spec
from starmill.warehouse import Warehouse

PIPELINE = "nightly_gold_refresh"
STEPS = ("calendar", "customer_dimension", "product_dimension", "sales_fact", "resolution")
FINISHED = ("OK", "INITIAL_LOAD", "NO_CHANGES", "SKIPPED", "PARTIAL_RESOLUTION", "NOTHING_TO_DO")


class StepRun(NamedTuple):
    """Outcome of one step."""

    status: str
    rows_read: int = 0
    rows_written: int = 0
    rows_rejected: int = 0
    dq_status: str = "OK"


def landing_nights(*landed: DataFrame) -> list[dt.date]:
    """Every date carried by a landing file name, in order (a partition-sized list)."""
    nights = set()
    for df in landed:
        nights |= {r[0] for r in df.select(file_date("source_file")).distinct().collect() if r[0] is not None}
    return sorted(nights)


def dq_status(checks: DataFrame) -> str:
    """DQ_FAILED if a rule of error severity is broken."""
    broken = checks.where((F.col("severity") == SEVERITY_ERROR) & (F.col("check_status") == quality.FAILED))
    return "DQ_FAILED" if broken.limit(1).count() else "OK"


class NightlyRefresh:
    """Runs nights of the warehouse; ``landed`` maps dataset name to landed rows."""

    def __init__(self, wh: Warehouse, sales: DataFrame, customers: DataFrame, products: DataFrame):
        self.wh = wh
        self.landed = {"sales": sales, "customer": customers, "product": products}

    # Progress -------------------------------------------------------------
    def finished_steps(self, night: dt.date) -> set[str]:
        log = self.wh.read("audit", "pipeline_run_log").where(
            (F.col("pipeline_name") == PIPELINE) & F.col("status").isin(*FINISHED)
        )
        meta = F.from_json("run_metadata", "night string, step string")
        rows = log.select(meta.alias("m")).where(F.col("m.night") == night.isoformat()).select("m.step").distinct()
        return {r[0] for r in rows.collect()}

    def _log_step(self, night: dt.date, step: str, done: StepRun, started: dt.datetime) -> None:
        metadata = {"night": night.isoformat(), "step": step, "dq_status": done.dq_status}
        jobs.log_run(self.wh, self.run_id, PIPELINE, night.isoformat(), step, done.status, started, done[1:4], metadata)

    def repair_late_keys(self, night: dt.date, now: dt.datetime | None = None) -> StepRun:
        """Repair late keys alone, whatever else ran that night, with a run-log row of its own."""
        return self._step("resolution", night, now or dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None))

    def _step(self, step: str, night: dt.date, now: dt.datetime) -> StepRun:
        started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.run_id = str(uuid.uuid4())
        try:
            done = getattr(self, f"_{step}")(night, now)
        except Exception as exc:
            jobs.log_failure(self.wh, self.run_id, PIPELINE, "gold", step, step, started, exc, night.isoformat())
            raise
        self._log_step(night, step, done, started)
        return done

    def run(self, night: dt.date, now: dt.datetime | None = None, stop_after: str | None = None) -> list[str]:
        """Run the unfinished steps of ``night``; returns the steps run.

        ``stop_after`` ends the run after the named step, as a stopped job
        would; running the night again resumes at the next step.
        """
        now = now or dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
        done = self.finished_steps(night)
        ran = []
        for step in STEPS:
            if step in done:
                continue
            self._step(step, night, now)
            ran.append(step)
            if step == stop_after:
                break
        return ran

    # Steps ----------------------------------------------------------------
    def _tonight(self, dataset: str, night: dt.date) -> DataFrame:
        rows = self.landed[dataset]
        return rows.where(file_date("source_file") == F.lit(night))

    def _calendar(self, night: dt.date, now: dt.datetime) -> StepRun:
        del night, now
        if self.wh.read("gold", "dim_date").limit(1).count() == 0:
            calendar = date_dimension(self.wh.spark, CALENDAR_START, CALENDAR_END)
            self.wh.overwrite(calendar, "gold", "dim_date")
        return StepRun("OK")

    def _dimension(self, dataset: str, spec: DatasetSpec, dim: Scd2Spec, night, now) -> StepRun:
        rows = self._tonight(dataset, night)
        if rows.limit(1).count() == 0:
            return StepRun("SKIPPED", dq_status=self._quality(dim.target_table, dim.rules))
        jobs.standardize_batches(self.wh, rows, spec, now)
        batches = [r[0] for r in rows.select("source_file").distinct().collect()]
        silver = self.wh.read("silver", spec.silver_table).where(F.col("batch_id").isin(batches))
        staged = stage_versions(silver, dim, file_date("batch_id"))
        stored = self.wh.read("gold", dim.target_table)
        result = apply_batches(
            staged, dim, F.col("batch_id"), file_date("batch_id"), stored=stored, tie_break=dim.tie_break_columns
        )
        loads = result.batch_status.collect()
        rejected = result.rejected.count()
        next_state = session.materialize(result.dimension)
        self.wh.overwrite(next_state, "gold", dim.target_table)
        checked = self._log_checks(quality.table_checks(next_state, dim.rules), night, now, dim.target_table)
        status = min((load.status for load in loads), key=("INITIAL_LOAD", "OK", "NO_CHANGES", "SKIPPED").index)
        return StepRun(status, sum(load.rows for load in loads), sum(load.new_versions for load in loads), rejected, checked)

    def _quality(self, table: str, rules, references: dict[str, DataFrame] | None = None) -> str:
        """Quality status of a stored Gold table; a table without rows breaks no rule."""
        return dq_status(quality.table_checks(self.wh.read("gold", table), rules, references))

    def _customer_dimension(self, night, now) -> StepRun:
        return self._dimension("customer", CUSTOMER_DATASET, CUSTOMER_DIMENSION, night, now)

    def _product_dimension(self, night, now) -> StepRun:
        return self._dimension("product", PRODUCT_DATASET, PRODUCT_DIMENSION, night, now)

    def _chains(self) -> dict[str, DataFrame]:
        stored = {"customer": self.wh.read("gold", "dim_customer"), "product": self.wh.read("gold", "dim_product")}
        return {d.name: fx.version_chain(stored[d.name], d) for d in SALES_FACT.dimensions}

    def _sales_fact(self, night, now) -> StepRun:
        rows = self._tonight("sales", night)
        refs = {"dim_customer": self.wh.read("gold", "dim_customer"), "dim_product": self.wh.read("gold", "dim_product")}
        batches = {r.source_file: r["count"] for r in rows.groupBy("source_file").count().collect()}
        if not batches:
            return StepRun("SKIPPED", dq_status=self._quality("fact_sales", SALES_FACT.rules, refs))
        jobs.standardize_batches(self.wh, rows, SALES_DATASET, now)
        written = sum(self._load_batch(batch, now) for batch in sorted(batches))
        fact = self.wh.read("gold", "fact_sales")
        checks = quality.table_checks(fact, SALES_FACT.rules, refs)
        return StepRun("OK", sum(batches.values()), written, 0, self._log_checks(checks, night, now, SALES_FACT.target_table))

    def _load_batch(self, batch: str, now: dt.datetime) -> int:
        """Load one batch and return its number of transactions."""
        silver = self.wh.read("silver", SALES_DATASET.silver_table).where(F.col("batch_id") == batch)
        loads = fx.batch_loads(silver, SALES_FACT, F.col("batch_id"), file_date("batch_id"))
        keyed = session.materialize(fx.key_batch_loads(loads, self._chains(), SALES_FACT, as_of=None))
        new_rows = fx.project_fact(keyed, SALES_FACT, now)
        self._upsert_fact(new_rows)
        self._queue_misses(keyed, now)
        return keyed.count()

    def _upsert_fact(self, new_rows: DataFrame) -> None:
        """Replace stored rows with the same hash; read and rewrite only the partitions involved."""
        written = {r[0] for r in new_rows.select("fact_batch_id").distinct().collect()}
        affected = sorted(fact_places.batches_holding(self.wh, SALES_FACT, new_rows) | written)
        fact_places.record(self.wh, SALES_FACT, new_rows)
        stored = self.wh.read("gold", "fact_sales")
        hashes = new_rows.select("transaction_hash")
        kept = stored.where(F.col("fact_batch_id").isin(affected)).join(hashes, "transaction_hash", "left_anti")
        next_rows = session.materialize(kept.unionByName(new_rows.select(*stored.columns)))
        self.wh.replace_partitions(next_rows, "gold", "fact_sales")
        present = {r[0] for r in next_rows.select("fact_batch_id").distinct().collect()}
        for empty in sorted(set(affected) - present):
            self.wh.clear_partition("gold", "fact_sales", empty)

    def _queue_misses(self, keyed: DataFrame, now: dt.datetime) -> None:
        """Insert unseen entries; drop PENDING entries a reload no longer produces."""
        stored = self.wh.read("gold", "late_arriving_dimension_bridge")
        produced = fx.bridge_entries(keyed, SALES_FACT, now)
        reloaded = keyed.select("transaction_hash").distinct()
        superseded = (
            stored.where(F.col("resolution_status") == fx.PENDING)
            .join(reloaded, "transaction_hash", "left_semi")
            .join(produced.select("resolution_hash"), "resolution_hash", "left_anti")
            .select("resolution_hash")
        )
        remaining = stored.join(superseded, "resolution_hash", "left_anti")
        fresh = produced.join(stored.select("resolution_hash"), "resolution_hash", "left_anti")
        next_bridge = session.materialize(remaining.unionByName(fresh.select(*stored.columns)))
        self.wh.overwrite(next_bridge, "gold", "late_arriving_dimension_bridge")

    def _resolution(self, night, now) -> StepRun:
        fact = self.wh.read("gold", "fact_sales")
        bridge = self.wh.read("gold", "late_arriving_dimension_bridge")
        outcome = fx.resolve(fact, bridge, self._chains(), SALES_FACT, now)
        summary = outcome.summary.first()
        if not summary or not summary.pending:
            return StepRun("OK")
        matches = fx.match_pending(bridge, self._chains(), SALES_FACT).select("resolution_hash")
        entries = bridge.join(matches, "resolution_hash", "left_semi")
        patched = session.materialize(entries.select("transaction_hash", date_key("transaction_date").alias("date_key")))
        affected = fact_places.batches_holding(self.wh, SALES_FACT, patched)
        if affected:
            rows = outcome.fact.where(F.col("fact_batch_id").isin(sorted(affected)))
            self.wh.replace_partitions(session.materialize(rows), "gold", "fact_sales")
        self.wh.overwrite(session.materialize(outcome.bridge), "gold", "late_arriving_dimension_bridge")
        return StepRun(summary.status, summary.pending, summary.resolved, summary.remaining)

    def _log_checks(self, checks: DataFrame, night: dt.date, now: dt.datetime, table: str) -> str:
        """Log the table checks of this run and return the table's quality status."""
        checks = checks.cache()
        rows = checks.select(
            F.expr("uuid()").alias("check_id"),
            F.lit(self.run_id).alias("run_id"),
            F.lit(night.isoformat()).alias("batch_id"),
            "check_name",
            F.lit(table).alias("target_table"),
            "column_name",
            "check_status",
            F.lit("0").alias("expected_value"),
            F.col("rows_failed").cast("string").alias("actual_value"),
            F.col("rows_failed").alias("row_count"),
            utc_instant(now).alias("checked_at"),
            F.lit(PIPELINE).alias("pipeline_name"),
            "severity",
            "rows_checked",
            "message",
            F.lit(now.date()).alias("check_date"),
        )
        jobs.write_log(self.wh, rows, "dq_check_log")
        status = dq_status(checks)
        checks.unpersist()
        return status
