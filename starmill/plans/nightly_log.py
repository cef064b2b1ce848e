"""The run log of every nightly Gold job, worked out for all nights in one pass.

Each night loads its dimensions, then its sales, then repairs late keys.  What
a job counts depends on the nights before, but only through dates: when a
version was added, when a transaction was loaded again, and when a missing
member arrived.  So the log follows from counting those events per night and
adding them up over the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.dates import file_date
from starmill.model import CUSTOMER_DIMENSION, PRODUCT_DIMENSION, SALES_FACT
from starmill.operators import facts as fx
from starmill.operators.scd2 import Scd2Result
from starmill.plans.replay import WarehouseReplay
from starmill.specs import FactSpec, Scd2Spec

COUNTS = ["rows_read", "rows_written", "rows_rejected"]
LOG_COLUMNS = ["night", "job", *COUNTS, "status", "dq_status"]


def landing_nights(*landed: DataFrame) -> DataFrame:
    """``night``: every date that a landing file name carries."""
    dates = None
    for rows in landed:
        found = rows.select("source_file").distinct().select(file_date("source_file").alias("night"))
        dates = found if dates is None else dates.unionByName(found)
    return dates.where("night is not null").distinct()


def dimension_runs(result: Scd2Result) -> DataFrame:
    """What each night's load of a dimension read, added and rejected."""
    night = file_date("batch_id").alias("night")
    rejected = result.rejected.groupBy("batch_id").agg(F.count("*").alias("rows_rejected"))
    batches = result.batch_status.join(rejected, "batch_id", "left")
    # A night with several files tells of the one that did most.
    weight = F.when(F.col("status") == "INITIAL_LOAD", 3).when(F.col("status") == "OK", 2).otherwise(1)
    return batches.groupBy(night).agg(
        F.sum("rows").alias("rows_read"),
        F.sum("new_versions").alias("rows_written"),
        F.sum(F.coalesce("rows_rejected", F.lit(0))).alias("rows_rejected"),
        F.max_by("status", weight).alias("status"),
    )


def broken_dimension(result: Scd2Result, spec: Scd2Spec) -> DataFrame:
    """``broken_from``: first night on which the dimension breaks an error rule.

    Keys are always set.  A start date may be missing, or two versions of one
    member may start on the same day; neither is ever mended by a later load.
    """
    nights = F.sort_array(F.collect_list("_loaded_on"))
    starts = result.versions.groupBy(spec.natural_key, "effective_from").agg(nights.alias("_nights"))
    broken = F.when(F.col("effective_from").isNull(), F.get("_nights", F.lit(0))).otherwise(F.get("_nights", F.lit(1)))
    return starts.agg(F.min(broken).alias("broken_from"))


def fact_runs(silver: DataFrame, keyed: DataFrame) -> DataFrame:
    """What each night's load of the fact read and wrote."""
    night = file_date("batch_id").alias("night")
    read = silver.groupBy("batch_id").agg(F.count("*").alias("rows_read"))
    written = keyed.groupBy("batch_id").agg(F.count("*").alias("rows_written"))
    both = read.join(written, "batch_id", "left").groupBy(night)
    return both.agg(F.sum("rows_read").alias("rows_read"), F.sum("rows_written").alias("rows_written")).withColumns(
        {"rows_rejected": F.lit(0), "status": F.lit("OK")}
    )


def key_events(keyed: DataFrame, versions: dict[str, DataFrame], spec: FactSpec) -> DataFrame:
    """Late keys queued, dropped by a newer load, and resolved, per ``night``.

    A missing key waits from its load until the transaction is loaded again or,
    if that comes first, until the member's first version arrives and starts
    early enough.
    """
    newer = F.lead("_loaded_on").over(Window.partitionBy("transaction_hash").orderBy("_bo"))
    waiting = keyed.withColumn("_until", newer).where("needs_resolution")
    events = None
    for lookup in spec.dimensions:
        missing = waiting.where(F.col(lookup.surrogate_key) == lookup.unknown_key).select(
            F.col(lookup.natural_key_source).alias("_member"), F.col(spec.transaction_date_column).alias("_date"), "_loaded_on", "_until"
        )
        first = versions[lookup.name].groupBy(F.col(lookup.natural_key_dimension).alias("_member")).agg(
            F.min("first_loaded_on").alias("_arrived"), F.min("effective_from").alias("_from")
        )
        # Equal cases are counted once, so that a common missing key joins as one row.
        cases = missing.groupBy("_member", "_date", "_loaded_on", "_until").agg(F.count("*").alias("_n"))
        arrived = F.when(F.col("_from") <= F.col("_date"), F.col("_arrived"))
        resolved = F.when(arrived < F.coalesce("_until", F.lit("9999-12-31").cast("date")), arrived)
        ends = cases.join(first, "_member", "left").withColumn("_resolved", resolved)
        event = lambda night, kind: F.struct(night.alias("night"), F.lit(kind).alias("event"), F.col("_n").alias("n"))
        dropped = F.when(F.col("_resolved").isNull(), F.col("_until"))
        kinds = F.array(event(F.col("_loaded_on"), "queued"), event(dropped, "dropped"), event(F.col("_resolved"), "resolved"))
        events = ends.select(F.inline(kinds)) if events is None else events.unionByName(ends.select(F.inline(kinds)))
    totals = [F.sum(F.when(F.col("event") == name, F.col("n")).otherwise(0)).alias(name) for name in ("queued", "dropped", "resolved")]
    return events.where("night is not null").groupBy("night").agg(*totals)


def repair_runs(nights: DataFrame, events: DataFrame) -> DataFrame:
    """Late keys waiting before each night's repair, resolved by it, and still waiting."""
    counts = nights.join(events, "night", "left").fillna(0)
    so_far = Window.orderBy("night").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.sum(F.col("queued") - F.col("dropped") - F.col("resolved")).over(so_far)
    return counts.select(
        "night",
        (left + F.col("resolved")).alias("rows_read"),
        F.col("resolved").alias("rows_written"),
        left.alias("rows_rejected"),
        F.when(left > 0, "PARTIAL_RESOLUTION").otherwise("OK").alias("status"),
    )


def job_log(nights: DataFrame, job: str, runs: DataFrame, broken_from: DataFrame | None = None) -> DataFrame:
    """Log rows of one job for every night; a night without its files is skipped."""
    rows = nights.join(runs, "night", "left").fillna(0, COUNTS).fillna("SKIPPED", ["status"])
    quality: Column = F.lit("OK")
    if broken_from is not None:
        rows = rows.join(F.broadcast(broken_from), how="left")  # one row
        quality = F.when(F.col("night") >= F.col("broken_from"), "DQ_FAILED").otherwise("OK")
    counts = [F.col(name).cast("bigint").alias(name) for name in COUNTS]
    return rows.select("night", F.lit(job).alias("job"), *counts, "status", quality.alias("dq_status"))


def nightly_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row per night and Gold job: rows read, written and rejected, load status and quality status."""
    r = WarehouseReplay(spark, folder)
    nights = landing_nights(r.sales_raw, r.customer_raw, r.product_raw)
    versions = {"customer": r.customer.versions, "product": r.product.versions}
    undated = r.keyed_loads.where("date_key is null").agg(F.min("_loaded_on").alias("broken_from"))
    return (
        job_log(nights, "dim_customer", dimension_runs(r.customer), broken_dimension(r.customer, CUSTOMER_DIMENSION))
        .unionByName(job_log(nights, "dim_product", dimension_runs(r.product), broken_dimension(r.product, PRODUCT_DIMENSION)))
        .unionByName(job_log(nights, "fact_sales", fact_runs(r.silver_sales, r.keyed_loads), undated))
        .unionByName(job_log(nights, "late_keys", repair_runs(nights, key_events(r.keyed_loads, versions, SALES_FACT))))
        .select(*LOG_COLUMNS)
    )
