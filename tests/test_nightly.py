"""Night-by-night runs against stored tables equal the closed-form refresh.

Runs the incremental nightly job over every night of a small folder, with a
stop part-way through one night and a restart, and compares the stored fact
with the set-based nightly refresh of the same folder.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag
from starmill.functions.dates import file_date
from starmill.nightly import PIPELINE, NightlyRefresh, landing_nights
from starmill.plans import gold
from starmill.plans.nightly_log import COUNTS, LOG_COLUMNS, nightly_run_log
from starmill.sources.files import read_landed
from starmill.warehouse import Warehouse

FACT_COLS = ["transaction_hash", "sales_id", "date_key", "customer_key", "product_key", "quantity", "net_amount",
             "currency", "source_system", "batch_id", "needs_resolution", "fact_batch_id"]
TABLES = ("sales_txn_raw", "customer_master_raw", "product_master_raw")


@pytest.fixture(scope="module")
def first_nights(spark, small):
    """The first six landing days of the smallest scale, as their own folder."""
    root = tempfile.mkdtemp(prefix="first-nights-")
    for name in TABLES:
        rows = read_landed(spark, small, name).where(file_date("source_file") <= F.lit("2025-01-06").cast("date"))
        rows.coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


JOBS = {"customer_dimension": "dim_customer", "product_dimension": "dim_product", "sales_fact": "fact_sales", "resolution": "late_keys"}


def logged_runs(wh):
    """Run-log rows of the nightly jobs as (night, job, counts, status, quality status)."""
    log = wh.read("audit", "pipeline_run_log").where(F.col("pipeline_name") == PIPELINE)
    meta = F.from_json("run_metadata", "night date, step string, dq_status string")
    rows = log.select(meta.alias("m"), *COUNTS, "status").select("m.*", *COUNTS, "status").where("step <> 'calendar'")
    return rows.replace(JOBS, subset=["step"]).withColumnRenamed("step", "job").select(*LOG_COLUMNS)


def run_all_nights(spark, folder, stop_on_night=None):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="nightly-wh-"))
    wh.bootstrap()
    landed = [read_landed(spark, folder, t) for t in TABLES]
    job = NightlyRefresh(wh, *landed)
    for i, night in enumerate(landing_nights(*landed)):
        if i == stop_on_night:
            first = job.run(night, stop_after="customer_dimension")
            assert first[-1] == "customer_dimension"
            second = job.run(night)
            assert "calendar" not in second and "customer_dimension" not in second
        else:
            job.run(night)
    assert job.run(night) == []
    return wh


def test_a_load_reads_only_the_partitions_it_changes(spark):
    """Two batches, then a resend of one row, while the file of the batch it doesn't touch is unreadable."""
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="nightly-wh-"))
    wh.bootstrap()
    job = NightlyRefresh(wh, None, None, None)

    def load(batch, *hashes):
        rows = [(h, 20250101, 1, batch) for h in hashes]
        job._upsert_fact(spark.createDataFrame(rows, "transaction_hash string, date_key int, quantity int, fact_batch_id string")
                         .select(*[F.col(f.name) if f.name in ("transaction_hash", "date_key", "quantity", "fact_batch_id")
                                   else F.lit(None).cast(f.dataType).alias(f.name) for f in wh.tables["gold", "fact_sales"].schema]))

    load("a", "1", "2")
    load("b", "3")
    folder = os.path.join(wh.path("gold", "fact_sales").removeprefix("file:"), "fact_batch_id=b")
    (name,) = [n for n in os.listdir(folder) if n.endswith(".parquet")]
    with open(os.path.join(folder, name), "rb") as file:
        content = file.read()
    crc = os.path.join(folder, f".{name}.crc")
    for damaged in (b"not parquet", content):
        if os.path.exists(crc):
            os.remove(crc)
        with open(os.path.join(folder, name), "wb") as file:
            file.write(damaged)
        if damaged != content:
            load("c", "2", "4")
    spark.catalog.clearCache()
    stored = wh.read("gold", "fact_sales").select("transaction_hash", "fact_batch_id").collect()
    assert {tuple(r) for r in stored} == {("1", "a"), ("2", "c"), ("3", "b"), ("4", "c")} and len(stored) == 4


def test_nightly_job_matches_closed_form(spark, first_nights):
    wh = run_all_nights(spark, first_nights, stop_on_night=2)
    stored = wh.read("gold", "fact_sales").collect()
    expected = gold.nightly_gold_refresh(spark, first_nights).collect()
    assert_same_bag(stored, expected, FACT_COLS, "nightly fact")
    dim = wh.read("gold", "dim_customer").collect()
    replayed = gold.load_customer_dimension(spark, first_nights).collect()
    cols = ["customer_key", "customer_id", "attribute_hash", "effective_from", "effective_to", "is_current", "batch_id"]
    assert_same_bag(dim, replayed, cols, "customer dimension")
    assert_same_bag(logged_runs(wh).collect(), nightly_run_log(spark, first_nights).collect(), LOG_COLUMNS, "run log")
