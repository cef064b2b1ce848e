"""Standardization, re-runs, rollback, masking and streaming arrival on small made-up files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmill import jobs
from starmill.model import CUSTOMER_DATASET, SALES_DATASET, SALES_SOURCE, landing_schema
from starmill.plans.loading import customers_for_reader
from starmill.sources.landing import land_files
from starmill.streaming.arrival import ingest_on_arrival
from starmill.warehouse import Warehouse

NOW = dt.datetime(2026, 1, 2)
SILVER = ["sales_id", "order_date", "customer_id", "product_id", "quantity", "net_amount", "currency",
          "source_system", "batch_id"]


def sale(sid, cust, batch, amount="10.00"):
    day = dt.date(2026, 1, int(batch[-6:-4]))
    return (sid, day, cust, " P1 ", 1, Decimal(amount), " jpy", "pos ", batch,
            dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))


F1, F2, F3 = "sales_transactions_20260101.csv", "sales_transactions_20260102.csv", "sales_transactions_20260103.csv"
ROWS = [
    sale(" S1 ", "C1", F1), sale("S1", "C1", F1), sale("S2", None, F1, "-5.00"),
    sale("S3", "C2\t", F2), sale(None, None, F2),
    sale("S4", "C3", F3),
]


def new_warehouse(spark) -> Warehouse:
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.bootstrap()
    return wh


@pytest.fixture()
def landed(spark):
    return spark.createDataFrame(ROWS, landing_schema(SALES_SOURCE, "sales"))


def silver_rows(wh):
    rows = wh.read("silver", "sales_transactions").select(*SILVER).collect()
    return sorted((tuple(r) for r in rows), key=repr)


def test_standardize_and_rerun(spark, landed):
    wh = new_warehouse(spark)
    result = jobs.standardize_batches(wh, landed, SALES_DATASET, NOW)
    rows = silver_rows(wh)
    assert len(rows) == 6
    assert ("S1", dt.date(2026, 1, 1), "C1", "P1", 1, Decimal("10.00"), "JPY", "POS", F1) in rows
    assert ("S3", dt.date(2026, 1, 2), "C2\t", "P1", 1, Decimal("10.00"), "JPY", "POS", F2) in rows
    statuses = {r.batch_id: r.status for r in result.status.collect()}
    assert statuses == {F1: "DQ_FAILED", F2: "DQ_FAILED", F3: "OK"}
    errors = sorted((r.batch_id, r.error_reason) for r in wh.read("silver", "sales_transactions_error").collect())
    assert errors == [(F1, "NULL in column 'customer_id'"), (F2, "NULL in column 'customer_id'"),
                      (F2, "NULL in column 'sales_id'")]
    bronze = wh.read("bronze", "sales_transactions").collect()
    assert {r.batch_id for r in bronze} == {F3}
    jobs.standardize_batches(wh, landed, SALES_DATASET, NOW)
    assert silver_rows(wh) == rows
    assert wh.read("silver", "sales_transactions_error").count() == 3
    fixed = landed.where(F.col("source_file") == F2).withColumns(
        {"sales_id": F.coalesce("sales_id", F.lit("S5")), "customer_id": F.coalesce("customer_id", F.lit("C9"))}
    )
    jobs.standardize_batches(wh, fixed, SALES_DATASET, NOW)
    assert {r.batch_id for r in wh.read("silver", "sales_transactions_error").collect()} == {F1}
    runs = wh.read("audit", "pipeline_run_log").collect()
    assert len(runs) == 3 + 3 + 1
    assert wh.read("audit", "dq_check_log").where("batch_id = '%s'" % F3).count() == 2 * 6


def test_rollback_removes_one_batch_and_reload_restores(spark, landed):
    wh = new_warehouse(spark)
    jobs.standardize_batches(wh, landed, SALES_DATASET, NOW)
    before = silver_rows(wh)
    jobs.rollback_batch(wh, SALES_DATASET, F1)
    after = silver_rows(wh)
    assert after == [r for r in before if r[-1] != F1]
    assert {r.batch_id for r in wh.read("silver", "sales_transactions_error").collect()} == {F2}
    jobs.rollback_batch(wh, SALES_DATASET, F1)
    jobs.rollback_batch(wh, SALES_DATASET, "never_loaded.csv")
    assert silver_rows(wh) == after
    jobs.standardize_batches(wh, landed.where(F.col("source_file") == F1), SALES_DATASET, NOW)
    assert silver_rows(wh) == before


def test_customer_names_masked_on_read_everywhere(spark):
    wh = new_warehouse(spark)
    rows = [("C1", "Aoba", "N", "R", "a@x", dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), "customer_master_20260101.csv"),
            (None, "Kawa", "N", "R", "k@x", None, "customer_master_20260101.csv")]
    df = spark.createDataFrame(rows, landing_schema(CUSTOMER_DATASET.source_schema, "customer"))
    jobs.standardize_batches(wh, df, CUSTOMER_DATASET, NOW)
    for layer, table in (("bronze", "customer_master"), ("silver", "customer_master"), ("silver", "customer_master_error")):
        masked = {r.customer_name for r in customers_for_reader(wh, layer, table, ["sales_manager"]).collect()}
        clear = {r.customer_name for r in customers_for_reader(wh, layer, table, ["pii_reader"]).collect()}
        assert masked <= {"A**a", "K**a"} and clear <= {"Aoba", "Kawa"} and masked
    assert {r.customer_name for r in wh.read("silver", "customer_master").collect()} == {"Aoba", "Kawa"}


def test_arrival_stream_survives_restarts(spark, landed):
    wh = new_warehouse(spark)
    landing = os.path.join(wh.root, "landing")
    checkpoint = os.path.join(wh.root, "_stream")
    columns = [f.name for f in SALES_SOURCE.fields]
    land_files(landed.where(F.col("source_file") == F1), columns, "source_file", landing)
    ingest_on_arrival(wh, landing, SALES_DATASET, checkpoint, NOW, max_files_per_trigger=1)
    ingest_on_arrival(wh, landing, SALES_DATASET, checkpoint, NOW)
    land_files(landed.where(F.col("source_file") != F1), columns, "source_file", landing)
    ingest_on_arrival(wh, landing, SALES_DATASET, checkpoint, NOW, max_files_per_trigger=1)
    streamed = silver_rows(wh)
    batch = new_warehouse(spark)
    jobs.standardize_batches(batch, landed, SALES_DATASET, NOW)
    assert streamed == silver_rows(batch)
    runs = wh.read("audit", "pipeline_run_log").collect()
    assert sorted(r.batch_id for r in runs) == sorted([F1, F2, F3])


def test_divert_mode_keeps_only_clean_rows(spark, landed):
    wh = new_warehouse(spark)
    result = jobs.standardize_batches(wh, landed, SALES_DATASET, NOW, mode="divert")
    assert len(silver_rows(wh)) == 4
    assert wh.read("silver", "sales_transactions_error").count() == 3
    counts = {r.batch_id: r.check_status for r in result.checks.where("check_name = 'row_count_silver_vs_source'").collect()}
    assert set(counts.values()) == {"PASSED"}


def test_failed_run_is_logged_per_batch(spark, landed):
    wh = new_warehouse(spark)
    broken = SALES_DATASET.__class__(**{**SALES_DATASET.__dict__, "columns": (*SALES_DATASET.columns,
                                        type(SALES_DATASET.columns[0])("no_such_column"))})
    with pytest.raises(ValueError):
        jobs.standardize_batches(wh, landed, broken, NOW)
    runs = wh.read("audit", "pipeline_run_log").collect()
    assert sorted(r.batch_id for r in runs) == [F1, F2, F3]
    assert {r.status for r in runs} == {"FAILED"} and all("no_such_column" in r.error_message for r in runs)
