"""Files load by their declaration, and tables take up new columns."""

from __future__ import annotations

import datetime as dt
import warnings

import pytest
from pyspark.sql import functions as F

from starmill import jobs, session
from starmill.model import GROWING_CUSTOMER_DATASET, PARTNER_SALES_DATASET
from starmill.operators.standardize import standardize
from starmill.sources.landing import land_named_files
from starmill.specs import ColumnRule, DatasetSpec
from starmill.warehouse import Warehouse

NOW = dt.datetime(2025, 5, 1)
COLUMNS = ["txn_no", "sold_on", "cust", "item", "qty", "amount"]
PARTNER_ROWS = [
    (" S1 ", "31.01.2025", "C;1", 'P"1', "3", "12.50", "partner_a.csv"),
    ("S2", "2025-01-31", "", None, "x", "n/a", "partner_a.csv"),
    ("S3\n", None, "\tC3 ", "P3", "-1", "-0.05", "partner_b 1.csv"),
    ("S4", "01.02.2025", "C4", "P4", "1", "1.00", "other.csv"),
]
LOADED = [
    ("S1", dt.date(2025, 1, 31), "C;1", 'P"1', 3, "12.50", "PARTNER", "partner_a.csv"),
    ("S2", None, "", None, None, None, "PARTNER", "partner_a.csv"),
    ("S3\n", None, "\tC3", "P3", -1, "-0.05", "PARTNER", "partner_b 1.csv"),
]


@pytest.fixture()
def warehouse(spark):
    wh = Warehouse(spark, session.scratch_root(spark))
    wh.bootstrap()
    return wh


def stored(wh, spec, *columns):
    rows = wh.read("silver", spec.silver_table).select(*columns)
    return sorted((tuple(row) for row in rows.collect()), key=str)


def test_partner_files_load_by_declaration_and_load_again(spark, warehouse):
    folder = f"{warehouse.root}/landing"
    rows = spark.createDataFrame(PARTNER_ROWS, ", ".join(f"{c} string" for c in [*COLUMNS, "file"]))
    names = land_named_files(rows, COLUMNS, "file", folder, sep=";")
    assert names == ["other.csv", "partner_a.csv", "partner_b 1.csv"]
    columns = ["sales_id", "order_date", "customer_id", "product_id", "quantity", F.col("net_amount").cast("string"), "source_system", "batch_id"]
    for _ in range(2):
        jobs.load_files(warehouse, folder, PARTNER_SALES_DATASET, NOW)
        assert stored(warehouse, PARTNER_SALES_DATASET, *columns) == sorted(LOADED, key=str)
    land_named_files(rows.where("txn_no = 'S2'"), COLUMNS, "file", folder, sep=";")
    jobs.load_files(warehouse, folder, PARTNER_SALES_DATASET, NOW)
    assert [row[0] for row in stored(warehouse, PARTNER_SALES_DATASET, "sales_id")] == ["S2", "S3\n"]


def test_unknown_transforms_and_missing_columns_are_errors(spark):
    rows = spark.createDataFrame([("x",)], "a string")
    spec = lambda *columns: DatasetSpec("d", "csv", rows.schema, columns, "d", "d")
    with pytest.raises(ValueError, match="unknown transform 'reverse'"):
        standardize(rows, spec(ColumnRule("a", ("reverse",))), "b", NOW)
    with pytest.raises(ValueError, match="'b' is not in the source"):
        standardize(rows, spec(ColumnRule("b")), "b", NOW)
    kept = standardize(rows, spec(ColumnRule("b", optional=True)), "b", NOW, keep=["a"])
    assert kept.columns == ["a", "batch_id", "processed_date"]


def test_table_widens_and_old_files_load_again_without_change(spark, warehouse):
    names = ["customer_id", "customer_name", "region", "channel", "email"]
    extracts = [
        spark.createDataFrame([(*[f" {n}" for n in names[:size]], f"{size}.csv")], ", ".join(f"{n} string" for n in [*names[:size], "source_file"]))
        for size in (3, 4, 5)
    ]
    warehouse.add_dataset(GROWING_CUSTOMER_DATASET)
    load = lambda rows: jobs.standardize_batches(warehouse, rows, GROWING_CUSTOMER_DATASET, NOW)
    for rows in extracts:
        load(rows)
    after = stored(warehouse, GROWING_CUSTOMER_DATASET, *names, "batch_id")
    # Declared columns are trimmed, e-mail comes as it is.
    assert after == [
        ("customer_id", "customer_name", "region", "channel", " email", "5.csv"),
        ("customer_id", "customer_name", "region", "channel", None, "4.csv"),
        ("customer_id", "customer_name", "region", None, None, "3.csv"),
    ]
    for rows in extracts:
        load(rows)
        assert stored(warehouse, GROWING_CUSTOMER_DATASET, *names, "batch_id") == after
    clash = extracts[0].withColumn("batch_id", F.lit("x"))
    with pytest.raises(ValueError, match="batch_id"):
        load(clash)


def test_a_broken_log_does_not_fail_the_load(spark, warehouse, monkeypatch):
    append = warehouse.append

    def broken(rows, layer, name):
        if layer == "audit":
            raise OSError("log is full")
        append(rows, layer, name)

    monkeypatch.setattr(warehouse, "append", broken)
    warehouse.add_dataset(GROWING_CUSTOMER_DATASET)
    rows = spark.createDataFrame([("C1", "N", "R", "a.csv")], "customer_id string, customer_name string, region string, source_file string")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        jobs.standardize_batches(warehouse, rows, GROWING_CUSTOMER_DATASET, NOW)
    assert {str(w.message).split()[0] for w in caught if "log is full" in str(w.message)} == {"dq_check_log", "pipeline_run_log"}
    assert stored(warehouse, GROWING_CUSTOMER_DATASET, "customer_id") == [("C1",)]
