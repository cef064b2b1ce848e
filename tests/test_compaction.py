"""Compaction keeps every row and reduces files, for a whole table or chosen partitions."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from starmill.plans.ingestion import compact
from starmill.warehouse import FACT_SCHEMA, Warehouse


def rows(spark):
    data = [
        (f"h{i}", f"S{i}", 20260101 + i % 3, 1, 1, 1, Decimal("1.00"), "JPY", "ERP", f"b{i % 3}", False,
         dt.datetime(2026, 1, 1), f"b{i % 3}")
        for i in range(300)
    ]
    return spark.createDataFrame(data, FACT_SCHEMA)


def test_compaction_keeps_rows_and_reduces_files(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="compact-"))
    wh.bootstrap()
    wh.append(rows(spark).repartition(12), "gold", "fact_sales")
    before = sorted(map(tuple, wh.read("gold", "fact_sales").collect()))
    partial = compact(wh, "gold", "fact_sales", partitions=["b0"])
    assert partial["files_after"] < partial["files_before"]
    assert sorted(map(tuple, wh.read("gold", "fact_sales").collect())) == before
    whole = compact(wh, "gold", "fact_sales")
    assert whole["files_after"] == 3
    assert sorted(map(tuple, wh.read("gold", "fact_sales").collect())) == before
    again = compact(wh, "gold", "fact_sales")
    assert again["files_after"] == 3
    assert wh.read("gold", "fact_sales").where(F.col("fact_batch_id") == "b1").count() == 100
