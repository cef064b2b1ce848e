"""A table keeps its rows when a write fails, and the catalog alone tells where and what it is."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmill import session
from starmill.warehouse import Warehouse


@pytest.fixture()
def warehouse(spark):
    wh = Warehouse(spark, session.scratch_root(spark))
    wh.bootstrap()
    return wh


def reopened(wh):
    other = Warehouse(wh.spark, wh.root)
    other.bootstrap()
    return other


def test_failed_write_leaves_the_old_rows(spark, warehouse):
    (layer, name) = next(key for key, t in warehouse.tables.items() if not t.partition_by)
    column = warehouse.tables[(layer, name)].schema.fieldNames()[0]
    one = spark.range(1).select(F.lit(None).cast("string").alias(column))
    warehouse.overwrite(one, layer, name)
    with pytest.raises(Exception, match="broken on purpose"):
        warehouse.overwrite(one.where(F.raise_error(F.lit("broken on purpose")).isNull()), layer, name)
    assert warehouse.read(layer, name).count() == 1
    # The new rows may come from the table itself.
    warehouse.overwrite(warehouse.read(layer, name).union(warehouse.read(layer, name)), layer, name)
    assert reopened(warehouse).read(layer, name).count() == 2


def test_added_columns_are_known_to_the_next_job(spark, warehouse):
    (layer, name) = next(key for key, t in warehouse.tables.items() if not t.partition_by)
    column = warehouse.tables[(layer, name)].schema.fieldNames()[0]
    rows = spark.range(1).select(F.lit(None).cast("string").alias(column), F.lit("x").alias("added_later"))
    warehouse.replace_partitions(rows, layer, name, evolve=True)
    other = reopened(warehouse)
    other.replace_partitions(rows, layer, name, evolve=True)
    assert [row.added_later for row in other.read(layer, name).collect()] == ["x"]
