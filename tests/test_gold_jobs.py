"""Jobs on loaded Gold tables against plain SQL and against reloading without the undone batch."""

from __future__ import annotations

import calendar
import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag
from starmill import session
from starmill.functions.dates import file_date
from starmill.load_history import store_loads, undo_load
from starmill.model import SALES_FACT
from starmill.operators.facts import BRIDGE_COLUMNS
from starmill.plans import gold, ingestion
from starmill.plans.loading import fresh_warehouse
from starmill.plans.replay import WarehouseReplay
from starmill.sources.files import read_landed

OUTDATED_SQL = """
WITH versions AS (
    SELECT 'customer' AS dimension_name, customer_key AS k, customer_id AS member, effective_from, effective_to FROM customer
    UNION ALL SELECT 'product', product_key, product_id, effective_from, effective_to FROM product),
keys AS (
    SELECT *, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM (
        SELECT transaction_hash, 'customer' AS dimension_name, customer_key AS stored_key, date_key, net_amount FROM fact
        UNION ALL SELECT transaction_hash, 'product', product_key, date_key, net_amount FROM fact)
    WHERE stored_key <> -1)
SELECT f.transaction_hash, f.dimension_name, f.stored_key, n.k AS valid_key, f.net_amount
FROM keys f JOIN versions o ON o.dimension_name = f.dimension_name AND o.k = f.stored_key
JOIN versions n ON n.dimension_name = f.dimension_name AND n.member = o.member AND n.k <> -1
    AND f.day BETWEEN n.effective_from AND n.effective_to
WHERE NOT f.day BETWEEN o.effective_from AND o.effective_to
"""

MART_SQL = """
WITH now_customer AS (SELECT * FROM customer WHERE is_current AND customer_key <> -1),
now_product AS (SELECT * FROM product WHERE is_current AND product_key <> -1)
SELECT f.transaction_hash, f.sales_id, CAST(strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d') AS DATE) AS order_date,
       c.customer_id, c.region, c.channel,
       CASE WHEN f.customer_key = -1 THEN 'UNKNOWN' ELSE nc.region END AS current_region,
       CASE WHEN f.customer_key = -1 THEN 'UNKNOWN' ELSE nc.channel END AS current_channel,
       p.product_id, p.brand, p.category, p.status,
       CASE WHEN f.product_key = -1 THEN 'UNKNOWN' ELSE np.status END AS current_status,
       f.quantity, f.net_amount, f.currency, f.needs_resolution
FROM fact f JOIN customer c USING (customer_key) JOIN product p USING (product_key)
LEFT JOIN now_customer nc ON nc.customer_id = c.customer_id LEFT JOIN now_product np ON np.product_id = p.product_id
"""


@pytest.fixture(scope="module")
def tables(spark, odd):
    """The repaired fact and both final dimensions of the folder with odd rows, as views for plain SQL."""
    r = WarehouseReplay(spark, odd)
    views = {"fact": r.fact, "customer": r.customer.dimension, "product": r.product.dimension}
    database = duckdb.connect()
    for name, frame in views.items():
        (path,) = {file.rpartition("/")[0] for file in session.materialize(frame).inputFiles()}
        database.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path.removeprefix('file://')}/*.parquet'")
    return database


def rows_of(database, sql):
    found = database.sql(sql)
    return [dict(zip(found.columns, row)) for row in found.fetchall()]


def test_outdated_keys_and_mart_equal_plain_sql(spark, odd, tables):
    outdated = gold.outdated_fact_keys(spark, odd)
    expected = rows_of(tables, OUTDATED_SQL)
    assert expected
    assert_same_bag(outdated.collect(), expected, outdated.columns, "outdated keys")
    mart = gold.publish_sales_mart(spark, odd).where("order_date >= '2024-01-01' or order_date is null")
    # Dates outside the calendar read NULL.
    expected = rows_of(tables, f"SELECT * REPLACE (CASE WHEN order_date >= '2024-01-01' THEN order_date END AS order_date) FROM ({MART_SQL})")
    assert_same_bag(mart.collect(), expected, gold.MART_COLUMNS, "sales mart")


def test_publishing_again_replaces_the_mart(spark):
    wh = fresh_warehouse(spark)
    for rows in (5, 3):
        gold.publish(wh, spark.range(rows).select(F.col("id").alias("transaction_hash")))
        assert wh.read("gold", "sales_mart").count() == rows


def test_undoing_a_batch_equals_loading_without_it(spark, odd):
    loaded, without = WarehouseReplay(spark, odd), WarehouseReplay(spark, odd)
    without.__dict__["sales_raw"] = loaded.sales_raw.where(F.col("source_file") != gold.UNDONE_BATCH)
    wh = fresh_warehouse(spark)
    store_loads(wh, loaded.keyed_loads, SALES_FACT, loaded.now)
    fact_columns = [c for c in gold.FACT_OUT if c != "fact_loaded_at"]
    bridge_columns = [c for c in BRIDGE_COLUMNS if not c.endswith("timestamp")]
    expected = without.fact_loaded.collect(), without.bridge_loaded.collect()
    for batch in (gold.UNDONE_BATCH, gold.UNDONE_BATCH, "never loaded.csv"):
        undo_load(wh, SALES_FACT, batch, loaded.now)
        assert_same_bag(wh.read("gold", "fact_sales").collect(), expected[0], fact_columns, "fact")
        assert_same_bag(wh.read("gold", SALES_FACT.bridge_table).collect(), expected[1], bridge_columns, "bridge")
    log = wh.read("audit", "pipeline_run_log").where("pipeline_name = 'undo_fact_sales'").collect()
    assert sorted(row.status for row in log) == ["NO_CHANGES", "NO_CHANGES", "ROLLED_BACK"]


def plain_extracts(rows):
    """Each night's extract, one after the other; times in microseconds."""
    watermark = calendar.timegm((1900, 1, 1, 0, 0, 0)) * 10**6
    source, runs = [], []
    for night in sorted({night for night, _ in rows}):
        tonight = [changed for day, changed in rows if day == night]
        source += [changed for changed in tonight if changed is not None]
        highest = max(source, default=watermark)
        copied = sum(watermark < changed <= highest for changed in source)
        runs.append((night, watermark, highest if copied else watermark, copied, len(tonight) - copied))
        watermark = runs[-1][2]
    return runs


def test_nightly_extracts_equal_running_night_by_night(spark, odd):
    raw = read_landed(spark, odd, "customer_master_raw")
    rows = [tuple(row) for row in raw.select(file_date("source_file"), F.unix_micros("last_modified")).collect()]
    wh = fresh_warehouse(spark)
    source = raw.select(*ingestion.CUSTOMER_COLUMNS).withColumn("run_date", file_date("source_file"))
    destination = f"{wh.root}/landing/changes"
    runs = ingestion.extract_nights(wh, source, destination).collect()
    micros = lambda at: (at.astimezone(dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    found = sorted((r.run_date, micros(r.watermark_before), micros(r.watermark_after), r.rows_extracted, r.rows_left_behind) for r in runs)
    assert found == plain_extracts(rows)
    assert sum(run[3] + run[4] for run in found) == len(rows)
    # One file per night that copied something, and nothing is copied twice.
    files = spark.read.text(destination).select("_metadata.file_name").distinct().count()
    assert files == sum(run[3] > 0 for run in found)
    assert sum(run.rows_extracted for run in ingestion.extract_nights(wh, source, destination).collect()) == 0


def test_dimension_checks_tell_of_versions_that_start_together(spark, odd, tables):
    found = {(r.table_name, r.check_name): r for r in gold.gold_dimension_checks(spark, odd).collect()}
    assert len(found) == 10
    for table, member in (("customer", "customer_id"), ("product", "product_id")):
        groups = f"SELECT 1 FROM {table} GROUP BY {member}, effective_from HAVING count(*) > 1"
        [(expected,)] = tables.sql(f"SELECT count(*) FROM ({groups})").fetchall()
        row = found[f"dim_{table}", f"duplicate_key.{member},effective_from"]
        assert row.rows_failed == expected and row.check_status == ("FAILED" if expected else "PASSED")
        assert row.dq_status == ("DQ_FAILED" if expected else "OK") and bool(row.message) == bool(expected)
    assert found["dim_date", "row_count_min"].rows_checked == 2557
