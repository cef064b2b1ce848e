"""Sales restated with what is known today, and what that changed in closed months."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill import jobs, session
from starmill.functions.dates import FAR_FUTURE, file_date
from starmill.model import CUSTOMER_DIMENSION, PRODUCT_DIMENSION, SALES_FACT
from starmill.operators import facts as fx
from starmill.operators import quality
from starmill.operators.keys import dense_keys, pick_greatest
from starmill.operators.scd2 import dimension_columns, unknown_member
from starmill.plans.loading import fresh_warehouse
from starmill.plans.replay import WarehouseReplay
from starmill.specs import Scd2Spec
from starmill.warehouse import Warehouse

REVENUE_CHANGES_SQL = """
WITH loads AS (
    SELECT trim(source_system, ' ') AS source_system, trim(sales_id, ' ') AS sales_id, order_date, source_file,
           upper(trim(currency, ' ')) AS currency, net_amount, quantity,
           trim(customer_id, ' ') AS customer_id, trim(product_id, ' ') AS product_id,
           strptime(regexp_extract(source_file, '\\d{8}'), '%Y%m%d') <= last_day(order_date) AS in_time
    FROM sales_txn_raw WHERE order_date IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY coalesce(upper(source_system), ''), coalesce(sales_id, ''), order_date, in_time
        ORDER BY source_file DESC, net_amount DESC NULLS LAST, quantity DESC NULLS LAST, customer_id DESC NULLS LAST,
                 product_id DESC NULLS LAST, currency DESC NULLS LAST) AS place,
        bool_or(in_time) OVER (PARTITION BY coalesce(upper(source_system), ''), coalesce(sales_id, ''), order_date) AS known,
        bool_or(NOT in_time) OVER (PARTITION BY coalesce(upper(source_system), ''), coalesce(sales_id, ''), order_date) AS resent
    FROM loads),
states AS (
    SELECT date_trunc('month', order_date) AS month, currency, coalesce(net_amount, 0) AS amount, in_time AS at_close,
           NOT in_time OR NOT resent AS now, NOT known AS late
    FROM ranked WHERE place = 1)
SELECT CAST(month AS DATE) AS month, currency,
       CAST(coalesce(sum(amount) FILTER (at_close), 0) AS DECIMAL(28, 2)) AS revenue_at_close,
       count(*) FILTER (late) AS late_transactions,
       CAST(coalesce(sum(amount) FILTER (late), 0) AS DECIMAL(28, 2)) AS late_revenue,
       CAST(coalesce(sum(amount) FILTER (now), 0) - coalesce(sum(amount) FILTER (at_close), 0)
            - coalesce(sum(amount) FILTER (late), 0) AS DECIMAL(28, 2)) AS corrected_revenue,
       CAST(coalesce(sum(amount) FILTER (now), 0) AS DECIMAL(28, 2)) AS revenue_now
FROM states GROUP BY month, currency
"""


def revenue_changes_after_close(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and currency: revenue at month-end close and now, split into late sales and corrections.

    A transaction's date is part of its identity, so one pass over its loads
    finds both its row at the close of its month and its row now.
    """
    r = WarehouseReplay(spark, folder)
    dated = r.silver_sales.where("order_date is not null")
    loads = fx.batch_loads(dated, SALES_FACT, F.col("batch_id"), file_date("batch_id"))
    row = F.struct("_bo", "currency", F.coalesce("net_amount", F.lit(0).cast("decimal(18,2)")).alias("amount"))
    states = loads.groupBy("transaction_hash").agg(
        F.first(F.trunc("order_date", "month")).alias("month"),
        F.max(F.when(F.col("_loaded_on") <= F.last_day("order_date"), row)).alias("closed"),
        F.max(row).alias("now"),
    )
    none = F.lit(None).cast("decimal(18,2)")
    amounts = lambda state, *columns: F.struct(F.col(f"{state}.currency").alias("currency"), *columns)
    late = F.when(F.col("closed").isNull(), F.col("now.amount"))
    both = F.array(
        amounts("now", F.col("now.amount").alias("now"), none.alias("closed"), late.alias("late")),
        F.when(F.col("closed").isNotNull(), amounts("closed", none.alias("now"), F.col("closed.amount").alias("closed"), none.alias("late"))),
    )
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("decimal(28,2)")
    sums = states.select("month", F.inline(F.array_compact(both))).groupBy("month", "currency").agg(
        total("closed").alias("revenue_at_close"),
        F.count("late").alias("late_transactions"),
        total("late").alias("late_revenue"),
        total("now").alias("revenue_now"),
    )
    corrected = F.col("revenue_now") - F.col("revenue_at_close") - F.col("late_revenue")
    return sums.select(
        "month", "currency", "revenue_at_close", "late_transactions", "late_revenue",
        corrected.cast("decimal(28,2)").alias("corrected_revenue"), "revenue_now",
    )


def rebuilt_dimension(staged: DataFrame, spec: Scd2Spec) -> DataFrame:
    """All versions as if every row had been known from the start, unknown member included.

    ``staged`` comes from ``stage_versions``.  Of rows that start on one day the
    last one counts, and a row that changes nothing adds no version.
    """
    member = spec.natural_key
    rows = pick_greatest(
        staged.where(F.col(member).isNotNull()), [member, "effective_from"], [*spec.tie_break_columns, "batch_id", "attribute_hash"]
    )
    in_order = Window.partitionBy(member).orderBy("effective_from")
    changed = rows.withColumn("_previous", F.lag("attribute_hash").over(in_order)).where("_previous is null or _previous <> attribute_hash")
    periods = changed.withColumn("_next", F.lead("effective_from").over(in_order)).withColumns(
        {"effective_to": F.coalesce(F.date_sub("_next", 1), F.lit(FAR_FUTURE)), "is_current": F.col("_next").isNull()}
    )
    numbered = dense_keys(periods, [member, "effective_from"], spec.surrogate_key, 0)
    return numbered.select(*dimension_columns(spec)).unionByName(unknown_member(staged.sparkSession, spec))


def rebuild_gold(wh: Warehouse, customers: DataFrame, products: DataFrame, sales: DataFrame, now: dt.datetime) -> None:
    """Write both dimensions, the sales fact and its bridge anew, each replaced as a whole.

    ``customers`` and ``products`` are staged Silver rows, ``sales`` the latest
    row of every transaction.  Rebuilding again changes nothing.
    """
    run_id, started = str(uuid.uuid4()), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    target, pipeline = SALES_FACT.target_table, "rebuild_gold"
    try:
        dimensions = {}
        for name, spec, staged in (("customer", CUSTOMER_DIMENSION, customers), ("product", PRODUCT_DIMENSION, products)):
            wh.overwrite(rebuilt_dimension(staged, spec), "gold", spec.target_table)
            dimensions[name] = wh.read("gold", spec.target_table)
        members = {lookup.name: fx.member_versions(fx.version_chain(dimensions[lookup.name], lookup)) for lookup in SALES_FACT.dimensions}
        keyed = session.materialize(fx.key_rows(sales, members, SALES_FACT, None))
        wh.overwrite(fx.project_fact(keyed, SALES_FACT, now).hint("rebalance", "fact_batch_id"), "gold", target)
        wh.overwrite(fx.bridge_entries(keyed, SALES_FACT, now), "gold", SALES_FACT.bridge_table)
        references = {"dim_customer": dimensions["customer"], "dim_product": dimensions["product"]}
        checks = quality.table_checks(wh.read("gold", target), SALES_FACT.rules, references).withColumn("table_name", F.lit(target))
        for name, spec in (("customer", CUSTOMER_DIMENSION), ("product", PRODUCT_DIMENSION)):
            found = quality.table_checks(dimensions[name], spec.rules).withColumn("table_name", F.lit(spec.target_table))
            checks = checks.unionByName(found)
        jobs.log_table_checks(wh, checks, pipeline, now)
        rows = keyed.count()
        jobs.log_run(wh, run_id, pipeline, "ALL", target, "OK", started, (rows, rows, 0))
    except Exception as error:
        jobs.log_failure(wh, run_id, pipeline, "gold", target, target, started, error)
        raise


def rebuild_gold_from_silver(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact after rebuilding Gold from the whole Silver history at once."""
    r, wh = WarehouseReplay(spark, folder), fresh_warehouse(spark)
    latest = fx.latest_batch_rows(r.silver_sales, SALES_FACT, file_date("batch_id"))
    rebuild_gold(wh, r.staged_customers, r.staged_products, latest, r.now)
    return wh.read("gold", SALES_FACT.target_table).select(*fx.fact_columns(SALES_FACT))
