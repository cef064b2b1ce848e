"""Star-schema reports over the repaired Gold state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.model import SALES_DATASET
from starmill.operators import reports
from starmill.operators.quality import quarantine
from starmill.operators.joins import lookup_join
from starmill.operators.masking import filter_rows_by_role
from starmill.plans.replay import WarehouseReplay
from starmill.sources.files import read_table

REPORT_DAY = dt.date(2026, 6, 30)


def sales_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved sales per customer under current attributes (closed versions drop out)."""
    r = WarehouseReplay(spark, folder)
    return reports.sales_by_member(
        r.fact, r.customer.dimension, "customer_key", ["customer_id", "customer_name", "region", "channel"]
    )


def sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved sales per product under current attributes (closed versions drop out)."""
    r = WarehouseReplay(spark, folder)
    return reports.sales_by_member(
        r.fact, r.product.dimension, "product_key", ["product_id", "product_name", "brand", "status"]
    )


def sales_by_customer_restated(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved sales per customer, every version mapped to the current one."""
    r = WarehouseReplay(spark, folder)
    return reports.sales_by_member(
        r.fact, r.customer.dimension, "customer_key", ["customer_id", "customer_name", "region", "channel"],
        restate=True, natural_key="customer_id",
    )


def sales_by_product_restated(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved sales per product, every version mapped to the current one."""
    r = WarehouseReplay(spark, folder)
    return reports.sales_by_member(
        r.fact, r.product.dimension, "product_key", ["product_id", "product_name", "brand", "status"],
        restate=True, natural_key="product_id",
    )


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved sales per calendar day."""
    r = WarehouseReplay(spark, folder)
    return reports.daily_sales(r.fact, r.calendar)


def customer_sales_as_of(spark: SparkSession, folder: str, customer_id: str = "C000000001") -> DataFrame:
    """One customer's sales with the attributes valid at the time of each sale."""
    r = WarehouseReplay(spark, folder)
    return reports.member_sales_as_of(r.fact, r.customer.dimension, r.calendar, customer_id)


def unresolved_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Facts still waiting for a member, with the pending natural keys."""
    r = WarehouseReplay(spark, folder)
    return reports.unresolved_report(r.unresolved, r.bridge).select(
        "transaction_hash", "sales_id", "customer_key", "product_key", "needs_resolution", "net_amount",
        "unresolved_customer_nk", "unresolved_product_nk",
    )


def unresolved_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Facts with an unknown key after repair."""
    r = WarehouseReplay(spark, folder)
    return r.fact.where(F.col("needs_resolution")).drop("fact_loaded_at")


def bridge_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Bridge entries by dimension and status after repair."""
    return reports.bridge_status(WarehouseReplay(spark, folder).bridge)


def pending_key_aging(spark: SparkSession, folder: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    """Pending bridge entries by dimension and age band."""
    return reports.pending_aging(WarehouseReplay(spark, folder).bridge, as_of)


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of source, Bronze, Silver, error table and fact against the source."""
    r = WarehouseReplay(spark, folder)
    last = r.sales_raw.agg(F.max("source_file")).first()[0]
    errors = quarantine(r.silver_sales, SALES_DATASET.rules, r.now)
    counts = reports.layer_counts(
        [
            ("source", r.sales_raw),
            ("bronze", r.sales_raw.where(F.col("source_file") == F.lit(last))),
            ("silver", r.silver_sales),
            ("error", errors),
            ("fact", r.fact_loaded),
        ]
    )
    # The union holds five rows, so a window over all of them is a single tiny task.
    source = F.max(F.when(F.col("layer") == "source", F.col("row_count"))).over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("source_rows", source).withColumn(
        "difference", F.col("row_count") - F.col("source_rows")
    )


def batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per sales file: source, Silver, quarantined, fact and unresolved rows."""
    r = WarehouseReplay(spark, folder)
    source = r.sales_raw.groupBy(F.col("source_file").alias("batch_id")).agg(F.count(F.lit(1)).alias("source_rows"))
    silver = r.silver_sales.groupBy("batch_id").agg(F.count(F.lit(1)).alias("silver_rows"))
    errors = quarantine(r.silver_sales, SALES_DATASET.rules, r.now).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("error_rows")
    )
    facts = r.fact_loaded.groupBy(F.col("fact_batch_id").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_if(F.col("needs_resolution")).alias("unresolved_rows")
    )
    out = source.join(silver, "batch_id", "left").join(errors, "batch_id", "left").join(facts, "batch_id", "left")
    return out.fillna(0, ["silver_rows", "error_rows", "fact_rows", "unresolved_rows"]).select(
        "batch_id",
        *[F.col(c).cast("bigint").alias(c) for c in ("source_rows", "silver_rows", "error_rows", "fact_rows", "unresolved_rows")],
    )


def monthly_revenue_by_region_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per customer region as recorded on each sale's version."""
    r = WarehouseReplay(spark, folder)
    days = r.calendar.select("date_key", F.trunc("calendar_date", "month").alias("month"))
    facts = r.fact.where(~F.col("needs_resolution") & F.col("date_key").isNotNull()).select(
        "customer_key", "date_key", "quantity", "net_amount"
    )
    versions = r.customer.dimension.select(F.col("customer_key").alias("_k"), "region")
    joined = lookup_join(facts.join(F.broadcast(days), "date_key"), versions, "customer_key", "_k", None, "inner")
    return joined.groupBy("month", "region").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.round(F.sum("net_amount"), 2).cast("decimal(29,2)").alias("revenue"),
    )


def channel_revenue_as_of_vs_current(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per channel attributed at sale time versus to current channels."""
    r = WarehouseReplay(spark, folder)
    dim = r.customer.dimension
    current = dim.where(F.col("is_current")).select("customer_id", F.col("channel").alias("current_channel"))
    versions = dim.select(
        F.col("customer_key").alias("_k"), "customer_id", F.col("channel").alias("as_of_channel")
    ).join(current, "customer_id", "left")
    facts = r.fact.where(~F.col("needs_resolution")).select("customer_key", "net_amount")
    joined = lookup_join(facts, versions, "customer_key", "_k", None, "inner")
    both = joined.select(
        F.inline(
            F.array(
                F.struct(F.col("as_of_channel").alias("channel"), F.col("net_amount").alias("a"), F.lit(None).cast("decimal(18,2)").alias("c")),
                F.struct(F.col("current_channel").alias("channel"), F.lit(None).cast("decimal(18,2)").alias("a"), F.col("net_amount").alias("c")),
            )
        )
    )
    zero = F.lit(0).cast("decimal(29,2)")
    return both.groupBy("channel").agg(
        F.coalesce(F.round(F.sum("a"), 2).cast("decimal(29,2)"), zero).alias("revenue_as_of"),
        F.coalesce(F.round(F.sum("c"), 2).cast("decimal(29,2)"), zero).alias("revenue_current"),
    )


# Role whose visible sales the row-filter query returns.
FILTERED_ROLE = "sales_analyst_north"


def region_row_filter(spark: SparkSession, folder: str, role: str = FILTERED_ROLE) -> DataFrame:
    """Repaired facts visible to ``role`` by its region grants."""
    r = WarehouseReplay(spark, folder)
    grants = read_table(spark, folder, "row_grants")
    visible = filter_rows_by_role(
        r.fact, r.customer.dimension, grants, role, "customer_key", "customer_key", "region"
    )
    return visible.drop("fact_loaded_at")
