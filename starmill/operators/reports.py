"""Star-schema reports and profiling over Gold and Silver tables.

Joins from facts to dimensions are on surrogate keys.  Unmatched facts all
carry the unknown key, so they are filtered out (or kept apart) before the
join instead of piling onto one join task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import lookup_join


def _measures(count_name: str, units_name: str, revenue_name: str) -> list[Column]:
    return [
        F.count(F.lit(1)).alias(count_name),
        F.sum("quantity").cast("bigint").alias(units_name),
        F.round(F.sum("net_amount"), 2).cast("decimal(29,2)").alias(revenue_name),
    ]


def resolved_facts(fact: DataFrame) -> DataFrame:
    return fact.where(~F.col("needs_resolution"))


def sales_by_member(
    fact: DataFrame,
    dimension: DataFrame,
    surrogate_key: str,
    group_columns: Sequence[str],
    restate: bool = False,
    natural_key: str | None = None,
) -> DataFrame:
    """Transactions, units and revenue per member under current attributes.

    Resolved facts join the version their key points to and keep only
    current versions, so sales recorded on closed versions drop out.  With
    ``restate`` each version is mapped to the current version of the same
    natural key first, so every resolved fact counts.
    """
    facts = resolved_facts(fact).select(surrogate_key, "quantity", "net_amount")
    if restate:
        current = dimension.where(F.col("is_current")).select(
            natural_key, *[F.col(c).alias(f"_cur_{c}") for c in group_columns if c != natural_key]
        )
        mapping = dimension.select(surrogate_key, natural_key).join(current, natural_key, "left").select(
            surrogate_key,
            F.col(natural_key).alias(f"_cur_{natural_key}"),
            *[F.col(f"_cur_{c}") for c in group_columns if c != natural_key],
        )
        side = mapping.select(
            F.col(surrogate_key).alias("_k"), *[F.col(f"_cur_{c}").alias(c) for c in group_columns]
        )
    else:
        side = dimension.where(F.col("is_current")).select(
            F.col(surrogate_key).alias("_k"), *group_columns
        )
    joined = lookup_join(facts, side, surrogate_key, "_k", None, "inner")
    return (
        joined.groupBy(*group_columns)
        .agg(*_measures("transactions", "total_units", "revenue_jpy"))
        .orderBy(F.desc_nulls_last("revenue_jpy"))
    )


def daily_sales(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Transactions, units and revenue per calendar day with sales."""
    facts = resolved_facts(fact).where(F.col("date_key").isNotNull()).select("date_key", "quantity", "net_amount")
    days = calendar.select("date_key", "calendar_date", "day_name")
    return (
        facts.join(F.broadcast(days), "date_key")
        .groupBy("calendar_date", "day_name")
        .agg(*_measures("transactions", "units_sold", "revenue_jpy"))
        .orderBy("calendar_date")
    )


def member_sales_as_of(
    fact: DataFrame,
    dimension: DataFrame,
    calendar: DataFrame,
    natural_key_value: str,
) -> DataFrame:
    """One customer's facts with the attributes of the version each points to."""
    versions = dimension.where(
        (F.col("customer_id") == F.lit(natural_key_value)) & (F.col("customer_key") != -1)
    ).select("customer_key", "customer_id", "customer_name", "channel", "effective_from", "effective_to", "is_current")
    days = calendar.select("date_key", F.col("calendar_date").alias("order_date"))
    facts = fact.select("customer_key", "date_key", "sales_id", "net_amount")
    return (
        facts.join(F.broadcast(versions), "customer_key")
        .join(F.broadcast(days), "date_key")
        .select(
            "sales_id", "order_date", "customer_id", "customer_name", "channel",
            "effective_from", "effective_to", "is_current", "net_amount",
        )
        .orderBy("order_date")
    )


def unresolved_report(fact: DataFrame, bridge: DataFrame) -> DataFrame:
    """Flagged facts with the natural key still pending for each dimension."""
    pending = bridge.where(F.col("resolution_status") == "PENDING")
    per_txn = pending.groupBy("transaction_hash").agg(
        F.max(F.when(F.col("dimension_name") == "customer", F.col("natural_key"))).alias("unresolved_customer_nk"),
        F.max(F.when(F.col("dimension_name") == "product", F.col("natural_key"))).alias("unresolved_product_nk"),
    )
    flagged = fact.where(F.col("needs_resolution")).select(
        "transaction_hash", "sales_id", "customer_key", "product_key", "needs_resolution", "net_amount"
    )
    return flagged.join(per_txn, "transaction_hash", "left")


def bridge_status(bridge: DataFrame) -> DataFrame:
    """Entries per (dimension, status)."""
    return (
        bridge.groupBy("dimension_name", "resolution_status")
        .agg(F.count(F.lit(1)).alias("entries"))
        .orderBy("dimension_name", "resolution_status")
    )


def pending_aging(bridge: DataFrame, as_of: dt.date) -> DataFrame:
    """Pending entries by dimension and age band of the transaction date."""
    age = F.datediff(F.lit(as_of), F.col("transaction_date"))
    band = (
        F.when(F.col("transaction_date").isNull(), "no date")
        .when(age <= 7, "0-7")
        .when(age <= 30, "8-30")
        .when(age <= 90, "31-90")
        .otherwise(">90")
    )
    return (
        bridge.where(F.col("resolution_status") == "PENDING")
        .withColumn("age_band", band)
        .groupBy("dimension_name", "age_band")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.countDistinct("natural_key").alias("distinct_keys"),
        )
    )


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL count per column and the row count, in one aggregation."""
    cols = list(columns or df.columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("bigint").alias("null_count")) for i, c in enumerate(cols)]
    )
    return counts.select(F.inline(rows), F.col("_total").cast("bigint").alias("total_rows"))


def value_counts(df: DataFrame, column: str, count_name: str = "rows") -> DataFrame:
    """Frequency table of one column, most frequent first; NULL is its own value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name)).orderBy(F.desc(count_name))


def negative_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is below zero (NULL is not), lowest first."""
    return df.where(F.col(column) < 0).orderBy(column)


def layer_counts(frames: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One row per (label, frame) with its row count, as a union of one-row aggregates."""
    out = None
    for label, frame in frames:
        part = frame.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(label).alias("layer"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out
