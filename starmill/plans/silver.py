"""Silver-layer queries: standardized batches, their checks and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.dates import file_date
from starmill.functions.text import strip_spaces
from starmill.model import (
    CUSTOMER_DATASET,
    CUSTOMER_DIMENSION,
    PII_EXEMPT_ROLES,
    SALES_DATASET,
    SALES_FACT,
)
from starmill.operators import facts as fx
from starmill.operators import quality, reports
from starmill.operators.keys import dedupe_by_hash, pick_greatest
from starmill.operators.masking import apply_masks, hash_columns
from starmill.operators.scd2 import stage_versions
from starmill.plans.replay import WarehouseReplay
from starmill.specs import ColumnMask
from starmill.sources.files import read_landed

SILVER_SALES_COLUMNS = [
    "sales_id", "order_date", "customer_id", "product_id", "quantity", "net_amount",
    "currency", "source_system", "batch_id", "processed_date",
]


def sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Error rows of every sales batch: one per (row, broken error rule)."""
    r = WarehouseReplay(spark, folder)
    return quality.quarantine(r.silver_sales, SALES_DATASET.rules, r.now)


def sales_dq_results(spark: SparkSession, folder: str) -> DataFrame:
    """Per sales batch, one result per declared check plus the batch status.

    Row counts compare each batch's landed rows with the rows standardized
    for it; all row rules of a batch share one aggregation.
    """
    r = WarehouseReplay(spark, folder)
    source = r.sales_raw.groupBy(F.col("source_file").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("source_rows")
    )
    report = quality.batch_report(r.silver_sales, SALES_DATASET.rules, source)
    return report.select(
        "batch_id", "check_name", "column_name", "check_status", "expected_value",
        "actual_value", "row_count", "batch_status",
    )


def transaction_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Idempotency hash of every standardized sales row."""
    r = WarehouseReplay(spark, folder)
    return fx.with_transaction_hash(r.silver_sales, SALES_FACT).select(
        "sales_id", "source_system", "order_date", "batch_id", "transaction_hash"
    )


def deduplicated_sales(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (batch, transaction hash), the greatest by the fact's order."""
    r = WarehouseReplay(spark, folder)
    hashed = fx.with_transaction_hash(r.silver_sales, SALES_FACT).drop("processed_date")
    return dedupe_by_hash(hashed, "transaction_hash", SALES_FACT.dedupe_order).select(
        "batch_id", "transaction_hash", "sales_id", "order_date", "customer_id", "product_id",
        "quantity", "net_amount", "currency", "source_system",
    )


def latest_sales_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every batch upserted in file-name order: the latest row per hash."""
    rows = deduplicated_sales(spark, folder)
    latest = pick_greatest(rows, ["transaction_hash"], ["batch_id"])
    return latest.select(
        "transaction_hash", "batch_id", "sales_id", "order_date", "customer_id", "product_id",
        "quantity", "net_amount", "currency", "source_system",
    )


def staged_customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each Silver customer row as a candidate version: start date and fingerprint."""
    r = WarehouseReplay(spark, folder)
    staged = stage_versions(r.silver_customers, CUSTOMER_DIMENSION, file_date("batch_id"))
    return staged.select("customer_id", "batch_id", "effective_from", "attribute_hash")


def credit_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Standardized sales rows with negative amounts, lowest first."""
    r = WarehouseReplay(spark, folder)
    return reports.negative_rows(r.silver_sales, "net_amount").select(
        "sales_id", "order_date", "customer_id", "product_id", "quantity", "net_amount", "currency", "batch_id"
    )


def sales_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per column of the landed sales rows."""
    raw = read_landed(spark, folder, "sales_txn_raw")
    return reports.null_profile(raw)


def channel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of trimmed customer channel values."""
    raw = read_landed(spark, folder, "customer_master_raw")
    return reports.value_counts(raw.select(strip_spaces("channel").alias("channel")), "channel")


def product_status_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, product status values outside the allowed list."""
    r = WarehouseReplay(spark, folder)
    allowed = ("ACTIVE", "INACTIVE", "DELISTED")
    return (
        r.silver_products.where(F.col("status").isNotNull() & ~F.col("status").isin(*allowed))
        .groupBy("batch_id", "status")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# Customer ids are the letter C followed by nine ASCII digits.
CUSTOMER_ID_PATTERN = r"^C[0-9]{9}\z"


def customer_id_format(spark: SparkSession, folder: str) -> DataFrame:
    """Per sales batch, non-NULL customer ids that break the id format."""
    r = WarehouseReplay(spark, folder)
    ids = r.silver_sales.select("batch_id", "customer_id")
    bad = F.col("customer_id").isNotNull() & ~F.col("customer_id").rlike(CUSTOMER_ID_PATTERN)
    return (
        ids.groupBy("batch_id")
        .agg(
            F.count("customer_id").alias("checked"),
            F.count_if(bad).alias("violations"),
        )
        .withColumn("check_status", F.when(F.col("violations") > 0, "WARNING").otherwise("PASSED"))
    )


def orphan_sales_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Sales customer ids that no customer extract ever carried."""
    r = WarehouseReplay(spark, folder)
    known = r.silver_customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    sales = r.silver_sales.where(F.col("customer_id").isNotNull()).select("customer_id", "order_date")
    per_id = sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return per_id.join(known, "customer_id", "left_anti")


# Masks a non-privileged reader of customer rows gets.
CUSTOMER_READ_MASKS = (
    ColumnMask("customer_name", "mask_name", PII_EXEMPT_ROLES),
    ColumnMask("email", "mask_email", PII_EXEMPT_ROLES),
    ColumnMask("customer_id", "mask_partial", PII_EXEMPT_ROLES),
)


def masked_customers(spark: SparkSession, folder: str, roles: tuple[str, ...] = ("sales_manager",)) -> DataFrame:
    """Silver customer rows as a reader holding ``roles`` sees them."""
    r = WarehouseReplay(spark, folder)
    rows = r.silver_customers.select(
        "customer_id", "customer_name", "region", "channel", "email", "last_modified", "batch_id"
    )
    return apply_masks(rows, CUSTOMER_READ_MASKS, roles)


def hashed_customer_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customer rows with name and e-mail replaced by SHA-256 digests."""
    r = WarehouseReplay(spark, folder)
    rows = r.silver_customers.select(
        "customer_id", "customer_name", "region", "channel", "email", "last_modified", "batch_id"
    )
    return hash_columns(rows, ["customer_name", "email"])


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    return WarehouseReplay(spark, folder).silver_customers


def silver_customers_masked(spark: SparkSession, folder: str, roles=("sales_manager",)) -> DataFrame:
    """Silver customers through the dataset's declared read masks."""
    return apply_masks(silver_customers(spark, folder), CUSTOMER_DATASET.masks, roles)


# Expected-result SQL (DuckDB) for the queries above, over the landed tables as views.

SALES_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS total_rows "
    "FROM sales_txn_raw"
    for c in (
        "sales_id", "order_date", "customer_id", "product_id", "quantity", "net_amount",
        "currency", "source_system", "source_file", "landed_at",
    )
)

CHANNEL_COUNTS_SQL = """
SELECT trim(channel, ' ') AS channel, count(*) AS "rows"
FROM customer_master_raw GROUP BY 1 ORDER BY "rows" DESC
"""

CREDIT_NOTES_SQL = """
SELECT trim(sales_id, ' ') AS sales_id, order_date, trim(customer_id, ' ') AS customer_id,
       trim(product_id, ' ') AS product_id, quantity, net_amount, upper(trim(currency, ' ')) AS currency,
       source_file AS batch_id
FROM sales_txn_raw WHERE net_amount < 0 ORDER BY net_amount
"""

CUSTOMER_ID_FORMAT_SQL = """
WITH s AS (SELECT source_file AS batch_id, trim(customer_id, ' ') AS customer_id FROM sales_txn_raw)
SELECT batch_id, count(customer_id) AS checked,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND NOT regexp_full_match(customer_id, 'C[0-9]{9}'))
         AS violations,
       CASE WHEN count(*) FILTER (WHERE customer_id IS NOT NULL AND NOT regexp_full_match(customer_id, 'C[0-9]{9}')) > 0
            THEN 'WARNING' ELSE 'PASSED' END AS check_status
FROM s GROUP BY batch_id
"""

TRANSACTION_HASHES_SQL = """
WITH s AS (
  SELECT trim(sales_id, ' ') AS sales_id, upper(trim(source_system, ' ')) AS source_system, order_date,
         source_file AS batch_id
  FROM sales_txn_raw)
SELECT sales_id, source_system, order_date, batch_id,
       sha256(coalesce(source_system, '') || '|' || coalesce(sales_id, '') || '|'
              || coalesce(strftime(order_date, '%Y-%m-%d'), '')) AS transaction_hash
FROM s
"""

STAGED_CUSTOMER_VERSIONS_SQL = """
SELECT trim(customer_id, ' ') AS customer_id, source_file AS batch_id,
       coalesce(CAST(last_modified AT TIME ZONE 'UTC' AS DATE),
                CAST(strptime(regexp_extract(source_file, '(\\d{8})', 1), '%Y%m%d') AS DATE)) AS effective_from,
       sha256(coalesce(trim(customer_name, ' '), '') || '||' || coalesce(trim(region, ' '), '') || '||'
              || coalesce(trim(channel, ' '), '')) AS attribute_hash
FROM customer_master_raw
"""

PRODUCT_STATUS_VIOLATIONS_SQL = """
SELECT source_file AS batch_id, upper(trim(status, ' ')) AS status, count(*) AS "rows"
FROM product_master_raw
WHERE status IS NOT NULL AND upper(trim(status, ' ')) NOT IN ('ACTIVE', 'INACTIVE', 'DELISTED')
GROUP BY ALL
"""

ORPHAN_SALES_CUSTOMERS_SQL = """
WITH s AS (SELECT trim(customer_id, ' ') AS customer_id, order_date FROM sales_txn_raw WHERE customer_id IS NOT NULL),
c AS (SELECT DISTINCT trim(customer_id, ' ') AS customer_id FROM customer_master_raw WHERE customer_id IS NOT NULL)
SELECT customer_id, count(*) AS sales_rows, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM s WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.customer_id = s.customer_id)
GROUP BY customer_id
"""

_SILVER_SALES_CTE = """
s AS (
  SELECT source_file AS batch_id, trim(sales_id, ' ') AS sales_id, order_date, trim(customer_id, ' ') AS customer_id,
         trim(product_id, ' ') AS product_id, quantity, net_amount, upper(trim(currency, ' ')) AS currency,
         upper(trim(source_system, ' ')) AS source_system
  FROM sales_txn_raw),
h AS (
  SELECT *, sha256(coalesce(source_system, '') || '|' || coalesce(sales_id, '') || '|'
                   || coalesce(strftime(order_date, '%Y-%m-%d'), '')) AS transaction_hash
  FROM s),
d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY batch_id, transaction_hash
      ORDER BY net_amount DESC NULLS LAST, quantity DESC NULLS LAST, customer_id DESC NULLS LAST,
               product_id DESC NULLS LAST, currency DESC NULLS LAST) AS rn
    FROM h) WHERE rn = 1)
"""

DEDUPLICATED_SALES_SQL = f"""
WITH {_SILVER_SALES_CTE}
SELECT batch_id, transaction_hash, sales_id, order_date, customer_id, product_id, quantity, net_amount,
       currency, source_system
FROM d
"""

LATEST_SALES_STATE_SQL = f"""
WITH {_SILVER_SALES_CTE},
l AS (SELECT *, row_number() OVER (PARTITION BY transaction_hash ORDER BY batch_id DESC) AS latest FROM d)
SELECT transaction_hash, batch_id, sales_id, order_date, customer_id, product_id, quantity, net_amount,
       currency, source_system
FROM l WHERE latest = 1
"""

MASKED_CUSTOMERS_SQL = """
WITH c AS (
  SELECT trim(customer_id, ' ') AS customer_id, trim(customer_name, ' ') AS customer_name,
         trim(region, ' ') AS region, trim(channel, ' ') AS channel, trim(email, ' ') AS email,
         last_modified, source_file AS batch_id
  FROM customer_master_raw)
SELECT CASE WHEN customer_id IS NULL THEN NULL WHEN customer_id = '' THEN ''
            ELSE left(customer_id, 2) || '***' END AS customer_id,
       CASE WHEN customer_name IS NULL THEN NULL WHEN customer_name = '' THEN ''
            ELSE left(customer_name, 1) || repeat('*', greatest(length(customer_name) - 2, 0))
                 || right(customer_name, 1) END AS customer_name,
       region, channel,
       CASE WHEN email IS NULL THEN NULL WHEN email = '' THEN ''
            ELSE '***@' || coalesce(split_part(email, '@', 2), '') END AS email,
       last_modified, batch_id
FROM c
"""

HASHED_CUSTOMER_PII_SQL = """
SELECT trim(customer_id, ' ') AS customer_id, sha256(trim(customer_name, ' ')) AS customer_name,
       trim(region, ' ') AS region, trim(channel, ' ') AS channel, sha256(trim(email, ' ')) AS email,
       last_modified, source_file AS batch_id
FROM customer_master_raw
"""

SALES_DQ_RESULTS_SQL = """
WITH s AS (
  SELECT source_file AS batch_id, trim(sales_id, ' ') AS sales_id, trim(customer_id, ' ') AS customer_id,
         trim(product_id, ' ') AS product_id, net_amount
  FROM sales_txn_raw),
c AS (
  SELECT batch_id, count(*) AS n,
         count(*) FILTER (WHERE sales_id IS NULL) AS n_sales,
         count(*) FILTER (WHERE customer_id IS NULL) AS n_customer,
         count(*) FILTER (WHERE product_id IS NULL) AS n_product,
         count(*) FILTER (WHERE net_amount < 0) AS n_negative
  FROM s GROUP BY batch_id),
r AS (
  SELECT batch_id, 'row_count_bronze_vs_source' AS check_name, CAST(NULL AS VARCHAR) AS column_name,
         'PASSED' AS check_status, CAST(n AS VARCHAR) AS expected_value, CAST(n AS VARCHAR) AS actual_value,
         CAST(0 AS BIGINT) AS row_count FROM c
  UNION ALL
  SELECT batch_id, 'row_count_silver_vs_source', NULL, 'PASSED', CAST(n AS VARCHAR), CAST(n AS VARCHAR), 0 FROM c
  UNION ALL
  SELECT batch_id, 'not_null.sales_id', 'sales_id', CASE WHEN n_sales > 0 THEN 'FAILED' ELSE 'PASSED' END,
         '0', CAST(n_sales AS VARCHAR), n_sales FROM c
  UNION ALL
  SELECT batch_id, 'not_null.customer_id', 'customer_id', CASE WHEN n_customer > 0 THEN 'FAILED' ELSE 'PASSED' END,
         '0', CAST(n_customer AS VARCHAR), n_customer FROM c
  UNION ALL
  SELECT batch_id, 'not_null.product_id', 'product_id', CASE WHEN n_product > 0 THEN 'FAILED' ELSE 'PASSED' END,
         '0', CAST(n_product AS VARCHAR), n_product FROM c
  UNION ALL
  SELECT batch_id, 'not_negative.net_amount', 'net_amount',
         CASE WHEN n_negative > 0 THEN 'WARNING' ELSE 'PASSED' END,
         '0', CAST(n_negative AS VARCHAR), n_negative FROM c)
SELECT *, CASE WHEN max(CASE WHEN check_status = 'FAILED' THEN 1 ELSE 0 END) OVER (PARTITION BY batch_id) = 1
               THEN 'DQ_FAILED' ELSE 'OK' END AS batch_status
FROM r
"""
