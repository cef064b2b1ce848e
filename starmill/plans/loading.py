"""Standardization jobs run over every landed file, writing a warehouse.

Each function runs the job into a fresh warehouse under the session's
checkpoint folder and returns the table it is about, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill import jobs, session
from starmill.model import CUSTOMER_DATASET, PRODUCT_DATASET, SALES_DATASET
from starmill.operators.masking import apply_masks
from starmill.plans.replay import run_clock
from starmill.sources.files import read_landed
from starmill.warehouse import Warehouse

SALES_SILVER = [
    "sales_id", "order_date", "customer_id", "product_id", "quantity", "net_amount",
    "currency", "source_system", "batch_id", "processed_date",
]
SALES_ERRORS = [*SALES_SILVER, "error_reason", "error_timestamp"]
CUSTOMER_SILVER = [
    "customer_id", "customer_name", "region", "channel", "email", "last_modified", "batch_id", "processed_date",
]
PRODUCT_SILVER = [
    "product_id", "product_name", "brand", "category", "status", "effective_date", "batch_id", "processed_date",
]


def fresh_warehouse(spark: SparkSession) -> Warehouse:
    wh = Warehouse(spark, session.scratch_root(spark))
    wh.bootstrap()
    return wh


def _standardize(spark: SparkSession, folder: str, table: str, spec) -> tuple[Warehouse, jobs.JobResult]:
    wh = fresh_warehouse(spark)
    result = jobs.standardize_batches(wh, read_landed(spark, folder, table), spec, run_clock())
    return wh, result


def standardize_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Silver sales history after loading every daily file as its own batch."""
    wh, _ = _standardize(spark, folder, "sales_txn_raw", SALES_DATASET)
    return wh.read("silver", SALES_DATASET.silver_table).select(*SALES_SILVER)


def quarantine_sales_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Error table after loading every sales file: one row per broken error rule."""
    wh, _ = _standardize(spark, folder, "sales_txn_raw", SALES_DATASET)
    return wh.read("silver", SALES_DATASET.bad_record_table).select(*SALES_ERRORS)


def sales_dq_report(spark: SparkSession, folder: str) -> DataFrame:
    """DQ results of every sales batch, as logged by the standardization job."""
    _, result = _standardize(spark, folder, "sales_txn_raw", SALES_DATASET)
    return result.checks.select(
        "batch_id", "check_name", "column_name", "check_status", "expected_value",
        "actual_value", "row_count", "batch_status",
    )


def standardize_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customer history (stored in clear) after loading every extract."""
    wh, _ = _standardize(spark, folder, "customer_master_raw", CUSTOMER_DATASET)
    return wh.read("silver", CUSTOMER_DATASET.silver_table).select(*CUSTOMER_SILVER)


def customers_for_reader(wh: Warehouse, layer: str, table: str, roles) -> DataFrame:
    """Customer rows of a Bronze, Silver or error table through the read masks."""
    return apply_masks(wh.read(layer, table), CUSTOMER_DATASET.masks, roles)


def standardize_products(spark: SparkSession, folder: str) -> DataFrame:
    """Silver product history after loading every JSON extract."""
    wh, _ = _standardize(spark, folder, "product_master_raw", PRODUCT_DATASET)
    return wh.read("silver", PRODUCT_DATASET.silver_table).select(*PRODUCT_SILVER)


# The batch the rollback query removes.
ROLLBACK_BATCH = "sales_transactions_20250315.csv"


def rollback_sales_batch(spark: SparkSession, folder: str, batch_id: str = ROLLBACK_BATCH) -> DataFrame:
    """Silver sales after loading every file and then rolling one batch back."""
    wh, _ = _standardize(spark, folder, "sales_txn_raw", SALES_DATASET)
    jobs.rollback_batch(wh, SALES_DATASET, batch_id)
    return wh.read("silver", SALES_DATASET.silver_table).where(F.lit(True)).select(*SALES_SILVER)


def bootstrap_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Create all namespaces and tables of a new warehouse; returns the layout.

    ``folder`` is not read: the layout does not depend on landed data.
    Running it twice leaves the same layout.
    """
    del folder
    wh = Warehouse(spark, session.scratch_root(spark))
    wh.bootstrap()
    return wh.bootstrap()
