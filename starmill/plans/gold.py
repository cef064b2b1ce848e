"""Gold-layer queries: dimensions, the sales fact, the bridge and their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill import jobs, session
from starmill.functions.text import strip_spaces
from starmill.model import (
    CALENDAR_END,
    CALENDAR_RULES,
    CALENDAR_START,
    CUSTOMER_DIMENSION,
    PRODUCT_DIMENSION,
    SALES_FACT,
)
from starmill.operators import facts as fx
from starmill.operators import quality
from starmill.operators.calendar import date_dimension
from starmill.operators.keys import dense_keys
from starmill.operators.scd2 import (
    apply_batches,
    current_versions,
    detect_changes,
    dimension_columns,
    duplicate_versions,
    version_history,
)
from starmill.functions.dates import file_date
from starmill.load_history import store_loads, undo_load
from starmill.plans.loading import fresh_warehouse
from starmill.plans.replay import WarehouseReplay
from starmill.sources.files import read_landed
from starmill.specs import SEVERITY_ERROR
from starmill.warehouse import TableDef, Warehouse

FACT_OUT = fx.fact_columns(SALES_FACT)
# The batch that is taken out of the fact.
UNDONE_BATCH = "sales_transactions_20250831.csv"


def build_date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar from 2024-01-01 to 2030-12-31 (``folder`` is not read)."""
    del folder
    return date_dimension(spark, CALENDAR_START, CALENDAR_END)


def load_customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension after applying every customer extract in name order."""
    return WarehouseReplay(spark, folder).customer.dimension.select(*dimension_columns(CUSTOMER_DIMENSION))


def load_product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension after applying every product extract in name order."""
    return WarehouseReplay(spark, folder).product.dimension.select(*dimension_columns(PRODUCT_DIMENSION))


def current_customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of every customer, unknown member included."""
    return current_versions(load_customer_dimension(spark, folder))


# The customer whose history the audit query lists.
AUDITED_CUSTOMER = "C000000001"


def customer_version_history(spark: SparkSession, folder: str, customer_id: str = AUDITED_CUSTOMER) -> DataFrame:
    """Every stored version of one customer, in start order."""
    return version_history(load_customer_dimension(spark, folder), CUSTOMER_DIMENSION, customer_id)


def duplicate_customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    """(customer_id, effective_from) groups holding more than one version."""
    return duplicate_versions(load_customer_dimension(spark, folder), CUSTOMER_DIMENSION)


def detect_customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the newest customer batch that are new or changed members."""
    r = WarehouseReplay(spark, folder)
    last = r.silver_customers.agg(F.max("batch_id")).first()[0]
    before = r.staged_customers.where(F.col("batch_id") < F.lit(last))
    earlier = apply_batches(
        before, CUSTOMER_DIMENSION, F.col("batch_id"), file_date("batch_id"),
        tie_break=CUSTOMER_DIMENSION.tie_break_columns,
    )
    newest = r.staged_customers.where(F.col("batch_id") == F.lit(last))
    return detect_changes(newest, earlier.dimension, CUSTOMER_DIMENSION)


def assign_customer_keys(spark: SparkSession, folder: str, offset: int = 0) -> DataFrame:
    """Dense keys offset+1..offset+n for distinct trimmed customer ids, in byte order."""
    raw = read_landed(spark, folder, "customer_master_raw")
    ids = raw.select(strip_spaces("customer_id").alias("customer_id")).where(F.col("customer_id").isNotNull()).distinct()
    return dense_keys(ids, ["customer_id"], "customer_key", offset).select("customer_id", "customer_key")


def lookup_customer_key_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every Silver sales row with the key of the customer version valid on its order date."""
    r = WarehouseReplay(spark, folder)
    lookup = SALES_FACT.dimensions[0]
    rows = r.silver_sales.select(
        "sales_id", "order_date", "customer_id", "batch_id",
        F.xxhash64("sales_id", "order_date", "customer_id", "batch_id", "product_id", "net_amount").alias("_spread"),
    )
    keyed = fx.lookup_key(rows, r.final_chains["customer"], lookup, "order_date", salt_by=F.col("_spread"))
    return keyed.select("sales_id", "order_date", "customer_id", "batch_id", "customer_key")


def load_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact after every batch loaded, keys as of each batch, before repair."""
    return WarehouseReplay(spark, folder).fact_loaded.select(*FACT_OUT)


def late_key_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Late-key bridge after every sales batch loaded, before repair."""
    return WarehouseReplay(spark, folder).bridge_loaded.select(*fx.BRIDGE_COLUMNS)


def resolve_late_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Bridge after repairing against the final dimensions."""
    return WarehouseReplay(spark, folder).bridge.select(*fx.BRIDGE_COLUMNS)


def resolved_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact after loading and repair."""
    return WarehouseReplay(spark, folder).fact.select(*FACT_OUT)


def nightly_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Final fact of a night-by-night refresh: repair runs every night.

    A key still unknown after its row's last load is repaired on the first
    night its member has a version starting on or before the sale date; that
    night's dimension decides the key.  Night by night this is the night the
    member's first version arrived, so the repair looks the key up as the
    dimension stood on that date.
    """
    r = WarehouseReplay(spark, folder)
    first_night = lambda version: F.greatest(F.col("_loaded_on"), version("_v_first_loaded_on"))
    return fx.project_fact(r.latest_rows(fx.as_loaded, first_night), SALES_FACT, r.now)


def outdated_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Facts whose customer or product key was overtaken by master data that came after loading."""
    r = WarehouseReplay(spark, folder)
    dimensions = {"customer": r.customer.dimension, "product": r.product.dimension}
    return fx.outdated_keys(r.fact, dimensions, SALES_FACT, "net_amount")


MART_COLUMNS = [
    "transaction_hash", "sales_id", "order_date", "customer_id", "region", "channel", "current_region", "current_channel",
    "product_id", "brand", "category", "status", "current_status", "quantity", "net_amount", "currency", "needs_resolution",
]


def mart_attributes(customers: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Per dimension, what the sales table tells of each version; no customer names."""
    customer, product = SALES_FACT.dimensions
    return {
        "customer": fx.with_current_attributes(customers, customer, {"region": "current_region", "channel": "current_channel"}),
        "product": fx.with_current_attributes(products, product, {"brand": "", "category": "", "status": "current_status"}),
    }


def sales_mart(sold: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every fact with its members' attributes at the time of sale and now.

    ``sold`` are keyed rows with the attributes of their versions, which the
    key lookup finds along with the key: sales meet each dimension once.
    """
    members = {d.natural_key_source: F.when(F.col(d.surrogate_key) == d.unknown_key, "UNKNOWN").otherwise(F.col(d.natural_key_source))
               for d in SALES_FACT.dimensions}
    days = calendar.select("date_key", F.col("calendar_date").alias("order_date"))
    flat = sold.withColumns(members).drop("order_date").join(F.broadcast(days), "date_key", "left")
    return flat.select(*MART_COLUMNS)


def publish_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The flat sales table for dashboards, written as a table that each publication replaces."""
    r, wh = WarehouseReplay(spark, folder), fresh_warehouse(spark)
    members = r.described_members(mart_attributes(r.customer.dimension, r.product.dimension))
    publish(wh, sales_mart(r.latest_rows(fx.as_loaded, None, members=members), r.calendar))
    return wh.read("gold", "sales_mart")


def publish(wh: Warehouse, mart: DataFrame) -> None:
    """Replace the published sales table."""
    wh.add_table(TableDef("gold", "sales_mart", mart.schema))
    wh.overwrite(mart, "gold", "sales_mart")


def undo_sales_batch_in_gold(spark: SparkSession, folder: str, batch_id: str = UNDONE_BATCH) -> DataFrame:
    """The loaded fact after one bad sales batch was taken out again."""
    r, wh = WarehouseReplay(spark, folder), fresh_warehouse(spark)
    store_loads(wh, r.all_loads, SALES_FACT, r.now)
    undo_load(wh, SALES_FACT, batch_id, r.now)
    return wh.read("gold", SALES_FACT.target_table).select(*FACT_OUT)


def gold_dimension_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Declared table rules on the calendar and both dimensions, and each table's quality status.

    The results are also appended to the log of quality checks.
    """
    r, wh = WarehouseReplay(spark, folder), fresh_warehouse(spark)
    tables = {
        "dim_date": (r.calendar, CALENDAR_RULES),
        CUSTOMER_DIMENSION.target_table: (r.customer.dimension, CUSTOMER_DIMENSION.rules),
        PRODUCT_DIMENSION.target_table: (r.product.dimension, PRODUCT_DIMENSION.rules),
    }
    checks = None
    for name, (table, rules) in tables.items():
        found = quality.table_checks(table, rules).withColumn("table_name", F.lit(name))
        checks = found if checks is None else checks.unionByName(found)
    broken = F.col("check_status") == quality.FAILED
    failed = F.max(broken & (F.col("severity") == SEVERITY_ERROR)).over(Window.partitionBy("table_name"))
    message = F.when(broken, F.concat_ws(" ", F.col("rows_failed"), F.lit("of"), F.col("rows_checked"), F.lit("rows or keys break the rule")))
    # A rule on several columns lists them with commas.
    listed = {rule.name: f"{rule.check}.{','.join(rule.columns)}" for _, rules in tables.values() for rule in rules if rule.columns}
    checks = checks.replace(listed, subset=["check_name"]).withColumns(
        {"dq_status": F.when(failed, "DQ_FAILED").otherwise("OK"), "message": F.coalesce("message", message)}
    )
    columns = ["table_name", "check_name", "severity", "rows_checked", "rows_failed", "check_status", "dq_status", "message"]
    checks = session.materialize(checks.select(*columns))
    jobs.log_table_checks(wh, checks, "gold_dimension_checks", r.now)
    return checks


def gold_fact_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Declared table rules on the loaded fact, one result per rule."""
    r = WarehouseReplay(spark, folder)
    refs = {"dim_customer": r.customer.dimension, "dim_product": r.product.dimension}
    return quality.table_checks(r.fact_loaded, SALES_FACT.rules, refs).select(
        "check_name", "column_name", "severity", "rows_checked", "rows_failed", "check_status"
    )


# Expected-result SQL (DuckDB) for the queries above, over the landed tables as views.

DATE_DIMENSION_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS calendar_date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       strftime(d, '%B') AS month_name, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, strftime(d, '%A') AS day_name,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) AS t(d)
"""

CUSTOMER_KEYS_SQL = """
SELECT customer_id, CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key
FROM (SELECT DISTINCT trim(customer_id, ' ') AS customer_id FROM customer_master_raw WHERE customer_id IS NOT NULL)
"""


def customer_dimension_batch_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer extract: rows received, versions added and the load status.

    The first batch into an empty dimension is INITIAL_LOAD, a batch that
    adds no version is NO_CHANGES, any other is OK.
    """
    return WarehouseReplay(spark, folder).customer.batch_status.select("batch_id", "rows", "new_versions", "status")


def customer_dimension_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows the dimension load rejects: NULL ids and rows starting before the current version."""
    rejected = WarehouseReplay(spark, folder).customer.rejected
    return rejected.select("customer_id", "batch_id", "effective_from", "attribute_hash", "reject_reason")


def sales_fact_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sales batch: transactions it loaded and how many of them had an unknown key at load time."""
    keyed = WarehouseReplay(spark, folder).keyed_loads
    return keyed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(F.col("needs_resolution")).alias("unresolved_rows"),
    )


def late_key_resolution_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per dimension: pending entries before repair, entries resolved, and the repair status."""
    return WarehouseReplay(spark, folder).resolution.per_dimension.select(
        "dimension_name", F.col("pending").cast("bigint"), F.col("resolved").cast("bigint"), "status"
    )


def customer_dimension_for_reader(spark: SparkSession, folder: str, roles=("sales_manager",)) -> DataFrame:
    """The customer dimension as a reader holding ``roles`` sees it: names masked unless exempt."""
    from starmill.operators.masking import apply_masks

    return apply_masks(load_customer_dimension(spark, folder), CUSTOMER_DIMENSION.masks, roles)
