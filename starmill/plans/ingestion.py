"""Landing, extract, paged-API and streaming jobs, and table maintenance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill import session
from starmill.functions.dates import file_date, utc_date
from starmill.model import CUSTOMER_DATASET, PRODUCT_DATASET, PRODUCT_DIMENSION, SALES_DATASET, SALES_FACT
from starmill.operators import facts as fx
from starmill.operators.scd2 import apply_batches, dimension_columns, stage_versions
from starmill.operators.standardize import standardize
from starmill.operators.reports import layer_counts
from starmill.operators.quality import quarantine
from starmill.plans.loading import SALES_SILVER, fresh_warehouse
from starmill.plans.replay import WarehouseReplay, run_clock
from starmill.sources import incremental, paged_api
from starmill.sources.files import read_landed, read_table
from starmill.sources.landing import land_files, land_named_files
from starmill.streaming.arrival import ingest_on_arrival
from starmill.warehouse import Warehouse, clustered

SALES_TEXT_COLUMNS = [f.name for f in SALES_DATASET.source_schema.fields]


def land_sales_files(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """Copy every daily sales file to a fully quoted landing CSV; rows per file."""
    destination = destination or f"{session.scratch_root(spark)}/landing/sales"
    raw = read_landed(spark, folder, "sales_txn_raw")
    counts = land_files(raw, SALES_TEXT_COLUMNS, "source_file", destination, "sales_transactions_*.csv")
    return counts.select("source_file", F.col("rows_copied").cast("bigint"))


# Stored watermark the incremental extract starts from.
CUSTOMER_WATERMARK = dt.datetime(2025, 6, 30, 23, 59, 59)
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "region", "channel", "email", "last_modified", "source_file"]


def extract_customers_incremental(
    spark: SparkSession, folder: str, watermark: dt.datetime = CUSTOMER_WATERMARK
) -> DataFrame:
    """Customer rows changed after the stored watermark, up to the current maximum.

    The extract lands as one batch file; the watermark table then advances
    to the upper bound (and only then), which a retry would read back.
    """
    wh = fresh_warehouse(spark)
    seeded = incremental.advance_watermark(wh.read("audit", "extract_watermark"), "customer_master_raw", watermark)
    wh.overwrite(session.materialize(seeded), "audit", "extract_watermark")
    source = read_landed(spark, folder, "customer_master_raw").select(*CUSTOMER_COLUMNS)
    low = incremental.stored_watermark(wh.read("audit", "extract_watermark"), "customer_master_raw")
    high = incremental.upper_bound(source, "last_modified")
    if high is None or high <= low:
        return source.limit(0)
    extract = incremental.extract_range(source, "last_modified", low, high)
    target = f"{wh.root}/landing/customer_master/extract_{high.strftime('%Y%m%d%H%M%S')}"
    extract.write.mode("overwrite").parquet(target)
    advanced = session.materialize(incremental.advance_watermark(wh.read("audit", "extract_watermark"), "customer_master_raw", high))
    wh.overwrite(advanced, "audit", "extract_watermark")
    return spark.read.schema(source.schema).parquet(target)


def nightly_customer_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """What each night's extract of changed customers copied and left behind.

    Every night's rows land as one file.  The watermark is stored once they are
    all written, so a run that fails is repeated from where it started.
    """
    wh = fresh_warehouse(spark)
    source = read_landed(spark, folder, "customer_master_raw").select(*CUSTOMER_COLUMNS)
    return extract_nights(wh, source.withColumn("run_date", file_date("source_file")), f"{wh.root}/landing/customer_changes")


def extract_nights(wh: Warehouse, source: DataFrame, destination: str) -> DataFrame:
    """Extract all nights in ``source`` from the stored watermark on, and advance it."""
    name = "customer_master_raw"
    state = wh.read("audit", "extract_watermark")
    rows = incremental.assign_to_nights(source, "last_modified", "run_date", incremental.stored_watermark(state, name))
    rows = session.materialize(rows)
    file = F.concat(F.lit("customer_changes_"), F.date_format("run_date", "yyyyMMdd"), F.lit(".csv"))
    land_named_files(rows.where("extracted").withColumn("file", file), CUSTOMER_COLUMNS, "file", destination)
    last = incremental.upper_bound(rows, "watermark_after")
    if last is not None:
        wh.overwrite(session.materialize(incremental.advance_watermark(state, name, last)), "audit", "extract_watermark")
    return rows.groupBy("run_date", "watermark_before", "watermark_after").agg(
        F.count_if("extracted").alias("rows_extracted"), F.count_if(~F.col("extracted")).alias("rows_left_behind")
    )


def fetch_product_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every paged product fetch, typed; each page read once."""
    responses = read_table(spark, folder, "product_api_pages")
    records = paged_api.typed_products(paged_api.page_records(responses))
    return records.select(
        "fetch_id", "page_no", "product_id", "product_name", "brand", "category", "status", "effective_date"
    )


def land_product_fetches(spark: SparkSession, folder: str, destination: str) -> DataFrame:
    """Land each fetch's records as one batch (one folder per fetch_id)."""
    records = fetch_product_pages(spark, folder)
    records.hint("rebalance", "fetch_id").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("fetch_id").parquet(destination)
    return records.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("records"))


def load_product_dimension_from_api(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension fed by the paged API, one fetch per batch, in fetch order."""
    session.configure(spark)
    destination = f"{session.scratch_root(spark)}/landing/product_api"
    land_product_fetches(spark, folder, destination)
    landed = spark.read.parquet(destination)
    responses = read_table(spark, folder, "product_api_pages")
    fetches = responses.groupBy("fetch_id").agg(F.min("fetched_at").alias("_first_fetched_at"))
    rows = landed.join(fetches, "fetch_id").withColumn("source_file", F.col("fetch_id"))
    silver = standardize(rows, PRODUCT_DATASET, F.col("fetch_id"), run_clock()).join(
        fetches.withColumnRenamed("fetch_id", "batch_id"), "batch_id"
    )
    fetch_day = utc_date("_first_fetched_at")
    staged = stage_versions(silver, PRODUCT_DIMENSION, fetch_day)
    result = apply_batches(
        staged, PRODUCT_DIMENSION, F.struct("_first_fetched_at", "batch_id"), fetch_day,
        tie_break=PRODUCT_DIMENSION.tie_break_columns,
    )
    return result.dimension.select(*dimension_columns(PRODUCT_DIMENSION))


def ingest_sales_on_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Silver sales after files arrive in name order and the stream restarts midway.

    Files land in two waves; the stream drains the first wave, stops, and a
    restarted stream on the same checkpoint picks up only the second wave.
    """
    root = session.scratch_root(spark)
    wh = Warehouse(spark, root)
    wh.bootstrap()
    landing = f"{root}/landing/sales"
    checkpoint = f"{root}/_streams/sales_arrival"
    raw = read_landed(spark, folder, "sales_txn_raw")
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    half = files[len(files) // 2] if files else None
    now = run_clock()
    if half is not None:
        land_files(raw.where(F.col("source_file") < half), SALES_TEXT_COLUMNS, "source_file", landing)
        ingest_on_arrival(wh, landing, SALES_DATASET, checkpoint, now)
        land_files(raw.where(F.col("source_file") >= half), SALES_TEXT_COLUMNS, "source_file", landing)
        ingest_on_arrival(wh, landing, SALES_DATASET, checkpoint, now)
    return wh.read("silver", SALES_DATASET.silver_table).select(*SALES_SILVER)


def compact_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded fact, written with many small files, then compacted and read back."""
    r = WarehouseReplay(spark, folder)
    wh = fresh_warehouse(spark)
    # Up to three files per batch partition, as many small loads would leave.
    parts = max(24, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = r.latest_rows(fx.as_loaded).drop("transaction_hash")
    scattered = rows.repartition(parts, "batch_id", F.pmod(F.xxhash64(*SALES_FACT.hash_columns), F.lit(3)))
    # The hash is made where the rows are written, so that it isn't moved.
    wh.append(fx.project_fact(fx.with_transaction_hash(scattered, SALES_FACT), SALES_FACT, r.now), "gold", "fact_sales")
    compact(wh, "gold", "fact_sales")
    return wh.read("gold", "fact_sales").select(*fx.fact_columns(SALES_FACT))


def compact(
    wh: Warehouse, layer: str, name: str, max_records_per_file: int = 5_000_000, partitions: list[str] | None = None
) -> dict:
    """Rewrite a partitioned table into few large files per partition.

    The compacted copy is written to a new folder and the table is then
    pointed at it in one catalog change, so readers see the old files or the
    new ones, never a mix.  With ``partitions`` only those partitions are
    rewritten, each replaced whole by a dynamic partition overwrite.
    Returns file counts before and after.
    """
    table = wh.tables[(layer, name)]
    current = wh.read(layer, name)
    before = len(current.inputFiles())
    if partitions is not None:
        (column,) = table.partition_by
        chosen = session.materialize(current.where(F.col(column).isin(partitions)))
        wh.replace_partitions(chosen, layer, name)
        return {"files_before": before, "files_after": len(wh.read(layer, name).inputFiles()), "location": wh.path(layer, name)}
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    target = f"{wh.path(layer, name)}__compacted_{version}"
    (
        clustered(current, table.partition_by)
        .sortWithinPartitions(*table.partition_by)
        .write.option("maxRecordsPerFile", str(max_records_per_file))
        .partitionBy(*table.partition_by)
        .parquet(target)
    )
    wh.relocate(layer, name, target)
    after = len(wh.read(layer, name).inputFiles())
    return {"files_before": before, "files_after": after, "location": target}


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of every warehouse table after a full load, by layer."""
    r = WarehouseReplay(spark, folder)
    r.store_loaded_rows()

    def last_batch(df: DataFrame) -> DataFrame:
        latest = df.agg(F.max("source_file").alias("_last"))
        return df.join(F.broadcast(latest), F.col("source_file") == F.col("_last"), "left_semi")

    frames = [
        ("bronze|sales_transactions", last_batch(r.sales_raw)),
        ("bronze|customer_master", last_batch(r.customer_raw)),
        ("bronze|product_master", last_batch(r.product_raw)),
        ("silver|sales_transactions", r.silver_sales),
        ("silver|customer_master", r.silver_customers),
        ("silver|product_master", r.silver_products),
        ("silver|sales_transactions_error", quarantine(r.silver_sales, SALES_DATASET.rules, r.now)),
        ("silver|customer_master_error", quarantine(r.silver_customers, CUSTOMER_DATASET.rules, r.now)),
        ("silver|product_master_error", quarantine(r.silver_products, PRODUCT_DATASET.rules, r.now)),
        ("gold|dim_date", r.calendar),
        ("gold|dim_customer", r.customer.dimension),
        ("gold|dim_product", r.product.dimension),
        ("gold|fact_sales", r.fact_loaded.where("not needs_resolution").unionByName(r.repaired)),
        ("gold|late_arriving_dimension_bridge", r.bridge),
    ]
    counts = layer_counts(frames)
    return counts.select(
        F.split_part("layer", F.lit("|"), F.lit(1)).alias("layer"),
        F.split_part("layer", F.lit("|"), F.lit(2)).alias("table_name"),
        "row_count",
    )


def failed_product_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per product fetch, pages below its end page that never returned a usable response."""
    responses = read_table(spark, folder, "product_api_pages")
    return paged_api.failed_pages(responses).select(
        "fetch_id", "page_no", F.col("responses").cast("bigint"), "statuses"
    )
