"""Declared-schema readers.  Schemas are declared, never inferred."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmill.model import CUSTOMER_SOURCE, PRODUCT_SOURCE, SALES_SOURCE, landing_schema

# Landed tables by name, with the dataset whose declared schema they carry.
LANDED_TABLES = {
    "sales_txn_raw": (SALES_SOURCE, "sales"),
    "customer_master_raw": (CUSTOMER_SOURCE, "customer"),
    "product_master_raw": (PRODUCT_SOURCE, "product"),
}


def read_declared(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: T.StructType | str,
    options: dict | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Read any Spark file format with a declared schema; options are strings.

    ``file_glob`` narrows the load to matching file names; blank reads the
    whole folder.
    """
    reader = spark.read.format(file_format).schema(schema)
    opts = {k: str(v) for k, v in (options or {}).items()}
    if file_glob:
        opts["pathGlobFilter"] = file_glob
    return reader.options(**opts).load(path)


def read_csv(spark, path, schema, header=True, sep=",", date_format="yyyy-MM-dd", file_glob=None) -> DataFrame:
    """CSV with a header; fields bind by position and bad fields become NULL."""
    return read_declared(
        spark, path, "csv", schema,
        {"header": header, "sep": sep, "dateFormat": date_format, "mode": "PERMISSIVE"}, file_glob,
    )


def read_json(spark, path, schema, multiline=True, file_glob=None) -> DataFrame:
    """JSON files; a file holding one top-level array needs ``multiline``."""
    return read_declared(spark, path, "json", schema, {"multiLine": multiline}, file_glob)


def read_parquet(spark, path, schema, file_glob=None) -> DataFrame:
    return read_declared(spark, path, "parquet", schema, None, file_glob)


def with_source_file(df: DataFrame) -> DataFrame:
    """Adds ``source_file``: the name of the file each row was read from."""
    # Spark gives the name as part of a URL, in which only a plus sign stands for itself.
    name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return df.withColumn("source_file", F.url_decode(name))


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed table (``<folder>/<name>.parquet``) read with its declared schema."""
    source, dataset = LANDED_TABLES[name]
    return spark.read.schema(landing_schema(source, dataset)).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Any other landed table by name (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_batch(df: DataFrame, batch_id: str | Column, batch_col: str = "batch_id") -> DataFrame:
    """Rows of one batch; on a table partitioned by batch this prunes partitions."""
    value = F.lit(batch_id) if isinstance(batch_id, str) else batch_id
    return df.where(F.col(batch_col) == value)
