"""Warehouse tables: Parquet folders under one root, registered in the catalog.

Each layer (bronze, silver, gold, audit) is a database whose tables live
under ``<root>/<layer>/<table>``.  Batch tables are partitioned by
``batch_id`` so a re-run replaces exactly its batches (dynamic partition
overwrite) and a rollback clears one partition.  Audit logs are partitioned
by day.  Creating the layout is idempotent, so every job may call
:meth:`Warehouse.bootstrap` first.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmill import model, session
from starmill.functions.hashing import packed_digest, unpacked_digest
from starmill.operators.scd2 import dimension_schema
from starmill.operators.standardize import standardize
from starmill.specs import DatasetSpec

LAYERS = ("bronze", "silver", "gold", "audit")


@dataclass(frozen=True)
class TableDef:
    layer: str
    name: str
    schema: T.StructType
    partition_by: tuple[str, ...] = ()


def _with(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    return T.StructType([*schema.fields, *fields])


_BATCH = T.StructField("batch_id", T.StringType())
_PROCESSED = T.StructField("processed_date", T.TimestampType())
_ERROR = [T.StructField("error_reason", T.StringType()), T.StructField("error_timestamp", T.TimestampType())]


def _dataset_tables(spec, source: T.StructType, silver_types: dict[str, T.DataType]) -> list[TableDef]:
    bronze = _with(source, _PROCESSED, _BATCH)
    silver_fields = [T.StructField(c, silver_types[c]) for c in spec.output_columns if c in silver_types]
    silver = T.StructType([*silver_fields, _PROCESSED, _BATCH])
    errors = T.StructType([*silver_fields, _PROCESSED, *_ERROR, _BATCH])
    return [
        TableDef("bronze", spec.bronze_table, bronze),
        TableDef("silver", spec.silver_table, silver, ("batch_id",)),
        TableDef("silver", spec.bad_record_table, errors, ("batch_id",)),
    ]


def _types(schema: T.StructType) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in schema.fields}


FACT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("sales_id", T.StringType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("net_amount", T.DecimalType(18, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("needs_resolution", T.BooleanType()),
        T.StructField("fact_loaded_at", T.TimestampType()),
        T.StructField("fact_batch_id", T.StringType()),
    ]
)

BRIDGE_SCHEMA = T.StructType(
    [
        T.StructField("resolution_hash", T.StringType()),
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("dimension_name", T.StringType()),
        T.StructField("natural_key", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("fact_key_column", T.StringType()),
        T.StructField("fact_table_name", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("resolution_status", T.StringType()),
        T.StructField("resolved_surrogate_key", T.LongType()),
        T.StructField("first_seen_timestamp", T.TimestampType()),
        T.StructField("resolved_timestamp", T.TimestampType()),
    ]
)

DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("calendar_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("week_of_year", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        *[T.StructField(c, T.StringType()) for c in
          ("run_id", "pipeline_name", "batch_id", "layer", "source_object", "target_object", "status")],
        *[T.StructField(c, T.LongType()) for c in ("rows_read", "rows_written", "rows_rejected")],
        T.StructField("started_at", T.TimestampType()),
        T.StructField("completed_at", T.TimestampType()),
        T.StructField("duration_seconds", T.DoubleType()),
        *[T.StructField(c, T.StringType()) for c in
          ("error_message", "error_stacktrace", "catalog_name", "environment", "run_metadata")],
        T.StructField("run_date", T.DateType()),
    ]
)

DQ_LOG_SCHEMA = T.StructType(
    [
        *[T.StructField(c, T.StringType()) for c in
          ("check_id", "run_id", "batch_id", "check_name", "target_table", "column_name", "check_status",
           "expected_value", "actual_value")],
        T.StructField("row_count", T.LongType()),
        T.StructField("checked_at", T.TimestampType()),
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("rows_checked", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("check_date", T.DateType()),
    ]
)

ALERT_LOG_SCHEMA = T.StructType(
    [
        *[T.StructField(c, T.StringType()) for c in
          ("alert_id", "run_id", "alert_type", "severity", "pipeline_name", "batch_id", "message",
           "notify_email", "notification_status", "sla_target", "actual_time")],
        T.StructField("created_at", T.TimestampType()),
        T.StructField("environment", T.StringType()),
        T.StructField("alert_date", T.DateType()),
    ]
)

WATERMARK_SCHEMA = T.StructType(
    [T.StructField("source_table", T.StringType()), T.StructField("watermark_value", T.TimestampType())]
)

_SALES_SILVER_TYPES = _types(model.SALES_SOURCE)
_CUSTOMER_SILVER_TYPES = _types(model.CUSTOMER_SOURCE)
_PRODUCT_SILVER_TYPES = _types(model.PRODUCT_SOURCE)

TABLES: list[TableDef] = [
    *_dataset_tables(model.SALES_DATASET, model.SALES_SOURCE, _SALES_SILVER_TYPES),
    *_dataset_tables(model.CUSTOMER_DATASET, model.CUSTOMER_SOURCE, _CUSTOMER_SILVER_TYPES),
    *_dataset_tables(model.PRODUCT_DATASET, model.PRODUCT_SOURCE, _PRODUCT_SILVER_TYPES),
    TableDef("gold", "dim_date", DATE_SCHEMA),
    TableDef("gold", "dim_customer", dimension_schema(model.CUSTOMER_DIMENSION)),
    TableDef("gold", "dim_product", dimension_schema(model.PRODUCT_DIMENSION)),
    TableDef("gold", "fact_sales", FACT_SCHEMA, ("fact_batch_id",)),
    TableDef("gold", "late_arriving_dimension_bridge", BRIDGE_SCHEMA),
    TableDef("audit", "pipeline_run_log", RUN_LOG_SCHEMA, ("run_date",)),
    TableDef("audit", "dq_check_log", DQ_LOG_SCHEMA, ("check_date",)),
    TableDef("audit", "alert_log", ALERT_LOG_SCHEMA, ("alert_date",)),
    TableDef("audit", "extract_watermark", WATERMARK_SCHEMA),
]


def clustered(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``df`` with rows that are equal in ``columns`` together, in few, even pieces.

    Adaptive execution splits a piece where one value is hot and merges small
    ones.  Hashes are moved as bytes.
    """
    hashes = [f.name for f in df.schema.fields if f.name.endswith("_hash") and f.name not in columns and f.dataType == T.StringType()]
    moved = df.withColumns({c: packed_digest(c) for c in hashes}).hint("rebalance", *columns)
    return moved.withColumns({c: unpacked_digest(c) for c in hashes})


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """Tables of one warehouse root, reachable by (layer, name)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = session.configure(spark)
        self.root = root.rstrip("/")
        tag = hashlib.sha1(self.root.encode()).hexdigest()[:10]
        self.prefix = f"wh_{tag}"
        self.tables = {(t.layer, t.name): t for t in TABLES}

    def database(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{name}"

    def path(self, layer: str, name: str) -> str:
        """Current folder of a table, as the catalog has it; its default place before it is created."""
        if not self.spark.catalog.tableExists(self.qualified(layer, name)):
            return f"{self.root}/{layer}/{name}"
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, name)}")
        return described.where("col_name = 'Location'").first()["data_type"]

    def _adopt_schema(self, layer: str, name: str) -> None:
        """Take over columns that another job has added to the table."""
        t = self.tables[(layer, name)]
        stored = self.spark.table(self.qualified(layer, name)).schema
        if set(stored.fieldNames()) - set(t.schema.fieldNames()):
            self.tables[(layer, name)] = TableDef(layer, name, stored, t.partition_by)

    def relocate(self, layer: str, name: str, location: str) -> None:
        """Point the table at a new folder in one catalog change."""
        qualified = self.qualified(layer, name)
        self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
        if self.tables[(layer, name)].partition_by:
            self._recover(self.tables[(layer, name)])
        self.spark.catalog.refreshTable(qualified)

    def bootstrap(self) -> DataFrame:
        """Create every database and table if absent; returns the layout."""
        rows = []
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION '{self.root}/{layer}'")
        for t in TABLES:
            self._create(t)
            rows.append((t.layer, t.name, ",".join(t.partition_by), self.path(t.layer, t.name)))
        return self.spark.createDataFrame(rows, "layer string, table_name string, partitioned_by string, location string")

    def _create(self, t: TableDef) -> None:
        partition_fields = [f for f in t.schema.fields if f.name in t.partition_by]
        data_fields = [f for f in t.schema.fields if f.name not in t.partition_by]
        ordered = T.StructType([*data_fields, *partition_fields])
        parts = f" PARTITIONED BY ({', '.join(t.partition_by)})" if t.partition_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(t.layer, t.name)} ({_ddl(ordered)}) "
            f"USING parquet{parts} LOCATION '{self.path(t.layer, t.name)}'"
        )
        self._adopt_schema(t.layer, t.name)
        if t.partition_by:
            self._recover(t)

    def add_dataset(self, spec: DatasetSpec) -> None:
        """Create the Bronze, Silver and error tables of a declared dataset, if absent."""
        source = self.spark.createDataFrame([], spec.source_schema)
        types = _types(standardize(source, spec, "", dt.datetime(1970, 1, 1)).schema)
        for t in _dataset_tables(spec, spec.source_schema, types):
            self.add_table(t)

    def add_table(self, t: TableDef) -> None:
        """Create a table beyond the standard ones, if absent."""
        if (t.layer, t.name) not in self.tables:
            self.tables[t.layer, t.name] = t
            self._create(t)

    def _recover(self, t: TableDef) -> None:
        """Register partitions already on storage (a table reopened by a new session)."""
        try:
            self.spark.sql(f"ALTER TABLE {self.qualified(t.layer, t.name)} RECOVER PARTITIONS")
        except Exception as exc:
            if "FileNotFound" not in str(exc) and "does not exist" not in str(exc):
                raise

    def read(self, layer: str, name: str) -> DataFrame:
        """The table's rows, read from its folder with the declared schema.

        Reading by path with an explicit schema keeps partition values typed
        as declared and needs no catalog partition metadata; a table nothing
        was written to yet reads as empty.
        """
        t = self.tables[(layer, name)]
        try:
            return self.spark.read.schema(t.schema).parquet(self.path(layer, name))
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return self.spark.createDataFrame([], t.schema)

    def _ordered(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        t = self.tables[(layer, name)]
        present = set(df.columns)
        return df.select(
            *[(F.col(c) if c in present else F.lit(None)).cast(t.schema[c].dataType).alias(c) for c in t.schema.fieldNames()]
        )

    def replace_partitions(self, df: DataFrame, layer: str, name: str, evolve: bool = False, gathered: bool = False) -> None:
        """Write ``df``, replacing only the partitions it holds rows for.

        With ``evolve`` new columns of ``df`` are added to the table first.
        Rows are clustered by partition before the write, so each partition
        gets few, even files; ``gathered`` rows come from files that are
        partitioned alike and are written as they lie.
        """
        if evolve:
            self.evolve(df, layer, name)
        t = self.tables[(layer, name)]
        out = self._ordered(df, layer, name)
        writer = clustered(out, t.partition_by).write if t.partition_by and not gathered else out.write
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        if t.partition_by:
            writer = writer.partitionBy(*t.partition_by)
        writer.parquet(self.path(layer, name))

    def overwrite(self, df: DataFrame, layer: str, name: str) -> None:
        """Replace the whole table.

        The rows go to a new folder, to which the table is pointed once all
        are written: a write that fails leaves the old rows in place, and
        ``df`` may read the table itself.  The old folder stays for readers
        that still use it.
        """
        t = self.tables[(layer, name)]
        writer = self._ordered(df, layer, name).write
        if t.partition_by:
            writer = writer.partitionBy(*t.partition_by)
        target = f"{self.root}/{layer}/{name}__{uuid.uuid4().hex}"
        writer.parquet(target)
        self.relocate(layer, name, target)

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        t = self.tables[(layer, name)]
        writer = self._ordered(df, layer, name).write.mode("append")
        if t.partition_by:
            writer = writer.partitionBy(*t.partition_by)
        writer.parquet(self.path(layer, name))

    def evolve(self, df: DataFrame, layer: str, name: str) -> None:
        """Add columns that ``df`` has and the table lacks; old rows read them as NULL."""
        self._adopt_schema(layer, name)
        t = self.tables[(layer, name)]
        known = set(t.schema.fieldNames())
        extra = [f for f in df.schema.fields if f.name not in known]
        if not extra:
            return
        self.spark.sql(f"ALTER TABLE {self.qualified(layer, name)} ADD COLUMNS ({_ddl(T.StructType(extra))})")
        data = [f for f in t.schema.fields if f.name not in t.partition_by]
        parts = [f for f in t.schema.fields if f.name in t.partition_by]
        self.tables[(layer, name)] = TableDef(layer, name, T.StructType([*data, *extra, *parts]), t.partition_by)

    def clear_partition(self, layer: str, name: str, value: str) -> None:
        """Empty one partition (a batch or a day), leaving all others untouched."""
        t = self.tables[(layer, name)]
        (col,) = t.partition_by
        data = [f for f in t.schema.fields if f.name not in t.partition_by]
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data)
        literal = value.replace("'", "\\'")
        self._recover(t)
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.qualified(layer, name)} PARTITION ({col} = '{literal}') "
            f"SELECT {nothing} WHERE false"
        )

    def partitions(self, layer: str, name: str) -> list[str]:
        """Values of the table's partition column that currently hold rows."""
        t = self.tables[(layer, name)]
        (col,) = t.partition_by
        return [r[0] for r in self.read(layer, name).select(col).distinct().collect()]
