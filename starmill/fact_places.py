"""Where each transaction of a fact is stored, so that a load reads only the partitions it changes.

A fact is partitioned by the batch that wrote a row, while a resend finds the
row by its hash.  The index lists the batches that have written each hash,
partitioned by transaction date: the hash covers the date, so a load reads the
index for its own dates alone.

Entries are written before the rows they point to and never taken away.  A
stopped load, or a row that has since moved on, thus leaves an entry too many,
which costs reading one more partition, but never one too few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmill import session
from starmill.specs import FactSpec
from starmill.warehouse import TableDef, Warehouse

SCHEMA = T.StructType(
    [
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("fact_batch_id", T.StringType()),
        T.StructField("date_key", T.IntegerType()),
    ]
)
# Date key of transactions without a date.
NO_DATE = 0


def index_table(spec: FactSpec) -> str:
    return f"{spec.target_table}_places"


def _entries(rows: DataFrame) -> DataFrame:
    return rows.select("transaction_hash", "fact_batch_id", F.coalesce("date_key", F.lit(NO_DATE)).alias("date_key"))


def _stored(wh: Warehouse, spec: FactSpec) -> DataFrame:
    wh.add_table(TableDef("gold", index_table(spec), SCHEMA, ("date_key",)))
    return wh.read("gold", index_table(spec))


def _on_dates_of(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Index entries for the dates of ``rows``, of which there are at most as many as the calendar has days."""
    dates = rows.select(F.coalesce("date_key", F.lit(NO_DATE))).distinct().collect()
    return stored.where(F.col("date_key").isin([row[0] for row in dates]))


def batches_holding(wh: Warehouse, spec: FactSpec, rows: DataFrame) -> set[str]:
    """Partitions of the fact that may hold the transactions of ``rows`` (hash and date key).

    An empty index is first made from the fact.
    """
    if _stored(wh, spec).isEmpty():
        wh.overwrite(_entries(wh.read("gold", spec.target_table)), "gold", index_table(spec))
    near = _on_dates_of(_stored(wh, spec), rows)
    found = near.join(rows.select("transaction_hash"), "transaction_hash", "left_semi")
    return {row[0] for row in found.select("fact_batch_id").distinct().collect()}


def record(wh: Warehouse, spec: FactSpec, rows: DataFrame) -> None:
    """Note where fact rows are about to be written; an empty index is left to be made from the fact."""
    stored = _stored(wh, spec)
    if stored.isEmpty():
        return
    near = _on_dates_of(stored, rows).select("transaction_hash", "fact_batch_id")
    fresh = _entries(rows).join(near, ["transaction_hash", "fact_batch_id"], "left_anti")
    wh.append(session.materialize(fresh).repartition("date_key"), "gold", index_table(spec))
