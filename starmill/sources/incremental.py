"""Watermark-based incremental extracts.

An extract takes rows with ``low < column <= high``, where ``low`` is the
stored watermark and ``high`` the largest value when the extract starts; the
watermark advances to ``high`` only after the extract is written, so a
failed run is simply repeated.  Rows with a NULL watermark value are never
extracted.  On a JDBC source the same range predicate is pushed into the
database query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.dates import as_utc, utc_instant

DEFAULT_WATERMARK = dt.datetime(1900, 1, 1)


def upper_bound(source: DataFrame, column: str):
    """Largest value of ``column`` now (a scalar), or None for an empty source.

    Timestamps come back as UTC wall-clock values, whatever the driver's time zone.
    """
    if dict(source.dtypes)[column] != "timestamp":
        return source.agg(F.max(column)).first()[0]
    micros = source.agg(F.unix_micros(F.max(column))).first()[0]
    return None if micros is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)


def extract_range(source: DataFrame, column: str, low, high) -> DataFrame:
    """Rows with ``low < column <= high``; literal bounds reach the scan as pushed filters."""
    def bound(v):
        return utc_instant(v) if isinstance(v, dt.datetime) else F.lit(v)

    return source.where((F.col(column) > bound(low)) & (F.col(column) <= bound(high)))


def stored_watermark(state: DataFrame, source_table: str, default=DEFAULT_WATERMARK):
    """The stored upper bound of the last successful extract, or ``default``."""
    value = upper_bound(state.where(F.col("source_table") == source_table), "watermark_value")
    return default if value is None else value


def advance_watermark(state: DataFrame, source_table: str, value) -> DataFrame:
    """Next watermark state: the new value for one source table, others unchanged."""
    spark = state.sparkSession
    value = as_utc(value) if isinstance(value, dt.datetime) else value
    new = spark.createDataFrame([(source_table, value)], state.schema)
    return state.unionByName(new).groupBy("source_table").agg(F.max("watermark_value").alias("watermark_value"))


def nightly_ranges(source: DataFrame, column: str, run_date: str, start) -> DataFrame:
    """The range each night's extract takes from a source that grows, one row per ``run_date``.

    ``source`` carries the night each row appeared.  A night starts at the
    watermark the night before stored (the first one at ``start``) and ends at
    the largest value the source then holds, so a running maximum over the
    nights gives all ranges at once.
    """
    nights = source.where(F.col(run_date).isNotNull()).groupBy(run_date).agg(F.max(column).alias("_highest"))
    earlier = Window.orderBy(run_date).rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest(F.max("_highest").over(earlier), utc_instant(start))
    return nights.select(run_date, before.alias("watermark_before"), F.greatest(before, "_highest").alias("watermark_after"))


def assign_to_nights(source: DataFrame, column: str, run_date: str, start) -> DataFrame:
    """Every row with its night's range and ``extracted``: whether that night's extract copies it.

    Earlier rows were copied by earlier nights or lie below the watermark, so
    a night only ever copies rows that appeared with it.
    """
    rows = source.join(nightly_ranges(source, column, run_date, start), run_date)
    return rows.withColumn("extracted", F.coalesce(F.col(column) > F.col("watermark_before"), F.lit(False)))
