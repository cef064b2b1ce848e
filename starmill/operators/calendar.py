"""Calendar (date) dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.dates import date_key


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    Weekdays count from Sunday = 1; weeks are ISO weeks; names are English.
    The days are generated on the executors from a range, not on the driver.
    """
    if start > end:
        raise ValueError(f"calendar start {start} is after its end {end}")
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("calendar_date")).select(
        date_key("calendar_date").alias("date_key"),
        "calendar_date",
        F.year("calendar_date").alias("year"),
        F.quarter("calendar_date").alias("quarter"),
        F.month("calendar_date").alias("month"),
        F.date_format("calendar_date", "MMMM").alias("month_name"),
        F.weekofyear("calendar_date").alias("week_of_year"),
        F.dayofweek("calendar_date").alias("day_of_week"),
        F.date_format("calendar_date", "EEEE").alias("day_name"),
        F.dayofweek("calendar_date").isin(1, 7).alias("is_weekend"),
    )
