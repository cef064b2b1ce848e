"""Key lookups that keep skewed and missing keys in check.

A lookup is an equi-join, for which Spark chooses a broadcast or a shuffle by
the size of its sides and splits partitions that turn out large.  Rows without
a key match nothing; they are dealt evenly over the tasks instead of meeting
in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    residual: Column | None,
    how: str = "left",
    salts: int = 1,
    salt_by: Column | None = None,
) -> DataFrame:
    """Equi-join on one key plus a residual predicate.

    With ``salts`` above 1 the rows of every key are spread over that many
    buckets, and ``right`` is copied to each.  ``salt_by`` is a deterministic
    per-row value that deals out rows (by default a hash of every left column).
    """
    spread = salt_by if salt_by is not None else F.xxhash64(*[F.col(c) for c in left.columns])
    # Bucket numbers from ``salts`` on exist on the left only.
    bucket = F.when(F.col(left_key).isNull(), F.lit(salts) + F.pmod(spread, F.lit(1 << 20)))
    left = left.withColumn("_salt", bucket.otherwise(F.pmod(spread, F.lit(salts))))
    # Two values that never meet stand for a missing key, so that it takes part in the hash.
    missing = F.lit(0 if dict(left.dtypes)[left_key] != "string" else "").cast(dict(left.dtypes)[left_key])
    left = left.withColumn("_key", F.coalesce(F.col(left_key), missing))
    right = right.withColumn("_rsalt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint"))))
    condition = (F.col("_key") == F.col(right_key)) & (F.col("_salt") == F.col("_rsalt"))
    if residual is not None:
        condition = condition & residual
    return left.join(right, condition, how).drop("_key", "_salt", "_rsalt")
