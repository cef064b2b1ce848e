"""Surrogate keys and duplicate suppression.

Dense, ordered keys are the one place where a naive plan (``row_number``
over an unpartitioned window) funnels every row through a single task.
``dense_keys`` instead range-partitions by the order columns, numbers rows
inside each partition, and adds each partition's offset, which comes from a
table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.session import materialize

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def dense_keys(
    df: DataFrame,
    order_by: Sequence[str | Column],
    key_column: str,
    offset: int | Column = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``offset+1 .. offset+n`` in ``order_by`` order, without gaps.

    The order columns must identify rows uniquely for the numbering to be
    deterministic.  The range-partitioned, tagged rows are checkpointed
    because range bounds are sampled and ids are positional: both must be
    computed exactly once.
    """
    spark = df.sparkSession
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = materialize(
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns({"_part": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    )
    # One row per partition: its size.  The list is as long as the number of
    # partitions, so the running offsets are added up on the driver.
    sizes = sorted(tuple(r) for r in tagged.groupBy("_part").agg(F.count(F.lit(1))).collect())
    before, running = [], 0
    for part, size in sizes:
        before.append((part, running))
        running += size
    offsets = spark.createDataFrame(before or [(0, 0)], "_part int, _before long")
    base = F.lit(offset) if isinstance(offset, int) else offset
    position = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), _PARTITION_SHIFT)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(key_column, (base + F.col("_before") + position + 1).cast("bigint"))
        .drop("_part", "_mid", "_before")
    )


def pick_greatest(
    df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Keep one row per group: the greatest by ``order`` (NULL lowest).

    Implemented as ``max(struct(order..., rest...))``, an ordinary
    aggregation that combines map-side, so a group holding a large share of
    the rows is reduced before the shuffle instead of landing whole on one
    task.  Rows equal in ``order`` are broken by the remaining columns, which
    makes the choice deterministic.
    """
    rest = [c for c in df.columns if c not in group_by and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_best")
    picked = df.groupBy(*group_by).agg(packed)
    return picked.select(*group_by, *[F.col(f"_best.{c}").alias(c) for c in (*order, *rest)]).select(
        *df.columns
    )


def dedupe_by_hash(
    df: DataFrame,
    hash_column: str,
    order: Sequence[str],
    batch_column: str | None = "batch_id",
) -> DataFrame:
    """One row per (batch, hash): the row greatest by ``order``; batches never merge."""
    group = [batch_column, hash_column] if batch_column else [hash_column]
    return pick_greatest(df, group, order)
