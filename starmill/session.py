"""Session settings and shared scratch space.

The library works in UTC: calendar dates of timestamps, file dates and audit
times are all UTC, so a job pins ``spark.sql.session.timeZone`` before it
plans anything.  Intermediate results that must be evaluated exactly once
(sampled range bounds, generated ids) are cut from their lineage with a
reliable ``checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``; a private temporary folder is only created when a
local-mode session has none configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC time, adaptive execution with skew
# splitting, and dynamic partition overwrite so a re-run replaces only the
# partitions (batches) it writes.  Hashes are most of what a fact stores, and
# Zstandard halves hexadecimal text, which Snappy leaves as long as it is.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to ``spark`` and return it."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only in local mode.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``; a machine-local folder would be lost with its
    executor, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="starmill-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def scratch_root(spark: SparkSession) -> str:
    """A fresh folder for tables written by one run, under the checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/warehouse-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` once and cut its lineage.

    The rows are written as Parquet under the checkpoint folder and read
    back, which is a reliable checkpoint that later stages can prune by
    column; a lost executor never forces the plan above to run again.
    """
    spark = df.sparkSession
    base = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{base}/frames/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
