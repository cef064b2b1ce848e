"""Standardize landing files as they arrive.

A file stream over the landing folder feeds ``foreachBatch``; every file in
a micro-batch is standardized as its own batch, named after the file, by the
same job as a scheduled run.  The stream's checkpoint records which files
were processed, so a restart neither reloads nor skips a file, and a file
that arrived while the stream was stopped is picked up on restart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill import jobs
from starmill.sources.landing import LANDED_FILES, LANDING_CSV
from starmill.specs import DatasetSpec
from starmill.warehouse import Warehouse


def arrival_stream(
    spark: SparkSession,
    landing: str,
    spec: DatasetSpec,
    file_column: str = "source_file",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming rows of landed CSV files, with the batch (file) each came from."""
    reader = spark.readStream.schema(spec.source_schema).options(**LANDING_CSV)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.csv(f"{landing.rstrip('/')}/{LANDED_FILES}")
    name = F.regexp_extract(F.col("_metadata.file_path"), rf"{file_column}=([^/]+)/[^/]+$", 1)
    return rows.withColumn(file_column, F.url_decode(name))


def ingest_on_arrival(
    wh: Warehouse,
    landing: str,
    spec: DatasetSpec,
    checkpoint: str,
    now: dt.datetime,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every file that has arrived and not been processed yet, then stop.

    Runs the stream with an ``availableNow`` trigger: it drains what is
    there and returns, which suits a job started on file arrival.
    """

    def load(batch: DataFrame, _epoch: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                jobs.standardize_batches(wh, batch, spec, now, pipeline=f"ingest_{spec.name}_on_arrival")
        finally:
            batch.unpersist()

    query = (
        arrival_stream(wh.spark, landing, spec, max_files_per_trigger=max_files_per_trigger)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
