"""Copies into the landing area: batch-named, fully quoted CSV files."""

from __future__ import annotations

import fnmatch
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How to read landed files: header, comma, every value quoted, quotes doubled,
# white space and line breaks kept.  NULL is an empty field without quotes;
# naming a value that no text holds as NULL keeps "" apart from it.
LANDING_CSV = {
    "header": "true",
    "sep": ",",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "nullValue": "\0",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Finished files only: what a running job writes lies deeper.
LANDED_FILES = "*/part-*"


def as_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Columns as text exactly as given: dates yyyy-MM-dd, decimals at their scale."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])


def _quoted(value):
    return F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))


def csv_lines(rows: DataFrame, columns: Sequence[str], file_column: str, sep: str = ",") -> DataFrame:
    """``line`` and ``file_column``: the lines of one quoted CSV per file, each file in one task, header first."""
    fields = [F.coalesce(_quoted(F.col(c).cast("string")), F.lit("")) for c in columns]
    lines = rows.select(F.concat_ws(sep, *fields).alias("line"), file_column, F.lit(1).alias("_place"))
    names = F.concat_ws(sep, *[_quoted(F.lit(c)) for c in columns]).alias("line")
    header = rows.select(file_column).distinct().select(names, file_column, F.lit(0).alias("_place"))
    ordered = lines.unionByName(header).repartition(file_column).sortWithinPartitions(file_column, "_place")
    return ordered.select("line", file_column)


def land_named_files(df: DataFrame, columns: Sequence[str], file_column: str, destination: str, sep: str = ",") -> list[str]:
    """Write one quoted CSV per value of ``file_column``, a file of exactly that name in ``destination``.

    The files are written aside and then moved to their names, so a reader
    never sees half a file, and a file landed again is replaced.  Rows without
    a file name are left out.  Returns the names.
    """
    spark = df.sparkSession
    aside = f"{destination.rstrip('/')}/_writing-{uuid.uuid4().hex}"
    csv_lines(df.where(F.col(file_column).isNotNull()), columns, file_column, sep).write.partitionBy(file_column).text(aside)
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    folder = hadoop.Path(aside)
    system = folder.getFileSystem(conf)
    context = hadoop.FileContext.getFileContext(system.getUri(), conf)
    replace = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE
    names = []
    for written in system.globStatus(hadoop.Path(folder, "*/part-*")) or []:
        names.append(unquote(written.getPath().getParent().getName().partition("=")[2]))
        context.rename(written.getPath(), hadoop.Path(folder.getParent(), names[-1]), replace)
    system.delete(folder, True)
    return sorted(names)


def land_files(
    df: DataFrame,
    columns: Sequence[str],
    file_column: str,
    destination: str,
    pattern: str | None = None,
) -> DataFrame:
    """Write one fully quoted CSV per source file under ``destination``.

    Rows are grouped by ``file_column``; each group lands as one file in the
    folder ``<destination>/<file_column>=<name>``, so copying a file again
    replaces exactly its copy.  Spark's CSV writer quotes NULL like an empty
    string, so the lines are put together here and written as text.  Returns
    (file, rows_copied) per file.
    """
    rows = df
    if pattern is not None:
        rows = rows.where(F.col(file_column).rlike("^" + fnmatch.translate(pattern)))
    counts = rows.groupBy(file_column).agg(F.count(F.lit(1)).alias("rows_copied"))
    writer = csv_lines(rows, columns, file_column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(file_column).text(destination)
    return counts


def read_landed_csv(spark, destination: str, columns: Sequence[str], file_column: str) -> DataFrame:
    """Landed CSV files read back as all-string columns, with their source file."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    df = spark.read.schema(schema).options(**LANDING_CSV).csv(f"{destination.rstrip('/')}/{LANDED_FILES}")
    name = F.regexp_extract(F.col("_metadata.file_path"), rf"{file_column}=([^/]+)/[^/]+$", 1)
    return df.withColumn(file_column, F.url_decode(name))
