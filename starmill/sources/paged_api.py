"""Paged JSON API responses -> typed records.

Responses of a paged read (one row per HTTP response: fetch, page number,
time, status, body) are parsed with ``from_json``.  A fetch ends at its
first usable empty page; pages below it are read once each, taking the
earliest usable response, so retries and duplicate deliveries count once and
stray pages after the end are ignored.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

MAX_PAGES = 100

PRODUCT_RECORD = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("effective_date", T.StringType()),
    ]
)


def page_schema(record: T.StructType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("page", T.IntegerType()),
            T.StructField("size", T.IntegerType()),
            T.StructField("data", T.ArrayType(record)),
        ]
    )


def parse_pages(responses: DataFrame, record: T.StructType = PRODUCT_RECORD) -> DataFrame:
    """Responses with ``_data`` (the records) and ``_usable`` (HTTP 200 and a data array)."""
    parsed = responses.withColumn("_page", F.from_json("body", page_schema(record)))
    return parsed.withColumns(
        {
            "_data": F.col("_page.data"),
            "_usable": (F.col("http_status") == 200) & F.col("_page.data").isNotNull(),
        }
    ).drop("_page")


def used_pages(responses: DataFrame, record: T.StructType = PRODUCT_RECORD, max_pages: int = MAX_PAGES) -> DataFrame:
    """One row per (fetch_id, page_no) read: the earliest usable response below the cut."""
    parsed = parse_pages(responses, record)
    cuts = parsed.where(F.col("_usable") & (F.size("_data") == 0)).groupBy("fetch_id").agg(
        F.min("page_no").alias("_cut")
    )
    below = parsed.join(cuts, "fetch_id", "left").where(
        (F.col("page_no") >= 1)
        & (F.col("page_no") <= max_pages)
        & (F.col("_cut").isNull() | (F.col("page_no") < F.col("_cut")))
    )
    first = Window.partitionBy("fetch_id", "page_no").orderBy("fetched_at", "page_id")
    return (
        below.where(F.col("_usable"))
        .withColumn("_rank", F.row_number().over(first))
        .where(F.col("_rank") == 1)
        .drop("_rank", "_cut")
    )


def failed_pages(responses: DataFrame, record: T.StructType = PRODUCT_RECORD, max_pages: int = MAX_PAGES) -> DataFrame:
    """Pages below the end page of their fetch that were not read, with their responses.

    A page that got no response is listed with none.  A fetch that has no end
    page, or one above ``max_pages``, is incomplete: the first page after
    those it could read is listed too.
    """
    parsed = parse_pages(responses, record)
    ends = parsed.groupBy("fetch_id").agg(
        F.min(F.when(F.col("_usable") & (F.size("_data") == 0), F.col("page_no"))).alias("_end"),
        F.greatest(F.max("page_no"), F.lit(0)).alias("_last"),
    )
    upto = F.least(F.coalesce(F.col("_end") - 1, F.col("_last") + 1), F.lit(max_pages + 1))
    wanted = ends.where(upto >= 1).select("fetch_id", F.explode(F.sequence(F.lit(1), upto)).alias("page_no"))
    answered = parsed.groupBy("fetch_id", "page_no").agg(
        F.bool_or(F.col("_usable") & (F.col("page_no") <= max_pages)).alias("_read"),
        F.count(F.lit(1)).alias("responses"),
        F.collect_set("http_status").alias("statuses"),
    )
    return (
        wanted.join(answered, ["fetch_id", "page_no"], "left")
        .where(~F.coalesce("_read", F.lit(False)))
        .select(
            "fetch_id",
            "page_no",
            F.coalesce("responses", F.lit(0)).alias("responses"),
            F.coalesce("statuses", F.array().cast("array<int>")).alias("statuses"),
        )
    )


def page_records(responses: DataFrame, record: T.StructType = PRODUCT_RECORD) -> DataFrame:
    """One row per record of a used page: fetch_id, page_no and the record's fields."""
    pages = used_pages(responses, record)
    return pages.select("fetch_id", "page_no", F.inline("_data"))


def typed_products(records: DataFrame) -> DataFrame:
    """Product records with ``effective_date`` as a date, NULL unless valid yyyy-MM-dd."""
    text = F.col("effective_date")
    valid = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return records.withColumn(
        "effective_date",
        F.when(valid, F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date")),
    )


# A live reader for paged JSON APIs, as a Spark Python data source.  Each
# partition requests one range of page numbers and stops at its first usable
# empty page; ranges above a fetch's end page come back empty, and
# ``used_pages`` applies the cut across ranges exactly as for recorded
# responses.  Only the HTTP request itself runs in Python.


RESPONSE_SCHEMA = "page_id long, fetch_id string, page_no int, fetched_at timestamp, http_status int, body string"


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first, self.last = first, last


def _fetch(url: str, timeout: float) -> tuple[int, str]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            status = getattr(response, "status", None) or 200
            return int(status), response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as exc:
        return int(exc.code), exc.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, OSError) as exc:
        return 599, str(exc)


def _is_empty_page(status: int, body: str) -> bool:
    if status != 200:
        return False
    try:
        data = json.loads(body).get("data")
    except (ValueError, AttributeError):
        return False
    return isinstance(data, list) and not data


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.fetch_id = options.get("fetch_id", "fetch")
        self.page_size = int(options.get("page_size", "500"))
        self.max_pages = int(options.get("max_pages", str(MAX_PAGES)))
        self.pages_per_partition = int(options.get("pages_per_partition", "10"))
        self.retries = int(options.get("retries", "3"))
        self.pause = float(options.get("pause_seconds", "1"))
        self.timeout = float(options.get("timeout_seconds", "60"))

    def partitions(self):
        step = self.pages_per_partition
        return [PageRange(p, min(p + step - 1, self.max_pages)) for p in range(1, self.max_pages + 1, step)]

    def read(self, partition: PageRange):
        for page in range(partition.first, partition.last + 1):
            url = self.url.format(page=page, size=self.page_size)
            for attempt in range(self.retries + 1):
                status, body = _fetch(url, self.timeout)
                yield (
                    page * 1000 + attempt, self.fetch_id, page, datetime.now(timezone.utc), status, body,
                )
                if status == 200:
                    break
                time.sleep(self.pause)
            if _is_empty_page(status, body):
                return
            time.sleep(self.pause)


class PagedApiDataSource(DataSource):
    """``spark.read.format("paged_api")``: responses of one paged read.

    Options: ``url`` (a template with ``{page}`` and ``{size}``),
    ``fetch_id``, ``page_size`` (500), ``max_pages`` (100),
    ``pages_per_partition`` (10), ``retries`` (3), ``pause_seconds`` (1),
    ``timeout_seconds`` (60).  Rows have the shape of recorded responses, so
    :func:`page_records` turns them into records.
    """

    @classmethod
    def name(cls):
        return "paged_api"

    def schema(self):
        return RESPONSE_SCHEMA

    def reader(self, schema):
        return PagedApiReader(self.options)


def read_paged(spark, url: str, fetch_id: str, **options) -> DataFrame:
    """Responses of one paged read of ``url`` (see :class:`PagedApiDataSource`)."""
    spark.dataSource.register(PagedApiDataSource)
    reader = spark.read.format("paged_api").option("url", url).option("fetch_id", fetch_id)
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
