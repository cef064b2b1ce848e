"""Column functions: hashes, masks, dates and trimming, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from starmill.functions import (
    attribute_hash,
    date_key,
    file_date,
    mask_email,
    mask_hash,
    mask_name,
    mask_partial,
    resolution_hash,
    strip_spaces,
    transaction_hash,
    utc_date,
    zone_wall_clock,
)
from starmill.functions.dates import iso_week_start
from starmill.functions.hashing import packed_digest, unpacked_digest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_hashes_treat_null_as_empty(spark):
    df = spark.createDataFrame([("a", None, "c"), ("a", "", "c")], "x string, y string, z string")
    rows = df.select(attribute_hash(["x", "y", "z"]).alias("h"), transaction_hash(["x", "y", "z"]).alias("t")).collect()
    assert rows[0].h == rows[1].h == sha("a||||c")
    assert rows[0].t == sha("a||c")


def test_transaction_hash_writes_dates_iso(spark):
    df = spark.createDataFrame([("ERP", "S1", dt.date(2026, 3, 5))], "s string, i string, d date")
    assert df.select(transaction_hash(["s", "i", "d"])).first()[0] == sha("ERP|S1|2026-03-05")


def test_resolution_hash_skips_null_key(spark):
    df = spark.createDataFrame([("h", "customer", None), ("h", "customer", "")], "t string, d string, k string")
    rows = [r[0] for r in df.select(resolution_hash("t", "d", "k")).collect()]
    assert rows == [sha("h|customer"), sha("h|customer|")]


def test_packed_digests_keep_every_text(spark):
    texts = [sha("a"), sha("a").upper(), "abc", "h1", "", "UNKNOWN", None]
    df = spark.createDataFrame([(text,) for text in texts], "v string").select("v", packed_digest("v").alias("p"))
    rows = df.select("p.digest", unpacked_digest("p").alias("v")).collect()
    assert [row.v for row in rows] == texts
    assert bytes(rows[0].digest) == hashlib.sha256(b"a").digest() and rows[1].digest is None


def test_masks(spark):
    names = ["A", "AB", "Abcd", "ßimama", "", None]
    df = spark.createDataFrame([(n,) for n in names], "v string")
    got = [r[0] for r in df.select(mask_name("v")).collect()]
    assert got == ["AA", "AB", "A**d", "ß****a", "", None]
    emails = ["x@shop.example", "a@b@c", "no-at-sign", "", None]
    df = spark.createDataFrame([(e,) for e in emails], "v string")
    assert [r[0] for r in df.select(mask_email("v")).collect()] == ["***@shop.example", "***@b", "***@", "", None]
    assert [r[0] for r in df.select(mask_partial("v")).collect()] == ["x@***", "a@***", "no***", "", None]
    assert df.select(mask_hash("v")).first()[0] == sha("x@shop.example")


def test_strip_spaces_keeps_tabs_and_wide_spaces(spark):
    df = spark.createDataFrame([("  C1 ",), ("C2\t",), ("　C3",), (None,)], "v string")
    assert [r[0] for r in df.select(strip_spaces("v")).collect()] == ["C1", "C2\t", "　C3", None]


def test_dates(spark):
    ts = dt.datetime(2026, 3, 16, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts, "sales_transactions_20260316.csv", dt.date(2026, 3, 18))], "t timestamp, f string, d date")
    row = df.select(
        utc_date("t").alias("u"), file_date("f").alias("fd"), zone_wall_clock("t", 9).alias("tokyo"),
        date_key("d").alias("k"), iso_week_start("d").alias("w"),
    ).first()
    assert row.u == dt.date(2026, 3, 16)
    assert row.fd == dt.date(2026, 3, 16)
    assert row.tokyo == "08:30:00"
    assert row.k == 20260318
    assert row.w == dt.date(2026, 3, 16)
    bad = spark.createDataFrame([("no_date.csv",), ("x_20261399.csv",)], "f string")
    assert [r[0] for r in bad.select(file_date("f")).collect()] == [None, None]
    assert spark.range(1).select(date_key(F.lit(None).cast("date"))).first()[0] is None
