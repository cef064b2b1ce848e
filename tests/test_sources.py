"""Readers: paged API responses, watermark extracts, landing copies, declared files.

The API bodies, extracts and files are made up for the test.
"""

from __future__ import annotations

import time
import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from starmill.sources import incremental, paged_api
from starmill.sources.files import read_csv, read_json
from starmill.sources.landing import land_files, read_landed_csv

RESPONSES = "page_id long, fetch_id string, page_no int, fetched_at timestamp, http_status int, body string"


def body(page, records):
    return json.dumps({"page": page, "size": 500, "data": records})


def rec(pid, date="2024-01-01", **extra):
    return {"product_id": pid, "product_name": f"name {pid}", "brand": "b", "category": "c", "status": "active",
            "effective_date": date, **extra}


def at(minute):
    return dt.datetime(2026, 1, 1, 0, minute, tzinfo=dt.timezone.utc)


def test_pages_read_once_up_to_the_first_empty_page(spark):
    rows = [
        (1, "F1", 1, at(1), 503, "Service Unavailable"),
        (2, "F1", 1, at(2), 200, body(1, [rec("P1"), rec("P2", date="2024-13-01")])),
        (3, "F1", 1, at(3), 200, body(1, [rec("P1"), rec("P2")])),
        (4, "F1", 2, at(4), 200, '{"page": 2, "size": 500, "data": [{"product_id": "P3"'),
        (5, "F1", 3, at(5), 200, body(3, [])),
        (6, "F1", 4, at(6), 200, body(4, [rec("P9")])),
        (7, "F2", 1, at(7), 200, body(1, [rec(" P4 ", date=None)])),
        (8, "F2", 2, at(8), 200, body(2, [])),
    ]
    responses = spark.createDataFrame(rows, RESPONSES)
    records = paged_api.typed_products(paged_api.page_records(responses)).collect()
    got = sorted((r.fetch_id, r.page_no, r.product_id, r.effective_date) for r in records)
    assert got == [
        ("F1", 1, "P1", dt.date(2024, 1, 1)),
        ("F1", 1, "P2", None),
        ("F2", 1, " P4 ", None),
    ]
    failed = [(r.fetch_id, r.page_no) for r in paged_api.failed_pages(responses).collect()]
    assert failed == [("F1", 2)]


def test_watermark_extracts_neither_miss_nor_repeat(spark):
    rows = [(i, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=i)) for i in range(10)]
    rows.append((99, None))
    source = spark.createDataFrame(rows, "id int, modified timestamp")
    low = dt.datetime(2026, 1, 1, 2)
    mid = dt.datetime(2026, 1, 1, 5)
    high = incremental.upper_bound(source, "modified")
    once = {r.id for r in incremental.extract_range(source, "modified", low, high).collect()}
    twice = [r.id for r in incremental.extract_range(source, "modified", low, mid).collect()]
    twice += [r.id for r in incremental.extract_range(source, "modified", mid, high).collect()]
    assert sorted(twice) == sorted(once) == list(range(3, 10))
    state = spark.createDataFrame([], "source_table string, watermark_value timestamp")
    assert incremental.stored_watermark(state, "t") == incremental.DEFAULT_WATERMARK
    state = incremental.advance_watermark(state, "t", high)
    assert incremental.stored_watermark(state, "t") == high


def test_landing_copy_round_trips_commas_and_quotes(spark):
    rows = [("a,b", 'say "hi"', "f1.csv"), (" plain\t", None, "f1.csv"), ("two\r\nlines\n", "", "f1.csv"), (None, None, "f1.csv"), ("x", "　y ", "f2.csv")]
    df = spark.createDataFrame(rows, "c1 string, c2 string, source_file string")
    dest = os.path.join(tempfile.mkdtemp(prefix="landing-"), "out")
    counts = {r.source_file: r.rows_copied for r in land_files(df, ["c1", "c2"], "source_file", dest).collect()}
    assert counts == {"f1.csv": 4, "f2.csv": 1}
    back = read_landed_csv(spark, dest, ["c1", "c2"], "source_file").collect()
    assert sorted(map(repr, map(tuple, back))) == sorted(map(repr, rows))
    land_files(df.where("source_file = 'f2.csv'"), ["c1", "c2"], "source_file", dest)
    assert read_landed_csv(spark, dest, ["c1", "c2"], "source_file").count() == 5


def test_a_source_file_lands_as_one_file(spark):
    df = spark.range(0, 300_000, numPartitions=6).selectExpr("uuid() AS c1", "'a_1.csv' AS source_file")
    dest = os.path.join(tempfile.mkdtemp(prefix="landing-"), "out")
    other = df.limit(5).withColumn("source_file", F.lit("ab1.csv"))
    land_files(df.unionByName(other), ["c1"], "source_file", dest, pattern="a_*.csv")
    landed = [name for _, _, names in os.walk(dest) for name in names if name.startswith("part-")]
    assert len(landed) == 1
    assert read_landed_csv(spark, dest, ["c1"], "source_file").count() == 300_000


def test_pages_without_any_response_are_reported(spark):
    rows = [
        (1, "F1", 1, at(1), 200, body(1, [rec("P1")])),
        (2, "F1", 4, at(2), 200, body(4, [])),
        (3, "F2", 1, at(3), 200, body(1, [rec("P2")])),
        (4, "F3", 1, at(4), 200, body(1, [])),
    ]
    failed = paged_api.failed_pages(spark.createDataFrame(rows, RESPONSES)).collect()
    # F2 never reached an end page.
    assert sorted((r.fetch_id, r.page_no, r.responses, r.statuses) for r in failed) == [("F1", 2, 0, []), ("F1", 3, 0, []), ("F2", 2, 0, [])]


def test_declared_readers(spark):
    folder = tempfile.mkdtemp(prefix="files-")
    with open(os.path.join(folder, "sales_transactions_20260101.csv"), "w") as fh:
        fh.write("id,day,amount\nS1,2026-01-01,10.50\nS2,not-a-date,x\n")
    with open(os.path.join(folder, "other.txt"), "w") as fh:
        fh.write("ignored\n")
    csv = read_csv(spark, folder, "id string, day date, amount decimal(18,2)", file_glob="sales_transactions_*.csv")
    assert sorted(csv.collect(), key=lambda r: r.id)[1].day is None
    with open(os.path.join(folder, "product_master_20260101.json"), "w") as fh:
        json.dump([{"product_id": "P1", "status": "ACTIVE"}, {"product_id": "P2"}], fh)
    js = read_json(spark, folder, "product_id string, status string", file_glob="*.json")
    assert sorted(r.product_id for r in js.collect()) == ["P1", "P2"]
    assert js.withColumn("f", F.col("_metadata.file_name")).first().f == "product_master_20260101.json"


def test_live_paged_reader_stops_at_the_first_empty_page(spark):
    folder = tempfile.mkdtemp(prefix="api-")
    pages = {1: [rec("P1"), rec("P2")], 2: [rec("P3")], 3: [], 4: [rec("P9")]}
    for page, records in pages.items():
        with open(os.path.join(folder, f"page_{page}.json"), "w") as fh:
            fh.write(body(page, records))
    url = "file://" + folder + "/page_{page}.json"
    responses = paged_api.read_paged(spark, url, "F9", max_pages=6, pages_per_partition=2, pause_seconds=0, retries=1)
    records = paged_api.typed_products(paged_api.page_records(responses)).collect()
    assert sorted((r.fetch_id, r.page_no, r.product_id) for r in records) == [("F9", 1, "P1"), ("F9", 1, "P2"), ("F9", 2, "P3")]
    failed = [(r.page_no) for r in paged_api.failed_pages(responses).collect()]
    assert failed == []


def test_watermark_does_not_depend_on_the_time_zone_of_the_driver(spark, monkeypatch):
    source = spark.sql("SELECT timestamp_micros(id * 3600000000) AS at, id FROM range(100, 120)")
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        state = spark.createDataFrame([], "source_table string, watermark_value timestamp")
        high = incremental.upper_bound(source.where("id < 110"), "at")
        state = incremental.advance_watermark(state, "t", high)
        rest = incremental.extract_range(source, "at", incremental.stored_watermark(state, "t"), incremental.upper_bound(source, "at"))
        assert sorted(row.id for row in rest.collect()) == list(range(110, 120))
    finally:
        monkeypatch.undo()
        time.tzset()
