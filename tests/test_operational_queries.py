"""Operational outputs of the loads, recomputed from the batch-by-batch model."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

import batchwise
from conftest import data_dir
from starmill.operators import audit
from starmill.plans import gold, ingestion


@pytest.fixture(scope="module")
def model():
    folder = data_dir("sf0.01")
    wh = batchwise.replay(folder, nightly_resolution=False)
    summary = wh.resolve()
    customers = batchwise.silver_customers(batchwise.read_rows(folder, "customer_master_raw"))
    return folder, wh, summary, customers


def test_customer_batch_status(spark, model):
    folder, wh, _, customers = model
    rows = Counter(r["batch_id"] for r in customers)
    added = Counter(v["batch_id"] for v in wh.customer.rows if v["customer_key"] != -1)
    got = {r.batch_id: (r.rows, r.new_versions, r.status) for r in gold.customer_dimension_batch_status(spark, folder).collect()}
    assert got == {b: (rows[b], added[b], wh.customer.status[b]) for b in rows}


def test_customer_rejects(spark, model):
    folder, wh, _, _ = model
    got = gold.customer_dimension_rejects(spark, folder).collect()
    nulls = [r for r in wh.customer.rejected if r["customer_id"] is None]
    late = Counter((r["customer_id"], r["batch_id"], r["effective_from"], r["attribute_hash"])
                   for r in wh.customer.rejected if r["customer_id"] is not None)
    assert sum(r.reject_reason == "NULL natural key" for r in got) == len(nulls)
    assert Counter((r.customer_id, r.batch_id, r.effective_from, r.attribute_hash) for r in got if r.customer_id) == late


def test_fact_load_summary(spark, model):
    folder, wh, _, _ = model
    got = {r.batch_id: (r.rows_loaded, r.unresolved_rows) for r in gold.sales_fact_load_summary(spark, folder).collect()}
    assert got == wh.load_summary


def test_resolution_summary(spark, model):
    folder, _, summary, _ = model
    got = {r.dimension_name: (r.pending, r.resolved, r.status) for r in gold.late_key_resolution_summary(spark, folder).collect()}

    def status(pending, resolved):
        return "NOTHING_TO_DO" if pending == 0 else "UNRESOLVABLE" if resolved == 0 else "OK"

    assert got == {d: (p, r, status(p, r)) for d, (p, r) in summary.items()}


def test_baseline_is_that_of_the_previous_runs(spark):
    """Runs of two targets, with days of one run and of many, ties, NULL counts and NULL start times."""
    start, runs = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), []
    for number in range(300):
        hours = number * 9 if number < 100 else 900 + number // 4
        when = None if number % 97 == 5 else start + dt.timedelta(hours=hours)
        runs.append((f"r{number:03}", None if number % 3 else "t", when, None if number % 11 == 0 else number * number % 101))
    log = spark.createDataFrame(runs, "run_id string, target_object string, started_at timestamp, rows_written long")
    expected, seen = {}, {}
    for run, target, _, rows in sorted(runs, key=lambda r: (r[2] is not None, r[2] or start, r[0])):
        before = [n for n in seen.setdefault(target, [])[-7:] if n is not None]
        expected[run] = sum(before) / len(before) if before else None
        seen[target].append(rows)
    assert {r.run_id: r.baseline for r in audit.with_baseline(log).collect()} == expected


def test_failed_pages(spark, model):
    folder = model[0]
    read, ends, last, responses = set(), {}, Counter(), Counter()
    for r in batchwise.read_rows(folder, "product_api_pages"):
        fetch, page = r["fetch_id"], r["page_no"]
        responses[fetch, page] += 1
        last[fetch] = max(last[fetch], page)
        try:
            data = json.loads(r["body"])["data"] if r["http_status"] == 200 else None
        except (ValueError, KeyError, TypeError):
            data = None
        if data is not None:
            read.add((fetch, page))
        if data == []:
            ends[fetch] = min(page, ends.get(fetch, page))
    expected = {
        (fetch, page): responses[fetch, page]
        for fetch in last
        for page in range(1, ends.get(fetch, last[fetch] + 2))
        if (fetch, page) not in read
    }
    got = ingestion.failed_product_pages(spark, folder).collect()
    assert {(r.fetch_id, r.page_no): r.responses for r in got} == expected and len(got) == len(expected)
