"""The product dimension fed by the paged API equals a fetch-by-fetch model."""

from __future__ import annotations

import batchwise
from conftest import data_dir
from helpers import assert_same_bag
from starmill.plans import ingestion


def test_api_dimension_matches_fetch_by_fetch_model(spark):
    folder = data_dir("sf0.01")
    responses = batchwise.read_rows(folder, "product_api_pages")
    first_seen = {}
    for r in responses:
        if r["fetch_id"] not in first_seen or r["fetched_at"] < first_seen[r["fetch_id"]]:
            first_seen[r["fetch_id"]] = r["fetched_at"]
    records = ingestion.fetch_product_pages(spark, folder).collect()
    by_fetch = {}
    for r in records:
        by_fetch.setdefault(r.fetch_id, []).append(
            dict(product_id=batchwise.trim(r.product_id), product_name=batchwise.trim(r.product_name),
                 brand=batchwise.trim(r.brand), category=batchwise.trim(r.category),
                 status=batchwise.upper(batchwise.trim(r.status)), effective_date=r.effective_date)
        )
    dim = batchwise.Dimension(
        "product_id", "product_key", ("product_name", "brand", "category", "status"),
        lambda row, fetch: row["effective_date"] or batchwise.utc_date(first_seen[fetch]),
        lambda c: (c["attribute_hash"],),
    )
    for fetch in sorted(first_seen, key=lambda f: (first_seen[f], f)):
        if fetch in by_fetch:
            dim.apply(fetch, by_fetch[fetch])
    got = ingestion.load_product_dimension_from_api(spark, folder).collect()
    cols = ["product_key", "product_id", "product_name", "brand", "category", "status", "attribute_hash",
            "effective_from", "effective_to", "is_current", "batch_id"]
    assert_same_bag(got, dim.rows, cols, "api dimension")
