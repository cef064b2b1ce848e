"""Restated sales against plain SQL and a member-by-member rebuild."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import duckdb

from helpers import assert_same_bag
from starmill.plans import restated, silver
from starmill.plans.replay import WarehouseReplay


def test_revenue_changes_equal_plain_sql(spark, odd):
    database = duckdb.connect()
    database.sql(f"CREATE VIEW sales_txn_raw AS SELECT * FROM '{os.path.join(odd, 'sales_txn_raw.parquet')}'")
    expected = database.sql(restated.REVENUE_CHANGES_SQL)
    rows = [dict(zip(expected.columns, row)) for row in expected.fetchall()]
    found = restated.revenue_changes_after_close(spark, odd)
    assert_same_bag(found.collect(), rows, found.columns, "revenue changes")


def plain_versions(staged, member, ties):
    """Start and key of every version by member; of equal starts the last row counts."""
    last = defaultdict(dict)
    for row in staged.where(f"{member} is not null").collect():
        rank = [(row[c] is not None, row[c]) if row[c] is not None else (False,) for c in (*ties, "batch_id", "attribute_hash")]
        starts = last[row[member]]
        starts[row.effective_from] = max(starts.get(row.effective_from, []), rank)
    found, key = defaultdict(list), 0
    for name in sorted(last, key=str.encode):
        before = None
        for start, rank in sorted(last[name].items()):
            if rank[-1] != before:
                key, before = key + 1, rank[-1]
                found[name].append((start, key))
    return found


def test_rebuilt_fact_has_the_keys_of_a_plain_rebuild(spark, odd):
    r = WarehouseReplay(spark, odd)
    customers = plain_versions(r.staged_customers, "customer_id", ["last_modified"])
    products = plain_versions(r.staged_products, "product_id", [])
    key = lambda versions, name, day: max([k for start, k in versions.get(name, ()) if day and start <= day], default=-1)
    expected = Counter(
        (row.transaction_hash, key(customers, row.customer_id, row.order_date), key(products, row.product_id, row.order_date), row.batch_id)
        for row in silver.latest_sales_state(spark, odd).collect()
    )
    fact = restated.rebuild_gold_from_silver(spark, odd).collect()
    assert Counter((row.transaction_hash, row.customer_key, row.product_key, row.batch_id) for row in fact) == expected
