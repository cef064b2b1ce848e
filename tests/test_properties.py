"""Laws of the Gold tables, checked on the regular and the odd-rows data."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from starmill.functions.dates import file_date
from starmill.model import CUSTOMER_DIMENSION, SALES_FACT
from starmill.operators import facts as fx
from starmill.operators.scd2 import apply_batches
from starmill.plans import gold
from starmill.plans.replay import WarehouseReplay


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def replay(spark, request):
    return WarehouseReplay(spark, data_dir(request.param))


def test_dimension_laws(replay):
    rows = replay.customer.dimension.collect()
    keys = [r.customer_key for r in rows]
    assert len(keys) == len(set(keys))
    current = defaultdict(int)
    spans = defaultdict(list)
    for r in rows:
        current[r.customer_id] += r.is_current
        if r.effective_from <= r.effective_to:
            spans[r.customer_id].append((r.effective_from, r.effective_to))
    assert set(current.values()) == {1}
    for ranges in spans.values():
        ranges.sort()
        for (_, end), (start, _) in zip(ranges, ranges[1:]):
            assert end < start


def test_replaying_the_latest_batch_changes_nothing(replay):
    last = replay.staged_customers.agg(F.max("batch_id")).first()[0]
    batch = replay.staged_customers.where(F.col("batch_id") == last)
    stored = replay.customer.dimension
    again = apply_batches(batch, CUSTOMER_DIMENSION, F.col("batch_id"), file_date("batch_id"), stored=stored,
                          tie_break=CUSTOMER_DIMENSION.tie_break_columns).dimension
    assert sorted(again.collect(), key=repr) == sorted(stored.collect(), key=repr)


def test_lookup_keeps_every_row(spark, replay):
    looked = gold.lookup_customer_key_as_of(spark, replay.folder)
    assert looked.count() == replay.silver_sales.count()


def test_resolving_twice_equals_once(replay):
    once = replay.resolution
    twice = fx.resolve(once.fact, once.bridge, replay.final_chains, SALES_FACT, replay.now)
    cols = [c for c in once.fact.columns if c != "fact_loaded_at"]
    assert sorted(twice.fact.select(cols).collect(), key=repr) == sorted(once.fact.select(cols).collect(), key=repr)
    bcols = [c for c in once.bridge.columns if c not in ("first_seen_timestamp", "resolved_timestamp")]
    assert sorted(twice.bridge.select(bcols).collect(), key=repr) == sorted(once.bridge.select(bcols).collect(), key=repr)
    assert twice.summary.first().resolved == 0
