"""The set-based replay equals a literal batch-by-batch run.

The model in ``batchwise.py`` loads one file at a time in date
order, exactly as a nightly job would.  Every Gold table the replay builds
in one pass must match it row for row, on the regular data and on the copy
with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

import batchwise
from helpers import assert_same_bag
from starmill.plans import gold

DIM_COLS = {
    "customer": ["customer_key", "customer_id", "customer_name", "region", "channel", "attribute_hash",
                 "effective_from", "effective_to", "is_current", "batch_id"],
    "product": ["product_key", "product_id", "product_name", "brand", "category", "status", "attribute_hash",
                "effective_from", "effective_to", "is_current", "batch_id"],
}
FACT_COLS = ["transaction_hash", "sales_id", "date_key", "customer_key", "product_key", "quantity", "net_amount",
             "currency", "source_system", "batch_id", "needs_resolution", "fact_batch_id"]
BRIDGE_COLS = ["resolution_hash", "transaction_hash", "transaction_id", "dimension_name", "natural_key",
               "transaction_date", "fact_key_column", "fact_table_name", "batch_id", "resolution_status",
               "resolved_surrogate_key"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    from conftest import data_dir

    folder = data_dir(request.param)
    loaded = batchwise.replay(folder, nightly_resolution=False)
    bridge_before = {k: dict(v) for k, v in loaded.bridge.items()}
    fact_before = {k: dict(v) for k, v in loaded.fact.items()}
    loaded.resolve()
    nightly = batchwise.replay(folder, nightly_resolution=True)
    return folder, loaded, fact_before, bridge_before, nightly


def test_customer_dimension(spark, case):
    folder, model, *_ = case
    got = gold.load_customer_dimension(spark, folder).collect()
    assert_same_bag(got, model.customer.rows, DIM_COLS["customer"], "customer dimension")


def test_product_dimension(spark, case):
    folder, model, *_ = case
    got = gold.load_product_dimension(spark, folder).collect()
    assert_same_bag(got, model.product.rows, DIM_COLS["product"], "product dimension")


def test_fact_after_load(spark, case):
    folder, _, fact_before, _, _ = case
    got = gold.load_sales_fact(spark, folder).collect()
    assert_same_bag(got, fact_before.values(), FACT_COLS, "fact after load")


def test_bridge_after_load(spark, case):
    folder, _, _, bridge_before, _ = case
    got = gold.late_key_bridge(spark, folder).collect()
    assert_same_bag(got, bridge_before.values(), BRIDGE_COLS, "bridge after load")


def test_bridge_after_resolution(spark, case):
    folder, model, *_ = case
    got = gold.resolve_late_keys(spark, folder).collect()
    assert_same_bag(got, model.bridge.values(), BRIDGE_COLS, "bridge after resolution")


def test_fact_after_resolution(spark, case):
    folder, model, *_ = case
    got = gold.resolved_fact(spark, folder).collect()
    assert_same_bag(got, model.fact.values(), FACT_COLS, "fact after resolution")


def test_nightly_refresh(spark, case):
    folder, *_, nightly = case
    got = gold.nightly_gold_refresh(spark, folder).collect()
    assert_same_bag(got, nightly.fact.values(), FACT_COLS, "nightly refresh")
