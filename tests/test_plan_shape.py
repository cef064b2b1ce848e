"""Physical plans: no nested loops, no Python UDFs, pruned and pushed-down scans."""

from __future__ import annotations

import pytest

from starmill import load_history, session
from starmill.model import SALES_FACT
from starmill.operators import facts as fx
from starmill.plans import gold, ingestion, operations, reports
from starmill.plans.replay import WarehouseReplay


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def replay(spark, small):
    return WarehouseReplay(spark, small)


def test_key_lookups_are_equi_joins(replay):
    text = plan_text(replay.keyed_loads) + plan_text(replay.fact)
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_no_python_in_hot_paths(spark, small, replay):
    for df in (replay.fact, replay.bridge, replay.customer.dimension, reports.sales_by_customer(spark, small)):
        text = plan_text(df)
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_surrogate_keys_avoid_a_single_partition_window(replay):
    text = plan_text(replay.customer.versions)
    assert "SinglePartition" not in text


def test_log_filters_reach_the_scan(spark, small):
    df = operations.runs_on_day(spark, small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(started_at), GreaterThanOrEqual(started_at" in text
    assert "ReadSchema: struct<run_id:string,pipeline_name:string,batch_id:string,status:string" in text


def test_lookup_plan_broadcasts_small_dimensions(spark, small):
    text = plan_text(gold.lookup_customer_key_as_of(spark, small))
    assert "BroadcastHashJoin" in text


def test_the_fact_is_built_without_storing_every_load(spark, small, monkeypatch):
    stored, materialize = [], session.materialize
    monkeypatch.setattr(session, "materialize", lambda df: stored.append(df.columns) or materialize(df))
    assert "transaction_hash" in WarehouseReplay(spark, small).fact.columns
    assert stored and not [columns for columns in stored if "sales_id" in columns]


def test_outdated_keys_evaluate_the_fact_once(spark, small):
    assert "date_key" not in plan_text(gold.outdated_fact_keys(spark, small))


def test_sales_meet_each_dimension_once_on_their_way_to_the_mart(spark, small, monkeypatch):
    published, publish = [], gold.publish
    monkeypatch.setattr(gold, "publish", lambda wh, mart: published.append(mart) or publish(wh, mart))
    gold.publish_sales_mart(spark, small)
    # Customers, products and days.
    assert plan_text(published[0]).count("Join ") == 3


def test_compaction_moves_hashes_as_bytes_and_stores_the_fact_twice_only(spark, small, monkeypatch):
    stored, materialize = [], session.materialize
    monkeypatch.setattr(session, "materialize", lambda df: stored.append(df.columns) or materialize(df))
    fact = ingestion.compact_fact_table(spark, small)
    assert fact.count() and not [columns for columns in stored if "fact_batch_id" in columns]


def test_the_unresolved_report_works_the_fact_out_once(spark, small):
    report = reports.unresolved_sales_report(spark, small)
    assert report.count() and not [file for file in report.inputFiles() if "sales_txn_raw" in file]


def test_unresolved_rows_are_those_of_the_repaired_fact(spark, odd):
    r = WarehouseReplay(spark, odd)
    columns = [c for c in gold.FACT_OUT if c != "fact_loaded_at"]
    found, expected = (sorted(map(str, rows.select(*columns).collect())) for rows in (r.unresolved, r.fact.where("needs_resolution")))
    assert found == expected and found


def test_fact_and_bridge_are_read_off_the_stored_history(spark, small, monkeypatch):
    seen, bridge_history = [], fx.bridge_history
    monkeypatch.setattr(fx, "bridge_history", lambda keyed, *a: seen.append(keyed) or bridge_history(keyed, *a))
    r, wh = WarehouseReplay(spark, small), gold.fresh_warehouse(spark)
    load_history.store_loads(wh, r.all_loads, SALES_FACT, r.now)
    history = wh.read("gold", load_history.history_table(SALES_FACT))
    assert set(seen[0].inputFiles()) == set(history.inputFiles())
    assert "transaction_hash" not in history.columns


def test_the_inventory_keys_the_sales_rows_once(spark, small, monkeypatch):
    calls, latest_rows = [], WarehouseReplay.latest_rows
    monkeypatch.setattr(WarehouseReplay, "latest_rows", lambda self, *a, **k: calls.append(a) or latest_rows(self, *a, **k))
    counts = {row.table_name: row.row_count for row in ingestion.table_inventory(spark, small).collect()}
    assert len(calls) == 1
    assert counts["fact_sales"] == WarehouseReplay(spark, small).fact.count()
