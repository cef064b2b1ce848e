"""Every report and Gold view, recomputed in plain Python from the batch-by-batch model."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

import batchwise
from conftest import data_dir
from helpers import assert_same_bag
from starmill.plans import gold, ingestion, reports

CAL_START, CAL_END = dt.date(2024, 1, 1), dt.date(2030, 12, 31)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def model(request):
    folder = data_dir(request.param)
    wh = batchwise.replay(folder, nightly_resolution=False)
    loaded = {h: dict(f) for h, f in wh.fact.items()}
    bridge_loaded = {k: dict(v) for k, v in wh.bridge.items()}
    wh.resolve()
    raw = batchwise.read_rows(folder, "sales_txn_raw")
    return dict(folder=folder, wh=wh, loaded=loaded, bridge_loaded=bridge_loaded, raw=raw,
                silver=batchwise.silver_sales(raw))


def rounded(total):
    return None if total is None else Decimal(total).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def add(a, b):
    if b is None:
        return a
    return b if a is None else a + b


def grouped(facts, key_of):
    out = {}
    for f in facts:
        k = key_of(f)
        if k is None:
            continue
        n, q, r = out.get(k, (0, None, None))
        out[k] = (n + 1, add(q, f["quantity"]), add(r, f["net_amount"]))
    return out


def day_of(f):
    k = f["date_key"]
    return None if k is None else dt.date(k // 10000, k // 100 % 100, k % 100)


def by_key(rows, key):
    return {r[key]: r for r in rows}


def test_sales_by_member(spark, model):
    wh = model["wh"]
    resolved = [f for f in wh.fact.values() if not f["needs_resolution"]]
    for query, dim, key, cols, restated in (
        (reports.sales_by_customer, wh.customer, "customer_key", ("customer_id", "customer_name", "region", "channel"), False),
        (reports.sales_by_product, wh.product, "product_key", ("product_id", "product_name", "brand", "status"), False),
        (reports.sales_by_customer_restated, wh.customer, "customer_key", ("customer_id", "customer_name", "region", "channel"), True),
        (reports.sales_by_product_restated, wh.product, "product_key", ("product_id", "product_name", "brand", "status"), True),
    ):
        versions = by_key(dim.rows, key)
        current = {v[cols[0]]: v for v in dim.rows if v["is_current"]}

        def member(f):
            v = versions.get(f[key])
            if v is None:
                return None
            if restated:
                v = current[v[cols[0]]]
            elif not v["is_current"]:
                return None
            return tuple(v[c] for c in cols)

        expected = [dict(zip(cols, k), transactions=n, total_units=q, revenue_jpy=rounded(r))
                    for k, (n, q, r) in grouped(resolved, member).items()]
        got = query(spark, model["folder"]).collect()
        assert_same_bag(got, expected, [*cols, "transactions", "total_units", "revenue_jpy"], query.__name__)
        if restated:
            assert sum(r.transactions for r in got) == len(resolved)


def test_daily_sales(spark, model):
    resolved = [f for f in model["wh"].fact.values() if not f["needs_resolution"]]

    def in_calendar(f):
        d = day_of(f)
        return d if d and CAL_START <= d <= CAL_END else None

    expected = [dict(calendar_date=d, day_name=d.strftime("%A"), transactions=n, units_sold=q, revenue_jpy=rounded(r))
                for d, (n, q, r) in grouped(resolved, in_calendar).items()]
    got = reports.daily_sales(spark, model["folder"]).collect()
    assert_same_bag(got, expected, ["calendar_date", "day_name", "transactions", "units_sold", "revenue_jpy"], "daily")
    assert [r.calendar_date for r in got] == sorted(r.calendar_date for r in got)


def test_customer_sales_as_of(spark, model):
    wh = model["wh"]
    versions = {v["customer_key"]: v for v in wh.customer.rows if v["customer_id"] == "C000000001" and v["customer_key"] != -1}
    expected = []
    for f in wh.fact.values():
        v = versions.get(f["customer_key"])
        d = day_of(f)
        if v is None or d is None or not (CAL_START <= d <= CAL_END):
            continue
        expected.append(dict(sales_id=f["sales_id"], order_date=d, customer_id=v["customer_id"], customer_name=v["customer_name"],
                             channel=v["channel"], effective_from=v["effective_from"], effective_to=v["effective_to"],
                             is_current=v["is_current"], net_amount=f["net_amount"]))
    got = reports.customer_sales_as_of(spark, model["folder"]).collect()
    assert_same_bag(got, expected, list(expected[0]) if expected else ["sales_id"], "customer as of")


def test_unresolved_views(spark, model):
    wh = model["wh"]
    pending = defaultdict(dict)
    for e in wh.bridge.values():
        if e["resolution_status"] == "PENDING":
            pending[e["transaction_hash"]][e["dimension_name"]] = e["natural_key"]
    flagged = [f for f in wh.fact.values() if f["needs_resolution"]]
    expected = [dict(f, unresolved_customer_nk=pending[f["transaction_hash"]].get("customer"),
                     unresolved_product_nk=pending[f["transaction_hash"]].get("product")) for f in flagged]
    cols = ["transaction_hash", "sales_id", "customer_key", "product_key", "needs_resolution", "net_amount",
            "unresolved_customer_nk", "unresolved_product_nk"]
    assert_same_bag(reports.unresolved_sales_report(spark, model["folder"]).collect(), expected, cols, "unresolved report")
    assert_same_bag(reports.unresolved_facts(spark, model["folder"]).collect(), flagged,
                    ["transaction_hash", "customer_key", "product_key", "fact_batch_id"], "unresolved facts")
    assert all(f["customer_key"] == -1 or f["product_key"] == -1 for f in flagged)


def test_bridge_views(spark, model):
    entries = list(model["wh"].bridge.values())
    counts = Counter((e["dimension_name"], e["resolution_status"]) for e in entries)
    expected = [dict(dimension_name=d, resolution_status=s, entries=n) for (d, s), n in counts.items()]
    got = reports.bridge_status_summary(spark, model["folder"]).collect()
    assert_same_bag(got, expected, ["dimension_name", "resolution_status", "entries"], "bridge status")
    as_of = dt.date(2026, 6, 30)

    def band(e):
        if e["transaction_date"] is None:
            return "no date"
        age = (as_of - e["transaction_date"]).days
        return "0-7" if age <= 7 else "8-30" if age <= 30 else "31-90" if age <= 90 else ">90"

    aging = defaultdict(lambda: [0, set()])
    for e in entries:
        if e["resolution_status"] == "PENDING":
            slot = aging[(e["dimension_name"], band(e))]
            slot[0] += 1
            if e["natural_key"] is not None:
                slot[1].add(e["natural_key"])
    expected = [dict(dimension_name=d, age_band=b, entries=n, distinct_keys=len(k)) for (d, b), (n, k) in aging.items()]
    got = reports.pending_key_aging(spark, model["folder"]).collect()
    assert_same_bag(got, expected, ["dimension_name", "age_band", "entries", "distinct_keys"], "aging")


def test_as_of_attribution(spark, model):
    wh = model["wh"]
    versions = by_key(wh.customer.rows, "customer_key")
    current = {v["customer_id"]: v for v in wh.customer.rows if v["is_current"]}
    resolved = [f for f in wh.fact.values() if not f["needs_resolution"]]
    monthly = defaultdict(lambda: [0, None, None])
    channels = defaultdict(lambda: [None, None])
    for f in resolved:
        v = versions[f["customer_key"]]
        d = day_of(f)
        if d is not None and CAL_START <= d <= CAL_END:
            slot = monthly[(d.replace(day=1), v["region"])]
            slot[0] += 1
            slot[1] = add(slot[1], f["quantity"])
            slot[2] = add(slot[2], f["net_amount"])
        channels[v["channel"]][0] = add(channels[v["channel"]][0], f["net_amount"]) or Decimal(0)
        now_channel = current[v["customer_id"]]["channel"]
        channels[now_channel][1] = add(channels[now_channel][1], f["net_amount"]) or Decimal(0)
    expected = [dict(month=m, region=r, transactions=n, units=q, revenue=rounded(s)) for (m, r), (n, q, s) in monthly.items()]
    got = reports.monthly_revenue_by_region_as_of(spark, model["folder"]).collect()
    assert_same_bag(got, expected, ["month", "region", "transactions", "units", "revenue"], "monthly")
    expected = [dict(channel=c, revenue_as_of=rounded(a or Decimal(0)), revenue_current=rounded(b or Decimal(0)))
                for c, (a, b) in channels.items()]
    got = reports.channel_revenue_as_of_vs_current(spark, model["folder"]).collect()
    assert_same_bag(got, expected, ["channel", "revenue_as_of", "revenue_current"], "channels")


def test_region_row_filter(spark, model):
    wh = model["wh"]
    grants = batchwise.read_rows(model["folder"], "row_grants")
    regions = {g["region"] for g in grants if g["role_name"] == "sales_analyst_north"}
    versions = by_key(wh.customer.rows, "customer_key")
    expected = [f for f in wh.fact.values() if versions.get(f["customer_key"], {}).get("region") in regions]
    got = reports.region_row_filter(spark, model["folder"]).collect()
    assert_same_bag(got, expected, ["transaction_hash", "customer_key", "fact_batch_id", "needs_resolution"], "row filter")


def test_reconciliation(spark, model):
    raw, silver, loaded = model["raw"], model["silver"], model["loaded"]
    errors = Counter()
    for r in silver:
        errors[r["batch_id"]] += sum(r[c] is None for c in ("sales_id", "customer_id", "product_id"))
    source = Counter(r["source_file"] for r in raw)
    facts = Counter(f["fact_batch_id"] for f in loaded.values())
    unresolved = Counter(f["fact_batch_id"] for f in loaded.values() if f["needs_resolution"])
    expected = [dict(batch_id=b, source_rows=n, silver_rows=n, error_rows=errors[b], fact_rows=facts[b],
                     unresolved_rows=unresolved[b]) for b, n in source.items()]
    got = reports.batch_reconciliation(spark, model["folder"]).collect()
    cols = ["batch_id", "source_rows", "silver_rows", "error_rows", "fact_rows", "unresolved_rows"]
    assert_same_bag(got, expected, cols, "batch reconciliation")
    last = max(source)
    layers = {"source": len(raw), "bronze": source[last], "silver": len(silver), "error": sum(errors.values()),
              "fact": len(loaded)}
    expected = [dict(layer=k, row_count=v, source_rows=len(raw), difference=v - len(raw)) for k, v in layers.items()]
    got = reports.reconcile_layers(spark, model["folder"]).collect()
    assert_same_bag(got, expected, ["layer", "row_count", "source_rows", "difference"], "layers")
    inventory = {(r.layer, r.table_name): r.row_count for r in ingestion.table_inventory(spark, model["folder"]).collect()}
    assert inventory[("gold", "dim_date")] == 2557
    assert inventory[("gold", "fact_sales")] == len(loaded)
    assert inventory[("gold", "late_arriving_dimension_bridge")] == len(model["wh"].bridge)
    assert inventory[("gold", "dim_customer")] == len(model["wh"].customer.rows)
    assert inventory[("silver", "sales_transactions_error")] == sum(errors.values())


def test_fact_checks(spark, model):
    loaded, wh = model["loaded"].values(), model["wh"]
    ckeys = {v["customer_key"] for v in wh.customer.rows}
    pkeys = {v["product_key"] for v in wh.product.rows}
    failed = {
        "not_null.transaction_hash": 0,
        "not_null.date_key": sum(f["date_key"] is None for f in loaded),
        "not_negative.net_amount": sum(f["net_amount"] is not None and f["net_amount"] < 0 for f in loaded),
        "zero_check.quantity": sum(f["quantity"] == 0 for f in loaded),
        "referential_integrity.customer_key": sum(f["customer_key"] not in ckeys for f in loaded),
        "referential_integrity.product_key": sum(f["product_key"] not in pkeys for f in loaded),
    }
    got = {r.check_name: (r.rows_checked, r.rows_failed, r.check_status) for r in gold.gold_fact_checks(spark, model["folder"]).collect()}
    assert got == {k: (len(loaded), v, "FAILED" if v else "PASSED") for k, v in failed.items()}


def test_dimension_views(spark, model):
    wh, folder = model["wh"], model["folder"]
    rows = wh.customer.rows
    cols = ["customer_key", "customer_id", "effective_from", "effective_to", "is_current", "batch_id"]
    assert_same_bag(gold.current_customer_versions(spark, folder).collect(), [v for v in rows if v["is_current"]], cols, "current")
    history = [r.customer_key for r in gold.customer_version_history(spark, folder).collect()]
    mine = sorted((v for v in rows if v["customer_id"] == "C000000001" and v["customer_key"] != -1),
                  key=lambda v: (v["effective_from"], v["customer_key"]))
    assert history == [v["customer_key"] for v in mine]
    groups = Counter((v["customer_id"], v["effective_from"]) for v in rows)
    expected = [dict(customer_id=k, effective_from=d, versions=n) for (k, d), n in groups.items() if n > 1]
    assert_same_bag(gold.duplicate_customer_versions(spark, folder).collect(), expected,
                    ["customer_id", "effective_from", "versions"], "duplicates")
    expected = [dict(sales_id=r["sales_id"], order_date=r["order_date"], customer_id=r["customer_id"],
                     batch_id=r["batch_id"], customer_key=wh.customer.lookup(r["customer_id"], r["order_date"]))
                for r in model["silver"]]
    assert_same_bag(gold.lookup_customer_key_as_of(spark, folder).collect(), expected,
                    ["sales_id", "order_date", "customer_id", "batch_id", "customer_key"], "lookup")


def test_detect_changes(spark, model):
    folder = model["folder"]
    customers = batchwise.by_batch(batchwise.silver_customers(batchwise.read_rows(folder, "customer_master_raw")))
    last = max(customers)
    dim = batchwise.customer_dimension()
    for b in sorted(customers):
        if b != last:
            dim.apply(b, customers[b])
    current = {(v["customer_id"], v["attribute_hash"]) for v in dim.rows if v["is_current"] and v["customer_key"] != -1}
    known = {v["customer_id"] for v in dim.rows if v["is_current"] and v["customer_key"] != -1}
    expected = set()
    for r in customers[last]:
        if r["customer_id"] is None:
            continue
        start = batchwise.utc_date(r["last_modified"]) or batchwise.file_date(last)
        h = batchwise.sha("||".join(batchwise.as_text(r[c]) for c in ("customer_name", "region", "channel")))
        if (r["customer_id"], h) not in current:
            expected.add((r["customer_id"], start, h, "CHANGED" if r["customer_id"] in known else "NEW"))
    got = {tuple(r) for r in gold.detect_customer_changes(spark, folder).collect()}
    assert got == expected
