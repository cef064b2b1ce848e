"""A two-day load, end to end, with every outcome stated in advance.

Day 1 lands three customers, three products and six sales; day 2 changes a
customer's channel and a product's status, adds late members and three more
sales.  The rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from starmill.model import SALES_DATASET, SALES_SOURCE, CUSTOMER_SOURCE, PRODUCT_SOURCE, landing_schema
from starmill.plans import gold, reports, silver
from starmill.plans.replay import WarehouseReplay

D1, D2 = "20260316", "20260317"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


CUSTOMERS = [
    ("C100", "Aoba Mart", "North", "Retail", "a@example.com", ts("2026-03-14 10:15:00"), f"customer_master_{D1}.csv"),
    ("C101", "Kawa Foods", "East", "Wholesale", "k@example.com", ts("2026-03-15 08:05:00"), f"customer_master_{D1}.csv"),
    ("C102", "Sora Shop", "West", "Retail", "s@example.com", ts("2026-03-16 12:30:00"), f"customer_master_{D1}.csv"),
    ("C101", "Kawa Foods", "East", "Direct", "k@example.com", ts("2026-03-17 09:00:00"), f"customer_master_{D2}.csv"),
    ("C103", "Umi Store", "South", "Retail", "u@example.com", ts("2026-03-14 08:00:00"), f"customer_master_{D2}.csv"),
]

PRODUCTS = [
    ("P1001", "Green Tea 500ml", "Hana", "Tea", "ACTIVE", d("2024-01-01"), f"product_master_{D1}.json"),
    ("P1002", "Cola 350ml", "Kumo", "Soda", "ACTIVE", d("2024-01-01"), f"product_master_{D1}.json"),
    ("P1003", "Coffee 185g", "Yama", "Coffee", "INACTIVE", d("2025-07-01"), f"product_master_{D1}.json"),
    ("P1001", "Green Tea 500ml", "Hana", "Tea", "ACTIVE", d("2024-01-01"), f"product_master_{D2}.json"),
    ("P1002", "Cola 350ml", "Kumo", "Soda", "ACTIVE", d("2024-01-01"), f"product_master_{D2}.json"),
    ("P1003", "Coffee 185g", "Yama", "Coffee", "ACTIVE", d("2026-03-17"), f"product_master_{D2}.json"),
    ("P1004", "Water 2L", "Mizu", "Water", "ACTIVE", d("2026-03-17"), f"product_master_{D2}.json"),
    ("P9999", "Sample Pack", "Misc", "Other", "INACTIVE", d("2026-03-16"), f"product_master_{D2}.json"),
]


def sale(sid, day, cust, prod, qty, amount, batch):
    return (sid, d(day), cust, prod, qty, Decimal(amount), "JPY", "ERP", f"sales_transactions_{batch}.csv",
            ts(f"{batch[:4]}-{batch[4:6]}-{batch[6:]} 01:00:00"))


SALES = [
    sale("S0001", "2026-03-15", "C100", "P1001", 24, "43200.50", D1),
    sale("S0002", "2026-03-15", "C101", "P1002", 12, "19800.00", D1),
    sale("S0003", "2026-03-16", "C102", "P1001", 6, "10800.25", D1),
    sale("S0004", "2026-03-16", "C101", "P1003", 30, "51000.00", D1),
    sale("S0005", "2026-03-16", "C999", "P9999", 2, "-200.00", D1),
    sale("S0006", "2026-03-16", "C103", "P1001", 8, "14400.00", D1),
    sale("S0007", "2026-03-17", "C100", "P1001", 10, "18000.00", D2),
    sale("S0008", "2026-03-17", "C101", "P1004", 15, "27000.00", D2),
    sale("S0009", "2026-03-17", "C103", "P1003", 20, "36000.00", D2),
]


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="two-day-")
    tables = {
        "sales_txn_raw": (SALES, landing_schema(SALES_SOURCE, "sales")),
        "customer_master_raw": (CUSTOMERS, landing_schema(CUSTOMER_SOURCE, "customer")),
        "product_master_raw": (PRODUCTS, landing_schema(PRODUCT_SOURCE, "product")),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_customer_versions_and_keys(spark, folder):
    dim = {(r.customer_id, r.customer_key): r for r in gold.load_customer_dimension(spark, folder).collect()}
    assert len(dim) == 6
    expected = {
        ("C100", 1): (d("2026-03-14"), dt.date(9999, 12, 31), True),
        ("C101", 2): (d("2026-03-15"), d("2026-03-16"), False),
        ("C102", 3): (d("2026-03-16"), dt.date(9999, 12, 31), True),
        ("C101", 4): (d("2026-03-17"), dt.date(9999, 12, 31), True),
        ("C103", 5): (d("2026-03-14"), dt.date(9999, 12, 31), True),
    }
    for key, (start, end, current) in expected.items():
        row = dim[key]
        assert (row.effective_from, row.effective_to, row.is_current) == (start, end, current), key
    unknown = dim[("UNKNOWN", -1)]
    assert (unknown.batch_id, unknown.is_current, unknown.effective_from) == ("SYSTEM", True, dt.date(1900, 1, 1))


def test_product_versions_and_keys(spark, folder):
    dim = {r.product_key: r for r in gold.load_product_dimension(spark, folder).collect()}
    assert len(dim) == 7
    assert [dim[k].product_id for k in range(1, 7)] == ["P1001", "P1002", "P1003", "P1003", "P1004", "P9999"]
    assert dim[3].effective_to == d("2026-03-16") and not dim[3].is_current
    assert dim[1].batch_id == f"product_master_{D1}.json"


def test_fact_keys_at_load_and_after_repair(spark, folder):
    loaded = {r.sales_id: (r.customer_key, r.product_key) for r in gold.load_sales_fact(spark, folder).collect()}
    assert loaded == {
        "S0001": (1, 1), "S0002": (2, 2), "S0003": (3, 1), "S0004": (2, 3), "S0005": (-1, -1),
        "S0006": (-1, 1), "S0007": (1, 1), "S0008": (4, 5), "S0009": (5, 4),
    }
    repaired = {r.sales_id: (r.customer_key, r.product_key, r.needs_resolution)
                for r in gold.resolved_fact(spark, folder).collect()}
    assert repaired["S0005"] == (-1, 6, True)
    assert repaired["S0006"] == (5, 1, False)
    nightly = {r.sales_id: (r.customer_key, r.product_key) for r in gold.nightly_gold_refresh(spark, folder).collect()}
    assert nightly["S0005"] == (-1, 6) and nightly["S0006"] == (5, 1)


def test_bridge_before_and_after_repair(spark, folder):
    before = {(r.dimension_name, r.natural_key): r.resolution_status for r in gold.late_key_bridge(spark, folder).collect()}
    assert before == {("customer", "C999"): "PENDING", ("customer", "C103"): "PENDING", ("product", "P9999"): "PENDING"}
    after = {(r.dimension_name, r.natural_key): (r.resolution_status, r.resolved_surrogate_key)
             for r in gold.resolve_late_keys(spark, folder).collect()}
    assert after == {
        ("customer", "C999"): ("PENDING", None),
        ("customer", "C103"): ("RESOLVED", 5),
        ("product", "P9999"): ("RESOLVED", 6),
    }
    summary = WarehouseReplay(spark, folder).resolution.summary.first()
    assert (summary.pending, summary.resolved, summary.remaining, summary.status) == (3, 2, 1, "PARTIAL_RESOLUTION")


def test_reports(spark, folder):
    by_customer = {r.customer_id: (r.transactions, r.total_units, r.revenue_jpy)
                   for r in reports.sales_by_customer(spark, folder).collect()}
    assert by_customer == {
        "C100": (2, 34, Decimal("61200.50")), "C103": (2, 28, Decimal("50400.00")),
        "C101": (1, 15, Decimal("27000.00")), "C102": (1, 6, Decimal("10800.25")),
    }
    by_product = {r.product_id: (r.transactions, r.total_units, r.revenue_jpy)
                  for r in reports.sales_by_product(spark, folder).collect()}
    assert by_product == {
        "P1001": (4, 48, Decimal("86400.75")), "P1003": (1, 20, Decimal("36000.00")),
        "P1004": (1, 15, Decimal("27000.00")), "P1002": (1, 12, Decimal("19800.00")),
    }
    daily = [(r.calendar_date, r.day_name, r.transactions, r.units_sold, r.revenue_jpy)
             for r in reports.daily_sales(spark, folder).collect()]
    assert daily == [
        (d("2026-03-15"), "Sunday", 2, 36, Decimal("63000.50")),
        (d("2026-03-16"), "Monday", 3, 44, Decimal("76200.25")),
        (d("2026-03-17"), "Tuesday", 3, 45, Decimal("81000.00")),
    ]
    as_of = sorted((r.sales_id, r.channel) for r in reports.customer_sales_as_of(spark, folder, "C101").collect())
    assert as_of == [("S0002", "Wholesale"), ("S0004", "Wholesale"), ("S0008", "Direct")]
    pending = [(r.sales_id, r.unresolved_customer_nk, r.unresolved_product_nk)
               for r in reports.unresolved_sales_report(spark, folder).collect()]
    assert pending == [("S0005", "C999", None)]
    restated = {r.customer_id: r.transactions for r in reports.sales_by_customer_restated(spark, folder).collect()}
    assert restated == {"C100": 2, "C101": 3, "C102": 1, "C103": 2}


def test_day_one_checks(spark, folder):
    results = silver.sales_dq_results(spark, folder).where(f"batch_id = 'sales_transactions_{D1}.csv'").collect()
    statuses = {r.check_name: r.check_status for r in results}
    assert statuses["not_negative.net_amount"] == "WARNING"
    assert [s for s in statuses.values() if s == "FAILED"] == []
    assert {r.batch_status for r in results} == {"OK"}
    assert silver.sales_quarantine(spark, folder).count() == 0
    assert SALES_DATASET.silver_table == "sales_transactions"
