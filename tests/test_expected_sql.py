"""Queries whose result SQL can state exactly are compared with DuckDB.

Each expected-result statement lives next to its query and reads the landed
tables, registered as DuckDB views under their own names.
"""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from conftest import data_dir
from helpers import assert_same_bag
from starmill.plans import gold, operations, silver

CASES = [
    ("runs_on_day", operations.runs_on_day, operations.RUNS_ON_DAY_SQL),
    ("recent_dq_failures", operations.recent_dq_failures, operations.RECENT_DQ_FAILURES_SQL),
    ("alert_row_count_anomaly", operations.alert_row_count_anomaly, operations.ROW_COUNT_ANOMALY_SQL),
    ("alert_sla_breach", operations.alert_sla_breach, operations.SLA_BREACH_SQL),
    ("alert_dq_failure", operations.alert_dq_failure, operations.DQ_FAILURE_ALERT_SQL),
    ("alert_job_failure", operations.alert_job_failure, operations.JOB_FAILURE_ALERT_SQL),
    ("dq_failure_trend", operations.dq_failure_trend, operations.DQ_WEEKLY_TREND_SQL),
    ("null_profile_sales", silver.sales_null_profile, silver.SALES_NULL_PROFILE_SQL),
    ("channel_value_counts", silver.channel_counts, silver.CHANNEL_COUNTS_SQL),
    ("credit_notes", silver.credit_notes, silver.CREDIT_NOTES_SQL),
    ("customer_id_format_check", silver.customer_id_format, silver.CUSTOMER_ID_FORMAT_SQL),
    ("transaction_hashes", silver.transaction_hashes, silver.TRANSACTION_HASHES_SQL),
    ("stage_customer_versions", silver.staged_customer_versions, silver.STAGED_CUSTOMER_VERSIONS_SQL),
    ("product_status_violations", silver.product_status_violations, silver.PRODUCT_STATUS_VIOLATIONS_SQL),
    ("orphan_sales_customers", silver.orphan_sales_customers, silver.ORPHAN_SALES_CUSTOMERS_SQL),
    ("dedupe_sales_by_hash", silver.deduplicated_sales, silver.DEDUPLICATED_SALES_SQL),
    ("latest_sales_state", silver.latest_sales_state, silver.LATEST_SALES_STATE_SQL),
    ("masked_customers", silver.masked_customers, silver.MASKED_CUSTOMERS_SQL),
    ("hashed_customer_pii", silver.hashed_customer_pii, silver.HASHED_CUSTOMER_PII_SQL),
    ("sales_dq_report", silver.sales_dq_results, silver.SALES_DQ_RESULTS_SQL),
    ("build_date_dimension", gold.build_date_dimension, gold.DATE_DIMENSION_SQL),
    ("assign_customer_keys", gold.assign_customer_keys, gold.CUSTOMER_KEYS_SQL),
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, scale, name, query, sql):
    folder = data_dir(scale)
    got = query(spark, folder)
    cur = duck(folder).execute(sql)
    columns = [d[0] for d in cur.description]
    expected = [dict(zip(columns, row)) for row in cur.fetchall()]
    assert got.columns == columns, f"{name}: columns {got.columns} != {columns}"
    assert_same_bag(got.collect(), expected, columns, name)
