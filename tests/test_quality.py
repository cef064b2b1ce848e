"""Row rules, quarantine and table rules on small made-up batches."""

from __future__ import annotations

import datetime as dt

from starmill.operators.quality import batch_report, orphan_rows, quarantine, table_checks
from starmill.specs import RowRule, TableRule

NOW = dt.datetime(2026, 1, 1)
RULES = (
    RowRule("row_count", severity="error"),
    RowRule("not_null", "a", "error"),
    RowRule("not_null", "b", "error"),
    RowRule("not_negative", "n", "warning"),
    RowRule("allowed_values", "s", "warning", values=("X", "Y")),
    RowRule("regex", "a", "error", pattern="^A"),
)


def batch(spark):
    rows = [
        ("b1", None, None, -1, "X"),
        ("b1", None, None, -1, "X"),
        ("b1", "A1", "B", 5, "Z"),
        ("b2", "Q", "B", None, None),
        ("b2", "", "\t", 0, ""),
    ]
    return spark.createDataFrame(rows, "batch_id string, a string, b string, n int, s string")


def test_batch_report_one_result_per_check(spark):
    df = batch(spark)
    source = spark.createDataFrame([("b1", 3), ("b2", 2)], "batch_id string, source_rows long")
    got = {(r.batch_id, r.check_name): (r.check_status, r.actual_value, r.batch_status)
           for r in batch_report(df, RULES, source).collect()}
    assert got[("b1", "not_null.a")] == ("FAILED", "2", "DQ_FAILED")
    assert got[("b1", "not_negative.n")] == ("WARNING", "2", "DQ_FAILED")
    assert got[("b1", "allowed_values.s")] == ("WARNING", "1", "DQ_FAILED")
    assert got[("b2", "regex.a")] == ("FAILED", "2", "DQ_FAILED")
    assert got[("b2", "not_null.b")] == ("PASSED", "0", "DQ_FAILED")
    assert got[("b1", "row_count_silver_vs_source")] == ("PASSED", "3", "DQ_FAILED")
    assert len(got) == 2 * 7


def test_quarantine_one_row_per_broken_error_rule(spark):
    errors = quarantine(batch(spark), RULES, NOW).collect()
    reasons = sorted((r.batch_id, r.error_reason) for r in errors)
    # Two copies of a row breaking two NULL rules, and two rows breaking the pattern rule.
    assert reasons.count(("b1", "NULL in column 'a'")) == 2
    assert reasons.count(("b1", "NULL in column 'b'")) == 2
    assert reasons.count(("b2", "Pattern mismatch in column 'a'")) == 2
    assert len(reasons) == 6


def test_table_checks_keep_going(spark):
    fact = spark.createDataFrame(
        [(1, 10, 0), (2, -1, 5), (2, 99, -3), (None, None, 1)], "k int, ref int, q int"
    )
    dim = spark.createDataFrame([(10,), (11,)], "ref int")
    rules = [
        TableRule("not_null", "k", "error"),
        TableRule("zero_check", "q"),
        TableRule("not_negative", "q"),
        TableRule("duplicate_key", columns=("k",)),
        TableRule("referential_integrity", "ref", ref_table="dim", ref_column="ref"),
        TableRule("row_count_min", minimum=10),
        TableRule("not_null", "missing"),
        TableRule("no_such_check", "k"),
    ]
    got = {r.check_name: (r.rows_checked, r.rows_failed, r.check_status)
           for r in table_checks(fact, rules, {"dim": dim}).collect()}
    assert got["not_null.k"] == (4, 1, "FAILED")
    assert got["zero_check.q"] == (4, 1, "FAILED")
    assert got["not_negative.q"] == (4, 1, "FAILED")
    assert got["duplicate_key.k"] == (4, 1, "FAILED")
    assert got["referential_integrity.ref"] == (4, 1, "FAILED")
    assert got["row_count_min"] == (4, 0, "FAILED")
    assert got["not_null.missing"][2] == "ERROR"
    assert got["no_such_check.k"][2] == "SKIPPED"
    empty = {r.check_name: (r.rows_checked, r.rows_failed, r.check_status)
             for r in table_checks(fact.limit(0), rules, {"dim": dim}).collect()}
    assert empty["referential_integrity.ref"] == (0, 0, "PASSED")
    orphans = orphan_rows(fact, "ref", dim, "ref").collect()
    assert [r.ref for r in orphans] == [99]


def test_a_rule_that_fails_on_the_data_leaves_the_others_standing(spark):
    rows = spark.createDataFrame([("1",), ("-2",), ("n/a",)], "amount string")
    rules = [TableRule("not_negative", "amount"), TableRule("not_null", "amount", "error"), TableRule("not_null", "gone")]
    got = {r.check_name: (r.check_status, r.message) for r in table_checks(rows, rules).collect()}
    assert got["not_negative.amount"] == ("ERROR", "1 values of 'amount' are not numbers")
    assert got["not_null.amount"] == ("PASSED", None)
    assert got["not_null.gone"] == ("ERROR", "column 'gone' not found")
