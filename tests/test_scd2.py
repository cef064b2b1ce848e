"""Type-2 dimension rules on small made-up batches.

Each batch is a list of (customer_id, name, region, channel, last_modified)
rows; batch names carry their file date.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmill.functions.dates import file_date
from starmill.model import CUSTOMER_DIMENSION as SPEC
from starmill.operators.scd2 import apply_batches, detect_changes, stage_versions

SCHEMA = "customer_id string, customer_name string, region string, channel string, last_modified timestamp, batch_id string"
OPEN = dt.date(9999, 12, 31)


def t(day: str, hour: int = 9) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day} {hour:02d}:00:00").replace(tzinfo=dt.timezone.utc)


def staged(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return stage_versions(df, SPEC, file_date("batch_id"))


def apply(spark, rows, stored=None):
    return apply_batches(staged(spark, rows), SPEC, F.col("batch_id"), file_date("batch_id"), stored=stored,
                         tie_break=SPEC.tie_break_columns)


def versions(result, key="C1"):
    rows = result.dimension.where(F.col("customer_id") == key).orderBy("customer_key").collect()
    return [(r.customer_key, r.channel, r.effective_from, r.effective_to, r.is_current) for r in rows]


B1, B2, B3 = "customer_master_20260101.csv", "customer_master_20260201.csv", "customer_master_20260301.csv"


def test_change_back_gives_three_versions(spark):
    rows = [
        ("C1", "N", "R", "A", t("2026-01-01"), B1),
        ("C1", "N", "R", "B", t("2026-01-15"), B2),
        ("C1", "N", "R", "A", t("2026-02-20"), B3),
    ]
    assert versions(apply(spark, rows)) == [
        (1, "A", dt.date(2026, 1, 1), dt.date(2026, 1, 14), False),
        (2, "B", dt.date(2026, 1, 15), dt.date(2026, 2, 19), False),
        (3, "A", dt.date(2026, 2, 20), OPEN, True),
    ]


def test_same_day_change_leaves_an_empty_interval(spark):
    rows = [("C1", "N", "R", "A", t("2026-01-01", 8), B1), ("C1", "N", "R", "B", t("2026-01-01", 17), B2)]
    got = versions(apply(spark, rows))
    assert got[0][3] == dt.date(2025, 12, 31) and got[0][2] == dt.date(2026, 1, 1)
    assert got[1][1:] == ("B", dt.date(2026, 1, 1), OPEN, True)


def test_backdated_and_null_keys_are_rejected(spark):
    rows = [
        ("C1", "N", "R", "A", t("2026-01-10"), B1),
        ("C1", "N", "R", "B", t("2026-01-05"), B2),
        (None, "N", "R", "A", t("2026-01-10"), B2),
    ]
    result = apply(spark, rows)
    assert len(versions(result)) == 1
    reasons = sorted(r.reject_reason for r in result.rejected.collect())
    assert reasons == ["NULL natural key", "starts before the current version"]


def test_untracked_or_date_only_change_does_nothing(spark):
    rows = [("C1", "N", "R", "A", t("2026-01-01"), B1), ("C1", "N", "R", "A", t("2026-01-20"), B2)]
    result = apply(spark, rows)
    assert len(versions(result)) == 1
    assert {r.batch_id: r.status for r in result.batch_status.collect()} == {B1: "INITIAL_LOAD", B2: "NO_CHANGES"}


def test_several_rows_per_key_and_day_keep_the_latest(spark):
    rows = [
        ("C1", "N", "R", "A", t("2026-01-01", 8), B1),
        ("C1", "N", "R", "B", t("2026-01-01", 18), B1),
        ("C1", "N", "R", "C", t("2026-01-03"), B1),
        ("C2", "M", "R", "A", t("2026-01-02"), B1),
    ]
    result = apply(spark, rows)
    assert [v[1] for v in versions(result)] == ["B", "C"]
    keys = sorted((r.customer_id, r.effective_from, r.customer_key) for r in result.dimension.collect() if r.customer_key > 0)
    assert keys == [("C1", dt.date(2026, 1, 1), 1), ("C1", dt.date(2026, 1, 3), 2), ("C2", dt.date(2026, 1, 2), 3)]


def test_incremental_equals_all_at_once_and_replay_changes_nothing(spark):
    first = [("C1", "N", "R", "A", t("2026-01-01"), B1), ("C2", "M", "S", "A", t("2026-01-01"), B1)]
    second = [("C1", "N", "R", "B", t("2026-02-01"), B2), ("C3", "K", "S", "A", None, B2)]
    together = apply(spark, first + second).dimension
    stored = apply(spark, first).dimension.cache()
    stepwise = apply(spark, second, stored=stored).dimension.cache()
    cols = ["customer_key", "customer_id", "channel", "effective_from", "effective_to", "is_current", "batch_id"]
    assert sorted(together.select(cols).collect()) == sorted(stepwise.select(cols).collect())
    c3 = stepwise.where("customer_id = 'C3'").first()
    assert c3.effective_from == dt.date(2026, 2, 1)
    again = apply(spark, second, stored=stepwise).dimension
    assert sorted(again.select(cols).collect()) == sorted(stepwise.select(cols).collect())
    assert again.where("customer_key = -1").count() == 1


def test_detect_changes(spark):
    stored = apply(spark, [("C1", "N", "R", "A", t("2026-01-01"), B1)]).dimension
    newest = staged(spark, [
        ("C1", "N", "R", "A", t("2026-02-01"), B2),
        ("C1", "N", "R", "B", t("2026-02-01"), B2),
        ("C9", "X", "R", "A", t("2026-02-01"), B2),
    ])
    got = sorted((r.customer_id, r.change_type) for r in detect_changes(newest, stored, SPEC).collect())
    assert got == [("C1", "CHANGED"), ("C9", "NEW")]


@pytest.mark.parametrize("parts", [1, 7])
def test_result_does_not_depend_on_partitioning(spark, parts):
    rows = [(f"C{i % 13}", "N", "R", "ABC"[i % 3], t(f"2026-01-{1 + i % 28:02d}"), B1 if i < 40 else B2) for i in range(80)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    result = apply_batches(stage_versions(df, SPEC, file_date("batch_id")), SPEC, F.col("batch_id"),
                           file_date("batch_id"), tie_break=SPEC.tie_break_columns)
    base = apply(spark, rows)
    cols = ["customer_key", "customer_id", "channel", "effective_from", "effective_to"]
    assert sorted(result.dimension.select(cols).collect()) == sorted(base.dimension.select(cols).collect())


def test_dimension_names_are_masked_for_readers(spark):
    from starmill.operators.masking import apply_masks

    dim = apply(spark, [("C1", "Aoba Mart", "R", "A", t("2026-01-01"), B1)]).dimension
    masked = {r.customer_name for r in apply_masks(dim, SPEC.masks, ["sales_manager"]).collect()}
    clear = {r.customer_name for r in apply_masks(dim, SPEC.masks, ["data_engineer"]).collect()}
    assert masked == {"A*******t", "U*****N"} and clear == {"Aoba Mart", "UNKNOWN"}
    with pytest.raises(ValueError):
        apply_masks(dim, [type(SPEC.masks[0])("customer_name", "no_such_mask")], [])
