"""Dense keys, greatest-row selection and join-based table mutations."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmill.operators.keys import dense_keys, pick_greatest
from starmill.operators.merge import insert_if_absent, update_matched, update_where, upsert


def test_dense_keys_are_gapless_and_ordered(spark):
    ids = spark.range(0, 5000).select(F.format_string("C%09d", (F.col("id") * 7919) % 5000).alias("k")).distinct()
    for parts in (1, 13):
        keyed = dense_keys(ids.repartition(parts), ["k"], "key", offset=100).collect()
        keys = sorted(r.key for r in keyed)
        assert keys == list(range(101, 101 + 5000))
        ordered = [r.k for r in sorted(keyed, key=lambda r: r.key)]
        assert ordered == sorted(ordered)


def test_dense_keys_use_byte_order(spark):
    df = spark.createDataFrame([("b",), ("B",), ("ä",), ("a",)], "k string")
    got = [r.k for r in sorted(dense_keys(df, ["k"], "key").collect(), key=lambda r: r.key)]
    assert got == sorted(["b", "B", "ä", "a"], key=lambda s: s.encode("utf-8"))


def test_pick_greatest_puts_null_lowest(spark):
    df = spark.createDataFrame(
        [("g", None, "x"), ("g", 1, "y"), ("h", None, "z"), ("h", None, "a")], "g string, v int, rest string"
    )
    got = {r.g: (r.v, r.rest) for r in pick_greatest(df, ["g"], ["v"]).collect()}
    assert got == {"g": (1, "y"), "h": (None, "z")}


def test_upsert_and_insert_if_absent(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep")], "k int, v string")
    source = spark.createDataFrame([(1, "new"), (3, "add")], "k int, v string")
    assert sorted(upsert(target, source, ["k"]).collect()) == [(1, "new"), (2, "keep"), (3, "add")]
    assert sorted(insert_if_absent(target, source, ["k"]).collect()) == [(1, "old"), (2, "keep"), (3, "add")]


def test_update_matched_with_guard_and_update_where(spark):
    target = spark.createDataFrame([(1, -1), (2, 7), (3, -1)], "k int, key int")
    source = spark.createDataFrame([(1, 10), (2, 20)], "k int, key int")
    got = update_matched(target, source, ["k"], {"key": "key"}, guard=F.col("key") == -1)
    assert sorted(got.collect()) == [(1, 10), (2, 7), (3, -1)]
    cleared = update_where(target, F.col("key") == -1, {"key": F.lit(0)})
    assert sorted(cleared.collect()) == [(1, 0), (2, 7), (3, 0)]


def test_salted_lookup_equals_plain_lookup(spark):
    from starmill.operators.joins import lookup_join

    facts = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.format_string("K%d", F.col("id") % 50)).alias("k"),
        F.col("id").alias("row"),
        (F.col("id") % 40).alias("day"),
    )
    dim = spark.createDataFrame(
        [("HOT", 1, 0, 19), ("HOT", 2, 20, 99)] + [(f"K{i}", 10 + i, 0, 99) for i in range(0, 50, 2)],
        "nk string, key int, lo int, hi int",
    )
    residual = (F.col("lo") <= F.col("day")) & (F.col("day") <= F.col("hi"))
    for how in ("left", "inner", "left_semi"):
        wide = lookup_join(facts, dim, "k", "nk", residual, how).collect()
        salted = lookup_join(facts, dim, "k", "nk", residual, how, salts=8).collect()
        assert sorted(map(tuple, wide)) == sorted(map(tuple, salted))
        assert len(salted) == {"left": 3000, "inner": 2000, "left_semi": 2000}[how]


def test_lookup_keeps_rows_without_a_key(spark):
    from starmill.operators.joins import lookup_join

    facts = spark.createDataFrame([(None, 1), (None, 2), ("", 3), ("A", 4)], "k string, row int")
    dim = spark.createDataFrame([("A", 10), ("", 11), (None, 12)], "nk string, key int")
    rows = lookup_join(facts, dim, "k", "nk", None).select("row", "key").collect()
    assert sorted(map(tuple, rows), key=str) == [(1, None), (2, None), (3, 11), (4, 10)]
