"""Data-quality rules.

Row rules run on Silver batches: every rule of a rule set is evaluated in
one aggregation grouped by batch, and quarantine turns each broken
error-severity rule of a row into one error row.  Table rules run on a whole
Gold table after a load, again in one scan, and never remove rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import utc_instant
from starmill.specs import SEVERITY_ERROR, RowRule, TableRule

PASSED, WARNING, FAILED, SKIPPED, ERROR = "PASSED", "WARNING", "FAILED", "SKIPPED", "ERROR"


def violation(rule: RowRule | TableRule, value: Column | None = None) -> Column | None:
    """Predicate that is true on a violating row, or None for non-row rules.

    ``value`` stands in for the rule's column.
    """
    if rule.check not in ("not_null", "not_negative", "zero_check", "allowed_values", "regex") or not rule.column:
        return None
    c = F.col(rule.column) if value is None else value
    if rule.check == "not_null":
        return c.isNull()
    if rule.check == "not_negative":
        return F.coalesce(c < 0, F.lit(False))
    if rule.check == "zero_check":
        return F.coalesce(c == 0, F.lit(False))
    if rule.check == "allowed_values":
        return F.coalesce(~c.isin(list(rule.values)), F.lit(False))
    if rule.check == "regex":
        return F.coalesce(~c.rlike(rule.pattern), F.lit(False))
    return None


def row_rule_status(rule: RowRule, violations: Column, status_by_severity: bool = False) -> Column:
    """Status of a row rule given its violation count.

    By default NULL checks fail and negative checks warn whatever the declared
    severity; allowed-value and pattern checks follow the severity.  With
    ``status_by_severity`` every rule fails when it is an error and warns
    otherwise.
    """
    if status_by_severity or rule.check in ("allowed_values", "regex"):
        bad = FAILED if rule.severity == SEVERITY_ERROR else WARNING
    elif rule.check == "not_null":
        bad = FAILED
    else:
        bad = WARNING
    return F.when(violations > 0, F.lit(bad)).otherwise(F.lit(PASSED))


def default_rules(spec) -> tuple[RowRule, ...]:
    """Rules of a dataset that declares none: row counts, and the first column not NULL."""
    first = spec.columns[0].output_name
    return (RowRule("row_count", severity=SEVERITY_ERROR), RowRule("not_null", first, SEVERITY_ERROR))


def orphan_rows(
    df: DataFrame, column: str, reference: DataFrame, ref_column: str, unknown_key: int | None = -1
) -> DataFrame:
    """Rows whose key is neither NULL nor the unknown key and matches no reference key."""
    keys = reference.select(F.col(ref_column).alias("_ref"))
    rows = df.where(F.col(column).isNotNull())
    if unknown_key is not None:
        rows = rows.where(F.col(column) != F.lit(unknown_key))
    return rows.join(keys, rows[column] == keys["_ref"], "left_anti")


def quarantine_reason(rule: RowRule) -> str:
    if rule.check == "not_null":
        return f"NULL in column '{rule.column}'"
    if rule.check == "not_negative":
        return f"Negative value in column '{rule.column}'"
    if rule.check == "allowed_values":
        return f"Value not allowed in column '{rule.column}'"
    if rule.check == "regex":
        return f"Pattern mismatch in column '{rule.column}'"
    raise ValueError(f"rule {rule.name} has no row predicate")


def batch_report(
    silver: DataFrame,
    rules: Sequence[RowRule],
    source_counts: DataFrame,
    written_counts: DataFrame | None = None,
    batch_col: str = "batch_id",
    status_by_severity: bool = False,
) -> DataFrame:
    """One result per (batch, check) and the batch's overall status.

    ``source_counts`` has (batch_id, source_rows) and ``written_counts`` has
    (batch_id, bronze_rows, silver_rows); both are one row per batch.  All
    row predicates share one aggregation over ``silver``.
    """
    row_rules = [r for r in rules if violation(r) is not None]
    aggs = [F.count_if(violation(r)).alias(f"_v{i}") for i, r in enumerate(row_rules)]
    per_batch = silver.groupBy(batch_col).agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    counts = source_counts.join(per_batch, batch_col, "left")
    if written_counts is not None:
        counts = counts.join(written_counts, batch_col, "left")
    else:
        counts = counts.withColumns(
            {"bronze_rows": F.coalesce(F.col("_rows"), F.lit(0)), "silver_rows": F.coalesce(F.col("_rows"), F.lit(0))}
        )
    results = []
    if any(r.check == "row_count" for r in rules) or not rules:
        for name, col in (("row_count_bronze_vs_source", "bronze_rows"), ("row_count_silver_vs_source", "silver_rows")):
            actual = F.coalesce(F.col(col), F.lit(0)).cast("bigint")
            results.append(
                F.struct(
                    F.lit(name).alias("check_name"),
                    F.lit(None).cast("string").alias("column_name"),
                    F.lit(SEVERITY_ERROR).alias("severity"),
                    F.when(actual == F.col("source_rows"), PASSED).otherwise(FAILED).alias("check_status"),
                    F.col("source_rows").cast("string").alias("expected_value"),
                    actual.cast("string").alias("actual_value"),
                    F.lit(0).cast("bigint").alias("row_count"),
                )
            )
    for i, rule in enumerate(row_rules):
        v = F.coalesce(F.col(f"_v{i}"), F.lit(0)).cast("bigint")
        results.append(
            F.struct(
                F.lit(rule.name).alias("check_name"),
                F.lit(rule.column).alias("column_name"),
                F.lit(rule.severity).alias("severity"),
                row_rule_status(rule, v, status_by_severity).alias("check_status"),
                F.lit("0").alias("expected_value"),
                v.cast("string").alias("actual_value"),
                v.alias("row_count"),
            )
        )
    for rule in rules:
        if rule.check != "row_count" and violation(rule) is None:
            results.append(
                F.struct(
                    F.lit(rule.name).alias("check_name"),
                    F.lit(rule.column).cast("string").alias("column_name"),
                    F.lit(rule.severity).alias("severity"),
                    F.lit(SKIPPED).alias("check_status"),
                    F.lit(None).cast("string").alias("expected_value"),
                    F.lit(None).cast("string").alias("actual_value"),
                    F.lit(0).cast("bigint").alias("row_count"),
                )
            )
    report = counts.select(batch_col, F.inline(F.array(*results)))
    failed = F.max(F.when(F.col("check_status") == FAILED, 1).otherwise(0)).over(
        _batch_window(batch_col)
    )
    return report.withColumn(
        "batch_status", F.when(failed == 1, F.lit("DQ_FAILED")).otherwise(F.lit("OK"))
    )


def _batch_window(batch_col: str):
    from pyspark.sql import Window

    return Window.partitionBy(batch_col)


def any_error(rules: Sequence[RowRule]) -> Column:
    """True on a row that breaks at least one error-severity row rule."""
    bad = F.lit(False)
    for r in rules:
        if r.severity == SEVERITY_ERROR and violation(r) is not None:
            bad = bad | violation(r)
    return bad


def quarantine(silver: DataFrame, rules: Sequence[RowRule], now: dt.datetime) -> DataFrame:
    """One error row per (row, broken error-severity rule), with its reason."""
    error_rules = [r for r in rules if r.severity == SEVERITY_ERROR and violation(r) is not None]
    if not error_rules:
        return silver.limit(0).withColumns(
            {"error_reason": F.lit(None).cast("string"), "error_timestamp": utc_instant(now)}
        )
    reasons = F.array(*[F.when(violation(r), F.lit(quarantine_reason(r))) for r in error_rules])
    any_bad = F.lit(False)
    for r in error_rules:
        any_bad = any_bad | violation(r)
    return (
        silver.where(any_bad)
        .withColumn("error_reason", F.explode(F.array_compact(reasons)))
        .withColumn("error_timestamp", utc_instant(now))
    )


def table_checks(
    df: DataFrame,
    rules: Sequence[TableRule],
    references: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """One result per table rule: rows checked and failed, status, and the message of an error.

    Row-level rules share one aggregation and referential rules another; a
    duplicate-key rule adds a grouped pass each.  An unknown rule is SKIPPED.
    A rule is ERROR, without stopping the others, if its column or reference
    is missing or if it needs numbers and a text column holds something else.
    """
    references = references or {}
    columns = dict(df.dtypes)
    scan: list[tuple[int, TableRule]] = []
    frames: list[DataFrame] = []
    static: list[Column] = []
    keys: dict[int, Column] = {}
    known: list[DataFrame] = []
    for i, r in enumerate(rules):
        try:
            needed = [c for c in ((r.column,) if r.column else ()) + tuple(r.columns)]
            missing = [c for c in needed if c not in columns]
            if missing:
                raise ValueError(f"column {missing[0]!r} not found")
            if r.check in ("not_null", "not_negative", "zero_check", "allowed_values", "row_count_min"):
                scan.append((i, r))
            elif r.check == "duplicate_key":
                groups = df.groupBy(*r.columns).count()
                frames.append(
                    groups.agg(
                        F.lit(i).alias("_i"),
                        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("_n"),
                        F.count_if(F.col("count") > 1).cast("bigint").alias("_f"),
                    )
                )
            elif r.check == "referential_integrity":
                if r.ref_table not in references:
                    raise KeyError(f"reference table {r.ref_table!r} was not given")
                ref_type = dict(references[r.ref_table].dtypes)[r.ref_column]
                known.append(references[r.ref_table].select(F.lit(i).alias("_i"), F.col(r.ref_column).cast("string").alias("_k")))
                key = F.coalesce(F.col(r.column).try_cast(ref_type).cast("string"), F.col(r.column).cast("string"))
                keys[i] = F.when(key != str(r.unknown_key), key)
            else:
                static.append(_result_struct(i, None, 0, SKIPPED))
        except Exception as error:
            static.append(_result_struct(i, None, None, ERROR, str(error)))
    if keys:
        frames.append(_orphans(df, keys, reduce(DataFrame.unionByName, known)))
    parts = []
    if scan:
        aggs = [F.count(F.lit(1)).alias("_n")]
        for i, r in scan:
            if r.check == "row_count_min":
                continue
            value, unreadable = F.col(r.column), F.lit(False)
            if r.check in ("not_negative", "zero_check") and columns[r.column] == "string":
                value = value.try_cast("double")
                unreadable = F.col(r.column).isNotNull() & value.isNull()
            aggs += [F.count_if(violation(r, value)).alias(f"_f{i}"), F.count_if(unreadable).alias(f"_e{i}")]
        base = df.agg(*aggs)
        structs = []
        for i, r in scan:
            if r.check == "row_count_min":
                status = F.when(F.col("_n") >= r.minimum, PASSED).otherwise(FAILED)
                structs.append(F.struct(F.lit(i).alias("_i"), F.col("_n").cast("bigint").alias("_n"),
                                        F.lit(0).cast("bigint").alias("_f"), status.alias("_s"),
                                        F.lit(None).cast("string").alias("_m")))
            else:
                f, bad = F.col(f"_f{i}").cast("bigint"), F.col(f"_e{i}")
                status = F.when(bad > 0, ERROR).when(f > 0, FAILED).otherwise(PASSED)
                message = F.when(bad > 0, F.concat(bad.cast("string"), F.lit(f" values of {r.column!r} are not numbers")))
                structs.append(F.struct(F.lit(i).alias("_i"), F.col("_n").cast("bigint").alias("_n"),
                                        f.alias("_f"), status.alias("_s"), message.alias("_m")))
        parts.append(base.select(F.inline(F.array(*structs))))
    for frame in frames:
        status = F.when(F.col("_f") > 0, FAILED).otherwise(PASSED)
        parts.append(frame.withColumns({"_s": status, "_m": F.lit(None).cast("string")}))
    spark = df.sparkSession
    result = None
    for part in parts:
        result = part if result is None else result.unionByName(part)
    if static:
        fixed = spark.range(1).select(F.inline(F.array(*static)))
        result = fixed if result is None else result.unionByName(fixed)
    names = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(i), F.lit(r.name))])
    cols = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(i), F.lit(r.column).cast("string"))])
    sevs = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(i), F.lit(r.severity))])
    return result.select(
        names[F.col("_i")].alias("check_name"),
        cols[F.col("_i")].alias("column_name"),
        sevs[F.col("_i")].alias("severity"),
        F.col("_n").alias("rows_checked"),
        F.col("_f").alias("rows_failed"),
        F.col("_s").alias("check_status"),
        F.col("_m").alias("message"),
    )


def _orphans(df: DataFrame, keys: dict[int, Column], known: DataFrame) -> DataFrame:
    """Per rule, the rows of ``df`` and those whose key isn't ``known``; a NULL key is no orphan.

    Keys are counted before they are looked up, so one that many rows share travels once per task.
    """
    named = [F.struct(F.lit(i).alias("_i"), key.alias("_k")) for i, key in keys.items()]
    counts = df.select(F.inline(F.array(*named))).groupBy("_i", "_k").count()
    found = counts.join(known.distinct().withColumn("_known", F.lit(True)), ["_i", "_k"], "left")
    is_orphan = F.col("_k").isNotNull() & F.col("_known").isNull()

    def total(i: int, counted: Column) -> Column:
        return F.coalesce(F.sum(F.when((F.col("_i") == i) & counted, F.col("count"))), F.lit(0))

    # One row even for an empty table.
    results = [F.struct(F.lit(i).alias("_i"), total(i, F.lit(True)).alias("_n"), total(i, is_orphan).alias("_f")) for i in keys]
    return found.agg(F.array(*results).alias("_results")).select(F.inline("_results"))


def _result_struct(i: int, checked, failed, status: str, message: str | None = None) -> Column:
    return F.struct(
        F.lit(i).alias("_i"),
        F.lit(checked).cast("bigint").alias("_n"),
        F.lit(failed).cast("bigint").alias("_f"),
        F.lit(status).alias("_s"),
        F.lit(message).cast("string").alias("_m"),
    )
