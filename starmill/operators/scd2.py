"""Type-2 slowly changing dimensions.

A dimension stores one row per version of a member: surrogate key, natural
key, tracked attributes, their hash, a closed day interval
``effective_from .. effective_to`` and ``is_current``.  The open version
ends on 9999-12-31 and a member missing from a batch stays open.

``apply_batches`` applies any number of batches, in batch order, to a
stored dimension in one set-based pass:

1. rows with a NULL natural key are rejected;
2. per (key, batch, start date) the greatest row wins (map-side combined);
3. per key, the remaining rows are walked in (batch, start) order with a
   Spark higher-order ``aggregate``: a row starting before the current
   version is rejected as backdated, a row whose hash equals the current
   version's is dropped, anything else becomes the new current version;
4. new versions are numbered after the largest stored key by
   (batch, natural key, start), with a distributed dense numbering.

The per-key walk is the only step that sees all rows of one key together;
after step 2 a key holds at most one row per (batch, start date), so its
size is bounded by the number of batches, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmill.functions.dates import FAR_FUTURE, FAR_PAST, utc_date
from starmill.functions.hashing import attribute_hash
from starmill.operators.keys import dense_keys, pick_greatest
from starmill.specs import Scd2Spec

UNKNOWN_TEXT = "UNKNOWN"
SYSTEM_BATCH = "SYSTEM"

STATUS_SKIPPED = "SKIPPED"
STATUS_INITIAL = "INITIAL_LOAD"
STATUS_NO_CHANGES = "NO_CHANGES"
STATUS_OK = "OK"

KEPT, UNCHANGED, BACKDATED = "kept", "unchanged", "backdated"


def dimension_columns(spec: Scd2Spec) -> list[str]:
    return [
        spec.surrogate_key,
        spec.natural_key,
        *spec.tracked_columns,
        "attribute_hash",
        "effective_from",
        "effective_to",
        "is_current",
        "batch_id",
    ]


def dimension_schema(spec: Scd2Spec) -> T.StructType:
    fields = [
        T.StructField(spec.surrogate_key, T.LongType()),
        T.StructField(spec.natural_key, T.StringType()),
        *[T.StructField(c, T.StringType()) for c in spec.tracked_columns],
        T.StructField("attribute_hash", T.StringType()),
        T.StructField("effective_from", T.DateType()),
        T.StructField("effective_to", T.DateType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("batch_id", T.StringType()),
    ]
    return T.StructType(fields)


def stage_versions(silver: DataFrame, spec: Scd2Spec, fallback_date: Column) -> DataFrame:
    """Candidate versions: start date and change fingerprint per Silver row.

    The start is the effective column's date (the UTC date for a timestamp)
    or ``fallback_date`` when it is NULL.
    """
    eff = F.col(spec.effective_from_column)
    dtype = dict(silver.dtypes)[spec.effective_from_column]
    if dtype.startswith("timestamp"):
        eff = utc_date(eff)
    elif dtype != "date":
        eff = eff.try_cast("date")
    return silver.withColumns(
        {
            "effective_from": F.coalesce(eff, fallback_date),
            "attribute_hash": attribute_hash(list(spec.tracked_columns)),
        }
    )


def unknown_member(spark, spec: Scd2Spec) -> DataFrame:
    """The row unmatched facts point to: key -1 (or the configured key)."""
    row = (
        spec.unknown_key,
        UNKNOWN_TEXT,
        *[UNKNOWN_TEXT for _ in spec.tracked_columns],
        UNKNOWN_TEXT,
        FAR_PAST,
        FAR_FUTURE,
        True,
        SYSTEM_BATCH,
    )
    return spark.createDataFrame([row], dimension_schema(spec))


@dataclass
class Scd2Result:
    """Outcome of applying batches to a dimension."""

    dimension: DataFrame  # stored rows after the run, unknown member included
    versions: DataFrame  # versions added by the run, with their load chain
    rejected: DataFrame  # NULL keys and backdated rows
    decisions: DataFrame  # one row per candidate: kept, unchanged or backdated
    batch_status: DataFrame  # batch_id, rows, new_versions, status


def _walk_expression() -> str:
    decision = (
        "CASE WHEN acc.cs IS NOT NULL AND r.effective_from < acc.cs THEN 'backdated' "
        "WHEN acc.ch IS NOT NULL AND r.attribute_hash = acc.ch THEN 'unchanged' "
        "ELSE 'kept' END"
    )
    return (
        "aggregate(_cands, "
        "named_struct('cs', _cs, 'ch', _ch, 'd', cast(array() as array<string>)), "
        f"(acc, r) -> named_struct("
        f"'cs', CASE WHEN ({decision}) = 'kept' THEN r.effective_from ELSE acc.cs END, "
        f"'ch', CASE WHEN ({decision}) = 'kept' THEN r.attribute_hash ELSE acc.ch END, "
        f"'d', concat(acc.d, array({decision}))), "
        "acc -> acc.d)"
    )


def apply_batches(
    staged: DataFrame,
    spec: Scd2Spec,
    batch_order: Column,
    loaded_on: Column,
    stored: DataFrame | None = None,
    tie_break: Sequence[str] = (),
) -> Scd2Result:
    """Apply every batch in ``staged`` to ``stored`` (or to an empty dimension).

    ``staged`` comes from :func:`stage_versions` and holds ``batch_id``.
    ``batch_order`` orders batches; ``loaded_on`` is the date a batch became
    visible (its file date), kept so facts can look keys up as of any day.
    ``tie_break`` columns pick among rows of one key, batch and start date
    before the hash does.
    """
    spark = staged.sparkSession
    k = spec.natural_key
    payload = [*spec.tracked_columns, "batch_id", "_loaded_on"]
    rows = staged.select(
        F.col(k),
        *[F.col(c) for c in spec.tracked_columns],
        "batch_id",
        "effective_from",
        "attribute_hash",
        *[F.col(c) for c in tie_break],
        batch_order.alias("_bo"),
        loaded_on.alias("_loaded_on"),
    )
    null_keys = rows.where(F.col(k).isNull())
    cands = pick_greatest(
        rows.where(F.col(k).isNotNull()),
        [k, "_bo", "effective_from"],
        [*tie_break, "attribute_hash"],
    )

    if stored is not None:
        state = stored.where(F.col("is_current") & (F.col(spec.surrogate_key) != spec.unknown_key)).select(
            F.col(k), F.col("effective_from").alias("_cs"), F.col("attribute_hash").alias("_ch")
        )
    else:
        state = spark.createDataFrame([], f"`{k}` string, _cs date, _ch string")

    cand_struct = F.struct("_bo", "effective_from", "attribute_hash", *payload)
    grouped = cands.groupBy(k).agg(F.array_sort(F.collect_list(cand_struct)).alias("_cands"))
    walked = (
        grouped.join(state, k, "left")
        .withColumn("_d", F.expr(_walk_expression()))
        .select(
            k,
            F.expr("transform(_cands, (c, i) -> struct(c AS c, element_at(_d, i + 1) AS d))").alias("_z"),
        )
        .withColumn("_kept", F.expr("filter(_z, z -> z.d = 'kept')"))
    )

    decisions = walked.select(k, F.inline("_z")).select(k, "c.*", "d").withColumnRenamed("d", "decision")

    chain = walked.select(
        k,
        F.posexplode(
            F.expr(
                "transform(_kept, (z, i) -> named_struct("
                "'v', z.c, "
                "'next_from', try_element_at(_kept, i + 2).c.effective_from, "
                "'next_loaded_on', try_element_at(_kept, i + 2).c._loaded_on, "
                "'first_loaded_on', _kept[0].c._loaded_on))"
            )
        ).alias("_pos", "_link"),
    ).select(k, "_link.v.*", "_link.next_from", "_link.next_loaded_on", "_link.first_loaded_on")

    offset = 0
    if stored is not None:
        top = stored.agg(F.max(spec.surrogate_key)).first()[0]
        offset = max(int(top or 0), 0)
    numbered = dense_keys(chain, ["_bo", k, "effective_from"], spec.surrogate_key, offset)

    versions = numbered.withColumns(
        {
            "effective_to": F.coalesce(F.date_sub("next_from", 1), F.lit(FAR_FUTURE)),
            "is_current": F.col("next_from").isNull(),
        }
    )
    new_rows = versions.select(*dimension_columns(spec))

    # Every staged row of a backdated start counts, not only the one that was walked.
    backdated = decisions.where(F.col("decision") == BACKDATED).select(k, "_bo", "effective_from")
    rejected = null_keys.select(
        k, *spec.tracked_columns, "batch_id", "effective_from", "attribute_hash",
        F.lit("NULL natural key").alias("reject_reason"),
    ).unionByName(
        rows.join(backdated, [k, "_bo", "effective_from"], "left_semi").select(
            k, *spec.tracked_columns, "batch_id", "effective_from", "attribute_hash",
            F.lit("starts before the current version").alias("reject_reason"),
        )
    )

    if stored is not None:
        closes = walked.where(F.size("_kept") > 0).select(
            k, F.expr("_kept[0].c.effective_from").alias("_close_at"), F.lit(True).alias("_hit")
        )
        kept_stored = stored.join(closes, k, "left").withColumns(
            {
                "effective_to": F.when(
                    F.col("_hit").isNotNull() & F.col("is_current") & (F.col(spec.surrogate_key) != spec.unknown_key),
                    F.date_sub("_close_at", 1),
                ).otherwise(F.col("effective_to")),
                "is_current": F.when(
                    F.col("_hit").isNotNull() & F.col("is_current") & (F.col(spec.surrogate_key) != spec.unknown_key),
                    F.lit(False),
                ).otherwise(F.col("is_current")),
            }
        ).select(*dimension_columns(spec))
        has_unknown = stored.where(F.col(spec.surrogate_key) == spec.unknown_key).limit(1).count() > 0
        dimension = kept_stored.unionByName(new_rows)
        if not has_unknown:
            dimension = dimension.unionByName(unknown_member(spark, spec))
        was_empty = stored.limit(1).count() == 0
    else:
        dimension = new_rows.unionByName(unknown_member(spark, spec))
        was_empty = True

    batch_status = _batch_status(staged, decisions, batch_order, was_empty)
    return Scd2Result(dimension, versions, rejected, decisions, batch_status)


def _batch_status(staged: DataFrame, decisions: DataFrame, batch_order: Column, was_empty: bool) -> DataFrame:
    from pyspark.sql import Window

    rows = staged.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"), F.min(batch_order).alias("_bo"))
    kept = decisions.where(F.col("decision") == KEPT).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("new_versions")
    )
    table = rows.join(kept, "batch_id", "left").fillna(0, ["new_versions"])
    first = F.row_number().over(Window.orderBy("_bo")) == 1
    status = (
        F.when(F.col("rows") == 0, STATUS_SKIPPED)
        .when(F.lit(was_empty) & first, STATUS_INITIAL)
        .when(F.col("new_versions") == 0, STATUS_NO_CHANGES)
        .otherwise(STATUS_OK)
    )
    return table.withColumn("status", status).select("batch_id", "rows", "new_versions", "status")


def current_versions(dimension: DataFrame) -> DataFrame:
    """Rows with ``is_current``: the view most reports join to."""
    return dimension.where(F.col("is_current"))


def version_history(dimension: DataFrame, spec: Scd2Spec, natural_key: str | None = None) -> DataFrame:
    """Stored versions in start order, optionally of one member."""
    rows = dimension.where(F.col(spec.surrogate_key) != spec.unknown_key)
    if natural_key is not None:
        rows = rows.where(F.col(spec.natural_key) == F.lit(natural_key))
    return rows.orderBy("effective_from", spec.surrogate_key)


def detect_changes(staged: DataFrame, dimension: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Staged rows that are new members or differ from the current version.

    Compares hashes only, so a change to an untracked column or to the date
    alone is not a change.
    """
    k = spec.natural_key
    current = current_versions(dimension).where(F.col(spec.surrogate_key) != spec.unknown_key)
    rows = staged.where(F.col(k).isNotNull()).select(k, "effective_from", "attribute_hash").distinct()
    changed = rows.join(current.select(k, "attribute_hash"), [k, "attribute_hash"], "left_anti")
    known = current.select(k).withColumn("_known", F.lit(True))
    return changed.join(known, k, "left").select(
        k,
        "effective_from",
        "attribute_hash",
        F.when(F.col("_known").isNull(), "NEW").otherwise("CHANGED").alias("change_type"),
    )


def duplicate_versions(dimension: DataFrame, spec: Scd2Spec) -> DataFrame:
    """(natural key, start) groups holding more than one version."""
    return (
        dimension.groupBy(spec.natural_key, "effective_from")
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
    )
