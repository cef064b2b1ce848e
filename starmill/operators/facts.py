"""Fact loading with point-in-time key lookups and late-key repair.

A fact row is identified by its transaction hash.  Loading a batch keeps
one row per hash (the greatest by the spec's dedupe order), looks up every
dimension key on the transaction date, replaces stored rows with the same
hash whole, and queues each failed lookup in the late-arriving-key bridge.
Resolution later patches keys that are still unknown once the member has
arrived.

``load_history`` loads any number of batches in one pass.  Every batch's
rows are keyed against the dimension *as it stood when that batch loaded*:
each dimension version carries the date it became visible and the date its
successor did, so "the version valid on the order date, as known on the load
date" is an equi-join on the natural key with a range predicate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.dates import date_key, utc_instant
from starmill.functions.hashing import resolution_hash, transaction_hash, transaction_text
from starmill.operators.joins import lookup_join
from starmill.operators.keys import pick_greatest
from starmill.operators.scd2 import UNKNOWN_TEXT
from starmill.session import materialize
from starmill.specs import DimensionLookup, FactSpec

PENDING, RESOLVED = "PENDING", "RESOLVED"

FACT_COLUMNS_TAIL = ["batch_id", "needs_resolution", "fact_batch_id", "fact_loaded_at"]

BRIDGE_COLUMNS = [
    "resolution_hash",
    "transaction_hash",
    "transaction_id",
    "dimension_name",
    "natural_key",
    "transaction_date",
    "fact_key_column",
    "fact_table_name",
    "batch_id",
    "resolution_status",
    "resolved_surrogate_key",
    "first_seen_timestamp",
    "resolved_timestamp",
]


def fact_columns(spec: FactSpec) -> list[str]:
    cols = ["transaction_hash", spec.transaction_id_column, "date_key"]
    cols += [d.surrogate_key for d in spec.dimensions]
    for c in (*spec.measures, *spec.degenerate_columns):
        if c not in cols:
            cols.append(c)
    return cols + FACT_COLUMNS_TAIL


def with_transaction_hash(silver: DataFrame, spec: FactSpec) -> DataFrame:
    """Adds the idempotency hash of each row."""
    return silver.withColumn("transaction_hash", transaction_hash(list(spec.hash_columns)))


def batch_loads(silver: DataFrame, spec: FactSpec, batch_order: Column, loaded_on: Column) -> DataFrame:
    """One row per (batch, transaction hash): what each batch load writes.

    ``batch_order`` and ``loaded_on`` are expressions of ``batch_id``; they
    are added after the reduction, once per group instead of once per row.
    """
    named = silver.drop("processed_date").withColumn("_transaction", transaction_text(spec.hash_columns))
    picked = pick_greatest(named, ["batch_id", "_transaction"], list(spec.dedupe_order)).drop("_transaction")
    return with_transaction_hash(picked, spec).withColumns({"_bo": batch_order, "_loaded_on": loaded_on})


def latest_batch_rows(silver: DataFrame, spec: FactSpec, loaded_on: Column) -> DataFrame:
    """The row that stays of each transaction once all batches have loaded in name order.

    These are the rows that ``latest_loads`` picks of ``batch_loads``, found in
    one reduction and before any key is looked up.
    """
    named = silver.drop("processed_date").withColumn("_transaction", transaction_text(spec.hash_columns))
    picked = pick_greatest(named, ["_transaction"], ["batch_id", *spec.dedupe_order])
    return picked.drop("_transaction").withColumns({"_bo": F.col("batch_id"), "_loaded_on": loaded_on})


def loads_of(silver: DataFrame, rows: DataFrame, spec: FactSpec) -> DataFrame:
    """The Silver rows of the transactions in ``rows``, from all batches."""
    wanted = rows.select(transaction_text(spec.hash_columns).alias("_wanted"))
    return silver.join(wanted, transaction_text(spec.hash_columns) == F.col("_wanted"), "left_semi")


def version_chain(dimension_versions: DataFrame, lookup: DimensionLookup) -> DataFrame:
    """Lookup side of a dimension: key ranges plus the dates they were known."""
    cols = [
        F.col(lookup.natural_key_dimension).alias("_v_nk"),
        F.col(lookup.surrogate_key).alias("_v_key"),
        F.col("effective_from").alias("_v_from"),
        F.col("effective_to").alias("_v_to"),
    ]
    names = set(dimension_versions.columns)
    for src, dst in (
        ("_loaded_on", "_v_loaded_on"),
        ("next_from", "_v_next_from"),
        ("next_loaded_on", "_v_next_loaded_on"),
        ("first_loaded_on", "_v_first_loaded_on"),
    ):
        cols.append(F.col(src).alias(dst) if src in names else F.lit(None).cast("date").alias(dst))
    return dimension_versions.where(F.col(lookup.surrogate_key) != lookup.unknown_key).select(*cols)


def _valid_on(date_col: Column, as_of: Column | None, version: Callable[[str], Column] = F.col) -> Column:
    """Version covers ``date_col`` as the dimension stood on ``as_of``."""
    covers = (version("_v_from") <= date_col) & (date_col <= version("_v_to"))
    if as_of is None:
        return covers
    known = version("_v_loaded_on").isNull() | (version("_v_loaded_on") <= as_of)
    successor_unknown = version("_v_next_loaded_on").isNull() | (version("_v_next_loaded_on") > as_of)
    still_open = version("_v_next_from").isNull() | successor_unknown | (date_col < version("_v_next_from"))
    return known & (version("_v_from") <= date_col) & still_open


# The date as of which a dimension is taken, from the columns of a member's version.
KnownOn = Callable[[Callable[[str], Column]], Column]


def as_loaded(version: Callable[[str], Column]) -> Column:
    """Each row sees the dimensions as they stood when its batch loaded."""
    return F.col("_loaded_on")


def _flagged(keyed: DataFrame, spec: FactSpec) -> DataFrame:
    flag = F.lit(False)
    for lookup in spec.dimensions:
        flag = flag | (F.col(lookup.surrogate_key) == lookup.unknown_key)
    return keyed.withColumns({"needs_resolution": flag, "date_key": date_key(spec.transaction_date_column)})


def lookup_key(
    facts: DataFrame,
    chain: DataFrame,
    lookup: DimensionLookup,
    date_column: str,
    as_of: Column | None = None,
    salt_by: Column | None = None,
) -> DataFrame:
    """Add ``lookup.surrogate_key``: the version valid on ``date_column``, else unknown.

    A NULL natural key or date never matches.  With ``as_of`` the dimension
    is taken as it stood on that date (a column of the fact side), otherwise
    as stored.  Returns the fact's columns plus the key.
    """
    date_col = F.col(date_column)
    residual = _valid_on(date_col, as_of)
    joined = lookup_join(facts, chain, lookup.natural_key_source, "_v_nk", residual, "left", salt_by=salt_by)
    return joined.withColumn(
        lookup.surrogate_key, F.coalesce(F.col("_v_key"), F.lit(lookup.unknown_key)).cast("bigint")
    ).select(*facts.columns, lookup.surrogate_key)


def key_batch_loads(
    loads: DataFrame,
    chains: dict[str, DataFrame],
    spec: FactSpec,
    as_of: Column | str | None = "_loaded_on",
) -> DataFrame:
    """Key every load against each dimension as it stood on the load date.

    The hash is made anew after the joins, so that they don't move it.
    """
    if isinstance(as_of, str):
        as_of = F.col(as_of)
    keyed = loads.drop("transaction_hash")
    for lookup in spec.dimensions:
        keyed = lookup_key(
            keyed, chains[lookup.name], lookup, spec.transaction_date_column, as_of,
            salt_by=F.xxhash64(*spec.hash_columns, "batch_id"),
        )
    return with_transaction_hash(_flagged(keyed, spec), spec)


def describe_versions(chain: DataFrame, attributes: DataFrame, lookup: DimensionLookup) -> DataFrame:
    """Add the columns of ``attributes``, which has one row per version, to a version chain."""
    described = attributes.drop(lookup.natural_key_dimension)
    return chain.join(described, chain["_v_key"] == described[lookup.surrogate_key]).drop(lookup.surrogate_key)


def member_versions(chain: DataFrame) -> DataFrame:
    """A version chain with one row per member, which holds all its versions."""
    versions = F.struct(*[c for c in chain.columns if c != "_v_nk"])
    return chain.groupBy("_v_nk").agg(F.array_sort(F.collect_list(versions)).alias("_versions"))


def key_rows(rows: DataFrame, members: dict[str, DataFrame], spec: FactSpec, *known: KnownOn | None) -> DataFrame:
    """Add every dimension's key, its hash and flag to each row, with one join per dimension.

    ``members`` come from ``member_versions``.  Each of ``known`` gives the
    date as of which a dimension is taken, or is None for the dimension as
    stored; a later one only counts where the earlier ones find no version.
    Attributes from ``describe_versions`` are added too, UNKNOWN where the key is.
    The hash is added last, so that it isn't moved by the joins.
    """
    date = F.col(spec.transaction_date_column)
    keyed = rows
    for lookup in spec.dimensions:
        joined = lookup_join(
            keyed, members[lookup.name], lookup.natural_key_source, "_v_nk", None, "left",
            salt_by=F.xxhash64(*spec.hash_columns),
        )
        found = [
            F.get(F.filter("_versions", lambda v: _valid_on(date, as_of and as_of(v.getField), v.getField)), F.lit(0))
            for as_of in known
        ]
        version = F.col("_version")
        key = F.coalesce(version["_v_key"], F.lit(lookup.unknown_key)).cast("bigint")
        attributes = [c for c in members[lookup.name].schema["_versions"].dataType.elementType.names if not c.startswith("_v_")]
        keyed = joined.select(*keyed.columns, F.coalesce(*found).alias("_version")).select(
            *keyed.columns,
            key.alias(lookup.surrogate_key),
            *[F.when(version.isNull(), UNKNOWN_TEXT).otherwise(version[c]).alias(c) for c in attributes],
        )
    return with_transaction_hash(_flagged(keyed, spec), spec)


def mark_last_loads(keyed: DataFrame, spec: FactSpec) -> DataFrame:
    """Tell of each load whether it is its transaction's last one, and whether that one missed a key.

    The hash is left out: it takes more room than all else and can be made anew.
    """
    text = transaction_text(spec.hash_columns)
    # Rows are dealt by a short number, and the text is made where they arrive.
    named = keyed.drop("transaction_hash").withColumn("_dealt", F.xxhash64(text)).repartition("_dealt").withColumn("_transaction", text)
    last = F.max(F.struct("_bo", "needs_resolution")).over(Window.partitionBy("_dealt", "_transaction"))
    marked = named.withColumn("_last", last).withColumns(
        {"is_last": F.col("_bo") == F.col("_last._bo"), "is_open": F.col("_last.needs_resolution")}
    )
    return marked.drop("_dealt", "_transaction", "_last")


def latest_loads(keyed: DataFrame) -> DataFrame:
    """Per hash, the load of the latest batch: the stored row after all loads."""
    return pick_greatest(keyed, ["transaction_hash"], ["_bo"])


def project_fact(rows: DataFrame, spec: FactSpec, loaded_at: dt.datetime) -> DataFrame:
    """Fact table columns; the batch that wrote a row is also its partition."""
    out = rows.withColumns(
        {"fact_batch_id": F.col("batch_id"), "fact_loaded_at": utc_instant(loaded_at)}
    )
    return out.select(*fact_columns(spec))


def _dimension_misses(keyed: DataFrame, spec: FactSpec) -> DataFrame:
    """One row per (load, dimension) with the entry the load would queue."""
    entries = F.array(
        *[
            F.struct(
                F.lit(d.name).alias("dimension_name"),
                F.col(d.natural_key_source).cast("string").alias("natural_key"),
                (F.col(d.surrogate_key) == d.unknown_key).alias("_miss"),
                F.lit(d.surrogate_key).alias("fact_key_column"),
            )
            for d in spec.dimensions
        ]
    )
    rows = keyed.select(
        "transaction_hash",
        "_bo",
        "batch_id",
        F.col(spec.transaction_id_column).alias("transaction_id"),
        F.col(spec.transaction_date_column).alias("transaction_date"),
        F.inline(entries),
    )
    return rows.withColumn(
        "resolution_hash",
        F.when(F.col("_miss"), resolution_hash("transaction_hash", "dimension_name", "natural_key")),
    )


def loads_with_open_keys(keyed: DataFrame) -> DataFrame:
    """All loads of the transactions whose latest load missed a key; only they have entries."""
    last = keyed.groupBy("transaction_hash").agg(F.max(F.struct("_bo", "needs_resolution")).alias("_last"))
    return keyed.join(last.where("_last.needs_resolution"), "transaction_hash", "left_semi")


def bridge_history(keyed: DataFrame, spec: FactSpec, now: dt.datetime) -> DataFrame:
    """Bridge after loading every batch in order, before any resolution.

    After the last load of a transaction its entries are exactly those that
    load produces; an entry keeps the values of the first load in the
    unbroken run of loads, ending with the last one, that produced it.
    """
    misses = _dimension_misses(loads_with_open_keys(keyed), spec)
    by_txn = Window.partitionBy("transaction_hash", "dimension_name").orderBy("_bo")
    prev = F.lag("resolution_hash").over(by_txn)
    starts = F.when(
        F.row_number().over(by_txn) == 1, F.lit(1)
    ).when(~F.coalesce(prev.eqNullSafe(F.col("resolution_hash")), F.lit(False)), 1).otherwise(0)
    runs = misses.withColumn("_new_run", starts).withColumn(
        "_run", F.sum("_new_run").over(by_txn.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    by_run = Window.partitionBy("transaction_hash", "dimension_name", "_run").orderBy("_bo")
    first_of_run = F.first(
        F.struct("batch_id", "transaction_id", "transaction_date", "natural_key"), ignorenulls=False
    ).over(by_run.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    latest = F.row_number().over(Window.partitionBy("transaction_hash", "dimension_name").orderBy(F.desc("_bo")))
    marked = runs.withColumns({"_first": first_of_run, "_latest": latest})
    final = marked.where((F.col("_latest") == 1) & F.col("_miss"))
    return final.select(
        "resolution_hash",
        "transaction_hash",
        F.col("_first.transaction_id").alias("transaction_id"),
        "dimension_name",
        F.col("_first.natural_key").alias("natural_key"),
        F.col("_first.transaction_date").alias("transaction_date"),
        "fact_key_column",
        F.lit(spec.target_table).alias("fact_table_name"),
        F.col("_first.batch_id").alias("batch_id"),
        F.lit(PENDING).alias("resolution_status"),
        F.lit(None).cast("bigint").alias("resolved_surrogate_key"),
        utc_instant(now).alias("first_seen_timestamp"),
        F.lit(None).cast("timestamp").alias("resolved_timestamp"),
    )


def bridge_entries(keyed: DataFrame, spec: FactSpec, now: dt.datetime) -> DataFrame:
    """Entries one load queues: one per (fact row, dimension whose lookup failed)."""
    misses = _dimension_misses(keyed, spec).where(F.col("_miss"))
    return misses.select(
        "resolution_hash",
        "transaction_hash",
        "transaction_id",
        "dimension_name",
        "natural_key",
        "transaction_date",
        "fact_key_column",
        F.lit(spec.target_table).alias("fact_table_name"),
        "batch_id",
        F.lit(PENDING).alias("resolution_status"),
        F.lit(None).cast("bigint").alias("resolved_surrogate_key"),
        utc_instant(now).alias("first_seen_timestamp"),
        F.lit(None).cast("timestamp").alias("resolved_timestamp"),
    )


@dataclass
class Resolution:
    fact: DataFrame
    bridge: DataFrame
    per_dimension: DataFrame  # dimension_name, pending, resolved, status
    summary: DataFrame  # pending, resolved, remaining, status


def match_pending(
    bridge: DataFrame,
    chains: dict[str, DataFrame],
    spec: FactSpec,
    as_of: dict[str, Column] | None = None,
) -> DataFrame:
    """(resolution_hash, transaction_hash, fact_key_column, key) of entries that now match."""
    pending = bridge.where(
        (F.col("resolution_status") == PENDING) & (F.col("fact_table_name") == spec.target_table)
    )
    matches = None
    for lookup in spec.dimensions:
        rows = pending.where(F.col("dimension_name") == lookup.name).select(
            "resolution_hash", "transaction_hash", "fact_key_column", "natural_key", "transaction_date"
        )
        when = None if as_of is None else as_of.get(lookup.name)
        residual = _valid_on(F.col("transaction_date"), when)
        found = lookup_join(rows, chains[lookup.name], "natural_key", "_v_nk", residual, "inner").select(
            "resolution_hash", "transaction_hash", "fact_key_column", F.col("_v_key").alias("resolved_key")
        )
        matches = found if matches is None else matches.unionByName(found)
    return matches


def resolve(
    fact: DataFrame,
    bridge: DataFrame,
    chains: dict[str, DataFrame],
    spec: FactSpec,
    now: dt.datetime,
    as_of: dict[str, Column] | None = None,
) -> Resolution:
    """Patch unknown fact keys from members that have since arrived.

    A key is set only where it is still unknown, so a later change of the
    dimension never re-keys a fact; ``needs_resolution`` is cleared once no
    key is unknown.  Entries of other fact tables are left alone.
    """
    matches = match_pending(bridge, chains, spec, as_of)
    patch_cols = {
        d.surrogate_key: F.max(F.when(F.col("fact_key_column") == d.surrogate_key, F.col("resolved_key")))
        for d in spec.dimensions
    }
    patches = matches.groupBy("transaction_hash").agg(
        *[v.alias(f"_new_{k}") for k, v in patch_cols.items()]
    )
    patched = fact.join(patches, "transaction_hash", "left")
    updates = {}
    for d in spec.dimensions:
        new = F.col(f"_new_{d.surrogate_key}")
        updates[d.surrogate_key] = F.when(
            (F.col(d.surrogate_key) == d.unknown_key) & new.isNotNull(), new
        ).otherwise(F.col(d.surrogate_key))
    patched = patched.withColumns(updates)
    still = F.lit(False)
    for d in spec.dimensions:
        still = still | (F.col(d.surrogate_key) == d.unknown_key)
    new_fact = patched.withColumn("needs_resolution", still).select(*fact.columns)

    resolved = matches.select("resolution_hash", "resolved_key", F.lit(True).alias("_hit"))
    joined = bridge.join(resolved, "resolution_hash", "left")
    hit = F.col("_hit").isNotNull()
    new_bridge = joined.withColumns(
        {
            "resolution_status": F.when(hit, F.lit(RESOLVED)).otherwise(F.col("resolution_status")),
            "resolved_surrogate_key": F.when(hit, F.col("resolved_key")).otherwise(F.col("resolved_surrogate_key")),
            "resolved_timestamp": F.when(hit, utc_instant(now)).otherwise(F.col("resolved_timestamp")),
        }
    ).select(*bridge.columns)

    pending = bridge.where(
        (F.col("resolution_status") == PENDING) & (F.col("fact_table_name") == spec.target_table)
    ).groupBy("dimension_name").agg(F.count(F.lit(1)).alias("pending"))
    done = matches.groupBy(
        F.expr("CASE " + " ".join(
            f"WHEN fact_key_column = '{d.surrogate_key}' THEN '{d.name}'" for d in spec.dimensions
        ) + " END").alias("dimension_name")
    ).agg(F.count(F.lit(1)).alias("resolved"))
    spark = fact.sparkSession
    names = spark.createDataFrame([(d.name,) for d in spec.dimensions], "dimension_name string")
    per_dim = (
        names.join(pending, "dimension_name", "left")
        .join(done, "dimension_name", "left")
        .fillna(0, ["pending", "resolved"])
        .withColumn(
            "status",
            F.when(F.col("pending") == 0, "NOTHING_TO_DO").when(F.col("resolved") == 0, "UNRESOLVABLE").otherwise("OK"),
        )
    )
    summary = per_dim.agg(
        F.sum("pending").cast("bigint").alias("pending"), F.sum("resolved").cast("bigint").alias("resolved")
    ).withColumn("remaining", F.col("pending") - F.col("resolved")).withColumn(
        "status", F.when(F.col("remaining") > 0, "PARTIAL_RESOLUTION").otherwise("OK")
    )
    return Resolution(new_fact, new_bridge, per_dim, summary)


def outdated_keys(fact: DataFrame, dimensions: dict[str, DataFrame], spec: FactSpec, amount: str) -> DataFrame:
    """Facts whose stored key points to a version that no longer covers their date.

    One row per fact and dimension, with the key that covers the date now.
    Facts with an unknown key aren't outdated.
    """
    covers = F.col("_date").between(F.col("_from"), F.col("_to"))
    date = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("_date")
    facts = fact.select("transaction_hash", date, *[lookup.surrogate_key for lookup in spec.dimensions], amount)
    versions, members = {}, []
    for lookup in spec.dimensions:
        key, member = F.col(lookup.surrogate_key), f"_{lookup.name}"
        period = [F.col(lookup.effective_from).alias("_from"), F.col(lookup.effective_to).alias("_to")]
        known = dimensions[lookup.name].where(key != lookup.unknown_key)
        versions[lookup.name] = known.select(F.col(lookup.natural_key_dimension).alias(member), key.alias("_version"), *period)
        stored = facts.withColumn("_stored", F.when(key != lookup.unknown_key, key))
        facts = lookup_join(
            stored, versions[lookup.name], "_stored", "_version", ~covers, "left", salt_by=F.xxhash64("transaction_hash")
        ).select(*facts.columns, member)
        members.append(member)
    # Few facts are left, and both dimensions look for the version that is valid now.
    moved = materialize(facts.where(F.coalesce(*members).isNotNull()))
    found = None
    for lookup in spec.dimensions:
        rows = moved.join(versions[lookup.name], f"_{lookup.name}").where(covers).select(
            "transaction_hash",
            F.lit(lookup.name).alias("dimension_name"),
            F.col(lookup.surrogate_key).alias("stored_key"),
            F.col("_version").alias("valid_key"),
            amount,
        )
        found = rows if found is None else found.unionByName(rows)
    return found


def with_current_attributes(dimension: DataFrame, lookup: DimensionLookup, attributes: dict[str, str]) -> DataFrame:
    """One row per version: its key, member and attributes, and those of the member's current version.

    ``attributes`` maps columns to the names of their current values, or to an
    empty name where none is wanted.  The unknown key reads UNKNOWN throughout.
    """
    key, member = lookup.surrogate_key, lookup.natural_key_dimension
    versions = dimension.where(F.col(key) != lookup.unknown_key)
    current = versions.where("is_current").select(member, *[F.col(c).alias(name) for c, name in attributes.items() if name])
    known = versions.select(key, member, *attributes).join(current, member, "left")
    unknown = [F.lit(lookup.unknown_key).cast("bigint").alias(key), *[F.lit("UNKNOWN").alias(c) for c in known.columns if c != key]]
    return known.unionByName(dimension.sparkSession.range(1).select(*unknown))
