"""What every batch loaded into a fact, kept so that a bad batch can be taken out again.

The fact holds one row per transaction, the one of the latest batch that
carried it.  The history keeps the row of every batch, with the keys found at
the time, in one partition per batch.  Taking a batch out brings back the rows
it had replaced, as if it had never arrived.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill import fact_places, jobs, session
from starmill.operators import facts as fx
from starmill.specs import FactSpec
from starmill.warehouse import TableDef, Warehouse


def history_table(spec: FactSpec) -> str:
    return f"{spec.target_table}_loads"


def stored_loads(wh: Warehouse, spec: FactSpec) -> DataFrame:
    """The history with the hash of each row, which isn't stored."""
    return fx.with_transaction_hash(wh.read("gold", history_table(spec)), spec)


def store_loads(wh: Warehouse, keyed: DataFrame, spec: FactSpec, now: dt.datetime) -> None:
    """Write fact, bridge and history of batches whose rows are keyed (see ``key_batch_loads``).

    Fact and bridge are read off the history once it is written.  Its marks of
    last loads hold among the rows of one call, which ``stored_by`` names.
    """
    call = str(uuid.uuid4())
    marked = fx.mark_last_loads(keyed, spec).withColumn("stored_by", F.lit(call))
    wh.add_table(TableDef("gold", history_table(spec), marked.schema, ("batch_id",)))
    wh.replace_partitions(marked, "gold", history_table(spec))
    loads = stored_loads(wh, spec).where(F.col("stored_by") == call)
    fact_places.record(wh, spec, loads.withColumn("fact_batch_id", F.col("batch_id")))
    wh.replace_partitions(fx.project_fact(loads.where("is_last"), spec, now), "gold", spec.target_table, gathered=True)
    wh.overwrite(fx.bridge_history(loads.where("is_open"), spec, now), "gold", spec.bridge_table)


def undo_load(wh: Warehouse, spec: FactSpec, batch_id: str, now: dt.datetime) -> None:
    """Take one batch out of fact and bridge.

    Only transactions that the batch carried are looked at, and only the
    partitions that get a row back are rewritten.  The batch leaves the history
    last: an undo that stops part-way is finished by repeating it, and undoing
    a batch that isn't there changes nothing.
    """
    run_id, started = str(uuid.uuid4()), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    target, pipeline = spec.target_table, f"undo_{spec.target_table}"
    try:
        history, fact, bridge = stored_loads(wh, spec), wh.read("gold", target), wh.read("gold", spec.bridge_table)
        # Stored, so that joins know how few they are and leave the history where it lies.
        undone = session.materialize(history.where(F.col("batch_id") == batch_id).select("transaction_hash"))
        removed = undone.count()
        if removed:
            others = history.where(F.col("batch_id") != batch_id).join(undone, "transaction_hash", "left_semi")
            others = session.materialize(others)
            held = fact.where(F.col("fact_batch_id") == batch_id).select("transaction_hash")
            back = fx.project_fact(fx.latest_loads(others.join(held, "transaction_hash", "left_semi")), spec, now)
            back = session.materialize(back.select(*fact.columns))
            batches = [row[0] for row in back.select("fact_batch_id").distinct().collect()]
            kept = fact.where(F.col("fact_batch_id").isin(batches)).join(back, "transaction_hash", "left_anti")
            if batches:
                fact_places.record(wh, spec, back)
                wh.replace_partitions(session.materialize(kept.unionByName(back)), "gold", target)
            wh.clear_partition("gold", target, batch_id)
            entries = fx.bridge_history(others, spec, now).select(*bridge.columns)
            wh.overwrite(bridge.join(undone, "transaction_hash", "left_anti").unionByName(entries), "gold", spec.bridge_table)
            wh.clear_partition("gold", history_table(spec), batch_id)
        jobs.log_run(wh, run_id, pipeline, batch_id, target, "ROLLED_BACK" if removed else "NO_CHANGES", started, (removed, removed, 0))
    except Exception as error:
        jobs.log_failure(wh, run_id, pipeline, "gold", target, target, started, error, batch_id)
        raise
