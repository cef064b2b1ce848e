"""Table mutations expressed as joins, for formats without MERGE or UPDATE.

Each function maps (current state, changes) to the next state.  Callers
write the result to a new location (or checkpoint it) before replacing the
state it was computed from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Matched rows are replaced whole by the source row; others are inserted.

    ``source`` must hold one row per key.
    """
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source, allowMissingColumns=True)


def insert_if_absent(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert only unseen keys, so existing rows keep every stored value."""
    fresh = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(fresh, allowMissingColumns=True)


def update_matched(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    assignments: dict[str, Column | str],
    guard: Column | None = None,
) -> DataFrame:
    """Set chosen columns of matched rows, optionally only where ``guard`` holds.

    ``assignments`` maps a target column to an expression over source
    columns (prefixed ``src_`` after the join) or to a source column name.
    Unmatched target rows pass unchanged; nothing is inserted.
    """
    renamed = source.select(
        *[F.col(k) for k in keys],
        *[F.col(c).alias(f"src_{c}") for c in source.columns if c not in keys],
        F.lit(True).alias("_matched"),
    )
    joined = target.join(renamed, list(keys), "left")
    cond = F.col("_matched").isNotNull()
    if guard is not None:
        cond = cond & guard
    updates = {}
    for col, value in assignments.items():
        expr = F.col(f"src_{value}") if isinstance(value, str) else value
        updates[col] = F.when(cond, expr).otherwise(F.col(col))
    return joined.withColumns(updates).select(*target.columns)


def update_where(target: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Predicate update: set columns where ``condition`` holds."""
    return target.withColumns(
        {c: F.when(condition, v).otherwise(F.col(c)) for c, v in assignments.items()}
    )
