"""Read-time masking of personal data and row-level entitlements."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.masks import MASKS
from starmill.operators.joins import lookup_join
from starmill.specs import ColumnMask


def apply_masks(df: DataFrame, masks: Sequence[ColumnMask], roles: Iterable[str]) -> DataFrame:
    """Mask columns for a reader holding ``roles``; exempt roles see clear values.

    An unknown mask function or column is an error rather than a silent skip.
    """
    held = set(roles)
    updates = {}
    for m in masks:
        if m.mask not in MASKS:
            raise ValueError(f"unknown mask {m.mask!r}; expected one of {sorted(MASKS)}")
        if m.column not in df.columns:
            raise ValueError(f"cannot mask missing column {m.column!r}")
        if held & set(m.exempt_roles):
            continue
        updates[m.column] = MASKS[m.mask](m.column)
    return df.withColumns(updates) if updates else df


def hash_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace values by their SHA-256 digests; equal values stay joinable."""
    return apply_masks(df, [ColumnMask(c, "mask_hash") for c in columns], ())


def filter_rows_by_role(
    facts: DataFrame,
    members: DataFrame,
    grants: DataFrame,
    role: str,
    fact_key: str,
    member_key: str,
    attribute: str,
) -> DataFrame:
    """Facts whose member's ``attribute`` is granted to ``role``.

    ``grants`` has (role_name, region); repeated grants do not repeat rows
    because the granted values are made distinct first and the join is a
    semi join.  The granted values are broadcast: there are at most as many
    as there are distinct regions.
    """
    allowed = grants.where(F.col("role_name") == F.lit(role)).select(F.col("region").alias("_value")).distinct()
    visible_members = members.select(F.col(member_key).alias("_mk"), F.col(attribute).alias("_value")).join(
        F.broadcast(allowed), "_value", "left_semi"
    )
    return lookup_join(facts, visible_members, fact_key, "_mk", None, "left_semi")
