"""Landing -> Silver standardization: transforms, renames, batch stamps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import utc_instant
from starmill.functions.text import strip_spaces
from starmill.specs import ColumnRule, DatasetSpec

BATCH_COLUMN = "batch_id"
PROCESSED_COLUMN = "processed_date"

# What landing adds to the columns of a source.
LANDING_COLUMNS = ("source_file", "landed_at")


def cast(col: Column, to: str, date_format: str | None = None) -> Column:
    """``col`` as another type; a value that doesn't fit becomes NULL."""
    return F.try_to_date(col, date_format) if date_format else col.try_cast(to)


# Transform names a column rule may list, applied left to right.
TRANSFORMS = {
    "trim": strip_spaces,
    "upper": F.upper,
    "lower": F.lower,
    "cast": cast,
}


def _apply(col: Column, transforms: Sequence[str | tuple[str, ...]]) -> Column:
    for transform in transforms:
        name, *arguments = (transform,) if isinstance(transform, str) else transform
        if name not in TRANSFORMS:
            raise ValueError(f"unknown transform {name!r}; expected one of {sorted(TRANSFORMS)}")
        col = TRANSFORMS[name](col, *arguments)
    return col


def standardize_columns(df: DataFrame, rules: Sequence[ColumnRule]) -> list[Column]:
    """Column expressions for the listed target columns, in listed order."""
    present = set(df.columns)
    out = []
    for rule in rules:
        if rule.constant is not None:
            value = F.lit(rule.constant)
        elif rule.name in present:
            value = F.col(rule.name)
        elif rule.optional:
            continue
        else:
            raise ValueError(f"column {rule.name!r} is not in the source")
        out.append(_apply(value, rule.transforms).alias(rule.output_name))
    return out


def undeclared_columns(df: DataFrame, spec: DatasetSpec, batch_column: str) -> list[str]:
    """Source columns that the dataset doesn't declare."""
    declared = {rule.name for rule in spec.columns if rule.constant is None}
    others = [c for c in df.columns if c not in declared and c not in (batch_column, *LANDING_COLUMNS)]
    if taken := {*spec.output_columns, BATCH_COLUMN, PROCESSED_COLUMN}.intersection(others):
        raise ValueError(f"undeclared columns {sorted(taken)} have names of declared ones")
    return others


def standardize(
    df: DataFrame,
    spec: DatasetSpec,
    batch: Column | str,
    now: dt.datetime,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Silver rows of one or many batches in a single projection.

    ``batch`` is either a literal batch id or a column holding each row's
    batch (for example the landing file name), so many batches standardize
    in one pass.  Columns in ``keep`` pass through as they are.
    """
    batch_col = F.lit(batch) if isinstance(batch, str) else batch
    return df.select(
        *standardize_columns(df, spec.columns),
        *keep,
        batch_col.cast("string").alias(BATCH_COLUMN),
        utc_instant(now).alias(PROCESSED_COLUMN),
    )


def stamp_batch(df: DataFrame, batch: Column | str, now: dt.datetime) -> DataFrame:
    """Bronze rows: source columns plus batch id and load time."""
    batch_col = F.lit(batch) if isinstance(batch, str) else batch
    return df.withColumns(
        {BATCH_COLUMN: batch_col.cast("string"), PROCESSED_COLUMN: utc_instant(now)}
    )
