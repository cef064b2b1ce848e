"""Masks for personal data, applied when rows are read, never when stored.

Lengths count characters.  NULL stays NULL and the empty string stays empty.
A mask is not access control: anyone who can read the Parquet files sees the
clear values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_name(col: Column | str) -> Column:
    """First character, max(length-2, 0) asterisks, last character.

    A one-character value is doubled ('A' -> 'AA') and a two-character value
    is shown unchanged, so very short names are not hidden.
    """
    c = _as_col(col)
    n = F.char_length(c)
    masked = F.concat(
        F.substring(c, 1, 1),
        F.repeat(F.lit("*"), F.greatest(n - 2, F.lit(0))),
        F.substring(c, -1, 1),
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).when(n == 0, c).otherwise(masked)


def mask_email(col: Column | str) -> Column:
    """'***@' followed by the text between the first and second '@'."""
    c = _as_col(col)
    domain = F.split_part(c, F.lit("@"), F.lit(2))
    masked = F.concat(F.lit("***@"), domain)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c == "", c).otherwise(masked)


def mask_partial(col: Column | str) -> Column:
    """First two characters followed by '***'."""
    c = _as_col(col)
    masked = F.concat(F.substring(c, 1, 2), F.lit("***"))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c == "", c).otherwise(masked)


def mask_hash(col: Column | str) -> Column:
    """Lowercase hex SHA-256 of the value; equal values stay joinable."""
    return F.sha2(_as_col(col).cast("string"), 256)


# Mask names accepted in a column-mask declaration.
MASKS: dict[str, Callable[[Column | str], Column]] = {
    "mask_name": mask_name,
    "mask_email": mask_email,
    "mask_partial": mask_partial,
    "mask_hash": mask_hash,
}
