"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(col: Column | str) -> Column:
    """Remove leading and trailing space characters (U+0020) only.

    Tabs, ideographic spaces and other white space are data and stay, which
    is exactly what Spark's ``trim`` does.
    """
    return F.trim(F.col(col) if isinstance(col, str) else col)
