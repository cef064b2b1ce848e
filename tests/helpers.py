"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def bag(rows, columns):
    """Multiset of rows projected to ``columns``; rows may be dicts or Rows."""
    out = Counter()
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else r
        out[tuple(norm(d[c]) for c in columns)] += 1
    return out


def assert_same_bag(actual, expected, columns, label=""):
    a, e = bag(actual, columns), bag(expected, columns)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(
            f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
