"""Fingerprints used as change detectors and idempotency keys.

All three are lowercase hexadecimal SHA-256 of UTF-8 text.  Column order is
part of the definition.  In the attribute and transaction hashes a NULL is
written as the empty string, so NULL and '' hash alike; in the resolution
hash a NULL natural key is left out together with its separator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ATTRIBUTE_SEPARATOR = "||"
TRANSACTION_SEPARATOR = "|"
RESOLUTION_SEPARATOR = "|"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_text(c: Column | str) -> Column:
    """Text form of a value for hashing; dates are written yyyy-MM-dd."""
    return _as_col(c).cast("string")


def sha256_hex(col: Column | str) -> Column:
    """SHA-256 of the UTF-8 bytes of a string column; NULL stays NULL."""
    return F.sha2(_as_col(col), 256)


def packed_digest(col: Column | str) -> Column:
    """A hexadecimal digest as bytes, half as long to move; any other text stays as it is."""
    text = _as_col(col)
    same = F.lower(F.hex(F.unhex(text))).eqNullSafe(text)
    return F.struct(F.when(same, F.unhex(text)).alias("digest"), F.when(~same, text).alias("text"))


def unpacked_digest(col: Column | str) -> Column:
    """The text that ``packed_digest`` was given."""
    packed = _as_col(col)
    return F.coalesce(F.lower(F.hex(packed["digest"])), packed["text"])


def _joined_text(columns: Sequence[Column | str], separator: str) -> Column:
    return F.concat_ws(separator, *[F.coalesce(_as_text(c), F.lit("")) for c in columns])


def _joined_hash(columns: Sequence[Column | str], separator: str) -> Column:
    return F.sha2(_joined_text(columns, separator), 256)


def attribute_hash(columns: Sequence[Column | str]) -> Column:
    """Change fingerprint of the tracked attributes, joined by '||'."""
    return _joined_hash(columns, ATTRIBUTE_SEPARATOR)


def transaction_text(columns: Sequence[Column | str]) -> Column:
    """What ``transaction_hash`` digests: equal for the same rows, and shorter to move."""
    return _joined_text(columns, TRANSACTION_SEPARATOR)


def transaction_hash(columns: Sequence[Column | str]) -> Column:
    """Idempotency key of a fact row, joined by '|'."""
    return _joined_hash(columns, TRANSACTION_SEPARATOR)


def resolution_hash(
    txn_hash: Column | str, dimension_name: Column | str, natural_key: Column | str
) -> Column:
    """Key of a late-key bridge entry; a NULL natural key is skipped."""
    return F.sha2(
        F.concat_ws(
            RESOLUTION_SEPARATOR,
            _as_col(txn_hash),
            _as_col(dimension_name),
            _as_col(natural_key).cast("string"),
        ),
        256,
    )
