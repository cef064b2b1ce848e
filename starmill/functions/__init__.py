"""Column expressions shared by the operators: hashes, masks, dates, text."""

from starmill.functions.dates import (
    FAR_FUTURE,
    FAR_PAST,
    date_key,
    file_date,
    utc_date,
    zone_date,
    zone_wall_clock,
)
from starmill.functions.hashing import (
    attribute_hash,
    resolution_hash,
    sha256_hex,
    transaction_hash,
)
from starmill.functions.masks import MASKS, mask_email, mask_hash, mask_name, mask_partial
from starmill.functions.text import strip_spaces

__all__ = [
    "FAR_FUTURE",
    "FAR_PAST",
    "MASKS",
    "attribute_hash",
    "date_key",
    "file_date",
    "mask_email",
    "mask_hash",
    "mask_name",
    "mask_partial",
    "resolution_hash",
    "sha256_hex",
    "strip_spaces",
    "transaction_hash",
    "utc_date",
    "zone_date",
    "zone_wall_clock",
]
