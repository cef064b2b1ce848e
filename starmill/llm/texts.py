"""Reading text columns in Arrow batches and hashing their words.

Words are maximal runs of characters other than ASCII white space, found on
the UTF-8 bytes of a whole batch at once.  Word and shingle hashes are 64-bit
and do not depend on the process, so they can be shuffled and compared
between tasks.
"""

from __future__ import annotations

import gc
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill import session

# A batch ends at whichever of the two limits it reaches first, so a batch of
# very long texts needs no more memory than one of short texts.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
# Bytes hashed at a time; bounds the memory of the hash arrays.
HASH_BYTES = 1 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


_shipped: dict[str, tempfile.TemporaryDirectory] = {}


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application, so that their Python can import it.

    Executors fetch the archive when they start, so it stays until the process ends.
    """
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        root = Path(session.__file__).parent
        folder = _shipped[context.applicationId] = tempfile.TemporaryDirectory()
        archive = Path(folder.name, f"{root.name}.zip")
        with zipfile.ZipFile(archive, "w") as out:
            for source in sorted(root.rglob("*.py")):
                out.write(source, source.relative_to(root.parent))
        context.addPyFile(str(archive))


def configure(spark: SparkSession) -> SparkSession:
    """Job settings plus bounded Arrow batches."""
    session.configure(spark)
    ship_package(spark)
    for key, value in BATCH_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def map_batches(
    df: DataFrame, convert: Callable[[pa.RecordBatch], pa.RecordBatch | pa.Table], schema: str | StructType | StructType
) -> DataFrame:
    """Apply ``convert`` to each Arrow batch of ``df``."""
    configure(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = convert(batch)
                yield from out.to_batches() if isinstance(out, pa.Table) else [out]

    return df.mapInArrow(run, schema)


@contextmanager
def collector_paused() -> Iterator[None]:
    """Hold Python's cyclic garbage collector, which would walk all words of a batch time and again.

    For work that makes very many small objects and no cycles.
    """
    running = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if running:
            gc.enable()


def id_and_text(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The two columns the text operators read; a missing text counts as empty."""
    return df.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column without nulls, and the offset of each text in them."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    """Words of a batch in order: text number, first byte, end byte and hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_values(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * _MIX)


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}
_IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES, np.uint8))
# Unrelated odd factors for the words of a shingle by their place.
_FACTORS = mix(np.arange(1, 65, dtype=np.uint64) * _MIX) | np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2 ** 64."""
    if len(_powers[base]) < count:
        steps = np.full(max(count, HASH_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:count]


def running_hash(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Sums from which ``hash_between`` takes the hash of any byte run of ``data``."""
    terms = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[lower][data] * powers(_BASE, len(data)), out=terms[1:])
    return terms


def hash_between(terms: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte run from ``start`` to ``end``; equal runs have equal hashes."""
    value = (terms[end] - terms[start]) * powers(_BASE_INVERSE, len(terms))[start]
    return mix(value + (end - start).astype(np.uint64) * _MIX)


def hash_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of each byte run ``data[start:end]``."""
    return hash_between(running_hash(data, lower), start, end)


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """All words of a batch; ``lower`` hashes A-Z like a-z."""
    space = _IS_SPACE[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    start = np.flatnonzero(~space & (begins[:-1] | np.r_[True, space[:-1]])) if len(data) else np.empty(0, np.int64)
    end = np.flatnonzero(~space & (begins[1:] | np.r_[space[1:], True])) + 1 if len(data) else start
    hashes = np.empty(len(start), np.uint64)
    first = 0
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(end, start[first] + HASH_BYTES, "right")))
        low = start[first]
        hashes[first:last] = hash_runs(data[low : end[last - 1]], start[first:last] - low, end[first:last] - low, lower)
        first = last
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end, hashes)


def shingles(found: Words, size: int, whole_short: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and first word number of every run of ``size`` words in one text.

    ``size`` is at most 64.  A text with fewer words gives its whole sequence as one shingle if
    ``whole_short``, else none.
    """
    count = len(found.hash)
    value = np.zeros(count, np.uint64)
    same = np.zeros(count, np.int64)
    for k in range(min(size, count)):
        there = found.text[k:] == found.text[: count - k]
        value[: count - k][there] += found.hash[k:][there] * _FACTORS[k]
        same[: count - k] += there
    starts_text = np.r_[True, found.text[1:] != found.text[:-1]] if count else np.empty(0, bool)
    use = np.flatnonzero((same == size) | (starts_text & whole_short))
    return mix(value[use] + same[use].astype(np.uint64)), found.text[use], use
