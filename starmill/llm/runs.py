"""Work on all rows of one key together, without holding more than a batch and one key in memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.texts import configure

SKETCH_BITS = 26


def over_runs(df: DataFrame, key: str, convert: Callable[[dict[str, np.ndarray]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Bring rows with equal ``key`` together and pass them on in batches of whole keys, as sorted columns."""
    configure(df.sparkSession)
    names = df.columns

    def columns(tables: list[pa.RecordBatch]) -> dict[str, np.ndarray]:
        table = pa.Table.from_batches(tables)
        return {name: table[name].to_numpy() for name in names}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ = []
        for batch in batches:
            keys = batch[key].to_numpy(zero_copy_only=False)
            if not len(keys):
                continue
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or (open_ and open_[-1][key][0].as_py() != keys[0]):
                yield from convert(columns([*open_, batch.slice(0, cut)]))
                open_ = []
            open_.append(batch.slice(cut))
        if open_:
            yield from convert(columns(open_))

    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "200000")
    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def pairs_within(keys: np.ndarray, groups: np.ndarray | None = None, block: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs with equal key and different group, in blocks; rows are sorted by both."""
    count = len(keys)
    if not count:
        return
    change = np.r_[keys[1:] != keys[:-1], True]
    ends = np.flatnonzero(change) + 1
    key_end = np.repeat(ends, np.diff(np.r_[0, ends]))
    if groups is None:
        next_group = np.arange(1, count + 1)
    else:
        ends = np.flatnonzero(change | np.r_[groups[1:] != groups[:-1], True]) + 1
        next_group = np.repeat(ends, np.diff(np.r_[0, ends]))
    partners = key_end - next_group
    total = np.r_[0, np.cumsum(partners)]
    low = 0
    while low < count:
        high = max(low + 1, int(np.searchsorted(total, total[low] + block, "right")) - 1)
        own = partners[low:high]
        left = np.repeat(np.arange(low, high), own)
        right = np.arange(total[low], total[high]) - np.repeat(total[low:high] - next_group[low:high], own)
        if len(left):
            yield left, right
        low = high


def sketch(values: DataFrame, column: str) -> np.ndarray:
    """Bits that are set for the leading bits of each 64-bit value: 8 MB for any number of values.

    It tells most values that aren't in the column apart, so that fewer rows
    need a join; it never misses one that is.
    """
    place = f"shiftrightunsigned({column}, {64 - SKETCH_BITS})"
    words = values.groupBy(F.expr(f"{place} >> 6").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast({place} & 63 as int))")).alias("bits")
    )
    bits = np.zeros(1 << SKETCH_BITS - 6, np.int64)
    for word, value in words.toLocalIterator():
        bits[word] = value
    return bits.view(np.uint64)


def in_sketch(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    place = values.astype(np.uint64) >> np.uint64(64 - SKETCH_BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
