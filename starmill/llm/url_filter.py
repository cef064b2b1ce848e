"""URL allow and block rules looked up in a cascade of Bloom filters.

A rule is a host and the start of a path, written together as in
``example.com/en/``.  It fits its host and all subdomains.  The filters are
built against every key that any URL of the corpus can ask for: the first
encodes the listed keys, each further one the keys on which the one before
errs.  The last has no error, so membership is exact for the corpus, and
pages are judged without a join.  Where one cascade would be too large to
broadcast, keys are split by hash and each part has a cascade of its own.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.texts import map_batches
from starmill.session import materialize

# 32 MB: about the most bits in the first filter of a cascade, which is broadcast to all executors.
MOST_BITS = 1 << 28
COLUMNS = "page_id long, host string, path string, rule string, verdict string"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Lower-case text between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Text from the end of the host to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def bits_for(count: int, error: float) -> int:
    """Bits of a filter with ``count`` strings that accepts this share of the others."""
    return 64 * math.ceil(max(1, count) * -math.log2(error) / math.log(2) / 64 + 1)


def first_error(count: int, others: int) -> float:
    """Share of errors of the first filter with which a cascade is smallest."""
    return min(0.5, max(count, 1) / max(others, 1) / math.sqrt(2))


class BloomFilter:
    """A set of strings in a fixed number of bits; it may also accept others."""

    def __init__(self, count: int, error: float, seed: int) -> None:
        self.seed = seed
        self.probes = max(1, round(-math.log2(error)))
        self.size = bits_for(count, error)
        self.words = np.zeros(self.size // 64, np.int64)

    def places(self, key: str) -> list[int]:
        digest = xxhash.xxh3_128_intdigest(key.encode(), self.seed)
        first, step = digest & 0xFFFFFFFFFFFFFFFF, digest >> 64 | 1
        return [(first + i * step) % self.size for i in range(self.probes)]

    def __contains__(self, key: str) -> bool:
        return all(int(self.words[place >> 6]) >> (place & 63) & 1 for place in self.places(key))


def fill(empty: BloomFilter, keys: DataFrame) -> BloomFilter:
    """Add all ``key`` values; the bits are combined on the executors."""

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        places = np.array([place for key in batch["key"].to_pylist() for place in empty.places(key)], np.int64)
        bits = np.left_shift(np.int64(1), places & 63)
        return pa.record_batch({"word": pa.array(places >> 6), "bits": pa.array(bits)})

    for row in map_batches(keys.select("key"), convert, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toLocalIterator():
        empty.words[row["word"]] = row["bits"]
    return empty


def accepted(keys: DataFrame, filter_: BloomFilter) -> DataFrame:
    """The keys that a filter accepts."""
    shared = keys.sparkSession.sparkContext.broadcast(filter_)

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array([key in shared.value for key in batch["key"].to_pylist()], pa.bool_()))

    return map_batches(keys.select("key"), convert, "key string")


class Cascade:
    """Filters that alternately hold listed keys and the errors of the filter before."""

    def __init__(self, levels: list[BloomFilter]) -> None:
        self.levels = levels

    def __contains__(self, key: str) -> bool:
        for number, level in enumerate(self.levels):
            if key not in level:
                return number % 2 == 1
        return len(self.levels) % 2 == 1


def build_cascade(listed: DataFrame, others: DataFrame) -> Cascade:
    """A cascade that tells the ``key`` values of two disjoint tables apart without error."""
    levels: list[BloomFilter] = []
    count, rest = listed.count(), others.count()
    while count:
        error = 0.5 if levels else first_error(count, rest)
        levels.append(fill(BloomFilter(count, error, seed=len(levels)), listed))
        listed, others = materialize(accepted(others, levels[-1])), listed
        count, rest = listed.count(), count
    return Cascade(levels)


def lookup_keys(host: Column, path: Column, labels: int, lengths: list[int]) -> Column:
    """Every rule that could fit a URL, longest first, given the most labels and the path lengths of the rules."""
    parts = F.split(host, r"\.")
    count = F.size(parts)
    suffixes = F.transform(
        F.sequence(F.greatest(count - labels + 1, F.lit(1)), count),
        lambda i: F.array_join(F.slice(parts, i, count), "."),
    )
    heads = F.transform(
        F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length(path)), lambda n: F.substring(path, F.lit(1), n)
    )
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(heads, lambda h: F.concat(s, h))))
    return F.reverse(F.array_sort(F.transform(keys, lambda k: F.struct(F.length(k).alias("size"), k.alias("key")))))["key"]


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    ``rules`` has ``rule`` and ``verdict`` (allow or block); the longest rule
    that fits a URL decides, and URLs without one get ``default``.  A rule
    listed with both verdicts blocks.  A null URL, or one without ``://``,
    has an empty host and path and fits no rule.  One row per input row.
    """
    rules = rules.where("instr(rule, '/') > 1").groupBy("rule").agg(F.max("verdict").alias("verdict"))
    host, path = F.substring_index("rule", "/", 1), F.expr("substring(rule, instr(rule, '/'))")
    shape = rules.agg(F.max(F.size(F.split(host, r"\."))), F.collect_set(F.length(path))).first()
    urls = pages.select(
        F.col(id_column).cast("long").alias("page_id"), host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path")
    )
    keys = lookup_keys(F.col("host"), F.col("path"), shape[0] or 1, sorted(shape[1]) or [1])
    urls = urls.withColumn("keys", keys)
    universe = materialize(
        urls.select(F.explode("keys").alias("key")).distinct().join(rules.withColumnRenamed("rule", "key"), "key", "left")
    )
    counts = dict(universe.groupBy("verdict").count().collect())
    total = sum(counts.values())
    sizes = [bits_for(n, first_error(n, total - n)) for verdict, n in counts.items() if verdict]
    parts = math.ceil(max(sizes, default=1) / MOST_BITS)
    judged = urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    for part in range(parts):
        own = universe.where(F.crc32("key") % parts == part) if parts > 1 else universe
        cascades = {
            verdict: build_cascade(own.where(F.col("verdict") == verdict), own.where(~F.col("verdict").eqNullSafe(verdict)))
            for verdict in ("block", "allow")
        }
        if part + 1 < parts:
            # Executors hold the filters of one part at a time.
            judged = materialize(map_batches(judged, _judge(pages, cascades, part, parts), f"{COLUMNS}, keys array<string>"))
    return map_batches(judged, _judge(pages, cascades, parts - 1, parts), COLUMNS)


def _judge(pages: DataFrame, cascades: dict[str, Cascade], part: int, parts: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Finds the longest rule among the keys of one part, unless a longer one is known."""
    shared = pages.sparkSession.sparkContext.broadcast(cascades)

    def longest(keys: list[str], rule: str | None, verdict: str) -> tuple[str | None, str]:
        for key in keys:
            if key == rule:
                break
            if parts == 1 or zlib.crc32(key.encode()) % parts == part:
                for found, cascade in shared.value.items():
                    if key in cascade:
                        return key, found
        return rule, verdict

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = (batch[name].to_pylist() for name in ("keys", "rule", "verdict"))
        found = [longest(*row) for row in zip(*known)]
        columns = [pa.array([row[i] for row in found], pa.string()) for i in (0, 1)]
        values = {"page_id": batch["page_id"], "host": batch["host"], "path": batch["path"], "rule": columns[0], "verdict": columns[1]}
        return pa.record_batch(values if part + 1 == parts else values | {"keys": batch["keys"]})

    return convert
