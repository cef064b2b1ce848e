"""Remove long byte strings that occur more than once in a collection.

Equal strings of 400 bytes have equal anchors: the place in them where a
short string hashes lowest.  The surroundings of all anchors that occur more
than once are brought together by anchor, and each such group is indexed by a
run-compressed Burrows-Wheeler transform.  The length of the longest match of
each position is known where a run begins and falls by one from one position
to the next until the next run begins, so it is streamed along the text from
these samples.  Positions whose match is at least 400 bytes long start a
string that also starts elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.runs import in_sketch, over_runs, sketch
from starmill.llm.texts import (
    _BASE,
    _BASE_INVERSE,
    _VALUES,
    HASH_BYTES,
    buffer_of,
    configure,
    hash_between,
    map_batches,
    mix,
    powers,
    running_hash,
)
from starmill.session import materialize

LENGTH = 400
ANCHOR = 40
REACH = LENGTH - ANCHOR
# Steps in which bytes ahead of an anchor are compared before surroundings are indexed.
STEP = 60
# Surroundings indexed at a time.
INDEX_BYTES = 1 << 20
# Different surroundings of one anchor that are indexed together.
CROWD = 1000
# Bytes whose order is found by the first sort; seven fit in a number with room for the end of a text.
PACKED = 7


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(after[:count], before[width - 1 : width - 1 + count])


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of 400 bytes that lie in one text.

    Returns the hash and place of each anchor and the range of bytes that its
    strings cover.  Every string has one anchor, so no two ranges hold the same one.
    """
    last = np.repeat(offsets[1:] - LENGTH, np.diff(offsets))
    found = [np.empty((4, 0), np.int64)]
    for low in range(0, len(data), HASH_BYTES):
        part = data[low : low + HASH_BYTES + LENGTH - 1]
        if len(part) < LENGTH:
            break
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUES[False][part] * powers(_BASE, len(part)), out=total[1:])
        value = mix((total[ANCHOR:] - total[:-ANCHOR]) * powers(_BASE_INVERSE, len(part) + 1)[: len(part) - ANCHOR + 1])
        low_bits = np.uint64((1 << 21) - 1)
        least = _sliding_min(value & ~low_bits | np.arange(len(value), dtype=np.uint64), REACH + 1)
        inside = np.flatnonzero(np.arange(low, low + len(least)) <= last[low : low + len(least)])
        place = (least[inside] & low_bits).astype(np.int64)
        heads = np.flatnonzero(np.r_[True, place[1:] != place[:-1]][: len(place)])
        ends = np.r_[heads[1:], len(place)] - 1
        found.append(np.stack([place[heads] + low, value[place[heads]].view(np.int64), inside[heads] + low, inside[ends] + low + LENGTH]))
    place, value, start, end = np.concatenate(found, axis=1)
    heads = np.flatnonzero(np.r_[True, place[1:] != place[:-1]][: len(place)])
    return value[heads].view(np.uint64), place[heads], start[heads], end[np.r_[heads[1:], len(place)][: len(heads)] - 1]


class Surroundings(NamedTuple):
    """Bytes around each anchor of a batch: text number, start in it, anchor hash and place, name and contents."""

    text: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    place: np.ndarray
    name: np.ndarray
    parts: list[memoryview]


def surroundings(column: pa.Array) -> Surroundings:
    """The surroundings of all anchors in a text column; ``place`` counts from their start."""
    data, offsets = buffer_of(column)
    value, place, start, end = anchors(data, offsets)
    text = np.searchsorted(offsets, start, "right") - 1
    view = memoryview(data)
    parts = [view[a:b] for a, b in zip(start.tolist(), end.tolist())]
    names = np.array([xxhash.xxh3_64_intdigest(part) for part in parts], np.uint64)
    return Surroundings(text, start - offsets[text], value, place - start, names, parts)


def may_match(place: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Whether different surroundings may share a string of 400 bytes, by the bytes next to their anchors.

    Equal strings have their anchor at the same place.  One with ``before`` to
    ``before + STEP`` bytes ahead of it holds all of the 340 bytes that begin
    ``before`` ahead of the anchor, so these are equal too.
    """
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    found = np.zeros(len(parts), bool)
    for before in range(0, REACH, STEP):
        low = place - before
        whole = np.flatnonzero((low >= 0) & (low + LENGTH - STEP <= sizes))
        names = [xxhash.xxh3_64_intdigest(parts[i][a : a + LENGTH - STEP]) for i, a in zip(whole.tolist(), low[whole].tolist())]
        _, group, count = np.unique(np.array(names, np.uint64), return_inverse=True, return_counts=True)
        found[whole[count[group] > 1]] = True
    return found


def long_matches(data: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Whether the 400 bytes from each position also start at another position of its group."""
    count = len(data)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    left = offsets[1:][text] - np.arange(count)
    packed = np.zeros(count, np.int64)
    for k in range(PACKED):
        packed <<= 9
        packed[: count - k] += np.where(left[: count - k] > k, data[k:].astype(np.int64) + 1, 0)
    rank = np.unique(packed, return_inverse=True)[1].astype(np.int64)
    rank = np.unique(group[text].astype(np.int64) * count + rank, return_inverse=True)[1].astype(np.int64)
    ranks, step = [rank], PACKED
    while step < int(np.diff(offsets).max()):
        following = np.zeros(count, np.int64)
        following[: count - step] = np.where(left[: count - step] > step, rank[step:] + 1, 0)
        rank = np.unique(rank * (count + 1) + following, return_inverse=True)[1].astype(np.int64)
        ranks.append(rank)
        step *= 2
    order = np.argsort(rank, kind="stable")
    # The transform: the byte before each suffix in order, runs of which are compressed.
    before = np.where(order == offsets[text[order]], 256 + order, data[order - 1].astype(np.int64))
    own = group[text[order]]
    heads = np.flatnonzero(np.r_[True, (before[1:] != before[:-1]) | (own[1:] != own[:-1])])
    place, other = order[heads], order[heads - 1]
    match = np.zeros(len(heads), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        size = PACKED << level
        near = np.flatnonzero(np.minimum(left[place], left[other]) - match >= size)
        same = near[ranks[level][place[near] + match[near]] == ranks[level][other[near] + match[near]]]
        match[same] += size
    # Fewer bytes than the first sort took are left to compare.
    together = group[text[place]] == group[text[other]]
    for _ in range(PACKED - 1):
        near = np.flatnonzero(together & (np.minimum(left[place], left[other]) > match))
        near = near[data[place[near] + match[near]] == data[other[near] + match[near]]]
        match[near] += 1
    match[heads == 0] = 0
    # Between samples the match of a position is one shorter than that of the one before.
    by_place = np.argsort(place)
    sample = np.searchsorted(place[by_place], np.arange(count), "right") - 1
    longest = match[by_place][sample] - (np.arange(count) - place[by_place][sample])
    following = np.zeros(count, np.int64)
    following[order[:-1]] = longest[order[1:]]
    return np.maximum(longest, following) >= LENGTH


def _strings(anchor: np.ndarray, name: np.ndarray, times: np.ndarray, part: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Start and hash of every string of 400 bytes in some surroundings."""
    sizes = np.fromiter(map(len, part), np.int64, len(part))
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // INDEX_BYTES, prepend=-1))
    for first, last in zip(edges, [*edges[1:], len(part)]):
        offsets = np.r_[0, np.cumsum(sizes[first:last])]
        counts = sizes[first:last] - LENGTH + 1
        text = np.repeat(np.arange(len(counts)), counts)
        low = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = offsets[text] + low
        value = hash_between(running_hash(np.frombuffer(b"".join(part[first:last]), np.uint8)), start, start + LENGTH)
        text += first
        yield pa.record_batch({"name": name[text], "low": low, "high": low + LENGTH, "anchor": anchor[text], "string": value.view(np.int64), "times": times[text]})


def _index(rows: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Stretches of repeated bytes in each surrounding that occurs once, for whole anchors.

    Of crowded anchors, which don't come as a whole, it gives all strings instead.
    """
    order = np.lexsort((rows["name"], rows["anchor"]))
    order = order[np.r_[True, (rows["anchor"][order][1:] != rows["anchor"][order][:-1]) | (rows["name"][order][1:] != rows["name"][order][:-1])]]
    crowded = rows["crowded"][order].astype(bool)
    yield from _strings(*(rows[key][order[crowded]] for key in ("anchor", "name", "times", "part")))
    order = order[~crowded]
    if not len(order):
        return
    anchor, name, times, part = (rows[key][order] for key in ("anchor", "name", "times", "part"))
    sizes = np.fromiter(map(len, part), np.int64, len(part))
    index = np.flatnonzero(may_match(rows["place"][order], part))
    edges = np.flatnonzero(np.r_[True, anchor[index][1:] != anchor[index][:-1]]) if len(index) else []
    start = 0
    while start < len(edges):
        total = np.cumsum(sizes[index[edges[start] :]])
        stop = start + 1
        while stop < len(edges) and total[edges[stop] - edges[start] - 1] < INDEX_BYTES:
            stop += 1
        use = index[edges[start] : edges[stop] if stop < len(edges) else len(index)]
        start = stop
        offsets = np.r_[0, np.cumsum(sizes[use])]
        found = long_matches(np.frombuffer(b"".join(part[use]), np.uint8), offsets, np.unique(anchor[use], return_inverse=True)[1])
        hits = np.flatnonzero(found)
        if len(hits):
            text = np.searchsorted(offsets, hits, "right") - 1
            begins = np.r_[True, (text[1:] != text[:-1]) | (hits[1:] - hits[:-1] > LENGTH)]
            ends = np.r_[begins[1:], True]
            text, low, high = text[begins], hits[begins], hits[ends] + LENGTH
            once = times[use[text]] == 1
            none = pa.nulls(int(once.sum()), pa.int64())
            yield pa.record_batch(
                {"name": name[use[text]][once], "low": (low - offsets[text])[once], "high": (high - offsets[text])[once], "anchor": none, "string": none, "times": none}
            )


def _repeated_strings(strings: DataFrame) -> DataFrame:
    """``name, low, high``: stretches of the strings that occur more than once, where their surroundings occur once."""
    repeated = strings.groupBy("anchor", "string").agg(F.sum("times").alias("total")).where("total > 1")
    hits = strings.where("times = 1").join(repeated, ["anchor", "string"], "left_semi")
    # Starts that follow one another have the same distance to their rank.
    stretch = F.col("low") - F.row_number().over(Window.partitionBy("name").orderBy("low"))
    return hits.select("name", "low", "high", stretch.alias("stretch")).groupBy("name", "stretch").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("stretch")


def repeated_bytes(texts: DataFrame) -> DataFrame:
    """``doc_id, tie, spans``: stretches of repeated bytes in each text, which may overlap.

    Surroundings that occur twice are repeated as a whole, so only anchors
    that also have others need an index, with one copy of each.
    """
    broadcast = texts.sparkSession.sparkContext.broadcast

    def places(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = surroundings(batch["text"])
        rows = pa.array(found.text)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "tie": batch["tie"].take(rows),
                "start": found.start,
                "size": np.fromiter(map(len, found.parts), np.int64, len(found.parts)),
                "anchor": found.anchor.view(np.int64),
                "name": found.name.view(np.int64),
            }
        )

    # Stored, since anchors are looked up again once it is known which strings repeat.
    placed = materialize(map_batches(texts, places, "doc_id long, tie long, start long, size long, anchor long, name long"))
    named = placed.groupBy("anchor", "name").agg(F.min("tie").alias("tie"), F.count("*").alias("times"))
    per_anchor = named.groupBy("anchor").agg(F.count("*").alias("names"), F.min("times").alias("least"), F.max("times").alias("most"))
    named = materialize(named.join(per_anchor.where("names > 1 or most > 1"), "anchor"))
    mixed = named.where("names > 1 and least = 1").withColumn("crowded", F.col("names") > CROWD)
    picked = broadcast(sketch(mixed.select(F.col("name").bitwiseXOR(F.col("tie")).alias("pick")), "pick"))

    def contents(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = surroundings(batch["text"])
        use = np.flatnonzero(in_sketch(picked.value, found.name ^ batch["tie"].to_numpy()[found.text].view(np.uint64)))
        use = use[np.unique(found.name[use], return_index=True)[1]]
        parts = pa.array([bytes(found.parts[i]) for i in use], pa.binary())
        return pa.record_batch({"name": found.name[use].view(np.int64), "place": found.place[use], "part": parts})

    parts = map_batches(texts.select("tie", "text"), contents, "name long, place long, part binary").join(mixed.select("anchor", "name", "times", "crowded"), "name")
    # The surroundings of a crowded anchor are dealt out one by one.
    parts = parts.withColumn("together", F.when(F.col("crowded"), F.col("name")).otherwise(F.col("anchor")))
    found = materialize(over_runs(parts, "together", _index, "name long, low long, high long, anchor long, string long, times long"))
    found = found.where("string is null").select("name", "low", "high").union(_repeated_strings(found.where("string is not null")))
    whole = named.where("times > 1").select("name", F.lit(0).cast("long").alias("low"), F.lit(None).cast("long").alias("high")).distinct()
    found = materialize(found.union(whole))
    wanted = broadcast(sketch(found, "name"))

    def repeated(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(in_sketch(wanted.value, batch["name"].to_numpy().view(np.uint64))))

    spans = map_batches(placed.drop("anchor"), repeated, "doc_id long, tie long, start long, size long, name long").join(found, "name")
    span = F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.coalesce("high", "size")).alias("high"))
    return spans.groupBy("doc_id", "tie").agg(F.collect_set(span).alias("spans"))


def drop_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` for every row.

    ``kept`` are the bytes outside every string of 400 bytes that also starts
    elsewhere, and ``removed`` the number of bytes of each stretch left out.
    Rows with equal id and text are one document and equal in the result; their
    strings still count as repeated.  A null text counts as empty.
    """
    configure(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text).alias("tie"), text.alias("text"))
    repeated = materialize(repeated_bytes(texts)).toDF("_doc", "_tie", "spans")
    rows = texts.join(repeated, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("tie") == F.col("_tie")), "left")

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, removed, kept = [], [], []
        for text, spans in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()):
            merged: list[list[int]] = []
            for low, high in sorted((span["low"], span["high"]) for span in spans or ()):
                if merged and low <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], high)
                else:
                    merged.append([low, high])
            edges = [0, *(edge for span in merged for edge in span), len(text)]
            sizes.append(len(text))
            removed.append([high - low for low, high in merged])
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return pa.record_batch(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.int64())), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "removed", "kept"],
        )

    return map_batches(rows.select("doc_id", "text", "spans"), convert, "doc_id long, n_bytes long, removed array<long>, kept binary")
