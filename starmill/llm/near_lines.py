"""Remove lines that repeat an earlier line with at most two edits, or exactly if they are short.

If two lines differ by at most two edits, one of three segments of the
shorter line occurs unchanged in the longer one, near its own place.  Lines
are therefore brought together by the hashes of their segments and of the few
substrings that can match a segment of a line of their length or up to two
bytes less.  Pairs are then verified with a bit-parallel edit distance that
only looks at the band of cells that two edits can reach.

A line is removed as soon as one earlier line is near.  Where many lines share
a segment, each is first compared with the earliest of them alone; only lines
that this doesn't settle are compared with all others.

Lengths and edits are counted in UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.llm.runs import in_sketch, over_runs, pairs_within, sketch
from starmill.llm.texts import HASH_BYTES, buffer_of, configure, hash_between, hash_runs, map_batches, mix, running_hash
from starmill.session import materialize

EDITS = 2
# In shorter lines two edits can change what is said, so only exact repeats count.
LEAST_BYTES = 32
# Short lines of fewer words are headings, list items and the like, and stay.
LEAST_WORDS = 3
# If more lines share a segment, they are first compared with the earliest alone.
CROWD = 16


def lines_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of a text column, and text number, start and end of each of its lines."""
    data, offsets = buffer_of(column)
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.r_[offsets[:-1], breaks + 1], kind="stable")
    end = np.sort(np.r_[offsets[1:], breaks], kind="stable")
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(breaks, offsets)) + 1)
    return data, text, start, end


def comparable(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Numbers of the lines that are long or have several words, which white space separates."""
    solid = (data != 32) & ((data < 9) | (data > 13))
    begins = np.flatnonzero(solid[1:] & ~solid[:-1]) + 1
    words = np.searchsorted(begins, end) - np.searchsorted(begins, start, "right")
    filled = np.flatnonzero(end > start)
    words[filled] += solid[start[filled]]
    return np.flatnonzero((end - start >= LEAST_BYTES) | ((end > start) & (words >= LEAST_WORDS)))


def _spans(size: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Shortfall, segment number, and start and length of each substring that can match that segment.

    The first for a shortfall of 0 and each segment is the segment itself.
    """
    parts = EDITS + 1
    for less in range(EDITS + 1):
        short = size - less
        for part in range(parts):
            base, longer = short // parts, short % parts
            start = part * base + np.maximum(0, part - (parts - longer))
            length = base + (part >= parts - longer)
            low = max(-part, less - (parts - 1 - part))
            high = min(part, less + (parts - 1 - part))
            for shift in sorted(range(low, high + 1), key=abs):
                yield less, part, start + shift, length


def segment_keys(batch: pa.RecordBatch) -> pa.Table:
    """For each distinct long line: keys of its segments (``own``) and of its matching substrings, and a document that has it."""
    data, text, start, end = lines_of(batch["text"])
    use = end - start >= LEAST_BYTES
    start, end, doc = start[use], end[use], batch["doc_id"].fill_null(0).to_numpy()[text[use]]
    tables, first = [], 0
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(end, start[first] + HASH_BYTES, "right")))
        low = start[first]
        part = data[low : end[last - 1]]
        begin, stop = start[first:last] - low, end[first:last] - low
        terms = running_hash(part)
        line, once = np.unique(hash_between(terms, begin, stop), return_index=True)
        begin, size, docs = begin[once], (stop - begin)[once], doc[first:last][once]
        marks = np.zeros(len(line), np.uint64)
        flags = np.left_shift(np.uint64(1), part.astype(np.uint64) & np.uint64(63))
        edges = np.c_[begin, begin + size].ravel()
        marks = np.bitwise_xor.reduceat(np.r_[flags, np.uint64(0)], edges)[::2]
        seen = set()
        for less, number, at, length in _spans(size):
            key = mix(hash_between(terms, begin + at, begin + at + length) + ((size - less) * 8 + number).astype(np.uint64))
            own = less == 0 and number not in seen
            seen.add(number)
            tables.append(
                pa.table({"key": key.view(np.int64), "line": line.view(np.int64), "marks": marks.view(np.int64), "own": np.full(len(key), own), "doc": docs})
            )
        first = last
    return pa.concat_tables(tables) if tables else pa.table({n: pa.array([], t) for n, t in (("key", pa.int64()), ("line", pa.int64()), ("marks", pa.int64()), ("own", pa.bool_()), ("doc", pa.int64()))})


def _could_be_near(rows: dict[str, np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pairs whose shared key is a segment of one of them, and whose byte parities two edits can explain."""
    own, marks, line = rows["own"], rows["marks"], rows["line"]
    close = (own[left] | own[right]) & (np.bitwise_count(marks[left] ^ marks[right]) <= 2 * EDITS)
    return np.unique(np.c_[line[left[close]], line[right[close]]], axis=0)


def _sorted_groups(rows: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Rows of keys that different lines share, in order of key and line, with each row's group and that group's lines."""
    order = np.lexsort((rows["own"], rows["line"], rows["key"]))
    rows = {name: values[order] for name, values in rows.items()}
    new_key = np.r_[True, rows["key"][1:] != rows["key"][:-1]][: len(order)]
    new_line = new_key | np.r_[True, rows["line"][1:] != rows["line"][:-1]][: len(order)]
    once = new_line | np.r_[True, rows["own"][1:] != rows["own"][:-1]][: len(order)]
    group = np.cumsum(new_key) - 1
    lines = np.bincount(group, new_line).astype(np.int64)
    keep = once & (lines[group] > 1)
    return {name: values[keep] for name, values in rows.items()}, group[keep], lines[group[keep]]


def _candidates(rows: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Pairs of lines that may be near, and the rows of crowded keys, which have no ``b``.

    Of a crowded key, only pairs with the earliest line are returned.
    """
    rows, group, lines = _sorted_groups(rows)
    crowded = lines > CROWD
    few = {name: values[~crowded] for name, values in rows.items()}
    found = [_could_be_near(few, left, right) for left, right in pairs_within(few["key"], few["line"])]
    many = {name: values[crowded] for name, values in rows.items()}
    if crowded.any():
        by_doc = np.lexsort((many["own"] == 0, many["line"], many["doc"], group[crowded]))
        starts = np.flatnonzero(np.diff(group[crowded], prepend=-1))
        earliest = np.repeat(by_doc[starts], np.diff(np.r_[starts, len(by_doc)]))
        others = np.flatnonzero(many["line"] != many["line"][earliest])
        found.append(_could_be_near(many, earliest[others], others))
    for pairs in found:
        if len(pairs):
            none = pa.nulls(len(pairs), pa.int64())
            yield pa.record_batch({"a": pairs[:, 0], "b": pairs[:, 1], "key": none, "marks": none, "own": none.cast(pa.bool_())})
    if crowded.any():
        yield pa.record_batch(
            {"a": many["line"], "b": pa.nulls(len(many["line"]), pa.int64()), "key": many["key"], "marks": many["marks"], "own": many["own"].astype(bool)}
        )


def _open_pairs(rows: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Pairs of crowded keys that may be near and of which at least one line isn't settled."""
    rows, _, _ = _sorted_groups(rows)
    for left, right in pairs_within(rows["key"], rows["line"]):
        use = rows["open"][left].astype(bool) | rows["open"][right].astype(bool)
        pairs = _could_be_near(rows, left[use], right[use])
        if len(pairs):
            yield pa.record_batch({"a": pairs[:, 0], "b": pairs[:, 1]})


def within_edits(a: bytes, b: bytes, limit: int = EDITS) -> bool:
    """Whether two strings differ by at most ``limit`` edits.

    The bits of one number hold the differences between the cells of the band
    around the diagonal, which moves down one row with every column.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > limit:
        return False
    same = 0
    while same + 32 <= len(b) and a[same : same + 32] == b[same : same + 32]:
        same += 32
    a, b = a[same:], b[same:]
    places: dict[int, int] = {}
    for row, byte in enumerate(a):
        places[byte] = places.get(byte, 0) | 1 << row + limit
    full = (1 << 2 * limit + 1) - 1
    distance = len(a) - len(b)
    final = 1 << distance + limit
    # Above the first row the cells grow upwards, below it downwards.
    up, down = (full >> limit + 1) << limit + 1, full >> limit
    for column, byte in enumerate(b):
        up, down = up >> 1 | 1 << 2 * limit, down >> 1
        equal = places.get(byte, 0) >> column & full
        diagonal = (((equal & up) + up ^ up) | equal | down) & full
        distance += not diagonal & final
        if distance > limit:
            return False
        right = (down | ~(diagonal | up)) << 1 | 1
        left = (diagonal & up) << 1
        up, down = (left | ~(diagonal | right)) & full, diagonal & right & full
    return True


def later_lines(texts: DataFrame, firsts: DataFrame) -> DataFrame:
    """``line``: hashes of the long lines that are near an earlier one, by the ``first`` place of each."""
    keys = map_batches(texts.select("doc_id", "text"), segment_keys, "key long, line long, marks long, own boolean, doc long")
    found = materialize(over_runs(keys, "key", _candidates, "a long, b long, key long, marks long, own boolean"))
    lines = found.select(F.explode(F.array("a", "b")).alias("line")).where("line is not null")
    wanted = texts.sparkSession.sparkContext.broadcast(sketch(lines, "line"))

    def contents(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, _, start, end = lines_of(batch["text"])
        hashes = line_hashes(data, start, end)
        use = np.flatnonzero((end - start >= LEAST_BYTES) & in_sketch(wanted.value, hashes))
        use = use[np.unique(hashes[use], return_index=True)[1]]
        return pa.record_batch({"line": hashes[use].view(np.int64), "content": pa.array([data[start[i] : end[i]].tobytes() for i in use], pa.binary())})

    known = map_batches(texts.select("text"), contents, "line long, content binary").join(lines.distinct(), "line", "left_semi")
    known = known.groupBy("line").agg(F.first("content").alias("content"))
    known = materialize(known.join(firsts.select("line", "first"), "line"))

    def verify(batch: pa.RecordBatch) -> pa.RecordBatch:
        close = [within_edits(a, b) for a, b in zip(batch["content_a"].to_pylist(), batch["content_b"].to_pylist())]
        return batch.select(["line"]).filter(pa.array(close, pa.bool_()))

    def later(pairs: DataFrame) -> DataFrame:
        both = pairs.select("a", "b").distinct().join(known.toDF("a", "content_a", "first_a"), "a").join(known.toDF("b", "content_b", "first_b"), "b")
        line = F.when(F.col("first_a") < F.col("first_b"), F.col("b")).otherwise(F.col("a")).alias("line")
        return map_batches(both.select(line, "content_a", "content_b"), verify, "line long").distinct()

    settled = materialize(later(found.where("b is not null")))
    crowd = found.where("b is null").select("key", F.col("a").alias("line"), "marks", "own")
    crowd = crowd.join(settled.withColumn("settled", F.lit(True)), "line", "left").withColumn("open", F.col("settled").isNull()).drop("settled")
    return settled.union(later(over_runs(crowd, "key", _open_pairs, "a long, b long"))).distinct()


def line_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of every line, in bounded memory."""
    hashes, first = np.empty(len(start), np.uint64), 0
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(end, start[first] + HASH_BYTES, "right")))
        low = start[first]
        hashes[first:last] = hash_runs(data[low : end[last - 1]], start[first:last] - low, end[first:last] - low)
        first = last
    return hashes


def repeated_lines(texts: DataFrame) -> DataFrame:
    """``doc_id, tie, numbers``: the lines of each text that repeat an earlier one.

    ``texts`` has ``doc_id``, ``tie`` (a hash of the text) and ``text``.
    Lines are ordered by ``doc_id``, ``tie`` and place.
    """

    def places(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, text, start, end = lines_of(batch["text"])
        number = np.arange(len(text)) - np.searchsorted(text, text)
        use = comparable(data, start, end)
        rows = pa.array(text[use])
        return pa.record_batch(
            [batch["doc_id"].take(rows), batch["tie"].take(rows), pa.array(number[use]), pa.array(line_hashes(data, start, end)[use].view(np.int64))],
            ["doc_id", "tie", "number", "line"],
        )

    lines = materialize(map_batches(texts, places, "doc_id long, tie long, number long, line long"))
    place = F.struct("doc_id", "tie", "number")
    firsts = lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("count"))
    known = firsts.join(later_lines(texts, firsts).withColumn("near", F.lit(True)), "line", "left").where("count > 1 or near")
    repeated = lines.join(known, "line").where(F.col("near") | (place != F.col("first")))
    return repeated.groupBy("doc_id", "tie").agg(F.collect_set("number").alias("numbers"))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without repeated lines, with ``_lines`` and ``_removed`` counted per row.

    The first line of its kind stays, in the order of ``id_column`` and, for
    equal ids, of a hash of the text; rows with equal id and text are one
    document.  Of lines of under 32 bytes, only exact repeats of three or more
    words are removed.  A null text stays null.
    """
    configure(docs.sparkSession)
    names = docs.columns
    keys = {"_doc": F.col(id_column).cast("long"), "_tie": F.xxhash64(text_column)}
    texts = docs.select(keys["_doc"].alias("doc_id"), keys["_tie"].alias("tie"), F.coalesce(text_column, F.lit("")).alias("text"))
    repeated = materialize(repeated_lines(texts)).toDF("_doc", "_tie", "_numbers")
    rows = docs.withColumns(keys).alias("d")
    same = F.col("d._doc").eqNullSafe(F.col("r._doc")) & (F.col("d._tie") == F.col("r._tie"))
    rows = rows.join(repeated.alias("r"), same, "left").select(*[F.col(f"d.`{name}`") for name in names], "_numbers")

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, counts, removed = [], [], []
        for text, numbers in zip(batch[text_column].to_pylist(), batch["_numbers"].to_pylist()):
            lines = (text or "").split("\n")
            if numbers:
                numbers = set(numbers)
                text = "\n".join(line for number, line in enumerate(lines) if number not in numbers)
            texts.append(text)
            counts.append(len(lines) if lines != [""] else 0)
            removed.append(len(numbers or ()))
        columns = [pa.array(texts, batch.schema.field(name).type) if name == text_column else batch[name] for name in names]
        return pa.record_batch([*columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], [*names, "_lines", "_removed"])

    return map_batches(rows, convert, StructType(list(docs.schema)).add("_lines", "long").add("_removed", "long"))
