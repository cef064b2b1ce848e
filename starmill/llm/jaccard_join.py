"""Link texts whose sets of word shingles have a Jaccard similarity of 0.85 or more.

Texts with equal sets are one node.  The shingles of a set are ordered, with
those that many texts share last, and only a first part is indexed: of two
similar sets, these parts have a known number of shingles in common.

The index lists are used twice.  First each set is compared with one
representative per list and block of similar sizes, which joins most groups
of near copies.  Sets that are joined already share their answers, so the
second time only pairs from different components are counted, and blocks of
a list that belong to one component are skipped as a whole.  Every pair that
the bound on common shingles allows is then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.graph import components
from starmill.llm.runs import in_sketch, over_runs, pairs_within, sketch
from starmill.llm.texts import buffer_of, configure, map_batches, mix, shingles, words
from starmill.session import materialize

SHINGLE_WORDS = 4
PERCENT = 85
# A shingle counts as frequent from this many texts on, as seen in batches
# that have it at least three times.  This only decides the order of shingles.
FREQUENT, SEEN = 32, 3


def sets_of(column: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text."""
    data, offsets = buffer_of(column)
    value, text, _ = shingles(words(data, offsets, lower=True), size)
    edges = np.searchsorted(text, np.arange(len(offsets)))
    return [np.unique(value[low:high]) for low, high in zip(edges, edges[1:])]


def node_of(own: np.ndarray) -> int:
    """A 64-bit name of a set, the same for equal sets."""
    return int(mix(mix(own ^ np.uint64(len(own))).sum(keepdims=True)).view(np.int64)[0])


def parities(own: np.ndarray) -> bytes:
    """512 bits, each the parity of the shingles that fall on it; two sets differ in at least as many shingles as bits."""
    return np.packbits(np.bincount((own >> np.uint64(20) & np.uint64(511)).astype(np.int64), minlength=512) & 1).tobytes()


def common(size: np.ndarray) -> np.ndarray:
    """Least number of indexed shingles that two similar sets have in common, by the smaller."""
    return np.maximum(1, size // 20)


def _measure(batch: pa.RecordBatch, size: int) -> pa.Table:
    """A row for each text, and one for each shingle that several texts of the batch have."""
    sets = sets_of(batch["text"], size)
    texts = pa.table(
        {
            "doc_id": batch["doc_id"],
            "tie": batch["tie"],
            "node": pa.array([node_of(own) if len(own) else None for own in sets], pa.int64()),
            "size": pa.array(map(len, sets), pa.int64()),
            "parity": pa.array(map(parities, sets), pa.binary()),
        }
    )
    value, count = np.unique(np.concatenate(sets), return_counts=True)
    often = count >= SEEN
    return pa.concat_tables(
        [texts, pa.table({"shingle": value[often].view(np.int64), "texts": count[often].astype(np.int64)})], promote_options="default"
    )


def _lists(rows: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Index lists of two or more sets."""
    order = np.lexsort((rows["node"], rows["shingle"]))
    shingle, node, size = (rows[name][order] for name in ("shingle", "node", "size"))
    once = np.r_[True, (shingle[1:] != shingle[:-1]) | (node[1:] != node[:-1])]
    shingle, node, size = shingle[once], node[once], size[once]
    again = shingle[1:] == shingle[:-1]
    keep = np.r_[False, again] | np.r_[again, False]
    if keep.any():
        yield pa.record_batch({"shingle": shingle[keep], "node": node[keep], "size": size[keep]})


def _representatives(rows: dict[str, np.ndarray], percent: int) -> Iterator[pa.RecordBatch]:
    """The set with which each set of a list is compared first.

    It is the one of similar size with the fewest shingles of its own: of a
    text and its many altered copies, that is the text.
    """
    block = (np.log(rows["size"]) / -np.log(percent / 100)).astype(np.int64)
    order = np.lexsort((rows["node"], rows["own"], block, rows["shingle"]))
    shingle, node, size, block = (x[order] for x in (rows["shingle"], rows["node"], rows["size"], block))
    heads = np.flatnonzero(np.r_[True, (shingle[1:] != shingle[:-1]) | (block[1:] != block[:-1])])
    head = np.repeat(heads, np.diff(np.r_[heads, len(shingle)]))
    # The head of a block is compared with that of the block before.
    head[heads[1:]] = heads[:-1]
    fits = (shingle[head] == shingle) & (node[head] != node) & (100 * np.minimum(size, size[head]) >= percent * np.maximum(size, size[head]))
    if fits.any():
        yield pa.record_batch({"a": node[fits], "b": node[head][fits], "least": common(np.minimum(size, size[head])[fits])})


def _across(rows: dict[str, np.ndarray], percent: int) -> Iterator[pa.RecordBatch]:
    """How many lists each pair of sets from different components shares."""
    order = np.lexsort((rows["component"], rows["shingle"]))
    shingle, group, node, size = (rows[name][order] for name in ("shingle", "component", "node", "size"))
    parity = np.frombuffer(b"".join(rows["parity"][order]), np.uint64).reshape(-1, 8)
    for left, right in pairs_within(shingle, group, block=1 << 19):
        fits = 100 * np.minimum(size[left], size[right]) >= percent * np.maximum(size[left], size[right])
        left, right = left[fits], right[fits]
        # Similar sets share percent / (100 + percent) of their joint size.
        differ = np.bitwise_count(parity[left] ^ parity[right]).sum(1, dtype=np.int64)
        fits = differ * (100 + percent) <= (100 - percent) * (size[left] + size[right])
        left, right = left[fits], right[fits]
        if len(left):
            pairs = np.c_[np.minimum(node[left], node[right]), np.maximum(node[left], node[right])]
            least = common(np.minimum(size[left], size[right]))
            order = np.lexsort((pairs[:, 1], pairs[:, 0]))
            pairs = pairs[order]
            starts = np.flatnonzero(np.r_[True, (pairs[1:] != pairs[:-1]).any(1)])
            yield pa.record_batch(
                {"a": pairs[starts, 0], "b": pairs[starts, 1], "lists": np.diff(np.r_[starts, len(pairs)]), "least": least[order][starts]}
            )


def similar(pairs: DataFrame, texts: DataFrame, measured: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of nodes whose sets are similar, compared exactly."""
    pairs = materialize(pairs.select("a", "b"))
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ties = measured.join(nodes, "node").groupBy("node").agg(F.min("tie").alias("tie"))
    wanted = texts.sparkSession.sparkContext.broadcast(sketch(ties, "tie"))

    def contents(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch = batch.filter(pa.array(in_sketch(wanted.value, batch["tie"].to_numpy())))
        sets = [own for own in sets_of(batch["text"], size) if len(own)] if batch.num_rows else []
        return pa.record_batch({"node": pa.array(map(node_of, sets), pa.int64()), "own": pa.array([own.tobytes() for own in sets], pa.binary())})

    sets = map_batches(texts.select("tie", "text"), contents, "node long, own binary").join(nodes, "node", "left_semi")
    sets = materialize(sets.groupBy("node").agg(F.first("own").alias("own")))

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        close = []
        for a, b in zip(batch["own_a"].to_pylist(), batch["own_b"].to_pylist()):
            both = np.sort(np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)]))
            shared = int((both[1:] == both[:-1]).sum())
            close.append(100 * shared >= percent * (len(both) - shared))
        return batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    both = pairs.join(sets.toDF("a", "own_a"), "a").join(sets.toDF("b", "own_b"), "b")
    return materialize(map_batches(both, compare, "a long, b long"))


def link(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """``doc_id, tie, n_shingles, component_id, component`` for every row.

    ``tie`` is a hash of the text, ``component`` names the texts that links
    connect, and ``component_id`` is their least id, the row's own included.  A null text, or one without
    words, has no shingles and is linked with nothing; one with fewer than
    ``size`` words has its whole sequence as its only shingle.
    """
    configure(docs.sparkSession)
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text_column).alias("tie"), F.coalesce(text_column, F.lit("")).alias("text")
    )
    found = materialize(map_batches(texts, lambda batch: _measure(batch, size), "doc_id long, tie long, node long, size long, parity binary, shingle long, texts long"))
    measured = found.where("size is not null").select("doc_id", "tie", "node", "size")
    frequent = found.where("shingle is not null").groupBy("shingle").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= FREQUENT)
    late = texts.sparkSession.sparkContext.broadcast(sketch(frequent, "shingle"))

    def postings(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = {node_of(own): own for own in sets_of(batch["text"], size) if len(own)}
        sizes = np.array([len(own) for own in sets.values()], np.int64)
        counts = sizes - -(-percent * sizes // 100) + common(sizes)
        parts = []
        for own, count in zip(sets.values(), counts):
            often = in_sketch(late.value, own)
            rare = own[~often]
            parts.append(rare[:count] if len(rare) >= count else np.concatenate([rare, own[often][: count - len(rare)]]))
        counts = np.array([len(part) for part in parts], np.int64)
        shingle = np.concatenate(parts) if parts else np.empty(0, np.uint64)
        nodes = np.array(list(sets), np.int64)
        return pa.record_batch({"shingle": shingle.view(np.int64), "node": np.repeat(nodes, counts), "size": np.repeat(sizes, counts)})

    index = map_batches(texts.select("text"), postings, "shingle long, node long, size long")
    lists = materialize(over_runs(index, "shingle", _lists, "shingle long, node long, size long"))
    indexed = F.col("size") - F.ceil(F.col("size") * percent / 100) + F.greatest(F.floor(F.col("size") / 20), F.lit(1))
    own = lists.groupBy("node").agg((F.max(indexed) - F.count("*")).alias("own"))
    starts = over_runs(lists.join(own, "node"), "shingle", lambda rows: _representatives(rows, percent), "a long, b long, least long")
    # Half the bound finds most links early; the second use of the lists finds all others.
    starts = starts.groupBy("a", "b").agg(F.count("*").alias("lists"), F.max("least").alias("least")).where("2 * lists >= least")
    links = similar(starts, texts, measured, size, percent)

    joined = components(links)
    rows = lists.select("shingle", "node", "size").join(joined, "node", "left")
    parity = found.where("size is not null").groupBy("node").agg(F.first("parity").alias("parity"))
    rows = rows.join(parity, "node").select("shingle", "node", "size", F.coalesce("component", "node").alias("component"), "parity")
    across = over_runs(rows, "shingle", lambda rows: _across(rows, percent), "a long, b long, lists long, least long")
    across = across.groupBy("a", "b").agg(F.sum("lists").alias("lists"), F.max("least").alias("least")).where("lists >= least")
    links = links.union(similar(across, texts, measured, size, percent))

    named = measured.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = materialize(named.drop("node"))
    least_id = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("texts"))
    return named.join(least_id.where("texts > 1"), "component", "left").select(
        "doc_id", "tie", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "component"
    )


def keep_first(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of linked texts, the one with the least id, with all its columns.

    Rows that repeat an id and text count once.  Texts without words stay.
    """
    linked = link(docs, id_column, text_column, size, percent)
    first = linked.where("component is not null").groupBy("component").agg(F.min(F.struct("doc_id", "tie")).alias("first"))
    others = linked.join(first, "component").where(F.struct("doc_id", "tie") != F.col("first")).select(F.col("doc_id").alias("_other"), F.col("tie").alias("_other_tie"))
    rows = docs.withColumns({"_doc": F.col(id_column).cast("long"), "_tie": F.xxhash64(text_column)})
    same = F.col("_doc").eqNullSafe(F.col("_other")) & (F.col("_tie") == F.col("_other_tie"))
    return rows.join(others.distinct(), same, "left_anti").dropDuplicates(["_doc", "_tie"]).drop("_doc", "_tie")
