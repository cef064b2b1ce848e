"""Which tokens of two tokenizers cover the same text.

``A`` is a byte-level tokenizer file, ``B`` a SentencePiece model.  Both split
the same bytes, a space and then the text, so their tokens meet as ranges of
one document.  Where a token of each ends at the same byte, the document is
cut; the tokens between two cuts form a group, and the two that end there are
linked.
"""

from __future__ import annotations

import json
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm import pieces, token_files
from starmill.llm.texts import collector_paused, id_and_text, map_batches

COMMA, BAR, SEMICOLON, LAST = range(4)
# Texts are aligned together up to about this many characters, and this many
# chunks of text are remembered on each side: a task works with both tokenizers.
SLICE_CHARS, KNOWN_CHUNKS = 1 << 20, 400_000
SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"


def byte_letters() -> dict[str, int]:
    """The character that byte-level token files write for each byte.

    Printable Latin-1 characters stand for themselves, all other bytes in
    ascending order for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [value for value in range(256) if value not in plain]
    return {chr(value): value for value in plain} | {chr(256 + place): value for place, value in enumerate(others)}


class Vocabularies(NamedTuple):
    """Bytes of every token of both sides by id, and decimal ids with what may follow them."""

    bytes_a: pa.LargeBinaryArray
    bytes_b: pa.LargeBinaryArray
    numbers: pa.LargeStringArray


@lru_cache(maxsize=2)
def vocabularies(file_a: str, file_b: str) -> Vocabularies:
    letters = byte_letters()
    with open(file_a, encoding="utf-8") as source:
        content = json.load(source)
    added = {token["id"]: token["content"].encode() for token in content["added_tokens"]}
    named = {i: bytes(map(letters.__getitem__, piece)) for piece, i in content["model"]["vocab"].items() if i not in added} | added
    model = pieces.encoder(file_b).model
    names = [model.id_to_piece(i) for i in range(len(model))]
    raw = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace(pieces.SPACE, " ").encode() for i, n in enumerate(names)]
    size = max(max(named) + 1, len(raw))
    return Vocabularies(
        pa.array([named.get(i, b"") for i in range(max(named) + 1)], pa.large_binary()),
        pa.array(raw, pa.large_binary()),
        pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(size)], pa.large_string()),
    )


class Tokens(NamedTuple):
    """Tokens of one side in a batch: id, document number, first byte and end byte."""

    id: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray


def joined(table: pa.Array, picks: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The picked values as one run of bytes, and where each begins and ends in it."""
    values = table.take(pa.array(picks))
    offsets = np.frombuffer(values.buffers()[1], np.int64)[: len(picks) + 1] if len(picks) else np.zeros(1, np.int64)
    return memoryview(values.buffers()[2] or b"").cast("B"), offsets


def overlaps(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all tokens of ``a`` and ``b`` that share bytes.

    Of two ranges that overlap, one starts inside the other: each start finds
    the token of the other side that covers it.
    """

    # Both sides split the same bytes, which are counted on from one document to the next.
    in_b = np.searchsorted(b.start, a.start, "right") - 1
    in_a = np.searchsorted(a.start, b.start, "right") - 1
    later = b.start != a.start[in_a]  # equal starts are found from both sides
    return np.r_[np.arange(len(a.id)), in_a[later]], np.r_[in_b, np.flatnonzero(later)]


@collector_paused()
def align_batch(texts: list[str], file_a: str, file_b: str) -> dict[str, pa.Array]:
    """Aligned tokens of each text, as columns; see ``align``."""
    tables = vocabularies(file_a, file_b)
    spaced = [" " + text if text else "" for text in texts]
    packed = [list(token_files.encoder(file_a, KNOWN_CHUNKS).encode(spaced)), pieces.encoder(file_b).encode(texts)]
    sides = []
    same = np.array([bool(text) for text in texts])
    for ids, table in zip(packed, (tables.bytes_a, tables.bytes_b)):
        tokens = np.frombuffer(b"".join(ids), "<i4")
        counts = np.array([len(part) // 4 for part in ids])
        data, offsets = joined(table, tokens)
        bounds = offsets[np.r_[0, np.cumsum(counts)]]
        same &= [data[low:high] == text.encode() for low, high, text in zip(bounds, bounds[1:], spaced)]
        sides.append((tokens, np.repeat(np.arange(len(texts)), counts), np.diff(offsets)))
    a, b = (
        Tokens(tokens[use], doc[use], ends - size[use], ends)
        for tokens, doc, size in sides
        for use in [same[doc]]
        for ends in [np.cumsum(size[use])]
    )
    left, right = overlaps(a, b)
    ending = np.flatnonzero(a.end[left] == b.end[right])
    ending = ending[np.argsort(left[ending])]
    left, right = left[ending], right[ending]
    count = lambda doc: np.bincount(doc, minlength=len(texts))
    links = count(a.doc[left])

    # All ids in the order of the report: those of A in a group, then those of B.
    a_before, b_before = np.r_[0, left + 1], np.r_[0, right + 1]
    place_a = np.arange(len(a.id)) + np.repeat(b_before[:-1], np.diff(a_before))
    place_b = np.arange(len(b.id)) + np.repeat(a_before[1:], np.diff(b_before))
    mark_a, mark_b = np.full(len(a.id), COMMA), np.full(len(b.id), COMMA)
    mark_a[left], mark_b[right] = BAR, SEMICOLON
    mark_b[np.cumsum(count(b.doc))[same] - 1] = LAST
    picks = np.empty(len(a.id) + len(b.id), np.int64)
    size = len(tables.numbers) // 4
    picks[place_a], picks[place_b] = a.id + mark_a * size, b.id + mark_b * size
    data, offsets = joined(tables.numbers, picks)
    bounds = offsets[np.r_[0, np.cumsum(count(a.doc) + count(b.doc))]]
    pairs = (a.id[left].astype("<i8") << 32 | b.id[right]).tobytes()
    ends = np.r_[0, 8 * np.cumsum(links)].tolist()
    return {
        "n_a": pa.array(count(a.doc)),
        "n_b": pa.array(count(b.doc)),
        "n_groups": pa.array(links),
        "groups": pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)).cast(pa.string()),
        "links": pa.array([pairs[low:high] for low, high in zip(ends, ends[1:])], pa.binary()),
    }


def align(docs: DataFrame, file_a: str, file_b: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups and links of every row of ``docs``.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of A, ids of B, next group.
    ``links`` holds the two ids that end each group, packed as little-endian
    64-bit integers with A's id in the upper half.  A text that is null or
    empty, or that one side doesn't give back byte for byte, has no tokens.  Rows repeat as they do in ``docs``; other columns are ignored.
    """

    def convert(batch: pa.RecordBatch) -> pa.Table:
        sizes = np.cumsum(pc.utf8_length(batch["text"]).to_numpy())
        cuts = np.flatnonzero(np.diff(sizes // SLICE_CHARS)) + 1
        parts = []
        for low, high in zip([0, *cuts], [*cuts, len(sizes)]):
            known = pieces.encoder(file_b).known
            if len(known) > KNOWN_CHUNKS:
                known.clear()
            part = batch.slice(low, high - low)
            parts.append(pa.table({"doc_id": part["doc_id"], **align_batch(part["text"].to_pylist(), file_a, file_b)}))
        return pa.concat_tables(parts)

    return map_batches(id_and_text(docs, id_column, text_column), convert, SCHEMA)


def pair_keys(batch: pa.RecordBatch) -> np.ndarray:
    """Both ids of each link of a batch as one number."""
    return np.frombuffer(b"".join(batch["links"].to_pylist()), "<i8")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair, n``: how many links of the corpus hold each pair of ids."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        pairs, n = np.unique(pair_keys(batch), return_counts=True)
        return pa.record_batch({"pair": pairs, "n": n})

    return map_batches(aligned.select("links"), count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame, *keep: str) -> DataFrame:
    """``n_best`` and ``count_sum`` of every row that ``align`` returned, and its columns in ``keep``.

    ``count_sum`` adds up the corpus-wide counts of a row's links; ``n_best``
    counts those whose pair no other pair with the same id of B exceeds.
    ``aligned`` is read twice and so should be stored.  The counts go to every
    task: tokens that end together end in the same bytes, so each token pairs
    with at most as many shorter ones as it has bytes, and the vocabularies
    alone bound the number of pairs.
    """
    pairs = count_pairs(aligned).toPandas().sort_values("pair")
    best = (pairs["n"] == pairs.groupby(pairs["pair"] & 0xFFFFFFFF)["n"].transform("max")).to_numpy(bool)
    known = aligned.sparkSession.sparkContext.broadcast((pairs["pair"].to_numpy(np.int64), pairs["n"].to_numpy(np.int64), best))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, counts, is_best = known.value
        found = np.searchsorted(keys, pair_keys(batch))
        bounds = np.r_[0, np.cumsum(batch["n_groups"].to_numpy())]
        within = lambda values: np.diff(np.r_[0, np.cumsum(values)][bounds])
        kept = {name: batch[name] for name in keep}
        return pa.record_batch({**kept, "n_best": pa.array(within(is_best[found]), pa.int64()), "count_sum": pa.array(within(counts[found]), pa.int64())})

    columns = aligned.select(*keep).schema.add("n_best", "long").add("count_sum", "long")
    return map_batches(aligned.select(*{*keep, "n_groups", "links"}), score, columns)
