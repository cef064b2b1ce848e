"""Token ids in binary files from which single documents can be read.

A file is a series of independent zstandard frames, one per document, then a
skippable frame with the document ids, then a seek table in the layout of the
zstandard seekable format: for each frame its compressed size, its size and
the low 32 bits of the XXH64 checksum of its contents, all little-endian.
Any zstandard decoder reads such a file; a reader that knows the table
decompresses only the documents it wants.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starmill.llm.texts import buffer_of, collector_paused, configure, id_and_text

SKIPPABLE, SEEK_FRAME, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FRAME_BYTES = 1 << 30  # sizes in the table have 32 bits; a longer document goes on in the next frame

# Words of letters up to U+024F, which the split pattern of the tokenizer file leaves whole.
WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
KNOWN_CHUNKS = 900_000

_CODES = np.arange(256)
_IS_SPACE = np.isin(_CODES, list(b" \n\t\r"))
_IS_POINT = np.isin(_CODES, list(b".,!?;:|"))
_IS_VISIBLE = (_CODES > 0x20) & (_CODES < 0x7F)
_IS_LETTER = np.isin(_CODES | 0x20, list(b"abcdefghijklmnopqrstuvwxyz")) & _IS_VISIBLE
# White space of several bytes, as numbers.
_WIDE_SPACES = [
    int.from_bytes(chr(code).encode())
    for code in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
]


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First byte of each chunk of the texts, which can be encoded one by one.

    No token goes on from anything else to white space, nor from a letter to
    punctuation, so texts are cut there.
    """
    space, point = _IS_SPACE[data[1:]], _IS_POINT[data[1:]]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = _IS_VISIBLE[data[:-1]] & space | _IS_LETTER[data[:-1]] & point
    # Places after a character of several bytes, by its last two and three.
    wide = np.flatnonzero((data[:-1] >= 0x80) & (space | point))
    two = data[wide - 1].astype(np.int64) << 8 | data[wide]
    three = data[wide - 2].astype(np.int64) << 16 | two
    letter = (two >= 0xC380) & (two < 0xC990) & (two != 0xC397) & (two != 0xC3B7)
    cut[wide + 1] = np.where(space[wide], ~np.isin(two, _WIDE_SPACES) & ~np.isin(three, _WIDE_SPACES), letter)
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


class ChunkEncoder:
    """Encodes texts with a byte-level tokenizer file and remembers the ids of short chunks."""

    def __init__(self, path: str, limit: int = KNOWN_CHUNKS) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the executor's other cores have tasks of their own
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        written = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {ord(c): written(c)[0][0] for c in map(chr, range(0x250)) if c == " " or WORD.fullmatch(c)}
        self.known: dict[str, bytes] = {}
        self.limit = limit

    def _learn(self, parts: list[str]) -> None:
        """Encode new chunks.  Single words need no splitting, only the tokenizer's model, which is faster alone."""
        tokenize = self.tokenizer.model.tokenize
        others = []
        for part in parts:
            if WORD.fullmatch(part):
                self.known[part] = array("I", [token.id for token in tokenize(part.translate(self.letters))]).tobytes()
            else:
                others.append(part)
        found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.known.update((part, array("I", whole.ids).tobytes()) for part, whole in zip(others, found))

    @collector_paused()
    def _ids(self, parts: list[str]) -> list[bytes]:
        """Packed ids of different chunks."""
        if len(self.known) > self.limit:
            # What this batch uses again is frequent, and stays known.
            self.known = {part: self.known[part] for part in parts if part in self.known}
        new = [part for part in parts if part not in self.known]
        self._learn(new)
        ids = [self.known[part] for part in parts]
        for part in new:
            if len(part) > 100:
                del self.known[part]
        return ids

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Packed ids of each text, as the tokenizer gives them for the whole text."""
        data, offsets = buffer_of(pa.array(texts, pa.large_string()))
        starts = chunk_starts(data, offsets)
        buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(pa.large_string(), len(starts), buffers).dictionary_encode()
        ids, ends = buffer_of(pa.array(self._ids(chunks.dictionary.to_pylist()), pa.large_binary()).take(chunks.indices))
        bounds = ends[np.searchsorted(starts, offsets)]
        for low, high in zip(bounds, bounds[1:]):
            yield ids[low:high].tobytes()


def _uri(folder: str) -> str:
    """``file:/x`` as ``file:///x``, which is the form Arrow reads."""
    return re.sub(r"^(\w+):/(?!/)", r"\1:///", folder)


@lru_cache(maxsize=2)
def encoder(path: str, limit: int = KNOWN_CHUNKS) -> ChunkEncoder:
    return ChunkEncoder(path, limit)


def write_file(out, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write one file of ``(doc_id, packed ids)``; returns its documents and ids."""
    compress = zstandard.ZstdCompressor(level=3).compress
    entries, ids, tokens = [], [], 0
    for doc_id, packed in documents:
        for start in range(0, max(1, len(packed)), FRAME_BYTES):
            part = packed[start : start + FRAME_BYTES]
            frame = compress(part)
            out.write(frame)
            entries.append((len(frame), len(part), xxhash.xxh64_intdigest(part) & 0xFFFFFFFF))
            ids.append((doc_id or 0, (doc_id is None) + 2 * (start > 0)))
        tokens += len(packed) // 4
    names = zstandard.ZstdCompressor().compress(np.array(ids, "<i8").tobytes())
    out.write(struct.pack("<II", SKIPPABLE, len(names)) + names)
    entries.append((len(names) + 8, 0, 0))
    table = np.array(entries, ENTRY).tobytes()
    out.write(struct.pack("<II", SEEK_FRAME, len(table) + 9) + table + struct.pack("<IBI", len(entries), 0x80, SEEKABLE))
    return sum(flag < 2 for _, flag in ids), tokens


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, source) -> None:
        self.source = source
        end = source.size()
        count, flags, magic = struct.unpack("<IBI", source.read_at(9, end - 9))
        if magic != SEEKABLE or flags != 0x80:
            raise ValueError("no seek table at the end of the file")
        self.entries = np.frombuffer(source.read_at(count * ENTRY.itemsize, end - 9 - count * ENTRY.itemsize), ENTRY)
        self.starts = np.r_[0, np.cumsum(self.entries["packed"], dtype=np.int64)]
        names = source.read_at(int(self.entries["packed"][-1]) - 8, int(self.starts[-2]) + 8)
        found = np.frombuffer(zstandard.ZstdDecompressor().decompress(names), "<i8").reshape(-1, 2)
        self.doc_ids, self.flags = found[:, 0], found[:, 1]

    def frame(self, number: int) -> bytes:
        """Contents of one frame, checked against its checksum."""
        packed = self.source.read_at(int(self.entries["packed"][number]), int(self.starts[number]))
        part = zstandard.ZstdDecompressor().decompress(packed, max_output_size=max(1, int(self.entries["size"][number])))
        if xxhash.xxh64_intdigest(part) & 0xFFFFFFFF != self.entries["checksum"][number]:
            raise ValueError(f"frame {number} is damaged")
        return part

    def __iter__(self) -> Iterator[tuple[int | None, bytes]]:
        firsts = np.r_[np.flatnonzero(self.flags < 2), len(self.flags)]
        for first, end in zip(firsts, firsts[1:]):
            yield None if self.flags[first] & 1 else int(self.doc_ids[first]), b"".join(map(self.frame, range(first, end)))

    def read(self, doc_id: int) -> list[bytes]:
        """Ids of every document with this id, decompressing no other."""
        firsts = np.flatnonzero((self.doc_ids == doc_id) & (self.flags == 0))
        ends = np.r_[np.flatnonzero(self.flags < 2), len(self.flags)]
        return [b"".join(map(self.frame, range(first, ends[np.searchsorted(ends, first, "right")]))) for first in firsts]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> list[tuple[str, int, int]]:
    """Encode all texts and write them in ascending id order, one file per partition.

    Returns path, documents and ids of each file in order.  Each document
    ends with ``end_id``; a null or empty text has only that.  Rows with a
    null id come first, rows with one id are ordered by a hash of their text.
    ``folder`` is storage that all executors reach, as a path or URI.  A task
    that runs again writes a new file, and only the files returned here count.
    """
    spark = configure(docs.sparkSession)
    rows = id_and_text(docs, id_column, text_column).withColumn("tie", F.xxhash64("text"))
    rows = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    end = struct.pack("<I", end_id)
    where = _uri(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pafs.FileSystem.from_uri(where)
        store.create_dir(path, recursive=True)
        name = f"{path}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.ids.zst"
        encode = encoder(tokenizer_file).encode
        documents = (
            (doc_id, ids + end)
            for batch in batches
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist()))
        )
        with store.open_output_stream(name, compression=None) as out:
            count, tokens = write_file(out, documents)
        yield pa.record_batch([[TaskContext.get().partitionId()], [name], [count], [tokens]], ["part", "path", "documents", "ids"])

    written = rows.mapInArrow(write, "part long, path string, documents long, ids long").collect()
    return [(row["path"], row["documents"], row["ids"]) for row in sorted(written) if row["documents"]]


def read_token_files(spark: SparkSession, folder: str, files: list[tuple[str, int, int]]) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the files alone.

    ``start`` counts the ids of all documents before it, over all files.
    """
    configure(spark)
    where = _uri(folder)
    starts = np.r_[0, np.cumsum([ids for *_, ids in files], dtype=np.int64)]
    listed = spark.createDataFrame([(path, int(start)) for (path, *_), start in zip(files, starts)], "path string, start long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = pafs.FileSystem.from_uri(where)
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                rows = []
                with store.open_input_file(path) as source:
                    for doc_id, packed in TokenFile(source):
                        rows.append((doc_id, start, len(packed) // 4, zlib.crc32(packed)))
                        start += len(packed) // 4
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return listed.repartition(max(1, len(files))).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
