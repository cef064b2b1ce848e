"""Byte-level BPE: text to token ids and back, with a local rank file.

Ids travel as packed little-endian unsigned 32-bit integers in a binary
column, so digests, lengths and storage need no Python.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from starmill.llm.texts import id_and_text, map_batches

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longer texts are encoded in pieces of about this many characters.
PIECE_CHARS = 1 << 16
# Every match of PATTERN ends at these places: before a space or line break
# that follows no white space, and between a letter and punctuation.
SAFE_CUT = regex.compile(r"(?<=\S)(?=[ \n])|(?<=\p{L})(?=\p{P})")
# The library's pattern matcher runs out of stack on white space this long.
LONG_SPACE = regex.compile(r"\p{White_Space}{20000,}")


@lru_cache(maxsize=4)
def load(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file; each Python worker reads the file once."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str) -> Iterator[str]:
    """Cut a long text where no match of the split pattern crosses."""
    start = 0
    while len(text) - start > 2 * PIECE_CHARS:
        cut = SAFE_CUT.search(text, start + PIECE_CHARS)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of one text of any length, as if encoded at once."""
    if len(text) <= 20000:
        return encoding.encode_ordinary(text)
    ids: list[int] = []
    start = 0
    for space in LONG_SPACE.finditer(text):
        # The pattern leaves the last white space to the word that follows.
        end = space.end() - (space.end() < len(text))
        for piece in pieces(text[start : space.start()]):
            ids += encoding.encode_ordinary(piece)
        ids += encoding._encode_single_piece(text[space.start() : end])
        start = end
    for piece in pieces(text[start:]):
        ids += encoding.encode_ordinary(piece)
    return ids


def encode(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, token_ids`` for every row; ids are packed in a binary column.

    A null or empty text has no ids.  Rows repeat as they do in ``docs``, a
    null id stays null, and other columns are ignored.
    """

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoding = load(rank_file)
        ids = [np.array(encode_text(encoding, text), "<u4").tobytes() for text in batch["text"].to_pylist()]
        return pa.record_batch({"doc_id": batch["doc_id"], "token_ids": pa.array(ids, pa.binary())})

    return map_batches(id_and_text(docs, id_column, text_column), convert, "doc_id long, token_ids binary")


def decode(tokens: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that the ids of each row stand for.

    ``tokens`` has the columns that ``encode`` returns.  Bytes are returned
    raw because single ids may hold parts of a character.
    """

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoding = load(rank_file)
        raw = [encoding.decode_bytes(np.frombuffer(ids or b"", "<u4").tolist()) for ids in batch["token_ids"].to_pylist()]
        return pa.record_batch({"doc_id": batch["doc_id"], "token_ids": batch["token_ids"], "decoded": pa.array(raw, pa.binary())})

    return map_batches(
        tokens.select("doc_id", "token_ids"), convert, "doc_id long, token_ids binary, decoded binary"
    )
