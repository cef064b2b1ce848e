"""SentencePiece BPE: text to piece ids and back, with a local model file.

Of every prefix of a text, the table keeps the last token that the prefix has
when it is encoded alone.  There is just one such token: it ends the prefix,
and merging never joins it with the last token of what comes before it.  An
automaton finds all pieces that end at a place, a pair test tells the right
one, and the ids are read off the table from its end.  So the time grows with
the length of a text, also where it has no spaces.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from starmill.llm.texts import id_and_text, map_batches

SPACE = "▁"  # stands for a space in pieces
NEVER = float("inf")
MARKS = '.,;:!?"()'
# Limits of what a Python worker remembers; beyond them it starts anew.
KNOWN_CHUNKS, KNOWN_PAIRS, LONG_CHUNK = 500_000, 1_000_000, 60


def merge_all(text: str, rank: dict[str, float]) -> tuple[list[str], tuple[str, str] | None]:
    """Pieces of a short text, merged one pair at a time, and the last pair that was merged."""
    parts, last = list(text), None
    while len(parts) > 1:
        best, place = min((rank.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if best == NEVER:
            break
        last = parts[place], parts[place + 1]
        parts[place : place + 2] = ["".join(last)]
    return parts, last


class Pairs(dict):
    """Whether two tokens can stand side by side, by ``left * size + right``; worked out when first asked."""

    def __init__(self, encoder: PieceEncoder) -> None:
        self.encoder = encoder

    def __missing__(self, key: int) -> bool:
        if len(self) > KNOWN_PAIRS:
            self.clear()
        self[key] = found = self.encoder.stay_apart(*divmod(key, self.encoder.size))
        return found


class Chunks(dict):
    """Packed ids of chunks of text; short ones are remembered."""

    def __init__(self, encoder: PieceEncoder) -> None:
        self.encoder = encoder

    def __missing__(self, text: str) -> bytes:
        ended = self.encoder.ended.fullmatch(text)
        found = self[ended[1]] + self[ended[2]] if ended else self.encoder.encode_chunk(text)
        if len(text) <= LONG_CHUNK:
            self[text] = found
        return found


class PieceEncoder:
    """Encodes texts as the model file's own library does, without begin or end ids.

    The model must be of the BPE kind with byte fallback, and each piece must
    be merged after its parts, as training leaves them.
    """

    def __init__(self, path: str) -> None:
        self.model = model = SentencePieceProcessor(model_file=path)
        self.size = len(model)
        self.bytes = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        if not all(map(model.is_byte, self.bytes)):
            raise ValueError(f"{path} has no pieces for single bytes")
        special = lambda i: model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        self.ids = {model.id_to_piece(i): i for i in range(self.size) if not special(i)}
        self.rank = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self.halves: dict[str, tuple[str, str]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            parts, last = merge_all(piece, self.rank)
            if len(parts) > 1:
                continue  # no text ever gives this piece
            if last:
                if any(len(part) > 1 and self.rank[part] > self.rank[piece] for part in last):
                    raise ValueError(f"piece {piece!r} is merged before its parts")
                self.halves[piece] = last
            self.automaton.add_word(piece, (i, len(piece), i * self.size))
        self.automaton.make_automaton()
        self.pieces = [model.id_to_piece(i) for i in range(self.size)]
        self.known = Chunks(self)
        self.fits = Pairs(self)
        # Texts are cut where no piece reaches across, so that words are encoded once.
        neighbours = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        crossed = any(b == SPACE != a for a, b in neighbours) or "\n" in set().union(*self.ids)
        self.chunk = re.compile(r"(?s).+" if crossed else rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")
        joined = re.escape("".join({a for a, b in neighbours if b in MARKS}))
        self.ended = re.compile(rf"(.*[^\W\d_{joined}])([{re.escape(MARKS)}]+)")

    @lru_cache(maxsize=None)
    def edge(self, piece: str, side: int) -> tuple[tuple[str, float], ...]:
        """What stands at one edge of a token while it is merged, with the rank of the merge that ends it."""
        if piece not in self.halves:
            return ((piece, NEVER),)
        *earlier, (last, _) = self.edge(self.halves[piece][side], side)
        return (*earlier, (last, self.rank[piece]), (piece, NEVER))

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins the end of token ``left`` with the start of token ``right``."""
        ends, starts = self.edge(self.pieces[left], 1), self.edge(self.pieces[right], 0)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ends[i], starts[j]
            across = self.rank.get(a + b, NEVER)
            # Of equal ranks the leftmost pair is merged first.
            if across < a_until and across <= b_until and across != NEVER:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def encode_chunk(self, text: str) -> bytes:
        """Packed ids of a text in which spaces are already replaced."""
        last: list[tuple[int, int, int] | None] = [None] * len(text)
        fits = self.fits
        for end, token in self.automaton.iter(text):
            if last[end] is None:
                start = end - token[1]
                # A character without a piece is never merged with others.
                if start < 0 or (before := last[start]) is None or fits[before[2] + token[0]]:
                    last[end] = token
        ids, end = array("i"), len(text) - 1
        while end >= 0:
            token = last[end]
            if token is None:
                ids.extend(self.bytes[value] for value in reversed(text[end].encode()))
                end -= 1
            else:
                ids.append(token[0])
                end -= token[1]
        ids.reverse()
        return ids.tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, packed as 32-bit integers."""
        if len(self.known) > KNOWN_CHUNKS:
            self.known.clear()
        ids = self.known.__getitem__
        return [b"".join(map(ids, self.chunk.findall(text))) for text in self.model.normalize(texts)]


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of a model file; each Python worker reads the file once."""
    return PieceEncoder(path)


def id_lists(packed: list[bytes]) -> pa.ListArray:
    """Packed ids as a column of integer lists."""
    ends = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "i4")))


def encode(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, token_ids`` for every row of ``docs``.

    A null or empty text has no ids.  Rows repeat as they do in ``docs``, a
    null id stays null, and other columns are ignored.
    """

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = id_lists(encoder(model_file).encode(batch["text"].to_pylist()))
        return pa.record_batch({"doc_id": batch["doc_id"], "token_ids": ids})

    return map_batches(id_and_text(docs, id_column, text_column), convert, "doc_id long, token_ids array<int>")


def decode(tokens: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that the ids of each row stand for.

    ``tokens`` has the columns that ``encode`` returns.  The space that
    encoding puts before a text is left out again, and bytes that are no UTF-8
    become U+FFFD.
    """

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = encoder(model_file).model.decode(batch["token_ids"].fill_null([]).to_pylist())
        return pa.record_batch({"doc_id": batch["doc_id"], "token_ids": batch["token_ids"], "decoded": pa.array(texts, pa.string())})

    return map_batches(tokens.select("doc_id", "token_ids"), convert, "doc_id long, token_ids array<int>, decoded string")
