"""Secrets in text: fixed formats, and values next to credential words that are hard to guess.

The guess cost of a value is the smallest number of bits with which it can be
written as words, dates, repeats, keyboard walks and brute-force spans, found
by dynamic programming over its characters.  A value that costs little is a
placeholder or an ordinary word, not a secret.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from starmill.llm import bpe
from starmill.llm.texts import id_and_text, map_batches

# Kind, pattern, the group whose length counts, and its least length.
FORMATS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
]
# Words that announce a credential, then a separator or "is", then the value.
CONTEXT = re.compile(
    r"""(?:passphrase|passcode|password|passwd|pwd|secret|token|api[ _-]?key|access[ _-]?key|private[ _-]?key|credentials?|bearer)
        ["']?(?:\s{0,8}(?:=>|:=|[:=])\s{0,8}|\s{1,8}is:?\s{1,8}|(?<=[Bb]earer)\s)["'`]?([^\s"'`<>,;]{6,})""",
    re.A | re.I | re.X,
)
GUESS_BITS = 45.0

KEYBOARD = ["1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz"]
WALKS = {a + b for row in KEYBOARD for line in (row, row[::-1]) for a, b in zip(line, line[1:])}
DATE = re.compile(r"(?:19|20)\d\d([-/._]?)(?:0?[1-9]|1[0-2])\1(?:[0-2]?\d|3[01])|(?:[0-2]?\d|3[01])([-/._]?)(?:0?[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
DATE_BITS = math.log2(366 * 120 * 4)
# Bits for the choice of a kind of segment, so that many short ones don't win.
SEGMENT_BITS = 2.0
LONGEST_WORD = 16
# Words that stand where a credential belongs; they are guessed first.
PLACEHOLDERS = (
    "admin api change default demo dummy enter example here insert key me my password please put replace sample secret test the token "
    "user username value your"
).split()
# Blocks of up to this many characters are found when they repeat.
LONGEST_BLOCK = 16
# Between words these are easier to guess than other characters.
SEPARATORS = "_-. "
# Scheme and host of a web address without a user name are no secret.
ADDRESS = re.compile(r"https?://[^/?#@]*(?=[/?#]|\Z)", re.I)


@lru_cache(maxsize=2)
def word_costs(rank_file: str) -> dict[str, float]:
    """Bits per word: the logarithm of its rank, with ``PLACEHOLDERS`` before the words of a BPE rank file, most frequent first."""
    costs = dict.fromkeys(PLACEHOLDERS, math.log2(len(PLACEHOLDERS)))
    for token in bpe.load(rank_file)._mergeable_ranks:
        word = token.strip().lower()
        if 3 <= len(word) <= LONGEST_WORD and word.isalpha() and word.isascii():
            costs.setdefault(word.decode(), math.log2(len(costs) + 2))
    return costs


def _brute_bits(value: str) -> float:
    """Bits per character of the smallest alphabet that holds the value."""
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value):
        return math.log2(10 if value.isdigit() else 16)
    sizes = ((r"[a-z]", 26), (r"[A-Z]", 26), (r"[0-9]", 10), (r"[^A-Za-z0-9]", 33))
    return math.log2(sum(size for pattern, size in sizes if re.search(pattern, value)) or 1)


def guess_bits(value: str, words: dict[str, float]) -> float:
    """Bits of the cheapest segmentation of ``value``; time grows with its length."""
    if address := ADDRESS.match(value):
        value = value[address.end() :]
    lower, size = value.lower(), len(value)
    dates: dict[int, list[int]] = {}
    for start in range(size):
        if value[start].isdigit() and (found := DATE.match(value, start)):
            dates.setdefault(found.end(), []).append(start)
    brute = _brute_bits(value)
    # plain[i]: best cost of the first i characters; spelled[i]: with a brute-force span at the end.
    plain, spelled = [0.0] + [math.inf] * size, [math.inf] * (size + 1)
    walk_start = 0
    # same[n]: how many of the last characters equal the one n places before them.
    same = [0] * (LONGEST_BLOCK + 1)
    for end in range(1, size + 1):
        spelled[end] = min(spelled[end - 1], plain[end - 1] + SEGMENT_BITS) + brute
        best = spelled[end]
        for start in range(max(0, end - LONGEST_WORD), end - 1):
            if (cost := words.get(lower[start:end])) is not None:
                shape = value[start:end]
                best = min(best, plain[start] + cost + SEGMENT_BITS + (0 if shape.islower() else 1 if shape.istitle() or shape.isupper() else 4))
        for start in dates.get(end, ()):
            best = min(best, plain[start] + DATE_BITS + SEGMENT_BITS)
        if value[end - 1] in SEPARATORS:
            best = min(best, plain[end - 1] + math.log2(len(SEPARATORS)) + SEGMENT_BITS)
        for length in range(1, min(LONGEST_BLOCK, end - 1) + 1):
            same[length] = same[length] + 1 if lower[end - 1] == lower[end - 1 - length] else 0
            if same[length] > 1 and (copies := same[length] // length):
                # The first of the equal blocks is paid for already.
                best = min(best, plain[end - copies * length] + math.log2(length * (copies + 1)) + SEGMENT_BITS)
        if end > 1 and lower[end - 2 : end] not in WALKS:
            walk_start = end - 1
        if end - walk_start >= 3:
            best = min(best, plain[walk_start] + brute + math.log2(end - walk_start) + SEGMENT_BITS)
        plain[end] = best
    return plain[size]


def format_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, number of the kind in ``FORMATS``, and end of each match that is long enough."""
    return sorted(
        (found.start(), number, found.end())
        for number, (_, pattern, group, least) in enumerate(FORMATS)
        for found in pattern.finditer(text)
        if found.end(group) - found.start(group) >= least
    )


def guessed_spans(text: str, words: dict[str, float], known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Hard-to-guess values in credential context that no known span covers as a whole."""
    spans = []
    for found in CONTEXT.finditer(text):
        start, end = found.span(1)
        end -= len(found[1]) - len(found[1].rstrip(".!?)]}"))
        if end - start >= 6 and not any(a <= start and end <= b for a, _, b in known) and guess_bits(text[start:end], words) >= GUESS_BITS:
            spans.append((start, len(FORMATS), end))
    return spans


def _joined(spans: list[tuple[int, int, int]]) -> str:
    kinds = [kind for kind, *_ in FORMATS] + ["guess"]
    return ",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets of every text: counts per format, ``format_spans`` and ``spans``.

    Spans read ``kind:start:end`` in code points, end exclusive, by start and
    then kind, joined by commas; ``spans`` also has those of kind ``guess``.
    One row per input row; a null or empty text has no secrets.
    """

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = word_costs(rank_file)
        rows = []
        for text in batch["text"].to_pylist():
            known = format_spans(text)
            counts = [sum(kind == number for _, kind, _ in known) for number in range(len(FORMATS))]
            rows.append((*counts, _joined(known), _joined(sorted(known + guessed_spans(text, words, known)))))
        columns = list(zip(*rows))
        return pa.record_batch(
            [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns[:3]), *(pa.array(c, pa.string()) for c in columns[3:])],
            ["doc_id", "n_assign", "n_access", "n_hex", "format_spans", "spans"],
        )

    schema = "doc_id long, n_assign long, n_access long, n_hex long, format_spans string, spans string"
    return map_batches(id_and_text(docs, id_column, text_column), convert, schema)
