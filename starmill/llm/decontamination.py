"""Find test items that training texts contain.

Items are cut into units of at most 48 terms, a term being a pair of
neighbouring words.  An inverted index of the units keeps, for each term, its
BM25 weight in every unit and the largest weight of each block of the list.  Every passage of every training text is a
query.  Block-max WAND returns all units of which the passage holds at least
60 % of the weight, and an item counts as contained if the text also has at
least 80 % of the five-word shingles of its question and of its answer.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.texts import Words, buffer_of, configure, map_batches, shingles, words
from starmill.session import materialize

UNIT_TERMS = 48
PASSAGE_TERMS = 2 * UNIT_TERMS
LEAST_SCORE = 0.6
LEAST_OVERLAP = 0.8
SHINGLE_WORDS = 5
TERM_WORDS = 2
BLOCK = 32
# Items are indexed and broadcast in parts of at most this much text.
INDEX_BYTES = 8 << 20

K1, B = 1.2, 0.75
# ASCII punctuation separates words, so that quotes and commas don't hide a match.
_TO_SPACE = np.array([32 if not (chr(i).isalnum() or i >= 128) else i for i in range(256)], np.uint8)


def plain_words(column: pa.Array) -> Words:
    data, offsets = buffer_of(column)
    return words(_TO_SPACE[data], offsets, lower=True)


def terms_of(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Terms in order and the text of each; a text of one word has that word as its term."""
    return shingles(found, TERM_WORDS)[:2] if len(found.hash) else (found.hash, found.text)


def question_and_answer(text: str) -> tuple[str, str]:
    """The last line or else the last sentence of an item is its answer; a single sentence is both."""
    for pattern in (r"\n+", r"(?<=[.!?])\s+"):
        parts = re.split(pattern, text.strip())
        if len(parts) > 1:
            return text.strip()[: -len(parts[-1])], parts[-1]
    return text, text


def _parts(column: list[str]) -> list[tuple[int, np.ndarray]]:
    """For each text its shingle length, five or its number of words if fewer, and its shingles."""
    found = plain_words(pa.array(column))
    result = []
    for number in range(len(column)):
        own = Words(*(values[found.text == number] for values in found))
        size = min(SHINGLE_WORDS, len(own.hash))
        result.append((size, np.unique(shingles(own, size)[0]) if size else np.empty(0, np.uint64)))
    return result


class Index:
    """Weights of terms in the units of some test items."""

    def __init__(self, items: list[tuple[int | None, str]]) -> None:
        self.ids = [item for item, _ in items]
        halves = [question_and_answer(text) for _, text in items]
        self.questions, self.answers = _parts([q for q, _ in halves]), _parts([a for _, a in halves])
        terms, texts = terms_of(plain_words(pa.array([text for _, text in items])))
        units, self.item_of = [], []
        for number in range(len(items)):
            own = terms[texts == number]
            for start in range(0, len(own), UNIT_TERMS):
                # The last unit reaches back, so that it is no shorter than the others.
                units.append(Counter(own[max(0, min(start, len(own) - UNIT_TERMS)) : start + UNIT_TERMS].tolist()))
                self.item_of.append(number)
        lengths = [sum(unit.values()) for unit in units]
        mean = sum(lengths) / max(1, len(units))
        spread = Counter(term for unit in units for term in unit)
        lists: dict[int, list[tuple[int, float]]] = {}
        for number, (unit, length) in enumerate(zip(units, lengths)):
            weights = {
                term: math.log(1 + (len(units) - spread[term] + 0.5) / (spread[term] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * length / mean))
                for term, n in unit.items()
            }
            whole = sum(weights.values())
            for term, weight in weights.items():
                lists.setdefault(term, []).append((number, weight / whole))
        self.terms = np.array(sorted(lists), np.uint64)
        self.lists = [lists[term] for term in self.terms.tolist()]
        self.blocks = [[max(w for _, w in entries[i : i + BLOCK]) for i in range(0, len(entries), BLOCK)] for entries in self.lists]
        self.most = np.array([max(blocks) for blocks in self.blocks])

    def search(self, terms: list[int], least: float = LEAST_SCORE) -> set[int]:
        """Units of whose weight ``terms`` carry at least ``least`` (block-max WAND)."""
        found, end = set(), 1 << 60
        places = dict.fromkeys(terms, 0)
        at = lambda term: self.lists[term][places[term]][0] if places[term] < len(self.lists[term]) else end

        def skip(term: int, unit: int) -> None:
            entries, place = self.lists[term], places[term]
            while place < len(entries) and entries[min(place | (BLOCK - 1), len(entries) - 1)][0] < unit:
                place = (place | (BLOCK - 1)) + 1
            while place < len(entries) and entries[place][0] < unit:
                place += 1
            places[term] = place

        while True:
            order = sorted(places, key=at)
            bound, pivot = 0.0, end
            for count, term in enumerate(order):
                if at(term) == end:
                    break
                bound += self.most[term]
                if bound >= least - 1e-9:
                    pivot = at(term)
                    break
            if pivot == end:
                return found
            upto = [term for term in order if at(term) <= pivot]
            for term in upto:
                skip(term, pivot)
            there = [term for term in upto if at(term) != end]
            if sum(self.blocks[term][places[term] // BLOCK] for term in there) >= least - 1e-9:
                if sum(self.lists[term][places[term]][1] for term in there if at(term) == pivot) >= least - 1e-9:
                    found.add(pivot)
                skip_to = pivot + 1
            else:
                # No unit up to the end of the shortest block can reach the threshold with these terms.
                ends = [self.lists[t][min(places[t] | (BLOCK - 1), len(self.lists[t]) - 1)][0] for t in there]
                others = [at(term) for term in order[len(upto) :]]
                skip_to = max(pivot + 1, min([e + 1 for e in ends] + others))
            for term in upto:
                skip(term, skip_to)

    def passages(self, found: Words) -> Iterator[tuple[int, list[int]]]:
        """Text number and indexed terms of each passage whose terms could reach the threshold."""
        values, texts = terms_of(found)
        if not len(values) or not len(self.terms):
            return
        term = np.minimum(np.searchsorted(self.terms, values), len(self.terms) - 1)
        known = self.terms[term] == values
        total = np.r_[0, np.cumsum(np.where(known, self.most[term], 0))]
        place = np.arange(len(texts)) - np.searchsorted(texts, texts)
        starts = np.flatnonzero(place % (PASSAGE_TERMS - UNIT_TERMS) == 0)
        ends = np.minimum(starts + PASSAGE_TERMS, np.searchsorted(texts, texts[starts], "right"))
        likely = total[ends] - total[starts] >= LEAST_SCORE - 1e-6
        for start, end in zip(starts[likely], ends[likely]):
            terms = np.unique(term[start:end][known[start:end]])
            if self.most[terms].sum() >= LEAST_SCORE - 1e-6:
                yield int(texts[start]), terms.tolist()

    def contained(self, column: pa.Array) -> list[tuple[int, int, float, float]]:
        """Text number, item number, and shares of its question and answer, of each item in each text."""
        found = plain_words(column)
        candidates = sorted({(text, self.item_of[unit]) for text, terms in self.passages(found) for unit in self.search(terms)})
        result, last, own, sets = [], -1, None, {}
        for text, item in candidates:
            if text != last:
                low, high = np.searchsorted(found.text, [text, text + 1])
                last, own, sets = text, Words(*(values[low:high] for values in found)), {}
            shares = []
            for size, part in (self.questions[item], self.answers[item]):
                if size not in sets:
                    sets[size] = np.unique(shingles(own, size, whole_short=False)[0]) if size else part
                shares.append(float(np.isin(part, sets[size]).mean()) if size else 1.0)
            if min(shares) >= LEAST_OVERLAP:
                result.append((text, item, *shares))
        return result


def indexes(items: DataFrame, id_column: str, text_column: str) -> Iterator[Index]:
    """Indexes of all items, each of a bounded amount of text."""
    part, size = [], 0
    rows = items.select(F.col(id_column).cast("long"), F.col(text_column)).where(F.length(F.trim(text_column)) > 0)
    for item, text in rows.toLocalIterator():
        if part and size + len(text) > INDEX_BYTES:
            yield Index(part)
            part, size = [], 0
        part.append((item, text))
        size += len(text)
    if part:
        yield Index(part)


def find_contained(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """``doc_id, item_id, question_overlap, answer_overlap`` for each item that a text contains.

    Null and empty texts or items match nothing.  Repeated rows and ids are
    judged row by row; other columns are ignored.
    """
    schema = "doc_id long, item_id long, question_overlap double, answer_overlap double"
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    spark = configure(docs.sparkSession)
    result = spark.createDataFrame([], schema)
    for index in indexes(items, item_column, text_column):
        shared = spark.sparkContext.broadcast(index)

        def convert(batch: pa.RecordBatch, shared=shared) -> pa.RecordBatch:
            found = shared.value.contained(batch["text"])
            ids = batch["doc_id"].take(pa.array([f[0] for f in found], pa.int64()))
            return pa.record_batch(
                [ids, pa.array([shared.value.ids[f[1]] for f in found], pa.int64()), *(pa.array([f[i] for f in found], pa.float64()) for i in (2, 3))],
                ["doc_id", "item_id", "question_overlap", "answer_overlap"],
            )

        result = result.unionByName(materialize(map_batches(texts, convert, schema)))
        shared.unpersist()
    return result


def drop_contaminated(docs: DataFrame, items: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text contains no test item, with all their columns."""
    for index in indexes(items, "item_id", "text"):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def convert(batch: pa.RecordBatch, shared=shared) -> pa.RecordBatch:
            clean = np.ones(batch.num_rows, bool)
            clean[[f[0] for f in shared.value.contained(batch[text_column].fill_null(""))]] = False
            return batch.filter(pa.array(clean))

        docs = map_batches(docs, convert, docs.schema)
    return docs
