"""Quality rules combined by weak supervision.

Each rule looks at one property of a text and votes good, bad or abstains.
Expectation maximisation estimates how each rule votes on good and on bad
texts, and a text is kept if it is more probably good than bad.  The votes are
counted per vote pattern in Spark; with eight rules there are at most 3 ** 8
patterns, whatever the number of texts.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.texts import _IS_SPACE, buffer_of, id_and_text, map_batches, shingles, words
from starmill.session import materialize

WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"
# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to a in is that for it with as was on be by at are this from or an not have "
    "der die das und zu den von mit ist im für auf nicht ein eine sich dem des "
    "le la les de des du et un une que est dans pour en sur par au pas qui "
    "el los las del y por con para una su se lo como más"
).split()

FEATURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_function_words long, n_distinct_words long, n_echo_words long, n_letters long, n_capitals long, n_exclaims long"
)
_NAMES = [part.split()[0] for part in FEATURES.split(", ")]


def _per_text(offsets: np.ndarray, flags: np.ndarray) -> np.ndarray:
    total = np.r_[0, np.cumsum(flags, dtype=np.int64)]
    return total[offsets[1:]] - total[offsets[:-1]]


def repeated_words(found, size: int, count: int) -> np.ndarray:
    """Words of each text that lie in a run of ``size`` words found twice or more in that text."""
    value, text, first = shingles(found, size, whole_short=False)
    key = value ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    equal = (key[order][1:] == key[order][:-1]) & (text[order][1:] == text[order][:-1])
    again = np.zeros(len(key), bool)
    again[order[1:]] = equal
    again[order[:-1]] |= equal
    edge = np.zeros(len(found.hash) + size + 1, np.int64)
    edge[first[again]] += 1
    edge[first[again] + size] -= 1
    covered = np.cumsum(edge)[: len(found.hash)] > 0
    return np.bincount(found.text[covered], minlength=count)


def duplicate_lines(text: str) -> tuple[int, int]:
    """Lines with a word, and those of them equal to an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return len(lines), len(lines) - len(set(lines))


def _function_word_hashes() -> np.ndarray:
    column = pa.array(FUNCTION_WORDS + [word.capitalize() for word in FUNCTION_WORDS])
    return np.unique(words(*buffer_of(column)).hash)


_FUNCTION_WORDS = _function_word_hashes()


def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = buffer_of(batch["text"])
    count = len(offsets) - 1
    found = words(data, offsets)
    per_word = lambda flags: np.bincount(found.text[flags], minlength=count)
    lines = np.array([duplicate_lines(text) for text in batch["text"].to_pylist()], np.int64).reshape(-1, 2)
    key = found.hash ^ (found.text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    once = np.zeros(len(key), bool)
    once[np.unique(key, return_index=True)[1]] = True
    echo = np.r_[False, key[1:] == key[:-1]] if len(key) else once
    capital = (data >= 65) & (data <= 90)
    columns = {
        "n_words": np.bincount(found.text, minlength=count),
        "word_chars": _per_text(offsets, ~_IS_SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": _per_text(offsets, np.isin(data, np.frombuffer(SYMBOLS, np.uint8))),
        "n_dup_lines": lines[:, 1],
        "n_repeat_words": repeated_words(found, WINDOW_WORDS, count),
        "n_lines": lines[:, 0],
        "n_function_words": per_word(np.isin(found.hash, _FUNCTION_WORDS)),
        "n_distinct_words": per_word(once),
        "n_echo_words": per_word(echo),
        "n_letters": _per_text(offsets, capital | (data >= 97) & (data <= 122)),
        "n_capitals": _per_text(offsets, capital),
        "n_exclaims": _per_text(offsets, data == 33),
    }
    kept = [batch[name] for name in batch.schema.names if name != "text"]
    names = [name for name in batch.schema.names if name != "text"]
    return pa.record_batch(kept + [pa.array(columns[name].astype(np.int64)) for name in _NAMES], names + _NAMES)


def features(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and the measured properties of every text; a null text counts as empty."""
    return map_batches(id_and_text(docs, id_column, text_column), measure, f"doc_id long, {FEATURES}")


def base_failed() -> Column:
    """Too short, or more than 30 % of its words repeated in long runs."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def votes() -> dict[str, Column]:
    """Rule name to vote: 2 good, 0 bad, 1 abstains."""

    def rule(share: Column, good_to: float, bad_from: float) -> Column:
        return F.when(share >= bad_from, 0).when(share <= good_to, 2).otherwise(1)

    size = F.greatest(F.col("n_words"), F.lit(1))
    letters = F.greatest(F.col("n_letters"), F.lit(1))
    return {
        "symbols": rule(F.col("n_symbols") / size, 0.05, 0.2),
        "repeats": rule(F.col("n_repeat_words") / size, 0.1, 0.3),
        "echoes": rule(F.col("n_echo_words") / size, 0.05, 0.2),
        "capitals": rule(F.col("n_capitals") / letters, 0.2, 0.5),
        "exclaims": rule(F.col("n_exclaims") / size, 0.05, 0.2),
        "duplicate_lines": rule(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), 0.15, 0.4),
        "function_words": F.when(F.col("n_words") < 20, 1)
        .when(F.col("n_function_words") / size < 0.05, 0)
        .when(F.col("n_function_words") / size > 0.12, 2)
        .otherwise(1),
        "vocabulary": F.when(F.col("n_words") < 50, 1)
        .when(F.col("n_distinct_words") / F.sqrt(size) < 2, 0)
        .when(F.col("n_distinct_words") / F.sqrt(size) > 4, 2)
        .otherwise(1),
    }


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Expectation maximisation over vote patterns.

    Returns the share of good texts and, for each rule, the probability of
    each vote on bad and on good texts.  A text with a bad vote starts as
    bad, which tells the two classes apart.  Without rows both classes are
    alike.
    """
    rules = patterns.shape[1]
    if not len(counts):
        return 0.5, np.full((rules, 2, 3), 1 / 3)
    good = np.where((patterns == 0).any(1), 0.1, 0.95)
    for _ in range(rounds):
        weight = np.stack([counts * (1 - good), counts * good])
        prior = (weight[1].sum() + 1) / (counts.sum() + 2)
        chance = np.stack([[[w[patterns[:, r] == v].sum() + 0.1 for v in range(3)] for w in weight] for r in range(rules)])
        chance /= chance.sum(2, keepdims=True)
        odds = np.log(prior / (1 - prior)) + sum(
            np.log(chance[r, 1, patterns[:, r]] / chance[r, 0, patterns[:, r]]) for r in range(rules)
        )
        new = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        if np.abs(new - good).max() < 1e-9:
            break
        good = new
    return float(prior), chance


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``p_good`` and ``kept`` to rows that have the measured properties.

    ``measured`` is read twice.  ``kept`` is false
    for rows that fail the base rules; of the others it keeps those that are
    at least as probably good as bad.
    """
    rules = list(votes().values())
    names = [f"_vote{i}" for i in range(len(rules))]
    counted = measured.groupBy(*[v.alias(n) for v, n in zip(rules, names)]).count().collect()
    patterns = np.array([list(row)[:-1] for row in counted], np.int64).reshape(-1, len(rules))
    prior, chance = fit_votes(patterns, np.array([row["count"] for row in counted], float))
    weights = np.log(chance[:, 1] / chance[:, 0])
    score = reduce(
        lambda total, pair: total + F.element_at(F.array(*[F.lit(float(w)) for w in pair[1]]), pair[0] + 1),
        zip(rules, weights),
        F.lit(float(np.log(prior / (1 - prior)))),
    )
    return (
        measured.withColumn("base_failed", base_failed())
        .withColumn("p_good", 1 / (1 + F.exp(-score)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5))
    )


def judge_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measured properties, probability of good quality and verdict of every document.

    One row per input row, null ids and repeated rows included; a null or
    empty text fails the base rules.  Other columns are ignored.
    """
    return judge(materialize(features(docs, id_column, text_column)))


def keep_good(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    measured = map_batches(rows, measure, f"row {docs.schema.simpleString()}, {FEATURES}")
    return judge(measured).where("kept").select("row.*")
