"""Prepare a corpus of documents for training a language model.

Each stage reads what the one before it kept.  All but the last return the
columns of the documents; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm import bpe, decontamination, jaccard_join, near_lines, quality
from starmill.llm.queries import RANKS, read, tokenizer_file
from starmill.llm.texts import configure
from starmill.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    configure(spark)
    return quality.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that nearly repeat an earlier line of the corpus.

    A document of which this leaves only white space is dropped: all it says
    is in earlier documents.
    """
    configure(spark)
    cleaned = near_lines.drop_repeated_lines(docs).where(r"_removed = 0 or text rlike '\\S'")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    configure(spark)
    return jaccard_join.keep_first(docs, size=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontamination.drop_contaminated(docs, read(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed as little-endian 32-bit integers."""
    configure(spark)
    return bpe.encode(docs, tokenizer_file(RANKS)).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
