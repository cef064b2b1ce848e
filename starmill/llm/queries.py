"""Each operator applied to the tables in a folder, with production settings.

The tables are Parquet files named ``documents``, ``pages`` and ``benchmark``.
Tokenizer files lie in the folder that the environment names in
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm import (
    alignment,
    bpe,
    credentials,
    decontamination,
    jaccard_join,
    near_lines,
    pieces,
    quality,
    repeats,
    site_style,
    token_files,
    url_filter,
)
from starmill.llm.texts import configure
from starmill.session import materialize, scratch_root

RANKS, TOKENIZER, PIECES = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"
END_OF_DOCUMENT = 2

URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = tokenizer_file(RANKS)
    return bpe.decode(bpe.encode(read(spark, folder, "documents"), ranks), ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, by format and by guess cost."""
    found = credentials.find_secrets(read(spark, folder, "documents"), tokenizer_file(RANKS))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("format_spans", 256).alias("base_sha256"), "spans")


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL."""
    rules = configure(spark).createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_urls(read(spark, folder, "pages"), rules)


def write_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report each one as read back."""
    documents, target = read(spark, folder, "documents"), f"{scratch_root(spark)}/token-ids"
    files = token_files.write_token_files(documents, target, tokenizer_file(TOKENIZER), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, target, files)


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return site_style.extract_text(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge_documents(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good"
    )


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, one row per document and item."""
    return decontamination.find_contained(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier one."""
    cleaned = near_lines.drop_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.withColumnsRenamed({"_lines": "n_lines", "_removed": "n_removed"})


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies that each document belongs to."""
    return jaccard_join.link(read(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without byte strings that the documents repeat."""
    kept = repeats.drop_repeated_bytes(read(spark, folder, "documents"))
    return kept.select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda total, size: total + size).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how usual each meeting is."""
    aligned = alignment.align(read(spark, folder, "documents"), tokenizer_file(TOKENIZER), tokenizer_file(PIECES))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    stored = materialize(aligned.select("doc_id", "n_a", "n_b", "n_groups", "links", digest))
    scored = alignment.score_links(stored, "doc_id", "n_a", "n_b", "n_groups", "groups_sha256")
    return scored.withColumn("n_links", F.col("n_groups"))


def encode_and_decode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    model = tokenizer_file(PIECES)
    return pieces.decode(pieces.encode(read(spark, folder, "documents"), model), model).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
