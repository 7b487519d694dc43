"""Preparation of a text corpus for language-model training.

``run`` takes the table of documents through five stages: toxic documents go,
one document of each group of near-duplicates stays, passages that occur
elsewhere too are cut out, documents that hold benchmark items go, and the rest
is encoded as token ids and decoded again as a check. Every stage is written as
Parquet and the next one reads it, so that a lost executor or a stopped job
repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treatlift.llm import bpe, contamination, near_duplicates, repeats, toxicity
from treatlift.llm.shared import scratch_table

#: Columns that every stage but the last keeps.
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Words of the shortest passage that may not occur twice.
REPEATED_WORDS = 51


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose restored words don't make them toxic. Null and empty
    texts stay, and so do all rows if nothing is labelled toxic."""
    scored = toxicity.score_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.where("toxicity < 0.5").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five
    words. Every row counts by itself: of rows that repeat a doc_id, or have
    none, one stays as well. Texts without words all stay."""
    keyed = scratch_table(docs.select(COLUMNS).withColumn("row", F.monotonically_increasing_id()), "keyed-documents")
    found = near_duplicates.near_duplicate_components(keyed.select(F.col("row").alias("doc_id"), "text"))
    gone = found.where("not kept").select(F.col("doc_id").alias("row"))
    return keyed.join(gone, "row", "left_anti").select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of over 50 words, or of 400 bytes, that
    occur more than once; a character that is cut in two goes, and so does a
    document left empty."""
    kept = repeats.remove_repeats(docs.select(COLUMNS), n_words=REPEATED_WORDS)
    whole = F.col("n_removed") == 0
    text = F.when(whole, F.col("kept").cast("string")).otherwise(F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", ""))
    cut = kept.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long"))
    return cut.where(whole | (F.trim("text") != "")).select(COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Null and empty texts hold none;
    rows that repeat a doc_id stay or go together."""
    found = contamination.find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded_sha256`` of every document; ``ids`` has
    its token ids as little-endian unsigned 32-bit integers."""
    return bpe.round_trip(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_contamination", drop_contaminated),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``. No documents give no
    rows, and columns other than :data:`COLUMNS` are left out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir), name)
    return docs
