"""Prepare a corpus for training: five stages, each written to files before the next reads it.

Every stage judges each row by itself, also rows without a doc_id and rows that share one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.llm.decontamination import find_contamination
from topiclake.llm.jaccard import join_similar
from topiclake.llm.language import UNKNOWN, identify_language
from topiclake.llm.queries import vocabulary
from topiclake.llm.repeats import remove_repeats
from topiclake.llm.segmentation import encode_samples
from topiclake.llm.tables import written


def _numbered(docs: DataFrame, distinct: bool = False) -> DataFrame:
    """Add ``_row``, a different whole number for every row, in the order of doc_id.

    That is doc_id itself where it is unique and never null. Otherwise the rows are sorted and
    numbered, those without a doc_id last; ``distinct`` then keeps one row of each doc_id and text.
    """
    if docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("doc_id is null or n > 1").isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    rows = docs.dropDuplicates(["doc_id", "text"]) if distinct else docs
    # The first number only parts equal rows, so that many of them need not be sorted in one task.
    ordered = (rows.withColumn("_row", F.monotonically_increasing_id())
               .orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), "_row"))
    return written(ordered.withColumn("_row", F.monotonically_increasing_id()), "numbered_rows")


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    return rows.join(rejected.select("_row"), "_row", "left_anti").drop("_row")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without any letter.

    Without any known language to learn from, texts with letters are unknown too, but stay.
    """
    rows = _numbered(docs)
    unknown = identify_language(rows, rows, "_row").where(F.col("lang_pred") == UNKNOWN)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return rows.join(unknown.select(F.col("_row").alias("_unknown")),
                     (F.col("_row") == F.col("_unknown")) & ~lettered, "left_anti").drop("_row")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one row of it.

    Near duplicates share at least 0.8 of their runs of five words.
    """
    rows = _numbered(docs, distinct=True)
    return _without(rows, join_similar(rows, "_row", shingle=5, percent=80).where("_row <> component_id"))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents of which nothing is left."""
    rows = _numbered(docs)
    cut = remove_repeats(rows, "_row").where("n_removed = 0 or n_removed < n_words").select("_row", "text")
    found = rows.drop("text", "n_chars").join(cut, "_row").withColumn("n_chars", F.char_length("text").cast("bigint"))
    return found.select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    rows = _numbered(docs)
    return _without(rows, find_contamination(rows, benchmark, "_row").where("contaminated"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn every text into piece ids, by two different sampled segmentations with their weights.

    A model then sees the same text cut in more than one way. Texts with only one way to cut them have one row.
    """
    return encode_samples(docs, vocabulary(), k=2)


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("substring dedup", without_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the encoded corpus."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), stage.__name__)
    return docs
