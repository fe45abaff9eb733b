"""Jobs over a folder of tables that apply each operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.llm.bpe import decode_ids, encode_texts, load_tokenizer
from topiclake.llm.decontamination import find_contamination
from topiclake.llm.jaccard import join_similar
from topiclake.llm.language import identify_language
from topiclake.llm.pieces import Vocabulary, load_vocabulary
from topiclake.llm.quality import score_quality
from topiclake.llm.repeats import remove_repeats
from topiclake.llm.sharding import shard_documents
from topiclake.llm.tables import written
from topiclake.llm.tokencounts import count_tokens
from topiclake.llm.toxicity import score_toxicity
from topiclake.llm.vectorcodes import compress_vectors
from topiclake.llm.vectors import near_vectors

SHARDS = 8


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary(folder: str | None = None) -> Vocabulary:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return load_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def _fold(folds: int) -> Column:
    """A repeatable part of the documents, 0 to ``folds`` - 1."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _judged(scores: DataFrame, held_out: Column, least: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    held_out = _fold(5) == 0
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return _judged(score_quality(_table(spark, folder, "documents"), labels), held_out, 0.3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    held_out = _fold(3) == 1
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return _judged(score_toxicity(_table(spark, folder, "documents"), labels), held_out, 0.7)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    documents, held_out = _table(spark, folder, "documents"), _fold(4) == 2
    found = identify_language(documents, documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document."""
    found = find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return join_similar(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard of near equal bytes and a place in it for every document."""
    return (shard_documents(_table(spark, folder, "documents"), SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every vector."""
    return near_vectors(_table(spark, folder, "embeddings"))


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document."""
    return count_tokens(_table(spark, folder, "documents"), vocabulary(tokenizers))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier ones, as a digest of its words."""
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return (remove_repeats(_table(spark, folder, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256")))


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def merged_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-pair ids of every document, as digests of the ids and of the text they decode to."""
    model = load_tokenizer(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = encode_texts(_table(spark, folder, "documents"), model).select(
        "doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"),
        _digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"))
    return decode_ids(encoded, model).select("doc_id", "n_tokens", "ids_sha256", _digest(F.col("text")).alias("decoded_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A short code for every vector, its error and that of its label.

    A label's error is null where it exceeds 64 bits.
    """
    found, codebooks = compress_vectors(_table(spark, folder, "embeddings"), keep=["label"])
    coded = written(found, "vector_codes")
    books = ",".join(str(v) for book in codebooks for entry in book for v in entry)
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", _digest(F.lit(books)).alias("codebooks_sha256"))
