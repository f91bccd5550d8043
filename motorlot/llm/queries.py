"""Corpus jobs over a folder of ``<table>.parquet`` tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from motorlot.llm import jaccard, line_dedup, mixing, packing, quality_ranking, quality_rules, simhash, token_files, topk, toxicity, whitening
from motorlot.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, by exact inner product."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = topk.top_k(spark, vectors.where("id % 50 = 0"), vectors, 5)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def tokenized_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and read back where each document stands, with a checksum of its ids."""
    path = work_dir(spark, "tokens")
    token_files.write_tokens(_table(spark, folder, "documents"), _tokenizer(), path, end_id=2)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of up to 2,048 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), _tokenizer(), end_id=1, capacity=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates each document belongs to, by five-word n-grams and a similarity of 0.8."""
    return jaccard.similar_classes(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a ranking learnt from labelled ones."""
    return quality_ranking.rank_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a training mix takes so that sources meet their target weights."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that repeat an earlier line of the corpus exactly or nearly."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity by how it compresses with dictionaries of toxic and ordinary text."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality_rules.judged(_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on the 16 main axes of the distinct ones, each axis scaled to variance 1."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = whitening.whiten(whitening.quantized(vectors, scale=64, shift=1_000_000), components=16)
    return found.withColumn("deviation", F.col("deviation").cast("long")).withColumnRenamed("id", "vec_id")


def fingerprint_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates each document belongs to, by SimHash fingerprints of four-word runs up to four bits apart."""
    return simhash.fingerprint_classes(_table(spark, folder, "documents"), width=4, distance=4)
