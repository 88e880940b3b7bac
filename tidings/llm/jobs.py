"""Named jobs over a folder of landed tables, one per operator.

Each takes the session and the folder.  The vocabularies come from the folder
that the environment variable TOKENIZER_DIR names, on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import (benchmark, forest, licenses, likelihood, lines, passages, pieces, quality,
                         resampling, simhash, toxicity)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded, as counts and digests of the results."""
    coded = pieces.encoded_documents(_table(spark, data_dir, "documents"),
                                     vocabulary("piece_bpe_32k.model"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a third of the labelled ones are never learned from."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    model = toxicity.train(*toxicity.labelled_sample(
        docs, _table(spark, data_dir, "labels").where(~held_out)))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        toxicity.toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, fertility measures and verdict."""
    return quality.quality_verdicts(_table(spark, data_dir, "documents"),
                                    vocabulary("piece_bpe_32k.model"),
                                    vocabulary("byte_bpe_50k.tiktoken"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the later copies of passages of three or more lines."""
    return lines.drop_repeated_lines(_table(spark, data_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, verbatim or with other values."""
    return benchmark.benchmark_leaks(_table(spark, data_dir, "documents"),
                                     _table(spark, data_dir, "benchmark"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word counts and the digest of the words that stay."""
    left = passages.without_repeated_passages(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its coverage and span."""
    return licenses.license_matches(_table(spark, data_dir, "documents"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability; a seventh of them are never learned from."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(
        F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2, F.lit(False))
    scores = likelihood.text_likelihoods(docs, docs.where(~held_out), vocabulary("piece_bpe_32k.model"))
    return scores.withColumn("held_out", held_out)


def documents_like_the_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the ranks of the twentieth that is drawn."""
    return resampling.resampled(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def documents_by_shared_shingles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of documents that share 80 % of their shingles."""
    return forest.near_duplicates(_table(spark, data_dir, "documents"))
