"""Cleans a table of documents for language-model training, stage by stage.

Every stage takes (spark, docs, data_dir) and works on all that the stage
before it kept; ``run`` writes each result to the shared folder and reads it
back.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import benchmark, lines, pieces, simhash, toxicity
from tidings.llm.jobs import vocabulary
from tidings.llm.tables import written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is under 0.7, by a model of the labelled ones."""
    model = toxicity.train(*toxicity.labelled_sample(
        docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return docs.select(*COLUMNS).where(toxicity.toxicity(F.col("text"), model) < 0.7)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without later copies of passages of three lines or more."""
    left = lines.drop_repeated_lines(docs)
    return (left.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text"))
                            .otherwise(F.col("n_chars"))).select(*COLUMNS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest
    doc_id.  Documents that have lost all their words are copies of each other.
    Those without an id stay."""
    groups = simhash.near_duplicate_groups(docs)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*COLUMNS)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    leaks = benchmark.benchmark_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, source and the packed piece ids to train on."""
    return docs.select("doc_id", "source", pieces.encode_pieces(
        F.col("text"), vocabulary("piece_bpe_32k.model")).alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate dedup", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents below ``data_dir`` after all stages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "corpus")
    return docs
