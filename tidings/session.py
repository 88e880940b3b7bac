"""Session-level helpers: shared work folders and bounded small-table reads."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).  Jobs write their checkpoints, models
    and materialized tables below it, so every executor can read them and a
    lost executor loses nothing.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir to a folder every executor can reach")
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/tidings/{job}/{uuid.uuid4().hex}"


def table_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the lasting table ``name`` made from the tables in ``data_dir``
    is kept below the shared folder; the same for every run."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tidings/tables/{tag}/{name}"


def bounded_collect(df: DataFrame, limit: int, what: str) -> list:
    """Collect a configuration-sized table, failing loudly if it is not small.

    Keyword lists and lexicons are embedded in expressions as literals; this is
    the proof of their size bound.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is too large to embed")
    return rows


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table once to the shared folder and read it back.

    Used where one derived table feeds several branches of a plan: every
    branch reads the written files instead of recomputing the lineage, and a
    lost executor loses nothing.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
