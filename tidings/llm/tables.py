"""Intermediate tables of large jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidings.session import materialize

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Its shuffle files go as soon as the table is whole, since nothing reads
    them again; a job of several such steps needs disk for its largest one.
    """
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP, "false")
    conf.set(CLEANUP, "true")
    try:
        return materialize(df, job)
    finally:
        conf.set(CLEANUP, before)
