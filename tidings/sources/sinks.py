"""Writers of the topic and of tables of days."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidings.session import materialize
from tidings.sources.parts import delete_ids, exists, folder_names


def publish_topic(messages: DataFrame, kafka: dict | None = None, path: str | None = None) -> None:
    """Publish keyless JSON messages (column ``value``) in batch.

    With ``kafka`` options (``kafka.bootstrap.servers``, ``topic``) they go to
    the broker; otherwise they are appended to a Parquet folder of the same
    records.
    """
    if kafka is not None:
        (messages.select(F.col("value").cast("binary").alias("value"))
         .write.format("kafka").options(**kafka).save())
    else:
        messages.write.mode("append").parquet(path)


def write_days(records: DataFrame, path: str) -> None:
    """Write rows into the table of days at ``path``, replacing the days
    present in ``records`` for all who read it with ``read_days``.

    Every run adds a version of its own and deletes nothing, so readers of an
    older version are not disturbed and a failed run changes nothing.  The
    rebalance hint groups rows by day for few files per day, while adaptive
    execution splits a large day over several tasks.
    """
    (records.hint("rebalance", "day").write.partitionBy("day")
     .parquet(f"{path}/version={time.time_ns()}"))


def read_versions(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """What all finished runs wrote into the table of days at ``path``, with the
    ``version`` of the run; the columns are those of ``schema``, or as written."""
    folders = [f"{path}/{name}" for name in folder_names(spark, path)
               if name.startswith("version=") and exists(spark, f"{path}/{name}/_SUCCESS")]
    version = StructField("version", LongType())
    if not folders:
        return spark.createDataFrame([], StructType([*schema, version]))
    if schema is None:
        schema = StructType([f for f in spark.read.option("basePath", path).parquet(*folders).schema
                             if f.name != "version"])
    return (spark.read.schema(StructType([*schema, version]))
            .option("basePath", path).parquet(*folders).select(*schema.fieldNames(), "version"))


def read_days(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The table of days at ``path`` (with the columns of ``schema``, or as
    written): of each day, the rows of the last run that wrote it.  Runs that
    haven't finished don't count."""
    versions = read_versions(spark, path, schema)
    # Only folder names are read here, one small row per day comes out.
    newest = versions.groupBy("day").agg(F.max("version").alias("version"))
    same = versions["day"].eqNullSafe(newest["day"]) & (versions["version"] == newest["version"])
    return versions.join(newest, same, "left_semi").drop("version")


def delete_from_days(ids: DataFrame, path: str) -> None:
    """Deletes rows by ``id`` from the table of days at ``path``: the days that
    hold them are written again without them.  Readers that use
    ``without_deleted`` don't see them from the start, nor late copies, nor a day
    that has no other rows and so keeps its old version."""
    spark = ids.sparkSession
    delete_ids(ids, path)
    if not folder_names(spark, path):
        return
    stored = read_days(spark, path)
    days = materialize(stored.join(ids.select("id"), "id", "left_semi").select("day").distinct(), "deleted_days")
    if not days.isEmpty():
        touched = stored.join(F.broadcast(days), stored["day"].eqNullSafe(days["day"]), "left_semi")
        left = touched.join(ids.select("id"), "id", "left_anti").select(*stored.columns)
        if not left.isEmpty():
            write_days(left, path)
