"""Jobs over the message topic: decoding, rejects, compaction and progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.timefmt import utc_date
from tidings.operators import messages
from tidings.session import materialize, run_dir
from tidings.sources.tables import read_table



def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message as a typed wire record or a rejection with its reason.

    Rejected messages also go to a table of their own in the shared folder.
    """
    d = materialize(messages.decode_messages(topic(spark, data_dir)), "decoded")
    route_rejects(d, run_dir(spark, "rejects"))
    return d.select("partition", "offset", "rejected", "reason", *messages.DECODED_WIRE)


def route_rejects(decoded: DataFrame, path: str) -> None:
    """Write rejected messages with their reason to the rejects output."""
    (messages.rejected(decoded)
     .select("topic", "partition", "offset", "appended_at", "reason", "value")
     .write.mode("append").parquet(path))


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per UTC day of append time and reason, with their share."""
    d = messages.decode_messages(topic(spark, data_dir)).select(
        utc_date("appended_at").alias("day"), "reason")
    per_day = d.groupBy("day", "reason").agg(F.count("*").alias("messages"))
    w = Window.partitionBy("day")
    return (per_day.withColumn("share", F.col("messages") / F.sum("messages").over(w))
            .where(F.col("reason").isNotNull()))


def latest_per_id(decoded: DataFrame) -> DataFrame:
    """The latest accepted message per non-null id (append time, partition, offset).

    A max over a struct ordered by those keys is a combining aggregate, so a
    hot id is reduced before the shuffle.
    """
    keyed = messages.accepted(decoded).where(F.col("id").isNotNull())
    others = [c for c in keyed.columns if c not in ("id", "appended_at", "partition", "offset")]
    best = keyed.groupBy("id").agg(F.max(F.struct(
        "appended_at", "partition", "offset", *others)).alias("m"))
    return best.select("id", "m.*")


def compact_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic compacted to the latest accepted message per post id, written as a table."""
    latest = latest_per_id(messages.decode_messages(topic(spark, data_dir)))
    out = latest.select("id", "partition", "offset", F.col("appended_at").alias("timestamp"), "value")
    path = run_dir(spark, "compact_topic")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def topic_partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-partition message counts, offset ranges, gaps and append-time ranges."""
    t = topic(spark, data_dir)
    g = t.groupBy("topic", "partition").agg(
        F.count("*").alias("messages"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"), F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"))
    return g.select("topic", "partition", "messages", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("gaps"),
                    "first_timestamp", "last_timestamp")


def late_messages_report(spark: SparkSession, data_dir: str, late_after: int = 600) -> DataFrame:
    """How late accepted messages reach the topic after creation, per UTC day."""
    a = messages.accepted(messages.decode_messages(topic(spark, data_dir))).where(
        F.col("created").isNotNull())
    lag = (F.unix_micros("appended_at") - F.unix_micros("created")) / 1e6
    a = a.select(utc_date("created").alias("day"), lag.alias("lag"))
    return a.groupBy("day").agg(
        F.count("*").alias("messages"), F.count(F.when(F.col("lag") > late_after, 1)).alias("late"),
        F.max("lag").alias("max_lag_seconds"), F.avg("lag").alias("mean_lag_seconds"))
