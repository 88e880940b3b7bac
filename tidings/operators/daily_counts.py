"""Counts behind the daily reports, kept up to date as posts arrive and are deleted.

Two tables of days are stored: ``posts`` grows by the slim records of new posts,
and ``counts`` has one row per group of a day.  A delivery is compared with the
stored posts by id; then the days that it touches are counted again, and those
whose counts differ are written.  A delivery may therefore be applied again, also
after a run that stopped halfway.  One delivery is applied at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from tidings.functions.timefmt import utc_date
from tidings.session import materialize
from tidings.sources.parts import delete_ids, without_deleted
from tidings.sources.sinks import read_days, read_versions, write_days

GROUPS = ["tag", "countryName", "language", "sentiment"]
_GROUP_FIELDS = [StructField(name, StringType()) for name in GROUPS]
_DAY = StructField("day", DateType())
POSTS = StructType([StructField("id", LongType()), *_GROUP_FIELDS, _DAY])
COUNTS = StructType([*_GROUP_FIELDS, StructField("posts", LongType()), _DAY])


def _of_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """``rows`` of the given days, of which there is one small row each."""
    return rows.join(F.broadcast(days), rows["day"].eqNullSafe(days["day"]), "left_semi")


def _stored_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_days(spark, f"{path}/counts", COUNTS)


def daily_counts(spark: SparkSession, path: str) -> DataFrame:
    """day, tag, countryName, language, sentiment and posts, as last stored below ``path``."""
    return _stored_counts(spark, path).where("posts > 0").select("day", *GROUPS, "posts")


def apply_delivery(analyzed: DataFrame, deleted: DataFrame, path: str) -> None:
    """Brings the counts below ``path`` up to date with a delivery.

    ``analyzed`` has its analyzed posts, one per id; ``deleted`` the ``id`` of
    posts deleted by its notices, whether they have arrived yet or not.  The
    first stored copy of a post counts, on the day that it was created (null
    without a time).
    """
    spark, posts = analyzed.sparkSession, f"{path}/posts"
    arrived = materialize(analyzed.select("id", *GROUPS, utc_date("created").alias("day")), "arrived_posts")
    deleted = materialize(deleted.select("id").where("id IS NOT NULL").distinct(), "deleted_posts")
    delete_ids(deleted, posts)
    # The stored posts that the delivery names: only their ids and days are read.
    named = materialize(read_versions(spark, posts, POSTS).select("id", "day").join(
        arrived.select("id").union(deleted), "id", "left_semi"), "named_posts")
    new = arrived.join(named, "id", "left_anti")
    days = materialize(named.select("day").union(new.select("day")).distinct(), "touched_days")
    if days.isEmpty():
        return
    if not new.isEmpty():
        write_days(new, posts)
    there = without_deleted(_of_days(read_versions(spark, posts, POSTS), days), posts)
    # A row without posts stands for each day, so that one which loses its last
    # post is written, too.
    empty = days.select(*(F.lit(None).cast("string").alias(g) for g in GROUPS), F.lit(0).alias("posts"), "day")
    counts = materialize(there.select(*GROUPS, F.lit(1).alias("posts"), "day").unionByName(empty)
                         .groupBy("day", *GROUPS).agg(F.sum("posts").alias("posts")), "day_counts")
    before = _of_days(_stored_counts(spark, path), days).withColumn("posts", -F.col("posts"))
    changed = materialize(counts.unionByName(before).groupBy("day", *GROUPS).agg(F.sum("posts").alias("more"))
                          .where("more != 0").select("day").distinct(), "changed_days")
    if not changed.isEmpty():
        write_days(_of_days(counts, changed), f"{path}/counts")
