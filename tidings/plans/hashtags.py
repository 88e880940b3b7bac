"""Hashtag jobs: occurrences, daily tops, pairs, trends and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.text import hashtags
from tidings.functions.timefmt import utc_date
from tidings.operators.hashtags import hashtag_occurrences
from tidings.plans import inputs


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag written in each distinct valid post, in order."""
    return hashtag_occurrences(inputs.distinct_posts(spark, data_dir, [
        hashtags(F.col("text")).alias("hashtags")]), F.col("hashtags"))


def _daily_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per hashtag key and UTC day."""
    d = inputs.distinct_posts(spark, data_dir, [
        utc_date("created_at").alias("day"),
        F.array_distinct(F.transform(hashtags(F.col("text")), lambda h: F.lower(h))).alias("keys")])
    return (d.select("day", F.explode("keys").alias("hashtag_key"))
            .groupBy("day", "hashtag_key").agg(F.count("*").alias("posts")))


def top_hashtags_daily(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Each day's most used hashtags by distinct posts."""
    g = _daily_posts(spark, data_dir)
    w = Window.partitionBy("day").orderBy(F.desc("posts"), F.asc("hashtag_key"))
    # The rank limit lets Spark keep only the top rows per day in each task.
    return (g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("day", F.col("rank").cast("int"), "hashtag_key", "posts"))


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts holding each unordered pair of different hashtag keys."""
    d = inputs.distinct_posts(spark, data_dir, [
        F.sort_array(F.array_distinct(F.transform(hashtags(F.col("text")),
                                                  lambda h: F.lower(h)))).alias("k")])
    pairs = d.where(F.size("k") >= 2).select(F.explode(F.filter(
        F.flatten(F.transform("k", lambda a: F.transform("k", lambda b: F.struct(
            a.alias("tag_a"), b.alias("tag_b"))))),
        lambda s: s["tag_a"] < s["tag_b"])).alias("pair"))
    return pairs.groupBy(F.col("pair.tag_a").alias("tag_a"),
                         F.col("pair.tag_b").alias("tag_b")).agg(F.count("*").alias("posts"))


def trending_hashtags(spark: SparkSession, data_dir: str, min_posts: int = 5,
                      min_ratio: float = 2.0) -> DataFrame:
    """Hashtags whose daily use jumps against their previous seven days."""
    g = _daily_posts(spark, data_dir).where(F.col("day").isNotNull())
    daynum = F.unix_date("day")
    w = Window.partitionBy("hashtag_key").orderBy(daynum).rangeBetween(-7, -1)
    t = g.select("day", "hashtag_key", F.col("posts").alias("today"),
                 F.coalesce(F.sum("posts").over(w), F.lit(0)).alias("prev_7d"))
    t = t.withColumn("ratio", F.col("today") / (F.col("prev_7d") / 7.0 + 1.0))
    return t.where((F.col("today") >= min_posts) & (F.col("ratio") >= min_ratio)).select(
        "day", "hashtag_key", "today", F.col("prev_7d").cast("long"), "ratio")


def approx_top_hashtags(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Hashtags holding at least ``support`` of all hashtag uses.

    Uses are counted with a combining hash aggregation (partial counts per
    task, then per key), and the total comes from the same counts.
    """
    occ = inputs.valid_posts(spark, data_dir).select(
        F.explode(hashtags(F.col("text"))).alias("h"))
    counts = occ.groupBy(F.lower("h").alias("hashtag_key")).agg(F.count("*").alias("uses_est"))
    total = counts.select(F.sum("uses_est")).scalar()
    return counts.where(F.col("uses_est") >= F.lit(support) * total)
