"""Alerts while negative posts about a keyword surge above their usual level.

The stream keeps counts of negative messages per tag and hour.  Alerts are worked
out anew from those with every micro-batch, so late messages correct them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings.operators import messages
from tidings.operators.scorers import SentenceScorer
from tidings.operators.sentiment import Lexicon
from tidings.session import materialize
from tidings.streaming.jobs import analyzed_documents
from tidings.streaming.runner import read_batch_parts, with_trigger, write_batch_part

RECENT, USUAL = 24, 192  # hours: the last day, and the seven days before it
LEAST = 5  # recent negative messages that an alert needs
NEGATIVE = ["Negative", "Very negative"]
COUNTS = "tag string, hour bigint, negative bigint, first bigint, appended bigint"
NOTICES = "tag string, opened_at timestamp, closed_at timestamp, peak bigint, notice string"


def _hour(time: str, upwards: bool = False) -> Column:
    """Whole hours since 1970, rounded down or up."""
    hours = F.unix_micros(time) / 3_600_000_000
    return F.ceil(hours) if upwards else F.floor(hours)


def hourly_counts(docs: DataFrame) -> DataFrame:
    """Negative messages per tag and hour of creation, with the first full hour
    since a creation and the last hour in which one was appended."""
    return (docs.where(F.col("tag").isNotNull() & F.col("created").isNotNull())
            .groupBy("tag", _hour("created").alias("hour"))
            .agg(F.count_if(F.col("sentiment").isin(NEGATIVE)).alias("negative"),
                 F.min(_hour("created", upwards=True)).alias("first"),
                 F.max(_hour("_appended_at")).alias("appended")))


def alerts(counts: DataFrame, until: int | None = None) -> DataFrame:
    """tag, opened_at, closed_at and peak of every alert that ``counts`` give.

    An alert opens at the first full hour with at least ``LEAST`` negative
    messages in the last day and over 1.5 times the daily mean of the seven days
    before, once a tag is eight days old.  It closes when the last day is down to
    that mean.  ``peak`` is the largest count of a day until then.  With ``until``
    only hours up to it have passed, and an alert may still be open (null).

    Counts of a day change only at some hours, so only those are looked at: the
    rows of a tag follow its hours with negative messages, not its messages.
    """
    hours = counts.groupBy("tag", "hour").agg(F.sum("negative").alias("n"), F.min("first").alias("first"))

    def change(after: int, recent: Column | int, before: Column | int) -> Column:
        return F.struct((F.col("hour") + after).alias("at"), F.lit(recent).cast("bigint").alias("recent"),
                        F.lit(before).cast("bigint").alias("before"))

    n = F.col("n")
    moves = hours.where("n > 0").select("tag", F.explode(F.array(
        change(1, n, 0), change(1 + RECENT, -n, n), change(1 + USUAL, 0, -n))).alias("c")).select("tag", "c.*")
    old_enough = hours.groupBy("tag").agg((F.min("first") + USUAL).alias("start"))
    steps = (moves.union(old_enough.select("tag", "start", F.lit(0), F.lit(0)))
             .groupBy("tag", "at").agg(F.sum("recent").alias("recent"), F.sum("before").alias("before"))
             .join(old_enough, "tag"))
    if until is not None:
        steps = steps.where(F.col("at") <= until)
    in_order = Window.partitionBy("tag").orderBy("at")
    steps = steps.withColumns({c: F.sum(c).over(in_order) for c in ("recent", "before")})
    signal = (F.when((F.col("recent") >= LEAST) & (14 * F.col("recent") > 3 * F.col("before"))
                     & (F.col("at") >= F.col("start")), True)
              .when(7 * F.col("recent") <= F.col("before"), False))
    steps = steps.withColumn("on", F.coalesce(F.last(signal, ignorenulls=True).over(in_order), F.lit(False)))
    steps = steps.withColumn("was_on", F.lag("on", 1, False).over(in_order))
    steps = steps.withColumn("number", F.sum((F.col("on") & ~F.col("was_on")).cast("int")).over(in_order))
    time = F.timestamp_seconds(F.col("at") * 3600)
    return (steps.where(F.col("on") | F.col("was_on")).groupBy("tag", "number")
            .agg(F.min(F.when(F.col("on"), time)).alias("opened_at"), F.min(F.when(~F.col("on"), time)).alias("closed_at"),
                 F.max(F.when(F.col("on"), F.col("recent"))).alias("peak")).drop("number"))


def _notices(now: DataFrame, before: DataFrame) -> DataFrame:
    """The alerts of ``now`` and those that are gone, each with what is new about it."""
    old = before.where("notice IS NULL OR notice != 'withdrawn'").select(
        "tag", "opened_at", F.struct("closed_at", "peak").alias("old"))
    both = now.withColumn("new", F.struct("closed_at", "peak")).join(old, ["tag", "opened_at"], "full")
    notice = (F.when(F.col("new").isNull(), "withdrawn").when(F.col("old").isNull(), "opened")
              .when(F.col("old.closed_at").isNull() & F.col("new.closed_at").isNotNull(), "closed")
              .when(~F.col("old.closed_at").eqNullSafe(F.col("new.closed_at")), "corrected"))
    last = F.coalesce("new", "old")
    return both.select("tag", "opened_at", last["closed_at"].alias("closed_at"), last["peak"].alias("peak"),
                       notice.alias("notice"))


def sentiment_alerts_stream(topic_stream: DataFrame, lexicon: Lexicon | SentenceScorer, path: str,
                            checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Follow the topic and keep the alerts below ``path``.

    Each micro-batch adds its counts and then the alerts as they stand at the
    latest hour in which a message was appended; ``read_notices`` gives what
    became known with each.  A batch that runs again writes the same once more.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        docs = analyzed_documents(messages.decode_messages(batch), lexicon)
        write_batch_part(hourly_counts(docs), f"{path}/counts", batch_id)
        counts = read_counts(spark, path).where(F.col("batch_id") <= batch_id)
        now = counts.agg(F.max("appended")).first()[0]
        earlier = read_batch_parts(spark, f"{path}/alerts", NOTICES).where(F.col("batch_id") == batch_id - 1)
        current = alerts(counts, now if now is not None else 0)
        # The batch's own folder may be there from a run that broke off.
        write_batch_part(materialize(_notices(current, earlier), "alerts"), f"{path}/alerts", batch_id)

    return with_trigger(topic_stream.writeStream.foreachBatch(process)
                        .option("checkpointLocation", checkpoint), trigger).start()


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_batch_parts(spark, f"{path}/counts", COUNTS)


def read_notices(spark: SparkSession, path: str) -> DataFrame:
    """What each micro-batch made known: alerts opened, closed, corrected or withdrawn."""
    return read_batch_parts(spark, f"{path}/alerts", NOTICES).where("notice IS NOT NULL")
