"""Streaming jobs equal their batch counterparts, across several micro-batches
and a restart from the checkpoint."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_root
from tidings.functions.text import hashtags
from tidings.operators import messages, posts, sentiment
from tidings.plans import inputs, streams
from tidings.sources.index import read_index
from tidings.sources.tables import read_stream, read_table
from tidings.streaming import jobs
from tidings.streaming.runner import latest_by_key, read_batch_parts, run_until_done

NOW = "available-now"
PARTS = 4


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "sf0.01")


def split(table_path, folder, parts=PARTS):
    """Land a table as ``parts`` files in arrival order: the first files now,
    the rest later, to drive several micro-batches and a restart."""
    os.makedirs(folder, exist_ok=True)
    t = pq.read_table(table_path)
    step = -(-t.num_rows // parts)
    chunks = [t.slice(i * step, step) for i in range(parts)]
    return [(lambda i=i, c=c: pq.write_table(c, os.path.join(folder, f"part-{i:03d}.parquet")))
            for i, c in enumerate(chunks)]


def run_in_two_goes(land, start):
    """Land half the files, run, land the rest, run again from the checkpoint."""
    for w in land[: len(land) // 2]:
        w()
    run_until_done(start())
    for w in land[len(land) // 2:]:
        w()
    run_until_done(start())


def test_dedup_stream_emits_each_id_once(spark, d, scratch_dir):
    land = split(f"{d}/raw_posts.parquet", f"{scratch_dir}/in")
    start = lambda: jobs.dedup_stream(read_stream(spark, f"{scratch_dir}/in", "raw_posts", 1),
                                      f"{scratch_dir}/out", f"{scratch_dir}/ck", trigger=NOW)
    run_in_two_goes(land, start)
    out = spark.read.parquet(f"{scratch_dir}/out")
    ids = posts.distinct_posts(inputs.raw_posts(spark, d)).select("id")
    assert out.count() == out.select("id").distinct().count() == ids.count()
    assert out.select("id").exceptAll(ids).count() == 0


def test_keyword_counts_stream_equals_batch(spark, d, scratch_dir):
    terms = inputs.track_terms(spark, d)
    land = split(f"{d}/raw_posts.parquet", f"{scratch_dir}/in")
    start = lambda: jobs.keyword_counts_stream(
        read_stream(spark, f"{scratch_dir}/in", "raw_posts", 1), terms, f"{scratch_dir}/out",
        f"{scratch_dir}/ck", trigger=NOW)
    run_in_two_goes(land, start)
    got = latest_by_key(read_batch_parts(spark, f"{scratch_dir}/out"), ["window_start", "tag"])
    t = posts.track_filter(inputs.valid_posts(spark, d), terms).where(F.col("created_at").isNotNull())
    want = t.groupBy(F.window("created_at", "1 minute").start.alias("window_start"),
                     posts.keyword_tag(F.col("text"), terms).alias("tag")).agg(F.count("*").alias("posts"))
    cols = ["window_start", "tag", "posts"]
    assert spark_rows(got, cols) == spark_rows(want, cols)


def test_hashtag_trends_stream_equals_batch(spark, d, scratch_dir):
    land = split(f"{d}/raw_posts.parquet", f"{scratch_dir}/in")
    start = lambda: jobs.hashtag_trends_stream(
        read_stream(spark, f"{scratch_dir}/in", "raw_posts", 1), f"{scratch_dir}/out",
        f"{scratch_dir}/ck", trigger=NOW)
    run_in_two_goes(land, start)
    got = latest_by_key(read_batch_parts(spark, f"{scratch_dir}/out"), ["window_start", "hashtag_key"])
    v = inputs.valid_posts(spark, d).where(F.col("created_at").isNotNull()).select(
        "created_at", F.explode(F.array_distinct(F.transform(hashtags(F.col("text")), F.lower))).alias("k"))
    want = v.groupBy(F.window("created_at", "1 hour", "10 minutes").alias("w"), "k").agg(
        F.count("*").alias("posts")).select(F.col("w.start").alias("window_start"),
                                            F.col("k").alias("hashtag_key"), "posts")
    cols = ["window_start", "hashtag_key", "posts"]
    assert spark_rows(got, cols) == spark_rows(want, cols)


def test_sentiment_timeline_stream_counts_on_time_rows(spark, d, scratch_dir):
    terms, lex = inputs.track_terms(spark, d), inputs.lexicon(spark, d)
    land = split(f"{d}/raw_posts.parquet", f"{scratch_dir}/in")
    joined = sentiment.Lexicon.from_table(read_table(spark, d, "lexicon"), max_embedded=10)

    def start():
        run_until_done(jobs.scored_posts_stream(
            read_stream(spark, f"{scratch_dir}/in", "raw_posts", 1), terms, joined,
            f"{scratch_dir}/scored", f"{scratch_dir}/scored_ck", trigger=NOW))
        return jobs.sentiment_timeline_stream(
            jobs.read_scored_posts(spark, f"{scratch_dir}/scored"), f"{scratch_dir}/out",
            f"{scratch_dir}/ck", trigger=NOW)

    run_in_two_goes(land, start)
    got = spark.read.parquet(f"{scratch_dir}/out").unionByName(
        jobs.read_open_windows(spark, f"{scratch_dir}/ck"))
    keys = got.groupBy("window_start", "sentiment").count()
    assert keys.where("count > 1").count() == 0
    t = posts.track_filter(inputs.valid_posts(spark, d), terms).withColumn(
        "sentiment", sentiment.sentiment_class(sentiment.last_sentence_score(
            F.replace(F.col("text"), F.lit("."), F.lit("")), lex)))
    rows = t.select("created_at", "sentiment").collect()  # file order of the landed table
    allc, on_time, latest = {}, {}, None
    for r in rows:
        ts = r["created_at"]
        if ts is None:
            continue
        minute = ts.replace(second=0, microsecond=0)
        key = (minute.replace(minute=minute.minute - minute.minute % 10), r["sentiment"])
        allc[key] = allc.get(key, 0) + 1
        if latest is None or ts >= latest - dt.timedelta(hours=1):
            on_time[key] = on_time.get(key, 0) + 1
        latest = ts if latest is None else max(latest, ts)
    got_counts = {(r["window_start"], r["sentiment"]): r["posts"] for r in got.collect()}
    for key, n in on_time.items():
        assert got_counts.get(key, 0) >= n, key
    for key, n in got_counts.items():
        assert n <= allc[key], key


def test_analyze_stream_equals_batch_rebuild(spark, d, scratch_dir):
    from tidings.plans.streams import reindex_topic
    lex = inputs.lexicon(spark, d)
    land = split(f"{d}/topic_messages.parquet", f"{scratch_dir}/in")
    start = lambda: jobs.analyze_stream(
        read_stream(spark, f"{scratch_dir}/in", "topic_messages", 1), lex, f"{scratch_dir}/index",
        f"{scratch_dir}/rejects", f"{scratch_dir}/ck", preview_path=f"{scratch_dir}/preview",
        trigger=NOW)
    run_in_two_goes(land, start)
    streamed = read_index(spark, f"{scratch_dir}/index").drop("timeStamp")
    rebuilt = reindex_topic(spark, d).drop("timeStamp")
    cols = streamed.columns
    assert spark_rows(streamed, cols) == spark_rows(rebuilt, cols)
    rejects = jobs.read_rejects(spark, f"{scratch_dir}/rejects")
    decoded = messages.decode_messages(spark.read.parquet(f"{d}/topic_messages.parquet"))
    assert rejects.count() == messages.rejected(decoded).count()
    preview = read_batch_parts(spark, f"{scratch_dir}/preview")
    assert "id" not in preview.columns and "created" not in preview.columns
    assert preview.groupBy("batch_id").count().where("count > 10").count() == 0


def test_ingest_stream_equals_batch(spark, d, scratch_dir):
    terms, gaz = inputs.track_terms(spark, d), inputs.gazetteer(spark, d)
    gaz.write.parquet(f"{scratch_dir}/gaz")
    land = split(f"{d}/raw_posts.parquet", f"{scratch_dir}/in")
    start = lambda: jobs.ingest_stream(
        read_stream(spark, f"{scratch_dir}/in", "raw_posts", 1), terms,
        spark.read.parquet(f"{scratch_dir}/gaz"), f"{scratch_dir}/ck",
        out_path=f"{scratch_dir}/topic", trigger=NOW)
    run_in_two_goes(land, start)
    got = spark.read.parquet(f"{scratch_dir}/topic")
    want = jobs.wire_messages(inputs.raw_posts(spark, d), terms, gaz)
    cols = ["id", "tag", "tweet", "created", "countryCode", "lat", "value"]
    assert spark_rows(got, cols) == spark_rows(want, cols)


@pytest.mark.parametrize("max_embedded", [sentiment.MAX_EMBEDDED, 10])
def test_country_sentiment_stream_equals_batch(spark, d, scratch_dir, max_embedded):
    lex = inputs.lexicon(spark, d)
    streamed = sentiment.Lexicon.from_table(spark.read.parquet(f"{d}/lexicon.parquet"), max_embedded)
    land = split(f"{d}/topic_messages.parquet", f"{scratch_dir}/in")
    start = lambda: jobs.country_sentiment_stream(
        read_stream(spark, f"{scratch_dir}/in", "topic_messages", 1), streamed, f"{scratch_dir}/out",
        f"{scratch_dir}/ck", trigger=NOW)
    run_in_two_goes(land, start)
    got = jobs.read_country_sentiment(spark, f"{scratch_dir}/out")
    docs = jobs.analyzed_documents(messages.decode_messages(
        spark.read.parquet(f"{d}/topic_messages.parquet")), lex)
    want = docs.groupBy("countryCode", "sentiment").agg(F.count("*").alias("messages"))
    cols = ["countryCode", "sentiment", "messages"]
    assert spark_rows(got, cols) == spark_rows(want, cols)


def test_bounded_dedup_state_still_emits_each_id_once(spark, d, scratch_dir):
    land = split(f"{d}/raw_posts.parquet", f"{scratch_dir}/in")
    start = lambda: jobs.dedup_stream(read_stream(spark, f"{scratch_dir}/in", "raw_posts", 1),
                                      f"{scratch_dir}/out", f"{scratch_dir}/ck", trigger=NOW,
                                      max_lateness="7 days")
    run_in_two_goes(land, start)
    out = spark.read.parquet(f"{scratch_dir}/out")
    ids = posts.distinct_posts(inputs.raw_posts(spark, d)).where(
        F.col("created_at").isNotNull()).select("id")
    assert out.count() == out.select("id").distinct().count() == ids.count()


def test_lost_posts_are_those_that_the_topic_lacks(spark, d):
    got = streams.republish_lost_posts(spark, d)
    sent = messages.accepted(messages.decode_messages(read_table(spark, d, "topic_messages")))
    every = streams.ingest_stream(spark, d).dropDuplicates()
    assert got.join(sent, "id", "left_semi").count() == 0
    assert 0 < got.count() == every.join(sent, "id", "left_anti").count()
    assert got.exceptAll(every).count() == 0
