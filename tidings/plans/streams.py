"""Streaming jobs run over landed tables until the input is exhausted.

Each job streams the landed file with an available-now trigger into a fresh
run folder under the shared folder, then returns the table it maintains, so
the streamed result can be compared with the same job in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings import schemas
from tidings.operators import search
from tidings.plans import corpus, inputs
from tidings.session import materialize, run_dir, table_dir
from tidings.sources import index
from tidings.sources.index import read_index
from tidings.sources.parts import PartTable, delete_ids, restore_ids
from tidings.sources.sinks import delete_from_days, publish_topic, read_days, write_days
from tidings.sources.tables import read_stream, read_table, read_topic_stream, table_path
from tidings.streaming import alerts, jobs
from tidings.streaming.runner import latest_by_key, read_batch_parts, run_until_done
from tidings.functions.timefmt import utc_date

NOW = "available-now"
# A published record: its fields and, in ``value``, their JSON.
MESSAGE = ["id", "tag", "tweet", "language", "created", "countryCode", "countryName", "lat", "lon",
           "value"]


def _raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, "raw_posts"), "raw_posts")


def _topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic_stream(spark, table_path(data_dir, "topic_messages"))


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wire messages published by the ingest stream over all landed posts."""
    run = run_dir(spark, "ingest_stream")
    gaz_path = f"{run}/gazetteer"
    inputs.gazetteer(spark, data_dir).write.parquet(gaz_path)
    q = jobs.ingest_stream(_raw_stream(spark, data_dir), inputs.track_terms(spark, data_dir),
                           spark.read.parquet(gaz_path), f"{run}/checkpoint",
                           out_path=f"{run}/topic", trigger=NOW)
    run_until_done(q)
    return spark.read.parquet(f"{run}/topic").select(*MESSAGE)


def ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch re-ingest of all landed posts, one wire record per post id, by day.

    The records stay in the table ``wire`` (see ``table_dir``), where a rerun
    replaces the days that it writes.
    """
    terms = inputs.track_terms(spark, data_dir)
    tracked = inputs.tracked_posts(spark, data_dir)
    wire = jobs.wire_messages(tracked, terms, inputs.gazetteer(spark, data_dir))
    records = wire.withColumn("day", utc_date("created")).select(
        "day", "id", "tag", "tweet", "language", "created", "countryCode", "countryName",
        "lat", "lon")
    path = table_dir(spark, data_dir, "wire")
    restore_ids(spark, path)
    write_days(records, path)
    return read_days(spark, path, records.schema)


def _analyze(spark: SparkSession, data_dir: str) -> str:
    """Runs the analysis from the topic's beginning; returns the run's folder."""
    run, path = run_dir(spark, "analyze_stream"), table_dir(spark, data_dir, "index")
    restore_ids(spark, path)
    q = jobs.analyze_stream(_topic_stream(spark, data_dir), inputs.lexicon(spark, data_dir),
                            path, f"{run}/rejects", f"{run}/checkpoint",
                            preview_path=f"{run}/preview", trigger=NOW)
    run_until_done(q)
    return run


def analyze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search index after the analysis stream has consumed the whole topic.

    The index stays in the table ``index`` (see ``table_dir``).  Messages that it
    holds from an earlier run count once.
    """
    _analyze(spark, data_dir)
    return read_index(spark, table_dir(spark, data_dir, "index"))


def compact_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """All document versions stored after the index of the whole topic is compacted: one of each."""
    path = table_dir(spark, data_dir, "index")
    _analyze(spark, data_dir)
    index.compact_index(spark, path)
    return PartTable(spark, path).read(index.DOCUMENT_SCHEMA).select(*schemas.ANALYZED_COLUMNS)


def search_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most relevant posts of the search index for each tracked term.

    The index's words stay in the table ``index_words`` (see ``table_dir``).
    """
    path = table_dir(spark, data_dir, "index_words")
    search.store_postings(analyze_stream(spark, data_dir), path)
    return search.search(read_table(spark, data_dir, "track_terms").select("pos", "term"), path)


def preview_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records previewed for each micro-batch of the analysis stream."""
    run = _analyze(spark, data_dir)
    return read_batch_parts(spark, f"{run}/preview")


def reindex_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the whole index in batch from the topic; rejects are written too.

    The new documents replace those that the table ``index`` held, in one step.
    """
    from tidings.operators import messages
    from tidings.plans.topic import route_rejects, topic
    decoded = materialize(messages.decode_messages(topic(spark, data_dir)), "decoded")
    route_rejects(decoded, f"{run_dir(spark, 'reindex_topic')}/rejects")
    docs = index.latest_versions(jobs.analyzed_documents(decoded, inputs.lexicon(spark, data_dir)))
    path = table_dir(spark, data_dir, "index")
    restore_ids(spark, path)
    PartTable(spark, path).replace(docs)
    return read_index(spark, path)


def purge_deleted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid posts that no deletion notice names.

    The deleted posts also leave the tables ``wire``, ``daily_posts`` and
    ``index`` (see ``table_dir``), and copies that arrive there later stay out of
    sight.  A rebuild of a table brings back what its source still holds, so it
    has to be followed by another purge.
    """
    deleted = materialize(inputs.raw_posts(spark, data_dir).where("id IS NOT NULL AND text IS NULL")
                          .select("id").distinct(), "deleted_posts")
    for name in ("wire", "daily_posts"):
        delete_from_days(deleted, table_dir(spark, data_dir, name))
    path = table_dir(spark, data_dir, "index")
    if delete_ids(deleted, path):
        index.compact_index(spark, path)
    posts = inputs.valid_posts(spark, data_dir)
    return posts.join(deleted, "id", "left_anti").select(*posts.columns)


def republish_lost_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of tracked posts that the topic lacks, published again.

    A post counts as delivered when an accepted message carries its id.
    Delivered posts go before any place is looked up, and copies that would
    give equal messages are sent once.
    """
    from tidings.operators import messages
    from tidings.plans.topic import topic
    delivered = messages.accepted(messages.decode_messages(topic(spark, data_dir))).select("id")
    lost = inputs.valid_posts(spark, data_dir).join(delivered, "id", "left_anti")
    wire = jobs.wire_messages(lost, inputs.track_terms(spark, data_dir),
                              inputs.gazetteer(spark, data_dir)).select(*MESSAGE).dropDuplicates()
    path = f"{run_dir(spark, 'republish_lost_posts')}/topic"
    publish_topic(wire, path=path)
    return spark.read.parquet(path)


def dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid posts streamed once per id."""
    run = run_dir(spark, "dedup_stream")
    run_until_done(jobs.dedup_stream(_raw_stream(spark, data_dir), f"{run}/out",
                                     f"{run}/checkpoint", trigger=NOW))
    return spark.read.parquet(f"{run}/out")


def keyword_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute tracked-post counts by tag after the whole stream."""
    run = run_dir(spark, "keyword_counts_stream")
    run_until_done(jobs.keyword_counts_stream(
        _raw_stream(spark, data_dir), inputs.track_terms(spark, data_dir), f"{run}/out",
        f"{run}/checkpoint", trigger=NOW))
    return latest_by_key(read_batch_parts(spark, f"{run}/out"), ["window_start", "tag"])


def hashtag_trends_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding one-hour hashtag counts after the whole stream."""
    run = run_dir(spark, "hashtag_trends_stream")
    run_until_done(jobs.hashtag_trends_stream(_raw_stream(spark, data_dir), f"{run}/out",
                                              f"{run}/checkpoint", trigger=NOW))
    out = latest_by_key(read_batch_parts(spark, f"{run}/out"), ["window_start", "hashtag_key"])
    return out.select("window_start", "window_end", "hashtag_key", "posts")


def sentiment_timeline_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed ten-minute windows, plus the windows still open when input ends."""
    run = run_dir(spark, "sentiment_timeline_stream")
    run_until_done(jobs.scored_posts_stream(
        _raw_stream(spark, data_dir), inputs.track_terms(spark, data_dir),
        inputs.lexicon(spark, data_dir), f"{run}/scored", f"{run}/scored_checkpoint", trigger=NOW))
    run_until_done(jobs.sentiment_timeline_stream(
        jobs.read_scored_posts(spark, f"{run}/scored"), f"{run}/out", f"{run}/checkpoint", trigger=NOW))
    closed = spark.read.parquet(f"{run}/out")
    return closed.unionByName(jobs.read_open_windows(spark, f"{run}/checkpoint"))


def country_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyzed messages per country and sentiment after the whole topic."""
    run = run_dir(spark, "country_sentiment_stream")
    run_until_done(jobs.country_sentiment_stream(
        _topic_stream(spark, data_dir), inputs.lexicon(spark, data_dir), f"{run}/out",
        f"{run}/checkpoint", trigger=NOW))
    return jobs.read_country_sentiment(spark, f"{run}/out")


def predict_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed topic messages labelled by the saved text model."""
    model = corpus.saved_model(spark, data_dir)
    run = run_dir(spark, "predict_stream")
    run_until_done(jobs.predict_stream(_topic_stream(spark, data_dir), model, f"{run}/out",
                                       f"{run}/checkpoint", trigger=NOW))
    return spark.read.parquet(f"{run}/out")


def sentiment_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts about surges of negative messages per keyword, after the whole topic
    and the time until all have closed."""
    run = run_dir(spark, "sentiment_alerts_stream")
    run_until_done(alerts.sentiment_alerts_stream(
        _topic_stream(spark, data_dir), inputs.lexicon(spark, data_dir), run, f"{run}/checkpoint", trigger=NOW))
    return alerts.alerts(alerts.read_counts(spark, run))
