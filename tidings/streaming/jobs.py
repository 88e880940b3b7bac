"""The streaming jobs.  Each takes streaming DataFrames and output folders,
starts one checkpointed query and returns it; ``read_*`` functions give the
content of the tables the jobs maintain."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings import schemas
from tidings.functions.geo import geo_point
from tidings.functions.text import hashtags, sentences, strip_periods, words
from tidings.operators import messages, places, posts, sentiment
from tidings.operators.scorers import SentenceScorer
from tidings.session import materialize
from tidings.sources.index import DOCUMENT_SCHEMA, MESSAGE_ORDER, send_documents
from tidings.sources.parts import PartTable
from tidings.streaming.runner import (has_batch_part, read_batch_parts, with_trigger,
                                      write_batch_part)


# ---------------------------------------------------------------- ingest

def wire_messages(raw: DataFrame, terms: posts.TrackTerms, gazetteer: DataFrame) -> DataFrame:
    """Raw posts to wire messages: drop notices, keep tracked posts, tag them,
    look their place up and encode the record as JSON in ``value``."""
    tracked = posts.track_filter(posts.drop_notices(raw), terms)
    tagged = tracked.withColumn("tag", posts.keyword_tag(F.col("text"), terms))
    geo = places.geocode(tagged, gazetteer)
    rec = geo.select("id", "tag", F.col("text").alias("tweet"), F.col("lang").alias("language"),
                     F.col("created_at").alias("created"), "countryCode", "countryName",
                     "lat", "lon")
    return messages.encode_wire(rec)


def ingest_stream(raw_stream: DataFrame, terms: posts.TrackTerms, gazetteer: DataFrame,
                  checkpoint: str, out_path: str | None = None, kafka: dict | None = None,
                  trigger: str | None = None) -> StreamingQuery:
    """Continuously publish one keyless JSON message per tracked post.

    With ``kafka`` options (``kafka.bootstrap.servers``, ``topic``) messages
    go to the broker; otherwise to a Parquet folder of the same records,
    whose sink log makes the output exactly-once across restarts.
    """
    wire = wire_messages(raw_stream, terms, gazetteer)
    if kafka is not None:
        writer = (wire.select(F.col("value").cast("binary").alias("value"))
                  .writeStream.format("kafka").options(**kafka))
    else:
        writer = wire.writeStream.format("parquet").option("path", out_path)
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    return with_trigger(writer, trigger).start()


# ---------------------------------------------------------------- analysis

def analyzed_documents(decoded: DataFrame, lexicon: sentiment.Lexicon | SentenceScorer) -> DataFrame:
    """Index documents of accepted messages: period-free tweet, last-sentence
    sentiment (else the incoming one), processing time and geo point, plus
    the message position used to pick the latest document per id."""
    acc = messages.accepted(decoded)
    acc = acc.select(*messages.DECODED_WIRE, F.col("appended_at").alias("_appended_at"),
                     F.col("partition").alias("_partition"), F.col("offset").alias("_offset"))
    out = sentiment.analyze(acc, lexicon, "tweet", incoming_sentiment="sentiment",
                            key=["_partition", "_offset"])
    out = out.withColumn("timeStamp", F.current_timestamp())
    return out.select(*schemas.ANALYZED_COLUMNS, *MESSAGE_ORDER)


def analyze_stream(topic_stream: DataFrame, lexicon: sentiment.Lexicon | SentenceScorer, index_path: str,
                   rejects_path: str, checkpoint: str, preview_path: str | None = None,
                   trigger: str | None = None, es_options: dict | None = None) -> StreamingQuery:
    """Decode, reject, analyze and upsert messages into the search index.

    Each micro-batch adds its documents to the index, which ``read_index``
    reads, and writes its rejects and a preview of its first ten records
    (without id and created).  A replayed batch changes nothing.  With
    ``es_options`` the documents also go to Elasticsearch.
    """
    index = PartTable(topic_stream.sparkSession, index_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = messages.decode_messages(batch).persist()
        write_batch_part(messages.rejected(decoded).select(
            "topic", "partition", "offset", "appended_at", "reason", "value"),
            rejects_path, batch_id)
        part = index.write(analyzed_documents(decoded, lexicon))
        index.change(lambda parts: [*parts, part])
        docs = index.read(DOCUMENT_SCHEMA, [part])
        if es_options is not None:
            send_documents(docs, es_options)
        preview = docs.drop("id", "created", *MESSAGE_ORDER).limit(10)
        if preview_path is not None:
            write_batch_part(preview, preview_path, batch_id)
            preview = read_batch_parts(preview.sparkSession, f"{preview_path}/batch_id={batch_id}")
        rows = preview.collect()
        print(f"-------- batch {batch_id}: {len(rows)} records --------", flush=True)
        for row in rows:
            print(row.asDict(), flush=True)
        decoded.unpersist()

    writer = (topic_stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def read_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    return read_batch_parts(spark, rejects_path)


# ---------------------------------------------------------------- post streams

def dedup_stream(raw_stream: DataFrame, out_path: str, checkpoint: str,
                 trigger: str | None = None, max_lateness: str | None = None) -> StreamingQuery:
    """Emit each valid post id once, however late its copies arrive.

    The ids seen are kept in the state store (use the RocksDB provider for
    large state); the checkpoint keeps them across restarts.  With
    ``max_lateness`` (such as ``"7 days"``) an id is forgotten once the event
    time has moved that far past it, which bounds the state; a copy arriving
    later than that would be emitted again.
    """
    valid = posts.drop_notices(raw_stream)
    if max_lateness:
        valid = (valid.withWatermark("created_at", max_lateness)
                 .dropDuplicatesWithinWatermark(["id"]))
    else:
        valid = valid.dropDuplicates(["id"])
    out = valid.select("id", "created_at", "text", F.col("user.screen_name").alias("screen_name"))
    writer = (out.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return with_trigger(writer, trigger).start()


def _update_table(counts: DataFrame, out_path: str, checkpoint: str,
                  trigger: str | None) -> StreamingQuery:
    """Run an update-mode aggregation whose changed rows are written per batch."""
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: write_batch_part(df, out_path, bid))
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def _bounded(df: DataFrame, max_lateness: str | None) -> DataFrame:
    """Optionally bound aggregation state: windows older than the watermark
    are finalised and rows later than ``max_lateness`` are left out."""
    return df.withWatermark("created_at", max_lateness) if max_lateness else df


def keyword_counts_stream(raw_stream: DataFrame, terms: posts.TrackTerms, out_path: str,
                          checkpoint: str, trigger: str | None = None,
                          max_lateness: str | None = None) -> StreamingQuery:
    """Running per-minute counts of tracked posts by tag; by default every row
    counts, however late (the state keeps every minute)."""
    t = _bounded(posts.track_filter(posts.drop_notices(raw_stream), terms).where(
        F.col("created_at").isNotNull()), max_lateness)
    counts = (t.groupBy(F.window("created_at", "1 minute").alias("w"),
                        posts.keyword_tag(F.col("text"), terms).alias("tag"))
              .agg(F.count("*").alias("posts"))
              .select(F.col("w.start").alias("window_start"), "tag", "posts"))
    return _update_table(counts, out_path, checkpoint, trigger)


def hashtag_trends_stream(raw_stream: DataFrame, out_path: str, checkpoint: str,
                          trigger: str | None = None,
                          max_lateness: str | None = None) -> StreamingQuery:
    """Sliding one-hour hashtag counts every ten minutes; a row counts once
    per hashtag key however often it repeats it.  By default no row is left
    out as late."""
    v = _bounded(posts.drop_notices(raw_stream).where(F.col("created_at").isNotNull()),
                 max_lateness).select(
        "created_at", F.explode(F.array_distinct(F.transform(
            hashtags(F.col("text")), lambda h: F.lower(h)))).alias("hashtag_key"))
    counts = (v.groupBy(F.window("created_at", "1 hour", "10 minutes").alias("w"), "hashtag_key")
              .agg(F.count("*").alias("posts"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "hashtag_key", "posts"))
    return _update_table(counts, out_path, checkpoint, trigger)


def scored_posts_stream(raw_stream: DataFrame, terms: posts.TrackTerms, lexicon: sentiment.Lexicon,
                        out_path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Creation time and sentiment of every tracked post, one folder per
    micro-batch, where a lexicon of any size can be joined.

    A finished folder is never written again, so a query that follows them
    (``read_scored_posts``) sees each post once, also after a restart.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        if not has_batch_part(batch.sparkSession, out_path, batch_id):
            tracked = posts.track_filter(posts.drop_notices(batch), terms)
            last = F.try_element_at(sentences(strip_periods(F.col("text"))), F.lit(-1))
            rows = tracked.select("created_at", F.when(last.isNotNull(), words(last)).alias("words"))
            rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "scored_posts")
            write_batch_part(lexicon.with_score(rows, F.col("words"), "score", ["row"]).select(
                "created_at", sentiment.sentiment_class(F.col("score")).alias("sentiment")),
                out_path, batch_id)

    writer = raw_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def read_scored_posts(spark: SparkSession, path: str) -> DataFrame:
    """The output of ``scored_posts_stream`` as a stream."""
    return (spark.readStream.schema("created_at timestamp, sentiment string, batch_id int")
            .option("basePath", path).parquet(f"{path}/batch_id=*"))


def sentiment_timeline_stream(scored: DataFrame, out_path: str, checkpoint: str,
                              trigger: str | None = None) -> StreamingQuery:
    """Ten-minute sentiment counts of scored posts over event time with a
    one-hour watermark.

    Windows are appended to ``out_path`` once the watermark passes them, and
    state is dropped then; rows older than the watermark are left out.
    """
    counts = (scored.withWatermark("created_at", "1 hour")
              .groupBy(F.window("created_at", "10 minutes"), "sentiment")
              .agg(F.count("*").alias("posts"))
              .select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "sentiment", "posts"))
    writer = (counts.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return with_trigger(writer, trigger).start()


def read_open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows still held in the state of ``sentiment_timeline_stream``: those
    the watermark has not closed yet when the input ends."""
    st = spark.read.format("statestore").load(checkpoint)
    # The state value is the count's aggregation buffer, a single field.
    buffer = st.schema["value"].dataType.fieldNames()[0]
    return st.select(F.col("key.window.start").alias("window_start"),
                     F.col("key.window.end").alias("window_end"),
                     F.col("key.sentiment").alias("sentiment"),
                     F.col("value")[buffer].alias("posts"))


# ---------------------------------------------------------------- topic streams

def country_sentiment_stream(topic_stream: DataFrame, lexicon: sentiment.Lexicon,
                             out_path: str, checkpoint: str,
                             trigger: str | None = None) -> StreamingQuery:
    """Running counts of analyzed messages per country and sentiment; values
    sent again count again.

    Each micro-batch writes its own counts, which ``read_country_sentiment``
    adds up, so a lexicon of any size can be joined within the batch.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        docs = analyzed_documents(messages.decode_messages(batch), lexicon)
        write_batch_part(docs.groupBy("countryCode", "sentiment").agg(
            F.count("*").alias("messages")), out_path, batch_id)

    writer = (topic_stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def read_country_sentiment(spark: SparkSession, out_path: str) -> DataFrame:
    """The counts of ``country_sentiment_stream`` so far."""
    parts = read_batch_parts(spark, out_path, "countryCode string, sentiment string, messages bigint")
    return parts.groupBy("countryCode", "sentiment").agg(F.sum("messages").alias("messages"))


def predict_stream(topic_stream: DataFrame, model: PipelineModel, out_path: str,
                   checkpoint: str, trigger: str | None = None,
                   mapping: dict[int, str] | None = None) -> StreamingQuery:
    """Label each accepted message with the k-means model's sentiment and its
    geo point.  The model is loaded once by the caller and applied to the
    stream; tweets are used as received."""
    from tidings.plans.corpus import predict
    acc = messages.accepted(messages.decode_messages(topic_stream)).select(
        "id", "tweet", geo_point(F.col("lat"), F.col("lon")).alias("location"))
    labelled = predict(model, acc, text_col="tweet", mapping=mapping).select(
        "id", "tweet", "prediction", "sentiment", "location")
    writer = (labelled.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return with_trigger(writer, trigger).start()
