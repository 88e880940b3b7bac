"""Declared schemas of every table and record the engine reads or writes."""

from pyspark.sql import types as T

# A post as collected from the source, with the author's profile nested.
RAW_POST = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("user", T.StructType([
        T.StructField("screen_name", T.StringType()),
        T.StructField("location", T.StringType()),
    ])),
    T.StructField("entities", T.StructType([
        T.StructField("hashtags", T.ArrayType(T.StructType([
            T.StructField("text", T.StringType()),
        ]))),
    ])),
])

# One message of the topic between ingest and analysis, Kafka-shaped.
TOPIC_MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Field order of a wire record, as published on the topic.
WIRE_FIELDS = ["id", "tag", "sentiment", "tweet", "timeStamp", "lat", "lon",
               "language", "created", "countryCode", "countryName"]

# How a wire record's JSON is read: dates stay text until parsed with the
# accepted formats; numbers must be JSON numbers.
WIRE_JSON = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("tweet", T.StringType()),
    T.StructField("timeStamp", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("language", T.StringType()),
    T.StructField("created", T.StringType()),
    T.StructField("countryCode", T.StringType()),
    T.StructField("countryName", T.StringType()),
    T.StructField("_corrupt", T.StringType()),
])

# The analyzed record that the search index holds.
ANALYZED_COLUMNS = ["id", "tag", "sentiment", "tweet", "timeStamp", "lat", "lon",
                    "location", "language", "created", "countryCode", "countryName"]

# A stored geocoder answer.
GEOCODE_RESPONSE = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
])

GAZETTEER = T.StructType([
    T.StructField("place_key", T.StringType()),
    T.StructField("countryCode", T.StringType()),
    T.StructField("countryName", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

TRACK_TERMS = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("term", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("weight", T.IntegerType()),
])

# The labelled corpus as CSV text: every field is read as a string and the
# label is converted strictly afterwards.
CORPUS_TEXT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("user_location", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("sentiment_vader", T.StringType()),
])
