"""What is handed to the Kafka connector, which needs no server to be seen."""

import pytest
from pyspark.sql.readwriter import DataFrameWriter
from pyspark.sql.streaming.readwriter import DataStreamReader, DataStreamWriter

from tidings.operators.posts import TrackTerms
from tidings.sources.sinks import publish_topic
from tidings.sources.tables import read_stream, read_topic_stream
from tidings.streaming import jobs

BROKER = {"kafka.bootstrap.servers": "broker.example:9092"}


@pytest.fixture
def handed(monkeypatch):
    """The format, options and rows' schema that reach a connector."""
    seen = {}

    def note(kind, last):
        monkeypatch.setattr(kind, "format", lambda self, name: seen.update(format=name) or self)
        monkeypatch.setattr(kind, "options", lambda self, **given: seen.update(given) or self)
        monkeypatch.setattr(kind, last, lambda self: seen.update(rows=self._df) or "started")

    note(DataFrameWriter, "save")
    note(DataStreamWriter, "start")
    note(DataStreamReader, "load")
    return seen


def test_batch_messages_have_only_a_value(spark, handed):
    publish_topic(spark.createDataFrame([(1, '{"id":1}')], "id bigint, value string"), {**BROKER, "topic": "posts"})
    rows = handed.pop("rows")
    assert handed == {"format": "kafka", "topic": "posts", **BROKER}
    assert rows.dtypes == [("value", "binary")] and bytes(rows.first().value) == b'{"id":1}'


def test_streamed_messages_have_only_a_value(spark, sf0001, handed, scratch_dir):
    places = spark.createDataFrame([], "place_key string, countryCode string, countryName string, lat double, lon double")
    posts = read_stream(spark, f"{sf0001}/raw_posts.parquet", "raw_posts")
    assert jobs.ingest_stream(posts, TrackTerms.from_list("tea"), places, f"{scratch_dir}/checkpoint",
                              kafka={**BROKER, "topic": "posts"}) == "started"
    rows = handed.pop("rows")
    assert handed == {"format": "kafka", "topic": "posts", **BROKER}
    assert rows.dtypes == [("value", "binary")] and rows.isStreaming


def test_the_topic_is_read_from_its_beginning(spark, handed):
    read_topic_stream(spark, kafka={**BROKER, "subscribe": "posts"})
    del handed["rows"]
    assert handed == {"format": "kafka", "startingOffsets": "earliest", "subscribe": "posts", **BROKER}
    read_topic_stream(spark, kafka={**BROKER, "subscribe": "posts", "startingOffsets": "latest"})
    assert handed["startingOffsets"] == "latest"
