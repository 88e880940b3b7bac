"""A lexicon too large to embed is joined as a table; results are the same."""

import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_root
from tidings.operators import messages, sentiment
from tidings.plans import inputs
from tidings.streaming.jobs import analyzed_documents


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def lexicons(spark, d):
    table = spark.read.parquet(f"{d}/lexicon.parquet")
    small = sentiment.Lexicon.from_table(table)
    large = sentiment.Lexicon.from_table(table, max_embedded=10)
    assert small.embedded and not large.embedded
    return small, large


def test_analyzed_posts_agree(spark, d, lexicons):
    small, large = lexicons
    posts = inputs.tracked_posts(spark, d).select("id", "text").withColumn(
        "lat", F.lit(None).cast("double")).withColumn("lon", F.lit(None).cast("double"))
    cols = ["id", "tweet", "sentiment", "score"]
    a = sentiment.analyze(posts, small, "text")
    b = sentiment.analyze(posts, large, "text")
    assert spark_rows(a, cols) == spark_rows(b, cols)


def test_sentence_scores_agree(spark, d, lexicons):
    small, large = lexicons
    sent = sentiment.sentence_table(inputs.distinct_posts(spark, d))
    a = small.with_score(sent, F.col("words"), "score", ["id", "sentence_no"])
    b = large.with_score(sent, F.col("words"), "score", ["id", "sentence_no"])
    cols = ["id", "sentence_no", "score"]
    assert spark_rows(a, cols) == spark_rows(b, cols)


def test_message_documents_agree(spark, d, lexicons):
    small, large = lexicons
    decoded = messages.decode_messages(spark.read.parquet(f"{d}/topic_messages.parquet"))
    cols = ["id", "tweet", "sentiment", "location", "_partition", "_offset"]
    assert spark_rows(analyzed_documents(decoded, small), cols) == \
        spark_rows(analyzed_documents(decoded, large), cols)


def test_streams_refuse_a_joined_lexicon(spark, d, lexicons):
    _, large = lexicons
    from tidings.sources.tables import read_stream
    stream = read_stream(spark, f"{d}/raw_posts.parquet", "raw_posts")
    with pytest.raises(ValueError):
        large.with_score(stream, F.array(F.col("text")), "s", ["id"])
