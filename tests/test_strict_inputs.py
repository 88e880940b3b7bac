"""Inputs that look right at a glance but are not, and long term lists."""

import os

import pytest

from tidings.operators.corpus import strict_int
from tidings.operators.messages import decode_messages
from tidings.operators.posts import TrackTerms, keyword_tag, tracked
from tidings.plans import corpus

# Made-up message values.
MALFORMED = ['{"id":1,"tweet":123}', '{"id":1,"tweet":"a","tag":5}', '{"id":1,"tweet":{"a":1}}',
             '{"id":1,"tweet":"a","lat":"NaN"}', '{"id":1,"tweet":"a"} garbage',
             '{"id":1,"tweet":"a"}}', "{'id':1,'tweet':'a'}", '{"id":1,"tweet":"a"},{}', "[]"]
ACCEPTED = ['{"id":1,"tweet":"a"}', ' {"id":null,"tweet":"a","lat":1,"lon":2.5,"other":[1]} ']


def test_malformed_messages_are_rejected(spark):
    df = spark.createDataFrame([(v.encode(),) for v in MALFORMED + ACCEPTED], "value binary")
    got = {bytes(r.value).decode(): r.reason for r in decode_messages(df).collect()}
    assert got == {**dict.fromkeys(MALFORMED, "malformed"), **dict.fromkeys(ACCEPTED)}


def test_labels_allow_no_line_break(spark):
    df = spark.createDataFrame([("1",), ("-1",), ("1\n",), (" 1",)], "x string")
    assert [r[0] for r in df.select(strict_int("x")).collect()] == [1, -1, None, None]


def test_thousands_of_terms(spark):
    terms = TrackTerms(tuple((i, f"term{i}x") for i in range(20_000)) + ((20_000, "two words"),))
    df = spark.createDataFrame([("a Term7x and TERM19999x",), ("words two",), ("none",)], "text string")
    got = df.select(keyword_tag("text", terms).alias("tag"), tracked("text", terms).alias("t")).collect()
    assert [tuple(r) for r in got] == [("term19999x", True), (None, True), (None, False)]


def test_a_damaged_model_is_an_error_and_stays(spark, scratch_dir):
    path = corpus.model_path(spark, scratch_dir)
    os.makedirs(path)
    with pytest.raises(Exception):
        corpus.saved_model(spark, scratch_dir)
    assert os.listdir(path) == []
