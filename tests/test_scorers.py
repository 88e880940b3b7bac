"""Sentence models in place of the lexicon, in batch and in the stream.  Texts are
made up for the tests."""

import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tidings.operators import sentiment
from tidings.operators.scorers import SentenceScorer, classifier_scorer
from tidings.plans.corpus import classify_held_out
from tidings.sources.index import read_index
from tidings.sources.tables import read_topic_stream
from tidings.streaming import jobs
from tidings.streaming.runner import run_until_done


def shouting(log):
    """A scorer that notes the process of each load."""
    def load():
        with open(log, "a") as notes:
            notes.write(f"{os.getpid()}\n")
        return lambda sentences: ["Very positive" if s.isupper() else "odd" for s in sentences]

    return SentenceScorer(load)


def test_a_model_is_loaded_once_in_a_process(spark, scratch_dir):
    scorer = shouting(f"{scratch_dir}/loads")
    texts = ["one! TWO.", "no end", "", None, "?!", "A! b"] * 50
    table = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string").repartition(40)
    table = table.withColumns({"lat": F.lit(None).cast("double"), "lon": F.lit(None).cast("double")})
    for _ in range(2):
        got = {r.id: (r.sentiment, r.score) for r in sentiment.analyze(table, scorer, "text").collect()}
        assert [got[i] for i in range(6)] == [("Very positive", 2), ("odd", None), (None, None), (None, None),
                                              ("odd", None), ("odd", None)]
    loads = open(f"{scratch_dir}/loads").read().split()
    assert len(loads) == len(set(loads)) <= 16


def test_the_stream_takes_a_model(spark, sf0001, scratch_dir):
    run_until_done(jobs.analyze_stream(
        read_topic_stream(spark, f"{sf0001}/topic_messages.parquet"), shouting(f"{scratch_dir}/loads"),
        f"{scratch_dir}/index", f"{scratch_dir}/rejects", f"{scratch_dir}/checkpoint", trigger="available-now"))
    found = {r.sentiment for r in read_index(spark, f"{scratch_dir}/index").select("sentiment").distinct().collect()}
    assert "odd" in found and not found & set(sentiment.CLASSES[:-1])


def test_a_trained_classifier_gives_its_own_predictions(spark, scratch_dir):
    marks = {-1: "awful", 0: "plain", 1: "gréat🎉"}
    rows = [(f"The {marks[i % 3 - 1]} word{i * 7 % 50}  and word{i * i % 31}", i % 3 - 1) for i in range(300)]
    judged = classify_held_out(spark.createDataFrame(rows, "text string, label int"), scratch_dir + "/classifier")
    scorer = classifier_scorer(PipelineModel.load(scratch_dir + "/classifier/model"), ["-1", "0", "1"])
    both = judged.withColumn("own", scorer.classes(F.col("text"))).collect()
    assert len(both) > 30 and all(r.own == str(r.predicted) == str(r.label) for r in both)
    empty = classify_held_out(judged.select("text", "label").limit(0), scratch_dir + "/none")
    assert empty.count() == 0 and empty.columns == judged.columns
