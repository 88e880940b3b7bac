"""Jobs without reference SQL, checked by brute force or by their laws."""

import collections
import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_root
from tidings.operators import corpus as C
from tidings.operators import places
from tidings.plans import corpus as model_jobs
from tidings.plans import inputs, sentiment
from tidings.sources.sinks import read_days, write_days
from tidings.sources.tables import read_stream
from tidings.streaming import jobs
from tidings.streaming.runner import run_until_done


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "sf0.01")


def test_top_terms_by_sentiment_brute_force(spark, d):
    stops = {w.lower() for w in C.english_stop_words(spark)}
    occ, posts = collections.Counter(), collections.Counter()
    for r in inputs.analyzed_posts(spark, d).where("sentiment IS NOT NULL").collect():
        ws = [w for w in re.findall(r"[^\W]+", r["tweet"].lower())
              if w not in stops and len(w) > 1 and not w.isdigit()]
        for w in ws:
            occ[(r["sentiment"], w)] += 1
        for w in set(ws):
            posts[(r["sentiment"], w)] += 1
    want = []
    for cls in {k[0] for k in occ}:
        ranked = sorted(((w, n) for (c, w), n in occ.items() if c == cls),
                        key=lambda x: (-x[1], x[0]))[:20]
        want += [(cls, i + 1, w, n, posts[(cls, w)]) for i, (w, n) in enumerate(ranked)]
    got = [tuple(r) for r in sentiment.top_terms_by_sentiment(spark, d).collect()]
    assert sorted(got) == sorted(want)


def test_backfill_replaces_only_written_days(spark, scratch_dir):
    path = os.path.join(scratch_dir, "wire")
    day1, day2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    rows = [(day1, 1, "a"), (day1, 2, "b"), (day2, 3, "c")]
    df = spark.createDataFrame(rows, "day date, id bigint, tag string")
    write_days(df, path)
    write_days(df, path)
    assert sorted(tuple(r) for r in read_days(spark, path, df.schema).collect()) == rows
    write_days(spark.createDataFrame([(day2, 4, "d")], "day date, id bigint, tag string"), path)
    got = sorted(tuple(r) for r in read_days(spark, path, df.schema).collect())
    assert got == [(day1, 1, "a"), (day1, 2, "b"), (day2, 4, "d")]


def test_geocoding_laws(spark, d):
    gaz = inputs.gazetteer(spark, d)
    key = gaz.select("place_key").first()["place_key"]
    # Made-up profiles naming one known place in several spellings.
    locs = [key, f"  {key.upper()} ", f"Somewhere, {key},", None, "", ","]
    posts = spark.createDataFrame([(i, {"screen_name": "u", "location": loc})
                                   for i, loc in enumerate(locs)],
                                  "id bigint, user struct<screen_name:string,location:string>")
    out = places.geocode(posts, gaz).orderBy("id").collect()
    assert len(out) == len(locs)
    assert len({(r["countryCode"], r["lat"], r["lon"]) for r in out[:3]}) == 1
    assert out[0]["countryCode"] is not None
    assert all(r["countryCode"] is None for r in out[3:])


def test_choose_k_laws(spark, d):
    rows = model_jobs.choose_k(spark, d, ks=range(2, 5)).collect()
    assert [r["k"] for r in rows] == [2, 3, 4]
    for r in rows:
        assert -1 <= r["silhouette"] <= 1 and r["clusters_used"] <= r["k"] and r["iterations"] <= 20


def test_cluster_counts_sum_to_tracked_posts(spark, d):
    got = model_jobs.cluster_sentiment_counts(spark, d)
    assert got.agg(F.sum("posts")).first()[0] == inputs.tracked_posts(spark, d).count()
    assert {r["sentiment"] for r in got.collect()} <= {"positive", "negative", "neutral"}


def test_predict_stream_equals_batch(spark, d, scratch_dir):
    model = model_jobs.saved_model(spark, d)
    q = jobs.predict_stream(read_stream(spark, f"{d}/topic_messages.parquet", "topic_messages"),
                            model, f"{scratch_dir}/out", f"{scratch_dir}/ck", trigger="available-now")
    run_until_done(q)
    got = spark.read.parquet(f"{scratch_dir}/out")
    from tidings.operators import messages
    from tidings.functions.geo import geo_point
    acc = messages.accepted(messages.decode_messages(spark.read.parquet(f"{d}/topic_messages.parquet")))
    want = model_jobs.predict(model, acc.select(
        "id", "tweet", geo_point(F.col("lat"), F.col("lon")).alias("location")), text_col="tweet")
    cols = ["id", "tweet", "prediction", "sentiment", "location"]
    assert spark_rows(got, cols) == spark_rows(want, cols)


def test_shuffled_lookup_equals_broadcast_lookup(spark, d):
    from tidings.operators.lookup import lookup_join
    gaz = inputs.gazetteer(spark, d)
    posts = places.with_place(inputs.valid_posts(spark, d)).select("id", "place_key")
    cols = ["id", "place_key", "countryCode", "countryName", "lat", "lon"]
    small = lookup_join(posts, gaz, "place_key")
    large = lookup_join(posts, gaz, "place_key", broadcast_rows=0)
    assert spark_rows(small, cols) == spark_rows(large, cols)
    assert large.count() == posts.count()


def test_lexicon_join_without_broadcast(spark, d, monkeypatch):
    from tidings.operators import sentiment as S
    table = spark.read.parquet(f"{d}/lexicon.parquet")
    small = S.Lexicon.from_table(table)
    large = S.Lexicon.from_table(table, max_embedded=10)
    monkeypatch.setattr(S, "BROADCAST_WORDS", 0)
    sent = S.sentence_table(inputs.distinct_posts(spark, d))
    a = small.with_score(sent, F.col("words"), "score", ["id", "sentence_no"])
    b = large.with_score(sent, F.col("words"), "score", ["id", "sentence_no"])
    cols = ["id", "sentence_no", "score"]
    assert spark_rows(a, cols) == spark_rows(b, cols)


def test_duplicate_copies_compare_nulls_by_position(spark, scratch_dir):
    from tidings.plans import posts as post_jobs
    from tidings.schemas import RAW_POST
    ts = dt.datetime(2026, 3, 1, 12, 0, 0)
    # Made-up copies: pairs that differ only in where a null sits, and one exact pair.
    rows = [
        (1, "a", None, ts, ("x", None), None),
        (1, "a", None, ts, (None, "x"), None),
        (2, "b", "en", ts, ("u", "p"), ([("h",), None],)),
        (2, "b", "en", ts, ("u", "p"), ([None, ("h",)],)),
        (3, "c", "en", ts, ("u", "p"), ([("h",)],)),
        (3, "c", "en", ts, ("u", "p"), ([("h",)],)),
        (4, None, "en", ts, None, None),
        (4, "d", None, ts, None, None),
    ]
    path = os.path.join(scratch_dir, "raw_posts.parquet")
    spark.createDataFrame(rows, RAW_POST).coalesce(1).write.parquet(path)
    got = {r["id"]: (r["copies"], r["identical"]) for r in post_jobs.duplicate_posts(spark, scratch_dir).collect()}
    assert got == {1: (2, False), 2: (2, False), 3: (2, True), 4: (2, False)}
