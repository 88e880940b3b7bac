"""Sketch-based jobs stay within their stated error of the exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from tidings.functions.text import hashtags, words
from tidings.functions.timefmt import utc_date
from tidings.operators.posts import distinct_posts, drop_notices
from tidings.plans import hashtags as hashtag_jobs
from tidings.plans import inputs
from tidings.plans import posts as post_jobs


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "sf0.01")


def test_distinct_users_within_five_percent(spark, d):
    est = {(r["day"], r["tag"]): r["authors_est"]
           for r in post_jobs.approx_distinct_users(spark, d).collect()}
    t = inputs.tracked_posts(spark, d, distinct=False).where(F.col("user.screen_name").isNotNull())
    exact = {(r["day"], r["tag"]): r["n"] for r in t.groupBy(
        utc_date("created_at").alias("day"), "tag").agg(
        F.count_distinct("user.screen_name").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, k


def test_distinct_words_within_five_percent(spark, d):
    est = {(r["day"], r["lang"]): r["words_est"]
           for r in post_jobs.approx_distinct_words(spark, d).collect()}
    p = distinct_posts(inputs.raw_posts(spark, d)).select(
        utc_date("created_at").alias("day"), "lang", F.explode(words("text")).alias("w"))
    exact = {(r["day"], r["lang"]): r["n"] for r in
             p.groupBy("day", "lang").agg(F.count_distinct("w").alias("n")).collect()}
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, k


def test_length_quantiles_within_rank_error(spark, d):
    got = {r["lang"]: r for r in post_jobs.approx_length_quantiles(spark, d).collect()}
    p = distinct_posts(inputs.raw_posts(spark, d)).select("lang", F.char_length("text").alias("n"))
    lengths = {}
    for r in p.collect():
        lengths.setdefault(r["lang"], []).append(r["n"])
    for lang, xs in lengths.items():
        xs.sort()
        row = got[lang]
        assert row["posts"] == len(xs)
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            target = math.ceil(q * len(xs))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(xs) + 1e-9


def test_heavy_hitters(spark, d):
    got = {r["hashtag_key"]: r["uses_est"] for r in hashtag_jobs.approx_top_hashtags(spark, d).collect()}
    occ = drop_notices(inputs.raw_posts(spark, d)).select(F.explode(hashtags("text")).alias("h"))
    exact = {r["k"]: r["n"] for r in occ.groupBy(F.lower("h").alias("k")).agg(
        F.count("*").alias("n")).collect()}
    total = sum(exact.values())
    for k, n in exact.items():
        if n >= 0.01 * total:
            assert k in got and abs(got[k] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert k not in got


def test_sample_is_reproducible_and_sized(spark, d):
    a = {r["id"] for r in post_jobs.sample_posts(spark, d).collect()}
    b = {r["id"] for r in post_jobs.sample_posts(spark, d).collect()}
    other = {r["id"] for r in post_jobs.sample_posts(spark, d, seed=7).collect()}
    ids = {r["id"] for r in distinct_posts(inputs.raw_posts(spark, d)).select("id").collect()}
    n = len(ids)
    assert a == b and a != other and a <= ids
    assert abs(len(a) - 0.1 * n) <= 4 * math.sqrt(n * 0.09)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        c = {r["id"] for r in post_jobs.sample_posts(spark, d).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert c == a
    per_day = {}
    for r in post_jobs.sample_posts(spark, d).select(utc_date("created_at").alias("day")).collect():
        per_day[r["day"]] = per_day.get(r["day"], 0) + 1
    days = {}
    for r in distinct_posts(inputs.raw_posts(spark, d)).select(
            utc_date("created_at").alias("day")).collect():
        days[r["day"]] = days.get(r["day"], 0) + 1
    for day, m in days.items():
        assert abs(per_day.get(day, 0) - 0.1 * m) <= 4 * math.sqrt(m * 0.09) + 1e-9, day
