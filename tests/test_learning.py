"""Clusters that learn day by day, against a plain version.  Texts are made up."""

import datetime as dt

import numpy as np
import pytest

from tidings.operators import corpus as C
from tidings.operators.learning import learn_days

DAYS = [dt.date(2026, 3, d) for d in (1, 2, 5)]
CORPUS = [("bad awful bad", -1), ("awful thing", -1), ("table chair", 0), ("great fine", 1), ("odd", 7)]
POSTS = [(DAYS[0], "bad thing"), (DAYS[0], "great great day"), (DAYS[0], ""), (DAYS[1], "chair day"),
         (DAYS[1], "great chair"), (DAYS[2], "awful day"), (DAYS[2], "awful day"), (None, "bad"), (DAYS[2], None)]


def vectors(spark, texts):
    rows = C.featurize(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")).collect()
    return [r.features.toArray() for r in sorted(rows, key=lambda r: r.i)]


def plain(spark, corpus, posts):
    names = {-1: "negative", 0: "neutral", 1: "positive"}
    known = vectors(spark, [t for t, _ in corpus])
    state = {names[k]: [np.mean(own, axis=0), float(len(own))] for k in names
             if (own := [v for v, (_, label) in zip(known, corpus) if label == k])}
    out = []
    for day in DAYS:
        joined = {name: [] for name in state}
        for v in vectors(spark, [t for d, t in posts if d == day and t is not None]):
            joined[min(state, key=lambda name: round(np.linalg.norm(v - state[name][0]), 9))].append(v)
        for name, own in joined.items():
            old, weight = state[name][0], 0.9 * state[name][1]
            new = (weight * old + np.sum(own, axis=0)) / (weight + len(own)) if own else old
            state[name] = [new, weight + len(own)]
            out.append((day, name, len(own), weight + len(own), np.linalg.norm(new - old)))
    return out


@pytest.mark.parametrize("corpus", [CORPUS, [r for r in CORPUS if r[1] != 0]])
def test_days_are_learned_once_and_in_order(spark, scratch_dir, corpus):
    labelled = spark.createDataFrame(corpus, "text string, sentiment_vader int")
    posts = spark.createDataFrame(POSTS, "day date, text string")
    want = plain(spark, corpus, POSTS)
    for until in (DAYS[1], DAYS[2], DAYS[2]):  # newer days go on from the saved state
        got = learn_days(posts.where(f"day <= DATE'{until}' OR day IS NULL"), labelled, f"{scratch_dir}/state")
        expected = [r for r in want if r[0] <= until]
        rows = sorted(map(tuple, got.collect()))
        assert [r[:3] for r in rows] == [r[:3] for r in expected]
        assert np.allclose([r[3:] for r in rows], [r[3:] for r in expected])


def test_without_labels_there_are_no_clusters(spark, scratch_dir):
    nothing = spark.createDataFrame([], "text string, sentiment_vader int")
    assert learn_days(spark.createDataFrame(POSTS, "day date, text string"), nothing, f"{scratch_dir}/s").isEmpty()
