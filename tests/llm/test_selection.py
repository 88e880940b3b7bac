"""Resampling, hard negatives and shingle groups against plain versions, on rows
made up for the test."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidings.llm import forest, negatives, resampling

SMALL = {i: i + 32 for i in range(65, 91)}
PROSE = " ".join(f"word{i * i % 97} of thing{i % 31}" for i in range(60))
SCHEMA = "doc_id bigint, text string, rank int, path string, weight string"


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty, unbroken and long texts, repeated rows, ties and columns whose names clash."""
    changed = [PROSE.replace(f"word{i * i % 97} ", f"Other{i} ", 1) for i in range(12)]
    texts = [None, "", " .;\n\n ", PROSE, PROSE, PROSE.upper(), "é漢🎉 naïve word\u0085x\x00y", "loop " * 90, "a b",
             "A  b", "x" * 3000 + " " + PROSE, "x" * 70 + " " + "é" * 70, *changed]
    rows = [(i, t, 1, "k", "r") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3], (None, PROSE, None, None, None)], SCHEMA)


def _features(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(SMALL))
    runs = [" ".join(found[i:i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)]
    return len(found), [zlib.crc32(r.encode()) % 10000 for r in runs]


def test_resampling(spark, docs):
    target = spark.createDataFrame([("word4 of thing2 and words",), (None,), ("",)], "text string")
    rows = [(r.doc_id, *_features(r.text)) for r in docs.collect()]
    s = Counter(b for r in rows for b in r[2])
    t = Counter(b for r in target.collect() for b in _features(r.text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
            for b in range(10000)]
    want = []
    for doc_id, n, found in rows:
        weight = sum(gain[b] for b in found)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want.append((doc_id, n, len(found), weight, None if doc_id is None else weight + noise))
    order = sorted((w for w in want if w[1] >= 20 and w[0] is not None), key=lambda w: (-w[4], w[0]))
    drawn = {w[0]: i + 1 for i, w in enumerate(order[:len(order) // 4])}
    got = resampling.resampled(docs, target, percent=25)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    got = [tuple(r) for r in got.collect()]
    assert sorted(map(str, (g[:4] for g in got))) == sorted(str((w[0], *w[2:])) for w in want)
    ranks = [g for g in got if g[4] is not None]  # a repeated row has two equal scores and ranks
    assert sorted(g[4] for g in ranks) == list(range(1, len(order) // 4 + 1)) and {g[0] for g in ranks} == set(drawn)


def test_resampling_of_empty_tables(spark, docs):
    assert resampling.resampled(docs.limit(0), docs).count() == 0
    assert resampling.resampled(docs, docs.limit(0)).count() == docs.count()


def _plain_negatives(rows, anchors):
    """rows: vec_id to (label, vector); the five best positives and their ten best negatives."""
    for a in sorted(anchors):
        score = {i: int(np.dot(rows[a][1], v)) for i, (_, v) in rows.items() if i != a}
        best = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in best if rows[i][0] == rows[a][0]][:5]:
            fitting = [i for i in best if rows[i][0] != rows[a][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            yield from ((a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fitting[:10]))


@pytest.mark.parametrize("block", [negatives.BLOCK, 12])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK", block)
    draw = np.random.default_rng(1)
    vectors = draw.normal(0, 0.3, (300, 8)) + draw.normal(0, 0.6, (4, 8))[np.arange(300) % 4]
    vectors[50:80] = vectors[50]  # equal vectors tie
    rows = [(i, i // 2 % 3, v.tolist(), 0.5) for i, v in enumerate(vectors)]
    odd = [(None, 1, [1.0] * 8, 0.0), (900, None, [1.0] * 8, 0.0), (910, 1, None, 0.0), (920, 1, [math.nan] * 8, 0.0),
           (930, 1, [None] * 8, 0.0), (940, 1, [math.inf] * 8, 0.0), (950, 1, [], 0.0), rows[20]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, label int, embedding array<double>, score double")
    want = sorted(_plain_negatives({r[0]: (r[1], np.floor(256 * np.array(r[2]))) for r in rows}, range(0, 300, 10)))
    got = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 500
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).schema == got.schema


def _plain_groups(rows):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets = {i: shingles(t) for i, t in rows}
    near = {i: {j for j in sets if i == j or a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j])}
            for i, a in sets.items()}
    for _ in sets:
        near = {i: set().union(*(near[j] for j in near[i])) for i in near}
    return {i: (i, len(sets[i]), min(near[i]), i == min(near[i])) for i in sets}


@pytest.mark.parametrize("small", [False, True])
def test_shingle_groups(spark, docs, monkeypatch, small):
    if small:  # regions are cut at longer prefixes and clusters compared in parts
        for name, value in {"TILE": 4, "CROWDED": 8, "HEAVY": 400}.items():
            monkeypatch.setattr(forest, name, value)
    want = _plain_groups([(r.doc_id, r.text) for r in docs.where("doc_id IS NOT NULL").collect()])
    got = forest.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert [tuple(r) for r in got if r.doc_id is None] == [(None, want[3][1], 3, False)]
    assert all(tuple(r) == want[r.doc_id] for r in got if r.doc_id is not None)
    assert forest.near_duplicates(docs.limit(0)).count() == 0


def test_shingled_texts_leave_a_batch_in_small_groups():
    texts = [None, "a b c d e " * 60_000, "a b c d e " * 60_000, "x", ""]
    batch = pa.record_batch([pa.array(range(5)), pa.array(texts)], ["doc_id", "text"])
    got = list(forest.shingled(iter([batch]), 4))
    assert [b["doc_id"].to_pylist() for b in got] == [[0, 1, 2], [3, 4]]
    assert [len(s) // 8 for b in got for s in b["shingles"].to_pylist()] == [0, 5, 5, 1, 0]
