"""Invariants of the k-means text model and its jobs."""

import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from conftest import data_root
from tidings.operators import clustering
from tidings.operators import corpus as C
from tidings.plans import corpus as jobs


def murmur3_x86_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 (x86, 32-bit), signed result."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    tail = data[n:]
    for i in reversed(range(len(tail))):
        k = (k << 8) | tail[i]
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "sf0.01")


def test_tokens_and_kept_words(spark):
    df = spark.createDataFrame([("Not  GOOD, at all ",), ("not good",), ("good",), ("",), ("  ",)],
                               "text string")
    got = [(r["tokens"], r["kept"]) for r in C.featurize(df).collect()]
    assert got[0] == (["not", "", "good,", "at", "all"], ["", "good,"])
    assert got[1][1] == ["good"] and got[2][1] == ["good"]
    assert got[3][0] == [""] and got[4][0] == []
    assert len(C.english_stop_words(spark)) == 181


def test_hashed_counts(spark, d):
    rows = jobs.hash_features(spark, d).collect()
    kept = jobs.remove_stop_words(spark, d).collect()
    for r, k in zip(rows, kept):
        assert r["size"] == C.NUM_FEATURES
        assert sum(r["values"]) == len(k["kept"])
        assert r["indices"] == sorted(r["indices"])
    sample = kept[0]["kept"]
    want = {}
    for tok in sample:
        b = murmur3_x86_32(tok.encode("utf-8")) % C.NUM_FEATURES
        want[b] = want.get(b, 0) + 1
    assert dict(zip(rows[0]["indices"], rows[0]["values"])) == want


def test_clusters_are_nearest_centroids_and_silhouette_matches(spark, d):
    feats = C.featurize(jobs.load_corpus(spark, d))
    model = C.kmeans_estimator().fit(feats)
    pred = model.transform(feats)
    centers = np.array(model.clusterCenters())
    xs = np.array([r["features"].toArray() for r in pred.select("features").collect()])
    labels = np.array([r["cluster"] for r in pred.select("cluster").collect()])
    dist = ((xs[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    assert (dist.argmin(axis=1) == labels).all() or np.allclose(
        dist[np.arange(len(xs)), labels], dist.min(axis=1))
    # Brute-force silhouette under squared Euclidean distance.
    sq = (xs ** 2).sum(axis=1)
    pair = sq[:, None] + sq[None, :] - 2 * xs @ xs.T
    s = []
    for i in range(len(xs)):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = pair[i, own].sum() / (own.sum() - 1)
        b = min(pair[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    assert abs(np.mean(s) - C.silhouette(pred)) < 1e-6


def test_train_save_reload_and_predict(spark, d):
    out = jobs.train_model(spark, d).first()
    assert out["k"] == 3 and -1 <= out["silhouette"] <= 1
    model = PipelineModel.load(jobs.model_path(spark, d))
    rows = jobs.load_corpus(spark, d)
    first = [r["cluster"] for r in model.transform(rows).collect()]
    again = [r["cluster"] for r in PipelineModel.load(jobs.model_path(spark, d)).transform(rows).collect()]
    assert first == again and len(set(first)) <= 3
    pred = jobs.predict_sentiment(spark, d)
    bad = pred.where(F.col("sentiment") != F.when(F.col("prediction") == 2, "positive").when(
        F.col("prediction") == 1, "negative").otherwise("neutral"))
    assert bad.count() == 0
    assert pred.count() == spark.read.parquet(f"{d}/raw_posts.parquet").where(
        "id IS NOT NULL AND text IS NOT NULL").count()


def test_majority_vote_rules(spark):
    # Made-up clusters and labels: cluster 0 ties between neutral and positive.
    rows = [(0, 0), (0, 1), (1, -1), (1, -1), (1, 0), (2, 1), (2, 5)]
    df = spark.createDataFrame([(lab, c) for c, lab in rows], "sentiment_vader int, cluster int")
    got = {r["cluster"]: r for r in jobs.vote_labels(df).collect()}
    assert got[0]["sentiment"] == "neutral" and got[0]["agreement"] == 0.5
    assert got[1]["sentiment"] == "negative" and got[1]["votes"] == 2
    assert got[2]["rows"] == 2 and got[2]["agreement"] == 1.0


def test_retrain_keeps_old_model(spark, d):
    jobs.train_model(spark, d)
    path = jobs.model_path(spark, d)
    before = [r["cluster"] for r in PipelineModel.load(path).transform(jobs.load_corpus(spark, d)).collect()]
    summary = jobs.retrain_model(spark, d).collect()
    after = [r["cluster"] for r in PipelineModel.load(path).transform(jobs.load_corpus(spark, d)).collect()]
    assert before == after
    n = spark.read.parquet(f"{d}/raw_posts.parquet").where(
        "id IS NOT NULL AND text IS NOT NULL").select("id").distinct().count()
    assert sum(r["rows"] for r in summary) == n
    assert all(r["agreement"] >= 1 / 3 for r in summary)


def test_corpus_csv_round_trip(spark, scratch_dir):
    # Made-up corpus rows, one holding a quoted line break.
    path = os.path.join(scratch_dir, "corpus.csv")
    with open(path, "w") as f:
        f.write('id,user_location,text,sentiment_vader\n1,x,"good, fine",1\n2,,bad,-1\n'
                '3,x,ok,0.5\n4,y,"two\nlines",0\n')
    from tidings.sources.tables import read_corpus_csv
    plain = C.load_corpus(read_corpus_csv(spark, path)).collect()
    multi = C.load_corpus(read_corpus_csv(spark, path, multi_line=True)).collect()
    assert ("good, fine", 1) in [tuple(r) for r in plain]
    assert ("two\nlines", 0) in [tuple(r) for r in multi]
    assert ("two\nlines", 0) not in [tuple(r) for r in plain]
    strict = C.drop_null_rows(read_corpus_csv(spark, path)).collect()
    assert [r["id"] for r in strict] == ["1"]


def test_kmeans_reruns_agree_and_equal_vectors_share_a_cluster(spark, d):
    a = jobs.kmeans_clusters(spark, d).collect()
    b = jobs.kmeans_clusters(spark, d).collect()
    assert [r["cluster"] for r in a] == [r["cluster"] for r in b]
    feats = C.featurize(jobs.load_corpus(spark, d)).select("features").collect()
    by_vector = {}
    for f, r in zip(feats, a):
        by_vector.setdefault(f["features"], set()).add(r["cluster"])
    assert all(len(c) == 1 for c in by_vector.values())


def test_label_mapping_round_trip(spark, d, scratch_dir):
    old = jobs.saved_model(spark, d)
    rows = spark.createDataFrame([(t,) for t in ["good day", "bad day", "so so", "fine"]],
                                 "text string")
    model, sil, summary = jobs.retrain(spark, old, rows, os.path.join(scratch_dir, "new"))
    saved = C.load_mapping(spark, os.path.join(scratch_dir, "new", "label_mapping"))
    assert saved == {r["cluster"]: r["sentiment"] for r in summary.collect()}
    assert PipelineModel.load(os.path.join(scratch_dir, "new", "model")) is not None


def test_classifier_finds_marker_words_in_unseen_texts(spark, scratch_dir):
    rng = np.random.default_rng(3)  # the texts are made up
    marker = {-1: "grumbar", 0: "plonter", 1: "zavelin"}
    rows = []
    for i in range(1200):
        label = int(rng.choice([-1, 0, 1], p=[0.2, 0.3, 0.5]))
        rows.append((" ".join([*(f"w{n}" for n in rng.integers(0, 3000, 12)), marker[label]]), label))
    got = jobs.classify_held_out(spark.createDataFrame(rows + rows[:50], "text string, label int"),
                                 f"{scratch_dir}/classifier").toPandas()
    assert 180 <= got["text"].nunique() <= 300
    assert (got["label"] == got["predicted"]).mean() >= 0.95
    report = spark.read.parquet(f"{scratch_dir}/classifier/accuracy").first()
    assert report.accuracy >= 0.95 > 0.6 > report.commonest_label_accuracy
    PipelineModel.load(f"{scratch_dir}/classifier/model")


def test_large_partitions_are_dealt_anew_for_k_means(spark):
    rows = spark.range(0, 1000, 1, 2)
    spread = C.evenly_spread(rows, 100)
    parts = spread.groupBy(F.spark_partition_id()).count().collect()
    assert spread.count() == 1000 and max(r["count"] for r in parts) <= 100
    assert C.evenly_spread(rows, 500) is rows and C.evenly_spread(rows.limit(0), 1).count() == 0


def test_models_fitted_together_equal_single_fits_and_fetch_little(spark):
    rng = np.random.default_rng(4)  # the texts are made up; one has no words left
    texts = [(" ".join(f"w{n}" for n in rng.zipf(1.3, 12) % 5000),) for _ in range(600)] + [("the",)]
    feats = C.featurize(spark.createDataFrame(texts, "text string")).select("features").localCheckpoint()
    ks = (2, 3, 5)
    starts = [np.array(C.kmeans_estimator(k=k, max_iter=0).fit(feats).clusterCenters()) for k in ks]
    models, iterations = zip(*clustering.fitted(feats, starts, C.MAX_ITER, C.TOL))
    got = np.array([r[0] for r in feats.select(clustering.nearest_clusters(feats, models)).collect()])
    for i, k in enumerate(ks):
        single = C.kmeans_estimator(k=k).fit(feats)
        assert np.allclose(models[i], single.clusterCenters()) and iterations[i] == single.summary.numIter
        assert got[:, i].tolist() == [r.cluster for r in single.transform(feats).select("cluster").collect()]
    fetched = sum(map(len, clustering.cluster_sums(feats, models)["sums"].to_pylist()))
    assert fetched < sum(ks) * C.NUM_FEATURES * 8 / 4
