"""K-means that keeps learning: named clusters follow each day's posts.

The clusters start from labelled texts, so their names keep a meaning.  Their
centroids and weights are saved after each day; later runs go on from there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.corpus import NUM_FEATURES, featurize
from tidings.session import run_dir
from tidings.sources.sinks import read_days, write_days

NAMES = {-1: "negative", 0: "neutral", 1: "positive"}  # by label, in the order in which ties are won
DECAY = 0.9  # what remains of a cluster's weight after a day


@dataclass
class Cluster:
    name: str
    weight: float
    centroid: np.ndarray


def _sparse(texts: DataFrame, *others: str) -> DataFrame:
    """Hashed term counts of ``text`` as ``indices`` and ``values``, beside other columns."""
    return featurize(texts).select(*others, F.unwrap_udt("features").alias("v")).select(
        *others, "v.indices", "v.values")


def _sums(vectors: DataFrame, centroids: np.ndarray | None, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Number and sum of the vectors (indices, values) by nearest centroid, or
    by their ``number`` without centroids.

    Each task adds up its own vectors; at most one number per group and feature
    leaves it and, added up over all tasks, reaches the driver.
    """
    square = None if centroids is None else (centroids**2).sum(axis=1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((groups, NUM_FEATURES + 1))  # the last column counts
        for batch in batches:
            sizes = batch["indices"].value_lengths().to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            indices, values = (batch[c].flatten().to_numpy(zero_copy_only=False) for c in ("indices", "values"))
            if centroids is None:
                own = batch["number"].to_numpy()
            else:
                likeness = [np.bincount(row, c[indices] * values, len(sizes)) for c in centroids]
                # Rounded, so that ties stay ties whatever the order of addition.
                own = np.round(square[:, None] - 2 * np.array(likeness), 9).argmin(axis=0)
            np.add.at(total, (own[row], indices), values)
            total[:, -1] += np.bincount(own, minlength=groups)
        group, feature = total.nonzero()
        yield pa.record_batch([pa.array(group), pa.array(feature), pa.array(total[group, feature])],
                              ["group", "feature", "total"])

    found = (vectors.mapInArrow(add, "group bigint, feature bigint, total double")
             .groupBy("group", "feature").agg(F.sum("total").alias("total")).toArrow())
    total = np.zeros((groups, NUM_FEATURES + 1))
    total[found["group"].to_numpy(), found["feature"].to_numpy()] = found["total"].to_numpy()
    return total[:, -1], total[:, :-1]


def labelled_clusters(corpus: DataFrame) -> list[Cluster]:
    """A cluster for each of the labels -1, 0 and 1 (``sentiment_vader``) that
    ``corpus`` has: the mean of its texts' vectors, with their number as weight."""
    labels = list(NAMES)
    known = corpus.where(F.col("sentiment_vader").isin(labels)).withColumn(
        "number", F.col("sentiment_vader").cast("bigint") - labels[0])
    counts, sums = _sums(_sparse(known, "number"), None, len(labels))
    return [Cluster(NAMES[label], n, total / n) for label, n, total in zip(labels, counts, sums) if n]


def _save(spark: SparkSession, path: str, day: dt.date, clusters: list[Cluster],
          joined: np.ndarray, shifts: list[float]) -> None:
    places = [np.flatnonzero(c.centroid) for c in clusters]
    table = pa.table({
        "day": pa.array([day] * len(clusters), pa.date32()), "cluster": [c.name for c in clusters],
        "posts": joined.astype(np.int64), "weight": [c.weight for c in clusters], "shift": shifts,
        "indices": pa.array([p.tolist() for p in places], pa.list_(pa.int32())),
        "values": pa.array([c.centroid[p].tolist() for c, p in zip(clusters, places)], pa.list_(pa.float64()))})
    write_days(spark.createDataFrame(table), path)


def saved_clusters(saved: DataFrame, day: dt.date) -> list[Cluster]:
    """The clusters as they were after ``day``."""
    found = {}
    for row in saved.where(F.col("day") == day).collect():  # at most three
        found[row.cluster] = Cluster(row.cluster, row.weight, np.zeros(NUM_FEATURES))
        found[row.cluster].centroid[row.indices] = row["values"]
    return [found[name] for name in NAMES.values() if name in found]


HISTORY = "cluster string, posts bigint, weight double, shift double, indices array<int>, values array<double>, day date"


def learn_days(posts: DataFrame, corpus: DataFrame, path: str) -> DataFrame:
    """Lets the clusters saved at ``path`` learn from ``posts`` (day, text), day
    by day; without saved ones they start from ``corpus``.

    Posts join the centroid that was nearest before their day.  A cluster's old
    members count ``DECAY`` times as much as the day before.  Days up to the last
    one saved are not learned again; posts without a day or text are left out.
    Returns the whole history: day, cluster, ``posts`` that joined, ``weight``,
    and ``shift``, the distance that the centroid moved.
    """
    spark = posts.sparkSession
    schema = spark.createDataFrame([], HISTORY).schema
    saved = read_days(spark, path, schema)
    last = saved.agg(F.max("day")).first()[0]
    clusters = saved_clusters(saved, last) if last else labelled_clusters(corpus)
    vectors = f"{run_dir(spark, 'post_vectors')}"
    later = posts.where("day IS NOT NULL AND text IS NOT NULL" + (f" AND day > DATE'{last}'" if last else ""))
    _sparse(later, "day").hint("rebalance", "day").write.partitionBy("day").parquet(vectors)
    written = spark.read.schema("indices array<int>, values array<double>, day date").parquet(vectors)
    for (day,) in written.select("day").distinct().orderBy("day").collect() if clusters else []:
        joined, sums = _sums(written.where(F.col("day") == day).select("indices", "values"),
                             np.array([c.centroid for c in clusters]), len(clusters))
        shifts = []
        for cluster, m, total in zip(clusters, joined, sums):
            before, old = cluster.centroid, DECAY * cluster.weight
            if m:
                cluster.centroid = (old * before + total) / (old + m)
            cluster.weight = old + m
            shifts.append(float(np.linalg.norm(cluster.centroid - before)))
        _save(spark, path, day, clusters, joined, shifts)
    return read_days(spark, path, schema).select("day", "cluster", "posts", "weight", "shift")
