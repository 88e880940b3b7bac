"""k-means for several numbers of clusters at once, over the same vectors.

Every iteration reads the vectors once for all models.  Sums of term counts are
mostly small whole numbers, so tasks pack them before they are merged and
fetched; plain ones of many hashed buckets would fill the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 2**15  # sums that are merged together
ROWS = 2000  # vectors that are compared at once


def _entries(vectors: pa.StructArray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Of up to ``ROWS`` sparse vectors: how many values each has, and these
    end to end with their places."""
    for at in range(0, len(vectors), ROWS):
        _, _, places, values = vectors.slice(at, ROWS).flatten()
        yield places.value_lengths().to_numpy(), places.flatten().to_numpy(), values.flatten().to_numpy()


def packed(sums: np.ndarray) -> bytes:
    """Like bytes of all numbers lie together, where they compress best."""
    return zlib.compress(sums.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T.copy().view(float)[:, 0]


class Centers:
    """The centers of several models, to find the nearest of each."""

    def __init__(self, models: list[np.ndarray]):
        self.ends = np.cumsum([len(m) for m in models])
        self.by_place = np.concatenate(models).T.copy()
        self.norms = (self.by_place ** 2).sum(axis=0)

    def nearest(self, sizes: np.ndarray, places: np.ndarray, values: np.ndarray) -> np.ndarray:
        """A row for each vector with the number of its cluster in each model."""
        products = np.zeros((len(sizes), len(self.norms)))
        filled = np.flatnonzero(sizes)
        if len(filled):
            products[filled] = np.add.reduceat(
                values[:, None] * self.by_place[places], (np.cumsum(sizes) - sizes)[filled])
        return np.stack([part.argmin(axis=1) for part in np.split(
            self.norms - 2 * products, self.ends[:-1], axis=1)], axis=1).astype(np.int32)


def cluster_sums(features: DataFrame, models: list[np.ndarray]) -> pa.Table:
    """The sums of the vectors nearest to each center: ``cluster`` (counted through
    all models), ``at`` (the first place) and ``sums``, packed.  One more place
    behind the last has the number of vectors."""
    size = models[0].shape[1]
    total = sum(map(len, models))
    centers = features.sparkSession.sparkContext.broadcast(Centers(models))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, known = np.zeros((total, size + 1)), centers.value
        for batch in batches:
            for sizes, places, values in _entries(batch["features"]):
                own = known.nearest(sizes, places, values) + np.append(0, known.ends[:-1])
                for cluster in own.T:
                    np.add.at(sums, (np.repeat(cluster, sizes), places), values)
                    sums[:, size] += np.bincount(cluster, minlength=total)
        for cluster in np.flatnonzero(sums[:, size]).tolist():
            starts = range(0, size + 1, WIDTH)
            yield pa.record_batch([pa.array([cluster] * len(starts), pa.int32()), pa.array(starts, pa.int32()),
                                   pa.array([packed(sums[cluster, at:at + WIDTH]) for at in starts])],
                                  ["cluster", "at", "sums"])

    def merge(group: pa.Table) -> pa.Table:
        merged = packed(sum(unpacked(part.as_py()) for part in group["sums"]))
        return group.select(["cluster", "at"]).slice(0, 1).append_column("sums", pa.array([merged]))

    kind = "cluster int, at int, sums binary"
    merged = features.select("features").mapInArrow(add, kind).groupBy("cluster", "at").applyInArrow(merge, kind).toArrow()
    centers.destroy()  # the next iteration has others
    return merged


def fitted(features: DataFrame, models: list[np.ndarray], max_iter: int, tol: float) -> list[tuple[np.ndarray, int]]:
    """The centers that each model (a row per center) moves to, and its iterations.

    A model is done after ``max_iter`` iterations, or once none of its centers
    moves further than ``tol``.  A center without vectors stays where it is.
    """
    models, iterations, moving = list(models), [0] * len(models), list(range(len(models)))
    for _ in range(max_iter):
        if not moving:
            break
        merged = cluster_sums(features, [models[m] for m in moving])
        parts = {}
        for cluster, at, data in zip(*(merged[c].to_pylist() for c in ("cluster", "at", "sums"))):
            parts.setdefault(cluster, {})[at] = data
        first, left = 0, []
        for m in moving:
            old, new = models[m], models[m].copy()
            for i in range(len(old)):
                if own := parts.get(first + i):
                    sums = np.concatenate([unpacked(own[at]) for at in sorted(own)])
                    new[i] = sums[:-1] * (1 / sums[-1])
            first += len(old)
            models[m] = new
            iterations[m] += 1
            if (((new - old) ** 2).sum(axis=1) > tol ** 2).any():
                left.append(m)
        moving = left
    return list(zip(models, iterations))


def nearest_clusters(features: DataFrame, models: list[np.ndarray]) -> Column:
    """An array with the number of the vector's cluster in each model, for rows of ``features``."""
    centers = features.sparkSession.sparkContext.broadcast(Centers(models))

    @F.arrow_udf("array<int>")
    def clusters(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            found = [centers.value.nearest(*part) for part in _entries(vectors)]
            flat = np.concatenate(found).ravel() if found else np.empty(0, np.int32)
            yield pa.ListArray.from_arrays(
                pa.array(np.arange(len(vectors) + 1) * len(models), pa.int32()), pa.array(flat, pa.int32()))

    return clusters("features")
