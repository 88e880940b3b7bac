"""Hard negatives for embedding training: rows of another label that score just
below an anchor's positives.

The anchors of a block form a spanning tree of short edges.  A row's score with
a child anchor differs from that with its parent by at most the edge's length
times the row's norm, so a walk down the tree carries bounds of every score, and
only rows whose bounds reach into a wanted window are scored again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm.ranking import with_place
from tidings.llm.tables import written

BLOCK = 4096  # most anchors that one pass over all rows serves
CELLS = 4_000_000  # most scores held at a time


def spanning_tree(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A minimum spanning tree as levels from the root: the anchors of each
    level, the positions of their parents in the level before, and the edges' lengths."""
    n = len(vectors)
    parent, length, depth = np.zeros(n, int), np.full(n, np.inf), np.zeros(n, int)
    outside, newest = np.ones(n, bool), 0
    outside[0], length[0] = False, 0.0
    for _ in range(n - 1):
        away = np.sqrt(((vectors - vectors[newest]) ** 2).sum(axis=1))
        closer = outside & (away < length)
        parent[closer], length[closer] = newest, away[closer]
        newest = int(np.where(outside, length, np.inf).argmin())
        outside[newest], depth[newest] = False, depth[parent[newest]] + 1
    levels, place = [], np.zeros(n, int)
    for level in range(depth.max() + 1):
        at = np.flatnonzero(depth == level)
        place[at] = np.arange(len(at))
        levels.append((at, place[parent[at]], length[at]))
    return levels


@dataclass
class Wanted:
    """What to search for: for each request the best ``count`` rows whose score
    with the request's anchor (a position) lies from ``low`` to ``high`` and whose
    label is the anchor's (``same``) or another; never the anchor itself."""

    ids: np.ndarray  # of the anchors, with their labels and vectors
    labels: np.ndarray
    vectors: np.ndarray
    levels: list
    anchor: np.ndarray  # of the requests, in ascending order, with their windows
    low: np.ndarray
    high: np.ndarray
    same: bool
    count: int


class Search:
    """Goes over rows in any portions and keeps each request's best so far."""

    def __init__(self, wanted: Wanted):
        self.wanted, self.floor = wanted, wanted.low.copy()
        self.first = np.searchsorted(wanted.anchor, np.arange(len(wanted.ids) + 1))
        self.hits = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        # The anchors are rows themselves: their own best scores set a floor for all others.
        self.see(wanted.ids, wanted.labels, wanted.vectors)
        self.hits = [part[:0] for part in self.hits]

    def see(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        step = max(1, CELLS // len(self.wanted.ids))
        for at in range(0, len(ids), step):
            part = slice(at, at + step)
            self._walk(ids[part], labels[part], vectors[part])

    def _walk(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        w, found = self.wanted, [self.hits]
        norms = np.sqrt((vectors**2).sum(axis=1)) * (1 + 1e-9)
        low = np.full((1, len(ids)), -np.inf)  # nothing is known of the root's scores
        high = -low
        for anchors, parents, length in w.levels:
            reach = length[:, None] * norms + 1e-3
            low, high = low[parents] - reach, high[parents] + reach
            requests = np.concatenate([np.arange(self.first[a], self.first[a + 1]) for a in anchors])
            row = np.repeat(np.arange(len(anchors)), self.first[anchors + 1] - self.first[anchors])
            if not len(requests):
                continue
            floor, top = np.full(len(anchors), np.inf), np.full(len(anchors), -np.inf)
            np.minimum.at(floor, row, self.floor[requests])
            np.maximum.at(top, row, w.high[requests])
            reaches = (high >= floor[:, None]) & (low <= top[:, None])
            some = np.flatnonzero(reaches.any(axis=0))
            scores = w.vectors[anchors] @ vectors[some].T
            low[:, some] = high[:, some] = scores
            fits = (labels[some] == w.labels[anchors][:, None]) == w.same
            fits &= ids[some] != w.ids[anchors][:, None]
            for chunk in np.array_split(np.arange(len(requests)), 1 + len(requests) * len(some) // CELLS):
                own, of = scores[row[chunk]], requests[chunk]
                at, which = np.nonzero(fits[row[chunk]] & (own >= self.floor[of][:, None])
                                       & (own <= w.high[of][:, None]))
                found.append([of[at], ids[some][which], own[at, which]])
        self._keep([np.concatenate(part) for part in zip(*found)])

    def _keep(self, hits: list[np.ndarray]) -> None:
        """Keeps each request's best hits, at ties those with the smaller id."""
        request, ids, scores = (part[np.lexsort((hits[1], -hits[2], hits[0]))] for part in hits)
        place = np.arange(len(request)) - np.searchsorted(request, request)
        last = place == self.wanted.count - 1
        self.floor[request[last]] = scores[last]
        self.hits = [part[place < self.wanted.count] for part in (request, ids, scores)]


def _best(rows: DataFrame, wanted: Wanted, names: dict[str, np.ndarray]) -> DataFrame:
    """The hits of every part of ``rows``: found, score and the requests' ``names``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        looking = Search(wanted)
        for batch in batches:
            looking.see(*_arrays(batch))
        request, ids, scores = looking.hits
        yield pa.record_batch([*(values[request] for values in names.values()), ids, scores.astype(np.int64)],
                              [*names, "found", "score"])

    return rows.select("vec_id", "label", "vector").mapInArrow(
        search, ", ".join(f"{name} bigint" for name in [*names, "found", "score"]))


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = batch["vector"].flatten().to_numpy(zero_copy_only=False)
    return (batch["vec_id"].to_numpy(), batch["label"].to_numpy(),
            vectors.reshape(len(batch), -1) if len(batch) else np.empty((0, 1)))


def _first(hits: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The best hits over all parts, numbered by ``rank``."""
    best = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc("found"))
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def usable_rows(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, label and vector of the rows that take part: those with an id, a
    label and a vector of only finite numbers.  Components become whole numbers,
    ``floor(scale * x)``.  Of rows that share an id, the smallest stands for all."""
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
            .select(F.col("vec_id").cast("bigint"), F.struct(F.col("label").cast("bigint").alias("label"),
                                                             whole.alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score: for each anchor and each of its best ``positives`` other rows
    of the same label, the best ``negatives`` rows of another label whose score is
    ``least`` to ``most`` percent of the positive's.

    ``embeddings`` has vec_id, label and embedding; see ``usable_rows`` for the
    rows that take part, and of those only the ones as long as the longest.  Scores are inner products, at
    ties the smaller vec_id comes first.  They are exact while two rows' norms
    multiply to less than 2**53.  A positive with a score below zero has no
    window and no rows; without anchors the result is empty.

    Anchors are served in blocks of near ones, each by one pass over all rows
    that moves only the anchors and the best hits.
    """
    rows = written(usable_rows(embeddings), "negatives")
    rows = rows.where(F.size("vector") == (rows.agg(F.max(F.size("vector"))).scalar()))
    # Sorted along the diagonal, equal and close anchors share a block.
    along = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x)
    anchors = with_place(rows.where(is_anchor), [along.asc(), F.asc("vec_id")], "negatives")
    anchors = written(anchors.withColumn("block", F.floor((F.col("place") - 1) / BLOCK)), "negatives")
    found = []
    for block in range(math.ceil(anchors.count() / BLOCK)):
        own = anchors.where(F.col("block") == block).orderBy("place").select("vec_id", "label", "vector").toArrow()
        ids, labels, vectors = _arrays(own.combine_chunks().to_batches()[0])
        levels, every = spanning_tree(vectors), np.arange(len(ids))
        search = Wanted(ids, labels, vectors, levels, every, np.full(len(ids), -np.inf),
                        np.full(len(ids), np.inf), True, positives)
        best = _first(_best(rows, search, {"anchor": every}), ["anchor"], positives)
        best = best.orderBy("anchor", "rank").toPandas()  # at most ``positives`` rows an anchor
        anchor, score = best["anchor"].to_numpy(), best["score"].to_numpy()
        search = Wanted(ids, labels, vectors, levels, anchor, np.ceil(least * score / 100),
                        np.floor(most * score / 100), False, negatives)
        names = {"anchor_id": ids[anchor], "positive_id": best["found"].to_numpy(), "positive_score": score}
        found.append(written(_first(_best(rows, search, names), ["anchor_id", "positive_id"], negatives),
                             "negatives"))
    if not found:
        return rows.sparkSession.createDataFrame([], RESULT)
    result = found[0]
    for part in found[1:]:
        result = result.union(part)
    return result.select("anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"),
                         "positive_score", F.col("score").alias("negative_score"))


RESULT = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
          "negative_score bigint")
