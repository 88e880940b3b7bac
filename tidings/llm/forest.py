"""Near-duplicate documents by an LSH forest of MinHash signatures.

Signatures are read in several orders, each a rotation that starts at another
value.  Documents that share a long common prefix in some order are neighbours
there; where many documents share it, the region is cut at a longer prefix.
Neighbours whose signatures agree often enough form clusters, and links are
confirmed on the full shingle sets within them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tidings.llm.components import connected_components
from tidings.llm.tables import written
from tidings.llm.text import text_groups, words

ORDERS = 20
STEP = 6  # values between the starts of two orders
VALUES = ORDERS * STEP  # of a signature, one byte each
SHORTEST = 3  # values of the shortest common prefix that makes neighbours
TILE = 1024  # most neighbours that are compared at once
CROWDED = 8 * TILE  # a region of more documents needs a longer prefix
HEAVY = 250_000  # shingles that a task confirms at once
BROADCAST_ROWS = 5_000_000  # most hashes, of 8 bytes each, that are sent to every executor
_DRAWS = np.random.default_rng(5)
FACTORS = _DRAWS.integers(0, 2**64, VALUES, dtype=np.uint64) | np.uint64(1)
PLACES = _DRAWS.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, from the words'
    hashes; of the whole sequence if it is shorter."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    mixed = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i:len(hashes) - size + 1 + i]) * PLACES[i % len(PLACES)]
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> bytes:
    """The last byte of the smallest value of the set under each of many orders."""
    least = np.full(VALUES, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[at:at + 2048, None] * FACTORS).min(axis=0), out=least)
    return (least >> np.uint64(8)).astype(np.uint8).tobytes()


def shingled(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """doc_id of every row (doc_id, text), the shingle set of its whole text
    (packed), the set's digest and its signature; the last two are null for a
    text without words.

    Rows leave in small groups, so a task's memory doesn't follow the number of
    rows in a batch.
    """
    for batch in batches:
        done = 0
        for group in text_groups(batch["text"]):
            rows = []
            for text in group:
                found = words(text, lower=True)
                held = shingle_set(np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found)), size)
                packed = held.tobytes()
                rows.append((packed, xxhash.xxh3_128_digest(packed), signature(held)) if found else (b"", None, None))
            yield pa.record_batch([batch["doc_id"].slice(done, len(group)),
                                   *(pa.array(c, pa.binary()) for c in zip(*rows))],
                                  ["doc_id", "shingles", "digest", "path"])
            done += len(group)


def least_agreeing(percent: int) -> int:
    """Signature values that sets of this similarity share, less five standard deviations."""
    share = percent / 100
    return math.floor(VALUES * share - 5 * math.sqrt(VALUES * share * (1 - share)))


def regions(paths: DataFrame) -> DataFrame:
    """path and digest of each row of ``paths`` for each region that it lies in:
    one in every order, with a prefix so long that no region is crowded."""
    def region(length: int) -> Column:
        return F.xxhash64("order", F.lit(length), F.substring("path", 1, length))

    rotated = [F.struct(F.lit(i).alias("order"), F.concat(
        F.substring("path", 1 + i * STEP, VALUES), F.substring("path", 1, i * STEP)).alias("path"))
        for i in range(ORDERS)]
    rows = paths.select("digest", F.explode(F.array(*rotated)).alias("o")).select("digest", "o.*")
    length = SHORTEST
    rows = rows.withColumn("region", region(length))
    while length < VALUES:
        crowded = written(rows.groupBy("region").count().where(F.col("count") > CROWDED)
                          .select("region", F.lit(True).alias("crowded")), "forest")
        if crowded.isEmpty():
            break
        length = min(2 * length, VALUES)
        rows = rows.join(crowded, "region", "left").withColumn(
            "region", F.when(F.col("crowded"), region(length)).otherwise(F.col("region"))).drop("crowded")
    return rows.select("region", "path", "digest")


def neighbours(paths: DataFrame, agreeing: int) -> DataFrame:
    """a, b, root and alike: ``a`` shares ``alike`` signature values with ``b``,
    the most of all neighbours with a smaller digest, and belongs to one cluster
    with ``root``.  ``b`` is null where no such neighbour is near enough."""
    near = regions(paths)
    full = written(near.groupBy("region").count().where(F.col("count") > TILE)
                   .select("region", F.ceil(F.col("count") / TILE).cast("int").alias("parts")), "forest")
    part = F.pmod(F.xxhash64("digest"), F.col("parts")).cast("int")
    tiles = F.when(F.col("parts").isNull(), F.array("region")).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.xxhash64("region", F.least(i, part), F.greatest(i, part))))
    tiled = near.join(full, "region", "left").select(F.explode(tiles).alias("tile"), "path", "digest")

    def link(tile: np.ndarray, path: np.ndarray, digest: np.ndarray) -> pa.RecordBatch:
        n = len(tile)
        place = np.empty(n, int)
        place[np.argsort(digest)] = np.arange(n)
        root, best, alike = np.arange(n), np.full(n, -1), np.zeros(n, int)
        left, step = np.arange(n), 0
        while len(left):
            step += 1
            left = left[left + step < n]
            left = left[tile[left] == tile[left + step]]
            same = np.concatenate([np.count_nonzero(path[part] == path[part + step], axis=1)
                                   for part in np.array_split(left, 1 + len(left) // 8192)])
            a, same = left[same >= agreeing], same[same >= agreeing]
            b = a + step
            for one, other in ((a, b), (b, a)):  # a row occurs once in each of a and b
                closer = (place[one] > place[other]) & (same > alike[one])
                best[one[closer]], alike[one[closer]] = other[closer], same[closer]
            while len(a):
                low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
                np.minimum.at(root, high, low)
                while (root != root[root]).any():
                    root = root[root]
                apart = root[a] != root[b]
                a, b = a[apart], b[apart]
        told = np.flatnonzero((root != np.arange(n)) | (best >= 0))
        names = pa.array(digest.tolist(), pa.binary())
        return pa.record_batch([names.take(pa.array(told)),
                                names.take(pa.array(best[told], mask=best[told] < 0)),
                                names.take(pa.array(root[told])), pa.array(alike[told])],
                               ["a", "b", "root", "alike"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, path = np.empty(0, np.int64), np.empty((0, VALUES), np.uint8)
        digest = np.empty(0, "S16")
        for batch in batches:
            tile = np.concatenate((tile, batch["tile"].to_numpy()))
            path = np.concatenate((path, np.frombuffer(b"".join(batch["path"].to_pylist()), np.uint8)
                                   .reshape(-1, VALUES)))
            digest = np.concatenate((digest, np.array(batch["digest"].to_pylist(), object)))
            whole = np.searchsorted(tile, tile[-1]) if len(tile) else 0  # the last may go on
            if whole:
                yield link(tile[:whole], path[:whole], digest[:whole])
                tile, path, digest = tile[whole:], path[whole:], digest[whole:]
        yield link(tile, path, digest)

    found = (tiled.repartition("tile").sortWithinPartitions("tile", "path")
             .mapInArrow(links, "a binary, b binary, root binary, alike bigint"))
    return found


def are_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    common = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
    return 100 * common >= percent * (len(a) + len(b) - common)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of digests whose sets are similar."""
    @F.arrow_udf("boolean")
    def similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            yield pa.array([are_similar(np.frombuffer(a.as_buffer(), np.uint64),
                                        np.frombuffer(b.as_buffer(), np.uint64), percent)
                            for a, b in zip(left, right)], pa.bool_())

    own = sets.select("digest", "shingles")
    return (pairs.join(own.toDF("a", "left"), "a").join(own.toDF("b", "right"), "b")
            .where(similar("left", "right")).select("a", "b"))


def _bridges(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the parts of each cluster.

    ``members`` has digest, cluster and part.  All but the largest part of a
    cluster are compared with the whole of it, so a large group of copies is
    read only as often as the few documents beside it need.
    """
    agreeing = least_agreeing(percent)
    sized = members.join(sets.select("digest", (F.octet_length("shingles") / 8).alias("n")), "digest")
    parts = sized.groupBy("cluster", "part").agg(F.sum("n").alias("n"))
    split = (parts.groupBy("cluster").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.sum("n").alias("all"),
                                          F.max("n").alias("most"), F.count("*").alias("parts"))
             .where("parts > 1")
             .select("cluster", "main", F.ceil((F.col("all") - F.col("most")) / HEAVY).cast("int").alias("rows"),
                     F.ceil(F.col("all") / HEAVY).cast("int").alias("columns")))
    dealt = members.join(written(split, "forest"), "cluster")

    def spread(side: int, own: str, other: str) -> Column:
        mine = F.pmod(F.xxhash64("digest"), F.col(own)).cast("int")
        return F.transform(F.sequence(F.lit(0), F.col(other) - 1), lambda i: F.struct(
            F.xxhash64("cluster", *((mine, i) if side else (i, mine))).alias("tile"), F.lit(side).alias("side")))

    tiles = F.when(F.col("part") == F.col("main"), spread(0, "columns", "rows")).otherwise(
        F.concat(spread(0, "columns", "rows"), spread(1, "rows", "columns")))
    dealt = (dealt.select("digest", "part", F.explode(tiles).alias("t")).select("digest", "part", "t.*")
             .join(sets.select("digest", "path", "shingles"), "digest"))

    def bridge(group: pa.Table) -> pa.Table:
        side = group["side"].to_numpy()
        digest, part = group["digest"].to_pylist(), group["part"].to_pylist()
        sets = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
        paths = np.frombuffer(b"".join(group["path"].to_pylist()), np.uint8).reshape(-1, VALUES)
        number = {p: i for i, p in enumerate(dict.fromkeys(part))}
        part = np.array([number[p] for p in part])
        all_rows, found = np.flatnonzero(side == 0), []
        for i in np.flatnonzero(side == 1):
            left = all_rows[part[all_rows] != part[i]]
            alike = np.count_nonzero(paths[left] == paths[i], axis=1)
            left = left[np.argsort(-alike, kind="stable")][:np.count_nonzero(alike >= agreeing)]
            while len(left):
                j, left = left[0], left[1:]
                if are_similar(sets[i], sets[j], percent):
                    found.append((digest[i], digest[j]))
                    part[part == part[j]] = part[i]
                    left = left[part[left] != part[i]]
        columns = zip(*found) if found else [[], []]
        return pa.table([pa.array(c, pa.binary()) for c in columns], ["a", "b"])

    return dealt.groupBy("tile").applyInArrow(bridge, "a binary, b binary")


def near_duplicates(docs: DataFrame, size: int = 4, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of ``docs`` (doc_id, text).

    Two documents are linked if their sets of distinct ``size``-word shingles
    (of the whole text if it is shorter) share ``percent`` of their union.
    ``component_id`` is the smallest doc_id that links reach, the document's own
    included; ``kept`` marks the document that has it.  A null or wordless text
    has no shingles and is linked with nothing.  Rows without doc_id take part;
    they are never kept.

    Equal sets are compared once.  Links are never invented; one of exactly the
    least similarity is missed with a chance of about one in 100,000, closer
    ones far more rarely.
    """
    kind = StructType([docs.schema["doc_id"], *(StructField(c, BinaryType()) for c in ("shingles", "digest", "path"))])
    marked = written(docs.select("doc_id", "text").mapInArrow(lambda rows: shingled(rows, size), kind), "forest")
    sets = written(marked.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.first("path").alias("path")), "forest")
    # Sets with equal signatures are neighbours in every order: the first stands for all.
    paths = written(sets.groupBy("path").agg(F.min("digest").alias("digest")), "forest")
    equal = (sets.select("path", F.col("digest").alias("a")).join(paths.toDF("path", "b"), "path")
             .where("a != b").select("a", "b"))
    near = written(neighbours(paths, least_agreeing(percent)), "forest")
    clusters = written(connected_components(near.select("a", F.col("root").alias("b")).union(equal))
                       .toDF("digest", "cluster"), "forest")
    # Only the sets in clusters are moved; a few others with an equal hash do no harm.
    marks = clusters.select(F.xxhash64("digest").alias("mark"))
    if clusters.count() <= BROADCAST_ROWS:
        marks = F.broadcast(marks)
    held = written(marked.join(marks, F.xxhash64("digest") == F.col("mark"), "left_semi").groupBy("digest").agg(
        F.first("path").alias("path"), F.first("shingles").alias("shingles")), "forest")
    best = near.where("b IS NOT NULL").groupBy("a").agg(F.max_by("b", F.struct("alike", "b")).alias("b"))
    sure = written(_confirmed(written(best.union(equal), "forest"), held, percent), "forest")
    parts = connected_components(sure)
    members = written(
        clusters.join(parts.select(F.col("node").alias("digest"), F.col("component").alias("part")), "digest", "left")
        .withColumn("part", F.coalesce("part", "digest")), "forest")
    links = sure.union(_bridges(members, held, percent))
    groups = connected_components(links).toDF("digest", "component")
    grouped = sets.select("digest", "first").join(groups, "digest", "left").withColumn(
        "component", F.coalesce("component", "digest"))
    first = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(first, "component").select("digest", "component_id")
    rows = marked.select("doc_id", (F.octet_length("shingles") / 8).cast("bigint").alias("n_shingles"), "digest")
    alone = rows.where("digest IS NULL").withColumn("component_id", F.col("doc_id"))
    return (rows.join(named, "digest").unionByName(alone)
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")))
