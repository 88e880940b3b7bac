"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Two fingerprints within ``distance`` bits agree wholly in at least two of
``distance + 2`` bit blocks, so fingerprints meet in a bucket for every pair of
blocks.  Within a bucket, the Hamming distances of each fingerprint to many
reference fingerprints are held in a table: by the triangle inequality a pair
whose entries differ by more than ``distance`` anywhere is too far apart, and
only the rest are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.components import connected_components
from tidings.llm.text import text_groups, words
from tidings.llm.tables import written

REFERENCES = np.random.default_rng(11).integers(0, 2**64, 16, dtype=np.uint64)
TILE = 2048  # most fingerprints of one half of a compared bucket


def fingerprint(text: str, shingle: int) -> int:
    """A bit is set if over half of the shingles' hashes have it; zero without words."""
    found = words(text, lower=True)
    if not found:
        return 0
    data = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(0, len(found) - shingle)
    spans = zip(starts[:last + 1].tolist(), ends[min(shingle, len(found)) - 1:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(data[a:b], 42) for a, b in spans], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = 4) -> Column:
    """64-bit fingerprints of whole texts, as bigint; a null text counts as empty."""
    @F.arrow_udf("bigint")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(x, shingle) for group in text_groups(texts) for x in group],
                           pa.int64())

    return prints(text)


def _bucket_keys(print_: Column, distance: int) -> Column:
    """One key for each pair of the fingerprint's blocks: the pair and its bits."""
    edges = np.linspace(0, 64, distance + 3).astype(int)
    blocks = [F.shiftrightunsigned(print_, int(a)).bitwiseAND((1 << int(b - a)) - 1)
              for a, b in zip(edges, edges[1:])]
    return F.array(*(F.xxhash64(F.lit(i), x, y) for i, (x, y) in enumerate(combinations(blocks, 2))))


def _bucket_links(distance: int):
    """Links of the groups in sorted rows (key, tile, print): every fingerprint
    of a linked set to one of them, instead of all pairs."""
    def link(group: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        table = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
        root = np.arange(len(prints))
        left, step = np.arange(len(prints)), 0
        while len(left):
            step += 1
            left = left[left + step < len(prints)]
            left = left[group[left] == group[left + step]]
            a = left[root[left] != root[left + step]]
            a = a[np.abs(table[a] - table[a + step]).max(axis=1, initial=0) <= distance]
            a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= distance]
            b = a + step
            while len(a):  # hang the later root on the earlier one until all pairs share one
                low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
                np.minimum.at(root, high, low)
                while (root != root[root]).any():
                    root = root[root]
                apart = root[a] != root[b]
                a, b = a[apart], b[apart]
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.record_batch([prints[linked].view(np.int64), prints[root[linked]].view(np.int64)],
                               ["a", "b"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            group = np.concatenate((group, batch["tile"].to_numpy()))
            prints = np.concatenate((prints, batch["print"].to_numpy().view(np.uint64)))
            whole = np.searchsorted(group, group[-1]) if len(group) else 0  # the last may go on
            if whole:
                yield link(group[:whole], prints[:whole])
                group, prints = group[whole:], prints[whole:]
        yield link(group, prints)

    return links


def linked_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) that join all fingerprints (distinct, column ``print``) which
    chains of steps of at most ``distance`` bits join.

    A bucket of more than ``TILE`` fingerprints is cut into parts and each pair
    of parts compared on its own, so no group outgrows a task.
    """
    keyed = prints.select("print", F.explode(_bucket_keys(F.col("print"), distance)).alias("key"))
    crowded = (keyed.groupBy("key").count().where(F.col("count") > TILE)
               .select("key", F.ceil(F.col("count") / TILE).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    tiles = F.when(F.col("parts").isNull(), F.array("key")).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda i: F.xxhash64("key", F.least(i, part), F.greatest(i, part))))
    tiled = keyed.join(crowded, "key", "left").select("print", F.explode(tiles).alias("tile"))
    return (tiled.repartition("tile").sortWithinPartitions("tile", "print")
            .mapInArrow(_bucket_links(distance), "a bigint, b bigint").distinct())


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """doc_id, fingerprint (bigint) and component_id of every row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; ``component_id`` is the smallest doc_id that links reach, the
    document's own included (null only if no document there has an id).
    Equal fingerprints are compared once, however many rows share them.
    Texts without words have fingerprint zero and are linked like others.
    """
    marked = written(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("print")),
                         "simhash")
    prints = written(marked.groupBy("print").agg(F.min("doc_id").alias("first")), "simhash")
    members = connected_components(linked_fingerprints(prints.select("print"), distance))
    grouped = (prints.join(members.withColumnRenamed("node", "print"), "print", "left")
               .withColumn("component", F.coalesce("component", "print")))
    first = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return (marked.join(grouped.join(first, "component").select("print", "component_id"), "print")
            .select("doc_id", F.col("print").alias("fingerprint"), "component_id"))
