"""Exact removal of word sequences that occur more than once in a corpus.

All windows of consecutive words are judged, but they travel together: the
windows around the same smallest hash of a few words (their minimiser) make up
one packed string, which goes to that minimiser's bucket, where sorting finds
the windows that occur twice.  Equal windows have equal minimisers, so they
always meet.  Minimisers that occur once in the corpus are dropped before any
text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.text import KEY, row_key, text_groups, words
from tidings.llm.tables import written

SEED_WORDS = 5  # words that a minimiser spans
RUN = 32  # most windows in one packed string
CROWDED = 50_000  # packed strings beyond which a bucket is sorted by Spark
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
BLOCK = 2**20  # bytes of text whose words are hashed at once
WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
LETTERS = np.array([xxhash.xxh64_intdigest(bytes([b]), 5) for b in range(256)], np.uint64)


def _powers(factor: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, factor, np.uint64))


def _rolling(values: np.ndarray, size: int, factor: np.uint64) -> np.ndarray:
    """Hashes of all runs of ``size`` values: sums weighted by powers of
    ``factor`` that count from each run's first value."""
    if len(values) < size:
        return np.empty(0, np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(values * _powers(factor, len(values))))
    hashed = (sums[size:] - sums[:-size]) * _powers(inverse(factor), len(sums) - size)
    return hashed ^ (hashed >> np.uint64(31))


def inverse(factor: np.uint64) -> np.uint64:
    return np.uint64(pow(int(factor), -1, 2**64))


def word_hashes(texts: list[str]) -> list[np.ndarray]:
    """The hashes of each text's words in order, all words of a block at once."""
    encoded = [t.encode() + b" " for t in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    edges = np.flatnonzero(np.diff(WHITE[data], prepend=True))  # word begins and ends in turn
    begins = edges[::2]
    hashed = [np.empty(0, np.uint64)]
    for own in np.split(edges, 2 * np.searchsorted(begins, np.arange(BLOCK, len(data), BLOCK))):
        if len(own):
            own, part = own - own[0], data[own[0]:own[-1]]
            sums = np.add.reduceat(LETTERS[part] * _powers(FACTORS[1], len(part)), own[:-1])[::2]
            mixed = sums * _powers(inverse(FACTORS[1]), len(part))[own[::2]]
            hashed.append((mixed ^ (mixed >> np.uint64(32))) * FACTORS[0])
    ends = np.cumsum([len(x) for x in encoded])
    return np.split(np.concatenate(hashed), np.searchsorted(begins, ends[:-1]))


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` values in a row."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def runs(values: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First windows and minimisers of the runs of windows that share one, and
    how often each minimiser occurs among its run's words."""
    if len(values) < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    seeds = _rolling(values, SEED_WORDS, FACTORS[0]) * FACTORS[1]
    least = _least(seeds, window - SEED_WORDS + 1)
    new = np.append(True, least[1:] != least[:-1])
    start = np.maximum.accumulate(np.where(new, np.arange(len(least)), 0))
    first = np.flatnonzero((np.arange(len(least)) - start) % RUN == 0)
    last = np.append(first[1:], len(least)) + window - SEED_WORDS
    near = first[:, None] + np.arange(RUN + window - SEED_WORDS)
    times = ((seeds[np.minimum(near, len(seeds) - 1)] == least[first][:, None])
             & (near < last[:, None])).sum(axis=1)
    return first, least[first], times


def minimisers(text: Column, window: int) -> Column:
    """The minimiser of each of a text's runs and how often it occurs there, in
    order, as an array of structs."""
    kind = [pa.field("minimiser", pa.int64()), pa.field("times", pa.int64())]

    @F.arrow_udf("array<struct<minimiser: bigint, times: bigint>>")
    def least(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [runs(hashed, window)[1:] for group in text_groups(texts)
                     for hashed in word_hashes(group)]
            columns = [pa.array(np.concatenate(c).view(np.int64) if found else [], pa.int64())
                       for c in (zip(*found) if found else ((), ()))]
            yield pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *(len(m) for m, _ in found)]), pa.int32()),
                pa.StructArray.from_arrays(columns, fields=kind))

    return least(text)


def packed_runs(text: Column, chosen: Column, window: int) -> Column:
    """The ``chosen`` runs (an array of their numbers) of a text, as structs of
    the first window's word position, the minimiser and the words in one string."""
    kind = pa.list_(pa.struct([("at", pa.int32()), ("minimiser", pa.int64()), ("packed", pa.string())]))

    @F.arrow_udf("array<struct<at: int, minimiser: bigint, packed: string>>")
    def pack(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, numbers in batches:
            out, rows = [], iter(numbers)
            for group in text_groups(texts):
                for found, hashed in zip(map(words, group), word_hashes(group)):
                    first, least, _ = runs(hashed, window)
                    ends = np.append(first[1:], len(found) - window + 1) + window - 1
                    out.append([(int(first[i]), int(least[i].view(np.int64)),
                                 b" ".join(found[first[i]:ends[i]]).decode())
                                for i in sorted(next(rows).as_py() or [])])
            yield pa.array([[{"at": a, "minimiser": m, "packed": p} for a, m, p in x] for x in out], kind)

    return pack(text, chosen)


def _windows(packed: list[str], window: int) -> tuple[np.ndarray, np.ndarray]:
    """128-bit hashes of the windows in packed strings, and each one's string."""
    split = word_hashes(packed)
    values, sizes = np.concatenate(split), np.array([len(x) for x in split])
    owner = np.repeat(np.arange(len(packed)), sizes)
    # Windows that begin in one string and end in the next are none.
    whole = owner[:len(values) - window + 1] == owner[window - 1:]
    hashed = [_rolling(values, window, f)[whole] for f in FACTORS]
    return np.stack(hashed, axis=1), owner[:len(whole)][whole]


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for equal strings (minimiser, id, packed) of a batch, with their number."""
    for batch in batches:
        pairs = np.stack([batch[c].to_numpy() for c in ("minimiser", "id")], axis=1)
        _, first, n = np.unique(pairs, axis=0, return_index=True, return_counts=True)
        own = batch.take(pa.array(first))
        yield pa.record_batch([*own.columns, pa.array(n)], [*own.schema.names, "n"])


def _sorted_buckets(window: int, crowded: int):
    """Marks the repeated windows of packed strings, which come sorted by
    minimiser (columns minimiser, id, packed, n), and yields the strings that
    have some.  Strings of a bucket with more than ``crowded`` of them come
    back with their text and no mask."""
    def mark(rows: pa.RecordBatch) -> pa.RecordBatch:
        hashed, owner = _windows(rows["packed"].to_pylist(), window)
        order = np.lexsort((hashed[:, 1], hashed[:, 0]))
        ranked = hashed[order]
        of = np.cumsum(np.append(True, (ranked[1:] != ranked[:-1]).any(axis=1))) - 1
        again = np.zeros(len(owner), bool)
        again[order] = np.bincount(of, rows["n"].to_numpy()[owner[order]])[of] > 1
        bit = np.arange(len(owner)) - np.searchsorted(owner, owner)
        masks = np.zeros(len(rows), np.int64)
        np.bitwise_or.at(masks, owner[again], np.int64(1) << bit[again])
        hit = pa.array(np.flatnonzero(masks))
        return result(rows.take(hit), pa.array(masks).take(hit), pa.nulls(len(hit), pa.string()))

    def result(rows: pa.RecordBatch, masks: pa.Array, packed: pa.Array) -> pa.RecordBatch:
        return pa.record_batch([rows["minimiser"], rows["id"], rows["n"], masks, packed],
                               ["minimiser", "id", "n", "mask", "packed"])

    def as_is(rows: pa.RecordBatch) -> pa.RecordBatch:
        return result(rows, pa.nulls(len(rows), pa.int64()), rows["packed"])

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, full = None, None
        for batch in batches:
            rows = batch if waiting is None else pa.concat_batches([waiting, batch])
            least = rows["minimiser"].to_numpy()
            if not len(least):
                continue
            # The last bucket may go on in the next batch.
            begun = int(np.searchsorted(least, full, "right")) if full is not None else 0
            last = max(begun, int(np.searchsorted(least, least[-1])))
            if begun:
                yield as_is(rows[:begun])
            if last > begun:
                yield mark(rows[begun:last])
            waiting = rows[last:]
            if len(waiting) > crowded:
                full = least[-1]
                yield as_is(waiting)
                waiting = None
        if waiting is not None and len(waiting):
            yield mark(waiting)

    return buckets


def window_hashes(packed: Column, window: int) -> Column:
    """The windows of a packed string as an array of two-part hashes."""
    kind = pa.list_(pa.struct([("w1", pa.int64()), ("w2", pa.int64())]))

    @F.arrow_udf("array<struct<w1: bigint, w2: bigint>>")
    def hashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for strings in batches:
            strings = strings.to_pylist()
            hashed, owner = _windows(strings, window) if strings else (np.empty((0, 2)), [])
            pairs = pa.StructArray.from_arrays(
                [pa.array(hashed[:, k].astype(np.uint64).view(np.int64)) for k in (0, 1)],
                fields=list(kind.value_type))
            yield pa.ListArray.from_arrays(
                pa.array(np.searchsorted(owner, np.arange(len(strings) + 1)), pa.int32()), pairs)

    return hashes(packed)


def repeated_runs(packed: DataFrame, window: int, crowded: int = CROWDED) -> DataFrame:
    """The packed strings (minimiser, id, packed) with repeated windows, as
    minimiser, id and ``mask``, whose bit i stands for the string's window i."""
    columns = "minimiser bigint, id bigint, packed string, n bigint"
    sorted_ = written(
        packed.select("minimiser", "id", "packed").mapInArrow(_combined, columns)
        .repartition("minimiser").sortWithinPartitions("minimiser")
        .mapInArrow(_sorted_buckets(window, crowded),
                    "minimiser bigint, id bigint, n bigint, mask bigint, packed string"), "passages")
    # A bucket too large for one task is spread by the windows themselves.
    spread = sorted_.where("packed IS NOT NULL").select(
        "minimiser", "id", "n", F.posexplode(window_hashes(F.col("packed"), window)).alias("i", "w"))
    again = spread.groupBy("w").agg(F.sum("n").alias("times")).where("times > 1")
    marked = (spread.join(again, "w").groupBy("minimiser", "id")
              .agg(F.bit_or(F.expr("shiftleft(1L, i)")).alias("mask")))
    return (sorted_.where("mask IS NOT NULL").select("minimiser", "id", "mask").distinct()
            .union(marked))


def kept_words(text: Column, covered: Column, window: int) -> Column:
    """A struct of ``n_words``, ``n_removed`` and ``kept``: the words of a text,
    joined by spaces, that no repeated window covers.  ``covered`` is an array
    of (at, mask): the windows at and behind a word position that repeat."""
    kind = [pa.field("n_words", pa.int64()), pa.field("n_removed", pa.int64()),
            pa.field("kept", pa.string())]

    @F.arrow_udf("n_words bigint, n_removed bigint, kept string")
    def keep(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, marks in batches:
            out, rows = [], iter(marks)
            for group in text_groups(texts):
                for found in map(words, group):
                    change = np.zeros(len(found) + 1, np.int64)
                    for run in next(rows).as_py() or ():
                        at = run["at"] + np.flatnonzero(run["mask"] >> np.arange(RUN) & 1)
                        np.add.at(change, at, 1)
                        np.add.at(change, at + window, -1)
                    free = np.cumsum(change[:-1]) == 0
                    kept = found if free.all() else [found[i] for i in np.flatnonzero(free)]
                    out.append((len(found), len(found) - len(kept), b" ".join(kept).decode()))
            yield pa.StructArray.from_arrays(
                [pa.array(c, k.type) for c, k in zip(zip(*out) if out else [[]] * 3, kind)], fields=kind)

    return keep(text, covered)


def without_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """doc_id, ``n_words``, ``n_removed`` and ``kept`` text of every row of
    ``docs`` (doc_id, text).

    Every word goes that a window of ``window`` words covers whose sequence
    also starts anywhere else, the same document included; no copy is spared,
    and windows are judged on the input.  Null texts have no words.  Repeated
    rows are documents of their own, so they repeat each other.
    """
    rows = docs.select("doc_id", "text", *row_key("doc_id", "text"))
    seeds = written(rows.select(*KEY, F.posexplode(minimisers(F.col("text"), window))
                                    .alias("run", "m")).select(*KEY, "run", "m.*"), "passages")
    shared = (seeds.groupBy("minimiser").agg(F.sum("times").alias("times")).where("times > 1")
              .select("minimiser"))
    chosen = (seeds.join(shared, "minimiser").groupBy(*KEY)
              .agg(F.collect_set("run").alias("runs")))
    suspects = written(
        rows.join(chosen, KEY)
        .select(*KEY, F.explode(packed_runs(F.col("text"), F.col("runs"), window)).alias("p"))
        .select(*KEY, "p.*").withColumn("id", F.xxhash64("packed")), "passages")
    repeated = repeated_runs(suspects, window)
    covered = (suspects.join(repeated, ["minimiser", "id"])
               .groupBy(*KEY).agg(F.collect_set(F.struct("at", "mask")).alias("covered")))
    return (rows.join(covered, KEY, "left")
            .select("doc_id", kept_words(F.col("text"), F.col("covered"), window).alias("r"))
            .select("doc_id", "r.*"))
