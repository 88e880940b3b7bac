"""Draws documents that resemble a target, by importance weights of word runs.

Every run of one to three consecutive words falls into a bucket by the CRC-32 of
its text.  An Aho-Corasick automaton holds the distinct words of a group of
texts, each between two delimiters, with the word's own CRC and length; a scan
gives these for every word in turn, and the CRC of a run follows from those of
its neighbouring words, so no run is ever built as a string.  A bucket that is
commoner in the target than in the documents adds to a document's weight.  Texts
are scanned once; counting and weighing read the packed buckets.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.ranking import with_place
from tidings.llm.tables import written
from tidings.llm.text import text_groups

BUCKETS = 10_000
LONGEST_RUN = 3
# Small letters, digits and all beyond ASCII form words; capitals become small.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                for b in range(256))
UNBROKEN = re.compile(rb"[^ ]{65,}")  # words too long for the automaton: a numbered name stands in


@lru_cache(maxsize=1024)
def _extension(length: int) -> np.ndarray:
    """How a CRC-32 changes when ``length`` more bytes follow, apart from the
    CRC of those bytes: a value for each of its four bytes, to be combined by XOR."""
    zeros = bytes(length)
    still = zlib.crc32(zeros)
    tables = []
    for low in range(0, 32, 8):
        table = np.zeros(1, np.uint32)
        for bit in range(low, low + 8):
            table = np.concatenate((table, table ^ np.uint32(zlib.crc32(zeros, 1 << bit) ^ still)))
        tables.append(table)
    return np.concatenate(tables)


def _extend(crc: np.ndarray, tables: np.ndarray, kind: np.ndarray) -> np.ndarray:
    at = kind * 1024
    return (tables[at + (crc & 255)] ^ tables[at + 256 + (crc >> 8 & 255)]
            ^ tables[at + 512 + (crc >> 16 & 255)] ^ tables[at + 768 + (crc >> 24)])


def run_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all runs of words, text by text, and for each text how
    many runs and words it has."""
    stand_ins: dict[bytes, bytes] = {}

    def stand_in(word: re.Match) -> bytes:
        return stand_ins.setdefault(word[0], b"\x01%d" % len(stand_ins))

    plain = [UNBROKEN.sub(stand_in, t.encode().translate(LETTERS)) for t in texts]
    split = [p.split() for p in plain]
    n_words = np.array([len(s) for s in split], np.int64)
    whole = {name: word for word, name in stand_ins.items()}
    automaton = ahocorasick.Automaton()
    for word in set().union(*split):
        meant = whole.get(word, word)
        automaton.add_word(f" {word.decode('latin-1')} ", len(meant) << 32 | zlib.crc32(meant))
    if not len(automaton):
        return np.empty(0, np.uint16), n_words, n_words
    automaton.make_automaton()
    payloads = np.fromiter((payload for p in plain for _, payload in automaton.iter(f" {p.decode('latin-1')} ")),
                           np.int64, n_words.sum())
    lengths, kind = np.unique(payloads >> 32, return_inverse=True)
    crc = payloads & 0xFFFFFFFF
    alone = np.concatenate([_extension(int(n)) for n in lengths])
    after_space = np.concatenate([_extension(int(n) + 1) for n in lengths])
    spaced = _extend(np.full(len(crc), zlib.crc32(b" ")), alone, kind) ^ crc
    place = np.arange(len(crc)) - np.repeat(np.cumsum(n_words) - n_words, n_words)
    runs = np.zeros((len(crc), LONGEST_RUN), np.int64)  # in each row, the runs that end with the word
    runs[:, 0] = crc
    for n in range(1, LONGEST_RUN):
        runs[n:, n] = _extend(runs[n - 1:-1, n - 1], after_space, kind[n:]) ^ spaced[n:]
    buckets = (runs % BUCKETS).astype(np.uint16)[place[:, None] >= np.arange(LONGEST_RUN)]
    n_runs = sum(np.maximum(n_words - n, 0) for n in range(LONGEST_RUN))
    return buckets, n_runs, n_words


def word_runs(text: Column) -> Column:
    """A struct of ``n_words`` and ``buckets``, the packed buckets of all runs of a whole text."""
    @F.arrow_udf("n_words bigint, buckets binary")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts, packed = [], []
            for group in text_groups(texts):
                buckets, n_runs, n_words = run_buckets(group)
                counts += n_words.tolist()
                packed += [part.tobytes() for part in np.split(buckets, np.cumsum(n_runs)[:-1])]
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(packed, pa.binary())],
                                             ["n_words", "buckets"])

    return scan(text)


def bucket_counts(runs: DataFrame) -> np.ndarray:
    """How many runs of all texts (column ``buckets``) fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            packed = b"".join(batch["buckets"].to_pylist())
            found += np.bincount(np.frombuffer(packed, np.uint16), minlength=BUCKETS)
        held = np.flatnonzero(found)
        yield pa.record_batch([pa.array(held), pa.array(found[held])], ["bucket", "n"])

    rows = (runs.select("buckets").mapInArrow(count, "bucket bigint, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(BUCKETS, np.int64)
    for row in rows:
        counts[row.bucket] = row.n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target
    to that in the documents, rounded down."""
    all_documents, all_target = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_documents / ((s + 1) * all_target)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def weight(buckets: Column, gains: np.ndarray) -> Column:
    """The sum of the gains of packed buckets."""
    @F.arrow_udf("bigint")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([int(gains[np.frombuffer(packed.as_buffer(), np.uint16)].sum())
                            for packed in texts], pa.int64())

    return weigh(buckets)


def resampled(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
              seed: int = 42) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_features, weight,
    score and rank, where ``rank`` numbers the drawn documents and is null for
    the rest.

    ``percent`` of the documents with ``least_words`` words or more are drawn
    without replacement, each with a chance that grows with its weight: the
    score adds Gumbel noise made from ``seed`` and doc_id, and the highest
    scores win, at ties the smaller doc_id.  A null or wordless text has no
    features and weight 0.  A row without doc_id has no score and is never
    drawn.  With an empty ``target`` every bucket counts as equally common there.
    """
    runs = written(docs.select("doc_id", word_runs(F.col("text")).alias("r")).select("doc_id", "r.*"),
                   "resampling")
    gains = bucket_gains(bucket_counts(runs), bucket_counts(
        target.select(word_runs(F.col("text")).alias("r")).select("r.buckets")))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256),
                         1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = (runs.select("doc_id", "n_words", weight(F.col("buckets"), gains).alias("weight"),
                          (F.octet_length("buckets") / 2).cast("bigint").alias("n_features"))
              .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
              .withColumn("eligible", (F.col("n_words") >= least_words) & F.col("score").isNotNull()))
    placed = with_place(scored, [F.desc("eligible"), F.desc("score"), F.asc("doc_id")], "resampling")
    drawn = F.floor(F.lit(percent) * placed.where("eligible").count() / F.lit(100)).cast("bigint")
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("eligible") & (F.col("place") <= drawn), F.col("place")).alias("rank"))
