"""Quality rules from tokeniser fertility.

Vocabularies of public tokenizers are trained on ordinary text, so text that
they cut into many, rare or monotonous pieces is unlike it.  Every document is
measured by its characters per token in each vocabulary, the share of tokens
that fall back to single bytes, and the entropy of its tokens.  Scripts and
languages differ in all of them, so each language has its own accepted bands
around the medians of its documents that pass the base rules.  There, every
source weighs the same, so one large source of junk doesn't move the bands.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.text import Recurring, text_groups, words
from tidings.llm.tables import written

SYMBOLS = "#*$%&|<>"
BLOCK = 128  # tokens whose entropy is taken together, so that it doesn't follow the length
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("chars_per_piece", "chars_per_byte_token", "byte_share", "token_entropy")

#: How the byte-level vocabulary splits text before it joins bytes.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")

#: Accepted distance from a language's median, in median deviations, and the
#: least distance in the measure's own unit.
BANDS = {"chars_per_piece": (13, 0.1), "chars_per_byte_token": (13, 0.1), "byte_share": (13, 0.1),
         "token_entropy": (7, 0.01)}


def byte_level_encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def repeated_words(ids: np.ndarray) -> int:
    """Words covered by three-word windows that the text holds twice or more."""
    if len(ids) < 4:
        return 0
    one = np.unique(ids, return_inverse=True)[1]
    two = np.unique(one[:-1] * len(ids) + one[1:], return_inverse=True)[1]
    _, three, n = np.unique(two[:-1] * len(ids) + one[2:], return_inverse=True, return_counts=True)
    again = np.concatenate(([False, False], n[three] > 1, [False, False]))
    return int((again[2:] | again[1:-1] | again[:-2]).sum())


def token_entropy(ids: np.ndarray) -> float:
    """Mean entropy of the tokens in blocks, as a share of the highest possible.
    The last block overlaps the one before where the tokens don't fill it."""
    size = min(BLOCK, len(ids))
    if size < 2:
        return 0.0
    whole = ids[:len(ids) // size * size]
    if len(whole) < len(ids):
        whole = np.concatenate((whole, ids[-size:]))
    blocks = np.sort(whole.reshape(-1, size), axis=1)
    starts = np.ones(blocks.shape, bool)
    starts[:, 1:] = blocks[:, 1:] != blocks[:, :-1]
    n = np.diff(np.append(np.flatnonzero(starts), blocks.size))
    return float(1 - (n * np.log2(n)).sum() / blocks.size / np.log2(size))


class Measurer:
    """Counts and measures of texts under a SentencePiece and a byte-level vocabulary."""

    def __init__(self, piece_model: str, byte_vocabulary: str):
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        size = self.pieces.get_piece_size()
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(size)])
        self.packed = np.uint16 if size < 2**16 else np.uint32
        self.bytes = byte_level_encoding(byte_vocabulary)
        self.known = Recurring(self._known)
        self.serial = 0

    def _known(self, new: list[bytes]) -> list[tuple[int, int, int, bytes]]:
        """For each word: a number of its own, characters, byte-level tokens, piece ids."""
        texts = [w.decode() for w in new]
        pieces = self.pieces.encode(texts)
        tokens = [self.bytes.encode_ordinary(" " + t) for t in texts]
        first, self.serial = self.serial, self.serial + len(new)
        return [(i, len(t), len(b), np.array(p, self.packed).tobytes())
                 for i, t, b, p in zip(range(first, self.serial), texts, tokens, pieces)]

    def measure(self, texts: list[str]) -> Iterator[tuple]:
        split = [words(t) for t in texts]
        known = self.known.of(split)
        for text, found in zip(texts, split):
            lines = [x for x in text.encode().split(b"\n") if x.strip()]
            base = (sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)))
            if not found:
                yield (0, 0, *base, 0, 0.0, 0.0, 0.0, 0.0)
                continue
            ids, chars, tokens, pieces = zip(*map(known.__getitem__, found))
            pieces = np.frombuffer(b"".join(pieces), self.packed)
            n = sum(chars)
            yield (len(found), n, *base, repeated_words(np.array(ids)), n / len(pieces),
                   n / sum(tokens), float(self.is_byte[pieces].mean()), token_entropy(pieces))


@lru_cache(maxsize=1)
def measurer(piece_model: str, byte_vocabulary: str) -> Measurer:
    return Measurer(piece_model, byte_vocabulary)


def measures(text: Column, piece_model: str, byte_vocabulary: str) -> Column:
    """A struct of the counts and measures of whole texts; a null text has no words."""
    kinds = [*(pa.field(c, pa.int64()) for c in COUNTS), *(pa.field(c, pa.float64()) for c in MEASURES)]

    @F.arrow_udf(", ".join([*(f"{c} bigint" for c in COUNTS), *(f"{c} double" for c in MEASURES)]))
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [row for group in text_groups(texts)
                    for row in measurer(piece_model, byte_vocabulary).measure(group)]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.StructArray.from_arrays(
                [pa.array(c, k.type) for c, k in zip(columns, kinds)], fields=kinds)

    return measure(text)


def language_bands(measured: DataFrame) -> DataFrame:
    """For each ``lang`` of ``measured`` (lang, source and the measures), the median
    and the median deviation of each measure, with each source weighted alike."""
    sizes = (measured.groupBy("lang", "source").agg(F.count("*").alias("size"))
             .toDF("size_lang", "size_source", "size"))
    # Rounded values are counted, so what is left to sort doesn't follow the number of documents.
    values = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.round(m, 4).alias("value"))
                                 for m in MEASURES)))
    counted = (measured.select("lang", "source", values.alias("v"))
               .groupBy("lang", "source", "v.measure", "v.value").agg(F.count("*").alias("n"))
               .join(sizes, F.col("lang").eqNullSafe(F.col("size_lang"))
                     & F.col("source").eqNullSafe(F.col("size_source")))
               .groupBy("lang", "measure", "value")
               .agg(F.ceil(F.sum(F.col("n") / F.col("size")) * 1e9).alias("weight")))
    counted = written(counted, "quality")
    medians = (counted.groupBy("lang", "measure")
               .agg(F.percentile("value", 0.5, F.col("weight")).alias("median"))
               .toDF("median_lang", "median_measure", "median"))
    return (counted.join(medians, F.col("lang").eqNullSafe(F.col("median_lang"))
                         & (F.col("measure") == F.col("median_measure")))
            .groupBy("lang", "measure", "median")
            .agg(F.percentile(F.abs(F.col("value") - F.col("median")), 0.5, F.col("weight")).alias("deviation"))
            .groupBy("lang").agg(*(F.max(F.when(F.col("measure") == m, F.col(x))).alias(f"{m}_{x}")
                                   for m in MEASURES for x in ("median", "deviation"))))


def quality_verdicts(docs: DataFrame, piece_model: str, byte_vocabulary: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang and, if there, source):
    doc_id, the counts and measures, ``base_failed`` and ``kept``.

    ``base_failed``: under 50 words, or over half of them in repeated
    three-word windows.  ``kept``: the base rules hold, and no measure lies
    further below (for the byte share: above) the median of the document's
    language than ``BANDS`` allow.  A missing language is a language too, and a
    missing source a source.
    """
    source = F.col("source") if "source" in docs.columns else F.lit(None).cast("string")
    measured = written(
        docs.select("doc_id", "lang", source.alias("source"),
                    measures(F.col("text"), piece_model, byte_vocabulary).alias("m"))
        .select("doc_id", "lang", "source", "m.*")
        .withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")),
        "quality")
    bands = language_bands(measured.where("NOT base_failed")).withColumnRenamed("lang", "band_lang")
    inside = F.lit(True)
    for m, (deviations, least) in BANDS.items():
        middle, width = F.col(f"{m}_median"), F.greatest(deviations * F.col(f"{m}_deviation"), F.lit(least))
        inside &= (F.col(m) <= middle + width) if m == "byte_share" else (F.col(m) >= middle - width)
    return (measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
            .withColumn("kept", ~F.col("base_failed") & inside)
            .select("doc_id", *COUNTS, "base_failed", "kept", *MEASURES))
