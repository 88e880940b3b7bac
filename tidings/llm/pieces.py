"""SentencePiece encoding and decoding of whole documents.

A merge-type vocabulary encodes a text by joining the adjacent pair of symbols
whose joined piece has the highest score, the leftmost of equals first, until
no pair joins.  No piece of such a vocabulary holds a word start after another
character or a line break beside one, so words are encoded apart, each
recurring word once, and the results are strung together.  The words of every
Arrow batch are also encoded by the sentencepiece library; any difference
stops the job.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.text import Recurring, text_groups

SPACE = "▁"  # stands for a space in pieces
NONE = np.iinfo(np.int32).max  # order of a pair that does not join
SHORT = (8, 16, 32, 64)  # widths at which words are merged side by side


@lru_cache(maxsize=1)
def library(model: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model)


class MergeEncoder:
    """Encodes texts with the merge-type vocabulary in the file ``model``."""

    def __init__(self, model: str):
        self.library = lib = library(model)
        self.size = size = lib.get_piece_size()
        if any(lib.is_unused(i) for i in range(size)):
            raise ValueError(f"{model} has unused pieces, which this encoder does not split")
        pieces = {lib.id_to_piece(i): i for i in range(size)
                  if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))}
        self.bytes = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        # Symbols from ``size`` on are characters without a piece.
        self.symbol = np.arange(size, size + 0x110000, dtype=np.int32)
        joins = []
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
            joins += [(pieces[piece[:k]] << 32 | pieces[piece[k:]], i)
                      for k in range(1, len(piece)) if piece[:k] in pieces and piece[k:] in pieces]
        joins.sort()
        self.pairs, self.joined = (np.array(x, np.int64) for x in zip(*joins))
        # Place of each piece by falling score; equal scores share a place.
        scores = -np.array([lib.get_score(i) for i in range(size)])
        self.order = np.unique(scores, return_inverse=True)[1].astype(np.int32)
        apart = all(SPACE not in p.lstrip(SPACE) and (len(p) == 1 or "\n" not in p) for p in pieces)
        self.parts = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n" if apart else "(?s:.+)")
        self.words = Recurring(self._encode_words, limit=600_000)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Piece ids of each text, packed as little-endian unsigned 32-bit
        integers, with the vocabulary's begin and end ids."""
        begin, end = (np.uint32(i).tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        parts = [self.parts.findall(x) for x in self.library.normalize(texts)]
        ids = self.words.of(parts)
        return [begin + b"".join(map(ids.__getitem__, x)) + end for x in parts]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        out: list[bytes] = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for low, high in zip((0, *SHORT), SHORT):
            at = np.flatnonzero((lengths > low) & (lengths <= high))
            if len(at):
                rows = self._merge_side_by_side([words[i] for i in at], lengths[at], high)
                for i, row in zip(at, rows):
                    out[i] = row
        for i in np.flatnonzero(lengths > SHORT[-1]):
            out[i] = self._pack(np.array(self._merge_one(words[i]), np.int32))
        # After a line break a word stands alone; the first two ids are the
        # leading space's and the line break's.
        told = self.library.encode(["\n" + w for w in words], num_threads=1)
        own = np.frombuffer(b"".join(out), "<u4")
        if (list(map(len, out)) != [4 * len(x) - 8 for x in told]
                or (own != np.fromiter(chain.from_iterable(x[2:] for x in told), "<u4", len(own))).any()):
            raise ValueError("the sentencepiece library encodes some of these words differently")
        return out

    def _joined(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair joins to, and its order."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        piece = self.joined[at]
        return piece, np.where(self.pairs[at] == pair, self.order[piece], NONE)

    def _symbols(self, text: str) -> np.ndarray:
        return self.symbol[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]

    def _merge_side_by_side(self, words: list[str], lengths: np.ndarray, width: int) -> list[bytes]:
        blank = self.size + 0x110000
        ids = np.full((len(words), width + 1), blank, np.int32)
        ids[np.arange(width + 1) < lengths[:, None]] = self._symbols("".join(words))
        order = self._joined(ids[:, :-1].ravel(), ids[:, 1:].ravel())[1].reshape(len(words), width)
        live = np.arange(len(words))
        columns = np.arange(width + 1)
        while True:
            best = order[live].argmin(axis=1)
            going = order[live, best] < NONE
            live, best = live[going], best[going]
            if not len(live):
                break
            # Join the best pair of each row and close the gap behind it.
            own, after = ids[live], columns + (columns > best[:, None])
            rows = np.arange(len(live))
            piece = self._joined(own[rows, best], own[rows, best + 1])[0]
            own = np.take_along_axis(np.pad(own, ((0, 0), (0, 1)), constant_values=blank), after, 1)
            own[rows, best] = piece
            ranks = np.take_along_axis(
                np.pad(order[live], ((0, 0), (0, 1)), constant_values=NONE), after[:, :-1], 1)
            ranks[rows, best] = self._joined(piece, own[rows, best + 1])[1]
            before = np.maximum(best - 1, 0)
            ranks[rows, before] = np.where(
                best > 0, self._joined(own[rows, before], piece)[1], ranks[rows, before])
            ids[live], order[live] = own, ranks
        kept = ids != blank
        ends = np.cumsum(kept.sum(axis=1))
        flat = ids[kept]
        packed, without_piece = flat.astype("<u4").tobytes(), (ids >= self.size) & kept
        rows = [packed[4 * a:4 * b] for a, b in zip((0, *ends[:-1].tolist()), ends.tolist())]
        for i in np.flatnonzero(without_piece.any(axis=1)):
            rows[i] = self._pack(ids[i][kept[i]])
        return rows

    def _merge_one(self, word: str) -> list[int]:
        """The same for a long word, with its pairs on a heap."""
        ids = self._symbols(word).tolist()
        last = len(ids)
        before, after = list(range(-1, last - 1)), list(range(1, last + 1))
        order = self._joined(np.array(ids[:-1]), np.array(ids[1:]))[1].tolist()
        agenda = [(o, i, ids[i], ids[i + 1]) for i, o in enumerate(order) if o < NONE]
        heapq.heapify(agenda)
        while agenda:
            _, i, left, right = heapq.heappop(agenda)
            j = after[i] if ids[i] == left else last
            if j == last or ids[j] != right:
                continue  # one of the two has been joined meanwhile
            ids[i], ids[j] = int(self._joined(np.array([left]), np.array([right]))[0][0]), -1
            after[i] = after[j]
            if after[i] < last:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < last:
                    order = int(self._joined(np.array([ids[a]]), np.array([ids[b]]))[1][0])
                    if order < NONE:
                        heapq.heappush(agenda, (order, a, ids[a], ids[b]))
        return [i for i in ids if i >= 0]

    def _pack(self, ids: np.ndarray) -> bytes:
        """Characters without a piece become their UTF-8 bytes' pieces."""
        if (ids < self.size).all():
            return ids.astype("<u4").tobytes()
        out: list[int] = []
        for i in ids.tolist():
            if i < self.size:
                out.append(i)
            else:
                out += self.bytes[list(chr(i - self.size).encode("utf-8", "replace"))].tolist()
        return np.array(out, "<u4").tobytes()


@lru_cache(maxsize=1)
def encoder(model: str) -> MergeEncoder:
    return MergeEncoder(model)


def encode_pieces(text: Column, model: str) -> Column:
    """Piece ids of whole texts as binary: little-endian unsigned 32-bit
    integers, begin and end ids included.  A null text counts as empty.

    ``model`` is the path of a vocabulary file that every executor can read.
    """
    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for group in text_groups(texts):
                yield pa.array(encoder(model).encode(group), pa.binary())

    return encode(text)


def decode_pieces(ids: Column, model: str) -> Column:
    """The texts of packed piece ids, by the sentencepiece library; null for null."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in batches:
            ids = (x.as_py() for x in packed)
            yield pa.array([None if x is None else
                            library(model).decode(np.frombuffer(x, "<u4").tolist()) for x in ids],
                           pa.string())

    return decode(ids)


def encoded_documents(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, packed ids and the text ``decoded``
    from them by the library.

    Every row gives one row, repeated ones too; other columns are left out.
    """
    @F.arrow_udf("ids binary, decoded string")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for group in text_groups(texts):
                packed = encoder(model).encode(group)
                decoded = (library(model).decode(np.frombuffer(x, "<u4").tolist()) for x in packed)
                yield pa.StructArray.from_arrays(
                    [pa.array(packed, pa.binary()), pa.array(decoded, pa.string())], ["ids", "decoded"])

    return docs.select("doc_id", there_and_back("text").alias("r")).select("doc_id", "r.*")
