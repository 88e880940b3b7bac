"""Log probabilities of whole texts under a model of the corpus.

A word's probability is a mixture of two: that by add-one counts of the words
in the training documents, and that of an attention model, which spells the word
from subwords in its context.  The counts leave one share for all unseen words
together; each gets of it what its spelling is worth.  The
attention weights are trained where the documents are: tasks start from common
weights, each learns from its own part of the texts, and Spark averages the
results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm import attention
from tidings.llm.attention import CLASSES, TOKENS
from tidings.llm.tables import written
from tidings.llm.text import text_groups

SPELLED = 0.5  # weight of the attention model in the mixture
FREQUENT = 2**17  # words whose counts every task holds; the others' are joined
ROUNDS = 2  # of training and averaging; each learns from its own share of the texts
BATCH = 64  # windows in a training step
KEPT = 600_000  # spelled words that a task keeps
END = ""  # stands for the end of a text among its words


@lru_cache(maxsize=1)
def _pieces(model: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model)


class Spellings:
    """Hashes (``hashes``) and subword ids of the words that a task meets, found
    once each: word i has the ``sizes[i]`` ids from ``starts[i]`` on in ``ids``.  The
    end of a text has an id of its own.

    It holds at most ``KEPT`` words beyond those of the latest call and starts
    again when it is full, so results never depend on it.
    """

    def __init__(self, model: str):
        self.library = _pieces(model)
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.hashes, self.sizes, self.starts = np.empty((3, 0), np.int64)
        self.ids = np.empty(0, np.uint16)

    def of(self, found: list[str]) -> np.ndarray:
        """The numbers of the given distinct words in the arrays."""
        rows = self._known(found)
        new = list(compress(found, rows < 0))
        if len(self.rows) + len(new) > KEPT:
            self._clear()
            new = found
        if new:
            spelled = [ids if w else [self.library.eos_id()]
                       for w, ids in zip(new, self.library.encode(new, num_threads=1))]
            sizes = np.fromiter(map(len, spelled), np.int64, len(new))
            self.rows.update(zip(new, count(len(self.rows))))
            self.hashes = np.append(self.hashes, [xxhash.xxh64_intdigest(w, 3) - 2**63 for w in new])
            self.sizes = np.append(self.sizes, sizes)
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(spelled), np.uint16, sizes.sum()))
            rows = self._known(found)
        return rows

    def _known(self, found: list[str]) -> np.ndarray:
        return np.fromiter(map(self.rows.get, found, repeat(-1)), np.int64, len(found))

    def ids_of(self, rows: np.ndarray) -> np.ndarray:
        """The ids of the words with these numbers, end to end."""
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        return self.ids[np.arange(sizes.sum()) + np.repeat(self.starts[rows] - ends + sizes, sizes)]


def _numbered(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of some texts, END among them; the numbers there of all
    words in order, with one end for each text; and where in these each text ends."""
    # A text that ends in white space is split with nothing behind it: its end.
    closed = pc.binary_join_element_wise(pc.ascii_lower(pa.array(texts, pa.string())), END, " ")
    split = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(closed))
    coded = split.flatten().dictionary_encode()
    return (coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(),
            np.cumsum(split.value_lengths().to_numpy(), dtype=np.int64))


class Spelled:
    """Texts as numbers: the ``hashes`` of their distinct words, which of these
    all ``words`` in order are, with one end for each text, and their ``sizes`` in
    subword ids; the ``ids``; and where in the words and ids each text ends
    (``ends``, ``id_ends``)."""

    def __init__(self, texts: list[str], table: Spellings):
        found, self.words, self.ends = _numbered(texts)
        rows = table.of(found)
        self.hashes, own = table.hashes[rows], rows[self.words]
        self.sizes, self.ids = table.sizes[own], table.ids_of(own)
        self.id_ends = np.cumsum(self.sizes)[self.ends - 1]


def corpus_counts(training: DataFrame, model: str) -> DataFrame:
    """How often ``training`` (text) has each word (by hash) and each subword id."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Spellings(model)
        for batch in batches:
            for group in text_groups(batch["text"], 4_000_000):
                found, own, _ = _numbered(group)
                rows, n = table.of(found), np.bincount(own, minlength=len(found))
                pieces = np.bincount(table.ids_of(rows), np.repeat(n, table.sizes[rows])).astype(np.int64)
                there = np.flatnonzero(pieces)
                yield pa.record_batch(
                    [pa.concat_arrays([pa.nulls(len(there), pa.int64()), pa.array(table.hashes[rows])]),
                     pa.concat_arrays([pa.array(there, pa.int32()), pa.nulls(len(n), pa.int32())]),
                     pa.array(np.concatenate((pieces[there], n)))], ["word", "piece", "n"])

    return written(training.select("text").mapInArrow(counted, "word bigint, piece int, n bigint")
                   .groupBy("word", "piece").agg(F.sum("n").alias("n")), "likelihood")


class Vocabulary:
    """Ranks of subword ids by frequency, their classes, and their share of
    their class.  The most frequent ids are classes of their own; the others
    share classes with ids of like frequency that begin words, or don't."""

    def __init__(self, counts: dict[int, int], model: str):
        library = _pieces(model)
        n = np.ones(library.get_piece_size())
        n[list(counts)] += list(counts.values())
        order = np.argsort(-n, kind="stable")
        self.rank = np.empty(len(n), np.int64)
        self.rank[order] = np.arange(len(n))
        alone, shared = CLASSES - 32, np.zeros(len(n), np.int64)
        level = np.minimum(15, np.log2(np.maximum(1, self.rank / alone)) * 2.5).astype(np.int64)
        begins = np.array([library.id_to_piece(i).startswith("▁") for i in range(len(n))])
        begins[library.eos_id()] = True
        shared = alone + 2 * level + begins
        self.classes = np.where(self.rank < alone, self.rank, shared)[order]
        n = n[order]
        self.begins = np.bincount(self.classes, begins[order], CLASSES) > 0  # classes of ids that begin words
        self.weight = np.maximum(np.bincount(self.classes, n, CLASSES), 1) / n.sum()
        self.share = np.log(n / n.sum() / self.weight[self.classes]).astype(np.float32)


def spelled_log_probabilities(ids: np.ndarray, begins: np.ndarray, sizes: np.ndarray,
                              ends: np.ndarray) -> np.ndarray:
    """Of each word given those before it, so that all possible words and the
    end of the text add up to 1.

    ``ids`` has the logarithms of the probabilities of all subword ids, and
    ``begins`` those of a word's beginning there.  ``sizes`` are the words' numbers
    of ids; ``ends``, in words, are where texts end, each with a word for its end.
    A word's first id is known to begin one, and so is the id behind its last.
    """
    firsts = np.cumsum(sizes) - sizes
    start = begins[firsts].astype(float)
    behind = np.append(start[1:], 0)
    behind[ends - 1] = 0  # nothing follows the end of a text
    return np.add.reduceat(ids.astype(float), firsts) - start + behind


def frequent_words(by_word: DataFrame, limit: int = FREQUENT) -> DataFrame:
    """The words (word, n) above the lowest count that leaves at most ``limit``
    of them, found from how many words have counts of each size."""
    size = F.floor(8 * F.log2("n"))
    left, lowest = limit, None
    for level, words_there in by_word.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        left -= words_there
        if left < 0:
            break
        lowest = level
    return by_word.where(F.lit(False) if lowest is None else size >= lowest)


def train_attention(training: DataFrame, vocabulary: Vocabulary, model: str) -> np.ndarray:
    """Weights after ``ROUNDS`` rounds, which together learn from every training
    text once; initial weights without training texts."""
    weights = attention.initial_weights(np.log(vocabulary.weight))
    share = F.pmod(F.xxhash64("text"), F.lit(ROUNDS))
    for turn in range(ROUNDS):
        start = weights

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = Spellings(model)
            state = attention.Adam(start, 0.01 / (1 + 2 * turn))
            rng, seen = np.random.default_rng(turn), 0
            for batch in batches:
                for group in text_groups(batch["text"]):
                    spelled = Spelled(group, table)
                    inputs, targets = attention.windows(
                        np.split(vocabulary.rank[spelled.ids], spelled.id_ends[:-1]), int(vocabulary.rank[1]))
                    order = rng.permutation(len(inputs))
                    for at in range(0, len(order), BATCH):
                        own = order[at:at + BATCH]
                        state.step(attention.gradient(
                            state.weights, inputs[own], vocabulary.classes[targets[own]], targets[own] >= 0))
                        seen += len(own)
            if seen:
                yield pa.record_batch([pa.array(np.arange(len(start))), pa.array(
                    state.weights.astype(float) * seen), pa.array(np.full(len(start), float(seen)))],
                    ["i", "weighted", "seen"])

        rows = (training.select("text").where(share == turn)
                .mapInArrow(learn, "i bigint, weighted double, seen double").groupBy("i")
                .agg((F.sum("weighted") / F.sum("seen")).alias("mean")).toPandas().sort_values("i"))
        if len(rows):
            weights = rows["mean"].to_numpy(np.float32)
    return weights


def text_scores(text: Column, model: str, vocabulary: Vocabulary, weights: np.ndarray,
                frequent: tuple[np.ndarray, np.ndarray], total: int, distinct: int) -> Column:
    """A struct of sums over a text's frequent words, and its other words as
    an array of (word, spelled): their hashes and the log10 of their attention
    probabilities."""
    kind = pa.list_(pa.struct([("word", pa.int64()), ("spelled", pa.float64())]))
    hashes, counts = frequent

    @F.arrow_udf("n_tokens bigint, n_known bigint, base double, score double, "
                 "rare array<struct<word: bigint, spelled: double>>")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = Spellings(model)
        for texts in batches:
            out, rare = [], []
            for group in text_groups(texts):
                text = Spelled(group, table)
                ids = vocabulary.rank[text.ids]
                inputs, targets = attention.windows(np.split(ids, text.id_ends[:-1]),
                                                    int(vocabulary.rank[1]))
                spelled, begins = (x[targets >= 0] for x in attention.class_log_probabilities(
                    weights, inputs, vocabulary.classes[targets], vocabulary.begins))
                by_word = spelled_log_probabilities(
                    spelled + vocabulary.share[ids], begins, text.sizes, text.ends) / np.log(10)
                at = np.minimum(np.searchsorted(hashes, text.hashes), max(0, len(hashes) - 1))
                common = hashes[at] == text.hashes if len(hashes) else np.zeros(len(at), bool)
                counted = (counts[at] + 1 if len(hashes) else np.ones(len(at))) / (total + distinct + 1)
                common, counted = common[text.words], counted[text.words]
                base = np.where(common, np.log10(counted), 0)
                score = np.where(common, np.log10((1 - SPELLED) * counted + SPELLED * 10**by_word), 0)
                firsts = np.concatenate(([0], text.ends[:-1]))
                out.append(np.stack([text.ends - firsts, *(np.add.reduceat(x, firsts)
                                                           for x in (common.astype(float), base, score))]))
                places = np.flatnonzero(~common)
                rare.append(pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(places, [0, *text.ends]), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(text.hashes[text.words[places]]),
                                                pa.array(by_word[places])],
                                               fields=list(kind.value_type))))
            sums = np.concatenate(out, axis=1) if out else np.empty((4, 0))
            yield pa.StructArray.from_arrays(
                [pa.array(sums[0].astype(np.int64)), pa.array(sums[1].astype(np.int64)), pa.array(sums[2]),
                 pa.array(sums[3]), pa.concat_arrays(rare) if rare else pa.array([], kind)],
                ["n_tokens", "n_known", "base", "score", "rare"])

    return scores(text)


def text_likelihoods(docs: DataFrame, training: DataFrame, model: str) -> DataFrame:
    """doc_id, ``n_tokens`` (words and one end), ``n_known``, ``train_tokens``,
    ``base_score`` and ``score`` of every row of ``docs`` (doc_id, text).

    Both scores are log10 probabilities of the whole text: ``base_score`` from
    add-one word counts, ``score`` from the model.  A-Z count as a-z; a null
    text is an empty one, which still has its end.  Repeated rows are scored
    alike.  Without training texts the attention model is an untrained one.
    """
    counts = corpus_counts(training, model)
    by_word = counts.where("word IS NOT NULL").select("word", "n")
    total, distinct = by_word.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = Vocabulary({r.piece: r.n for r in counts.where("piece IS NOT NULL").collect()}, model)
    weights = train_attention(training, vocabulary, model)
    top = frequent_words(by_word).toPandas().sort_values("word")
    scored = written(
        docs.select("doc_id", text_scores(
            F.col("text"), model, vocabulary, weights, (top["word"].to_numpy(np.int64), top["n"].to_numpy(
                np.int64)), total, distinct).alias("r"))
        .select("doc_id", "r.*").withColumn("row", F.monotonically_increasing_id()), "likelihood")
    counted = (F.coalesce("n", F.lit(0)) + 1) / F.lit(float(total + distinct + 1))
    # An unseen word may be too long for its probability to be held as such.
    mixed = F.when(F.col("n").isNull(), F.log10((1 - SPELLED) * counted + SPELLED) + F.col("spelled")).otherwise(
        F.log10((1 - SPELLED) * counted + SPELLED * F.pow(F.lit(10.0), "spelled")))
    rare = (scored.select("row", F.explode("rare").alias("w")).select("row", "w.*")
            .join(by_word, "word", "left").groupBy("row")
            .agg(F.count("n").alias("more_known"),
                 F.sum(F.log10(counted)).alias("more_base"),
                 F.sum(mixed).alias("more_score")))
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))  # (texts without rare words)
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "more_known").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), plus("base", "more_base").alias("base_score"),
        plus("score", "more_score").alias("score"))
