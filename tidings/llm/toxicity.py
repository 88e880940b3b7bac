"""Toxicity scores from subword-bag embeddings.

A word's vector is the mean of the vectors of its character n-grams, so a
misspelling or an unseen ending shares most of it.  The vectors of some
consecutive words are averaged and go through a linear softmax; a document is
as toxic as its worst such window, which keeps a few words in a long text from
being averaged away.  Vectors and softmax are trained jointly in numpy on a
bounded sample of labelled documents; scoring runs over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.text import Recurring, text_groups, words

BUCKETS = 2**18  # n-gram vectors; n-grams that hash alike share one
SIZES = (3, 4, 5, 6)  # characters in an n-gram, word edges included
WINDOW = 4  # words that are averaged
WIDTH = 8  # dimensions of a vector


def ngram_buckets(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of all words in one array, and where each word's start."""
    edged = ["<" + w.decode() + ">" for w in found]
    codes = np.frombuffer("".join(edged).encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(edged), dtype=np.int32), [len(w) for w in edged])
    buckets, owners = [], []
    hashed = np.zeros(len(codes), np.uint64)
    for n in range(1, max(SIZES) + 1):
        hashed = hashed[:len(codes) - n + 1] * np.uint64(0x100000001B3) + codes[n - 1:]
        if n in SIZES:
            inside = word[:len(hashed)] == word[n - 1:]
            mixed = (hashed[inside] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            buckets.append((mixed >> np.uint64(64 - 18)).astype(np.int32))
            owners.append(word[:len(hashed)][inside])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return (np.concatenate(buckets)[order],
            np.searchsorted(owners[order], np.arange(len(edged))))


@dataclass
class ToxicityModel:
    """``weights``: each n-gram's part of the softmax's log odds; a document's
    odds follow from its worst window by ``slope`` and ``offset``."""

    weights: np.ndarray
    slope: float = 0.0
    offset: float = -30.0

    def word_scores(self, found: list[bytes]) -> list[float]:
        buckets, starts = ngram_buckets(found)
        n = np.diff(np.append(starts, len(buckets)))
        return (np.add.reduceat(self.weights[buckets], starts) / n).tolist()

    def worst_window(self, scores: np.ndarray) -> float:
        sums = np.concatenate(([0.0], np.cumsum(scores)))
        n = min(WINDOW, len(scores))
        return float((sums[n:] - sums[:-n]).max() / n)

    def score(self, texts: list[str], known: Recurring) -> list[float]:
        """The probability of each text's being toxic; 0 without words."""
        split = [words(t, lower=True) for t in texts]
        value = known.of(split).__getitem__
        worst = [self.worst_window(np.fromiter(map(value, found), float, len(found))) if found else None
                 for found in split]
        return [0.0 if w is None else float(1 / (1 + np.exp(-np.clip(
            self.slope * w + self.offset, -30, 30)))) for w in worst]


def train(texts: list[str], toxic: list[int], rounds: int = 12, seed: int = 3) -> ToxicityModel:
    """Fits vectors and softmax by Adam, each round on the windows that now
    look worst; every fifth text only sets the slope and offset of the result
    (with few examples, all texts do).
    The first dimension starts from how much oftener toxic texts hold an n-gram.

    Without examples of both kinds, the model scores every text 0.
    """
    label = np.array(toxic, float)
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32))
    split = [words(t, lower=True) or [b""] for t in texts]
    vocabulary, ids = np.unique(np.array([w for s in split for w in s], object), return_inverse=True)
    buckets, starts = ngram_buckets(vocabulary.tolist())
    per_word = np.diff(np.append(starts, len(buckets)))
    owner = np.repeat(np.arange(len(vocabulary), dtype=np.int32), per_word)
    ends = np.cumsum([len(s) for s in split])
    rng = np.random.default_rng(seed)
    fitting = np.arange(len(texts)) % 5 > 0
    held_by = np.zeros((2, BUCKETS))
    for a, b, kind in zip((0, *ends[:-1]), ends, np.where(fitting, label, -1).astype(int)):
        if kind >= 0:
            own = np.unique(ids[a:b])
            held_by[kind, np.concatenate([buckets[starts[w]:starts[w] + per_word[w]] for w in own])] += 1
    grams, softmax = rng.normal(0, 0.01, (BUCKETS, WIDTH)), rng.normal(0, 0.1, (WIDTH, 2))
    rates = (held_by + 1) / (np.bincount(label[fitting].astype(int))[:, None] + 2)
    grams[:, 0], softmax[0] = np.log(rates[1] / rates[0]), (-1, 1)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (grams, softmax)]
    share = np.where(label > 0, 0.5 / max(1, label[fitting].sum()),
                     0.5 / max(1, (1 - label)[fitting].sum()))

    def windows(scores: np.ndarray, spread: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and texts of each text's worst window and ``spread`` random ones."""
        sums = np.concatenate(([0.0], np.cumsum(scores)))
        at, of = [], []
        for i, (a, b) in enumerate(zip((0, *ends[:-1].tolist()), ends.tolist())):
            last = max(1, b - a - WINDOW + 1)
            n = min(WINDOW, b - a)
            worst = a + int((sums[a + n:a + n + last] - sums[a:a + last]).argmax())
            more = [] if label[i] else rng.integers(a, a + last, spread)
            at += [worst, *more]
            of += [i] * (1 + len(more))
        return np.array(at), np.array(of)

    def model_now() -> tuple[ToxicityModel, np.ndarray]:
        now = ToxicityModel((grams @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32))
        return now, np.array(now.word_scores(vocabulary.tolist()))[ids]

    model, scores = model_now()
    for step in range(1, rounds + 1):
        at, of = windows(scores, 4)
        at, of = at[fitting[of]], of[fitting[of]]
        span = at[:, None] + np.arange(WINDOW)
        inside = span < ends[of][:, None]
        used = ids[np.minimum(span, len(ids) - 1)]
        vectors = np.stack([np.add.reduceat(grams[buckets, k], starts) / per_word
                            for k in range(WIDTH)], axis=1)
        n = inside.sum(axis=1, keepdims=True)
        hidden = (vectors[used] * inside[:, :, None]).sum(axis=1) / n
        odds = hidden @ softmax
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True) - np.stack((1 - label[of], label[of]), axis=1)
        error *= (share[of] / np.bincount(of, minlength=len(texts))[of])[:, None]
        back = (error @ softmax.T / n)[:, None, :] * inside[:, :, None]
        on_words = np.stack([np.bincount(used.ravel(), back[:, :, k].ravel(), len(vocabulary))
                             for k in range(WIDTH)], axis=1) / per_word[:, None]
        on_grams = np.stack([np.bincount(buckets, on_words[owner, k], BUCKETS)
                             for k in range(WIDTH)], axis=1)
        for value, slope, (mean, square) in zip((grams, softmax), (on_grams, hidden.T @ error), moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        model, scores = model_now()
    worst = np.array([model.worst_window(scores[b - len(s):b]) for b, s in zip(ends, split)])
    enough = min(label[~fitting].sum(), (1 - label)[~fitting].sum()) >= 30
    held = ~fitting if enough else np.ones(len(texts), bool)
    model.slope, model.offset = _logistic(worst[held], label[held])
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a slightly damped logistic fit, by Newton's method."""
    middle, scale = x.mean(), x.std() or 1.0
    features, fit = np.stack(((x - middle) / scale, np.ones(len(x))), axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ fit, -30, 30)))
        slope = features.T @ (p - y) + 0.01 * fit
        fit -= np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(2), slope)
    return float(fit[0] / scale), float(fit[1] - fit[0] * middle / scale)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = 1000,
                    longest: int = 15_000) -> tuple[list[str], list[int]]:
    """Texts and labels (0 or 1) of at most ``per_class`` documents of each
    class, chosen by a hash of doc_id; texts over ``longest`` characters are
    passed over.  ``labels`` has doc_id and toxic."""
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id", F.lit(1))
    chosen = known.where("toxic = 0").orderBy(order).limit(per_class).union(
        known.where("toxic = 1").orderBy(order).limit(per_class))
    rows = (docs.select("doc_id", "text").where(F.length("text") <= longest)
            .join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").collect())
    return [r.text for r in rows], [r.toxic for r in rows]


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Scores from 0 to 1 of whole texts; null and wordless texts have 0."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Recurring(model.word_scores)
        for texts in batches:
            yield pa.array([s for group in text_groups(texts) for s in model.score(group, known)],
                           pa.float64())

    return score(text)
