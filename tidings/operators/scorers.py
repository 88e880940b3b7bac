"""Sentence models of a caller's own, in place of the word lexicon."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column
from pyspark.sql import functions as F

Classify = Callable[[list[str]], list[str]]
_models: dict[str, Classify] = {}


def model_of_this_process(name: str, load: Callable[[], Classify]) -> Classify:
    """The model called ``name``, loaded when a worker process first needs it."""
    if name not in _models:
        _models[name] = load()
    return _models[name]


@dataclass(frozen=True)
class SentenceScorer:
    """A model that gives each sentence one class.

    ``load`` returns a function from sentences to their classes.  It runs once in
    every Python worker process, which then serves all its tasks, so it may read
    a large model from wherever the workers can reach it.
    """

    load: Callable[[], Classify]
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def classes(self, sentence: Column) -> Column:
        """The class of each sentence; null for null."""
        name, load = self.name, self.load

        @F.arrow_udf("string")
        def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for sentences in batches:
                distinct = sentences.dictionary_encode()
                known = distinct.dictionary.to_pylist()
                found = model_of_this_process(name, load)(known) if known else []
                yield pa.array(found, pa.string()).take(distinct.indices)

        return classify(sentence)


@lru_cache(maxsize=200_000)
def word_bucket(word: str, buckets: int) -> int:
    """The position of a word in Spark ML's hashed term counts (MurmurHash3, seed 42)."""
    data, value, mask = word.encode(), 42, 0xFFFFFFFF
    for at in range(0, len(data), 4):
        part = data[at:at + 4]
        k = int.from_bytes(part, "little") * 0xCC9E2D51 & mask
        value ^= (k << 15 | k >> 17) * 0x1B873593 & mask
        if len(part) == 4:
            value = ((value << 13 | value >> 19) * 5 + 0xE6546B64) & mask
    value ^= len(data)
    value = (value ^ value >> 16) * 0x85EBCA6B & mask
    value = (value ^ value >> 13) * 0xC2B2AE35 & mask
    value ^= value >> 16
    return (value - 2**32 if value >> 31 else value) % buckets


def classifier_scorer(model: PipelineModel, names: list[str]) -> SentenceScorer:
    """A scorer from a fitted pipeline of tokens, stop words, hashed term counts
    and logistic regression; ``names`` are those of its classes 0, 1 and so on.

    Its size follows the number of hashed buckets, whatever it was trained on.
    """
    _, kept, hashed, linear = model.stages
    stop, buckets = {w.lower() for w in kept.getStopWords()}, hashed.getNumFeatures()
    weights = np.ascontiguousarray(linear.coefficientMatrix.toArray().T)
    start = linear.interceptVector.toArray()

    def load() -> Classify:
        def classify(sentences: list[str]) -> list[str]:
            found = []
            for sentence in sentences:
                words = [w for w in re.split(r"[ \t\n\x0b\f\r]", sentence.lower()) if w not in stop]
                total = start + weights[[word_bucket(w, buckets) for w in words]].sum(axis=0)
                found.append(names[int(total.argmax())])
            return found

        return classify

    return SentenceScorer(load)
