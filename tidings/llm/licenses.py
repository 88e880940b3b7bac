"""Licence notices in documents.

Winnowing keeps the smallest of every few neighbouring word n-gram hashes of a
template; an inverted index of them picks the places where a document may hold
one.  Each place is then aligned with the template word by word within a band,
which allows for left-out, added and changed words, but not for others in place
of those that name the licence and its version.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.license_texts import TEMPLATES
from tidings.llm.text import Recurring, text_groups, words

GRAM = 3  # words in a fingerprint
WINNOW = 3  # neighbouring fingerprints of which the smallest is kept
SHORT = 20  # words of a template that keeps all its fingerprints
BAND = 6  # words by which an alignment may drift
EDGES = b".,;:!?\"'()[]{}*#/<>-%|=~_`"  # punctuation and comment markers


VERSION = re.compile(rb"v?(\d+(?:\.\d+)*?)(?:\.0)*")  # "v2", "2.0" and "2" are the same


def _codes(found: list[bytes]) -> list[bytes]:
    cores = [w.strip(EDGES) for w in found]
    return [xxhash.xxh64_digest(v[1] if (v := VERSION.fullmatch(w)) else w, 9) for w in cores]


NOTHING = np.frombuffer(b"".join(_codes([b"#"])), np.uint64)[0]  # code of a word without a core


def _naming(found: list[bytes]) -> np.ndarray:
    """For each word of a template, the number of the <phrase> it is part of, or 0."""
    out, phrase, inside = [], 0, False
    for word in found:
        phrase, inside = (phrase + 1, True) if b"<" in word else (phrase, inside)
        out.append(phrase if inside else 0)
        inside = inside and b">" not in word
    return np.array(out)


def _fingerprints(codes: np.ndarray) -> np.ndarray:
    hashed = np.zeros(max(0, len(codes) - GRAM + 1), np.uint64)
    for k in range(GRAM):
        hashed = hashed * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + len(hashed)]
    return hashed ^ (hashed >> np.uint64(32))


def align(template: np.ndarray, text: np.ndarray, at: int) -> np.ndarray:
    """Where each template word is found when most are matched in order near
    ``text[at:]``; -1 for those that aren't."""
    wide = 2 * BAND + 1
    best = np.zeros((len(template) + 1, wide), np.int64)  # column: drift from the diagonal
    for i, code in enumerate(template):
        column = at + i - BAND + np.arange(wide)
        inside = (column >= 0) & (column < len(text))
        same = inside & (text[np.clip(column, 0, len(text) - 1)] == code)
        skipped = np.append(best[i, 1:], 0)  # this template word is missing in the text
        best[i + 1] = np.maximum.accumulate(np.maximum(best[i] + same, skipped))
    i, d = len(template), int(best[-1].argmax())
    places = np.full(len(template), -1)
    while i > 0 and best[i, d] > 0:
        column = at + i - 1 - BAND + d
        if (0 <= column < len(text) and text[column] == template[i - 1]
                and best[i - 1, d] < best[i, d]):  # the latest word that fits, so that matches are short
            places[i - 1] = column
            i -= 1
        elif d > 0 and best[i, d - 1] == best[i, d]:
            d -= 1
        elif d + 1 < wide and best[i - 1, d + 1] == best[i, d]:
            i, d = i - 1, d + 1
        else:
            i -= 1
    return places


class Scanner:
    def __init__(self, templates: dict[str, str], coverage: float):
        self.coverage, self.names = coverage, list(templates)
        self.table = Recurring(_codes)
        coded = [np.frombuffer(b"".join(_codes(words(re.sub("[<>]", "", t), lower=True))), np.uint64)
                 for t in templates.values()]
        self.templates = [c[c != NOTHING] for c in coded]
        self.naming = [_naming(words(t))[c != NOTHING] for t, c in zip(templates.values(), coded)]
        index = defaultdict(list)
        for t, codes in enumerate(self.templates):
            prints = _fingerprints(codes)
            near = 1 if len(codes) <= SHORT else WINNOW
            for i in range(max(1, len(prints) - near + 1)):
                least = i + int(prints[i:i + near].argmin())
                if (t, least) not in index[int(prints[least])]:
                    index[int(prints[least])].append((t, least))
        self.index, self.prints = index, np.array(sorted(index), np.uint64)

    def named(self, t: int, places: np.ndarray) -> bool:
        """Whether all naming phrases of template ``t`` are found, each in one piece."""
        naming = self.naming[t]
        together = (naming[1:] > 0) & (naming[1:] == naming[:-1])
        return bool((places[naming > 0] >= 0).all() and (np.diff(places)[together] == 1).all())

    def scan(self, found: list[bytes], known: dict) -> list[tuple[str, float, int, int]]:
        """Template, share of its words matched, first word and the one behind the last."""
        codes = np.frombuffer(b"".join(map(known.__getitem__, found)), np.uint64)
        cored = np.flatnonzero(codes != NOTHING)  # comment markers stand between a notice's words
        codes = codes[cored]
        prints = _fingerprints(codes)
        near = np.minimum(np.searchsorted(self.prints, prints), len(self.prints) - 1)
        places: dict[int, list[int]] = defaultdict(list)
        for at in np.flatnonzero(self.prints[near] == prints).tolist():
            for t, i in self.index[int(prints[at])]:
                places[t].append(at - i)
        out, size = [], {}
        for t, starts in places.items():
            end = -1
            for start in sorted(set(starts)):
                if start + BAND < end:
                    continue  # within the match before
                found_at = align(self.templates[t], codes, start)
                there = found_at[found_at >= 0]
                if len(there) >= self.coverage * len(found_at) and self.named(t, found_at):
                    first, last = int(there.min()), int(there.max()) + 1
                    out.append((self.names[t], len(there) / len(found_at), first, last))
                    size[self.names[t]] = len(found_at)
                    end = last
        # Where matches share words, the one of most words stands: of equals the
        # more complete one, and then the one with fewer words in between.
        best: list[tuple[str, float, int, int]] = []
        taken = np.zeros(len(codes), bool)
        for match in sorted(out, key=lambda m: (-round(m[1] * size[m[0]]), -m[1], m[3] - m[2], m)):
            if not taken[match[2]:match[3]].any():
                taken[match[2]:match[3]] = True
                best.append(match)
        return [(name, share, int(cored[first]), int(cored[last - 1]) + 1)
                for name, share, first, last in sorted(best, key=lambda m: m[2])]


def license_matches(docs: DataFrame, templates: dict[str, str] = TEMPLATES,
                    coverage: float = 0.8) -> DataFrame:
    """Licence notices in ``docs`` (doc_id, text): doc_id, ``template``,
    ``coverage`` (share of the template's words found in order), and the words
    ``first`` to ``last`` (exclusive) that the match spans.

    Case, punctuation at word edges and comment markers don't count.  A text may hold several
    notices; null and empty texts hold none.  Repeated rows each give theirs.
    ``templates`` are a short list of texts, each of three words at least; a
    phrase in <angle brackets> must be there whole, whatever the coverage.
    """
    kind = pa.list_(pa.struct([("template", pa.string()), ("coverage", pa.float64()),
                               ("first", pa.int32()), ("last", pa.int32())]))

    @F.arrow_udf("array<struct<template: string, coverage: double, first: int, last: int>>")
    def matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(templates, coverage)
        for texts in batches:
            out = []
            for group in text_groups(texts):
                split = [words(t, lower=True) for t in group]
                known = scanner.table.of(split)
                out += [[dict(zip(("template", "coverage", "first", "last"), m))
                         for m in scanner.scan(found, known)] for found in split]
            yield pa.array(out, kind)

    return docs.select("doc_id", F.explode(matches("text")).alias("m")).select("doc_id", "m.*")
