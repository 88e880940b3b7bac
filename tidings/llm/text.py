"""Whole-text helpers that the operators of this package share inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: str, lower: bool = False) -> list[bytes]:
    """The runs of characters other than ASCII white space, as UTF-8; with
    ``lower``, A-Z become a-z and other letters stay."""
    data = text.encode()
    return (data.lower() if lower else data).split()


def text_groups(texts: pa.Array, chars: int = 1_000_000) -> Iterator[list[str]]:
    """The texts of an Arrow column in order, null as empty, in lists of about
    ``chars`` characters, so that a task's memory follows its longest text and
    not the size of the column."""
    group, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        group.append(text)
        size += len(text)
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


class Recurring:
    """Values of strings that recur in a corpus, computed in bulk once each.

    ``compute`` takes a list of distinct strings and returns their values.  The
    table holds at most ``limit`` strings beyond those of the latest call and
    starts again when it is full, so results never depend on it.
    """

    def __init__(self, compute: Callable[[list], Iterable], limit: int = 300_000):
        self.compute, self.limit, self.values = compute, limit, {}

    def of(self, strings: Iterable[list]) -> dict:
        """A table with the values of all strings in the given lists."""
        wanted = set().union(*strings)
        new = wanted - self.values.keys()
        if len(self.values) + len(new) > self.limit:
            self.values, new = {}, wanted
        if new:
            new = list(new)
            self.values.update(zip(new, self.compute(new)))
        return self.values


def row_key(*columns: str) -> list[Column]:
    """Two bigint columns (``key``, ``key2``) that name a row by its values in
    ``columns``, nulls included.  Rows that are equal there share a key."""
    return [F.xxhash64(*columns).alias("key"), F.xxhash64(F.lit(1), *columns).alias("key2")]


KEY = ["key", "key2"]
