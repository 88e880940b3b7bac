"""Benchmark questions in training documents, re-parameterised ones included.

Numbers, units and names are replaced with typed placeholders, so a question
keeps its template when its values change.  Template windows of documents and
benchmark items meet in a join on their hashes.  Where a document follows an
item, each number and unit of the item must stand for one of the document and
the other way round; otherwise the likeness is chance.  Names needn't, since one
person may be called by one name or two.

A capital letter at the start of a sentence may or may not make a name, so each
text is read both ways.  Items with few windows are also looked for word for word.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.text import KEY, Recurring, row_key, text_groups, words
from tidings.llm.tables import written

WINDOW = 8  # template words that are compared together
LITERAL = 4  # of them must be ordinary words
CELLS = 2**22  # of the fixed-size table that documents are sifted with
EDGES = b".,;:!?\"'()[]{}*_-"
TITLES = {b"mr", b"mrs", b"ms", b"dr", b"prof", b"st"}  # whose full stop ends no sentence
STRICT, LOOSE, WHOLE = range(3)  # readings: sentence starts are words, are names; whole items

#: Units of measure, time and money.
UNITS = set(b"""mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter
meters g kg mg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons tonnes ml l
litre litres liter liters gallon gallons s sec second seconds min minute minutes h hr hour hours day
days week weeks month months year years cent cents dollar dollars euro euros percent degrees mph kmh
w kw watt watts v volt volts j joule joules""".split())


def _number(value: int) -> np.uint64:
    return np.uint64(value * 0x9E3779B97F4A7C15 % 2**64)


NUMBER, UNIT, NAME = map(_number, (1, 2, 3))
FACTOR = 0xD6E8FEB86659FD93


def _word_codes(found: list[bytes]) -> list[bytes]:
    """For each word, four packed integers: template code (0: no letters or
    digits), own value, 1 if it could be a name plus 2 if it ends a sentence,
    and the code by which it is compared word for word."""
    out = []
    for word in found:
        core = word.strip(EDGES)
        lower = core.lower()
        value = xxhash.xxh64_intdigest(lower, 7) or 1
        if core.strip(b"$%+-").replace(b",", b"").replace(b".", b"").isdigit():
            code = int(NUMBER)
        elif lower in UNITS:
            code = int(UNIT)
        else:
            code = value if core else 0
        capital = code == value and core.decode()[0].isupper()
        ends = word.rstrip(b"\"')]")[-1:] in (b".", b"!", b"?", b":") and lower not in TITLES
        # Brackets and signs at numbers change what a calculation says.
        plain = lower if lower[:1].isalpha() else word.lower().strip(b".,;:?\"'") or word
        out.append(struct.pack("<QQQQ", code, value, capital + 2 * ends, xxhash.xxh64_intdigest(plain, 8)))
    return out


def template(rows: np.ndarray, reading: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template codes of a text's words, own values (odd for names, even for
    others) and which are placeholders.  Signs are left out, and neighbouring
    names are one, with the value of the last."""
    rows = rows[rows[:, 0] > 0]
    name, ends = rows[:, 2] & 1 > 0, rows[:, 2] > 1
    if reading == STRICT:
        name[:1] = False
        name[1:] &= ~ends[:-1]
    codes = np.where(name, NAME, rows[:, 0])
    values = rows[:, 1] & ~np.uint64(1) | name.astype(np.uint64)
    if len(name) and name[-1] and not ends[-1]:
        values[-1] = 1  # the name may go on where the text is quoted
    last = np.ones(len(name), bool)
    last[:-1] = ~(name[:-1] & name[1:]) | ends[:-1]
    codes = codes[last]
    return codes, values[last], (codes == NUMBER) | (codes == UNIT) | (codes == NAME)


class Hasher:
    """Hashes of all runs of so many codes, from sums over the whole text."""

    def __init__(self):
        self.up = self.down = np.empty(0, np.uint64)

    def sums(self, codes: np.ndarray) -> np.ndarray:
        if len(codes) > len(self.up):
            n = 2 * len(codes)
            self.up, self.down = (np.cumprod(np.full(n, f, np.uint64), dtype=np.uint64)
                                  for f in (FACTOR, pow(FACTOR, -1, 2**64)))
        return np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * self.up[:len(codes)])))

    def runs(self, sums: np.ndarray, size: int, reading: int) -> np.ndarray:
        n = max(0, len(sums) - size)
        hashed = (sums[size:] - sums[:n]) * self.down[:n]
        hashed ^= hashed >> np.uint64(32)
        hashed *= _number(2 * (reading + 3 * size) + 1)
        return hashed ^ (hashed >> np.uint64(29))


def template_windows(text: Column, cells: np.ndarray | None = None, lengths: list[int] = (),
                     few: int = 0) -> Column:
    """The template windows of a text in both readings, as an array of structs:
    ``reading``, ``at`` (word position), ``window`` (hash) and ``values`` (what
    fills its placeholders).

    Texts with less than ``few`` windows in a reading also have a window of all
    their words, whose ``at`` is their number.  With ``cells``, there are only
    windows whose cell is marked there, and those of ``lengths`` words, once each.
    """
    fields = [pa.field("reading", pa.int32()), pa.field("at", pa.int32()), pa.field("window", pa.int64()),
              pa.field("values", pa.list_(pa.int64()))]

    @F.arrow_udf("array<struct<reading: int, at: int, window: bigint, values: array<bigint>>>")
    def windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, hasher = Recurring(_word_codes), Hasher()
        marked = lambda hashed: cells[(hashed % np.uint64(CELLS)).astype(np.int64)]
        for texts in batches:
            sizes, readings, ats, hashes, filled = [], [], [], [], []

            def add(reading: int, at: np.ndarray, hashed: np.ndarray) -> None:
                readings.append(np.full(len(at), reading))
                ats.append(at)
                hashes.append(hashed.view(np.int64))
                sizes[-1] += len(at)

            for group in text_groups(texts):
                split = [words(t) for t in group]
                known = table.of(split)
                for found in split:
                    sizes.append(0)
                    rows = np.frombuffer(b"".join(map(known.__getitem__, found)), "<u8").reshape(-1, 4)
                    least = few
                    for reading in (STRICT, LOOSE):
                        codes, values, slot = template(rows, reading)
                        hashed = hasher.runs(hasher.sums(codes), WINDOW, reading)
                        literal = np.concatenate(([0], np.cumsum(~slot)))
                        use = literal[WINDOW:] - literal[:len(hashed)] >= LITERAL
                        if cells is not None:
                            use &= marked(hashed)
                        at = np.flatnonzero(use)
                        least = min(least, len(at))
                        add(reading, at, hashed[at])
                        filled += [values[i:i + WINDOW][slot[i:i + WINDOW]].view(np.int64) for i in at]
                    whole = [len(rows)] if least < few and len(rows) else lengths
                    sums = hasher.sums(rows[:, 3]) if whole else None
                    for size in whole:
                        hashed = np.unique(hasher.runs(sums, size, WHOLE))
                        if cells is not None:
                            hashed = hashed[marked(hashed)]
                        add(WHOLE, np.full(len(hashed), size), hashed)
                        filled += [[]] * len(hashed)
            structs = pa.StructArray.from_arrays(
                [pa.array(np.concatenate(readings or [[]]), pa.int32()),
                 pa.array(np.concatenate(ats or [[]]), pa.int32()),
                 pa.array(np.concatenate(hashes or [[]]), pa.int64()),
                 pa.array(filled, pa.list_(pa.int64()))], fields=fields)
            yield pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), structs)

    return windows(text)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, windows: int = 6) -> DataFrame:
    """The benchmark items that documents hold: doc_id, item_id, ``windows``
    (matched template windows) and ``reworded`` (some value was changed).

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  An item is
    held where ``windows`` template windows, or all that a shorter item has,
    match in step and with consistent values, or where all its words follow each
    other, which counts as one window; short items and those of numbers and names
    are found by that.  A common word that is an item is found wherever it stands.
    Null and empty texts match nothing.  Repeated rows give the same result once; rows without
    doc_id are reported with a null doc_id.

    Documents are sifted with a table of fixed size that marks the hashes of
    benchmark windows, so only likely windows are shuffled; what the table lets
    through by chance falls out in the join.
    """
    items = (benchmark.select("item_id", F.explode(template_windows(F.col("text"), few=windows)).alias("w"))
             .select("item_id", "w.reading", "w.window", F.col("w.at").alias("item_at"),
                     F.col("w.values").alias("item_values")).distinct())
    marked = items.select(F.pmod(F.expr("CAST(conv(hex(window), 16, 10) AS DECIMAL(20, 0))"),
                                 F.lit(CELLS)).cast("int").alias("cell")).distinct().toPandas()
    lengths = [r.item_at for r in items.where(F.col("reading") == WHOLE).select("item_at").distinct().collect()]
    cells = np.zeros(CELLS, bool)
    cells[marked["cell"].to_numpy(np.int64)] = True
    found = (docs.select("doc_id", *row_key("doc_id", "text"),
                         F.explode(template_windows(F.col("text"), cells, lengths)).alias("w"))
             .select("doc_id", *KEY, "w.window", "w.at", "w.values"))
    # One group for each place where a document runs in step with an item.
    place = ["doc_id", *KEY, "item_id", "reading", "step"]
    matched = written(found.join(items, "window").withColumn("step", F.expr("at - item_at")),
                          "benchmark")
    exact = lambda side: F.when(F.expr("v.item_values & 1 = 0"), F.col(f"v.{side}"))  # (no names)
    filled = (matched.select(*place, F.explode(F.arrays_zip("item_values", "values")).alias("v"))
              .groupBy(*place, "v").agg(F.lit(1).alias("one"))
              .groupBy(*place).agg(
                  F.count(exact("item_values")).alias("n"),
                  F.count_distinct(exact("item_values")).alias("n_item"),
                  F.count_distinct(exact("values")).alias("n_own"),
                  F.bool_or(F.expr("v.item_values != v.values AND v.item_values != 1 AND v.values != 1"))
                  .alias("reworded")))
    needed = items.groupBy("item_id", "reading").agg(
        F.least(F.count_distinct("item_at"), F.lit(windows)).alias("needed"))
    # Values are compared only where enough windows match.
    likely = (matched.groupBy(*place).agg(F.count_distinct("item_at").alias("windows"))
              .join(needed, ["item_id", "reading"]).where("windows >= needed").drop("needed"))
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"f.{c}")) for c in place]
    reworded = F.coalesce("f.reworded", F.lit(False))
    return (likely.alias("l").join(filled.alias("f"), same, "left")
            .where("f.n IS NULL OR (f.n = f.n_item AND f.n = f.n_own)")
            .groupBy("l.doc_id", "l.item_id")
            .agg(F.max("l.windows").alias("windows"),
                 # Names at sentence starts are compared in the loose reading only.
                 F.coalesce(F.min(F.when(F.col("l.reading") != STRICT, reworded)), F.min(reworded))
                 .alias("reworded")))
