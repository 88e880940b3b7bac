"""Place and coordinate expressions."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidings.functions.text import col_of, is_blank, trim_space


def place_text(location) -> Column:
    """The last comma-separated part of a profile location, untrimmed.

    Trailing commas are removed first, so ``Paris,`` gives ``Paris`` and
    ``a,b,,`` gives ``b``; ``,`` and the empty string give the empty string.
    """
    loc = col_of(location)
    return F.substring_index(F.regexp_replace(loc, r",+\z", ""), ",", -1)


def place_key(place) -> Column:
    """Lookup key of a place: trimmed and lower-cased, null when blank."""
    p = col_of(place)
    return F.when(p.isNull() | is_blank(p), F.lit(None).cast("string")).otherwise(
        F.lower(trim_space(p)))


def geo_point(lat, lon) -> Column:
    """``lat,lon`` with Java-style doubles when both exist, else null."""
    return F.concat(col_of(lat).cast("string"), F.lit(","), col_of(lon).cast("string"))


@F.arrow_udf(StringType())
def plain_form(keys: pa.Array) -> pa.Array:
    """A place key without accents and without edge characters that are neither
    letters nor decimal digits; letters such as ``ø`` and ``ß`` stay."""
    def plain(key: str) -> str:
        text = [c for c in unicodedata.normalize("NFD", key) if unicodedata.category(c)[0] != "M"]
        kept = [i for i, c in enumerate(text)
                if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd"]
        return "".join(text[kept[0]:kept[-1] + 1]) if kept else ""

    return pa.array([None if k is None else plain(k) for k in keys.to_pylist()], pa.string())
