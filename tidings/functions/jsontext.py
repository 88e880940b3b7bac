"""Strict reading of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(text: Column) -> Column:
    """The members of ``text`` as a map of variants, or null unless the text is
    exactly one JSON object.

    The parser stops behind the first value, so text that follows could pass
    unseen.  It can't close a bracket and a brace at once: the text must be
    whole inside either.
    """
    members = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))),
                                "$[0]", "map<string,variant>")
    inside_braces = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(inside_braces.isNotNull(), members)
