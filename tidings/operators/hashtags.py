"""Hashtag occurrences read from post text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import hashtags


def hashtag_occurrences(posts: DataFrame, found: Column | None = None) -> DataFrame:
    """One row per hashtag occurrence: id, pos (1-based), hashtag, hashtag_key.

    Hashtags are read from the text, not the source's entities, which may be
    missing or disagree; ``found`` gives them where they have been read already.
    """
    ex = posts.select("id", F.posexplode(hashtags(F.col("text")) if found is None else found).alias("p", "hashtag"))
    return ex.select("id", (F.col("p") + 1).cast("int").alias("pos"), "hashtag",
                     F.lower("hashtag").alias("hashtag_key"))
