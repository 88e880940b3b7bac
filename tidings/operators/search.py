"""Full-text search by relevance over documents, from a stored table of their words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.text import let, words
from tidings.sources.parts import PartTable

# BM25's usual settings: how soon repeats of a word stop counting, and how much
# longer documents have to repeat it for the same score.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

POSTINGS = "word string, id bigint, times int, length int"


def postings(docs: DataFrame, text: str = "tweet") -> DataFrame:
    """Each document's distinct words with how often it has them and its length
    in words.  A row without a word stands for each document itself."""
    found = docs.where("id IS NOT NULL").select("id", F.coalesce(words(text), F.array().cast("array<string>")).alias("w"))
    # In sorted words, the places where equal ones begin give their numbers.
    counted = let(F.array_sort("w"), lambda ws: let(
        F.filter(F.sequence(F.lit(0), F.size(ws)), lambda i: (i == 0) | (i == F.size(ws)) | (
            F.get(ws, i) != F.get(ws, i - 1))),
        lambda starts: F.transform(F.slice(starts, 1, F.greatest(F.size(starts) - 1, F.lit(0))), lambda at, n: F.struct(
            F.get(ws, at).alias("word"), (F.get(starts, n + 1) - at).alias("times")))))
    itself = F.array(F.struct(F.lit(None).cast("string").alias("word"), F.lit(0).alias("times")))
    return (found.select("id", F.size("w").alias("length"), F.explode(F.concat(itself, counted)).alias("p"))
            .select("p.word", "id", "p.times", "length"))


def store_postings(docs: DataFrame, path: str) -> None:
    """Replaces the searchable words stored at ``path`` by those of ``docs``.
    They are sorted, so that a search reads only the files' parts with its words;
    one that very many documents have fills several files."""
    PartTable(docs.sparkSession, path).replace(postings(docs).repartitionByRange("word", "id")
                                               .sortWithinPartitions("word", "id"))


def search(searches: DataFrame, path: str, top: int = 20) -> DataFrame:
    """The ``top`` best documents for each of ``searches`` (pos, term): pos,
    term, rank, id and score (BM25, to 6 decimals; of equals the smaller id).

    A document matches with any word of the term, in any case.  Searches without
    words, and null ones, match none; repeated ones count once.
    """
    stored = PartTable(searches.sparkSession, path).read(POSTINGS)
    totals = stored.where("word IS NULL").agg(F.count("*").alias("docs"), F.avg("length").alias("mean"))
    docs, mean = totals.first()
    wanted = searches.select("pos", "term", F.explode(F.array_distinct(words("term"))).alias("word")).distinct()
    hits = stored.join(wanted.select("word").distinct(), "word", "left_semi")
    n = hits.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (docs - F.col("n") + 0.5) / (F.col("n") + 0.5))
    longer = (1 - LENGTH_WEIGHT) + LENGTH_WEIGHT * F.col("length") / F.lit(mean)
    part = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * longer)
    scores = (stored.join(wanted.join(n, "word"), "word").groupBy("pos", "term", "id")
              .agg(F.round(F.sum(part), 6).alias("score")))
    best = Window.partitionBy("pos", "term").orderBy(F.desc("score"), "id")
    return (scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("pos", "term", "rank", "id", "score"))
