"""Shared inputs of the jobs, read from a folder of landed tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.text import words
from tidings.operators import places, posts, sentiment
from tidings.session import materialize
from tidings.sources.tables import read_table


def raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_posts")


def valid_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.drop_notices(raw_posts(spark, data_dir))


# The columns of a post that the reports read; the source's hashtag entities
# are not used (hashtags are read from the text).
POST_COLUMNS = ["id", "text", "lang", "created_at", "user"]


def distinct_posts(spark: SparkSession, data_dir: str,
                   columns: list[str | Column] | None = POST_COLUMNS) -> DataFrame:
    return posts.distinct_posts(raw_posts(spark, data_dir), columns)


def track_terms(spark: SparkSession, data_dir: str) -> posts.TrackTerms:
    return posts.TrackTerms.from_table(read_table(spark, data_dir, "track_terms"))


def lexicon(spark: SparkSession, data_dir: str) -> sentiment.Lexicon:
    return sentiment.Lexicon.from_table(read_table(spark, data_dir, "lexicon"))


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geocode_responses")


def gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gazetteer, written once as a lookup table in the shared folder: its
    size check reads file metadata, and lookups read the table instead of
    parsing the geocoder answers again."""
    return materialize(places.build_gazetteer(responses(spark, data_dir)), "gazetteer")


def _tracked(rows: DataFrame, terms: posts.TrackTerms, distinct: bool = True) -> DataFrame:
    base = posts.track_filter(posts.drop_notices(rows), terms)
    if distinct:
        base = posts.distinct_posts(base, POST_COLUMNS)
    return base.withColumn("tag", posts.keyword_tag(F.col("text"), terms))


def tracked_posts(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """Valid posts that mention a tracked term, with their tag; with
    ``distinct``, one row per id.

    The tracking filter runs before copies are collapsed, so only tracked
    rows reach the shuffle (the smallest tracked copy stands for the id).
    """
    return _tracked(raw_posts(spark, data_dir), track_terms(spark, data_dir), distinct)


def post_analysis(spark: SparkSession, data_dir: str) -> Callable[[DataFrame], DataFrame]:
    """The analysis of raw posts with the terms, places and lexicon in
    ``data_dir``, which are read once however many deliveries it is applied to."""
    lex, terms = lexicon(spark, data_dir), track_terms(spark, data_dir)
    known_places = gazetteer(spark, data_dir)

    def analyzed(rows: DataFrame) -> DataFrame:
        out = sentiment.analyze(places.geocode(_tracked(rows, terms), known_places), lex, "text")
        return out.select(
            "id", "tag", "tweet", "sentiment", "score", "countryCode", "countryName", "lat", "lon",
            "location", F.col("lang").alias("language"), F.col("created_at").alias("created"),
            F.col("user.screen_name").alias("screen_name"))

    return analyzed


def analyzed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyzed records of distinct tracked posts: tag, geography, period-free
    text and last-sentence sentiment.  The input of every sentiment report."""
    return post_analysis(spark, data_dir)(raw_posts(spark, data_dir))


def content_words(spark: SparkSession, text: str, without: tuple[str, ...] = ()) -> Column:
    """Words of a text that carry content: no stop words, single characters or
    numbers, nor any of ``without``."""
    from tidings.operators.corpus import english_stop_words
    dropped = [*(w.lower() for w in english_stop_words(spark)), *without]
    return F.filter(words(F.col(text)), lambda w: (
        ~w.isin(dropped)) & (F.char_length(w) > 1) & ~w.rlike(r"^\p{Nd}+$"))
