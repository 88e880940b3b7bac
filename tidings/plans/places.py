"""Place jobs: the gazetteer, geocoding, coverage and place rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.geo import place_key, place_text, plain_form
from tidings.functions.timefmt import utc_date
from tidings.operators import places
from tidings.operators.lookup import lookup_join
from tidings.plans import inputs
from tidings.session import materialize, run_dir
from tidings.sources.tables import read_table


def write_gazetteer(gazetteer: DataFrame, path: str) -> DataFrame:
    """Write the gazetteer as a lookup table and return the written table."""
    gazetteer.write.mode("overwrite").parquet(path)
    return gazetteer.sparkSession.read.parquet(path)


def build_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gazetteer from stored geocoder answers, written as a table."""
    return write_gazetteer(inputs.gazetteer(spark, data_dir), run_dir(spark, "gazetteer"))


def geocode_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and coordinates for every valid post row through its place key."""
    geo = places.geocode(inputs.valid_posts(spark, data_dir), inputs.gazetteer(spark, data_dir))
    return geo.select("id", "place_key", "countryCode", "countryName", "lat", "lon")


def _posts_with_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid posts with place_key and the key's resolution outcome."""
    d = places.with_place(inputs.distinct_posts(spark, data_dir, ["user", "created_at"])).select(
        "id", "place_key", F.col("user.screen_name").alias("screen_name"), "created_at")
    outcomes = places.place_outcomes(inputs.responses(spark, data_dir)).select(
        "place_key", F.col("outcome").alias("_known"))
    joined = places.lookup_join(d, outcomes, "place_key")
    outcome = (F.when(F.col("place_key").isNull(), "no_place")
               .otherwise(F.coalesce(F.col("_known"), F.lit("not_fetched"))))
    return joined.withColumn("outcome", outcome).drop("_known")


def geocode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How distinct valid posts resolve to places, by outcome."""
    p = _posts_with_outcome(spark, data_dir)
    g = p.groupBy("outcome").agg(F.count("*").alias("posts"),
                                 F.count_distinct("screen_name").alias("authors"))
    total = g.select(F.sum("posts")).scalar()
    return g.withColumn("share", F.col("posts") / total)


def unresolved_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place key in use that the gazetteer cannot resolve, with its volume."""
    p = _posts_with_outcome(spark, data_dir).where(
        F.col("outcome").isin("ambiguous", "not_found", "not_fetched"))
    return p.groupBy("place_key", "outcome").agg(
        F.count("*").alias("posts"), F.count_distinct("screen_name").alias("authors"),
        F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"))


def ambiguous_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place keys with several candidates, their countries and the posts affected."""
    amb = places.place_outcomes(inputs.responses(spark, data_dir)).where(
        F.col("outcome") == "ambiguous").select("place_key", "candidates", "country_codes")
    d = places.with_place(inputs.distinct_posts(spark, data_dir, ["user", "created_at"])).where(
        F.col("place_key").isNotNull())
    # Counting first reduces a place that very many posts name before any join.
    counts = d.groupBy("place_key").agg(F.count("*").alias("posts"))
    return (amb.join(counts, "place_key", "left")
            .select("place_key", "candidates", "country_codes",
                    F.coalesce(F.col("posts"), F.lit(0)).alias("posts")))


def top_places(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The resolved places with the most distinct posts."""
    gaz = inputs.gazetteer(spark, data_dir)
    d = places.with_place(inputs.distinct_posts(spark, data_dir, ["user", "created_at"])).where(
        F.col("place_key").isNotNull())
    counts = d.groupBy("place_key").agg(F.count("*").alias("posts"))
    resolved = counts.join(gaz.select("place_key", "countryCode", "countryName"), "place_key")
    order = [F.desc("posts"), F.asc("place_key")]
    best = resolved.orderBy(*order).limit(top)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        F.col("rank").cast("int"), "place_key", "countryCode", "countryName", "posts")


def country_daily_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts and authors per country and UTC day."""
    d = places.geocode(inputs.distinct_posts(spark, data_dir, ["user", "created_at"]), inputs.gazetteer(spark, data_dir))
    return d.groupBy(utc_date("created_at").alias("day"), "countryCode").agg(
        F.count("*").alias("posts"), F.count_distinct("user.screen_name").alias("authors"))


def _unresolved_keys(spark: SparkSession, data_dir: str, known: DataFrame) -> DataFrame:
    """Place keys that profiles use and ``known`` (place_key) lacks, with the number
    of ``accounts`` that wrote them."""
    posts = inputs.raw_posts(spark, data_dir).where("id IS NOT NULL AND text IS NOT NULL")
    profiles = read_table(spark, data_dir, "profile_locations")
    written = (posts.select("user.screen_name", "user.location")
               .union(profiles.select("screen_name", "location"))
               .select("screen_name", place_key(place_text("location")).alias("place_key"))
               .where("place_key IS NOT NULL"))
    # Accounts are counted per key before anything is joined.
    keys = written.groupBy("place_key").agg(F.count_distinct("screen_name").alias("accounts"))
    return keys.join(known.select("place_key"), "place_key", "left_anti")


def place_alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unresolved place keys that equal a gazetteer key but for accents and edge
    characters, with that key's place and the accounts that wrote them."""
    gazetteer = inputs.gazetteer(spark, data_dir)
    known = gazetteer.withColumnRenamed("place_key", "alias_of")
    return (_unresolved_keys(spark, data_dir, gazetteer)
            .withColumn("form", plain_form("place_key")).where("form != ''")
            .join(known.withColumn("form", plain_form("alias_of")), "form")
            .select("place_key", "alias_of", "countryCode", "countryName", "lat", "lon", "accounts"))


def misspelt_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unresolved place keys that are one typing slip away from a gazetteer key,
    accents and edge characters aside, with that key's place.

    ``choices`` is the number of keys that the misspelt one may mean.
    """
    gazetteer = inputs.gazetteer(spark, data_dir)
    unresolved = materialize(_unresolved_keys(spark, data_dir, gazetteer)
                             .withColumn("left", plain_form("place_key")).where("left != ''"), "misspelt")
    known = materialize(gazetteer.withColumnRenamed("place_key", "meant")
                        .withColumn("right", plain_form("meant")).where("right != ''"), "misspelt")
    slips = places.one_slip_apart(unresolved.select("left").distinct(), known.select("right").distinct())
    pairs = unresolved.join(slips, "left").join(known, "right")
    choices = F.count("*").over(Window.partitionBy("place_key"))
    return pairs.select("place_key", "meant", "countryCode", "countryName", "lat", "lon",
                        choices.alias("choices"), "accounts")


def fill_missing_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct valid post with a place: its own, or else where its author
    was last placed by a post or a profile change (``source`` tells which)."""
    gazetteer = inputs.gazetteer(spark, data_dir)
    author = F.col("user.screen_name").alias("author")

    def placed(df: DataFrame, *columns) -> DataFrame:
        keyed = df.select(*columns, place_key(place_text(F.col("place"))).alias("place_key"))
        return keyed.join(gazetteer.select("place_key", F.lit(True).alias("known")), "place_key", "left")

    valid = inputs.valid_posts(spark, data_dir).select(author, F.col("created_at").alias("at"),
                                                       F.col("user.location").alias("place"))
    changes = read_table(spark, data_dir, "profile_locations").select(
        F.col("screen_name").alias("author"), F.col("changed_at").alias("at"), F.col("location").alias("place"))
    sightings = placed(valid.union(changes).where("author IS NOT NULL AND at IS NOT NULL"), "author", "at").where("known")
    posts = materialize(placed(inputs.distinct_posts(spark, data_dir, [
        author, F.col("created_at").alias("at"), F.col("user.location").alias("place")]), "id", "author", "at"),
        "placed_posts")
    own = posts.where("known").select("id", F.lit("own").alias("source"), "place_key",
                                      F.lit(None).cast("timestamp").alias("seen_at"))
    lost = posts.where("known IS NULL")
    datable = F.col("author").isNotNull() & F.col("at").isNotNull()
    seen = places.last_seen_places(lost.where(datable).select("id", "author", "at"), sightings)
    rest = seen.union(lost.where(~datable).select("id", F.lit(None), F.lit(None)))
    source = F.when(F.col("place_key").isNotNull(), "earlier").otherwise("none")
    both = own.union(rest.select("id", source, "place_key", "seen_at"))
    return lookup_join(both, gazetteer, "place_key").select(
        "id", "source", "place_key", "countryCode", "countryName", "lat", "lon", "seen_at")
