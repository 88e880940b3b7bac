"""Places: stored geocoder answers, the gazetteer, outcomes and the geocode join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings import schemas
from tidings.functions.geo import place_key, place_text
from tidings.functions.jsontext import json_object
from tidings.operators.lookup import lookup_join


def geocode_answers(responses: DataFrame) -> DataFrame:
    """Answers among stored responses: bodies that parse as a JSON object with
    an ``items`` array.  Null, error and truncated bodies are not answers.

    An item always counts as a candidate; what it lacks, or has in another
    shape, is null.  Coordinates are read as text, so that numbers and numeric
    text both survive.
    """
    def text(item: Column, *path: str) -> Column:
        return F.struct(*[F.try_variant_get(item, f"$.{path[0]}.{name}", "string").alias(name)
                          for name in path[1:]]).alias(path[0])

    items = F.try_element_at(json_object(F.col("body")), F.lit("items"))
    return (responses.where(place_key(F.col("query")).isNotNull())
            .select(place_key(F.col("query")).alias("place_key"), "fetched_at", "body",
                    F.inline(F.array(F.struct(F.try_variant_get(items, "$", "array<variant>").alias("found")))))
            .where(F.col("found").isNotNull())
            .select("place_key", "fetched_at", "body", F.transform("found", lambda item: F.struct(
                text(item, "address", "countryCode", "countryName"),
                text(item, "position", "lat", "lng"))).alias("items")))


def latest_answers(responses: DataFrame) -> DataFrame:
    """Per place key, its answers with the latest fetch time.

    The latest time is a combining maximum per key joined back, so a place
    fetched very often is never gathered into one task.
    """
    answers = geocode_answers(responses)
    latest = answers.groupBy("place_key").agg(F.max("fetched_at").alias("fetched_at"))
    return answers.join(latest, ["place_key", "fetched_at"], "left_semi")


def place_outcomes(responses: DataFrame) -> DataFrame:
    """One row per answered place key with its resolution.

    outcome is ``resolved`` (one candidate), ``not_found`` (none) or
    ``ambiguous`` (latest answers differ, or two or more candidates).  For
    resolved keys the candidate's country and coordinates are set;
    ``candidates`` is the item count (the largest when answers differ) and
    ``country_codes`` the sorted distinct country codes of those items.
    """
    latest = latest_answers(responses)
    per_key = latest.groupBy("place_key").agg(
        # Latest answers differ exactly when their smallest and largest bodies do.
        (F.min("body") != F.max("body")).alias("differ"),
        F.max(F.size("items")).alias("candidates"),
        F.first("items").alias("items"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(
            F.filter(F.transform("items", lambda it: it["address"]["countryCode"]),
                     lambda c: c.isNotNull()))))).alias("country_codes"),
    )
    outcome = (F.when(F.col("differ"), "ambiguous")
               .when(F.col("candidates") == 0, "not_found")
               .when(F.col("candidates") == 1, "resolved")
               .otherwise("ambiguous"))
    only = F.when(outcome == "resolved", F.try_element_at("items", F.lit(1)))
    return per_key.select(
        "place_key", outcome.alias("outcome"), F.col("candidates").cast("int").alias("candidates"),
        "country_codes",
        only["address"]["countryCode"].alias("countryCode"),
        only["address"]["countryName"].alias("countryName"),
        only["position"]["lat"].try_cast("double").alias("lat"),
        only["position"]["lng"].try_cast("double").alias("lon"),
    )


def build_gazetteer(responses: DataFrame) -> DataFrame:
    """The gazetteer: one row per place key that has exactly one candidate."""
    return (place_outcomes(responses).where(F.col("outcome") == "resolved")
            .select("place_key", "countryCode", "countryName", "lat", "lon"))


def with_place(posts: DataFrame) -> DataFrame:
    """Add ``place`` and ``place_key`` from the author's profile location."""
    place = place_text(F.col("user.location"))
    return posts.withColumn("place", place).withColumn("place_key", place_key(F.col("place")))


def geocode(posts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Attach countryCode, countryName, lat and lon through ``place_key``.

    Posts without a match keep null geography; the row count never changes.
    """
    if "place_key" not in posts.columns:
        posts = with_place(posts)
    return lookup_join(posts, gazetteer.select(*schemas.GAZETTEER.fieldNames()), "place_key")


def last_seen_places(posts: DataFrame, sightings: DataFrame) -> DataFrame:
    """Where the author of each post was last placed: id, place_key and seen_at.

    ``posts`` has id, author and at; ``sightings`` has author, at and place_key.
    The latest sighting at or before the post counts, of several at that time the
    one with the smallest key; posts without any get nulls.

    Within an hour of an author rows are gone through in order; what was last
    seen before comes from one row per hour.  So an account with very many posts
    is split over tasks.
    """
    hour = F.floor(F.unix_micros("at") / 3_600_000_000)
    once = sightings.groupBy("author", "at").agg(F.min("place_key").alias("place_key"))
    rows = (posts.select("author", "at", F.lit(None).cast("string").alias("place_key"), "id")
            .union(once.select("author", "at", "place_key", F.lit(None).cast("bigint")))
            .withColumn("seen", F.when(F.col("place_key").isNotNull(), F.struct("at", "place_key")))
            .withColumn("hour", hour))
    hours = rows.groupBy("author", "hour").agg(F.max("seen").alias("latest"))
    before = Window.partitionBy("author").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("author", "hour", F.max("latest").over(before).alias("earlier"))
    so_far = Window.partitionBy("author", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("seen", F.max("seen").over(so_far)).where("id IS NOT NULL").join(hours, ["author", "hour"])
            .withColumn("seen", F.coalesce("seen", "earlier"))
            .select("id", F.col("seen.place_key").alias("place_key"), F.col("seen.at").alias("seen_at")))


def one_slip_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of ``left`` and ``right`` (distinct texts, in columns of those names)
    that one character inserted, removed or replaced, or two neighbours swapped,
    turn into each other.

    Texts that are one slip apart and no swap become equal when at most one
    character is left out of each, so they meet by what is left.
    """
    def shortened(c: str) -> Column:
        cut = F.transform(F.sequence(F.lit(1), F.char_length(c)), lambda i: F.concat(
            F.substring(F.col(c), F.lit(1), i - 1), F.substring(F.col(c), i + 1, F.char_length(c))))
        return F.explode(F.array_distinct(F.concat(F.array(c), F.when(F.char_length(c) > 0, cut).otherwise(
            F.array().cast("array<string>")))))

    swapped = F.transform(F.sequence(F.lit(1), F.char_length("left") - 1), lambda i: F.concat(
        F.substring(F.col("left"), F.lit(1), i - 1), F.substring(F.col("left"), i + 1, F.lit(1)),
        F.substring(F.col("left"), i, F.lit(1)), F.substring(F.col("left"), i + 2, F.char_length("left"))))
    swaps = (left.where(F.char_length("left") > 1).select("left", F.explode(F.array_distinct(swapped)).alias("right"))
             .where("left != right").join(right, "right").select("left", "right"))
    near = (left.select("left", shortened("left").alias("rest"))
            .join(right.select("right", shortened("right").alias("rest")), "rest")
            .where(F.levenshtein("left", "right") == 1).select("left", "right"))
    return near.union(swaps).distinct()
