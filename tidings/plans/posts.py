"""Jobs over raw posts: selection, tags, places, samples and text statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.text import code_points, is_blank, words
from tidings.functions.timefmt import utc_date
from tidings.operators import places, posts
from tidings.plans import inputs
from tidings.session import materialize

# Sketch precision: HLL with 2^14 registers has about 0.8% relative error.
HLL_LG_K = 14
# Rank accuracy of quantile sketches: 1 / 10,000 of the row count.
QUANTILE_ACCURACY = 10_000


def drop_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw posts without deletion and limit notices, rows otherwise unchanged."""
    return inputs.valid_posts(spark, data_dir)


def track_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid posts that mention a tracked term as whole words, in any case."""
    terms = inputs.track_terms(spark, data_dir)
    return posts.track_filter(inputs.valid_posts(spark, data_dir), terms).select("id", "text")


def keyword_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid post with the last listed term its text contains."""
    terms = inputs.track_terms(spark, data_dir)
    return inputs.valid_posts(spark, data_dir).select(
        "id", posts.keyword_tag(F.col("text"), terms).alias("tag"))


def place_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid post's place text and lookup key from its profile location."""
    return places.with_place(inputs.valid_posts(spark, data_dir)).select("id", "place", "place_key")


def sample_posts(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                 seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of distinct valid posts.

    Inclusion is a hash of (seed, id) compared with the fraction, so reruns,
    stream replays and any partitioning pick the same ids.
    """
    bits = F.xxhash64(F.lit(seed).cast("long"), F.col("id")).bitwiseAND(F.lit((1 << 53) - 1))
    unit = bits / float(1 << 53)
    return (inputs.valid_posts(spark, data_dir).where(unit < fraction)
            .dropDuplicates(["id"]).select("id", "created_at"))


def _row_hashes(df: DataFrame) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a whole post row.

    Every value is paired with its null flag (hashing skips nulls, so
    otherwise rows that differ only in which field is null would agree);
    the hashtag entities are hashed through their JSON text, which keeps
    nulls and positions inside the array.
    """
    fields = []
    for c in ["id", "text", "lang", "created_at", "user", "user.screen_name", "user.location"]:
        fields += [F.col(c), F.col(c).isNull()]
    fields += [F.to_json(F.struct(F.col("entities").alias("e"))), F.col("entities").isNull()]
    return F.xxhash64(*fields), F.xxhash64(F.lit("second"), *fields)


def duplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids delivered more than once, with their copy count and whether copies agree.

    Copies agree when their whole rows (nested fields included, nulls equal)
    hash alike under two independent 64-bit hashes; only fixed-width values
    are aggregated, so the shuffle carries a few numbers per id, not the rows.
    """
    raw = inputs.raw_posts(spark, data_dir).where(F.col("id").isNotNull())
    h1, h2 = _row_hashes(raw)
    hashed = raw.select("id", "created_at", h1.alias("h1"), h2.alias("h2"))
    per_id = hashed.groupBy("id").agg(
        F.count("*").alias("copies"),
        (F.min("h1") == F.max("h1")).alias("_same1"),
        (F.min("h2") == F.max("h2")).alias("_same2"),
        F.min("created_at").alias("first_created"))
    return per_id.where(F.col("copies") >= 2).select(
        "id", "copies", (F.col("_same1") & F.col("_same2")).alias("identical"), "first_created")


def post_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text length by language: count, extremes, mean, overlong and blank posts."""
    d = inputs.distinct_posts(spark, data_dir, ["lang", code_points("text").alias("n"),
                                                is_blank("text").alias("b")])
    return d.groupBy("lang").agg(
        F.count("*").alias("posts"), F.min("n").cast("int").alias("min_len"),
        F.max("n").cast("int").alias("max_len"), F.avg("n").alias("avg_len"),
        F.count(F.when(F.col("n") > 280, 1)).alias("over_280"),
        F.count(F.when(F.col("b"), 1)).alias("blank"))


def language_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of each source-declared language."""
    d = inputs.distinct_posts(spark, data_dir, ["lang", "created_at"])
    g = d.groupBy(utc_date("created_at").alias("day"), "lang").agg(F.count("*").alias("posts"))
    return g.withColumn("share", F.col("posts") / F.sum("posts").over(Window.partitionBy("day")))


def top_posters(spark: SparkSession, data_dir: str, top: int = 50) -> DataFrame:
    """The most active authors by distinct posts, with their share of all posts."""
    d = inputs.distinct_posts(spark, data_dir, [
        F.col("user.screen_name").alias("screen_name"), "created_at"])
    per = d.groupBy("screen_name").agg(
        F.count("*").alias("posts"),
        F.count_distinct(utc_date("created_at")).cast("int").alias("days_active"))
    # All distinct posts, those without an author included, from the grouped rows.
    total = per.select(F.sum("posts")).scalar()
    per = per.where(F.col("screen_name").isNotNull())
    order = [F.desc("posts"), F.asc("screen_name")]
    # Top-k per partition, then a merge of at most ``top`` rows per partition.
    best = per.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int"), "screen_name", "posts",
        (F.col("posts") / total).alias("share"), "days_active")


def keyword_comentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that mention two tracked terms together, per unordered pair."""
    terms = inputs.track_terms(spark, data_dir)
    d = inputs.distinct_posts(spark, data_dir, [
        posts.mentioned_positions(F.col("text"), terms).alias("p")])
    pairs = d.select(F.explode(F.filter(
        F.flatten(F.transform("p", lambda a: F.transform("p", lambda b: F.struct(
            a.alias("pos_a"), b.alias("pos_b"))))),
        lambda s: s["pos_a"] < s["pos_b"])).alias("pair"))
    return pairs.groupBy(F.col("pair.pos_a").alias("pos_a"),
                         F.col("pair.pos_b").alias("pos_b")).agg(F.count("*").alias("posts"))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct authors per tag and day, estimated with mergeable HLL sketches."""
    t = inputs.tracked_posts(spark, data_dir, distinct=False).where(
        F.col("user.screen_name").isNotNull())
    g = t.groupBy(utc_date("created_at").alias("day"), "tag").agg(
        F.hll_sketch_agg(F.col("user.screen_name"), HLL_LG_K).alias("sketch"))
    return g.select("day", "tag", F.hll_sketch_estimate("sketch").cast("double").alias("authors_est"))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily vocabulary size per language, estimated with HLL sketches."""
    d = inputs.distinct_posts(spark, data_dir).select(
        utc_date("created_at").alias("day"), "lang", F.explode(words("text")).alias("w"))
    g = d.groupBy("day", "lang").agg(F.hll_sketch_agg("w", HLL_LG_K).alias("sketch"))
    return g.select("day", "lang", F.hll_sketch_estimate("sketch").cast("double").alias("words_est"))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of text length per language, from a sketch."""
    d = inputs.distinct_posts(spark, data_dir, ["lang", code_points("text").alias("n")])
    g = d.groupBy("lang").agg(
        F.count("*").alias("posts"),
        F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"))
    return g.select("lang", "posts", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def near_duplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different posts whose word sets are nearly the same (Jaccard >= 0.8)."""
    from tidings.operators.near_duplicates import near_duplicate_pairs
    return near_duplicate_pairs(materialize(inputs.distinct_posts(spark, data_dir, ["text"]), "near_duplicates/posts"))


def suggest_track_terms(spark: SparkSession, data_dir: str, least_score: float = 6.63) -> DataFrame:
    """Words that tracked posts hold more often than others, though nobody tracks them.

    ``score`` is the log-likelihood ratio of tracked against other posts, with
    the word against without; 6.63 is significant at 1 %.
    """
    terms = inputs.track_terms(spark, data_dir)
    own = tuple(w for ws in terms.word_sets() for w in ws)
    d = materialize(inputs.distinct_posts(spark, data_dir, [
        posts.tracked(F.col("text"), terms).alias("tracked"),
        F.array_distinct(inputs.content_words(spark, "text", own)).alias("words")]), "term_words")
    both = d.agg(F.count_if("tracked"), F.count_if(~F.col("tracked"))).first()
    counts = d.select("tracked", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("tracked").alias("tracked_posts"), F.count_if(~F.col("tracked")).alias("other_posts"))
    total, score = sum(both), F.lit(0.0)
    with_word = F.col("tracked_posts") + F.col("other_posts")
    for side, n in zip(("tracked_posts", "other_posts"), both):
        for cell, row in ((F.col(side), with_word), (F.lit(n) - F.col(side), F.lit(total) - with_word)):
            score += F.when(cell > 0, 2 * cell * F.log(cell * F.lit(float(total)) / (row * F.lit(float(n))))).otherwise(0.0)
    return (counts.where(F.col("tracked_posts") * F.lit(both[1]) > F.col("other_posts") * F.lit(both[0]))
            .withColumn("score", score).where((F.col("score") >= least_score) & F.lit(min(both) > 0)))


def copy_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that were posted in copies, lightly edited ones too, by campaign.

    ``campaign_id`` is the smallest post id of the campaign; ``posts`` and
    ``authors`` are its sizes.  Many authors with one text are a different
    thing from many opinions.
    """
    from tidings.operators.near_duplicates import copy_groups
    d = inputs.distinct_posts(spark, data_dir, ["text", F.col("user.screen_name").alias("author")])
    d = materialize(d, "campaigns")
    grouped = copy_groups(d).withColumnRenamed("group_id", "campaign_id")
    sizes = grouped.join(d.select("id", "author"), "id").groupBy("campaign_id").agg(
        F.count_distinct("id").alias("posts"), F.count_distinct("author").alias("authors"))
    return grouped.join(sizes, "campaign_id").select("id", "campaign_id", "posts", "authors")


def account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts by their standing in the network of mentions."""
    from tidings.operators import influence
    edges = materialize(influence.mentions(inputs.valid_posts(spark, data_dir)), "mentions")
    return influence.influence(edges)


def distinct_posts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid posts written once as a table partitioned by UTC day.

    Reports that run often can read this table (``daily_posts``, see
    ``table_dir``) with ``read_days`` instead of collapsing copies again; a
    rerun replaces only the days it writes.
    """
    from tidings.session import table_dir
    from tidings.sources.parts import restore_ids
    from tidings.sources.sinks import read_days, write_days
    d = (inputs.distinct_posts(spark, data_dir, None).withColumn("day", utc_date("created_at"))
         .select("day", "id", "text", "lang", "created_at", "user", "entities"))
    path = table_dir(spark, data_dir, "daily_posts")
    restore_ids(spark, path)
    write_days(d, path)
    return read_days(spark, path, d.schema)
