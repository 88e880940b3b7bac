"""Sentiment jobs: sentences, scores, analyzed records and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.text import let, sentences, strip_periods, words
from tidings.functions.timefmt import utc_date, utc_hour
from tidings.operators import sentiment
from tidings.plans import inputs


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences and words of each distinct valid post, after periods are removed."""
    return sentiment.sentence_table(inputs.distinct_posts(spark, data_dir))


def score_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sentence's lexicon score (unclamped) and five-way class."""
    lex = inputs.lexicon(spark, data_dir)
    sent = sentiment.sentence_table(inputs.distinct_posts(spark, data_dir))
    scored = lex.with_score(sent, F.col("words"), "score", ["id", "sentence_no"])
    return scored.select("id", "sentence_no", F.col("score").cast("int").alias("score"),
                         sentiment.sentiment_class(F.col("score")).alias("class"))


def analyze_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyzed records of tracked posts, one per id."""
    return inputs.analyzed_posts(spark, data_dir)


def keyword_country_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per tracked keyword, country and sentiment class."""
    a = inputs.analyzed_posts(spark, data_dir)
    return a.groupBy("tag", "countryName", "sentiment").agg(F.count("*").alias("posts"))


def sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts by sentiment along each of tag, country, language and location.

    The four dimensions are unpivoted into one (dimension, value) pair per
    post and dimension, then counted in one aggregation.
    """
    a = inputs.analyzed_posts(spark, data_dir)
    dims = F.array(
        F.struct(F.lit("tag").alias("dimension"), F.col("tag").alias("value")),
        F.struct(F.lit("country").alias("dimension"), F.col("countryName").alias("value")),
        F.struct(F.lit("language").alias("dimension"), F.col("language").alias("value")),
        F.struct(F.lit("location").alias("dimension"), F.col("location").alias("value")),
    )
    long = a.select("sentiment", F.inline(dims))
    return long.groupBy("dimension", "value", "sentiment").agg(F.count("*").alias("posts"))


def sentiment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per UTC hour of event time and sentiment class."""
    a = inputs.analyzed_posts(spark, data_dir).where(F.col("created").isNotNull())
    g = a.groupBy(F.window("created", "1 hour").alias("w"), "sentiment").agg(
        F.count("*").alias("posts"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "sentiment", "posts")


def sentiment_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each sentiment class among a keyword's posts per UTC day."""
    a = inputs.analyzed_posts(spark, data_dir).where(F.col("sentiment").isNotNull())
    g = a.groupBy(utc_date("created").alias("day"), "tag", "sentiment").agg(
        F.count("*").alias("posts"))
    w = Window.partitionBy("day", "tag")
    return g.withColumn("share", F.col("posts") / F.sum("posts").over(w))


def sentiment_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day moving post count and mean score per keyword."""
    a = inputs.analyzed_posts(spark, data_dir).where(
        F.col("score").isNotNull() & F.col("created").isNotNull())
    daily = a.groupBy("tag", utc_date("created").alias("day")).agg(
        F.count("*").alias("n"), F.sum("score").alias("s"))
    daynum = F.unix_date(F.col("day"))
    w = Window.partitionBy("tag").orderBy(daynum).rangeBetween(-6, 0)
    return daily.select(
        "tag", "day", F.sum("n").over(w).alias("posts_7d"),
        (F.sum("s").over(w) / F.sum("n").over(w)).alias("mean_score_7d"))


def user_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: volume, class counts, mean score and active period."""
    a = inputs.analyzed_posts(spark, data_dir)
    s = F.col("sentiment")
    return a.groupBy("screen_name").agg(
        F.count("*").alias("posts"),
        F.count(F.when(s.isin("Negative", "Very negative"), 1)).alias("negative"),
        F.count(F.when(s == "Neutral", 1)).alias("neutral"),
        F.count(F.when(s.isin("Positive", "Very positive"), 1)).alias("positive"),
        F.avg("score").alias("mean_score"),
        F.min("created").alias("first_post"),
        F.max("created").alias("last_post"))


def geo_grid_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per one-degree map cell and sentiment class."""
    a = inputs.analyzed_posts(spark, data_dir).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return a.groupBy(F.floor("lat").cast("int").alias("lat_cell"),
                     F.floor("lon").cast("int").alias("lon_cell"), "sentiment").agg(
        F.count("*").alias("posts"))


def top_terms_by_sentiment(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The most frequent content words of each sentiment class."""
    a = inputs.analyzed_posts(spark, data_dir).where(F.col("sentiment").isNotNull())
    content = inputs.content_words(spark, "tweet")
    # In a post's sorted words, the first of equal ones stands for the post, so
    # one combining aggregation gives both occurrences and posts.
    per_post = a.select("sentiment", F.explode(let(F.sort_array(content), lambda ws: F.transform(
        ws, lambda w, i: F.struct(w.alias("word"), F.coalesce(
            F.get(ws, i - 1) != w, F.lit(True)).alias("first"))))).alias("p"))
    per_word = per_post.groupBy("sentiment", F.col("p.word").alias("word")).agg(
        F.count("*").alias("occurrences"), F.count_if("p.first").alias("posts"))
    w = Window.partitionBy("sentiment").orderBy(F.desc("occurrences"), F.asc("word"))
    return (per_word.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("sentiment", F.col("rank").cast("int"), "word", "occurrences", "posts"))


def lexicon_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of lexicon sentiment sign against hand labels."""
    from tidings.operators.corpus import load_corpus
    from tidings.sources.tables import read_table
    lex = inputs.lexicon(spark, data_dir)
    corpus = load_corpus(read_table(spark, data_dir, "labelled_posts"))
    if lex.embedded:
        scored = corpus.withColumn(
            "_s", sentiment.last_sentence_score(strip_periods(F.col("text")), lex))
    else:
        # Corpus rows have no key of their own; the row position stands in.
        last = F.try_element_at(sentences(strip_periods(F.col("text"))), F.lit(-1))
        scored = lex.with_score(corpus.withColumn("_row", F.monotonically_increasing_id()),
                                F.when(last.isNotNull(), words(last)), "_s", ["_row"])
    return scored.groupBy(F.col("sentiment_vader").alias("label"),
                          F.signum("_s").cast("int").alias("predicted")).agg(
        F.count("*").alias("rows"))


def keyword_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword and UTC day: analyzed posts, class counts and mean score.

    The series behind a keyword trend chart; posts without a creation time
    have no day and are left out.
    """
    a = inputs.analyzed_posts(spark, data_dir).where(F.col("created").isNotNull())
    s = F.col("sentiment")
    return a.groupBy(utc_date("created").alias("day"), "tag").agg(
        F.count("*").alias("posts"),
        F.count(F.when(s.isin("Negative", "Very negative"), 1)).alias("negative"),
        F.count(F.when(s == "Neutral", 1)).alias("neutral"),
        F.count(F.when(s.isin("Positive", "Very positive"), 1)).alias("positive"),
        F.avg("score").alias("mean_score"))


def sentiment_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyzed posts per UTC hour of the day (0-23) and sentiment class, with
    the class's share of that hour: the daily cycle of the conversation."""
    a = inputs.analyzed_posts(spark, data_dir).where(F.col("created").isNotNull())
    hour = utc_hour("created")
    g = a.groupBy(hour.alias("hour"), "sentiment").agg(F.count("*").alias("posts"))
    return g.withColumn("share", F.col("posts") / F.sum("posts").over(Window.partitionBy("hour")))


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyzed posts per hashtag and sentiment class, with the class's share
    of the hashtag's posts: which hashtags carry praise and which carry
    complaints.  Hashtags are read, lower-cased, from the analyzed
    (period-free) text."""
    from tidings.functions.text import hashtags
    a = inputs.analyzed_posts(spark, data_dir).select(
        "id", "sentiment", F.explode(F.array_distinct(F.transform(
            hashtags(F.col("tweet")), F.lower))).alias("hashtag_key"))
    g = a.groupBy("hashtag_key", "sentiment").agg(F.count("*").alias("posts"))
    totals = g.groupBy("hashtag_key").agg(F.sum("posts").alias("_all"))
    return (g.join(totals, "hashtag_key")
            .select("hashtag_key", "sentiment", "posts", (F.col("posts") / F.col("_all")).alias("share")))
