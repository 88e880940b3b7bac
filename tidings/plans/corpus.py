"""Text-model jobs: the labelled corpus, features, k-means, scores and labelling."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.text import sentences, strip_periods
from tidings.functions.timefmt import utc_date
from tidings.operators import corpus as C
from tidings.operators.clustering import fitted, nearest_clusters
from tidings.operators.learning import learn_days
from tidings.plans import inputs
from tidings.session import materialize, run_dir, shared_dir
from tidings.sources.tables import read_table

def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_posts")


def load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus text and label, rows with both."""
    return C.load_corpus(_corpus(spark, data_dir))


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows with no null column after the strict label read."""
    return C.drop_null_rows(_corpus(spark, data_dir))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased corpus texts cut at single white-space characters."""
    from pyspark.ml.feature import Tokenizer
    return Tokenizer(inputCol="text", outputCol="tokens").transform(load_corpus(spark, data_dir))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token lists without English stop words (case ignored)."""
    feats = C.featurize(load_corpus(spark, data_dir))
    return feats.select("text", "sentiment_vader", "kept")


def hash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term-count vectors of the kept tokens, as sparse parts."""
    feats = C.featurize(load_corpus(spark, data_dir))
    parts = C.sparse_parts("features")
    return feats.select("text", parts["size"].alias("size"), parts["indices"].alias("indices"),
                        parts["values"].alias("values"))


def _features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus features written once to the shared folder, cutting the lineage
    before repeated k-means passes."""
    path = run_dir(spark, "corpus_features")
    C.featurize(load_corpus(spark, data_dir).na.drop()).write.parquet(path)
    return spark.read.parquet(path)


def _fit(features: DataFrame, k: int = C.K):
    model = C.kmeans_estimator(k=k).fit(C.evenly_spread(features))
    return model, model.transform(features)


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows with their k-means cluster (k = 3)."""
    _, pred = _fit(_features_table(spark, data_dir))
    return pred.select("text", "sentiment_vader", F.col("cluster").cast("int"))


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the corpus clustering under squared Euclidean distance."""
    _, pred = _fit(_features_table(spark, data_dir))
    s = C.silhouette(pred)
    return pred.agg(F.count("*").alias("rows")).select(F.lit(s).alias("silhouette"), "rows")


def model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the text model trained on a given corpus folder is saved."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tidings/models/{tag}/text_kmeans"


def train(spark: SparkSession, corpus_rows: DataFrame, path: str) -> tuple[PipelineModel, float, int]:
    """Fit the four-stage text model, save it over ``path`` and score it."""
    rows = corpus_rows.na.drop()
    model = C.text_pipeline().fit(C.evenly_spread(rows))
    model.write().overwrite().save(path)
    pred = model.transform(rows)
    return model, C.silhouette(pred), pred.count()


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the text model; report its training silhouette."""
    _, sil, n = train(spark, load_corpus(spark, data_dir), model_path(spark, data_dir))
    return spark.createDataFrame([(C.K, n, sil)], "k int, rows bigint, silhouette double")


def saved_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved text model, loaded once; trained first when none is saved yet.

    A saved model that cannot be read is an error and stays as it is.
    """
    path = model_path(spark, data_dir)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        train(spark, load_corpus(spark, data_dir), path)
    return PipelineModel.load(path)


def label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand labels cross-counted against k-means clusters."""
    pred = kmeans_clusters(spark, data_dir)
    return pred.groupBy("sentiment_vader", "cluster").agg(F.count("*").alias("rows"))


def vote_labels(clustered: DataFrame) -> DataFrame:
    """Each cluster's sentiment by majority of mapped hand labels.

    Ties go to neutral, then negative.
    """
    mapped = F.when(F.col("sentiment_vader") == -1, "negative").when(
        F.col("sentiment_vader") == 0, "neutral").when(F.col("sentiment_vader") == 1, "positive")
    c = clustered.withColumn("label", mapped)
    per = c.where(F.col("label").isNotNull()).groupBy("cluster", "label").agg(
        F.count("*").alias("votes"))
    pref = F.when(F.col("label") == "neutral", 0).when(F.col("label") == "negative", 1).otherwise(2)
    w = Window.partitionBy("cluster").orderBy(F.desc("votes"), pref)
    best = per.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1)
    mapped_rows = per.groupBy("cluster").agg(F.sum("votes").alias("mapped"))
    totals = c.groupBy("cluster").agg(F.count("*").alias("rows"))
    return (totals.join(best, "cluster", "left").join(mapped_rows, "cluster", "left")
            .select(F.col("cluster").cast("int"), F.col("label").alias("sentiment"), "rows",
                    F.coalesce("votes", F.lit(0)).alias("votes"),
                    (F.col("votes") / F.col("mapped")).alias("agreement")))


def cluster_label_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sentiments by majority vote; the mapping is saved beside the model."""
    model = saved_model(spark, data_dir)
    pred = model.transform(load_corpus(spark, data_dir))
    votes = vote_labels(pred.select("sentiment_vader", F.col("cluster").cast("int")))
    path = model_path(spark, data_dir) + "_vote_mapping"
    votes.select("cluster", "sentiment").write.mode("overwrite").json(path)
    return votes


def choose_k(spark: SparkSession, data_dir: str, ks: range = range(2, 9)) -> DataFrame:
    """Training silhouette, clusters used and iterations for each k."""
    feats = _features_table(spark, data_dir)
    spread = C.evenly_spread(feats)
    # Without iterations, a fit gives the centers that k-means starts from.
    starts = [np.array(C.kmeans_estimator(k=k, max_iter=0).fit(spread).clusterCenters()) for k in ks]
    models, iterations = zip(*fitted(spread, starts, C.MAX_ITER, C.TOL))
    clustered = materialize(feats.select("features", nearest_clusters(feats, models).alias("clusters")), "choose_k")
    rows = []
    for i, k in enumerate(ks):
        pred = clustered.select("features", F.col("clusters")[i].alias("cluster"))
        rows.append((k, C.silhouette(pred), pred.select("cluster").distinct().count(), iterations[i]))
    return spark.createDataFrame(rows, "k int, silhouette double, clusters_used int, iterations int")


def cluster_top_terms(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Each cluster's most frequent kept tokens."""
    _, pred = _fit(_features_table(spark, data_dir))
    toks = pred.select(F.col("cluster").cast("int").alias("cluster"),
                       F.explode("kept").alias("token")).where(F.col("token") != "")
    counts = toks.groupBy("cluster", "token").agg(F.count("*").alias("occurrences"))
    # Per-cluster totals are k rows; the ranking keeps 10 rows per cluster in
    # each task before its shuffle, so no task holds a cluster's vocabulary.
    totals = counts.groupBy("cluster").agg(F.sum("occurrences").alias("_total"))
    w = Window.partitionBy("cluster").orderBy(F.desc("occurrences"), F.asc("token"))
    top_rows = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return (top_rows.join(F.broadcast(totals), "cluster")
            .select("cluster", F.col("rank").cast("int"), "token", "occurrences",
                    (F.col("occurrences") / F.col("_total")).alias("share")))


def predict(model: PipelineModel, records: DataFrame, text_col: str = "text",
            mapping: dict[int, str] | None = None) -> DataFrame:
    """Label records with the model's nearest cluster and its sentiment.

    The model reads a ``text`` column; records are given one from
    ``text_col`` (a null text reads as empty, so no record is dropped and the
    tokenizer never sees a null).  Input columns are kept.
    """
    has_text = "text" in records.columns
    df = records.withColumnRenamed("text", "_orig_text") if has_text else records
    src = "_orig_text" if (has_text and text_col == "text") else text_col
    df = df.withColumn("text", F.coalesce(F.col(src), F.lit("")))
    out = model.transform(df).drop("text", "tokens", "kept", "features")
    if has_text:
        out = out.withColumnRenamed("_orig_text", "text")
    return (out.withColumn("prediction", F.col("cluster").cast("int")).drop("cluster")
            .withColumn("sentiment", C.cluster_label(F.col("prediction"), mapping)))


def predict_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid posts labelled by the saved text model (2 positive, 1 negative)."""
    model = saved_model(spark, data_dir)
    p = inputs.valid_posts(spark, data_dir).select("id", "text")
    return predict(model, p).select("id", "text", "prediction", "sentiment")


def cluster_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tracked posts per keyword and model sentiment."""
    model = saved_model(spark, data_dir)
    t = inputs.tracked_posts(spark, data_dir).select("id", "tag", "text")
    return predict(model, t).groupBy("tag", "sentiment").agg(F.count("*").alias("posts"))


def retrain(spark: SparkSession, old: PipelineModel, new_rows: DataFrame, path: str,
            text_col: str = "text") -> tuple[PipelineModel, float, DataFrame]:
    """Refit with the old model's settings on new rows; carry labels by majority.

    Each new cluster takes the sentiment the old model gives to most of its
    rows (ties to the smaller old cluster index).  The new model and its label
    mapping are saved to ``path``; the old model is untouched.
    """
    s = C.model_settings(old)
    pipe = C.text_pipeline(k=s["k"], seed=s["seed"], num_features=s["num_features"],
                           max_iter=s["max_iter"], tol=s["tol"], stop_words=s["stop_words"])
    rows = materialize(new_rows.select(F.col(text_col).alias("text")).na.drop(), "retrain/texts")
    old_pred = predict(old, rows).select("text", F.col("prediction").alias("old_cluster"),
                                         F.col("sentiment").alias("old_sentiment"))
    new = pipe.fit(C.evenly_spread(rows))
    both = materialize(new.transform(old_pred).select("features", "cluster", "old_cluster", "old_sentiment"),
                       "retrain/predictions")
    sil = C.silhouette(both)
    per = both.groupBy(F.col("cluster").cast("int").alias("cluster"), "old_sentiment").agg(
        F.count("*").alias("n"), F.min("old_cluster").alias("first_old"))
    w = Window.partitionBy("cluster").orderBy(F.desc("n"), F.asc("first_old"))
    best = per.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1)
    totals = per.groupBy("cluster").agg(F.sum("n").alias("rows"))
    summary = (totals.join(best, "cluster")
               .select("cluster", "rows", F.col("old_sentiment").alias("sentiment"),
                       (F.col("n") / F.col("rows")).alias("agreement"),
                       F.lit(sil).alias("silhouette")))
    summary = spark.createDataFrame(summary.collect(), summary.schema)
    new.write().overwrite().save(path + "/model")
    C.save_mapping(spark, path + "/label_mapping",
                   {r["cluster"]: r["sentiment"] for r in summary.collect()})
    return new, sil, summary


def retrain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the text model on distinct valid posts and report the new clusters."""
    old = saved_model(spark, data_dir)
    new_rows = inputs.distinct_posts(spark, data_dir).select("text")
    _, _, summary = retrain(spark, old, new_rows, run_dir(spark, "retrained_model"))
    return summary


def adapt_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """How clusters that start from the hand labels follow the posts of each day.

    Their state after each day is kept with the run.
    """
    posts = inputs.distinct_posts(spark, data_dir, ["text", utc_date("created_at").alias("day")])
    return learn_days(posts, load_corpus(spark, data_dir), run_dir(spark, "adapted_clusters"))


def classify_held_out(rows: DataFrame, path: str, seed: int = 17) -> DataFrame:
    """Fit a classifier of ``text`` to ``label`` (-1, 0 or 1) and apply it to
    texts that it has not seen: text, label, predicted.

    A fifth of the distinct texts, chosen by a hash of text and seed, is held
    out with all its rows.  The model is saved to ``path``/model, and
    ``path``/accuracy has its held-out accuracy beside that of always guessing
    the commonest training label (the smallest of equals).  Without training texts
    there is no model and no prediction.
    """
    held_out = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(5)) == 0
    training = rows.where(~held_out)
    if training.isEmpty():
        return rows.select("text", "label", F.lit(None).cast("int").alias("predicted")).where(held_out)
    model = Pipeline(stages=C.feature_stages() + [LogisticRegression(
        labelCol="class", predictionCol="guess", family="multinomial", regParam=0.01, maxIter=50,
        standardization=False)]  # scaled to equal spread, rare words would outweigh telling ones
    ).fit(training.withColumn("class", (F.col("label") + 1).cast("double")))
    model.write().save(f"{path}/model")
    judged = materialize(model.transform(rows.where(held_out)).select(
        "text", "label", (F.col("guess") - 1).cast("int").alias("predicted")), "classifier")
    commonest = training.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]
    judged.agg(F.avg((F.col("predicted") == F.col("label")).cast("int")).alias("accuracy"),
               F.avg((F.col("label") == commonest).cast("int")).alias("commonest_label_accuracy")
               ).write.parquet(f"{path}/accuracy")
    return judged


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out corpus rows with the label that a trained classifier gives them."""
    rows = load_corpus(spark, data_dir).where("sentiment_vader IN (-1, 0, 1)")
    return classify_held_out(rows.withColumnRenamed("sentiment_vader", "label"),
                             run_dir(spark, "sentiment_classifier"))


def analyze_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct valid post's last sentence and the class that a trained
    sentence model gives it, instead of the lexicon."""
    from tidings.operators.scorers import classifier_scorer
    path = run_dir(spark, "sentence_model")
    rows = load_corpus(spark, data_dir).where("sentiment_vader IN (-1, 0, 1)")
    classify_held_out(rows.withColumnRenamed("sentiment_vader", "label"), path)
    scorer = classifier_scorer(PipelineModel.load(f"{path}/model"), ["Negative", "Neutral", "Positive"])
    return last_sentences(inputs.distinct_posts(spark, data_dir, ["text"])).withColumn(
        "sentiment", scorer.classes(F.col("sentence")))


def last_sentences(posts: DataFrame) -> DataFrame:
    """id and ``sentence``, the last one of the text without periods, or null."""
    return posts.select("id", F.try_element_at(sentences(strip_periods("text")), F.lit(-1)).alias("sentence"))
