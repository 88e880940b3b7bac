"""The labelled corpus and the k-means text model (tokens, stop words,
hashed term counts, k-means), on Spark ML."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Model settings: k = 3 clusters over 262,144 hashed term counts, parallel
# k-means++ initialisation in 2 steps, at most 20 iterations, tolerance 1e-4,
# and a fixed seed so reruns give the same model.
K = 3
NUM_FEATURES = 262_144
MAX_ITER = 20
TOL = 1e-4
INIT_STEPS = 2
SEED = -1689246527

# Default labelling of clusters: 2 positive, 1 negative, any other neutral.
DEFAULT_CLUSTER_LABELS = {2: "positive", 1: "negative"}


def english_stop_words(spark: SparkSession) -> list[str]:
    """Spark's English stop-word list (181 words, including 'not', 'no', 'very')."""
    spark.sparkContext  # the list is loaded through the JVM
    return StopWordsRemover.loadDefaultStopWords("english")


def strict_int(text) -> Column:
    """An optional minus sign and digits, fitting 32 bits; anything else is null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(r"\A-?[0-9]+\z"), c.try_cast("int"))


def read_labels(corpus: DataFrame) -> DataFrame:
    """The corpus with ``sentiment_vader`` converted strictly to an integer."""
    return corpus.withColumn("sentiment_vader", strict_int("sentiment_vader"))


def load_corpus(corpus: DataFrame, view: str = "corpus") -> DataFrame:
    """Text and label of corpus rows that have both.

    The corpus is registered as a temporary view and queried with SQL, as an
    analyst would explore it.
    """
    read_labels(corpus).createOrReplaceTempView(view)
    spark = corpus.sparkSession
    return spark.sql(
        f"SELECT text, sentiment_vader FROM {view} "
        "WHERE text IS NOT NULL AND sentiment_vader IS NOT NULL")


def drop_null_rows(corpus: DataFrame) -> DataFrame:
    """Corpus rows with no null in any column, after the strict label read."""
    return read_labels(corpus).na.drop(how="any")


def feature_stages(stop_words: list[str] | None = None,
                   num_features: int = NUM_FEATURES) -> list:
    tok = Tokenizer(inputCol="text", outputCol="tokens")
    rem = StopWordsRemover(inputCol="tokens", outputCol="kept", caseSensitive=False)
    if stop_words is not None:
        rem.setStopWords(stop_words)
    tf = HashingTF(inputCol="kept", outputCol="features", numFeatures=num_features, binary=False)
    return [tok, rem, tf]


def kmeans_estimator(k: int = K, seed: int = SEED, max_iter: int = MAX_ITER,
                     tol: float = TOL) -> KMeans:
    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, initMode="k-means||",
                  initSteps=INIT_STEPS, featuresCol="features", predictionCol="cluster",
                  distanceMeasure="euclidean")


def text_pipeline(k: int = K, seed: int = SEED, num_features: int = NUM_FEATURES,
                  max_iter: int = MAX_ITER, tol: float = TOL,
                  stop_words: list[str] | None = None) -> Pipeline:
    """The four-stage text model: tokens, kept tokens, term counts, k-means."""
    return Pipeline(stages=feature_stages(stop_words, num_features)
                    + [kmeans_estimator(k, seed, max_iter, tol)])


def featurize(df: DataFrame, stop_words: list[str] | None = None,
              num_features: int = NUM_FEATURES) -> DataFrame:
    """Add tokens, kept tokens and hashed term-count features."""
    return PipelineModel(stages=feature_stages(stop_words, num_features)).transform(df)


def sparse_parts(vector_col: str) -> Column:
    """A sparse ML vector as a struct of size, indices and values."""
    st = "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"
    return F.from_json(F.to_json(F.struct(F.col(vector_col).alias("v"))),
                       f"struct<v:{st}>")["v"]


def evenly_spread(rows: DataFrame, most: int = 250_000) -> DataFrame:
    """``rows``, dealt anew if a partition has more than ``most`` of them.

    k-means holds the feature vectors of a partition together and reads them
    in every iteration; they take many times the room of the stored texts.
    """
    largest, total = rows.groupBy(F.spark_partition_id().alias("part")).count().agg(
        F.max("count"), F.sum("count")).first()
    return rows.repartition(2 * -(-total // most)) if (largest or 0) > most else rows


def silhouette(predictions: DataFrame, prediction_col: str = "cluster") -> float:
    """Mean silhouette under squared Euclidean distance (distributed, O(n k))."""
    ev = ClusteringEvaluator(featuresCol="features", predictionCol=prediction_col,
                             metricName="silhouette", distanceMeasure="squaredEuclidean")
    return float(ev.evaluate(predictions))


def kmeans_stage(model: PipelineModel) -> KMeansModel:
    return model.stages[-1]


def cluster_label(prediction, mapping: dict[int, str] | None = None) -> Column:
    """Map cluster ids to sentiment names; clusters not in the mapping are neutral."""
    mapping = DEFAULT_CLUSTER_LABELS if mapping is None else mapping
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    expr = F.lit("neutral")
    for cid, name in sorted(mapping.items()):
        expr = F.when(p == F.lit(int(cid)), F.lit(name)).otherwise(expr)
    return expr


def save_mapping(spark: SparkSession, path: str, mapping: dict[int, str]) -> None:
    """Save a cluster-to-sentiment mapping as a small JSON table beside a model."""
    rows = [(int(k), v) for k, v in sorted(mapping.items())]
    (spark.createDataFrame(rows, "cluster int, sentiment string")
     .coalesce(1).write.mode("overwrite").json(path))


def load_mapping(spark: SparkSession, path: str) -> dict[int, str]:
    rows = spark.read.schema("cluster int, sentiment string").json(path).collect()
    return {int(r["cluster"]): r["sentiment"] for r in rows}


def model_settings(model: PipelineModel) -> dict:
    """k-means and feature settings of a saved text model."""
    km = kmeans_stage(model)
    tf = model.stages[2]
    return {"k": km.getK(), "seed": km.getSeed(), "max_iter": km.getMaxIter(),
            "tol": km.getTol(), "num_features": tf.getNumFeatures(),
            "stop_words": model.stages[1].getStopWords()}
