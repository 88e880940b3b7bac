"""Starting streaming queries and reading back the tables they maintain."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# The micro-batch interval of the live jobs.
DEFAULT_TRIGGER = "10 seconds"


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``trigger`` is a processing-time interval, or ``"available-now"`` to
    process what has landed and stop (backfills and tests)."""
    if trigger == "available-now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)


def run_until_done(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish, surfacing its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def write_batch_part(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=N``.

    Overwriting that one folder makes a replayed batch idempotent: the
    engine may run a batch again after a failure, never two versions of it.
    """
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def has_batch_part(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Whether ``write_batch_part`` has finished that micro-batch."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/batch_id={batch_id}/_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def read_batch_parts(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All rows written by ``write_batch_part``, with their ``batch_id``.

    Before the first micro-batch has written anything the table is empty;
    with a ``schema`` that gives an empty DataFrame, otherwise an error.
    """
    try:
        return spark.read.option("basePath", path).parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("int"))


def latest_by_key(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Merge-on-read of an update-mode output: per key, the row of the latest batch."""
    values = [c for c in parts.columns if c not in keys and c != "batch_id"]
    best = parts.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return best.select(*keys, "v.*")
