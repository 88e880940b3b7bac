"""Readers of the landed tables, in batch or as streams, with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidings import schemas

TABLE_SCHEMAS = {
    "raw_posts": schemas.RAW_POST,
    "topic_messages": schemas.TOPIC_MESSAGE,
    "geocode_responses": schemas.GEOCODE_RESPONSE,
    "track_terms": schemas.TRACK_TERMS,
    "lexicon": schemas.LEXICON,
    "labelled_posts": schemas.CORPUS_TEXT,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_path(path: str) -> str:
    """A path the file stream source accepts.

    The file source watches folders; a single landed file is turned into a
    one-file glob so it can be streamed too.
    """
    if os.path.isfile(path) and not any(c in path for c in "*?[{"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landed table (a folder of Parquet files, or one file)."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def read_topic_stream(spark: SparkSession, path: str | None = None, *, kafka: dict | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The message topic as a stream, from the earliest offset.

    With ``kafka`` options (``kafka.bootstrap.servers``, ``subscribe``, ...)
    it reads the broker; otherwise it reads landed message files of the same
    shape.
    """
    if kafka is not None:
        opts = {"startingOffsets": "earliest", **kafka}
        return spark.readStream.format("kafka").options(**opts).load()
    return read_stream(spark, path, "topic_messages", max_files_per_trigger)


def read_corpus_csv(spark: SparkSession, glob: str, multi_line: bool = False) -> DataFrame:
    """Read labelled-corpus CSV files with a header and the declared four columns.

    Every field is read as text; ``corpus.load_corpus`` converts the label.
    Quoted line breaks split a record unless ``multi_line`` is set.
    """
    return (spark.read.schema(schemas.CORPUS_TEXT)
            .option("header", "true")
            .option("multiLine", "true" if multi_line else "false")
            .option("escape", '"')
            .csv(glob))


def read_posts(spark: SparkSession, path: str, fmt: str = "parquet", stream: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw posts landed as Parquet or as JSON lines, with the declared nested
    schema, in batch or as a stream."""
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(schemas.RAW_POST)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "json":
        reader = reader.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX")
    return reader.format(fmt).load(stream_path(path) if stream else path)
