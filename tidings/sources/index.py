"""The search index: documents of analyzed messages, kept as a part table.

Every stored version of a document carries the position of its message, so the
same message may be stored twice, by a repeated micro-batch or by a rebuild, and
still counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings import schemas
from tidings.sources.parts import PartTable, without_deleted

# Position of a message in the topic, latest last: append time, partition, offset.
MESSAGE_ORDER = ["_appended_at", "_partition", "_offset"]

# A stored version of a document.
DOCUMENT_SCHEMA = (
    "id bigint, tag string, sentiment string, tweet string, timeStamp timestamp, lat double, "
    "lon double, location string, language string, created timestamp, countryCode string, "
    "countryName string, _appended_at timestamp, _partition int, _offset bigint")


def latest_versions(docs: DataFrame) -> DataFrame:
    """One version of each document: that of the latest message with its id.
    Without an id, every message is a document of its own."""
    others = [c for c in docs.columns if c not in ("id", *MESSAGE_ORDER)]
    alone = [F.when(F.col("id").isNull(), F.col(c)).alias(f"_own{c}") for c in MESSAGE_ORDER[1:]]
    return (docs.groupBy("id", *alone).agg(F.max(F.struct(*MESSAGE_ORDER, *others)).alias("d"))
            .select("id", *(f"d.{c}" for c in docs.columns if c != "id")))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The documents that a search sees."""
    versions = without_deleted(PartTable(spark, path).read(DOCUMENT_SCHEMA), path)
    return latest_versions(versions).select(*schemas.ANALYZED_COLUMNS)


def compact_index(spark: SparkSession, path: str) -> None:
    """Stores one version of each document, in one part, and no deleted ones.

    Readers see the same documents before, during and after.  Parts that a
    stream adds meanwhile stay, and a run that stops early changes nothing.
    """
    table = PartTable(spark, path)
    parts = table.parts()
    if parts:
        table.replace(latest_versions(without_deleted(table.read(DOCUMENT_SCHEMA, parts), path)), parts)


# How documents are sent to Elasticsearch.  A message older than the one that a
# document has came from is refused there, whatever order they arrive in.
ELASTICSEARCH = {"es.mapping.id": "_key", "es.mapping.version": "_version",
                 "es.mapping.version.type": "external_gte", "es.mapping.exclude": "_key,_version",
                 "es.write.operation": "index"}


def search_records(docs: DataFrame) -> DataFrame:
    """Documents with ``_key``, the post id or else the message's position, and
    ``_version``, which grows with the time that the message was appended."""
    position = F.concat_ws("-", F.lit("message"), "_partition", "_offset")
    return latest_versions(docs).select(
        *schemas.ANALYZED_COLUMNS, F.coalesce(F.col("id").cast("string"), position).alias("_key"),
        F.unix_micros("_appended_at").alias("_version"))


def send_documents(docs: DataFrame, es_options: dict, mode: str = "append") -> None:
    """Sends document versions to Elasticsearch (``es.nodes``, ``es.resource``, ...);
    mode ``overwrite`` replaces the whole index there."""
    (search_records(docs).write.format("org.elasticsearch.spark.sql")
     .options(**{**ELASTICSEARCH, **es_options}).mode(mode).save())
