"""Wire records on the topic: encoding posts and decoding messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings import schemas
from tidings.functions.jsontext import json_object
from tidings.functions.timefmt import format_wire_date, parse_wire_date

JSON_OPTS = {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"}

DECODED_WIRE = ["id", "tag", "sentiment", "tweet", "timeStamp", "lat", "lon", "language",
                "created", "countryCode", "countryName"]


NUMBERS = ["id", "lat", "lon"]


def _well_formed(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object whose known fields are null
    or of their own JSON type."""
    def fits(member: Column) -> Column:
        kind = F.schema_of_variant(member["value"])
        return (F.when(member["key"].isin(NUMBERS), kind.rlike("^(VOID|BIGINT|DOUBLE|DECIMAL.*)$"))
                .when(member["key"].isin(DECODED_WIRE), kind.isin("VOID", "STRING"))
                .otherwise(True))

    return F.coalesce(F.forall(F.map_entries(json_object(text)), fits), F.lit(False))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each message value into a typed wire record, or reject it.

    reason is the first that applies: ``not_utf8`` (null or invalid UTF-8),
    ``malformed`` (not a JSON object, broken JSON, or a known field of the
    wrong JSON type), ``no_tweet`` (tweet missing or null).  Rejected rows
    carry null wire fields.  Unknown keys are ignored; dates that do not parse
    become null without rejecting the message.  Message metadata columns
    (topic, partition, offset, value) are kept, and the append time as
    ``appended_at`` (column names are case-insensitive, and the wire record
    has its own ``timeStamp``).
    """
    text = F.col("value").cast("string")
    # A generator runs once for each row, also where later filters use what it gives.
    df = messages.select("*", F.inline(F.array(F.struct(
        (F.col("value").isNotNull() & F.is_valid_utf8(text)).alias("_readable"),
        _well_formed(text).alias("_whole"), F.from_json(text, schemas.WIRE_JSON, JSON_OPTS).alias("_j")))))
    reason = (F.when(~F.col("_readable"), "not_utf8")
              .when(~F.col("_whole") | F.col("_j._corrupt").isNotNull(), "malformed")
              .when(F.col("_j.tweet").isNull(), "no_tweet"))
    df = df.withColumn("reason", reason).withColumn("rejected", F.col("reason").isNotNull())
    ok = ~F.col("rejected")
    fields = []
    for name in DECODED_WIRE:
        v = F.col(f"_j.{name}")
        if name in ("created", "timeStamp"):
            v = parse_wire_date(v)
        fields.append(F.when(ok, v).alias(name))
    keep = [F.col(c) for c in ("topic", "partition", "offset", "value") if c in messages.columns]
    if "timestamp" in messages.columns:
        keep.append(F.col("timestamp").alias("appended_at"))
    return df.select(*keep, "rejected", "reason", *fields)


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.where(~F.col("rejected"))


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("rejected"))


def encode_wire(records: DataFrame) -> DataFrame:
    """Add ``value``: the wire record as JSON, null fields omitted, ``created``
    and ``timeStamp`` written as ``MMM d, yyyy h:mm:ss a`` in UTC."""
    fields = []
    for name in schemas.WIRE_FIELDS:
        if name not in records.columns:
            continue
        c = F.col(name)
        if name in ("created", "timeStamp"):
            c = format_wire_date(c)
        fields.append(c.alias(name))
    return records.withColumn("value", F.to_json(F.struct(*fields),
                                                 {"ignoreNullFields": "true"}))
