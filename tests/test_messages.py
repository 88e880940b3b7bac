"""Decoding and encoding of wire messages."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from conftest import data_root
from tidings.operators import messages
from tidings.operators.posts import TrackTerms
from tidings.plans.topic import decode_messages
from tidings.streaming.jobs import wire_messages

SCHEMA = "partition int, offset bigint, value binary"


def decode_rows(spark, values):
    rows = [(0, i, None if v is None else (v if isinstance(v, bytes) else v.encode()))
            for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, SCHEMA)
    return messages.decode_messages(df).orderBy("offset").collect()


def test_reasons_and_fields(spark):
    # Made-up messages covering each rejection reason and the accepted date forms.
    sample = ('{"id":1358000000000000001,"tag":" vaccine","tweet":"Got it. Great!","lat":48.85,'
              '"lon":2.0,"language":"en","created":"Feb 7, 2021 3:14:06 PM",'
              '"countryCode":"FRA","countryName":"France","extra":1}')
    values = [sample, None, b"{\xff}", "{bad", "{}", "null", "", "[1]", '{"id":"12","tweet":"x"}',
              '{"id":1,"tweet":"x"', '{"id":2}', '{"tweet":"a\\u003cb","created":"Feb 7, 2021, 3:14:06 PM"}',
              '{"tweet":"t","created":"2021-02-07T15:14:06Z"}', '{"tweet":"t","created":"soon"}']
    got = decode_rows(spark, values)
    assert [r["reason"] for r in got] == [None, "not_utf8", "not_utf8", "malformed", "no_tweet",
                                          "malformed", "malformed", "malformed", "malformed",
                                          "malformed", "no_tweet", None, None, None]
    first = got[0]
    assert first["id"] == 1358000000000000001 and first["tag"] == " vaccine"
    assert first["created"] == dt.datetime(2021, 2, 7, 15, 14, 6)
    assert got[11]["tweet"] == "a<b" and got[11]["created"] == dt.datetime(2021, 2, 7, 15, 14, 6)
    assert got[12]["created"] == dt.datetime(2021, 2, 7, 15, 14, 6)
    assert got[13]["created"] is None and not got[13]["rejected"]
    assert all(r["tweet"] is None for r in got if r["rejected"])


def test_every_message_gets_one_row(spark):
    d = os.path.join(data_root(), "sf0.01")
    topic = spark.read.parquet(f"{d}/topic_messages.parquet")
    out = decode_messages(spark, d)
    assert out.count() == topic.count()
    assert out.select("partition", "offset").distinct().count() == topic.count()


def test_encode_then_decode_gives_the_record(spark):
    d = os.path.join(data_root(), "sf0.01")
    raw = spark.read.parquet(f"{d}/raw_posts.parquet")
    terms = TrackTerms.from_table(spark.read.parquet(f"{d}/track_terms.parquet"))
    gaz = spark.createDataFrame([("x", "C", "N", 1.0, 2.0)],
                                "place_key string, countryCode string, countryName string, lat double, lon double")
    wire = wire_messages(raw, terms, gaz).withColumn("offset", F.monotonically_increasing_id())
    back = messages.decode_messages(wire.select(
        F.lit(0).alias("partition"), "offset", F.col("value").cast("binary").alias("value")))
    joined = wire.alias("w").join(back.alias("b"), "offset")
    cols = ["id", "tag", "tweet", "language", "created", "countryCode", "countryName", "lat", "lon"]
    bad = joined.where(~F.col("b.rejected").eqNullSafe(False) | F.exists(
        F.array(*[~F.col(f"w.{c}").eqNullSafe(F.col(f"b.{c}")) for c in cols]), lambda x: x))
    assert bad.count() == 0
    one = json.loads(wire.where(F.col("created").isNotNull()).first()["value"])
    assert "sentiment" not in one and "timeStamp" not in one


def test_posts_landed_as_json(spark, scratch_dir):
    # Made-up posts landed as JSON lines, one of them a deletion notice.
    path = os.path.join(scratch_dir, "posts.json")
    with open(path, "w") as f:
        f.write(json.dumps({"id": 1, "text": "hi #zorbix", "lang": "en",
                            "created_at": "2026-03-01T10:00:00Z",
                            "user": {"screen_name": "a", "location": "Paris, France"},
                            "entities": {"hashtags": [{"text": "zorbix"}]}}) + "\n")
        f.write(json.dumps({"id": 2}) + "\n")
    from tidings.sources.tables import read_posts
    from tidings.operators.posts import drop_notices
    rows = drop_notices(read_posts(spark, path, fmt="json")).collect()
    assert len(rows) == 1 and rows[0]["user"]["location"] == "Paris, France"
    assert rows[0]["created_at"] == dt.datetime(2026, 3, 1, 10, 0, 0)


def test_dates_do_not_depend_on_the_session_zone(spark):
    from tidings.functions.timefmt import format_wire_date, parse_wire_date, utc_date, utc_hour
    # 2026-03-08 10:30 UTC is 02:30 in Los Angeles, inside its daylight-saving gap.
    texts = ["Mar 8, 2026 10:30:00 AM", "2026-03-08T10:30:00", "Nov 1, 2026 8:30:00 AM"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = {}
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            p = df.select(parse_wire_date(F.col("t")).alias("ts"))
            out[zone] = [tuple(r) for r in p.select(
                F.unix_seconds("ts"), utc_date("ts").cast("string"), utc_hour("ts"),
                format_wire_date(F.col("ts"))).collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert out["UTC"] == out["America/Los_Angeles"]
    assert out["UTC"][0] == (1772965800, "2026-03-08", 10, "Mar 8, 2026 10:30:00 AM")
    assert out["UTC"][1][0] == out["UTC"][0][0]
