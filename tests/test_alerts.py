"""Surges of negative messages against an hour-by-hour version, also across late
messages and a restart."""

import datetime as dt
import os
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidings.operators import messages
from tidings.plans import inputs
from tidings.sources.tables import read_stream, read_table
from tidings.streaming import alerts
from tidings.streaming.jobs import analyzed_documents
from tidings.streaming.runner import run_until_done

HOUR = dt.timedelta(hours=1)


def plain_alerts(rows):
    """rows: (tag, created, is negative)."""
    found = []
    for tag in {r[0] for r in rows}:
        first = min(c for t, c, _ in rows if t == tag)
        bad = sorted(c for t, c, n in rows if t == tag and n)
        start, opened, peak = first + 192 * HOUR, None, 0
        at = first.replace(minute=0, second=0, microsecond=0)
        while at <= max(c for t, c, _ in rows if t == tag) + 400 * HOUR:
            recent = sum(at - 24 * HOUR <= c < at for c in bad)
            before = sum(at - 192 * HOUR <= c < at - 24 * HOUR for c in bad)
            if opened is None and at >= start and recent >= 5 and recent > 1.5 * before / 7:
                opened, peak = at, 0
            elif opened is not None and recent <= before / 7:
                found.append((tag, opened, at, peak))
                opened = None
            peak = max(peak, recent)
            at += HOUR
    return sorted(found)


def as_rows(df):
    return sorted((r.tag, r.opened_at, r.closed_at, r.peak) for r in df.collect())


def test_alerts_equal_the_rules_hour_by_hour(spark):
    draw, start = random.Random(6), dt.datetime(2026, 3, 1, 7, 30)
    rows = [(t, start + draw.random() ** p * 600 * HOUR, draw.random() < 0.5)
            for t, p, n in (("a", 1, 60), ("b ", 3, 90), ("c", 0.3, 200), ("d", 1, 3)) for _ in range(n)]
    rows += [("a", start + (300 + draw.random() * 9) * HOUR, True) for _ in range(20)]
    rows += [("a", dt.datetime(2026, 3, 20), True)] * 9  # on the full hour
    docs = spark.createDataFrame([(t, c, "Negative" if n else "Neutral", c) for t, c, n in rows],
                                 "tag string, created timestamp, sentiment string, _appended_at timestamp")
    want = plain_alerts(rows)
    assert as_rows(alerts.alerts(alerts.hourly_counts(docs))) == want and len(want) >= 3
    assert alerts.alerts(alerts.hourly_counts(docs.limit(0))).count() == 0


def test_notices_across_a_restart(spark, sf001, scratch_dir):
    table = pq.read_table(f"{sf001}/topic_messages.parquet").sort_by("timestamp")
    step = -(-table.num_rows // 6)
    os.makedirs(f"{scratch_dir}/in")
    for at in range(6):
        pq.write_table(table.slice(at * step, step), f"{scratch_dir}/in/part-{at}.parquet")
        if at in (2, 5):  # the stream stops and goes on
            run_until_done(alerts.sentiment_alerts_stream(
                read_stream(spark, f"{scratch_dir}/in", "topic_messages", 1), inputs.lexicon(spark, sf001),
                f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", trigger="available-now"))
    docs = analyzed_documents(messages.decode_messages(read_table(spark, sf001, "topic_messages")),
                              inputs.lexicon(spark, sf001)).where("tag IS NOT NULL AND created IS NOT NULL")
    want = plain_alerts([(r.tag, r.created, r.sentiment in alerts.NEGATIVE)
                         for r in docs.select("tag", "created", "sentiment").collect()])
    assert as_rows(alerts.alerts(alerts.read_counts(spark, f"{scratch_dir}/out"))) == want and want
    known = {}
    for r in alerts.read_notices(spark, f"{scratch_dir}/out").orderBy("batch_id").collect():
        key = (r.tag, r.opened_at)
        assert (r.notice == "opened") == (key not in known)  # each is announced once
        known[key] = r.notice
        if r.notice == "withdrawn":
            del known[key]
    last = max(r.created for r in docs.select("created").collect())
    assert {k for k in known if k[1] < last - 24 * HOUR} == {w[:2] for w in want if w[1] < last - 24 * HOUR}
