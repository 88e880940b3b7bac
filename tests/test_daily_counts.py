"""Stored report counts after deliveries of posts and deletions.  Rows are made up
for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tidings.operators.daily_counts import apply_delivery, daily_counts
from tidings.sources.sinks import folder_names

RECORD = "id bigint, tag string, countryName string, language string, sentiment string, created timestamp"


def deliver(spark, path, posts, deleted=()):
    """Posts are (id, tag, day of March or None)."""
    rows = [(i, t, None, "en", "Neutral", d and dt.datetime(2026, 3, d, 23, 59)) for i, t, d in posts]
    apply_delivery(spark.createDataFrame(rows, RECORD),
                   spark.createDataFrame([(i,) for i in deleted], "id bigint"), path)


def counts(spark, path):
    return sorted((r.day.day if r.day else 0, r.tag or "", r.posts) for r in daily_counts(spark, path).collect())


def written_days(spark, path):
    """Days that each run wrote, oldest run first."""
    return [[d[-2:] for d in folder_names(spark, f"{path}/counts/{v}") if d.startswith("day=")]
            for v in folder_names(spark, f"{path}/counts")]


def test_only_changed_days_are_written(spark, scratch_dir):
    path = f"{scratch_dir}/counts"
    deliver(spark, path, [], [])
    assert counts(spark, path) == []
    deliver(spark, path, [(1, "a", 1), (2, "a", 1), (3, "b", 2), (4, None, None)], [9])
    assert counts(spark, path) == [(0, "", 1), (1, "a", 2), (2, "b", 1)]
    late = [(5, "a", 1), (3, "b", 2), (9, "a", 3)], []
    for _ in range(2):  # a copy and a post deleted before it came change nothing, nor does a repeat
        deliver(spark, path, *late)
        assert counts(spark, path) == [(0, "", 1), (1, "a", 3), (2, "b", 1)]
    for _ in range(2):  # a day that loses all its posts
        deliver(spark, path, [], [3, None])
        assert counts(spark, path) == [(0, "", 1), (1, "a", 3)]
    assert written_days(spark, path)[1:] == [["01"], ["02"]]


def test_a_stopped_delivery_is_made_good(spark, scratch_dir, monkeypatch):
    from tidings.operators import daily_counts as module
    path, write = f"{scratch_dir}/counts", module.write_days

    def stop_at_counts(rows, to):
        if to.endswith("/counts"):
            raise KeyboardInterrupt
        write(rows, to)

    with monkeypatch.context() as patched:
        patched.setattr(module, "write_days", stop_at_counts)
        try:
            deliver(spark, path, [(1, "a", 1)])
        except KeyboardInterrupt:
            pass
    assert counts(spark, path) == []
    deliver(spark, path, [(1, "a", 1)])
    assert counts(spark, path) == [(1, "a", 1)]
