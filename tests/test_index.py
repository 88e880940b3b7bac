"""The stored index: compaction, deletion and what goes to a search server.  Rows
are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from tidings.plans import streams
from tidings.session import table_dir
from tidings.sources import index
from tidings.sources.parts import PartTable, delete_ids, without_deleted
from tidings.sources.sinks import delete_from_days, read_days, write_days
from tidings.sources.tables import read_table

NOON = dt.datetime(2026, 3, 1, 12)


def versions(spark, rows):
    """Document versions from (id, tweet, minute, partition, offset)."""
    table = spark.createDataFrame(
        [(i, t, NOON + dt.timedelta(minutes=m), p, o) for i, t, m, p, o in rows],
        "id bigint, tweet string, _appended_at timestamp, _partition int, _offset bigint")
    names = [part.split()[0] for part in index.DOCUMENT_SCHEMA.split(", ")]
    kinds = dict(part.split() for part in index.DOCUMENT_SCHEMA.split(", "))
    return table.select(*(F.col(n) if n in table.columns else F.lit(None).cast(kinds[n]).alias(n) for n in names))


def tweets(df):
    return sorted((r.id is None, r.id, r.tweet) for r in df.select("id", "tweet").collect())


@pytest.fixture
def stored(spark, scratch_dir):
    table = PartTable(spark, f"{scratch_dir}/index")
    table.append(versions(spark, [(1, "new", 9, 0, 5), (2, "two", 1, 0, 1), (None, "same", 1, 0, 2)]))
    table.append(versions(spark, [(1, "old", 3, 1, 9), (None, "same", 1, 1, 2), (None, "same", 1, 0, 2)]))
    return table


def test_compaction_changes_nothing_for_readers(spark, stored):
    want = [(False, 1, "new"), (False, 2, "two"), (True, None, "same"), (True, None, "same")]
    assert tweets(index.read_index(spark, stored.path)) == want
    before = index.read_index(spark, stored.path)  # a reader that is at work meanwhile
    for _ in range(2):
        index.compact_index(spark, stored.path)
        assert len(stored.parts()) == 1 and tweets(stored.read(index.DOCUMENT_SCHEMA)) == want
    assert tweets(before) == tweets(index.read_index(spark, stored.path)) == want
    stored.append(versions(spark, [(2, "later", 5, 0, 7), (1, "late", 4, 0, 3)]))
    assert tweets(index.read_index(spark, stored.path))[:2] == [(False, 1, "new"), (False, 2, "later")]


def test_a_stopped_compaction_loses_nothing(spark, stored, monkeypatch):
    want = tweets(index.read_index(spark, stored.path))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(PartTable, "change", stop)
        index.compact_index(spark, stored.path)
    assert tweets(index.read_index(spark, stored.path)) == want
    assert len(stored.unused_parts()) == 1


def test_changes_of_two_writers_both_count(spark, stored):
    other, first = PartTable(spark, stored.path), [True]

    def add(parts):
        if first.pop() if first else False:
            other.change(lambda now: [*now, "theirs"])
        return [*parts, "ours"]

    start = stored.parts()
    stored.change(add)
    assert stored.parts() == [*start, "theirs", "ours"]


def test_deleted_ids_stay_out(spark, stored):
    ids = spark.createDataFrame([(1,), (1,), (77,), (None,)], "id bigint")
    assert [delete_ids(ids, stored.path), delete_ids(ids, stored.path)] == [2, 0]
    for _ in range(2):
        assert tweets(index.read_index(spark, stored.path))[0] == (False, 2, "two")
        index.compact_index(spark, stored.path)
    assert stored.read(index.DOCUMENT_SCHEMA).where("id = 1").count() == 0
    stored.append(versions(spark, [(77, "a late copy", 20, 0, 30)]))
    assert tweets(index.read_index(spark, stored.path))[0] == (False, 2, "two")


def test_days_without_deleted_rows(spark, scratch_dir):
    path = f"{scratch_dir}/days"
    rows = [(dt.date(2026, 1, 1), 1), (dt.date(2026, 1, 1), 2), (dt.date(2026, 1, 2), 3), (None, 4), (None, 5)]
    ids = spark.createDataFrame([(2,), (3,), (4,)], "id bigint")
    delete_from_days(ids, path)  # nothing is stored yet
    write_days(spark.createDataFrame(rows, "day date, id bigint"), path)
    for _ in range(2):
        delete_from_days(ids, path)
        left = without_deleted(read_days(spark, path), path)
        assert sorted(r.id for r in left.collect()) == [1, 5]
    assert sorted(r.id for r in read_days(spark, path).where("day IS NULL").collect()) == [5]


def test_purged_posts_leave_every_table(spark, sf001):
    spark_tables = {"wire": streams.ingest_backfill(spark, sf001), "index": streams.reindex_topic(spark, sf001)}
    raw = read_table(spark, sf001, "raw_posts")
    deleted = raw.where("id IS NOT NULL AND text IS NULL").select("id").distinct()
    left = streams.purge_deleted_posts(spark, sf001)
    assert left.columns == raw.columns and left.join(deleted, "id").count() == 0
    gone = raw.where("text IS NOT NULL").join(deleted, "id", "left_semi").count()
    assert left.count() + gone == raw.where("id IS NOT NULL AND text IS NOT NULL").count()
    wire, docs = (table_dir(spark, sf001, name) for name in spark_tables)
    assert without_deleted(read_days(spark, wire), wire).join(deleted, "id").count() == 0
    assert PartTable(spark, docs).read(index.DOCUMENT_SCHEMA).join(deleted, "id").count() == 0
    parts = PartTable(spark, docs).parts()
    assert spark_rows(streams.purge_deleted_posts(spark, sf001), ["id"]) == spark_rows(left, ["id"])
    assert PartTable(spark, docs).parts() == parts  # a second run writes nothing


def test_search_server_records(spark):
    docs = versions(spark, [(1, "new", 9, 0, 5), (1, "old", 3, 1, 9), (None, "a", 1, 0, 2), (None, "a", 1, 1, 2)])
    rows = {r._key: r for r in index.search_records(docs).collect()}
    assert sorted(rows) == ["1", "message-0-2", "message-1-2"] and rows["1"].tweet == "new"
    assert rows["1"]._version > rows["message-0-2"]._version
    assert set(index.ELASTICSEARCH["es.mapping.exclude"].split(",")) == set(rows["1"].asDict()) - {
        part.split()[0] for part in index.DOCUMENT_SCHEMA.split(", ")}
