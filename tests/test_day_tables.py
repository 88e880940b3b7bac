"""A table of days keeps, of each day, what the last run wrote."""

from tidings.sources.sinks import read_days, write_days


def test_reruns_replace_their_days_only(spark, scratch_dir):
    path = f"{scratch_dir}/days"
    rows = lambda text: spark.sql(f"SELECT CAST(day AS date) AS day, n FROM VALUES {text} AS t(day, n)")
    first = rows("('2026-01-01', 1), ('2026-01-01', 2), ('2026-01-02', 3), (NULL, 4)")
    content = lambda: sorted((str(r.day), r.n) for r in read_days(spark, path, first.schema).collect())
    for _ in range(2):
        write_days(first, path)
        assert content() == [("2026-01-01", 1), ("2026-01-01", 2), ("2026-01-02", 3), ("None", 4)]
    write_days(rows("('2026-01-01', 5), (NULL, 6)"), path)
    assert content() == [("2026-01-01", 5), ("2026-01-02", 3), ("None", 6)]


def test_a_table_without_rows_is_empty(spark, scratch_dir):
    none = spark.sql("SELECT DATE'2026-01-01' AS day, 1 AS n").limit(0)
    write_days(none, f"{scratch_dir}/days")
    assert read_days(spark, f"{scratch_dir}/days", none.schema).count() == 0
