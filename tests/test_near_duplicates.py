"""Near-duplicate pairs against a brute-force Jaccard over made-up posts."""

import itertools
import random
import re


def word_set(text):
    return set(re.findall(r"\w+", text.lower()))


def test_landed_posts_match_brute_force(spark):
    import os

    import duckdb

    from conftest import data_root
    from tidings.plans.posts import near_duplicate_posts
    d = os.path.join(data_root(), "odd")
    got = {(r[0], r[1]): r[2] for r in near_duplicate_posts(spark, d).collect()}
    con = duckdb.connect()
    con.execute(f"""CREATE TABLE p AS SELECT id,
        list_distinct(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]+')) AS ws
      FROM read_parquet('{d}/raw_posts.parquet') WHERE id IS NOT NULL AND text IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at NULLS FIRST,
        text NULLS FIRST, lang NULLS FIRST, "user".screen_name NULLS FIRST,
        "user".location NULLS FIRST) = 1""")
    con.execute("CREATE TABLE p5 AS SELECT id, ws, len(ws) AS n FROM p WHERE len(ws) >= 5")
    con.execute("CREATE TABLE e AS SELECT id, unnest(ws) AS w FROM p5")
    want = {(a, b): j for a, b, j in con.sql("""
        SELECT ia, ib, c / (pa.n + pb.n - c) FROM (
          SELECT x.id AS ia, y.id AS ib, count(*) AS c FROM e x JOIN e y ON x.w = y.w AND x.id < y.id
          GROUP BY 1, 2) JOIN p5 pa ON pa.id = ia JOIN p5 pb ON pb.id = ib
        WHERE c / (pa.n + pb.n - c) >= 0.8""").fetchall()}
    assert want and set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
