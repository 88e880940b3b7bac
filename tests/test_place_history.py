"""Places from an author's past, misspelt places and suggested terms, against
brute force."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from tidings.operators import places
from tidings.plans import inputs, places as jobs, posts
from tidings.plans.places import plain_form, place_key, place_text
from tidings.sources.tables import read_table


def test_last_seen_places(spark):
    draw, start = random.Random(4), dt.datetime(2026, 3, 1)
    when = lambda: start + dt.timedelta(minutes=10 * draw.randrange(60))
    seen = [(draw.choice("ab"), when(), draw.choice("xyz")) for _ in range(40)]
    rows = [(i, draw.choice("abc"), when() - dt.timedelta(minutes=draw.choice([0, 1]))) for i in range(200)]
    got = places.last_seen_places(spark.createDataFrame(rows, "id bigint, author string, at timestamp"),
                                  spark.createDataFrame(seen + seen[:5], "author string, at timestamp, place_key string"))
    want = set()
    for i, author, at in rows:
        past = [(t, [-ord(p)], p) for a, t, p in seen if a == author and t <= at]
        best = max(past, default=(None, None, None))
        want.add((i, best[2], best[0]))
    assert {tuple(r) for r in got.collect()} == want and got.count() == 200


def _slip(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    changed = {a[:i] + a[i + 1:] for i in range(len(a))}
    if len(a) != len(b):
        return b in changed if len(a) > len(b) else _slip(b, a)
    if sum(x != y for x, y in zip(a, b)) == 1:
        return True
    return any(a[:i] + a[i + 1] + a[i] + a[i + 2:] == b for i in range(len(a) - 1))


def test_one_slip(spark):
    draw = random.Random(5)
    texts = sorted({"".join(draw.choice("aбü") for _ in range(draw.randrange(6))) for _ in range(150)})
    left, right = texts[::2], texts[1::2] + texts[:4]
    frame = lambda name, rows: spark.createDataFrame([(t,) for t in rows], f"{name} string")
    got = places.one_slip_apart(frame("left", left), frame("right", right)).collect()
    want = {(a, b) for a in left for b in right if _slip(a, b)}
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 30


def test_misspelt_places(spark, sf001):
    got = jobs.misspelt_places(spark, sf001).collect()
    known = {r.place_key: r.form for r in inputs.gazetteer(spark, sf001).withColumn(
        "form", plain_form("place_key")).collect()}
    used = (inputs.valid_posts(spark, sf001).select("user.location")
            .union(read_table(spark, sf001, "profile_locations").select("location"))
            .select(place_key(place_text("location")).alias("place_key")).distinct())
    want = {(r.place_key, k) for r in used.withColumn("form", plain_form("place_key")).collect()
            if r.place_key and r.place_key not in known for k, form in known.items()
            if r.form and form and _slip(r.form, form)}
    assert {(r.place_key, r.meant) for r in got} == want and len(got) == len(want)
    assert all(r.choices == sum(k == r.place_key for k, _ in want) and r.accounts >= 0 for r in got)


def test_filled_places(spark, sf0001):
    got = {r.id: r for r in jobs.fill_missing_places(spark, sf0001).collect()}
    known = {r.place_key: r for r in inputs.gazetteer(spark, sf0001).collect()}
    key = place_key(place_text("place")).alias("key")
    valid = inputs.valid_posts(spark, sf0001).select("user.screen_name", "created_at", F.col("user.location").alias("place"))
    moves = read_table(spark, sf0001, "profile_locations").select("screen_name", "changed_at", F.col("location").alias("place"))
    seen = {}
    for r in valid.union(moves).select("screen_name", "created_at", key).collect():
        if r.screen_name is not None and r.created_at and r.key in known:
            seen.setdefault(r.screen_name, []).append((r.created_at, [-ord(c) for c in r.key] + [1], r.key))
    own = inputs.distinct_posts(spark, sf0001).select(
        "id", "user.screen_name", "created_at", F.col("user.location").alias("place")).select("*", key).collect()
    for r in own:
        past = [s for s in seen.get(r.screen_name, []) if r.created_at and s[0] <= r.created_at]
        want = (("own", r.key, None) if r.key in known else
                ("earlier", max(past)[2], max(past)[0]) if past else ("none", None, None))
        assert (got[r.id].source, got[r.id].place_key, got[r.id].seen_at) == want
        assert got[r.id].countryCode == (known[want[1]].countryCode if want[1] else None)
    assert len(got) == len(own) and {r.source for r in got.values()} == {"own", "earlier", "none"}


def test_suggested_terms(spark, sf0001):
    got = {r.word: tuple(r)[1:] for r in posts.suggest_track_terms(spark, sf0001).collect()}
    terms = inputs.track_terms(spark, sf0001)
    rows = inputs.distinct_posts(spark, sf0001).select(
        posts.posts.tracked(F.col("text"), terms), inputs.content_words(spark, "text")).collect()
    own, n = {w for ws in terms.word_sets() for w in ws}, [sum(r[0] for r in rows), sum(not r[0] for r in rows)]
    found = {w: [0, 0] for r in rows for w in r[1] if w not in own}
    for tracked, used in rows:
        for w in set(used) & set(found):
            found[w][not tracked] += 1
    want = {}
    for w, (a, b) in found.items():
        cells = [(a, a + b, n[0]), (b, a + b, n[1]), (n[0] - a, sum(n) - a - b, n[0]), (n[1] - b, sum(n) - a - b, n[1])]
        score = 2 * sum(c * math.log(c * sum(n) / (row * column)) for c, row, column in cells if c)
        if a * n[1] > b * n[0] and score >= 6.63:
            want[w] = (a, b, round(score, 6))
    assert {w: (a, b, round(s, 6)) for w, (a, b, s) in got.items()} == want and want
