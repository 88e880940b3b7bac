"""Place keys that differ in accents or edge characters only."""

from tidings.functions.geo import plain_form
from tidings.plans import inputs, places


def test_forms(spark):
    df = spark.createDataFrame([("(zürich)!",), ("zurich",), ("new zürich",), ("ø ß",), ("?!",), (None,)],
                               "key string")
    assert [r[0] for r in df.select(plain_form("key")).collect()] == [
        "zurich", "zurich", "new zurich", "ø ß", "", None]


def test_aliases_are_unresolved_and_share_a_form(spark, sf001):
    found = places.place_alias_candidates(spark, sf001)
    rows = found.select("*", plain_form("place_key").alias("a"), plain_form("alias_of").alias("b")).collect()
    known = {r.place_key for r in inputs.gazetteer(spark, sf001).collect()}
    assert rows and len({(r.place_key, r.alias_of) for r in rows}) == len(rows)
    assert all(r.a == r.b != "" and r.place_key not in known and r.alias_of in known for r in rows)
