"""Which stored geocoder bodies count as answers, and what they say."""

import datetime as dt

from tidings.operators import places


def test_answers_are_told_by_their_items(spark):
    good = '{"address": {"countryCode": "PER", "countryName": "Peru"}, "position": {"lat": "-12.5", "lng": -77}}'
    bodies = {  # made-up bodies, some of them damaged on purpose
        "one": f'{{"items": [{good}]}}',
        "text address": '{"items": [{"address": "Lima", "position": {"lat": 1.5}}]}',
        "null item": '{"items": [null]}',
        "none": '{"items": []}',
        "two": f'{{"items": [{good}, {good}]}}',
        "junk behind": f'{{"items": [{good}]}} junk',
        "second object": f'{{"items": [{good}]}}, {{}}',
        "cut off": '{"items": [{"address"',
        "array": f'[{{"items": [{good}]}}]',
        "items is text": '{"items": "none"}',
        "items is null": '{"items": null}',
        "null": None,
    }
    rows = [(query, dt.datetime(2026, 1, 1), body) for query, body in bodies.items()]
    table = spark.createDataFrame(rows, "query string, fetched_at timestamp, body string")
    got = {r.place_key: (r.outcome, r.countryCode, r.lat, r.lon)
           for r in places.place_outcomes(table).collect()}
    assert got == {
        "one": ("resolved", "PER", -12.5, -77.0),
        "text address": ("resolved", None, 1.5, None),
        "null item": ("resolved", None, None, None),
        "none": ("not_found", None, None, None),
        "two": ("ambiguous", None, None, None),
    }
