"""Reference SQL (DuckDB) for the place jobs."""

from tidings.plans.sql_common import (
    DISTINCT, GEO, VALID, place_key_sql, place_sql, utc_day)

GAZETTEER = f"WITH {GEO} SELECT * FROM gazetteer"

POST_GEOGRAPHY = f"""WITH {VALID}, {GEO},
k AS (SELECT id, {place_key_sql(place_sql('"user".location'))} AS place_key FROM valid)
SELECT k.id, k.place_key, g.countryCode, g.countryName, g.lat, g.lon
FROM k LEFT JOIN gazetteer g ON g.place_key = k.place_key"""

_OUTCOMES = f"""{VALID}, {DISTINCT}, {GEO},
k AS (SELECT id, "user".screen_name AS screen_name, created_at,
             {place_key_sql(place_sql('"user".location'))} AS place_key FROM dposts),
o AS (SELECT k.*, CASE WHEN k.place_key IS NULL THEN 'no_place'
                       ELSE coalesce(r.outcome, 'not_fetched') END AS outcome
      FROM k LEFT JOIN resolution r ON r.place_key = k.place_key)"""

COVERAGE = f"""WITH {_OUTCOMES}
SELECT outcome, count(*) AS posts, count(DISTINCT screen_name) AS authors,
       count(*) / (SELECT count(*) FROM o) AS share
FROM o GROUP BY outcome"""

UNRESOLVED = f"""WITH {_OUTCOMES}
SELECT place_key, outcome, count(*) AS posts, count(DISTINCT screen_name) AS authors,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM o WHERE outcome IN ('ambiguous', 'not_found', 'not_fetched') GROUP BY 1, 2"""

AMBIGUOUS = f"""WITH {VALID}, {DISTINCT}, {GEO},
k AS (SELECT id, {place_key_sql(place_sql('"user".location'))} AS place_key FROM dposts),
codes AS (
  SELECT place_key, list_sort(list_distinct(list(code))) AS country_codes FROM (
    SELECT l.place_key,
           json_extract_string(l.body, '$.items[' || i || '].address.countryCode') AS code
    FROM latest l, range(CAST(json_array_length(l.body, '$.items') AS BIGINT)) AS t(i))
  WHERE code IS NOT NULL GROUP BY place_key)
SELECT r.place_key, CAST(r.candidates AS INTEGER) AS candidates,
       coalesce(c.country_codes, []) AS country_codes,
       (SELECT count(*) FROM k WHERE k.place_key = r.place_key) AS posts
FROM resolution r LEFT JOIN codes c ON c.place_key = r.place_key
WHERE r.outcome = 'ambiguous'"""

TOP_RESOLVED = f"""WITH {VALID}, {DISTINCT}, {GEO},
k AS (SELECT id, {place_key_sql(place_sql('"user".location'))} AS place_key FROM dposts),
c AS (SELECT g.place_key, g.countryCode, g.countryName, count(*) AS posts
      FROM k JOIN gazetteer g ON g.place_key = k.place_key GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (ORDER BY posts DESC, place_key) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, place_key, countryCode, countryName, posts
FROM r WHERE rank <= 20"""

COUNTRY_DAYS = f"""WITH {VALID}, {DISTINCT}, {GEO},
k AS (SELECT id, created_at, "user".screen_name AS screen_name,
             {place_key_sql(place_sql('"user".location'))} AS place_key FROM dposts)
SELECT {utc_day('k.created_at')} AS day, g.countryCode, count(*) AS posts,
       count(DISTINCT k.screen_name) AS authors
FROM k LEFT JOIN gazetteer g ON g.place_key = k.place_key GROUP BY 1, 2"""
