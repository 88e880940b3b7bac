"""Reference SQL (DuckDB) for the stream jobs whose final results are exact."""

from tidings.plans.topic_sql import INDEX_DOCUMENTS
from tidings.plans.sql_common import (
    GEO, TERM_WORDS, TRACKED_DISTINCT, VALID, place_key_sql, place_sql, tag_sql, tracked_sql,
    utc_day, words_sql)

BACKFILL_RECORDS = f"""WITH {VALID}, {TRACKED_DISTINCT}, {GEO},
t AS (SELECT p.*, {tag_sql('p.text')} AS tag,
             {place_key_sql(place_sql('p."user".location'))} AS place_key
      FROM tposts p)
SELECT {utc_day('t.created_at')} AS day, t.id, t.tag, t.text AS tweet, t.lang AS language,
       t.created_at AS created, g.countryCode, g.countryName, g.lat, g.lon
FROM t LEFT JOIN gazetteer g ON g.place_key = t.place_key"""

MINUTE_KEYWORD_COUNTS = f"""WITH {VALID}, {TERM_WORDS}
SELECT time_bucket(INTERVAL 1 MINUTE, timezone('UTC', created_at)) AS window_start,
       {tag_sql('text')} AS tag, count(*) AS posts
FROM valid WHERE created_at IS NOT NULL AND {tracked_sql(words_sql('text'))}
GROUP BY 1, 2"""

SLIDING_HASHTAG_COUNTS = f"""WITH {VALID},
rows_ AS (SELECT row_number() OVER () AS rid, timezone('UTC', created_at) AS ts, text
          FROM valid WHERE created_at IS NOT NULL),
keys AS (SELECT DISTINCT rid, ts, lower(unnest(regexp_extract_all(text, '#([\\p{{L}}\\p{{N}}_]+)', 1))) AS k
         FROM rows_),
w AS (SELECT k, time_bucket(INTERVAL 10 MINUTE, ts) - INTERVAL 10 MINUTE * s AS window_start
      FROM keys, range(6) AS r(s))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, k AS hashtag_key,
       count(*) AS posts
FROM w GROUP BY 1, 2, 3"""

# The 20 best documents of the search index for each tracked term.
SEARCH_RESULTS = f"""WITH docs AS ({INDEX_DOCUMENTS}),
doc_words AS (SELECT id, {words_sql("coalesce(tweet, '')")} AS ws FROM docs WHERE id IS NOT NULL),
totals AS (SELECT count(*) AS docs, avg(len(ws)) AS mean FROM doc_words),
found AS (SELECT id, len(ws) AS length, unnest(ws) AS word FROM doc_words),
times AS (SELECT *, count(*) OVER (PARTITION BY word) AS n
          FROM (SELECT word, id, length, count(*) AS f FROM found GROUP BY ALL)),
wanted AS (SELECT DISTINCT pos, term, unnest({words_sql('term')}) AS word FROM track_terms),
scored AS (SELECT pos, term, id, round(sum(ln(1 + (docs - n + 0.5) / (n + 0.5)) * 2.2 * f
                                           / (f + 1.2 * (0.25 + 0.75 * length / mean))), 6) AS score
           FROM wanted JOIN times USING (word), totals GROUP BY ALL)
SELECT pos, term, row_number() OVER (PARTITION BY pos, term ORDER BY score DESC, id) AS rank, id, score
FROM scored QUALIFY rank <= 20"""
