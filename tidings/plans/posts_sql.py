"""Reference SQL (DuckDB) for the post jobs."""

from tidings.plans.sql_common import (
    DISTINCT, TERM_WORDS, VALID, WS, place_key_sql, place_sql, tag_sql, tracked_sql, utc_day,
    words_sql)

VALID_POSTS = f"WITH {VALID} SELECT * FROM valid"

TRACKED_POSTS = f"""WITH {VALID}, {TERM_WORDS}
SELECT id, text FROM valid WHERE {tracked_sql(words_sql('text'))}"""

KEYWORD_TAGS = f"WITH {VALID} SELECT id, {tag_sql('text')} AS tag FROM valid"

PLACE_QUERIES = f"""WITH {VALID}, q AS (SELECT id, {place_sql('"user".location')} AS place FROM valid)
SELECT id, place, {place_key_sql('place')} AS place_key FROM q"""

DUPLICATE_IDS = """
SELECT id, count(*) AS copies,
       count(DISTINCT (text, lang, created_at, "user", entities)) = 1 AS identical,
       min(created_at) AS first_created
FROM raw_posts WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2"""

LENGTH_STATS = f"""WITH {VALID}, {DISTINCT}
SELECT lang, count(*) AS posts, CAST(min(length(text)) AS INTEGER) AS min_len,
       CAST(max(length(text)) AS INTEGER) AS max_len, avg(length(text)) AS avg_len,
       count(*) FILTER (WHERE length(text) > 280) AS over_280,
       count(*) FILTER (WHERE regexp_matches(text, '^{WS}*$')) AS blank
FROM dposts GROUP BY lang"""

LANGUAGE_SHARES = f"""WITH {VALID}, {DISTINCT},
g AS (SELECT {utc_day('created_at')} AS day, lang, count(*) AS posts FROM dposts GROUP BY 1, 2)
SELECT day, lang, posts, posts / sum(posts) OVER (PARTITION BY day) AS share FROM g"""

TOP_AUTHORS = f"""WITH {VALID}, {DISTINCT},
a AS (SELECT "user".screen_name AS screen_name, count(*) AS posts,
             CAST(count(DISTINCT {utc_day('created_at')}) AS INTEGER) AS days_active
      FROM dposts WHERE "user".screen_name IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY posts DESC, screen_name ASC) AS rank FROM a)
SELECT CAST(rank AS INTEGER) AS rank, screen_name, posts,
       posts / (SELECT count(*) FROM dposts) AS share, days_active
FROM r WHERE rank <= 50"""

TERM_PAIRS = f"""WITH {VALID}, {DISTINCT},
m AS (SELECT p.id, t.pos FROM dposts p JOIN track_terms t
      ON t.term IS NOT NULL AND contains(lower(p.text), lower(t.term)))
SELECT a.pos AS pos_a, b.pos AS pos_b, count(DISTINCT a.id) AS posts
FROM m a JOIN m b ON a.id = b.id AND a.pos < b.pos GROUP BY 1, 2"""

DAILY_DISTINCT_POSTS = f"""WITH {VALID}, {DISTINCT}
SELECT {utc_day('created_at')} AS day, id, text, lang, created_at, "user", entities FROM dposts"""
