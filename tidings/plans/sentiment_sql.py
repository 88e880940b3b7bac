"""Reference SQL (DuckDB) for the sentiment jobs."""

from tidings.plans.sql_common import (
    ANALYZED, DISTINCT, LEXICON, VALID, class_sql, sentences_sql, utc_day, words_sql)

SENTENCES = f"""WITH {VALID}, {DISTINCT},
s AS (SELECT id, unnest({sentences_sql("replace(text, '.', '')")}) AS sentence,
             generate_subscripts({sentences_sql("replace(text, '.', '')")}, 1) AS sentence_no
      FROM dposts)
SELECT id, CAST(sentence_no AS INTEGER) AS sentence_no, sentence,
       {words_sql('sentence')} AS words FROM s"""

SENTENCE_SCORES = f"""WITH {VALID}, {DISTINCT}, {LEXICON},
s AS (SELECT id, unnest({sentences_sql("replace(text, '.', '')")}) AS sentence,
             generate_subscripts({sentences_sql("replace(text, '.', '')")}, 1) AS sentence_no
      FROM dposts),
sc AS (SELECT s.id, s.sentence_no,
              coalesce((SELECT sum(lex.weight) FROM (SELECT unnest({words_sql('s.sentence')}) AS w) x
                        JOIN lex ON lex.word = x.w), 0) AS score
       FROM s)
SELECT id, CAST(sentence_no AS INTEGER) AS sentence_no, CAST(score AS INTEGER) AS score,
       {class_sql('score')} AS class FROM sc"""

ANALYZED_POSTS = f"WITH {ANALYZED} SELECT * FROM analyzed"

KEYWORD_COUNTRY_SENTIMENT = f"""WITH {ANALYZED}
SELECT tag, countryName, sentiment, count(*) AS posts FROM analyzed GROUP BY 1, 2, 3"""

SENTIMENT_BY_DIMENSION = f"""WITH {ANALYZED}
SELECT 'tag' AS dimension, tag AS value, sentiment, count(*) AS posts FROM analyzed GROUP BY 2, 3
UNION ALL SELECT 'country', countryName, sentiment, count(*) FROM analyzed GROUP BY 2, 3
UNION ALL SELECT 'language', language, sentiment, count(*) FROM analyzed GROUP BY 2, 3
UNION ALL SELECT 'location', location, sentiment, count(*) FROM analyzed GROUP BY 2, 3"""

HOURLY_SENTIMENT = f"""WITH {ANALYZED}
SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', created)) AS window_start,
       time_bucket(INTERVAL 1 HOUR, timezone('UTC', created)) + INTERVAL 1 HOUR AS window_end,
       sentiment, count(*) AS posts
FROM analyzed WHERE created IS NOT NULL GROUP BY 1, 2, 3"""

DAILY_SENTIMENT_SHARE = f"""WITH {ANALYZED},
g AS (SELECT {utc_day('created')} AS day, tag, sentiment, count(*) AS posts
      FROM analyzed WHERE sentiment IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, posts / sum(posts) OVER (PARTITION BY day, tag) AS share FROM g"""

WEEKLY_SCORE = f"""WITH {ANALYZED},
d AS (SELECT tag, {utc_day('created')} AS day, count(*) AS n, sum(score) AS s
      FROM analyzed WHERE score IS NOT NULL AND created IS NOT NULL GROUP BY 1, 2)
SELECT a.tag, a.day, sum(b.n) AS posts_7d, sum(b.s) / sum(b.n) AS mean_score_7d
FROM d a JOIN d b ON a.tag IS NOT DISTINCT FROM b.tag AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY 1, 2"""

AUTHOR_PROFILES = f"""WITH {ANALYZED}
SELECT screen_name, count(*) AS posts,
       count(*) FILTER (WHERE sentiment IN ('Negative', 'Very negative')) AS negative,
       count(*) FILTER (WHERE sentiment = 'Neutral') AS neutral,
       count(*) FILTER (WHERE sentiment IN ('Positive', 'Very positive')) AS positive,
       avg(score) AS mean_score, min(created) AS first_post, max(created) AS last_post
FROM analyzed GROUP BY screen_name"""

MAP_CELLS = f"""WITH {ANALYZED}
SELECT CAST(floor(lat) AS INTEGER) AS lat_cell, CAST(floor(lon) AS INTEGER) AS lon_cell,
       sentiment, count(*) AS posts
FROM analyzed WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2, 3"""

LABEL_AGREEMENT = f"""WITH {LEXICON},
c AS (SELECT text, CASE WHEN regexp_matches(sentiment_vader, '^-?[0-9]+$')
                        THEN TRY_CAST(sentiment_vader AS INTEGER) END AS label
      FROM labelled_posts),
k AS (SELECT row_number() OVER () AS rid, * FROM c WHERE text IS NOT NULL AND label IS NOT NULL),
l AS (SELECT rid, label, {sentences_sql("replace(text, '.', '')")}[-1] AS s FROM k),
sc AS (SELECT rid, label, CASE WHEN s IS NULL THEN NULL ELSE coalesce((
          SELECT sum(lex.weight) FROM (SELECT unnest({words_sql('s')}) AS w) x
          JOIN lex ON lex.word = x.w), 0) END AS score FROM l)
SELECT label, CAST(sign(score) AS INTEGER) AS predicted, count(*) AS rows FROM sc GROUP BY 1, 2"""

KEYWORD_DAILY = f"""WITH {ANALYZED}
SELECT {utc_day('created')} AS day, tag, count(*) AS posts,
       count(*) FILTER (WHERE sentiment IN ('Negative', 'Very negative')) AS negative,
       count(*) FILTER (WHERE sentiment = 'Neutral') AS neutral,
       count(*) FILTER (WHERE sentiment IN ('Positive', 'Very positive')) AS positive,
       avg(score) AS mean_score
FROM analyzed WHERE created IS NOT NULL GROUP BY 1, 2"""

HOUR_OF_DAY = f"""WITH {ANALYZED},
g AS (SELECT CAST(hour(timezone('UTC', created)) AS INTEGER) AS hour, sentiment, count(*) AS posts
      FROM analyzed WHERE created IS NOT NULL GROUP BY 1, 2)
SELECT hour, sentiment, posts, posts / sum(posts) OVER (PARTITION BY hour) AS share FROM g"""

HASHTAG_SENTIMENT = f"""WITH {ANALYZED},
h AS (SELECT DISTINCT id, sentiment,
             lower(unnest(regexp_extract_all(tweet, '#([\\p{{L}}\\p{{N}}_]+)', 1))) AS hashtag_key
      FROM analyzed),
g AS (SELECT hashtag_key, sentiment, count(*) AS posts FROM h GROUP BY 1, 2)
SELECT hashtag_key, sentiment, posts, posts / sum(posts) OVER (PARTITION BY hashtag_key) AS share
FROM g"""
