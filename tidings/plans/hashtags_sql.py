"""Reference SQL (DuckDB) for the hashtag jobs."""

from tidings.plans.sql_common import DISTINCT, VALID, utc_day

TAG = r"#([\p{L}\p{N}_]+)"

OCCURRENCES = f"""WITH {VALID}, {DISTINCT},
h AS (SELECT id, unnest(regexp_extract_all(text, '{TAG}', 1)) AS hashtag,
             generate_subscripts(regexp_extract_all(text, '{TAG}', 1), 1) AS pos FROM dposts)
SELECT id, CAST(pos AS INTEGER) AS pos, hashtag, lower(hashtag) AS hashtag_key FROM h"""

_DAILY = f"""{VALID}, {DISTINCT},
h AS (SELECT DISTINCT id, {utc_day('created_at')} AS day,
             lower(unnest(regexp_extract_all(text, '{TAG}', 1))) AS hashtag_key FROM dposts),
daily AS (SELECT day, hashtag_key, count(*) AS posts FROM h GROUP BY 1, 2)"""

DAILY_TOP = f"""WITH {_DAILY},
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY posts DESC, hashtag_key) AS rank
      FROM daily)
SELECT day, CAST(rank AS INTEGER) AS rank, hashtag_key, posts FROM r WHERE rank <= 10"""

PAIRS = f"""WITH {VALID}, {DISTINCT},
h AS (SELECT DISTINCT id, lower(unnest(regexp_extract_all(text, '{TAG}', 1))) AS k FROM dposts)
SELECT a.k AS tag_a, b.k AS tag_b, count(*) AS posts
FROM h a JOIN h b ON a.id = b.id AND a.k < b.k GROUP BY 1, 2"""

TRENDING = f"""WITH {_DAILY},
t AS (SELECT a.day, a.hashtag_key, a.posts AS today,
             coalesce((SELECT sum(b.posts) FROM daily b WHERE b.hashtag_key = a.hashtag_key
                       AND b.day BETWEEN a.day - 7 AND a.day - 1), 0) AS prev_7d
      FROM daily a WHERE a.posts >= 5 AND a.day IS NOT NULL)
SELECT day, hashtag_key, today, CAST(prev_7d AS BIGINT) AS prev_7d,
       today / (prev_7d / 7.0 + 1.0) AS ratio
FROM t WHERE today / (prev_7d / 7.0 + 1.0) >= 2"""
