"""Reference SQL (DuckDB) for the topic jobs."""

from tidings.plans.sql_common import (
    LEXICON, class_sql, geo_point_sql, sentences_sql, utc_day, words_sql)

PARTITION_PROGRESS = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS gaps,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM topic_messages GROUP BY 1, 2"""

# JSON types a known wire field may have; anything else makes a message malformed.
_STRINGS = ["tag", "sentiment", "tweet", "language", "countryCode", "countryName",
            "created", "timeStamp"]


def _wrong_type(field: str, allowed: str) -> str:
    return f"coalesce(json_type(txt, '$.{field}') NOT IN ({allowed}), false)"


_TYPE_ERRORS = " OR ".join(
    [_wrong_type("id", "'BIGINT', 'UBIGINT', 'NULL'")]
    + [_wrong_type(f, "'DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'") for f in ("lat", "lon")]
    + [_wrong_type(f, "'VARCHAR', 'NULL'") for f in _STRINGS])


def _wire_date(field: str) -> str:
    text = (f"trim(regexp_replace(regexp_replace(json_extract_string(txt, '$.{field}'), "
            f"'[\\x{{00A0}}\\x{{2007}}\\x{{202F}}]', ' ', 'g'), '(\\d{{4}}),', '\\1'))")
    return (f"coalesce(try_strptime({text}, '%b %d, %Y %I:%M:%S %p'), "
            f"CASE WHEN regexp_matches({text}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}') "
            f"THEN timezone('UTC', try_cast({text} AS TIMESTAMPTZ)) END)")


DECODED = f"""
msgs AS (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt
         FROM topic_messages),
classified AS (
  SELECT *, CASE WHEN txt IS NULL THEN 'not_utf8'
                 WHEN NOT json_valid(txt) OR json_type(txt) <> 'OBJECT' OR {_TYPE_ERRORS}
                   THEN 'malformed'
                 WHEN json_extract_string(txt, '$.tweet') IS NULL THEN 'no_tweet' END AS reason
  FROM msgs),
decoded AS (
  SELECT topic, "partition", "offset", "timestamp" AS appended_at, value,
         reason IS NOT NULL AS rejected, reason,
         CASE WHEN reason IS NULL THEN CAST(json_extract(txt, '$.id') AS BIGINT) END AS id,
         CASE WHEN reason IS NULL THEN json_extract_string(txt, '$.tag') END AS tag,
         CASE WHEN reason IS NULL THEN json_extract_string(txt, '$.sentiment') END AS sentiment,
         CASE WHEN reason IS NULL THEN json_extract_string(txt, '$.tweet') END AS tweet,
         CASE WHEN reason IS NULL THEN {_wire_date('timeStamp')} END AS "timeStamp",
         CASE WHEN reason IS NULL THEN CAST(json_extract(txt, '$.lat') AS DOUBLE) END AS lat,
         CASE WHEN reason IS NULL THEN CAST(json_extract(txt, '$.lon') AS DOUBLE) END AS lon,
         CASE WHEN reason IS NULL THEN json_extract_string(txt, '$.language') END AS language,
         CASE WHEN reason IS NULL THEN {_wire_date('created')} END AS created,
         CASE WHEN reason IS NULL THEN json_extract_string(txt, '$.countryCode') END AS countryCode,
         CASE WHEN reason IS NULL THEN json_extract_string(txt, '$.countryName') END AS countryName
  FROM classified)"""

DECODED_MESSAGES = f"""WITH {DECODED}
SELECT "partition", "offset", rejected, reason, id, tag, sentiment, tweet, "timeStamp", lat, lon,
       language, created, countryCode, countryName FROM decoded"""

DAILY_REJECTS = f"""WITH {DECODED},
g AS (SELECT {utc_day('appended_at')} AS day, reason, count(*) AS messages FROM decoded GROUP BY 1, 2)
SELECT day, reason, messages, messages / sum(messages) OVER (PARTITION BY day) AS share
FROM g QUALIFY reason IS NOT NULL"""

COMPACTED = f"""WITH {DECODED}
SELECT id, "partition", "offset", appended_at AS "timestamp", value FROM decoded
WHERE NOT rejected AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY appended_at DESC, "partition" DESC,
                                                   "offset" DESC) = 1"""

LATENESS = f"""WITH {DECODED},
l AS (SELECT {utc_day("timezone('UTC', created)")} AS day,
             (epoch_us(appended_at) - epoch_us(timezone('UTC', created))) / 1e6 AS lag
      FROM decoded WHERE NOT rejected AND created IS NOT NULL)
SELECT day, count(*) AS messages, count(*) FILTER (WHERE lag > 600) AS late,
       max(lag) AS max_lag_seconds, avg(lag) AS mean_lag_seconds FROM l GROUP BY day"""

# Index documents: accepted messages with last-sentence sentiment (else the
# incoming one) and geo point; one per id (latest message) plus id-less ones.
_DOCUMENTS = f"""{DECODED}, {LEXICON},
acc AS (SELECT *, replace(tweet, '.', '') AS clean FROM decoded WHERE NOT rejected),
last_s AS (SELECT "partition", "offset", {sentences_sql('clean')}[-1] AS s FROM acc),
scored AS (
  SELECT l."partition", l."offset",
         CASE WHEN l.s IS NULL THEN NULL ELSE coalesce((
           SELECT sum(lex.weight) FROM (SELECT unnest({words_sql('l.s')}) AS w) x
           JOIN lex ON lex.word = x.w), 0) END AS raw_score
  FROM last_s l),
docs AS (
  SELECT a.id, a.tag, coalesce({class_sql('s.raw_score')}, a.sentiment) AS sentiment,
         a.clean AS tweet, a.lat, a.lon,
         {geo_point_sql('a.lat', 'a.lon')} AS location, a.language,
         a.created, a.countryCode, a.countryName, a.appended_at, a."partition", a."offset"
  FROM acc a JOIN scored s ON s."partition" = a."partition" AND s."offset" = a."offset")"""

INDEX_DOCUMENTS = f"""WITH {_DOCUMENTS}
SELECT id, tag, sentiment, tweet, lat, lon, location, language, created, countryCode, countryName
FROM docs
QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY appended_at DESC,
                                          "partition" DESC, "offset" DESC) = 1"""

COUNTRY_SENTIMENT = f"""WITH {_DOCUMENTS}
SELECT countryCode, sentiment, count(*) AS messages FROM docs GROUP BY 1, 2"""

