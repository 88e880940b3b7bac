"""Shared DuckDB fragments for the reference SQL of the jobs.

The reference SQL states what a job returns over the landed tables
(registered as views under their names); tests compare each job with it.
"""

# Unicode white space, as one regular-expression character class.
WS = r"[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
WORD = r"[\p{L}\p{N}_]+"

VALID = "valid AS (SELECT * FROM raw_posts WHERE id IS NOT NULL AND text IS NOT NULL)"
DISTINCT = ("dposts AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY id "
            "ORDER BY created_at NULLS FIRST, md5(text) NULLS FIRST, lang NULLS FIRST, "
            "\"user\".screen_name NULLS FIRST, \"user\".location NULLS FIRST) = 1)")


def place_sql(location: str) -> str:
    return f"string_split(regexp_replace({location}, ',+$', ''), ',')[-1]"


def place_key_sql(place: str) -> str:
    return (f"CASE WHEN {place} IS NULL OR regexp_matches({place}, '^{WS}*$') THEN NULL "
            f"ELSE lower(regexp_replace({place}, '^{WS}+|{WS}+$', '', 'g')) END")


def words_sql(text: str) -> str:
    return f"regexp_extract_all(lower({text}), '{WORD}')"


def utc_day(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def tag_sql(text: str) -> str:
    return (f"(SELECT t.term FROM track_terms t WHERE t.term IS NOT NULL AND "
            f"contains(lower({text}), lower(t.term)) ORDER BY t.pos DESC LIMIT 1)")


# Term words: each term trimmed, lower-cased and split on white space.
TERM_WORDS = ("term_words AS (SELECT pos, list_filter(string_split_regex(lower(trim(term)), "
              f"'{WS}+'), lambda x: x <> '') AS tw FROM track_terms WHERE term IS NOT NULL)")


def tracked_sql(words: str) -> str:
    return (f"EXISTS (SELECT 1 FROM term_words WHERE len(tw) > 0 AND "
            f"list_has_all({words}, tw))")


# Answers of the geocoder and the resolution of each place key.
GEO = f"""
answers AS (
  SELECT {place_key_sql('query')} AS place_key, fetched_at, body
  FROM geocode_responses
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.items') = 'ARRAY'),
latest AS (
  SELECT * FROM answers WHERE place_key IS NOT NULL
  QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY place_key)),
outcomes AS (
  SELECT place_key,
         count(DISTINCT body) AS bodies,
         max(json_array_length(body, '$.items')) AS candidates,
         any_value(body) AS body
  FROM latest GROUP BY place_key),
resolution AS (
  SELECT place_key,
         CASE WHEN bodies > 1 THEN 'ambiguous' WHEN candidates = 0 THEN 'not_found'
              WHEN candidates = 1 THEN 'resolved' ELSE 'ambiguous' END AS outcome,
         candidates, body
  FROM outcomes),
gazetteer AS (
  SELECT place_key,
         json_extract_string(body, '$.items[0].address.countryCode') AS countryCode,
         json_extract_string(body, '$.items[0].address.countryName') AS countryName,
         TRY_CAST(json_extract_string(body, '$.items[0].position.lat') AS DOUBLE) AS lat,
         TRY_CAST(json_extract_string(body, '$.items[0].position.lng') AS DOUBLE) AS lon
  FROM resolution WHERE outcome = 'resolved')"""

# Sentences: pieces ending after each run of '!'/'?', blank pieces dropped.
SENTENCE = r"[^!?]*[!?]+|[^!?]+"


def sentences_sql(text: str) -> str:
    return (f"list_filter(regexp_extract_all({text}, '{SENTENCE}'), "
            f"lambda s: NOT regexp_matches(s, '^{WS}*$'))")


LEXICON = """lex AS (SELECT lower(trim(word)) AS word, max(weight) AS weight FROM lexicon
  WHERE weight IS NOT NULL AND lower(trim(word)) <> '' GROUP BY 1)"""


def java_double_sql(x: str) -> str:
    """A double as Java prints it, for the magnitudes of coordinates: plain from
    1e-3 up, ``d.dddE-n`` below."""
    t = f"CAST({x} AS VARCHAR)"
    small = (f"regexp_extract({t}, '^(-?)', 1) || substr(regexp_extract({t}, '^-?0\\.0*(\\d+)$', 1), 1, 1)"
             f" || '.' || coalesce(nullif(substr(regexp_extract({t}, '^-?0\\.0*(\\d+)$', 1), 2), ''), '0')"
             f" || 'E-' || CAST(length(regexp_extract({t}, '^-?0\\.(0*)', 1)) + 1 AS VARCHAR)")
    sci = (f"regexp_extract({t}, '^(-?\\d)', 1) || '.' || "
           f"coalesce(nullif(regexp_extract({t}, '\\.(\\d+)e', 1), ''), '0') || 'E' || "
           f"CAST(CAST(regexp_extract({t}, 'e([+-]?\\d+)$', 1) AS INTEGER) AS VARCHAR)")
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN regexp_matches({t}, '^-?0\\.000') THEN {small} "
            f"WHEN contains({t}, 'e') THEN {sci} ELSE {t} END")


def geo_point_sql(lat: str, lon: str) -> str:
    return f"{java_double_sql(lat)} || ',' || {java_double_sql(lon)}"


def class_sql(score: str) -> str:
    return (f"CASE WHEN {score} IS NULL THEN NULL WHEN {score} <= -2 THEN 'Very negative' "
            f"WHEN {score} = -1 THEN 'Negative' WHEN {score} = 0 THEN 'Neutral' "
            f"WHEN {score} = 1 THEN 'Positive' ELSE 'Very positive' END")


def clamp_sql(score: str) -> str:
    return f"CASE WHEN {score} < -2 THEN -2 WHEN {score} > 2 THEN 2 ELSE {score} END"


# Analyzed posts: distinct tracked posts with tag, geography and last-sentence sentiment.
# Distinct tracked posts: tracked rows first, then the smallest copy per id.
TRACKED_DISTINCT = f"""{TERM_WORDS},
tvalid AS (SELECT * FROM valid WHERE {tracked_sql(words_sql('text'))}),
tposts AS (SELECT * FROM tvalid QUALIFY row_number() OVER (PARTITION BY id
  ORDER BY created_at NULLS FIRST, md5(text) NULLS FIRST, lang NULLS FIRST,
  "user".screen_name NULLS FIRST, "user".location NULLS FIRST) = 1)"""

ANALYZED = f"""
{VALID}, {TRACKED_DISTINCT}, {GEO}, {LEXICON},
tracked AS (
  SELECT p.*, {tag_sql('p.text')} AS tag,
         replace(p.text, '.', '') AS tweet,
         {place_key_sql(place_sql('p."user".location'))} AS place_key
  FROM tposts p),
last_s AS (SELECT id, {sentences_sql('tweet')}[-1] AS s FROM tracked),
sw AS (SELECT id, unnest({words_sql('s')}) AS w FROM last_s WHERE s IS NOT NULL),
scores AS (
  SELECT l.id, CASE WHEN l.s IS NULL THEN NULL
                    ELSE coalesce((SELECT sum(lex.weight) FROM sw JOIN lex ON sw.w = lex.word
                                   WHERE sw.id = l.id), 0) END AS raw_score
  FROM last_s l),
analyzed AS (
  SELECT t.id, t.tag, t.tweet, {class_sql('s.raw_score')} AS sentiment,
         CAST({clamp_sql('s.raw_score')} AS INTEGER) AS score,
         g.countryCode, g.countryName, g.lat, g.lon,
         {geo_point_sql('g.lat', 'g.lon')} AS location,
         t.lang AS language, t.created_at AS created, t."user".screen_name AS screen_name
  FROM tracked t JOIN scores s ON s.id = t.id LEFT JOIN gazetteer g ON g.place_key = t.place_key)"""
