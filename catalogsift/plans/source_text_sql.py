"""DuckDB reference queries for the jobs in `source_text`."""

from catalogsift.plans.common_sql import (
    DEAD_LOCK,
    OBJECTS,
    TEXT_HITS,
    holds,
    keywords,
    searched,
    texts,
)

DEFINITIONS_REASSEMBLE = """
SELECT db, object_id, count(*) AS fragments,
       min(seq) = 1 AND max(seq) = count(*) AND count(text) = count(*) AS complete,
       length(string_agg(text, '' ORDER BY seq)) AS chars,
       sha256(string_agg(text, '' ORDER BY seq)) AS text_sha256
FROM (SELECT DISTINCT * FROM catalog_definitions) GROUP BY db, object_id"""

SEARCH_ACROSS_FRAGMENTS = f"""
WITH {keywords("dead", "deadlock", "key_word", "lock")}, {searched()}, {texts()}, {TEXT_HITS}
SELECT db, object_id, keyword, fragments IS NULL AS cut_only
FROM texts JOIN searched USING (db) JOIN keywords ON {holds("lower(text)")}
LEFT JOIN text_hits USING (db, object_id, keyword)"""

HIT_LINES = rf"""
WITH {DEAD_LOCK}, {texts()},
lines AS (
    SELECT db, object_id, generate_subscripts(parts, 1)::INT AS line_no,
           regexp_replace(unnest(parts), '\r\z', '') AS line_text
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM texts))
SELECT db, object_id, line_no, keyword, strpos(lower(line_text), keyword)::INT AS first_at,
       (len(string_split(lower(line_text), keyword)) - 1)::INT AS occurrences, line_text
FROM lines JOIN keywords ON contains(lower(line_text), keyword)"""

TOP_OBJECTS_BY_OCCURRENCES = f"""
WITH {keywords("cursor", "dead", "lock", "nolock")}, {texts()},
counted AS (
    SELECT db, keyword, object_id, len(string_split(lower(text), keyword)) - 1 AS occurrences
    FROM texts JOIN keywords ON contains(lower(text), keyword))
SELECT db, keyword,
       row_number() OVER (PARTITION BY db, keyword ORDER BY occurrences DESC, object_id)::INT
           AS place,
       object_id, occurrences
FROM counted QUALIFY place <= 10"""

SEARCH_WHOLE_WORDS = rf"""
WITH {keywords("dead", "lock", "log")}, {texts()},
words AS (
    SELECT db, object_id, unnest(regexp_extract_all(lower(text), '[\pL\p{{Nd}}]+')) AS word
    FROM texts)
SELECT db, object_id, keyword, count(*) FILTER (word = keyword) AS whole,
       sum(len(string_split(word, keyword)) - 1)::BIGINT - whole AS embedded
FROM words JOIN keywords ON contains(word, keyword)
GROUP BY db, object_id, keyword HAVING whole > 0"""

SEARCH_CODE_COMMENTS_STRINGS = rf"""
WITH {DEAD_LOCK}, {texts()},
stretches AS (
    SELECT db, object_id, unnest(regexp_extract_all(
        lower(text), '(?s)--[^\n]*|/\*.*?(\*/|\z)|''[^'']*''?|[^-/'']+')) AS stretch
    FROM texts),
counted AS (
    SELECT db, object_id, keyword, len(string_split(stretch, keyword)) - 1 AS n,
           stretch[1] AS opener
    FROM stretches JOIN keywords ON contains(stretch, keyword))
SELECT db, object_id, keyword,
       sum(if(opener IN ('-', '/', ''''), 0, n))::BIGINT AS in_code,
       sum(if(opener IN ('-', '/'), n, 0))::BIGINT AS in_comments,
       sum(if(opener = '''', n, 0))::BIGINT AS in_strings
FROM counted GROUP BY ALL"""

SEARCH_NEARBY_KEYWORDS = f"""
WITH {texts()},
chars AS (
    SELECT db, object_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS letter
    FROM (SELECT *, string_split(lower(text), '') AS parts FROM texts WHERE text ILIKE '%dead%')),
found AS (
    SELECT db, object_id, place,
           letter || lead(letter, 1) OVER w || lead(letter, 2) OVER w || lead(letter, 3) OVER w
               AS word
    FROM chars WINDOW w AS (PARTITION BY db, object_id ORDER BY place)
    QUALIFY word IN ('dead', 'lock'))
SELECT db, object_id, count(*) AS near_pairs, min(abs(a.place - b.place) - 4)::INT AS min_gap
FROM found a JOIN found b USING (db, object_id)
WHERE a.word = 'dead' AND b.word = 'lock' AND abs(a.place - b.place) - 4 <= 80
GROUP BY ALL"""

SEARCH_RELEVANCE_SCORES = rf"""
WITH {texts()},
tokens AS (
    SELECT db, object_id, unnest(regexp_extract_all(lower(text), '\pL+')) AS word FROM texts),
lengths AS (
    SELECT db, object_id, count(*) AS words, count(*) OVER () AS total,
           avg(count(*)) OVER () AS mean
    FROM tokens GROUP BY db, object_id),
uses AS (
    SELECT db, object_id, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM tokens WHERE word IN ('deadlock', 'invoice', 'lock') GROUP BY db, object_id, word)
SELECT db, object_id, count(*)::INT AS terms, words,
       sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f
           / (f + 1.2 * (0.25 + 0.75 * words / mean))) AS score
FROM uses JOIN lengths USING (db, object_id) GROUP BY db, object_id, words"""

WORD_INDEX_BUILD = rf"""
WITH {texts()}
SELECT word, count(DISTINCT db) AS db_count, count(DISTINCT (db, object_id)) AS objects,
       count(*) AS occurrences
FROM (SELECT db, object_id, unnest(regexp_extract_all(lower(text), '[\pL\p{{Nd}}_]+')) AS word
      FROM texts)
GROUP BY word"""

SAME_NAME_DRIFT = f"""
WITH {texts()}, {OBJECTS}
SELECT db, object_id, lower(object_name) AS name_key, count(*) OVER same_name AS copies,
       count(DISTINCT text) OVER same_name AS versions,
       count(*) OVER (PARTITION BY lower(object_name), text) AS same_text,
       if(contains(lower(text), 'dead'), 1, NULL)::SMALLINT AS dead,
       if(contains(lower(text), 'lock'), 1, NULL)::SMALLINT AS "lock"
FROM texts JOIN named USING (db, object_id)
WINDOW same_name AS (PARTITION BY lower(object_name))
QUALIFY versions > 1 AND count(DISTINCT db) OVER same_name > 1"""

SAME_NAME_DRIFT_LINES = f"""
WITH drifted AS ({SAME_NAME_DRIFT}), {texts()},
lines AS (
    SELECT DISTINCT db, object_id, name_key, copies,
           trim(unnest(string_split(text, chr(10))), ' ' || chr(9) || chr(13)) AS line_text
    FROM texts JOIN drifted USING (db, object_id))
SELECT name_key, line_text, copies, count(*) AS with_line, min(db) AS example_db
FROM lines WHERE line_text <> '' GROUP BY ALL HAVING with_line < copies"""

RENAME_SCRIPTS = rf"""
WITH {texts()},
pieces AS (
    SELECT db, object_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS piece
    FROM (SELECT *, regexp_extract_all(text, '[\pL\p{{Nd}}_]+|[^\pL\p{{Nd}}_]+') AS parts
          FROM texts)),
renamed AS (
    SELECT db, object_id, count(*) FILTER (lower(piece) = 'write_log') AS replacements,
           string_agg(if(lower(piece) = 'write_log', 'write_audit_log', piece), '' ORDER BY place)
               AS text
    FROM pieces GROUP BY db, object_id)
SELECT db, object_id, replacements, length(text) AS new_chars, sha256(text) AS new_sha256
FROM renamed WHERE replacements > 0"""
