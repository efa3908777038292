"""Reference SQL (DuckDB dialect) for the text, visitor, cell, rating and body queries."""

from coursepulse.plans.sql_fragments import java_split, utf8_replace

TEXT_WORD_TOTALS_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({java_split('value', "' '")}) AS word FROM text_lines)
GROUP BY word
"""

DECODED_AGENT_EVENTS_SQL = f"""
SELECT agent, received_at,
       regexp_replace({utf8_replace('body')}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS value
FROM agent_events
"""

_VISITOR_KEYS = f"""
WITH keyed AS (SELECT line_id, value, {java_split('value', "','")}[2] AS key FROM visitor_lines),
names AS (SELECT DISTINCT name FROM blocked_names WHERE name IS NOT NULL)
"""

BLOCKED_LINE_COUNTS_SQL = _VISITOR_KEYS + """
SELECT n.name, count(k.line_id)::BIGINT AS removed_lines
FROM names n LEFT JOIN keyed k ON k.key = n.name
GROUP BY n.name
"""

BLOCKLIST_FILTER_SQL = _VISITOR_KEYS + """
SELECT line_id, value FROM keyed
WHERE key IS NOT NULL AND key NOT IN (SELECT name FROM names)
"""

CELL_LATEST_VALUES_SQL = """
SELECT row_key, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version DESC, put_id DESC) AS rn
  FROM cell_puts
) WHERE rn = 1
"""

PARSED_COURSE_RATINGS_SQL = f"""
SELECT user_id, course_id, rating FROM (
  SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS course_id,
         CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              THEN try_cast(f[3] AS DOUBLE)::FLOAT END AS rating
  FROM (SELECT {java_split('line', 'chr(9)')} AS f FROM rating_lines)
) WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND rating IS NOT NULL
"""

BODY_MEASUREMENT_PAIRS_SQL = """
WITH groups AS (
  SELECT source, line_no,
         unnest(regexp_extract_all(replace(line, ' ', ''), '\\[(.*?)\\]', 1)) AS inside,
         generate_subscripts(regexp_extract_all(replace(line, ' ', ''), '\\[(.*?)\\]', 1), 1) AS pair_no
  FROM body_lines
),
parts AS (
  SELECT *, string_split(inside, ',') AS p FROM groups
)
SELECT source, line_no, pair_no::INTEGER AS pair_no,
       try_cast(p[1] AS DOUBLE) AS height, try_cast(p[2] AS DOUBLE) AS weight,
       CASE source WHEN 'male' THEN 1 WHEN 'female' THEN 2 END AS category
FROM parts
WHERE regexp_full_match(p[1], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
  AND regexp_full_match(p[2], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
"""

REVIEW_ROW_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE polarity = 'neg')::BIGINT AS negatives, count(*)::BIGINT AS total
FROM review_texts
"""
