"""Reference SQL (DuckDB dialect) for the clickstream queries, over tables named as stored.

Each statement restates a query's result independently of the Spark code, for tests that
compare the two. ``PARSED_CLICKS`` is a shared prefix that decodes and parses every distinct
record.
"""

from coursepulse.plans.sql_fragments import interval_start, java_split, utf8_replace
from coursepulse.plans.text_sql import PARSED_COURSE_RATINGS_SQL

_split = java_split

_MINUTE = interval_start("published_at", 60)

PARSED_CLICKS = f"""
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", value, published_at FROM click_messages
),
lines AS (
  SELECT topic, "partition", "offset", published_at,
         {utf8_replace('value')} AS line
  FROM recs WHERE value IS NOT NULL
),
f AS (SELECT *, {_split('line', 'chr(9)')} AS fs FROM lines),
g AS (
  SELECT *, len(fs) AS n, fs[1] AS ip, fs[2] AS t, fs[3] AS req, fs[4] AS st, fs[5] AS referer FROM f
),
h AS (SELECT *, {_split('req', "' '")}[2] AS path FROM g),
i AS (SELECT *, {_split('path', "'/'")}[3] AS seg FROM h),
j AS (
  SELECT *,
    CASE WHEN starts_with(path, '/class') THEN
      CASE WHEN strpos(seg, '.') > 0
            AND regexp_full_match(regexp_extract(seg, '(?s)^(.*)\\.[^.]*$', 1), '[+-]?[0-9]+')
           THEN try_cast(regexp_extract(seg, '(?s)^(.*)\\.[^.]*$', 1) AS INTEGER) END
    ELSE 0 END AS course_id,
    CASE WHEN regexp_full_match(st, '[0-9]+') THEN try_cast(st AS INTEGER) END AS status_code
  FROM i
),
parsed AS (
  SELECT *,
    coalesce(n >= 5
      AND regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      AND try_strptime(substr(t, 1, 10), '%Y-%m-%d') IS NOT NULL
      AND status_code IS NOT NULL AND path IS NOT NULL AND course_id IS NOT NULL, false) AS well_formed,
    replace(replace(replace(t, '-', ''), ' ', ''), ':', '') AS time,
    substr(replace(replace(replace(t, '-', ''), ' ', ''), ':', ''), 1, 8) AS day
  FROM j
),
clicks AS (SELECT * FROM parsed WHERE well_formed AND course_id <> 0),
referred AS (
  SELECT *, CASE WHEN len({_split("replace(referer, '//', '/')", "'/'")}) > 2
                 THEN {_split("replace(referer, '//', '/')", "'/'")}[2] ELSE '' END AS host
  FROM clicks
)
"""

CLEAN_COURSE_CLICKS_SQL = PARSED_CLICKS + """
SELECT topic, "partition", "offset", ip, time, course_id, status_code, referer FROM clicks
"""

MALFORMED_CLICK_LINES_SQL = PARSED_CLICKS + """
SELECT topic, "partition", "offset", line FROM parsed WHERE NOT well_formed
"""

DAILY_COURSE_CLICKS_SQL = PARSED_CLICKS + """
SELECT day, course_id, count(*)::BIGINT AS click_count FROM clicks GROUP BY day, course_id
"""

DAILY_REFERRER_CLICKS_SQL = PARSED_CLICKS + """
SELECT day, host, course_id, count(*)::BIGINT AS click_count
FROM referred WHERE host <> '' GROUP BY day, host, course_id
"""

COURSE_COUNTER_DELTAS_SQL = PARSED_CLICKS + f"""
SELECT {_MINUTE} AS batch_start,
       day || '_' || course_id AS row_key, count(*)::BIGINT AS click_count
FROM clicks GROUP BY 1, 2
"""

REFERRER_COUNTER_DELTAS_SQL = PARSED_CLICKS + f"""
SELECT {_MINUTE} AS batch_start,
       day || '_' || host || '_' || course_id AS row_key, count(*)::BIGINT AS click_count
FROM referred WHERE host <> '' GROUP BY 1, 2
"""

TOP_COURSES_PER_DAY_SQL = PARSED_CLICKS + """
, daily AS (SELECT day, course_id, count(*)::BIGINT AS click_count FROM clicks GROUP BY day, course_id)
SELECT day, rank::INTEGER AS rank, course_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY click_count DESC, course_id) AS rank FROM daily
) WHERE rank <= 10
"""

REFERRER_HOST_TOTALS_SQL = PARSED_CLICKS + """
SELECT host, count(*)::BIGINT AS click_count FROM referred WHERE host <> '' GROUP BY host
"""

COURSE_CLICK_TOTALS_SQL = PARSED_CLICKS + """
SELECT course_id, count(*)::BIGINT AS click_count, count(DISTINCT day)::BIGINT AS active_days
FROM clicks GROUP BY course_id
"""

MESSAGES_PER_BATCH_SQL = f"""
SELECT {_MINUTE} AS batch_start, count(*)::BIGINT AS messages
FROM (SELECT DISTINCT topic, "partition", "offset", published_at FROM click_messages) GROUP BY 1
"""

REPUBLISH_COURSE_CLICKS_SQL = PARSED_CLICKS + """
SELECT 'course-clicks-clean' AS topic, NULL::BLOB AS key,
       concat_ws(chr(9), ip, time, course_id::VARCHAR, status_code::VARCHAR, referer) AS value
FROM clicks
"""

COURSE_COUNTER_LOOKUP_SQL = PARSED_CLICKS + """
, daily AS (SELECT day, course_id, count(*)::BIGINT AS click_count FROM clicks GROUP BY day, course_id),
keys AS (
  SELECT strftime(d, '%Y%m%d') AS day, c::INTEGER AS course_id
  FROM generate_series(DATE '2026-03-01', DATE '2026-03-28', INTERVAL 1 DAY) AS t(d),
       range(1, 2401) AS r(c)
)
SELECT k.day, k.course_id, coalesce(d.click_count, 0)::BIGINT AS click_count
FROM keys k LEFT JOIN daily d ON k.day = d.day AND k.course_id = d.course_id
"""

REFERRER_COUNTER_LOOKUP_SQL = PARSED_CLICKS + """
, daily AS (
  SELECT day, host, course_id, count(*)::BIGINT AS click_count
  FROM referred WHERE host <> '' GROUP BY day, host, course_id
),
keys AS (
  SELECT strftime(d, '%Y%m%d') AS day, h.host, 145 AS course_id
  FROM generate_series(DATE '2026-03-01', DATE '2026-03-28', INTERVAL 1 DAY) AS t(d),
       (SELECT DISTINCT host FROM daily) AS h
)
SELECT k.day, k.host, k.course_id, coalesce(d.click_count, 0)::BIGINT AS click_count
FROM keys k LEFT JOIN daily d ON k.day = d.day AND k.host = d.host AND k.course_id = d.course_id
"""

DAILY_COURSE_VISITORS_SQL = PARSED_CLICKS + """
SELECT day, course_id, count(DISTINCT ip)::BIGINT AS visitors FROM clicks GROUP BY day, course_id
"""

COURSE_ERROR_RATES_SQL = PARSED_CLICKS + """
SELECT day, course_id, count(*)::BIGINT AS clicks,
       count(*) FILTER (WHERE status_code >= 400)::BIGINT AS error_clicks,
       count(*) FILTER (WHERE status_code >= 400) / count(*) AS error_share
FROM clicks GROUP BY day, course_id
"""

HOURLY_COURSE_CLICKS_SQL = PARSED_CLICKS + """
SELECT substr(time, 1, 10) AS hour, course_id, count(*)::BIGINT AS click_count FROM clicks GROUP BY ALL
"""

# Requests in order of time, each with the number of its visitor's visit.
_VISITS = """
, requests AS (
  SELECT *, strptime(time, '%Y%m%d%H%M%S') AS moment FROM parsed WHERE well_formed
),
steps AS (
  SELECT *, CASE WHEN moment - lag(moment) OVER (PARTITION BY ip ORDER BY moment) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
  FROM requests
),
visits AS (SELECT *, sum(new) OVER (PARTITION BY ip ORDER BY moment) AS visit FROM steps)
"""

VISITOR_SESSIONS_SQL = PARSED_CLICKS + _VISITS + """
SELECT ip, min(moment) AS started_at, max(moment) AS ended_at, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE course_id <> 0)::BIGINT AS course_clicks,
       count(DISTINCT course_id) FILTER (WHERE course_id <> 0)::BIGINT AS courses
FROM visits GROUP BY ip, visit
"""

_HOST_PARTS = _split("replace(referer, '//', '/')", "'/'")

VISIT_ENTRY_HOSTS_SQL = PARSED_CLICKS + _VISITS + f"""
, hosted AS (SELECT *, CASE WHEN len({_HOST_PARTS}) > 2 THEN {_HOST_PARTS}[2] ELSE '' END AS host FROM visits),
entry AS (
  SELECT ip, visit, coalesce(arg_min(host, (moment, topic, "partition", "offset")) FILTER (WHERE host <> ''), '') AS host
  FROM hosted GROUP BY ip, visit
)
SELECT e.host, v.course_id, count(*)::BIGINT AS click_count, count(DISTINCT (v.ip, v.visit))::BIGINT AS visits
FROM visits v JOIN entry e ON v.ip = e.ip AND v.visit = e.visit WHERE v.course_id <> 0 GROUP BY e.host, v.course_id
"""

COURSES_VIEWED_TOGETHER_SQL = PARSED_CLICKS + """
, viewed AS (SELECT DISTINCT ip, course_id FROM clicks),
pairs AS (
  SELECT a.course_id, b.course_id AS other_course_id, count(*)::BIGINT AS visitors
  FROM viewed a JOIN viewed b ON a.ip = b.ip AND a.course_id <> b.course_id GROUP BY ALL
)
SELECT course_id, rank::INTEGER AS rank, other_course_id, visitors FROM (
  SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY visitors DESC, other_course_id) AS rank FROM pairs
) WHERE rank <= 10
"""

COURSE_SCORECARD_SQL = PARSED_CLICKS + f"""
, viewed AS (
  SELECT course_id::BIGINT AS course_id, count(*) AS click_count, count(DISTINCT ip) AS visitors FROM clicks GROUP BY 1
),
rated AS (
  SELECT course_id, count(*) AS ratings, avg(rating) AS mean_rating FROM ({PARSED_COURSE_RATINGS_SQL}) GROUP BY 1
)
SELECT course_id, coalesce(click_count, 0)::BIGINT, coalesce(visitors, 0)::BIGINT, coalesce(ratings, 0)::BIGINT, mean_rating
FROM viewed FULL JOIN rated USING (course_id)
"""

# Each hour against the 168 hours before it, one by one; hours without clicks are made as rows of 0.
COURSE_CLICK_SPIKES_SQL = PARSED_CLICKS + """
, hourly AS (
  SELECT course_id, date_trunc('hour', strptime(time, '%Y%m%d%H%M%S')) AS moment, count(*) AS n FROM clicks GROUP BY ALL
),
judged AS (
  SELECT * FROM hourly WHERE n >= 5 AND moment >= (SELECT min(moment) FROM hourly) + INTERVAL 168 HOUR
),
series AS (
  SELECT j.course_id, j.moment, j.n, coalesce(h.n, 0) AS before
  FROM judged j CROSS JOIN range(1, 169) AS r(back)
  LEFT JOIN hourly h ON h.course_id = j.course_id AND h.moment = j.moment - INTERVAL 1 HOUR * back
)
SELECT course_id, strftime(moment, '%Y%m%d%H') AS hour, n::BIGINT AS click_count, avg(before) AS baseline_mean
FROM series GROUP BY course_id, moment, n HAVING n > avg(before) + 3 * stddev_pop(before) + 1e-9
"""

CLICKS_WITH_CELL_VALUES_SQL = PARSED_CLICKS + """
, moments AS (
  SELECT topic, "partition", "offset", day || '_' || course_id AS row_key,
         epoch_ms(strptime(time, '%Y%m%d%H%M%S')) AS moment FROM clicks
),
puts AS (SELECT * FROM cell_puts WHERE family = 'info' AND qualifier = 'title'),
valid AS (
  SELECT topic, "partition", "offset", m.row_key,
         arg_max({'title': value, 'version': version}, (version, put_id)) FILTER (WHERE put_id IS NOT NULL) AS put
  FROM moments m LEFT JOIN puts p ON p.row_key = m.row_key AND p.version <= m.moment GROUP BY ALL
)
SELECT topic, "partition", "offset", row_key, put.title, put.version FROM valid
"""

CLICK_PUBLISH_DELAYS_SQL = PARSED_CLICKS.replace(
    "FROM click_messages", "FROM (FROM click_messages UNION ALL BY NAME FROM encoded_click_messages)") + """
, delays AS (
  SELECT topic, day, floor(epoch_us(published_at) / 1000000.0)::BIGINT - epoch(strptime(time, '%Y%m%d%H%M%S'))::BIGINT AS delay
  FROM parsed WHERE well_formed
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY topic, day ORDER BY delay) AS place,
         count(*) OVER (PARTITION BY topic, day) AS n FROM delays
)
SELECT topic, day, count(*)::BIGINT AS requests,
       min(delay) FILTER (WHERE 1000 * place >= 500 * n) AS p50, min(delay) FILTER (WHERE 1000 * place >= 900 * n) AS p90,
       min(delay) FILTER (WHERE 1000 * place >= 990 * n) AS p99, min(delay) FILTER (WHERE 1000 * place >= 999 * n) AS p999,
       max(delay) AS longest
FROM placed GROUP BY topic, day
"""

RETRIED_CLICK_RECORDS_SQL = PARSED_CLICKS + """
, sent AS (
  SELECT c.topic, c."partition", c."offset", c.published_at, r.value
  FROM clicks c JOIN recs r ON r.topic = c.topic AND r."partition" = c."partition" AND r."offset" = c."offset"
)
SELECT b.topic, b."partition", b."offset", arg_max(a."offset", (a.published_at, a."offset")) AS previous_offset
FROM sent b JOIN sent a ON a.topic = b.topic AND a."partition" = b."partition" AND a.value = b.value
 AND (a.published_at, a."offset") < (b.published_at, b."offset") AND b.published_at - a.published_at <= INTERVAL 60 SECOND
GROUP BY ALL
"""
