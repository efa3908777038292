"""Reference SQL (DuckDB dialect) for the results of the streaming jobs."""

from coursepulse.plans import clickstream_sql as C
from coursepulse.plans import text_sql as T
from coursepulse.plans.sql_fragments import interval_start, java_split, utf8_replace


def _batch_words(source: str, time_col: str, seconds: int, value: str = "count") -> str:
    return f"""
SELECT batch_start, word, count(*)::BIGINT AS {value} FROM (
  SELECT {interval_start(time_col, seconds)} AS batch_start, unnest({java_split('value', "' '")}) AS word
  FROM ({source})
) GROUP BY batch_start, word
"""


_SOCKET = "SELECT value, arrived_at FROM text_lines WHERE channel = 'socket'"
_TOPIC = "SELECT value, arrived_at FROM text_lines WHERE channel = 'topic'"
_AGENT = (
    f"SELECT regexp_replace({utf8_replace('body')}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS value, "
    "received_at FROM agent_events"
)

NETWORK_WORD_COUNT_SQL = _batch_words(_SOCKET, "arrived_at", 5)
SQL_WORD_COUNT_SQL = _batch_words(_SOCKET, "arrived_at", 5, value="total")
TOPIC_WORD_COUNT_SQL = _batch_words(_TOPIC, "arrived_at", 5)
AGENT_EVENT_WORD_COUNT_SQL = _batch_words(_AGENT, "received_at", 10)
AGENT_PUSH_WORD_COUNT_SQL = _batch_words(_AGENT, "received_at", 5)

FILE_WORD_COUNT_SQL = f"""
WITH files AS (
  SELECT file_name, {interval_start('min(arrived_at)', 5)} AS batch_start
  FROM text_lines WHERE channel = 'file' GROUP BY file_name
)
SELECT f.batch_start, w.word, count(*)::BIGINT AS count FROM (
  SELECT file_name, unnest({java_split('value', "' '")}) AS word FROM text_lines WHERE channel = 'file'
) w JOIN files f USING (file_name)
GROUP BY f.batch_start, w.word
"""

RUNNING_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({java_split('value', "' '")}) AS word FROM text_lines WHERE channel = 'socket')
GROUP BY word
"""
RESUMABLE_WORD_COUNT_SQL = RUNNING_WORD_COUNT_SQL

WORD_COUNT_TO_DATABASE_SQL = f"""
SELECT word, count AS wordcount FROM ({_batch_words(_SOCKET, "arrived_at", 5)})
"""

BLOCKLIST_FILTER_STREAM_SQL = T.BLOCKLIST_FILTER_SQL
CELL_UPSERT_STREAM_SQL = T.CELL_LATEST_VALUES_SQL
CLICKSTREAM_COURSE_COUNTERS_SQL = C.DAILY_COURSE_CLICKS_SQL
CLICKSTREAM_REFERRER_COUNTERS_SQL = C.DAILY_REFERRER_CLICKS_SQL
LATE_CLICK_DAILY_TOTALS_SQL = C.PARSED_CLICKS + """
SELECT day, count(*)::BIGINT AS click_count FROM clicks GROUP BY day
"""

MESSAGES_PER_BATCH_SQL = C.MESSAGES_PER_BATCH_SQL
