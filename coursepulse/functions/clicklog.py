"""Fields of one access-log line.

A line holds five tab-separated fields: client address, time ``yyyy-MM-dd HH:mm:ss``, the
quoted request line, the status code and the referrer. Later fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursepulse.functions.numbers import digits_int
from coursepulse.functions.text import split_keep_leading

# A zero-padded `yyyy-MM-dd HH:mm:ss` with hour, minute and second in range; the calendar date
# is checked separately.
_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# A segment whose part before its last dot is an optionally signed integer: the integer, then
# a dot and a tail without dots. Any other segment does not match and yields no id.
_INTEGER_BEFORE_LAST_DOT = r"^([+-]?[0-9]+)\.[^.]*\z"

COURSE_PREFIX = "/class"


def request_path(request: Column) -> Column:
    """Second space-separated token of the request line; NULL when there is none."""
    return F.get(split_keep_leading(request, " "), 1)


def is_course_path(path: Column) -> Column:
    """Course pages start with ``/class`` (so ``/classes/...`` counts too)."""
    return path.startswith(COURSE_PREFIX)


def course_id(path: Column) -> Column:
    """Course id of a path: 0 for non-course paths, NULL for a course path with no valid id.

    The id is the third ``/``-separated part cut at its last dot, read as an optionally
    signed 32-bit integer: ``/class/007.html?x=1`` gives 7, ``/class/7`` and
    ``/class/7.html?v=1.2`` give NULL.
    """
    segment = F.get(split_keep_leading(path, "/"), 2)
    digits = F.regexp_extract(segment, _INTEGER_BEFORE_LAST_DOT, 1)
    return F.when(is_course_path(path), digits.try_cast("int")).otherwise(F.lit(0))


def referrer_host(referer: Column) -> Column:
    """Referring host: with ``//`` replaced by ``/``, the second ``/``-part when there are
    more than two parts, else ``""``. Case and port are kept; ``a.example/x/y`` gives ``x``."""
    parts = split_keep_leading(F.regexp_replace(referer, "//", "/"), "/")
    return F.when(F.size(parts) > 2, F.get(parts, 1)).otherwise(F.lit(""))


def valid_time(time: Column) -> Column:
    """True for a zero-padded ``yyyy-MM-dd HH:mm:ss`` naming a real calendar date."""
    calendar_day = F.try_to_timestamp(F.substring(time, 1, 10), F.lit("yyyy-MM-dd"))
    return time.rlike(_TIME_SHAPE) & calendar_day.isNotNull()


def compact_time(time: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as ``yyyyMMddHHmmss`` (seconds kept); apply to valid times."""
    return F.translate(time, "- :", "")


def day_key(compact: Column) -> Column:
    """The ``yyyyMMdd`` day of a compact time."""
    return F.substring(compact, 1, 8)


def epoch_millis(time: Column) -> Column:
    """Milliseconds since the epoch of a ``yyyy-MM-dd HH:mm:ss`` time in the session zone."""
    return F.unix_millis(F.try_to_timestamp(time, F.lit("yyyy-MM-dd HH:mm:ss")))


def status_code(status: Column) -> Column:
    """Status field as a 32-bit integer when it is all digits, else NULL."""
    return digits_int(status)


def row_key(*parts: Column) -> Column:
    """Counter row key: the parts joined by ``_`` with no padding (``20260301_145``)."""
    return F.concat_ws("_", *[p.cast("string") for p in parts])
