"""Edge cases of the column functions: splitting, course ids, referring hosts and times."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coursepulse.functions import clicklog as L
from coursepulse.functions.text import decode_body, split_keep_leading


def _one(spark, col_fn, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col_fn(F.col("s"))).collect()]


def jvm_split(s: str, sep: str) -> list[str]:
    """Model of JVM String.split for a one-character separator."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize("text, expected", [
    ("a b a", ["a", "b", "a"]),
    (" a  b  ", ["", "a", "", "b"]),
    ("", [""]),
    ("   ", []),
    ("A\ta a,", ["A\ta", "a,"]),
])
def test_split_on_space(spark, text, expected):
    assert _one(spark, lambda c: split_keep_leading(c, " "), [text]) == [expected]


def test_split_null_is_null(spark):
    assert _one(spark, lambda c: split_keep_leading(c, " "), [None]) == [None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="a \n\t", max_size=6), min_size=1, max_size=20))
def test_split_matches_jvm_rules(spark, texts):
    got = _one(spark, lambda c: split_keep_leading(c, " "), texts)
    assert got == [jvm_split(t, " ") for t in texts]


@pytest.mark.parametrize("path, expected", [
    ("/class/42.html", 42),
    ("/classes/7.html", 7),
    ("/class/007.html", 7),
    ("/class/7.html?x=1", 7),
    ("/class/-3.html", -3),
    ("/class/0.html", 0),
    ("/course/list", 0),
    ("/class", None),
    ("/class/7", None),
    ("/class/x.html", None),
    ("/class/7.html?v=1.2", None),
    ("/class/9999999999.html", None),
    ("/classes/007.html?x", 7),
])
def test_course_id(spark, path, expected):
    assert _one(spark, L.course_id, [path]) == [expected]


@pytest.mark.parametrize("referer, expected", [
    ("https://a.example/web?query=two words", "a.example"),
    ("http://A.example:8080/x", "A.example:8080"),
    ("https://a.example/", ""),
    ("https://a.example?q=1", ""),
    ("http:///a/b", ""),
    ("-", ""),
    ("a.example/x/y", "x"),
])
def test_referrer_host(spark, referer, expected):
    assert _one(spark, L.referrer_host, [referer]) == [expected]


@pytest.mark.parametrize("time, valid, compact", [
    ("2017-10-22 14:46:01", True, "20171022144601"),
    ("2017-02-30 10:00:00", False, None),
    ("2017-2-3 1:00:00", False, None),
    ("2017-10-22 24:00:00", False, None),
    ("2017-10-22 14:46:01\n", False, None),
])
def test_time(spark, time, valid, compact):
    df = spark.createDataFrame([(time,)], "s string")
    row = df.select(L.valid_time(F.col("s")).alias("ok"), L.compact_time(F.col("s")).alias("c")).first()
    assert row.ok is valid
    if valid:
        assert row.c == compact


def test_request_path(spark):
    got = _one(spark, L.request_path, ['"GET /class/1.html HTTP/1.1"', '"GET"', '"GET  /x'])
    assert got == ["/class/1.html", None, ""]


def test_decode_body_replaces_bad_bytes_and_trims_controls(spark):
    # Made-up event bodies, including one that is not valid UTF-8.
    rows = [(b"\x00\t hello world\r\n",), (b"caf\xc3( tail ",), (b"  ",), (b"a\x01b",)]
    df = spark.createDataFrame(rows, "b binary")
    got = [r[0] for r in df.select(decode_body(F.col("b"))).collect()]
    assert got == ["hello world", "caf�( tail", "", "a\x01b"]


def jvm_course_id(path):
    """Model of the course-id rule: /class paths give the integer before the last dot."""
    import re
    if not path.startswith("/class"):
        return 0
    parts = jvm_split(path, "/")
    if len(parts) < 3 or "." not in parts[2]:
        return None
    stem = parts[2][: parts[2].rfind(".")]
    if not re.fullmatch(r"[+-]?[0-9]+", stem):
        return None
    value = int(stem)
    return value if -(2 ** 31) <= value < 2 ** 31 else None


def jvm_host(referer):
    parts = jvm_split(referer.replace("//", "/"), "/")
    return parts[1] if len(parts) > 2 else ""


_PATHS = st.builds(lambda a, b: a + b, st.sampled_from(["/class/", "/classes/", "/class", "/course/", "/", ""]),
                   st.text(alphabet="0123456789.+-/x?=", max_size=12))


@settings(max_examples=30, deadline=None)
@given(st.lists(_PATHS, min_size=1, max_size=25))
def test_course_id_matches_the_rule(spark, paths):
    assert _one(spark, L.course_id, paths) == [jvm_course_id(p) for p in paths]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="ab:/.-? ", max_size=14), min_size=1, max_size=25))
def test_referrer_host_matches_the_rule(spark, referers):
    assert _one(spark, L.referrer_host, referers) == [jvm_host(r) for r in referers]


def test_parse_fails_on_a_malformed_line_when_asked(spark):
    from coursepulse.operators.clickstream import parse_click_log
    # Made-up access-log lines: one good course click, one line with a word for a status.
    good = '10.0.0.1\t2026-03-01 10:00:00\t"GET /class/7.html HTTP/1.1"\t404\t-'
    bad = '10.0.0.2\t2026-03-01 10:00:00\t"GET /course/list HTTP/1.1"\tok\t-'
    ok = parse_click_log(spark.createDataFrame([(good,)], "line string"), on_error="fail").first()
    assert (ok.course_id, ok.status_code, ok.day, ok.well_formed) == (7, 404, "20260301", True)
    with pytest.raises(Exception, match="malformed access-log line"):
        parse_click_log(spark.createDataFrame([(good,), (bad,)], "line string"), on_error="fail").collect()
    flagged = parse_click_log(spark.createDataFrame([(bad,)], "line string")).first()
    assert flagged.well_formed is False and flagged.course_id == 0
