"""Visits and click reports on small tables with the awkward cases. All log lines are made up for the tests."""

import datetime as dt
import os
import random
from collections import Counter
from urllib.parse import unquote_to_bytes

import pytest
from pyspark.sql import functions as F

from coursepulse.operators import reports, visits
from coursepulse.plans import clickstream


@pytest.fixture()
def logged(spark, scratch):
    """Write log lines ``(ip, time, path[, referrer])`` as a table of click records and return its folder."""

    def write(lines, name="click_messages"):
        start = dt.datetime(2026, 3, 1)
        rows = [("t", i % 3, i, None, "\t".join([ip, time, f'"GET {path} HTTP/1.1"', "200", *(rest or ["-"])]).encode(), start)
                for i, (ip, time, path, *rest) in enumerate(lines)]
        schema = "topic string, partition int, offset long, key binary, value binary, published_at timestamp"
        spark.createDataFrame(rows + rows[:3], schema).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


def test_a_visit_ends_after_more_than_half_an_hour(spark, logged):
    day = "2026-03-05 "
    times = ["10:00:00", "10:30:00", "11:00:01", "11:30:01", "23:59:59"]
    lines = [("a", day + t, f"/class/{i % 2 + 7}.html") for i, t in enumerate(times)]
    lines += [("a", "2026-03-06 00:29:59", "/"), ("b", day + "10:10:00", "/"), ("b", day + "10:10:00", "/class/7.html")]
    found = {(r.ip, r.started_at.strftime("%d %H:%M:%S")): (r.ended_at.strftime("%d %H:%M:%S"), r.requests, r.course_clicks, r.courses)
             for r in clickstream.visitor_sessions(spark, logged(reversed(lines))).collect()}
    assert found == {
        ("a", "05 10:00:00"): ("05 10:30:00", 2, 2, 2),
        ("a", "05 11:00:01"): ("05 11:30:01", 2, 2, 2),
        ("a", "05 23:59:59"): ("06 00:29:59", 2, 1, 1),
        ("b", "05 10:10:00"): ("05 10:10:00", 2, 1, 1),
    }


def test_a_busy_visitor_is_summed_up_before_it_is_put_in_order(spark):
    """However many requests a visitor makes, its visits are found from one row for each half-hour."""
    found = spark.range(200_000).select(F.lit("robot").alias("ip"), (F.col("id") % 86_400).alias("at"), (F.col("id") % 50).cast("int").alias("course_id"))
    parts = visits.slot_courses(found)
    assert parts.select("ip", "slot").distinct().count() == visits.visit_of_slot(parts).count() == 48
    (visit,) = visits.sessions(parts).collect()
    assert (visit.requests, visit.course_clicks, visit.courses) == (200_000, 196_000, 49)


@pytest.fixture()
def timeline(spark):
    """Requests over midnights and with odd rows, and the list of their visits.

    There are visits within a day, over one midnight or more, and requests without a visitor or a time.
    """
    rng, day = random.Random(7), 86_400
    times = [("short", 9 * day + s) for s in (36_000, 37_800, 39_601)]
    times += [("late", 10 * day + s) for s in (-1_800, 0, 1_800)] + [("apart", 10 * day + s) for s in (-1_801, 0)]
    times += [("robot", 8 * day + s) for s in range(60_000, 3 * day, 1_750)] + [("early", s) for s in (-1, 5)]
    times += [(f"v{rng.randrange(9)}", 9 * day + rng.randrange(2 * day)) for _ in range(300)]
    rows = [("t", i % 3, i, ip, at, rng.randrange(4), rng.choice(["", "", "A.example", "b.example:80"])) for i, (ip, at) in enumerate(times)]
    odd = [("t", 0, 900, None, 9 * day, 1, "c.example"), ("t", 0, 901, "late", None, 1, "c.example")]
    found = spark.createDataFrame(odd + rng.sample(rows, len(rows)),
                                  "topic string, partition int, offset long, ip string, at long, course_id int, host string")
    visits_of, last = [], None
    for r in sorted(rows, key=lambda r: (r[3], r[4], *r[:3])):
        if last is None or r[3] != last[3] or r[4] - last[4] > visits.BREAK_SECONDS:
            visits_of.append([])
        visits_of[-1].append(r)
        last = r
    return found, visits_of


def test_visits_hold_over_midnight_and_for_odd_rows(timeline):
    found, visits_of = timeline
    expected = {(v[0][3], v[0][4]): (v[-1][4], len(v), sum(r[5] != 0 for r in v), len({r[5] for r in v} - {0})) for v in visits_of}
    result = visits.sessions(visits.slot_courses(found)).withColumns({c: F.unix_seconds(c) for c in ("started_at", "ended_at")}).collect()
    assert {(r.ip, r.started_at): (r.ended_at, r.requests, r.course_clicks, r.courses) for r in result} == expected
    assert len(result) == len(expected)
    assert visits.sessions(visits.slot_courses(found.limit(0))).count() == 0


def test_entry_hosts_hold_over_midnight_and_for_odd_rows(timeline):
    found, visits_of = timeline
    clicks, seen = Counter(), Counter()
    for visit in visits_of:
        host = next((r[6] for r in visit if r[6]), "")
        clicks.update((host, r[5]) for r in visit if r[5])
        seen.update({(host, r[5]) for r in visit if r[5]})
    result = visits.entry_host_clicks(found).collect()
    assert {(r.host, r.course_id): (r.click_count, r.visits) for r in result} == {k: (n, seen[k]) for k, n in clicks.items()}
    assert visits.entry_host_clicks(found.limit(0)).count() == 0


def scans(frame):
    """How often the plan that ran reads files; a reused exchange doesn't read them again."""
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return plan.count("FileScan parquet")


@pytest.mark.parametrize("report", [clickstream.visit_entry_hosts, clickstream.visitor_sessions])
def test_visits_read_and_parse_the_records_once(spark, logged, report):
    folder = logged([("a", "2026-03-05 10:00:00", "/class/7.html", "http://a.example/x"), ("a", "2026-03-05 23:50:00", "/class/8.html")])
    assert scans(report(spark, folder)) == 1


def test_visitors_of_many_courses_are_split_and_not_dropped(spark, monkeypatch):
    views = [("all", c) for c in range(1, 60)] + [("one", 5), ("two", 5), ("two", 9), ("two", 9)]
    clicks = spark.createDataFrame(views, "ip string, course_id int")
    sets = {ip: {c for i, c in views if i == ip} for ip, _ in views}
    expected = set()
    for a in range(1, 60):
        common = Counter(b for s in sets.values() if a in s for b in s if b != a)
        expected |= {(a, i + 1, b, n) for i, (b, n) in enumerate(sorted(common.items(), key=lambda x: (-x[1], x[0]))[:10])}
    for lot in (7, 256):
        monkeypatch.setattr(reports, "PAIR_LOT", lot)
        assert set(map(tuple, reports.courses_viewed_together(clicks).collect())) == expected


def plain_term(referer):
    """A referrer's search text, decoded byte by byte."""
    query = referer.split("#")[0].partition("?")[2]
    for piece in query.split("&"):
        for name in ("query=", "wd=", "word=", "text=", "q="):
            if piece.startswith(name):
                raw = unquote_to_bytes(piece[len(name):].replace("+", " "))
                return raw.decode("utf-8", "replace").strip("".join(map(chr, range(33))))
    return ""


AWKWARD = ["http://a/?q=a%zzb", "http://a/?q=100%", "http://a/?q=%E4%BD", "http://a/?q=%e4%bd%a0%E5x+y%2B", "http://a/?Q=no&q=a%2526b",
           "http://a/?x=1&wd=first&q=second", "http://a/?q&text=t=u", "http://a/#?q=no", "http://a/?q=%20+%0A", "http://a/?q=%FF%C3%28é?",
           "http://a/?b?q=1&q=2?3", "http://a/?q=", "-", "", "http://a/?q=%", "http://a/?q=%4"]


def test_search_texts_are_decoded_once(spark):
    found = spark.createDataFrame([(r,) for r in AWKWARD], "r string").select("r", reports.search_text(F.col("r")).alias("t"))
    assert {r.r: r.t or "" for r in found.collect()} == {r: plain_term(r) for r in AWKWARD}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_search_terms_match_plain_decoding(spark, data_root, tables):
    path = os.path.join(data_root, tables)
    if not os.path.isdir(path):
        pytest.skip(f"no {tables} tables")
    from coursepulse.operators.clickstream import clean_course_clicks
    both = [clean_course_clicks(spark.read.parquet(f"{path}/{t}.parquet")) for t in ("click_messages", "encoded_click_messages")]
    expected = Counter((r.course_id, plain_term(r.referer)) for r in both[0].union(both[1]).collect())
    found = {(r.course_id, r.term): r.click_count for r in clickstream.referrer_search_terms(spark, path).collect()}
    assert found == {k: n for k, n in expected.items() if k[1]}


def test_spikes_count_empty_hours_and_need_more_than_three_deviations(spark):
    start = dt.datetime(2026, 3, 1)
    hour = lambda h: (start + dt.timedelta(hours=h)).strftime("%Y%m%d%H")
    # 42 of 168 hours have 4 clicks: mean 1, deviation sqrt(3); 1 + 3 * sqrt(3) is about 6.2.
    steady = [(1, hour(4 * i), 4) for i in range(43)]
    rows = steady[:42] + [(1, hour(168), 7), (2, hour(200), 5), (3, hour(167), 90), (4, hour(200), 4)]
    found = reports.click_spikes(spark.createDataFrame(rows, "course_id int, hour string, click_count long")).collect()
    assert sorted(map(tuple, found)) == [(1, hour(168), 7, 1.0), (2, hour(200), 5, 0.0)]
    # Always the same count: no deviation, and equality is no spike.
    level = [(1, hour(h), 5) for h in range(9)]
    assert reports.click_spikes(spark.createDataFrame(level, "course_id int, hour string, click_count long"), hours=4).count() == 0


def test_titles_are_those_valid_at_the_click(spark):
    clicks = spark.createDataFrame([(i, "k", at) for i, at in enumerate([5, 10, 10, 19, 20, 30])] + [(9, "other", 10)],
                                   "offset long, row_key string, at long")
    puts = spark.createDataFrame([("k", 10, 1, "old"), ("k", 10, 2, "new"), ("k", 10, 2, "new"), ("k", 20, 3, None), ("k", 31, 4, "late")],
                                 "row_key string, version long, put_id long, value string")
    found = {r.offset: (r.title, r.version) for r in reports.clicks_with_titles(clicks, puts).collect()}
    assert found == {0: (None, None), 1: ("new", 10), 2: ("new", 10), 3: ("new", 10), 4: (None, 20), 5: (None, 20), 9: (None, None)}
