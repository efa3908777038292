"""Visits kept by a stream equal those of the whole table. All log lines are made up for the tests."""

import datetime as dt
import random
import time

from coursepulse.operators import visits as V
from coursepulse.sources.streams import landed_table_stream
from coursepulse.streaming import visits as live
from coursepulse.streaming.runner import NO_DATA_BATCHES, finish

SCHEMA = "topic string, partition int, offset long, key binary, value binary, published_at timestamp"


def records(lines):
    now = dt.datetime(2026, 3, 9)
    return [("t", 0, i, None, f'{ip}\t{at:%Y-%m-%d %H:%M:%S}\t"GET {path} HTTP/1.1"\t200\t-'.encode(), now)
            for i, (ip, at, path) in enumerate(lines)]


def keep(spark, folder, **options):
    stream = landed_table_stream(spark, f"{folder}/in", SCHEMA, max_files_per_trigger=1)
    return live.keep_visits(stream, f"{folder}/out", f"{folder}/checkpoint", state_partitions=2, **options)


def test_requests_in_any_order_give_the_visits_of_the_whole_table(spark, scratch):
    rng = random.Random(4)
    start = dt.datetime(2026, 3, 1, 20)
    lines = [(rng.choice("aab"), start + dt.timedelta(minutes=10 * rng.randrange(220)), rng.choice(["/", "/class/7.html", "/class/8.html"]))
             for _ in range(160)]
    # Two visits an hour apart over midnight that the last batch joins into one.
    lines += [("c", dt.datetime(2026, 3, 2, 23, 40), "/"), ("c", dt.datetime(2026, 3, 3, 0, 40), "/class/7.html")]
    rng.shuffle(lines)
    rows = records(lines + [("c", dt.datetime(2026, 3, 3, 0, 10), "/class/7.html")])
    quiet = {NO_DATA_BATCHES: "false"}
    for part in (rows[:50], rows[40:110], rows[110:-1]):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    finish(keep(spark, scratch, settings=quiet))
    assert live.visits(spark, f"{scratch}/out").where("ip = 'c'").count() == 2
    assert live.compact_visits(spark, f"{scratch}/out") == 1
    # Started again on its checkpoint, with a late request and records that came before.
    spark.createDataFrame(rows[:20] + rows[-1:], SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    for _ in range(2):
        finish(keep(spark, scratch, settings=quiet))
    expected = V.sessions(V.slot_courses(V.requests(spark.createDataFrame(rows, SCHEMA)))).collect()
    assert sorted(live.visits(spark, f"{scratch}/out").collect()) == sorted(expected)
    assert [(r.requests, r.courses) for r in expected if r.ip == "c"] == [(3, 1)]
    assert sorted(live.visits(spark, f"{scratch}/out", closed_only=True).collect()) == sorted(expected)


def test_a_visit_closes_after_half_an_hour_without_a_request(spark, scratch):
    recent = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=V.BREAK_SECONDS - 25)
    spark.createDataFrame(records([("a", recent, "/"), ("b", recent - dt.timedelta(hours=2), "/")]), SCHEMA).write.parquet(f"{scratch}/in")
    query = keep(spark, scratch, trigger="1 second")
    try:
        closed, deadline = set(), time.time() + 90
        seen = []
        while "a" not in closed and time.time() < deadline:
            time.sleep(1)
            closed = {r.ip for r in live.visits(spark, f"{scratch}/out", closed_only=True).collect()}
            seen.append(closed)
    finally:
        query.stop()
    assert {"b"} in seen and closed == {"a", "b"}
    assert live.visits(spark, f"{scratch}/out").count() == 2


def test_closed_visits_leave_no_state(spark, scratch):
    day = dt.datetime(2026, 3, 1)
    lines = [(f"visitor {i}", day + dt.timedelta(minutes=i), "/class/7.html") for i in range(1500)]
    spark.createDataFrame(records(lines), SCHEMA).write.parquet(f"{scratch}/in")
    query = keep(spark, scratch, dedup=False, settings={NO_DATA_BATCHES: "false"})
    finish(query)
    assert [s["numRowsTotal"] for progress in query.recentProgress for s in progress["stateOperators"]][-1] == 0
    assert live.visits(spark, f"{scratch}/out", closed_only=True).count() == 1500


def test_reading_visits_lays_out_the_stored_requests_once(spark, scratch):
    day = dt.datetime(2026, 3, 1, 23)
    lines = [(f"visitor {i % 40}", day + dt.timedelta(minutes=i), "/class/7.html") for i in range(200)]
    spark.createDataFrame(records(lines), SCHEMA).write.parquet(f"{scratch}/in")
    finish(keep(spark, scratch, settings={NO_DATA_BATCHES: "false"}))
    found = live.visits(spark, f"{scratch}/out")
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1
