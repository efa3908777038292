"""Streaming jobs over files landed one per batch: batching, restarts, replays and late data."""

import datetime as dt
import os
import time
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.operators.counters import counter_lookup, counter_totals, read_ledger, write_batch
from coursepulse.session import hadoop_path, rename_new
from coursepulse.sources.streams import landed_table_stream, table_stream
from coursepulse.streaming import clickstream as CS
from coursepulse.streaming import tables as TS
from coursepulse.streaming.runner import finish

RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()), T.StructField("published_at", T.TimestampType()),
])


def land_text(folder, name, lines, mtime):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    os.utime(path, (mtime, mtime))


def as_dict(df, key="word", value="count"):
    return {r[key]: r[value] for r in df.collect()}


def test_counter_increments_are_replay_safe(spark, scratch):
    schema = T.StructType([T.StructField("row_key", T.StringType()), T.StructField("click_count", T.LongType())])
    deltas = spark.createDataFrame([("20260304_145", 3), ("20260304_27", 40), ("20260305_145", 5)], schema)
    write_batch(deltas, scratch, "w1", 0)
    totals = lambda: as_dict(counter_totals(read_ledger(spark, scratch, schema), ["row_key"]), "row_key", "click_count")
    once = {"20260304_145": 3, "20260304_27": 40, "20260305_145": 5}
    assert totals() == once
    write_batch(deltas, scratch, "w1", 0)
    assert totals() == once
    write_batch(deltas, scratch, "w1", 1)
    assert totals() == {k: 2 * n for k, n in once.items()}
    keys = spark.createDataFrame([("20260304_145",), ("20260306_145",)], "row_key string")
    looked = counter_lookup(counter_totals(read_ledger(spark, scratch, schema), ["row_key"]), keys, ["row_key"])
    assert as_dict(looked, "row_key", "click_count") == {"20260304_145": 6, "20260306_145": 0}


def test_overlapping_attempts_at_a_batch_count_once(spark, scratch):
    # The second attempt has passed its look for the partition when the first one commits.
    staged, fs = hadoop_path(spark, f"{scratch}/second")
    final, _ = hadoop_path(spark, f"{scratch}/ledger/writer=w1/batch=0")
    rows = spark.createDataFrame([("20260304_27", 4)], "row_key string, click_count bigint")
    rows.write.parquet(f"{scratch}/second")
    assert write_batch(rows, f"{scratch}/ledger", "w1", 0)
    assert not rename_new(spark, staged, final)
    assert read_ledger(spark, f"{scratch}/ledger", rows.schema).agg(F.sum("click_count")).first()[0] == 4


@pytest.mark.parametrize("files", [1, 3])
def test_table_in_part_files_is_replayed_whole(spark, scratch, files):
    spark.range(90).repartition(files).write.parquet(f"{scratch}/tables/numbers.parquet")
    query = (table_stream(spark, f"{scratch}/tables", "numbers", max_files_per_trigger=1).writeStream.format("memory")
             .queryName(f"numbers_{files}").option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    finish(query)
    assert spark.table(f"numbers_{files}").count() == 90


def test_lagging_partition_of_a_topic_counts_in_full(spark, scratch):
    # Made-up clicks of a topic; partition 1 is five hours behind partition 0.
    line = '10.0.0.1\t2026-03-02 11:59:00\t"GET /class/7.html HTTP/1.1"\t200\t-'
    for start, partition in ((12, 0), (7, 1), (13, 0)):
        rows = [_record(100 * start + i, line, dt.datetime(2026, 3, 2, start, i), partition) for i in range(10)]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/records")
        time.sleep(1.1)
    stream = landed_table_stream(spark, f"{scratch}/records", RECORD_SCHEMA, max_files_per_trigger=1)
    finish(CS.clickstream_job(stream, f"{scratch}/out", f"{scratch}/ck", dedup=False))
    assert CS.counters(spark, f"{scratch}/out", "course_counters").agg(F.sum("click_count")).first()[0] == 30


def _record(offset, line, published, partition=0):
    value = None if line is None else line.encode("utf-8") if isinstance(line, str) else line
    return ("course-clicks", partition, offset, None, value, published)


def test_clickstream_job_counts_late_clicks_and_drops_copies(spark, scratch):
    # Made-up access-log records, landed as two files (two micro-batches).
    t0 = dt.datetime(2026, 3, 31, 12, 0, 0)
    day1 = '10.0.0.1\t2026-03-01 10:00:00\t"GET /class/145.html HTTP/1.1"\t404\thttps://s.example/q?x=a b'
    day2 = '10.0.0.2\t2026-03-02 10:00:00\t"GET /class/7.html HTTP/1.1"\t200\t-'
    batch1 = [
        _record(1, day2, t0),
        _record(2, "not a log line", t0),
        _record(3, None, t0),
        _record(4, '10.0.0.3\t2026-03-02 11:00:00\t"GET /course/list HTTP/1.1"\tok\t-', t0),
    ]
    batch2 = [
        _record(1, day2, t0),  # redelivered copy of offset 1
        _record(5, day1, t0 + dt.timedelta(minutes=5)),  # a day-1 click arriving after day 30
    ]
    landing = f"{scratch}/records"
    for rows in (batch1, batch2):
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        time.sleep(1.1)
    records = landed_table_stream(spark, landing, RECORD_SCHEMA, max_files_per_trigger=1)
    out = f"{scratch}/out"
    finish(CS.clickstream_job(records, out, f"{scratch}/ck", outputs=CS.OUTPUTS))
    courses = {(r.day, r.course_id): r.click_count for r in CS.counters(spark, out, "course_counters").collect()}
    assert courses == {("20260302", 7): 1, ("20260301", 145): 1}
    hosts = {(r.day, r.host, r.course_id): r.click_count
             for r in CS.counters(spark, out, "referrer_counters").collect()}
    assert hosts == {("20260301", "s.example", 145): 1}
    assert as_dict(CS.counters(spark, out, "daily_counters"), "day", "click_count") == {
        "20260301": 1, "20260302": 1}
    assert sorted(r.offset for r in CS.quarantined(spark, out).collect()) == [2, 4]
    assert sum(r.messages for r in CS.messages_per_batch(spark, out).collect()) == 5


def test_cell_stream_keeps_the_highest_version(spark, scratch):
    # Made-up cell puts: out-of-order versions, a version tie, a replayed put and a NULL value.
    schema = "put_id bigint, row_key string, family string, qualifier string, value string, version bigint"
    batches = [
        [(1, "r1", "info", "title", "new", 20), (2, "r1", "info", "Title", "other", 5),
         (3, "r2", "info", "title", "x", 7)],
        [(4, "r1", "info", "title", "old", 10), (1, "r1", "info", "title", "new", 20),
         (5, "r2", "info", "title", None, 7), (6, "r3", "meta", "n", " padded ", 1)],
    ]
    landing = f"{scratch}/puts"
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        time.sleep(1.1)
    puts = landed_table_stream(spark, landing, schema, max_files_per_trigger=1)
    finish(TS.cell_upsert_stream(puts, f"{scratch}/out", f"{scratch}/ck"))
    got = {(r.row_key, r.qualifier): (r.value, r.version) for r in TS.cell_table(spark, f"{scratch}/out").collect()}
    assert got == {("r1", "title"): ("new", 20), ("r1", "Title"): ("other", 5),
                   ("r2", "title"): (None, 7), ("r3", "n"): (" padded ", 1)}


def test_blocklist_stream_is_case_and_space_sensitive(spark, scratch):
    # Made-up visitor lines; ida and bo are blocked.
    lines = [(1, "1,ida"), (2, "2,max"), (3, "2,max"), (4, "3,IDA"), (5, "4, bo"), (6, "no comma"), (7, "")]
    spark.createDataFrame(lines, "line_id bigint, value string").write.parquet(f"{scratch}/in")
    blocked = spark.createDataFrame([("ida",), ("bo",), ("ida",)], "name string")
    stream = landed_table_stream(spark, f"{scratch}/in", "line_id bigint, value string")
    finish(TS.blocklist_filter_stream(stream, blocked, f"{scratch}/out", f"{scratch}/bad", f"{scratch}/ck"))
    assert sorted(r.line_id for r in TS.passed_lines(spark, f"{scratch}/out").collect()) == [2, 3, 4, 5]
    bad = read_ledger(spark, f"{scratch}/bad", T.StructType(
        [T.StructField("line_id", T.LongType()), T.StructField("value", T.StringType())]))
    assert sorted(r.line_id for r in bad.collect()) == [6, 7]


def test_compaction_keeps_totals_and_later_batches(spark, scratch):
    from coursepulse.operators.ledger import committed_generations
    schema = CS.SCHEMAS["course_counters"]
    rows = lambda n: spark.createDataFrame([("20260301", 1, n), ("20260302", 2, 1)], schema)
    out = f"{scratch}/out"
    root = f"{out}/course_counters"
    write_batch(rows(5), root, "w1", 0)
    write_batch(rows(7), root, "w1", 1)
    total = lambda: {(r.day, r.course_id): r.click_count for r in CS.counters(spark, out, "course_counters").collect()}
    assert total() == {("20260301", 1): 12, ("20260302", 2): 2}
    assert CS.compact_counters(spark, out, "course_counters") == 1
    assert total() == {("20260301", 1): 12, ("20260302", 2): 2}
    write_batch(rows(7), root, "w1", 1)  # a replay of an absorbed batch changes nothing
    write_batch(rows(1), root, "w1", 2)
    write_batch(rows(4), root, "w2", 0)
    assert total() == {("20260301", 1): 17, ("20260302", 2): 4}
    assert CS.compact_counters(spark, out, "course_counters") == 2
    assert CS.compact_counters(spark, out, "course_counters") == 0
    assert committed_generations(spark, root) == [1, 2]
    assert total() == {("20260301", 1): 17, ("20260302", 2): 4}


def test_clean_click_messages_stream(spark, scratch):
    # Made-up records: a course click, its redelivered copy, a retry under a new offset, a non-course line.
    t0 = dt.datetime(2026, 3, 2, 12, 0, 0)
    click = '10.0.0.1\t2026-03-02 11:59:00\t"GET /classes/007.html?x HTTP/1.1"\t200\thttp://A.example:8080/x\r'
    rows = [_record(1, click, t0), _record(1, click, t0), _record(9, click, t0),
            _record(2, '10.0.0.2\t2026-03-02 11:59:30\t"GET /video/1 HTTP/1.1"\t200\t-', t0)]
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{scratch}/records")
    stream = landed_table_stream(spark, f"{scratch}/records", RECORD_SCHEMA)
    query = (CS.clean_click_messages(stream).writeStream.format("memory").queryName("clean_click_messages_test")
             .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    finish(query)
    got = spark.table("clean_click_messages_test").collect()
    assert len(got) == 2
    assert {(r.topic, r.key) for r in got} == {("course-clicks-clean", None)}
    assert {r.value for r in got} == {"10.0.0.1\t20260302115900\t7\t200\thttp://A.example:8080/x\r"}


def test_streamed_counters_equal_the_backfill(spark, sf0001, scratch):
    from coursepulse.plans import clickstream as backfill
    from coursepulse.session import read_table
    raw = read_table(spark, sf0001, "click_messages")
    ranged = raw.repartitionByRange(4, "published_at").persist()
    # The stored records as four files of broker-time ranges, landed together (so in no
    # particular order) and one after another.
    ranged.write.parquet(f"{scratch}/together")
    for part in range(4):
        ranged.where(F.spark_partition_id() == part).coalesce(1).write.mode("append").parquet(f"{scratch}/ordered")
        time.sleep(1.1)
    for landing in ("together", "ordered"):
        run = f"{scratch}/run_{landing}"
        records = landed_table_stream(spark, f"{scratch}/{landing}", raw.schema, max_files_per_trigger=1)
        query = CS.clickstream_job(records, f"{run}/out", f"{run}/ck", outputs=CS.OUTPUTS)
        finish(query)
        assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == 4
        pairs = [("course_counters", backfill.daily_course_clicks(spark, sf0001)),
                 ("referrer_counters", backfill.daily_referrer_clicks(spark, sf0001))]
        for name, expected in pairs:
            got = CS.counters(spark, f"{run}/out", name)
            assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.select(*got.columns).collect()))
        bad = {tuple(r) for r in CS.quarantined(spark, f"{run}/out").collect()}
        assert bad == {tuple(r) for r in backfill.malformed_click_lines(spark, sf0001).collect()}
    ranged.unpersist()


def test_cell_compaction_keeps_the_winners(spark, scratch):
    # Made-up cell puts written as three batches, with a snapshot taken after the second.
    schema = TS.CELL_SCHEMA
    batch = lambda rows: spark.createDataFrame(rows, schema)
    out = f"{scratch}/cells"
    write_batch(batch([("r", "info", "t", "a", 5, 1), ("r", "info", "u", "x", 1, 2)]), out, "w1", 0)
    write_batch(batch([("r", "info", "t", "b", 3, 3)]), out, "w1", 1)
    assert TS.compact_cells(spark, out) == 1
    write_batch(batch([("r", "info", "t", "c", 9, 4), ("r", "info", "u", "y", 1, 1)]), out, "w1", 2)
    got = {(r.qualifier, r.value, r.version) for r in TS.cell_table(spark, out).collect()}
    assert got == {("t", "c", 9), ("u", "x", 1)}
