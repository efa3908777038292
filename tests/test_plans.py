"""Physical plans: pruned scans, pushed filters, no Python in parsing, early top-k, broadcast blocklist."""

from coursepulse.plans import clickstream as C
from coursepulse.plans import text as T


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_click_scan_reads_only_needed_columns(spark, sf001):
    p = plan(C.daily_course_clicks(spark, sf001))
    scan = [line for line in p.split("\n") if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:binary>" in scan
    assert "PushedFilters: [IsNotNull(value)]" in scan


def test_parsing_stays_in_the_jvm(spark, sf001):
    for df in (C.clean_course_clicks(spark, sf001), C.daily_referrer_clicks(spark, sf001),
               T.text_word_totals(spark, sf001), T.body_measurement_pairs(spark, sf001)):
        p = plan(df)
        assert "EvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_parse_runs_once_per_row(spark, sf001):
    p = plan(C.daily_course_clicks(spark, sf001))
    filters = [line for line in p.split("\n") if line.strip().startswith("+- Filter") or line.startswith("Filter")]
    assert all("split(" not in f for f in filters)


def test_top_courses_limit_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan(C.top_courses_per_day(spark, sf001))


def test_blocklist_is_broadcast(spark, sf001):
    p = plan(T.blocklist_filter(spark, sf001))
    assert "BroadcastHashJoin" in p and "LeftAnti" in p


def test_dedup_is_a_hash_aggregate(spark, sf001):
    p = plan(C.daily_course_clicks(spark, sf001))
    assert "SortAggregate" not in p and "HashAggregate" in p


def test_referrer_counts_shuffle_hosts_not_referrers(spark, sf001):
    for df in (C.daily_referrer_clicks(spark, sf001), C.referrer_counter_deltas(spark, sf001),
               C.referrer_host_totals(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
        assert exchanges and not any("referer" in line for line in exchanges)
