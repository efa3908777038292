"""Visitors by span of days, course paths and the choice of the rating model. All rows are made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from coursepulse.ml.models import load_rating_model
from coursepulse.ml.paths import course_order, frequent_paths
from coursepulse.ml.tuning import tune_rating_model
from coursepulse.operators import audience
from coursepulse.operators.clickstream import clean_course_clicks
from coursepulse.operators.records import parse_rating_lines, rating_times
from coursepulse.plans import clickstream


def exact_visitors(clicks):
    """Distinct visitors per course, last day and span, counted the plain way from (course, day, ip)."""
    date = lambda day: dt.datetime.strptime(day, "%Y%m%d").date()
    last_days = {day: date(day) for _, day, _ in clicks}
    by_course = defaultdict(set)
    for course, day, ip in clicks:
        by_course[course].add((last_days[day], ip))
    out = {}
    for course, seen in by_course.items():
        for name, last in last_days.items():
            for days in audience.SPANS:
                found = {ip for day, ip in seen if 0 <= (last - day).days < days}
                if found:
                    out[course, name, days] = len(found)
    return out


def assert_close(found, expected):
    assert found.keys() == expected.keys()
    assert all(abs(found[k] - n) <= max(1, 0.1 * n) for k, n in expected.items())


def test_visitors_of_a_span_are_close_to_the_exact_number(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/click_messages.parquet")
    clicks = {(r.course_id, r.time[:8], r.ip) for r in clean_course_clicks(raw).select("course_id", "time", "ip").collect()}
    found = {(r.course_id, r.last_day, r.days): r.visitors for r in clickstream.course_visitors_by_range(spark, sf0001).collect()}
    assert_close(found, exact_visitors(clicks))


def test_summaries_stored_in_parts_or_twice_count_visitors_once(spark, scratch):
    rng = random.Random(5)
    days = ["20260227", "20260228", "20260301", "20260307", "20260401"]
    clicks = {(1, rng.choice(days), f"10.0.{rng.randrange(80)}.{rng.randrange(250)}") for _ in range(30_000)} | {(2, "20260301", "a")}
    table = spark.createDataFrame(sorted(clicks), "course_id int, day string, ip string")
    for part in (table.where("ip < '10.0.4'"), table.where("ip >= '10.0.4'"), table.where("day = '20260301'")):
        audience.store_summaries(part, f"{scratch}/summaries")
    result = audience.visitors_by_range(audience.stored_summaries(spark, f"{scratch}/summaries"))
    found = {(r.course_id, r.last_day, r.days): r.visitors for r in result.collect()}
    assert_close(found, exact_visitors(clicks))
    assert (2, "20260401", 7) not in found and found[2, "20260307", 7] == 1


def plain_paths(histories, least):
    """Every path of two or more courses with its users, by listing all subsequences."""
    counts = Counter()
    for steps in histories.values():
        counts.update(p for n in range(1, len(steps) + 1) for p in combinations(steps, n))
    return {(",".join(map(str, p)), len(p), n, n / counts[p[:-1]]) for p, n in counts.items() if len(p) > 1 and n >= least}


def test_paths_match_all_subsequences(spark):
    rng = random.Random(3)
    rows = [(user, rng.randrange(1, 15), rng.randrange(6)) for user in range(150) for _ in range(rng.randrange(9))]
    rows += [(900, c, c) for c in range(1, 13)] + [(901, c, c) for c in range(1, 13)]  # two long equal histories
    first = {}
    for user, course, at in rows:
        first[user, course] = min(at, first.get((user, course), at))
    histories = defaultdict(list)
    for (user, course), _ in sorted(first.items(), key=lambda x: (x[1], x[0][1])):
        histories[user].append(course)
    table = spark.createDataFrame(rows + rows[:20], "user_id long, course_id long, rated_at long")
    found = frequent_paths(course_order(table))
    assert set(map(tuple, found.collect())) == plain_paths(histories, 2)
    common = set(map(tuple, frequent_paths(course_order(table), percent=5).collect()))
    assert common == plain_paths(histories, -(-len(histories) * 5 // 100)) != set()
    assert frequent_paths(course_order(table.limit(0))).count() == 0


def test_only_digits_are_a_rating_time(spark):
    times = {"1\t2\t3.0\t17": 17, "1\t2\t3.0\t17\tx": 17, "1\t2\t3.0": None, "1\t2\t3.0\t-5": None, "1\t2\t3.0\t5 ": None,
             "1\t2\t3.0\t9223372036854775807": 2 ** 63 - 1, "1\t2\t3.0\t9223372036854775808": None, "1\t2\t3.0\t5\n": None, "": None}
    lines = spark.createDataFrame([(t,) for t in times], "line string")
    assert {r.line: r.rated_at for r in rating_times(parse_rating_lines(lines)).collect()} == times


def test_the_chosen_rating_model_has_the_lowest_error_and_can_be_loaded(spark, scratch):
    rng = random.Random(8)
    taste = [rng.choice([-1, 1]) for _ in range(60)]
    ratings = [(u, i, 3.0 + taste[u] * taste[i % 60] + rng.gauss(0, 0.2)) for u in range(60) for i in range(40) if rng.random() < 0.6]
    rng.shuffle(ratings)
    parts = [spark.createDataFrame(p, "user int, item int, rating double").cache()
             for p in (ratings[:1100], ratings[1100:1250] + [(999, 1, 5.0)], ratings[1250:])]
    trials, model = tune_rating_model(*parts, factors=(2, 4), regularisation=(0.1, 3.0))
    (chosen,) = [t for t in trials if t.chosen]
    assert len(trials) == 4 and chosen.validation_rmse == min(t.validation_rmse for t in trials)
    assert chosen.regularisation == 0.1 and chosen.test_rmse < 0.6
    assert [t.test_rmse is None for t in trials].count(False) == 1
    assert model.factors.userFactors.rdd.getNumPartitions() == 2  # each block adds to the shuffle
    model.save(f"{scratch}/model")
    again = load_rating_model(spark, f"{scratch}/model")
    rows = parts[2].select("user", "item")
    assert sorted(again.predict(rows).collect()) == sorted(model.predict(rows).collect())
    known = model.predict(parts[1].where(F.col("user") == 999)).count()
    assert known == 1  # held-out users are part of the last fit
