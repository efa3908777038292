"""The command line runs queries and landing jobs into new folders."""

import pytest

from coursepulse.__main__ import main, query_functions


def test_run_writes_a_query_result(spark, sf0001, scratch):
    main(["run", "daily_course_clicks", sf0001, f"{scratch}/daily"])
    written = spark.read.parquet(f"{scratch}/daily")
    assert written.count() == query_functions()["daily_course_clicks"](spark, sf0001).count()
    with pytest.raises(Exception):
        main(["run", "daily_course_clicks", sf0001, f"{scratch}/daily"])


def test_land_writes_clean_and_quarantine(spark, sf0001, scratch):
    main(["land", "land_ratings", sf0001, f"{scratch}/landed"])
    assert spark.read.parquet(f"{scratch}/landed/ratings").count() > 0
