"""Landing jobs write usable rows and keep the rejected ones."""

from pyspark.sql import functions as F

from coursepulse.operators.counters import cell_upsert
from coursepulse.plans import landing
from coursepulse.session import read_table
from coursepulse.sources.files import ratings_scan


def test_clicks_split_into_clean_and_quarantine(spark, sf0001, scratch):
    landing.land_clean_clicks(spark, sf0001, scratch)
    clean = spark.read.parquet(f"{scratch}/clean_clicks")
    bad = spark.read.parquet(f"{scratch}/malformed_clicks")
    raw = read_table(spark, sf0001, "click_messages")
    distinct_values = raw.where("value is not null").select("topic", "partition", "offset").distinct().count()
    assert clean.count() > 0 and bad.count() > 0
    assert clean.join(bad, ["topic", "partition", "offset"]).count() == 0
    assert clean.count() + bad.count() <= distinct_values


def test_ratings_and_pairs_keep_their_rejects(spark, sf0001, scratch):
    landing.land_ratings(spark, sf0001, scratch)
    good = spark.read.parquet(f"{scratch}/ratings").count()
    bad = spark.read.parquet(f"{scratch}/malformed_ratings").count()
    assert good + bad == read_table(spark, sf0001, "rating_lines").count()
    landing.land_body_pairs(spark, sf0001, scratch)
    assert spark.read.parquet(f"{scratch}/body_pairs").where(F.col("category").isNull()).count() == 0
    landing.land_flowers(spark, sf0001, scratch)
    n = read_table(spark, sf0001, "flower_samples").count()
    assert spark.read.parquet(f"{scratch}/flowers").count() + spark.read.parquet(
        f"{scratch}/rejected_flowers").count() == n


def test_ratings_scan_reads_text_files(spark, scratch):
    # Made-up rating lines: two good ones, a word rating, too few fields and an empty line.
    with open(f"{scratch}/r.tsv", "w") as f:
        f.write("1\t10\t4.5\t1772985196\n2\t20\t3\n3\t30\tfive\t1\n4\t40\n\n")
    got = sorted(tuple(r) for r in ratings_scan(spark, f"{scratch}/r.tsv").collect())
    assert got == [(1, 10, 4.5), (2, 20, 3.0)]


def test_cell_upsert_applies_newer_versions_only(spark):
    schema = "row_key string, family string, qualifier string, value string, version bigint, put_id bigint"
    cells = spark.createDataFrame([("r", "info", "t", "old", 5, 1)], schema)
    updates = spark.createDataFrame([("r", "info", "t", "older", 3, 2), ("r", "info", "u", "x", 1, 3)], schema)
    got = {(r.qualifier, r.value) for r in cell_upsert(cells, updates).collect()}
    assert got == {("t", "old"), ("u", "x")}


def test_reports_over_landed_clicks_equal_the_raw_reports(spark, sf0001, scratch):
    from coursepulse.operators import clickstream as C
    from coursepulse.plans import clickstream as P
    landing.land_clean_clicks(spark, sf0001, scratch)
    clicks = C.landed_clicks(spark.read.parquet(f"{scratch}/clean_clicks"))
    for report, query in ((C.daily_course_clicks, P.daily_course_clicks),
                          (C.daily_referrer_clicks, P.daily_referrer_clicks)):
        got = sorted(map(tuple, report(clicks).collect()))
        assert got == sorted(map(tuple, query(spark, sf0001).collect()))
