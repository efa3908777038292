"""Smaller operators: scans, labels, projections, shuffles and counts."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.functions.clicklog import epoch_millis, row_key
from coursepulse.ml import prepare as PR
from coursepulse.ml.metrics import accuracy, rmse, row_count
from coursepulse.operators.sampling import shuffle_rows
from coursepulse.sources.files import delimited_scan, inline_table, text_scan
from coursepulse.sources.streams import topic_line_stream


def test_delimited_scan_renames_dotted_headers(spark, scratch):
    # Made-up measurements in the space-separated layout with a quoted row number and species.
    path = f"{scratch}/flowers.txt"
    with open(path, "w") as f:
        f.write('"Number" "Sepal.Length" "Sepal.Width" "Petal.Length" "Petal.Width" "Species"\n')
        f.write('"1" 5.25 3.75 1.5 0.25 "setosa"\n"2" 6 2.5 4.25 1.75 "versicolor"\n')
    schema = T.StructType([T.StructField(n, t) for n, t in [
        ("num", T.StringType()), ("sepal_length", T.DoubleType()), ("sepal_width", T.DoubleType()),
        ("petal_length", T.DoubleType()), ("petal_width", T.DoubleType()), ("species", T.StringType())]])
    df = delimited_scan(spark, path, schema, sep=" ")
    rows = df.orderBy("num").collect()
    assert [r.species for r in rows] == ["setosa", "versicolor"]
    assert rows[1].sepal_length == 6.0
    labelled = PR.encode_labels(df, "species", PR.SPECIES)
    assert [r.label for r in labelled.orderBy("num").collect()] == [0, 1]


def test_strict_labels_stop_on_unknown_values(spark):
    df = spark.createDataFrame([("setosa",), ("Setosa",)], "species string")
    with pytest.raises(Exception, match="unknown label"):
        PR.encode_labels(df, "species", PR.SPECIES, strict=True).collect()


def test_text_scan_and_semicolon_prices(spark, scratch):
    # Made-up price file with a header, `;`-separated.
    with open(f"{scratch}/prices.csv", "w") as f:
        f.write("id;square;price\n1;50.5;120\n2;80;210.5\n")
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("square", T.DoubleType()),
                           T.StructField("price", T.DoubleType())])
    prices = delimited_scan(spark, f"{scratch}/prices.csv", schema, sep=";")
    projected = PR.numeric_projection(prices, {"x": "square", "y": "price"})
    assert [tuple(r) for r in projected.orderBy("x").collect()] == [(50.5, 120.0), (80.0, 210.5)]
    assert text_scan(spark, f"{scratch}/prices.csv").count() == 3


def test_epoch_millis_and_row_key(spark):
    df = spark.createDataFrame([("2017-10-22 14:46:01", "20171022", 88)], "t string, d string, c int")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    row = df.select(epoch_millis(F.col("t")).alias("ms"), row_key(F.col("d"), F.col("c")).alias("k")).first()
    assert row.ms == 1508683561000 and row.k == "20171022_88"


def test_union_keeps_duplicates_and_counts(spark):
    male = inline_table(spark, [(180.0, 80.0), (180.0, 80.0)], "height double, weight double")
    female = inline_table(spark, [(160.0, 55.0)], "height double, weight double")
    both = PR.union_labelled(male.withColumn("label", F.lit(1)), female.withColumn("label", F.lit(2)))
    assert row_count(both).first().n == 3


def test_seeded_shuffle_is_a_permutation(spark):
    df = spark.range(50).withColumnRenamed("id", "k")
    a = [r.k for r in shuffle_rows(df, 7, ["k"]).collect()]
    b = [r.k for r in shuffle_rows(df.repartition(5), 7, ["k"]).collect()]
    assert a == b and sorted(a) == list(range(50)) and a != list(range(50))


def test_metrics_on_fixed_predictions(spark):
    preds = spark.createDataFrame([(1, 1.0, 4.0, 5.0), (0, 1.0, 2.0, 2.0)],
                                  "label int, prediction double, rating double, guess double")
    assert accuracy(preds).first().accuracy == 0.5
    assert rmse(preds, "rating", "guess").first().rmse == pytest.approx((0.5) ** 0.5)


def test_pairs_are_read_from_bracketed_groups(spark):
    from coursepulse.operators.records import measurement_groups
    # Made-up body lines: integers, spaces inside brackets, a group with no comma, a blank line.
    lines = spark.createDataFrame([("  [1.0, 2.5], [3, 4],",), ("[ 5 ,6 ], [7 8], [9,10,11]",), ("   ",)], "line string")
    got = [(r.pair_no, r.height, r.weight, r.well_formed)
           for r in measurement_groups(lines).orderBy("line", "pair_no").collect()]
    assert got == [(1, 1.0, 2.5, True), (2, 3.0, 4.0, True),
                   (1, 5.0, 6.0, True), (2, 78.0, None, False), (3, 9.0, 10.0, True)]


def test_isotonic_fit_pools_violators(spark):
    from coursepulse.ml import models as M
    train = PR.assemble(spark.createDataFrame([(1.0, 1.0), (2.0, 4.0), (3.0, 2.0), (4.0, 5.0)],
                                              "square double, price double"), ["square"])
    test = PR.assemble(spark.createDataFrame([(0.0,), (1.5,), (2.5,), (9.0,)], "square double"), ["square"])
    model = M.isotonic_regression(train, label="price")
    assert [r.prediction for r in model.transform(test).orderBy("square").collect()] == pytest.approx([1, 2, 3, 5])


@pytest.mark.parametrize("n, fraction, seed", [(1000, 0.2, 1), (2500, 0.3, 7), (6000, 0.2, 99), (1200, 0.3, 5)])
def test_split_share_is_on_target(spark, n, fraction, seed):
    from coursepulse.operators.sampling import assign_split
    df = spark.range(n).withColumn("cls", (F.col("id") % 5 == 0).cast("int"))
    tagged = assign_split(df, ["id"], fraction, seed, strata=["cls"])
    shares = {r.cls: r.share for r in tagged.groupBy("cls").agg(F.avg(F.col("is_test").cast("double")).alias("share")).collect()}
    assert all(abs(s - fraction) <= 0.01 for s in shares.values()), shares


def test_topic_lines_replace_bytes_that_are_not_utf8(spark):
    # Made up for the test: the last byte is not valid UTF-8.
    records = spark.createDataFrame([(bytearray("né ".encode() + b"\xff"), 0), (None, 1)], "value binary, n int")
    lines = topic_line_stream(records.select("value", F.timestamp_seconds("n").alias("published_at")))
    assert [r.value for r in lines.orderBy("arrived_at").collect()] == ["né �", None]
