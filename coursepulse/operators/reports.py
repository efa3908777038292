"""Reports over course clicks: pairs of courses, scorecards, search terms, spikes, page titles, delays and retries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.text import trim_control

#: Courses of one visitor that a task pairs with all their others at a time.
PAIR_LOT = 256

#: Names of the parameters that hold the search text in referrers of search engines.
SEARCH_PARAMETERS = ["query=", "wd=", "word=", "text=", "q="]


def hourly_course_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per (hour, course_id); the hour is the ``yyyyMMddHH`` of the line's time."""
    return clicks.groupBy(F.substring("time", 1, 10).alias("hour"), "course_id").agg(F.count("*").alias("click_count"))


def courses_viewed_together(clicks: DataFrame, n: int = 10) -> DataFrame:
    """For each course, the ``n`` others that most of its visitors viewed too; ties go to the smaller id.

    A visitor's courses are cut into lots, and each lot is paired with all of them on its own, so
    someone who viewed every course is shared out over many tasks. Each pair is counted once, added
    up before the shuffle, and turned round afterwards.
    """
    viewed = clicks.select("ip", "course_id").distinct()
    lots = viewed.groupBy("ip").agg(F.ceil(F.count("*") / PAIR_LOT).cast("int").alias("lots")).where("lots > 0")
    sized = viewed.join(lots, "ip")
    one = sized.select("ip", F.pmod(F.hash("course_id"), F.col("lots")).alias("lot"), F.col("course_id").alias("a"))
    two = sized.select("ip", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)).alias("lot"), F.col("course_id").alias("b"))
    pairs = one.join(two, ["ip", "lot"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("visitors"))
    both = F.explode(F.array(F.struct(F.col("a").alias("course_id"), F.col("b").alias("other_course_id")),
                             F.struct(F.col("b").alias("course_id"), F.col("a").alias("other_course_id"))))
    order = Window.partitionBy("course_id").orderBy(F.desc("visitors"), "other_course_id")
    return pairs.select(both.alias("pair"), "visitors").select("pair.*", "visitors").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= n).select("course_id", "rank", "other_course_id", "visitors")


def course_scorecard(clicks: DataFrame, ratings: DataFrame) -> DataFrame:
    """Clicks, visitors, ratings and mean rating of every course that has clicks or ratings.

    Both sides are added up by course before they meet, and a course that only one side knows keeps its line.
    """
    viewed = clicks.groupBy("course_id", "ip").agg(F.count("*").alias("clicks")).groupBy(
        F.col("course_id").cast("bigint").alias("course_id")).agg(
        F.sum("clicks").alias("click_count"), F.count("*").alias("visitors"))
    rated = ratings.groupBy("course_id").agg(F.count("*").alias("ratings"), F.avg("rating").alias("mean_rating"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("click_count", "visitors", "ratings")]
    return viewed.join(rated, "course_id", "full").select("course_id", *counts, "mean_rating")


def percent_decoded(text: Column) -> Column:
    """Form-encoded text: ``+`` is a space and ``%`` with two hex digits a byte; any other ``%`` stays. Bad UTF-8 becomes U+FFFD."""
    return F.url_decode(F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"))


def search_text(referer: Column) -> Column:
    """The decoded search text of a referrer: the first search parameter of its query string. NULL when there is none."""
    address = F.substring_index(referer, "#", 1)
    query = F.when(F.contains(address, F.lit("?")), F.substr(address, F.locate("?", address) + 1))
    pieces = F.split(query, "&")

    def named(piece: Column) -> Column:
        found = F.lit(False)
        for name in SEARCH_PARAMETERS:
            found = found | piece.startswith(name)
        return found

    value = F.get(F.filter(pieces, named), F.lit(0))
    return trim_control(percent_decoded(F.substr(value, F.locate("=", value) + 1)))


def search_terms(terms: DataFrame) -> DataFrame:
    """Clicks per (course_id, term) of clicks that carry a non-empty ``term``."""
    return terms.where("term != ''").groupBy("course_id", "term").agg(F.count("*").alias("click_count"))


def _hour_number(hour: Column) -> Column:
    """Hours since the epoch of a ``yyyyMMddHH`` hour."""
    return F.floor(F.unix_timestamp(F.to_timestamp(hour, "yyyyMMddHH")) / 3600)


def click_spikes(hourly: DataFrame, hours: int = 168, least: int = 5) -> DataFrame:
    """Hours with at least ``least`` clicks and more than three standard deviations above the mean of the ``hours`` before.

    Hours without clicks count as 0 without being made: the sums of counts and of their squares over
    the window are all that mean and deviation need. They are compared in whole numbers, so rounding
    never decides. Hours too near the first click of all courses have no full window and aren't judged.
    """
    timed = hourly.withColumn("at", _hour_number(F.col("hour")))
    before = Window.partitionBy("course_id").orderBy("at").rangeBetween(-hours, -1)

    def whole(x: Column) -> Column:
        return x.cast("decimal(38,0)")

    count = F.col("click_count").cast("decimal(18,0)")
    sums = {"total": F.sum(count).over(before), "squares": F.sum(count * count).over(before)}
    known = timed.withColumns({name: whole(F.coalesce(x, F.lit(0))) for name, x in sums.items()})
    # count > mean + 3 * deviation, with both sides times ``hours`` and then squared
    above = F.col("click_count") * hours - F.col("total").cast("bigint")
    spread = whole(F.col("squares") * hours) - whole(F.col("total") * F.col("total"))
    first = timed.agg(F.min("at").alias("first"))  # one row
    return known.join(F.broadcast(first)).where(
        (F.col("at") - F.col("first") >= hours) & (F.col("click_count") >= least) & (above > 0)
        & (whole(above.cast("decimal(19,0)") * above.cast("decimal(19,0)")) > whole(spread * 9))
    ).select("course_id", "hour", "click_count", (F.col("total").cast("double") / hours).alias("baseline_mean"))


def clicks_with_titles(clicks: DataFrame, puts: DataFrame) -> DataFrame:
    """Each click with the page title that was valid at its time, and the title's version.

    ``clicks`` carry ``row_key`` and ``at`` (epoch milliseconds), ``puts`` are writes of one cell per
    row key. Both are put in one order by time, and every click takes the last put before it: one
    sort for each row key, and no pairs of clicks and puts. Clicks of one key and moment have the
    same answer, so it is looked up once for all of them.
    """
    moments = clicks.select("row_key", "at").distinct().select(
        "row_key", "at", F.lit(None).cast("bigint").alias("put_id"), F.lit(None).cast("string").alias("value"),
        F.lit(1).alias("is_click"))
    writes = puts.select("row_key", F.col("version").alias("at"), "put_id", "value", F.lit(0).alias("is_click"))
    order = Window.partitionBy("row_key").orderBy("at", "is_click", "put_id")
    put = F.when(F.col("is_click") == 0, F.struct(F.col("value").alias("title"), F.col("at").alias("version")))
    valid = moments.unionByName(writes).withColumn("put", F.last(put, ignorenulls=True).over(order)).where("is_click = 1")
    return clicks.join(valid.select("row_key", "at", "put.title", "put.version"), ["row_key", "at"])


def publish_delays(requests: DataFrame) -> DataFrame:
    """Quantiles of ``delay`` in seconds per (topic, day): always a delay that occurs, from exact counts of each.

    Requests are counted per delay first, so the order is taken over distinct delays and not over requests.
    """
    counted = requests.groupBy("topic", "day", "delay").agg(F.count("*").alias("n"))
    by_delay = Window.partitionBy("topic", "day").orderBy("delay")
    whole_day = Window.partitionBy("topic", "day")
    running = counted.withColumns({"up_to": F.sum("n").over(by_delay), "total": F.sum("n").over(whole_day)})

    def quantile(thousandths: int, name: str) -> Column:
        return F.min(F.when(1000 * F.col("up_to") >= thousandths * F.col("total"), F.col("delay"))).alias(name)

    return running.groupBy("topic", "day").agg(
        F.sum("n").alias("requests"), quantile(500, "p50"), quantile(900, "p90"), quantile(990, "p99"), quantile(999, "p999"),
        F.max("delay").alias("longest"))


def retried_clicks(clicks: DataFrame, seconds: int = 60) -> DataFrame:
    """Clicks whose whole value the same topic partition held already, at most ``seconds`` before.

    Clicks carry ``published_at`` and ``digest``, a hash of the value that stands for it in the shuffle.
    """
    order = Window.partitionBy("topic", "partition", "digest").orderBy("published_at", "offset")
    earlier = F.lag(F.struct("offset", "published_at")).over(order)
    waited = F.unix_micros("published_at") - F.unix_micros("earlier.published_at")
    return clicks.withColumn("earlier", earlier).where(waited <= seconds * 1_000_000).select(
        "topic", "partition", "offset", F.col("earlier.offset").alias("previous_offset"))
