"""Quality rules whose thresholds are certified on labelled texts.

A rule rejects a text when one of its measures, such as the share of symbols, is above that
measure's cutoff. Which rule a stratum (a language, say) gets isn't set by hand: its labelled good
texts tell how often a rule would reject wrongly, and an exact binomial test decides whether that
rate is below the allowed one. Rules bound all measures together and are tested along one fixed
path, from the mildest to the strictest, until the first that can't be certified. Such a path needs
no correction within a stratum, so every rule is tested against the whole allowed rate; only across
strata the error level is divided by their number (Bonferroni). With four strata, 217 labelled good
texts are enough for a rule that rejects none of them. A stratum with fewer gets no rule and keeps
its texts.

Everything runs as built-in column functions, text by text, and one small table of counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.native import let, words
from coursepulse.session import checkpoint_root

SYMBOLS = "#*$%&|<>"
#: Measures that rules bound from above.
MEASURES = ("symbol_share", "capital_share", "exclaim_share", "duplicate_line_share", "repeat_share")
#: Cutoffs of all measures in each rule of the path. Signs of junk are bounded first: lists and songs
#: repeat themselves too, so a bound on repetition that good texts break mustn't end the path early.
PATH = (
    *((c, capitals, c, 1.0, 1.0) for c, capitals in (
        (0.7, 0.7), (0.5, 0.7), (0.4, 0.7), (0.3, 0.5), (0.2, 0.4), (0.15, 0.3), (0.1, 0.2), (0.05, 0.15))),
    *((0.05, 0.15, 0.05, c, c) for c in (0.7, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05)),
    (0.02, 0.1, 0.02, 0.05, 0.05),
)
#: Share of a stratum's good texts that its rule may reject, and the chance that this bound fails.
MAX_FALSE_REJECTION, ERROR_LEVEL = 0.02, 0.05


#: Bits that hold a run's place next to its hash when runs are sorted as plain numbers.
_PLACE_BITS = 28


def _run_hashes(found: Column) -> Column:
    """A hash of each run of three words."""
    return F.transform(F.slice(found, 1, F.greatest(F.size(found) - 2, F.lit(0))),
                       lambda w, i: F.xxhash64(w, F.get(found, i + 1), F.get(found, i + 2)))


def _covered(places: Column) -> Column:
    """Words inside runs of three that start at the given places, in order."""
    return F.aggregate(F.transform(places, lambda p, i: F.least(
        F.lit(3).cast("long"), F.coalesce(F.get(places, i + 1) - p, F.lit(3).cast("long")))),
        F.lit(0).cast("long"), lambda a, b: a + b)


def _with_repeated_words(df: DataFrame, runs: str, out: str) -> DataFrame:
    """Count the words inside runs of three that occur twice or more in the text, the first time included.

    Texts without a repeated run need no more than a distinct count. In the others, hashes that
    carry their place in the low bits are sorted as plain numbers, and equal ones end up side by
    side; where two different runs agree in the bits that are left, whole hashes are sorted.
    """
    whole, some = F.col(runs), F.col("_sorted")
    mask = (1 << _PLACE_BITS) - 1
    repeated = F.size(F.array_distinct(whole)) < F.size(whole)
    df = df.withColumn("_sorted", F.when(repeated, F.sort_array(F.transform(
        whole, lambda h, i: h.bitwiseAND(F.lit(~mask)).bitwiseOR(i.cast("long"))))))

    def run(x: Column) -> Column:
        return F.get(whole, x.bitwiseAND(F.lit(mask)).cast("int"))

    def side_by_side(sort: Column, same) -> Column:
        return F.filter(sort, lambda x, i: F.coalesce(same(x, F.get(sort, i + 1)), F.lit(False))
                        | F.coalesce(same(x, F.get(sort, i - 1)), F.lit(False)))

    near = side_by_side(some, lambda x, y: F.shiftright(x, _PLACE_BITS) == F.shiftright(y, _PLACE_BITS))
    df = df.withColumn("_near", near)
    clash = F.exists(F.sequence(F.lit(1), F.size("_near") - 1), lambda i: (
        F.shiftright(F.get("_near", i), _PLACE_BITS) == F.shiftright(F.get("_near", i - 1), _PLACE_BITS))
        & (run(F.get("_near", i)) != run(F.get("_near", i - 1))))
    fully = let(F.sort_array(F.transform(whole, lambda h, i: F.struct(h.alias("h"), i.cast("long").alias("i")))),
                lambda s: F.transform(side_by_side(s, lambda x, y: x["h"] == y["h"]), lambda x: x["i"]))
    places = F.when(clash | (F.size(whole) > mask), fully).otherwise(
        F.transform("_near", lambda x: x.bitwiseAND(F.lit(mask))))
    df = df.withColumn("_places", F.when(F.size("_near") > 1, F.sort_array(places)))
    return df.withColumn(out, F.coalesce(_covered(F.col("_places")), F.lit(0).cast("long"))).drop(
        "_sorted", "_near", "_places")


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by counts over the whole text and the measures that rules use.

    Words are runs without white space. A null or empty text has no words and measures of 0.
    Every row is measured by itself.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def count(chars: str) -> Column:
        rest = whole
        for c in chars:
            rest = F.replace(rest, F.lit(c), F.lit(""))
        return (F.octet_length(whole) - F.octet_length(rest)).cast("long")

    counted = docs.withColumns({
        "_words": words(whole), "n_symbols": count(SYMBOLS), "_exclaims": count("!"),
        "_capitals": F.length(F.regexp_replace(whole, "[^A-Z]++", "")),
        "_lines": F.filter(F.split(whole, "\n"), lambda line: line.rlike("[^ \\t\\n\\u000B\\f\\r]")),
    }).drop(text).withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "_n_lines": F.size("_lines"), "_runs": _run_hashes(F.col("_words")),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    }).drop("_words", "_lines")
    counted = _with_repeated_words(counted, "_runs", "n_repeat_words")

    def share(part: str, total: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(total)), F.lit(0.0))

    return counted.withColumns({
        "symbol_share": share("n_symbols", "word_chars"), "capital_share": share("_capitals", "word_chars"),
        "exclaim_share": share("_exclaims", "n_words"), "duplicate_line_share": share("n_dup_lines", "_n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
    }).drop("_n_lines", "_runs", "_capitals", "_exclaims")


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """The exact chance of at most ``k`` successes in ``n`` trials of chance ``p``; 1 from ``k >= n * p`` on.

    The chance of ``k`` is built up in logarithms and the smaller counts follow from it by their
    ratios, so that nothing underflows.
    """
    odds = p / (1 - p)
    steps = F.filter(F.sequence(F.lit(0).cast("long"), k), lambda i: i < k)
    last = F.aggregate(steps, n * F.lit(1.0) * F.log1p(F.lit(-p)),
                       lambda total, i: total + F.log((n - i) / (i + 1.0) * odds))
    tail = F.aggregate(steps, F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")), lambda a, i: let(
        a["term"] * (k - i) / ((n - k + i + 1.0) * odds),
        lambda t: F.struct(t.alias("term"), (a["sum"] + t).alias("sum"))), lambda a: a["sum"])
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.exp(last) * tail)


def _broken(cutoffs: Sequence[float] | Column) -> Column:
    """Whether any measure is above its cutoff."""
    return reduce(Column.__or__, (F.col(m) > cutoffs[i] for i, m in enumerate(MEASURES)))


def certified_cutoffs(measured: DataFrame, stratum: str = "stratum", good: str = "good",
                      max_false_rejection: float = MAX_FALSE_REJECTION,
                      error_level: float = ERROR_LEVEL) -> DataFrame:
    """The rule of each stratum, as ``cutoffs`` in the order of ``MEASURES``: of the certified ones that
    reject any bad text, the one that rejects most bad texts, the mildest of equals.

    ``measured`` holds labelled texts with their measures; ``good`` is true for texts to keep.
    A stratum without a certified rule has no row.
    """
    tests = F.array(*(F.struct(
        F.lit(step).alias("step"), F.count_if(F.col(good) & _broken(cutoffs)).alias("wrong"),
        F.count_if(~F.col(good) & _broken(cutoffs)).alias("right")) for step, cutoffs in enumerate(PATH)))
    per_stratum = measured.groupBy(stratum).agg(F.count_if(F.col(good)).alias("n"), tests.alias("tests"))
    strata = measured.agg(F.count_distinct(F.struct(stratum)).alias("strata"))
    level = F.lit(error_level) / F.greatest(F.col("strata"), F.lit(1))
    chance = binomial_tail(F.col("t.wrong"), F.col("n"), max_false_rejection)
    tested = (per_stratum.crossJoin(F.broadcast(strata))  # one row
              .select(stratum, "n", "strata", F.explode("tests").alias("t"))
              .select(stratum, "t.*", (chance <= level).alias("certified")))
    until_failure = tested.groupBy(stratum).agg(
        F.coalesce(F.min(F.when(~F.col("certified"), F.col("step"))), F.lit(len(PATH))).alias("failed"),
        F.collect_list(F.struct("right", (-F.col("step")).alias("mildness"))).alias("tests"))
    usable = F.filter("tests", lambda t: (-t["mildness"] < F.col("failed")) & (t["right"] > 0))
    path = F.array(*(F.array(*map(F.lit, cutoffs)) for cutoffs in PATH))
    return (until_failure.select(stratum, (-F.array_max(usable)["mildness"]).alias("step")).dropna(subset=["step"])
            .select(stratum, F.get(path, F.col("step")).alias("cutoffs")))


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang",
          quality: str = "quality") -> DataFrame:
    """Measure every text and keep it unless the certified rule of its stratum rejects it.

    ``labels`` has ``key`` and ``quality`` (1: good, 0: bad); rows with nulls in them are left
    out, and a key labelled both ways counts as good. Returns ``key``, the counts, the measures
    and ``passed``, one row for each row of ``docs``. A null stratum is a stratum of its own.
    """
    checkpoint_root(docs.sparkSession)
    measured = with_measures(docs.select(key, text, F.col(stratum).alias("stratum")), text).checkpoint()
    rated = labels.select(key, quality).dropna().groupBy(key).agg((F.max(quality) == 1).alias("good"))
    rules = certified_cutoffs(measured.join(rated, key)).withColumnRenamed("stratum", "_stratum")
    return (measured.alias("m").join(rules, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
            .withColumn("passed", ~F.coalesce(_broken(F.col("cutoffs")), F.lit(False))).drop("cutoffs", "_stratum"))
