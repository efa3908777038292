"""Corpus operators against brute-force versions, on small rows with odd cases. All texts are made up for the tests."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from coursepulse.llm import (
    decontaminate, language_model, mixing, near_dedup, personal_data, quality_model, quality_rules, repeated_text,
    token_counts, toxicity,
)
from coursepulse.llm.quality_rules import binomial_tail
from coursepulse.llm.words import hash_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = " ".join(f"w{i * 7919 % 1000}" for i in range(120))


def odd_texts():
    """Null, empty, blank, short, repeated, very long and non-Latin texts, near and exact copies."""
    copies = [BASE.replace(f"w{i * 7919 % 1000} ", "zz ", 1) for i in (5, 50)]
    long = " ".join(f"x{i * i % 5003}" for i in range(20_000))
    return [None, "", " \n\t ", "one", "one two", "ONE two", BASE, BASE, BASE.upper(), *copies, BASE[:300],
            long, long + " tail", "é😀 Łódź naïve " * 30, "a" * 5000, "same line\nsame line\n\nother", "mail a@b.example now"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "en", "clash") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, size string").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def as_rows(df, *columns, key="doc_id"):
    return {r[key]: tuple(r[c] for c in columns) for r in df.collect()}


def test_spread_sets_never_hide_an_overlap(spark):
    rng = np.random.default_rng(3)
    sets = []
    for n in (1, 5, 150, 150, 3000):
        base = rng.integers(0, 1 << 63, n, dtype=np.uint64)
        sets += [np.unique(np.append(base[int(n * cut):], rng.integers(0, 1 << 63, int(n * cut), dtype=np.uint64)))
                 for cut in (0, 0.05, 0.1, 0.3)]
    rows = [(i, len(s), near_dedup._spread(s).tolist()) for i, s in enumerate(sets)]
    a, b = (spark.createDataFrame(rows, f"{k} int, n{k} int, s{k} array<long>") for k in "ab")
    fits = near_dedup._may_overlap(F.col("na"), F.col("sa"), F.col("nb"), F.col("sb"), 80)
    passed = {(r.a, r.b) for r in a.join(b, F.col("a") < F.col("b")).where(fits).collect()}
    linked = {(i, j) for j in range(len(sets)) for i in range(j)
              if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))}
    assert linked and linked <= passed
    assert (8, 11) not in passed


def test_near_duplicates_match_all_pairs(spark, docs, empty):
    sets = {}
    for i, t in enumerate(odd_texts()):
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = as_rows(near_dedup.near_duplicates(docs), "n_shingles", "component_id", "kept")
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_dedup.near_duplicates(empty).count() == 0
    twice = docs.unionByName(docs)
    assert near_dedup.without_near_duplicates(twice).count() == sum(group[i] == i for i in group)


def test_crowded_nodes_are_settled_exactly(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "SMALL_NODE", 2)
    words = BASE.split()
    texts = [" ".join([*words[:i], "new", *words[i + 1:]]) for i in range(30)] + [BASE]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in near_dedup.near_duplicates(docs).collect()} == {0}


def test_repeated_passages_match_a_byte_scan(docs, empty):
    seen, expected = {}, {}
    for i, t in enumerate(odd_texts()):
        b = (t or "").encode()
        gone = set()
        for k in range(len(b) - 49):
            if seen.setdefault(b[k:k + 50], i) < i:
                gone.update(range(k, k + 50))
        runs = sum(k - 1 not in gone for k in gone)
        expected[i] = (len(b), len(gone), runs, bytes(x for k, x in enumerate(b) if k not in gone))
    clashing = docs.withColumn("spans", F.lit("clash"))
    found = as_rows(repeated_text.without_repeated_text(clashing), "n_bytes", "n_removed", "n_spans", "left")
    assert {i: (*counts, bytes(left)) for i, (*counts, left) in found.items()} == expected
    assert repeated_text.without_repeated_text(empty).count() == 0


def test_measures_match_a_plain_count(docs, empty):
    found = as_rows(quality_rules.with_measures(docs), "n_words", "word_chars", "n_dup_lines", "n_repeat_words")
    for i, t in enumerate(odd_texts()):
        w = WORD.findall(t or "")
        runs = Counter(zip(w, w[1:], w[2:]))
        inside = {k + j for k in range(len(w) - 2) if runs[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        assert found[i] == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(inside))
    assert quality_rules.judge(empty, empty.select("doc_id", F.lit(1).alias("quality"))).count() == 0


def test_binomial_tail_is_exact(spark):
    from math import comb
    rows = spark.createDataFrame([(0, 10), (3, 1000), (5, 2000), (40, 100)], "k long, n long")
    for r in rows.withColumn("p", binomial_tail(F.col("k"), F.col("n"), 0.01)).collect():
        exact = sum(comb(r.n, i) * 0.01 ** i * 0.99 ** (r.n - i) for i in range(r.k + 1)) if r.k < r.n * 0.01 else 1
        assert r.p == pytest.approx(exact)


def test_rules_reject_symbols_and_keep_good_texts(spark):
    rows = [(i, "fine words " * 30 if i % 4 else "b@d $$$ ### " * 30, "en") for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    assert {(r.doc_id % 4 != 0, r.passed) for r in quality_rules.judge(docs, labels).collect()} == {(True, True), (False, False)}


def test_a_few_hundred_labels_in_a_language_are_enough_for_a_rule(spark):
    sizes = {"de": 300, "en": 300, "es": 300, "fr": 80}
    rows = [(f"{lang}{i}", "b@d $$$ ### " * 20 if i % 8 == 0 else "fine words " + BASE, lang) for lang, n in sizes.items() for i in range(n)]
    bad = {key for key, text, _ in rows if "$" in text}
    docs = spark.createDataFrame(rows, "doc_id string, text string, lang string")
    labels = spark.createDataFrame([(key, int(key not in bad)) for key, _, _ in rows], "doc_id string, quality int")
    rejected = {r.doc_id for r in quality_rules.judge(docs, labels).where(~F.col("passed")).collect()}
    assert rejected == {key for key in bad if not key.startswith("fr")}


def test_null_and_empty_languages_share_the_error_level(spark):
    rows = [(i, "b@d $$$ ### " * 20 if i % 8 == 0 else "fine words " + BASE, None if i % 16 < 8 else "") for i in range(368)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 8 != 0).cast("int").alias("quality"))
    alone = docs.where("lang IS NULL")  # 161 good labels are enough for one language, but not for each of two
    assert not quality_rules.judge(alone, labels).where(~F.col("passed")).isEmpty()
    assert quality_rules.judge(docs, labels).where(~F.col("passed")).isEmpty()


def test_contamination_matches_a_window_search(spark, docs, empty):
    items = [(1, " ".join(BASE.split()[20:50])), (2, "One, two!"), (3, None), (4, "..."), (5, "not there at all")]
    split, windows = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), defaultdict(set)
    low = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    for i, t in items:
        w = split.findall(low(t))
        for k in range(len(w) - min(13, len(w)) + 1 if w else 0):
            windows[tuple(w[k:k + 13])].add(str(i))
    found = as_rows(decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string")),
                    "n_words", "n_hit", "items")
    for i, t in enumerate(odd_texts()):
        w, hit, ids = split.findall(low(t)), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    ids |= windows[tuple(w[k:k + n])]
        assert found[i] == (len(w), len(hit), sorted(ids))
    assert decontaminate.contamination(empty, empty.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_filters_judge_rows_without_an_id_or_with_a_shared_one_by_themselves(spark, scratch):
    empty_rows = [(None, ""), (None, ""), (9, None), (9, None)]
    other, third = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    spark.createDataFrame([(1, " ".join(BASE.split()[20:50]))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(None, BASE), (None, other), (7, BASE), (7, third), (8, other), *empty_rows], "doc_id long, text string")
    clean = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert Counter(map(tuple, clean.collect())) == Counter([(None, other), (7, third), (8, other), *empty_rows])
    single = corpus_pipeline.keep_one_of_near_copies(spark, docs, scratch)
    assert Counter(r.text for r in single.collect()) == Counter([BASE, other, third, *(t for _, t in empty_rows)])


def test_personal_data_spans_and_masks(spark):
    texts = ["a@b.c%d@e.f 1.2.3.4.5.6.7.8", "4111-1111-1111-1111 / 4111-1111-1111-1112", "+1 (017) 555-7713, 256.1.1.1",
             "konto GB82 WEST 1234 5698 7654 32", "call 212-555-1234, not 212-555-1234" + " x" * 30 + " 212-555-1234", None, "", "é 😀 a@b.cc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = as_rows(personal_data.with_personal_data(docs).withColumn("s", personal_data.span_list(F.col("personal_data"))), "s")
    assert [spans[i][0] for i in range(8)] == [
        "email:0:5,email:5:11,ip:12:19,ip:20:27", "card:0:19", "phone:0:17", "iban:6:33", "local_phone:5:17,local_phone:23:35",
        "", "", "email:4:10"]
    masked = as_rows(personal_data.mask_personal_data(docs), "text")
    assert masked[1][0] == "<CARD> / 4111-1111-1111-1112" and masked[5][0] is None and masked[7][0] == "é 😀 <EMAIL>"


def test_account_numbers_end_where_their_country_says(spark):
    # Example numbers from the public description of the format, in sentences made up for the test.
    texts = ["IBAN DE89370400440532013000 The rest", "DE89 3704 0044 0532 0130 00 Danke", "DE89 3704 0044 0532 0130 00 12 euros",
             "DE89370400440532013000 GB82 WEST 1234 5698 7654 32 A", "DE89 3704 0044 0532 0130 01 Danke", "DE893704004405320130001"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = as_rows(personal_data.mask_personal_data(docs), "text")
    assert [masked[i][0] for i in range(6)] == [
        "IBAN <IBAN> The rest", "<IBAN> Danke", "<IBAN> 12 euros", "<IBAN> <IBAN> A", *texts[4:]]
    spans = as_rows(personal_data.with_personal_data(docs).withColumn("s", personal_data.span_list(F.col("personal_data"))), "s")
    assert [spans[i][0] for i in range(6)] == ["iban:5:27", "iban:0:27", "iban:0:27", "iban:0:22,iban:23:50", "", ""]


def test_mix_meets_targets_within_three_passes(spark, docs, empty):
    rows = [(i, "w " * (i % 90), "ab"[i % 7 == 0] if i % 11 else None) for i in range(3000)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned, filled = mixing.mix(many)
    taken = mixing.words_taken(planned, filled).collect()
    sums = defaultdict(lambda: [0, 0])
    for r in taken:
        assert r.taken <= 3 * r["size"]
        sums[r.source][0] = r.target
        sums[r.source][1] += r.taken
    assert all(abs(got - target) <= 0.02 * target + 3 for target, got in sums.values())
    assert sum(t for t, _ in sums.values()) == pytest.approx(sum(i % 90 for i in range(3000)))
    again = mixing.words_taken(*mixing.mix(many.repartition(5))).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, taken))
    text = mixing.mixed_texts(many, filled)
    assert text.agg(F.sum(F.size(F.split("text", " ")))).first()[0] == sum(r.taken for r in taken)
    assert mixing.words_taken(*mixing.mix(docs)).count() == docs.count()
    assert mixing.words_taken(*mixing.mix(empty)).count() == 0


def test_blocks_come_in_a_shuffled_order(spark):
    for blocks in (1, 2, 3, 90, 1001, 2310):
        orders = []
        for seed in (1, 2):
            place = mixing.shuffled(F.col("id"), F.lit(blocks), F.lit(seed))
            orders.append([r.p for r in spark.range(blocks).select("id", place.alias("p")).orderBy("id").collect()])
            assert sorted(orders[-1]) == list(range(blocks))
        if blocks > 3:
            assert orders[0] != orders[1]
            steps = Counter(b - a for a, b in zip(orders[0], orders[0][1:]))
            assert max(steps.values()) < blocks / 10  # in a plain or evenly spaced order one step prevails


def test_all_stages_keep_rows_without_text_and_tell_shared_ids_apart(spark, scratch):
    rng = np.random.default_rng(12)
    good = [" ".join(f"fine{n}" for n in rng.integers(0, 300, 150)) for _ in range(84)]
    poor = [f"$$$ ### {i} " * 30 for i in range(40)]
    odd = [(None, good[0]), (None, good[1]), (7, good[2]), (7, good[3]), (7, good[3]), (8, None), (8, ""), (None, None)]
    rows = odd + [(100 + i, t) for i, t in enumerate(poor + good[4:])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    labels = [(i, int("$" not in t), 0) for i, t in rows if i and i >= 100]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, "not in any text")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, scratch).checkpoint()
        assert docs.where("length(text) > 0 IS NOT TRUE").count() == 3
    assert Counter((r.doc_id, r.text) for r in docs.where("length(text) > 0").collect()) == Counter(
        [*odd[:4], *((140 + i, t) for i, t in enumerate(good[4:]))])
    for table in (docs, docs.union(docs)):
        mixed = corpus_pipeline.mix_sources(spark, table, scratch).collect()
        texts, words = defaultdict(list), 0
        for r in table.collect():
            texts[r.doc_id].append(r.text or "")
            words += len((r.text or "").split())
        assert all(any(r.text in t for t in texts[r.doc_id]) for r in mixed)
        assert abs(sum(len(r.text.split(" ")) for r in mixed) - words) <= 20


def test_token_counts_equal_the_tokenizer(docs, empty):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    more = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(
        [(100, "He'll <|endoftext|>pay £5\x1cnow ok İstanbul 漢字 <|EndOfText|>")], "doc_id long, text string"))
    for r in token_counts.with_token_counts(more, path).collect():
        assert r.n_tokens == len(tokenizer.encode(r.text or "", add_special_tokens=False))
    assert token_counts.with_token_counts(empty, path).count() == 0


def test_models_learn_and_score_odd_texts(spark, docs, empty):
    rng = np.random.default_rng(1)
    plain = [" ".join(f"v{n}" for n in rng.integers(0, 300, 40)) for _ in range(600)]
    rows = [(i, t + (" awful nasty" if i % 5 == 0 else "") + (" %%%" * 20 if i % 3 == 0 else "")) for i, t in enumerate(plain)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    grades = texts.select("doc_id", F.when(F.col("doc_id") % 3 == 0, 0).otherwise(2).alias("grade"))
    model = quality_model.train(texts, grades)
    assert np.all(np.diff(model.thresholds) >= 0)
    graded = quality_model.with_grades(texts, model).collect()
    assert np.mean([(r.tails[0] >= 0.5) == (r.doc_id % 3 != 0) for r in graded]) > 0.97
    labels = texts.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    scorer = toxicity.train(texts, labels)
    held_out = toxicity.with_toxicity(texts.where("doc_id >= 400"), scorer).collect()
    assert np.mean([(r.toxicity >= 0.3) == (r.doc_id % 5 == 0) for r in held_out]) > 0.95
    assert all(0 <= r.toxicity <= 1 for r in toxicity.with_toxicity(docs, scorer).collect())
    assert quality_model.with_grades(docs, model).where("expected_grade IS NULL").count() == 0
    nothing = quality_model.train(empty, grades.limit(0)), toxicity.train(empty, labels.limit(0))
    assert quality_model.with_grades(docs, nothing[0]).count() == toxicity.with_toxicity(docs, nothing[1]).count() == docs.count()


def test_language_model_prefers_familiar_order(spark, docs, empty):
    rows = [(i, "the cat sat on the mat and the dog lay by the door " * 40) for i in range(60)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    frequent = language_model.frequent_words(texts)
    parameters = language_model.train(texts, frequent)
    two = spark.createDataFrame([(0, rows[0][1]), (1, " ".join(sorted(rows[0][1].split())))], "doc_id long, text string")
    familiar, shuffled = (r.mean_log_likelihood for r in language_model.with_likelihood(two, frequent, parameters).orderBy("doc_id").collect())
    assert familiar > shuffled + 0.3
    scored = as_rows(language_model.with_likelihood(docs, frequent, parameters), "n_words", "log_likelihood")
    assert scored[0] == scored[1] == (0, 0.0) and all(np.isfinite(x) for _, x in scored.values())
    assert len(language_model.train(empty, language_model.frequent_words(empty))) == len(parameters)


def test_rare_words_score_by_their_own_counts(spark):
    common = [f"c{i}" for i in range(language_model.VOCABULARY)]
    entry = lambda w: int(hash_words(pa.array([w])).hashes[0]) % language_model.HASHED
    usual = "usual"
    odd = next(w for w in (f"odd{i}" for i in range(10_000)) if entry(w) == entry(usual))
    texts = [" ".join(common[:768])] * 50 + [f"c1 c2 {usual} c3 c4"] * 20 + [f"c1 c2 {odd} c3 c4"] + [f"c1 c2 {usual} c3 c4"]
    docs = spark.createDataFrame([(i // 2 * 2, t) for i, t in enumerate(texts)], "doc_id long, text string")
    frequent = language_model.frequent_words(docs)
    scored = language_model.with_likelihood(docs, frequent, language_model.new_parameters()).where("n_words = 5").collect()
    by_text = defaultdict(set)
    for r in scored:
        by_text[r.text].add(round(r.log_likelihood, 6))
    assert len(scored) == 22 and all(len(s) == 1 for s in by_text.values())
    (a,), (b,) = by_text[f"c1 c2 {usual} c3 c4"], by_text[f"c1 c2 {odd} c3 c4"]
    assert a - b == pytest.approx(np.log(21), abs=1e-4)


def test_training_learns_from_every_position(spark):
    cycle = pa.array([" ".join(f"p{i}" for i in range(16)) + " p0 p1"])
    docs = spark.createDataFrame([(" ".join(f"p{i}" for i in range(16)),)], "text string").select(
        F.repeat(F.concat("text", F.lit(" ")), 4000).alias("text"))
    frequent = language_model.frequent_words(docs)
    network, words = language_model.Network(language_model.train(docs, frequent)), hash_words(cycle)
    numbers, at = language_model.word_numbers(words, frequent), np.arange(2, 16)
    chances = network.log_chances(language_model.neighbours(numbers, words.splits, at), numbers[at])
    assert chances.min() > np.log(1 / 16)
