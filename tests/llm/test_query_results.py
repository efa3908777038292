"""Results of the corpus queries over stored tables, against plain versions. All texts are made up for the tests."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from coursepulse.llm import language_model, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def families():
    """Texts in families whose members differ in a few words, so that many pairs lie near the limit of similarity."""
    rng = np.random.default_rng(8)
    texts = [None, "", "Three word text", "three WORD text", "#tag $5 <b> | 100% & *\n\nline\nline\n line"]
    for family in range(40):
        words = [f"f{family}x{k}" for k in rng.integers(0, 400, rng.integers(60, 200))]
        for _ in range(8):
            copy = list(words)
            for k in rng.integers(0, len(words), rng.integers(0, 1 + len(words) // 18)):
                copy[k] = f"new{rng.integers(1000)}"
            texts.append(" ".join(copy))
    return texts


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    rows = [(i, t, "en", "web") for i, t in enumerate(families())]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    documents.repartition(4).write.parquet(str(folder / "documents.parquet"))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, len(rows), 2)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def test_every_link_at_the_limit_of_four_word_shingles_is_found(spark, tables):
    sets = []
    for text in families():
        w = WORD.findall((text or "").lower())
        sets.append({tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    group, close = list(range(len(sets))), 0
    for j, b in enumerate(sets):
        for i, a in enumerate(sets[:j]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                close += 100 * len(a & b) < 85 * len(a | b)
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert close > 50  # enough pairs just above the limit
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in queries.document_near_duplicates(spark, tables).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_repeated_text_query_matches_a_byte_scan(spark, tables):
    seen, expected = {}, {}
    for i, text in enumerate(families()):
        raw, gone = (text or "").encode(), set()
        for k in range(len(raw) - 49):
            if seen.setdefault(raw[k:k + 50], i) < i:
                gone.update(range(k, k + 50))
        left = bytes(x for k, x in enumerate(raw) if k not in gone)
        expected[i] = (len(raw), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(left).hexdigest())
    assert sum(spans > 1 for _, _, spans, _ in expected.values()) > 50
    found = queries.document_repeated_text(spark, tables).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == expected


def test_quality_query_counts_symbols_and_applies_fixed_limits(spark, tables):
    found = {r.doc_id: r for r in queries.document_quality_rules(spark, tables).collect()}
    texts = families()
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        w, r = WORD.findall(text or ""), found[i]
        runs = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + j for k in range(len(w) - 2) if runs[tuple(w[k:k + 3])] > 1 for j in range(3)}
        failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
        assert (r.n_symbols, r.base_failed) == (len(re.findall(r"[#*$%&|<>]", text or "")), failed)
        assert r.kept != failed  # all labelled texts are good, so no rule may reject more


def test_language_model_predicts_held_out_texts_better_than_word_counts(spark):
    rng = np.random.default_rng(4)
    follows = rng.permutation(200)

    def text():
        words = [int(rng.integers(200))]
        while len(words) < 400:  # three words in four follow from the one before
            words.append(int(follows[words[-1]]) if rng.random() < 0.75 else int(rng.integers(200)))
        return " ".join(f"w{x}" for x in words)

    known, new = ([(i, text()) for i in range(n)] for n in (2000, 50))
    docs, held_out = (spark.createDataFrame(rows, "doc_id long, text string").repartition(2) for rows in (known, new))
    counts = language_model.word_counts(docs)
    frequent = language_model.most_frequent(counts)
    scored = language_model.with_likelihood(held_out, frequent, language_model.train(docs, frequent), counts=counts)
    seen = Counter(w for _, t in known for w in t.split())
    total = sum(seen.values())
    by_count = np.mean([np.log(seen[w] / total) for _, t in new for w in t.split()])
    rows = scored.collect()
    assert all(r.n_words == 400 for r in rows)
    assert np.mean([r.mean_log_likelihood for r in rows]) > by_count + 1
