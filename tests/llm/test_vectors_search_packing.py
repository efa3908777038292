"""Search, whitening and packing against brute force and round trips. All texts and vectors are made up for the tests."""

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursepulse.llm import lexical_search, packing, queries, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def ranked_by_hand(docs, items, top):
    """Every item's best documents, each pair scored by itself."""
    held = {i: Counter(TERM.findall(lower(t))) for i, t in docs}
    lengths = {i: sum(c.values()) for i, c in held.items()}
    n, total = sum(1 for x in lengths.values() if x), sum(lengths.values())
    df = Counter(w for c in held.values() for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held.items():
            score = 0
            for word in TERM.findall(lower(text)):
                if c[word]:
                    size = 100 - 25 + 25 * lengths[i] * n // total
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[word] + 1)))
                    score += weight * (1_000_000_000 * c[word] // (1000 * c[word] + 12 * size))
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def test_search_equals_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "TABLE_SIZE", 20_000)  # several tables of documents a task
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK", 40)  # and several blocks of items
    rng = np.random.default_rng(4)
    word = lambda lang: f"{lang}{int(rng.zipf(1.3)) % 400}"
    texts = [" ".join(word("xyÉ"[i % 3]) for _ in range(int(rng.integers(1, 200)))) for i in range(700)]
    texts += [None, "", "... !", texts[5], texts[5], texts[6].upper(), " ".join(texts[:300])]
    items = [(i, " ".join(texts[i * 7].split()[:30])) for i in range(90)] + [(100, None), (101, "?!"), (102, "unheard"), (103, "x1 x1 X1")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = lexical_search.best_documents(docs.repartition(3), table.union(table))
    assert sorted(map(tuple, found.collect())) == ranked_by_hand(list(enumerate(texts)), items, 20)
    assert lexical_search.best_documents(docs.limit(0), table).count() == 0
    assert lexical_search.best_documents(docs, table.limit(0)).count() == 0
    without_id = docs.union(spark.createDataFrame([(None, "x1", "clash")], docs.schema))
    assert lexical_search.best_documents(without_id, table).where("doc_id IS NULL").count() == 0


def test_search_skips_pairs_that_cannot_rank(monkeypatch):
    """Documents without any of an item's words are never scored for it."""
    import pyarrow as pa
    items = lexical_search.Items.of(pa.array([1, 2]), pa.array(["a b", "c d"]))
    monkeypatch.setattr(lexical_search, "ITEM_NODES", (1, 1, 1))
    tree = lexical_search.ItemTree(items, lexical_search.Corpus(4, 8, np.array([2, 2, 2, 2])), 1)
    kept = []
    monkeypatch.setattr(tree, "keep", lambda item, scores, docs: kept.append((item, docs.tolist())))
    table = np.zeros((4, 130))
    row = {h: i for i, h in enumerate(items.vocabulary.tolist())}
    a = lexical_search.Items.of(pa.array([0]), pa.array(["a"])).vocabulary[0]
    table[row[int(a)], 3] = 5
    lexical_search.search(tree, table, np.arange(130))
    assert [docs for _, docs in kept] == [[3]]


def whitened_by_hand(x, weights, k):
    mean = (weights @ x) / weights.sum()
    y = x - mean
    values, vectors = np.linalg.eigh((y.T * weights) @ y / weights.sum())
    order = np.argsort(-values)[:k]
    return y @ vectors[:, order] / np.sqrt(values[order])


@pytest.mark.parametrize("by_rows", [False, True])
def test_whitening_equals_a_fit_in_one_place(spark, by_rows):
    rng = np.random.default_rng(8)
    vectors = rng.normal(0, 1, (300, 6)) @ rng.normal(0, 1, (6, 6)) + 1000
    rows = [(i, v.tolist()) for i, v in enumerate(vectors[np.minimum(np.arange(500), 299)])]
    odd = [(900, None), (901, []), (902, [None] * 6), (903, [math.nan] * 6), (904, [math.inf] + [0.0] * 5)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("whitened", F.lit("clash"))
    found, model, off = whitening.whiten(table.repartition(4), components=4, by_rows=by_rows)
    weights = np.ones(300)
    weights[299] += 200 if by_rows else 0
    expected = whitened_by_hand(vectors, weights, 4)
    got = {r.vec_id: r.whitened for r in found.collect()}
    assert set(got) == set(range(500)) and off < 1e-8 and model.spread.weight == weights.sum()
    got = np.array([got[i] for i in range(300)])
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-6)
    signs = np.sign(got * expected)
    assert np.all(signs == signs[0])


def test_whitening_of_equal_and_missing_vectors(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<float>")
    rows, model, _ = whitening.whiten(same)
    assert [r.whitened for r in rows.collect()] == [[]] * 5 and len(model.variances) == 0
    assert whitening.whiten(same.limit(0))[0].count() == 0


def test_embedding_components_are_exact_on_the_grid(spark, scratch):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.2, (400, 20)).astype(np.float32)
    vectors[350:] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, [1.0] * 19 + [None])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = queries.embedding_components(spark, scratch).collect()
    x = np.floor(64 * vectors.astype(np.float64)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    by_id = defaultdict(dict)
    for r in found:
        by_id[r.vec_id][r.component] = r
    assert len(by_id) == 400 and all(set(c) == set(range(1, 17)) for c in by_id.values())
    centred = distinct - sums / n
    values = np.sort(np.linalg.eigvalsh(centred.T @ centred / n))[::-1]
    for i, parts in by_id.items():
        assert parts[1].n == n and parts[1].deviation == int(((n * x[i] - sums) ** 2).sum())
        assert parts[3].explained == pytest.approx(values[2] / values.sum(), rel=1e-9) and parts[1].identity_error < 1e-9
    whole = np.array([[by_id[i][c].whitened for c in range(1, 17)] for i in range(400)])
    assert np.allclose(np.abs(whole[0]), np.abs(whole[360]))


def test_first_fit_decreasing_equals_a_plain_scan():
    rng = np.random.default_rng(6)
    for room in (10, 1000):
        sizes = rng.integers(1, room + 1, 300)
        rooms, expected = [room] * 300, np.zeros(300, dtype=int)
        for i in np.argsort(-sizes, kind="stable"):
            expected[i] = next(b for b, r in enumerate(rooms) if r >= sizes[i])
            rooms[expected[i]] -= sizes[i]
        assert packing.first_fit_decreasing(sizes, room).tolist() == expected.tolist()


def test_packed_tokens_come_back_whole(spark, monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(packing, "GROUP_TOKENS", 20_000)
    rng = np.random.default_rng(5)
    texts = [" ".join(f"word{n}" for n in rng.integers(0, 5000, int(size))) for size in rng.zipf(1.4, 600) % 900]
    texts += [None, "", "a  b\n\n c<|endoftext|>d", "naïve 漢字 😀 ́", "x" * 30_000, texts[0], texts[0]]
    rows = [(None if i == 4 else i, t) for i, t in enumerate(texts)]
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit("clash"))
    found = packing.pack(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        assert r.length * 4 == len(r.ids) > 0
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert len(by_doc) == len(rows)
    for key, text in rows:
        pieces = sorted(by_doc[key], key=lambda r: r.start)
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces[:-1])]).tolist()
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0] and len(ids) == pieces[0].doc_tokens
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0, *(r.length for r in pieces[:-1])]).tolist()
        assert sum(r.length for r in pieces) <= 1024
    short = sum(sum(r.length for r in p) <= 1024 - packing.LEAST_CUT for p in by_sequence.values())
    assert short <= sum(r.length for r in found) / 20_000 + docs.rdd.getNumPartitions() + 8
    assert packing.pack(docs.limit(0), os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0
