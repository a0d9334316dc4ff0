"""Ranked search, nearest vectors and importance resampling against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from marquee.llm import lexical_search, nearest_vectors, resampling

ITEM_SCHEMA = "item_id long, text string, score string"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda c: c.group().lower(), text or "")


@pytest.fixture(scope="module")
def items(spark, texts):
    """Made-up questions: parts of the documents, odd texts, and one item twice."""
    rows = [(i, " ".join((texts[i] or "").split()[:20]), "x") for i in (10, 31, 70, 73)]
    rows += [(100, None, "x"), (101, " .,! ", "x"), (102, "nosuchword", "x"), (103, "STONEriver1 é 12", "x"), (None, "one", "x")]
    return spark.createDataFrame([*rows, rows[0]], ITEM_SCHEMA)


def ranked_by_hand(docs: list[tuple], items: list[tuple], best: int) -> list[tuple]:
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))

    counts = [(i, c) for i, text in docs if (c := Counter(terms(text)))]
    held = Counter(t for _, c in counts for t in c)
    words = sum(c.total() for _, c in counts)
    out = []
    for item, text in sorted({(i, t) for i, t, *_ in items if i is not None}, key=lambda x: x[0]):
        weight = {t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[t] + 1))) for t in set(terms(text)) if held[t]}
        scores = []
        for doc, c in counts:
            m = 100 - 90 + 90 * c.total() * len(counts) // words
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items()), doc))
        out += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best]) if score < 0]
    return out


@pytest.mark.parametrize("shard_words, best", [(1 << 20, 10), (200, 10), (200, 2)])
def test_ranked_search_equals_scoring_all(spark, docs, texts, items, monkeypatch, shard_words, best):
    monkeypatch.setattr(lexical_search, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 3)
    index = lexical_search.Index(docs.repartition(3, "doc_id"))
    rows = [tuple(r) for r in index.search(items, best).orderBy("item_id", "rank").collect()]
    assert rows == ranked_by_hand(list(texts.items()), [tuple(r) for r in items.collect()], best)


def test_pair_bounds_are_never_below_a_score():
    rng = np.random.default_rng(3)
    for _ in range(50):
        table = rng.integers(0, 9, (6, 30)) * (rng.random((6, 30)) < 0.4)
        table[:, 0] = 1
        terms = [lexical_search.Posting(np.flatnonzero(line), line[line > 0]) for line in table]
        for place, term in enumerate(terms[:4]):
            both = np.where((table[place] > 0) & (table[:4] > 0), table[place] + table[:4], 0)
            term.place, term.joint = place, both.max(axis=1)
        bounds = lexical_search.bounds_from(terms)
        for at in range(6):
            assert table[at:].sum(axis=0).max() <= bounds[at] <= sum(t.most for t in terms[at:])
        docs, scores = lexical_search.best_documents(terms, 30, 5, 1)
        found = sorted(zip(-scores, docs))[:5]
        assert found == sorted(zip(-table.sum(axis=0), range(30)))[:5]


def test_search_of_empty_tables(spark, docs, no_docs, items):
    assert lexical_search.search_documents(no_docs, items).count() == 0
    assert lexical_search.search_documents(docs, spark.createDataFrame([], ITEM_SCHEMA)).count() == 0


VECTOR_SCHEMA = "vec_id long, embedding array<float>, size string"


def nearest_by_hand(vectors: dict[int, np.ndarray], every: int, k: int) -> dict[int, list[tuple]]:
    out = {}
    for q, wanted in vectors.items():
        if q % every == 0:
            others = [(-float((wanted * v).sum()), i) for i, v in vectors.items() if i != q and len(v) == len(wanted)]
            out[q] = [(i, -s) for s, i in sorted(others)[:k]]
    return out


def by_query(rows) -> dict[int, list[tuple]]:
    out = {}
    for r in sorted(rows.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_few_vectors_are_all_compared(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.standard_normal(8).astype(np.float32) * rng.uniform(0.1, 3) for i in range(100)}
    vectors |= {200 + i: vectors[40] for i in range(30)}  # ties go to the smaller id
    rows = [(i, v.tolist(), "x") for i, v in vectors.items()]
    odd = [(400, None, "x"), (420, [0.0] * 8, "x"), (440, [1.0, None] * 4, "x"), (460, [float("nan")] * 8, "x"), (480, [], "x"), (None, [9.0] * 8, "x")]
    table = spark.createDataFrame(rows + odd + rows[:5] + [(500, [1.0, 2.0], "x")], VECTOR_SCHEMA)
    wanted = nearest_by_hand({i: v.astype(np.float64) for i, v in vectors.items()}, 20, 20)
    found = by_query(nearest_vectors.nearest_vectors(table))
    assert {q: [i for i, _ in rows] for q, rows in found.items()} == {q: [i for i, _ in rows] for q, rows in wanted.items()}
    assert found[40][:3] == [(i, pytest.approx(s)) for i, s in wanted[40][:3]]
    assert nearest_vectors.nearest_vectors(table.where("vec_id = 20")).count() == 0
    assert nearest_vectors.nearest_vectors(table.where("false")).count() == 0


def test_recall_over_many_buckets(spark, monkeypatch):
    """Scattered vectors of different lengths, and a dense group as large as a bucket."""
    monkeypatch.setattr(nearest_vectors, "BUCKET_ROWS", 50)
    monkeypatch.setattr(nearest_vectors, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 16))
    data = centres[rng.integers(0, 40, 3000)] + 0.5 * rng.standard_normal((3000, 16))
    data[:1000] = centres[0] + 0.05 * rng.standard_normal((1000, 16))
    data = data.astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(data)], VECTOR_SCHEMA)
    wanted = nearest_by_hand(dict(enumerate(data.astype(np.float64))), 20, 20)
    found = by_query(nearest_vectors.nearest_vectors(table))
    assert found.keys() == wanted.keys()
    met = [len({i for i, _ in found[q]} & {i for i, _ in wanted[q]}) / 20 for q in wanted]
    assert sum(met) / len(met) >= 0.9


def resampled_by_hand(docs: list[tuple], targets: list[str | None]) -> dict[int, tuple]:
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    def buckets(w):
        return [crc32(" ".join(w[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]

    source, target = Counter(), Counter()
    for _, text in docs:
        source.update(buckets(words(text)))
    for text in targets:
        target.update(buckets(words(text)))
    s_all, t_all = source.total() + 10_000, target.total() + 10_000
    out = {}
    for doc, text in docs:
        found = buckets(words(text))
        weight = sum(math.floor(1000 * math.log((target[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in found)
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        out[doc] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((doc for doc, text in docs if len(words(text)) >= 20), key=lambda d: (-out[d][2], d))
    for rank, doc in enumerate(able[: 5 * len(able) // 100]):
        out[doc][3] = rank + 1
    return {doc: tuple(row) for doc, row in out.items()}


def test_resampling_equals_counting_each_text(spark, docs, texts, items, no_docs):
    rng = random.Random(4)
    lines = ["One line. Two", "three", "", "...", "four five SIX", "über 7"]
    more = {1000 + i: "\n".join(rng.choice(lines) for _ in range(rng.randrange(40))) for i in range(60)}
    every = texts | more
    table = spark.createDataFrame([(i, t, "p", "q") for i, t in every.items()], docs.schema)
    targets = [r.text for r in items.collect()]
    rows = resampling.resample(table.repartition(5, "doc_id"), items).collect()
    assert len(rows) == len(every)
    assert {r[0]: tuple(r)[1:] for r in rows} == resampled_by_hand(list(every.items()), targets)
    assert resampling.resample(no_docs, items).count() == 0
    nobody = resampling.resample(spark.createDataFrame([(None, "a b", "p", "q")] * 2, docs.schema), no_docs).collect()
    assert [(r.doc_id, r.n_features, r.score, r["rank"]) for r in nobody] == [(None, 3, None, None)] * 2
