"""Near duplicates, repeated passages and similar vectors against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pandas as pd

from marquee.llm import ngram_join, substring_dedup, vector_duplicates
from marquee.llm.shingles import shingle_set


def _components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if label[b] < label[a] and linked(a, b):
                    label[a] = label[b]
                    changed = True
    return label


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    def linked(a, b):
        both = len(sets[a] & sets[b])
        return both and 100 * both >= 75 * len(sets[a] | sets[b])

    want = _components(list(texts), linked)
    got = ngram_join.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), want[i]) for i in texts}
    kept = ngram_join.keep_first(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in texts if want[i] == i}


def test_large_group_around_the_threshold_equals_brute_force(spark):
    """Made-up copies of one text, so many changed that some are linked to few others or none."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    texts = {}
    for i in range(300):
        words = list(base)
        for at in rng.sample(range(150), rng.randrange(1, 9)):
            words[at] = f"new{i}x{at}"
        texts[i] = " ".join(words)
    sets = {i: shingle_set(t) for i, t in texts.items()}
    links = {(a, b) for a in sets for b in range(a) if ngram_join.similar(sets[a], sets[b])}
    want = _components(list(texts), lambda a, b: (max(a, b), min(a, b)) in links)
    assert len(set(want.values())) > 5
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.component_id for r in ngram_join.near_duplicates(frame).collect()} == want


def test_copies_in_any_row_order_keep_their_near_copies(spark):
    """Made-up texts, each with copies and near copies, in one file with the smallest ids last."""
    rng = random.Random(6)
    texts = {}
    for group in range(20):
        words = [f"g{group}w{i}" for i in range(100)]
        for copy in range(4):
            if copy == 3:
                words[rng.randrange(100)] = "changed"
            texts[100 * copy + group] = " ".join(words)
    rows = sorted(texts.items(), reverse=True)
    frame = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(frame).collect()}
    assert got == {i: i % 100 for i in texts}
    assert {r.doc_id for r in ngram_join.keep_first(frame).collect()} == set(range(20))


def test_parities_rule_out_no_similar_pair():
    rng = np.random.default_rng(4)
    for size in (1, 7, 40, 400, 4000):
        base = rng.integers(0, 2**63, size, dtype=np.uint64)
        other = np.unique(np.r_[base[size // 7 :], rng.integers(0, 2**63, size // 8, dtype=np.uint64)])
        differing = len(np.setxor1d(base, other))
        flipped = ngram_join.parities(base) ^ ngram_join.parities(other)
        assert sum(int(w).bit_count() for w in flipped.view(np.uint64)) <= differing


def test_removed_passages_equal_brute_force(docs, texts):
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                removed[at : at + 100] = True
            seen.add(data[at : at + 100])
        kept = bytes(b for b, gone in zip(data, removed) if not gone)
        runs = int((np.diff(np.r_[0, removed.astype(int)]) == 1).sum())
        want[i] = (len(data), int(removed.sum()), runs, hashlib.sha256(kept).hexdigest())
    got = substring_dedup.removal_digests(docs).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want
    assert substring_dedup.without_repeats(docs).columns == docs.columns


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(0, None, 1), (1, [], 1), (2, [0.0] * 8, 1), (3, [None] + [1.0] * 7, 1), (4, [float("nan")] * 8, 1)]
    for i in range(5, 205):
        centre = np.eye(8)[i % 4]
        rows.append((i, (centre + rng.normal(0, 0.05, 8)).tolist(), [1, 2, None][i % 3]))
    units = {i: vector_duplicates.unit(v) for i, v, _ in rows}
    label = {i: x for i, _, x in rows}

    def linked(a, b):
        return label[a] is not None and label[a] == label[b] and units[a] is not None and units[b] is not None and units[a] @ units[b] >= 0.98

    want = _components(list(units), linked)
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, code string")
    got = vector_duplicates.near_duplicate_vectors(frame).collect()
    links = {a: sum(a != b and bool(linked(a, b)) for b in units) for a in units}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (links[i], want[i], want[i] == i) for i in units}


def test_similar_vectors_in_a_crowd(spark):
    """Pairs just above the threshold among many vectors just below it, and many copies of one vector."""
    rng = np.random.default_rng(4)
    crowd = np.eye(64)[0] + rng.normal(0, 0.0255, (20_000, 64))  # cosines of about 0.96
    crowd[1::20] = crowd[::20] + rng.normal(0, 0.0175, (1000, 64))
    crowd[2:400:20] = crowd[2]
    units = crowd / np.linalg.norm(crowd, axis=1)[:, None]
    near = np.concatenate([units[i : i + 1000] @ units.T >= 0.98 for i in range(0, len(units), 1000)])
    np.fill_diagonal(near, True)
    want = vector_duplicates.linked_across(near)[0]
    frame = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(crowd)), "label": "x", "embedding": crowd.tolist()}), "vec_id long, label string, embedding array<double>")
    got = vector_duplicates.near_duplicate_vectors(frame).toPandas().sort_values("vec_id")
    assert near.sum() > len(crowd) + 1000
    assert (got["n_links"].to_numpy() == near.sum(axis=1) - 1).all()
    assert (got["component_id"].to_numpy() == want).all()


def test_empty_tables(no_docs):
    assert ngram_join.near_duplicates(no_docs).count() == 0
    assert substring_dedup.removal_digests(no_docs).count() == 0


def test_copies_with_negative_ids(spark):
    text = "A passage of more than a hundred bytes that stands in two documents. " * 2
    rows = spark.createDataFrame([(-1, text), (-2, text), (3, "short")], "doc_id long, text string")
    removed = {r.doc_id: (r.n_removed, r.n_spans) for r in substring_dedup.removal_digests(rows).collect()}
    assert removed[-1] == (len(text), 1) and removed[3] == (0, 0) and removed[-2][0] < len(text)
