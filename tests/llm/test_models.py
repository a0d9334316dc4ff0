"""Quality rules, the quality classifier and the language model."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import pytest

from marquee.llm import compression_quality, katz, quality_rules


def test_rule_measures(spark, docs, texts):
    ledger = {r.doc_id: r for r in quality_rules.judged_documents(docs).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        assert (ledger[i].n_words, ledger[i].word_chars, ledger[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    # made up: a passage of ten words twice in a row, and twice the same line
    odd = spark.createDataFrame([(1, "a b c d e f g h i j " * 2), (2, "same line | #\nsame line | #\n\n")], "doc_id long, text string")
    rows = {r.doc_id: r for r in quality_rules.judged_documents(odd).collect()}
    assert (rows[1].n_repeat_words, rows[1].base_failed) == (20, True)
    assert (rows[2].n_symbols, rows[2].n_dup_lines, rows[2].kept) == (4, 1, False)
    alone = {r.rule: r.only_this_rule for r in quality_rules.ablation(quality_rules.rule_ledger(odd)).collect()}
    assert alone["repeated_passages"] == 1


def _katz_by_hand(tokens):
    """Probability of a word after another, from plain counts of the token lists."""
    words = Counter(w for t in tokens for w in t)
    pairs = Counter(p for t in tokens for p in zip([b"\n", *t], t))
    after = {}
    for (h, w), n in pairs.items():
        after.setdefault(h, {})[w] = n
    factor, pair_factor = (katz.discounts(Counter(c.values())) for c in (words, pairs))
    single = {w: factor[min(n, 6)] * n / words.total() for w, n in words.items()}
    unknown = 1 - sum(single.values())

    def probability(h, w):
        p = single.get(w, unknown)
        if h not in after:
            return p
        kept = {x: pair_factor[min(n, 6)] * n for x, n in after[h].items()}
        free = words[h] - sum(kept.values())
        total = words[h] if free > 1e-9 else words[h] + 0.5
        if w in kept:
            return kept[w] / total
        return (free if free > 1e-9 else 0.5) / total * p / (1 - sum(single[x] for x in kept))

    return words, probability


@pytest.mark.parametrize("held", [0, 300, katz.HELD])
def test_language_model_equals_counts_of_all_pairs(docs, texts, no_docs, monkeypatch, held):
    monkeypatch.setattr(katz, "HELD", held)
    tokens = {i: (t or "").encode().lower().split() + [b"\n"] for i, t in texts.items()}
    counts, probability = _katz_by_hand([t for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2])
    assert len(counts) > 1024
    for history in [b"\n", b"never seen", *list(counts)[:20]]:
        assert math.isclose(sum(probability(history, w) for w in [*counts, b"never seen"]), 1)
    for row in katz.score_documents(docs).collect():
        words = tokens[row.doc_id]
        base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in words)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert (row.n_tokens, row.n_known) == (len(words), sum(w in counts for w in words))
        assert -math.inf < row.score < 0
        assert math.isclose(row.score, sum(math.log10(probability(h, w)) for h, w in zip([b"\n", *words], words)), rel_tol=1e-6)
    assert katz.score_documents(no_docs).count() == 0


def test_language_model_is_the_same_in_many_parts(docs, texts, spark, monkeypatch):
    monkeypatch.setattr(katz, "HELD", 300)
    want = {r.doc_id: r for r in katz.score_documents(docs).collect()}
    monkeypatch.setattr(katz, "PART_LENGTH", 5000)
    monkeypatch.setattr(katz, "TOGETHER", 700)
    no_id = spark.createDataFrame([(None, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in katz.score_documents(docs.select("doc_id", "text").unionByName(no_id)).collect()}
    assert got.pop(None).n_tokens == 1
    assert got.keys() == want.keys() == texts.keys()
    for i, row in want.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (row.n_tokens, row.n_known, row.train_tokens)
        assert math.isclose(got[i].base_score, row.base_score, rel_tol=1e-9) and math.isclose(got[i].score, row.score, rel_tol=1e-6)


def test_word_pairs_travel_in_few_rows(docs):
    """Single rows of pairs would take several times the disk of the texts."""
    model = katz.train(docs.select("text"))
    assert model.entries.count() <= docs.rdd.getNumPartitions() * model.parts + model.parts


def test_classifier_on_held_out_documents(spark, docs, no_docs):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = compression_quality.score_documents(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    held = scored.where("held_out").join(labels, "doc_id").toPandas()
    right = held["predicted"] == held["quality"]
    assert right[held["quality"] == 1].mean() > 0.98 and right[held["quality"] == 0].mean() > 0.85
    few = compression_quality.score_documents(docs, labels.limit(0))
    assert few.where("score between 0 and 1").count() == docs.count()
    assert compression_quality.score_documents(no_docs, labels.limit(0)).count() == 0
