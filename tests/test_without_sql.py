"""Queries DuckDB cannot state, checked against brute-force versions in Python."""

from __future__ import annotations

import itertools
import math
import random
import re
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest
from conftest import scale_dir
from pyspark.sql import functions as F

from marquee import runs
from marquee.catalog import Catalog
from marquee.operators import similarity
from marquee.plans import learning, titles
from marquee.sources.catalog import TITLE_COLUMNS
from marquee.sources.tsv import scan_title_lines_inferred


# Characters with the Unicode White_Space property.
WHITE = re.compile("[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def _words(name):
    return [w for w in WHITE.split(unicodedata.normalize("NFKC", name).casefold()) if w]


def _clean_pdf(spark, root):
    return Catalog(spark, root).clean_titles.toPandas()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_word_frequency(spark, folder):
    root = scale_dir(folder)
    clean = _clean_pdf(spark, root)
    occ, ids = Counter(), defaultdict(set)
    for tconst, name in zip(clean.tconst, clean.primary_title):
        if name is None:
            continue
        for w in _words(name):
            occ[w] += 1
            ids[w].add(tconst)
    got = {r.word: (r.occurrences, r.title_count) for r in runs.title_word_frequency(spark, root).collect()}
    assert got == {w: (occ[w], len(ids[w])) for w in occ}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_names(spark, folder):
    root = scale_dir(folder)
    people = spark.read.parquet(f"{root}/people.parquet").toPandas()
    holders = defaultdict(set)
    for nconst, name in zip(people.nconst, people.primaryName):
        if name is None or name in ("", "\\N"):
            continue
        key = " ".join(_words(name))
        if key:
            holders[key].add(nconst)
    want = {k: (len(v), sorted(v)) for k, v in holders.items() if len(v) >= 2}
    got = {r.name_key: (r.person_count, list(r.person_ids)) for r in runs.shared_name_performers(spark, root).collect()}
    assert got == want
    assert want


@pytest.mark.parametrize("threshold", [0.8, 0.6, 0.5])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_similar_names_brute_force(spark, folder, threshold):
    # The given tables hold no distinct word sets at 0.8 or above, so lower
    # thresholds are checked too, where the data does have pairs.
    root = scale_dir(folder)
    clean = _clean_pdf(spark, root)
    sets = [(t, frozenset(_words(n))) for t, n in zip(clean.tconst, clean.primary_title) if n is not None]
    sets = [(t, s) for t, s in sets if s]
    want = {}
    for (ta, sa), (tb, sb) in itertools.combinations(sets, 2):
        if sa == sb or ta == tb:
            continue
        j = len(sa & sb) / len(sa | sb)
        if j >= threshold:
            want[(min(ta, tb), max(ta, tb))] = j
    clean_titles = Catalog(spark, root).clean_titles
    got = {
        (r.tconst_a, r.tconst_b): r.similarity
        for r in titles.similar_title_names(clean_titles, threshold).collect()
    }
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-12
    if threshold <= 0.5:
        assert want


def test_similar_names_small_rows(spark):
    # Made-up names: a near-duplicate pair, an identical pair and a distant one.
    rows = spark.createDataFrame(
        [
            ("t1", "The Long Night Of Harbor Town", "1990", "Drama"),
            ("t2", "the long night of harbor  TOWN again", "1991", "Drama"),
            ("t3", "Harbor", "1992", "Drama"),
            ("t4", "HARBOR", "1993", "Drama"),
            ("t5", "Completely Different", "1994", "Drama"),
        ],
        "tconst string, primaryTitle string, startYear string, genres string",
    )
    from marquee.plans.prepare import clean_titles

    for c in ("titleType", "originalTitle", "isAdult", "endYear", "runtimeMinutes"):
        rows = rows.withColumn(c, F.lit(None).cast("string"))
    got = {(r.tconst_a, r.tconst_b): r.similarity for r in titles.similar_title_names(clean_titles(rows)).collect()}
    assert got == {("t1", "t2"): 6 / 7}


def test_similar_sets_of_all_sizes(spark):
    """Random sets up to 70 words, with near copies of each, equal a comparison of all pairs."""
    draw = random.Random(5)
    vocabulary = [f"w{n}" for n in range(300)]
    sets = set()
    for _ in range(400):
        words = draw.sample(vocabulary, draw.choice([1, 2, 3, 4, 5, 6, 9, 10, 15, 16, 17, 31, 33, 50, 70]))
        sets.add(frozenset(words))
        changed = words[draw.randint(0, 1 + len(words) // 9) :] + draw.sample(vocabulary, draw.randint(0, 1 + len(words) // 9))
        sets.add(frozenset(changed or words))
    rows = spark.createDataFrame([(f"{n:04d}", sorted(words)) for n, words in enumerate(sets)], "set_key string, words array<string>")
    for threshold in (0.8, 0.65, 0.3):
        want = {
            (f"{i:04d}", f"{j:04d}")
            for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2)
            if len(a & b) >= threshold * len(a | b) - 1e-12
        }
        assert {(r.key_a, r.key_b) for r in similarity.set_similarity_join(rows, threshold).collect()} == want
        assert want


def test_common_words_alone_join_no_sets(spark):
    """Names that share four common words and differ in two others are never compared."""
    names = [["and", "in", "of", "the", f"a{n}", f"b{n}"] for n in range(300)]
    rows = spark.createDataFrame([(" ".join(words), words) for words in names], "set_key string, words array<string>")
    ranked = rows.selectExpr("set_key", "size(words) AS size", "concat(slice(words, 5, 2), slice(words, 1, 4)) AS ordered_words")
    keys = similarity._keys(ranked, 0.8)
    assert keys.groupBy("low", "high", "key").count().where("count > 1").isEmpty()
    assert not keys.isEmpty()


def test_approx_distinct_within_two_percent(spark):
    root = scale_dir("sf0.01")
    credits = Catalog(spark, root).credits
    exact = {
        r.genre: r.n
        for r in credits.select("person_id", F.explode("genres").alias("genre"))
        .groupBy("genre")
        .agg(F.count_distinct("person_id").alias("n"))
        .collect()
    }
    got = {r.genre: r.approx_performers for r in runs.approx_distinct_performers_per_genre(spark, root).collect()}
    assert set(got) == set(exact)
    for g, n in exact.items():
        assert abs(got[g] - n) <= 0.02 * n


def test_approx_quantiles_rank_bound(spark):
    root = scale_dir("sf0.01")
    cat = Catalog(spark, root)
    rows = titles._title_genre_rows(titles.rated_clean_titles(cat.clean_titles, cat.typed_ratings), "rating")
    values = defaultdict(list)
    for r in rows.collect():
        values[r.genre].append(float(r.rating))
    got = {r.genre: r for r in runs.approx_genre_rating_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for g, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[g].title_count == n
        for p, q in ((0.5, got[g].p50), (0.9, got[g].p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == q]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_sample_bounds_and_reproducible(spark):
    root = scale_dir("sf0.1")
    clean = Catalog(spark, root).clean_titles
    fractions = {"movie": 0.2, "short": 0.05}
    a = titles.title_sample_by_type(clean, fractions, default_fraction=0.1, seed=3)
    b = titles.title_sample_by_type(clean.repartition(13), fractions, default_fraction=0.1, seed=3)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    assert len({r[0] for r in rows_a}) == len(rows_a)
    n_by_type = Counter(r.title_type for r in clean.select("title_type").collect())
    k_by_type = Counter(r[1] for r in rows_a)
    for t, n in n_by_type.items():
        f = fractions.get(t, 0.1)
        assert abs(k_by_type.get(t, 0) - f * n) <= 4 * math.sqrt(f * (1 - f) * n) + 1


def test_inferred_scan_types(spark):
    df = runs.tsv_scan_inferred(spark, scale_dir("sf0.01"))
    types = dict(df.dtypes)
    assert types["tconst"] == "string"
    assert df.count() == runs.tsv_scan(spark, scale_dir("sf0.01")).count()
    # made-up clean lines: years and flags are numbers, but a column with a missing marker stays text
    texts = ["\t".join(TITLE_COLUMNS), "tt1\tmovie\tKite\tKite\t0\t1999\t\\N\t90\tDrama", "tt2\tshort\tEel\tEel\t1\t2004\t2005\t\tComedy"]
    rows = [("in/titles.tsv", i + 1, text) for i, text in enumerate(texts)]
    types = dict(scan_title_lines_inferred(spark.createDataFrame(rows, "fileName string, lineNo long, line string")).dtypes)
    assert [types[c] for c in ("isAdult", "startYear", "endYear", "runtimeMinutes")] == ["int", "int", "string", "int"]


def _auc(labels, scores):
    s = pd.Series(scores).rank()
    pos = pd.Series(labels).astype(bool)
    npos, nneg = pos.sum(), (~pos).sum()
    return (s[pos].sum() - npos * (npos + 1) / 2) / (npos * nneg)


def test_models_beat_baselines_on_held_out(spark):
    root = scale_dir("sf0.01")
    cat = Catalog(spark, root)
    data = learning.labelled_titles(cat.clean_titles, cat.typed_ratings)
    train_mean = data.where(~F.col("held_out")).agg(F.avg("rating")).first()[0]
    held = {r.tconst for r in data.where(F.col("held_out")).select("tconst").collect()}
    pred = runs.rating_regression(spark, root).toPandas()
    assert set(pred.tconst) == held
    rmse = math.sqrt(((pred.rating - pred.predicted) ** 2).mean())
    base = math.sqrt(((pred.rating - train_mean) ** 2).mean())
    assert rmse <= 0.95 * base
    scored = runs.high_rating_classifier(spark, root).toPandas()
    assert set(scored.tconst) == held
    assert scored.score.between(0, 1).all()
    assert _auc(scored.label, scored.score) >= 0.65


def test_clusters_cover_every_clean_title(spark):
    root = scale_dir("sf0.01")
    out = runs.title_clusters(spark, root)
    assert out.count() == Catalog(spark, root).clean_titles.count()
    assert out.where((F.col("cluster") < 0) | (F.col("cluster") >= 8)).count() == 0
