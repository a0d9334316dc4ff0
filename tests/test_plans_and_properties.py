"""Plan shape checks and properties that must hold on any input."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee import runs
from marquee.plans import analyses, jobs, prepare, titles
from marquee.sources.catalog import TITLE_COLUMNS, text_schema
from marquee.sources.store import TableStore


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_have_no_python(spark, sf001):
    for run in (
        runs.credits,
        runs.titles_per_decade,
        runs.top_genres_by_rating,
        runs.top_titles_per_type,
        runs.top_performers_by_rating,
        runs.genre_counts,
        runs.titles_per_type,
        runs.most_credited_performers,
    ):
        plan = _plan(run(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, run.__name__


def test_vote_floor_reaches_parquet_on_stage_tables(spark, sf001, tmp_dir):
    jobs.ingest_catalog(spark, sf001, tmp_dir)
    jobs.build_credits(spark, tmp_dir)
    credits = TableStore(spark, tmp_dir).load("credits")
    plan = _plan(analyses.top_genres_by_rating(credits))
    assert "GreaterThanOrEqual(votes,5000)" in plan
    assert "ReadSchema: struct<genres:array<string>,rating:decimal(3,1),votes:bigint>" in plan


def test_top_titles_per_type_scans_credits_once(spark, sf001, tmp_dir):
    jobs.ingest_catalog(spark, sf001, tmp_dir)
    jobs.build_credits(spark, tmp_dir)
    credits = TableStore(spark, tmp_dir).load("credits")
    plan = _plan(analyses.top_titles_per_type(credits))
    assert plan.count("FileScan parquet") == 1
    assert "WindowGroupLimit" in plan


def test_counts_sum_and_survive_repartitioning(spark, sf001):
    clean = runs.clean_titles(spark, sf001)
    n = clean.count()
    assert runs.titles_per_decade(spark, sf001).agg(F.sum("title_count")).first()[0] == n
    assert runs.titles_per_type(spark, sf001).agg(F.sum("title_count")).first()[0] == n
    pct = runs.titles_per_type(spark, sf001).agg(F.sum("pct")).first()[0]
    assert abs(pct - 100.0) < 1e-9
    credits = runs.credits(spark, sf001)
    a = sorted(map(tuple, analyses.top_genres_by_rating(credits, min_votes=0).collect()))
    b = sorted(map(tuple, analyses.top_genres_by_rating(credits.repartition(7), min_votes=0).collect()))
    assert a == b


def test_top_k_per_group_equals_top_k_per_group_run_alone(spark, sf001):
    credits = runs.credits(spark, sf001)
    together = analyses.top_titles_per_type(credits, min_votes=0)
    for (t,) in together.select("title_type").distinct().collect():
        alone = analyses.top_titles_per_type(credits, min_votes=0, types=[t])
        assert sorted(map(tuple, alone.collect())) == sorted(
            map(tuple, together.where(F.col("title_type") == t).collect())
        )


years = st.one_of(st.just("\\N"), st.just(""), st.none(), st.integers(-20, 2100).map(str), st.just("19x5"))
genre_lists = st.one_of(
    st.just("\\N"), st.just(""), st.none(),
    st.lists(st.sampled_from(["Drama", "Crime", "drama", "", " Comedy"]), min_size=1, max_size=4).map(",".join),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(years, genre_lists, st.sampled_from(["movie", "short", None, "\\N"])), max_size=25))
def test_clean_title_rules_hold_for_any_rows(spark, rows):
    data = [
        (f"tt{i:08d}", kind, "Name", "Name", "0", year, "\\N", "90", genres)
        for i, (year, genres, kind) in enumerate(rows)
    ]
    raw = spark.createDataFrame(data, text_schema(TITLE_COLUMNS))
    clean = prepare.clean_titles(raw)
    kept = {r.tconst: r for r in clean.collect()}

    def present(v):
        return v is not None and v != "" and v != "\\N"

    want = {f"tt{i:08d}" for i, (y, g, _) in enumerate(rows) if present(y) and present(g)}
    assert set(kept) == want
    for i, (y, g, _) in enumerate(rows):
        key = f"tt{i:08d}"
        if key in kept:
            assert kept[key].genres == g.split(",")
            expected_year = int(y) if y.strip().lstrip("-").isdigit() else None
            assert kept[key].start_year == expected_year
    total = titles.type_decade_counts(clean).agg(F.sum("title_count")).first()[0] or 0
    assert total == len(want)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40), st.integers(0, 3)),
        min_size=1,
        max_size=40,
        unique_by=lambda r: (r[0], r[1]),
    ),
    st.integers(1, 7),
)
def test_bucketed_neighbours_match_plain_sort(spark, rows, width):
    from marquee.operators.sequence import next_in_sequence, previous_in_sequence

    df = spark.createDataFrame(rows, "k string, t int, v int").withColumn("b", (F.col("t") / width).cast("int"))
    prev = {(r.k, r.t): (r.prev.v if r.prev else None) for r in previous_in_sequence(df, ["k"], ["t"], "b", ["v"]).collect()}
    nxt = {(r.k, r.t): (r.next.v if r.next else None) for r in next_in_sequence(df, ["k"], ["t"], "b", ["v"]).collect()}
    by_key = {}
    for k, t, v in sorted(rows):
        by_key.setdefault(k, []).append((t, v))
    for k, seq in by_key.items():
        for i, (t, _) in enumerate(seq):
            assert prev[(k, t)] == (seq[i - 1][1] if i > 0 else None)
            assert nxt[(k, t)] == (seq[i + 1][1] if i + 1 < len(seq) else None)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)), min_size=1, max_size=30),
    st.lists(st.lists(st.integers(10, 100), min_size=1, max_size=12), min_size=1, max_size=10),
)
def test_half_up_formulas_match_decimal_rounding(spark, ratios, groups):
    from decimal import ROUND_HALF_UP, Decimal

    from marquee.functions import percent_text, rounded_mean_rating

    rows = [(p % (w + 1), w) for p, w in ratios]
    df = spark.createDataFrame(rows, "part bigint, whole bigint")
    got = [r[0] for r in df.select(percent_text(F.col("part"), F.col("whole"))).collect()]
    for (part, whole), text in zip(rows, got):
        exact = Decimal(100 * part) / Decimal(whole)
        want = "" if 100 * part <= 3 * whole else f"{exact.quantize(Decimal('0.1'), ROUND_HALF_UP)}%"
        assert text == want

    data = [(g, Decimal(t) / 10) for g, tenths in enumerate(groups) for t in tenths]
    ratings = spark.createDataFrame(data, "g int, rating decimal(3,1)")
    means = {r.g: r.m for r in ratings.groupBy("g").agg(rounded_mean_rating("rating").alias("m")).collect()}
    for g, tenths in enumerate(groups):
        exact = Decimal(sum(tenths)) / Decimal(10 * len(tenths))
        assert means[g] == float(exact.quantize(Decimal("0.01"), ROUND_HALF_UP))
