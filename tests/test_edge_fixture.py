"""Exact results on a small hand-worked catalogue with one row per tricky rule.

All rows are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.plans import analyses, prepare
from marquee.sources.catalog import PEOPLE_COLUMNS, RATING_COLUMNS, TITLE_COLUMNS, text_schema

M = "\\N"


def _frame(spark, columns, rows):
    full = [tuple(r.get(c, M) for c in columns) for r in rows]
    return spark.createDataFrame(full, text_schema(columns))


@pytest.fixture(scope="module")
def tables(spark):
    titles = _frame(
        spark,
        TITLE_COLUMNS,
        [
            dict(tconst="t1", titleType="movie", primaryTitle="Harbor", startYear="1999", genres="Drama,Crime"),
            dict(tconst="t2", titleType="movie", primaryTitle="Harbor", startYear="2000", genres="Drama"),
            dict(tconst="t3", titleType="short", primaryTitle="Kite", startYear="2009", genres="Comedy"),
            dict(tconst="t4", titleType="movie", primaryTitle="Undated", startYear=M, genres="Drama"),
            dict(tconst="t5", titleType="movie", primaryTitle="Plain", startYear="1985", genres=M),
            dict(tconst="t6", titleType="tvSeries", primaryTitle="Unrated", startYear="2010", genres="Drama"),
            dict(tconst="t7", titleType="movie", primaryTitle='"Smudge', startYear="19x5", genres="Crime"),
            dict(tconst="t8", titleType="movie", primaryTitle="Blank", startYear="", genres="Drama"),
        ],
    )
    ratings = _frame(
        spark,
        RATING_COLUMNS,
        [
            dict(tconst="t1", averageRating="8.0", numVotes="5000"),
            dict(tconst="t2", averageRating="6.0", numVotes="10000"),
            dict(tconst="t3", averageRating="9.5", numVotes="4999"),
            dict(tconst="t4", averageRating="7.0", numVotes="8000"),
            dict(tconst="t5", averageRating="7.0", numVotes="8000"),
            dict(tconst="t7", averageRating="10.0", numVotes="5"),
            dict(tconst="t8", averageRating="7.0", numVotes="8000"),
        ],
    )
    people = _frame(
        spark,
        PEOPLE_COLUMNS,
        [
            dict(nconst="n1", primaryName="Ari Vale", primaryProfession="actor", knownForTitles="t1,t2"),
            dict(nconst="n2", primaryName="Bo Lind", primaryProfession="actor,actress", knownForTitles="t1,t3"),
            dict(nconst="n3", primaryName="Ari Vale", primaryProfession="producer,actress", knownForTitles="t7,t6,t99"),
            dict(nconst="n4", primaryName="Cy Moss", primaryProfession="director,voice_actor", knownForTitles="t1"),
            dict(nconst="n5", primaryName="Di Park", primaryProfession="actress", knownForTitles=M),
            dict(nconst="n6", primaryName="Éli Roe", primaryProfession="actor", knownForTitles="t4,t5,t8"),
        ],
    )
    clean = prepare.clean_titles(titles)
    rated = prepare.typed_ratings(ratings)
    perf = prepare.performers(people)
    return clean, rated, perf, prepare.credits(perf, rated, clean)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_table_sizes(tables):
    clean, _, perf, credits = tables
    assert clean.count() == 5
    assert perf.count() == 6
    assert credits.count() == 7
    assert sorted(r[0] for r in rows(prepare.title_types(clean))) == ["movie", "short", "tvSeries"]


def test_titles_per_decade_keeps_unreadable_year(tables):
    assert rows(analyses.titles_per_decade(tables[0])) == [(None, 1), (1990, 1), (2000, 2), (2010, 1)]


def test_top_genres_weighted_by_cast(tables):
    # Drama at 7.0 would mean titles were de-duplicated.
    assert rows(analyses.top_genres_by_rating(tables[3])) == [("Crime", 8.0), ("Drama", 7.5)]


def test_top_titles_merge_names(tables):
    assert rows(analyses.top_titles_per_type(tables[3])) == [("movie", 1, "Harbor", 7.5)]


def test_top_performers_over_movies(tables):
    assert rows(analyses.top_performers_by_rating(tables[3])) == [("Ari Vale", 8.0), ("Bo Lind", 8.0)]


def test_genre_counts_limit_is_strict(tables):
    out = rows(analyses.genre_counts(tables[3], 2))
    assert out == [("Crime", 4, 50.0, "50.0%"), ("Drama", 4, 50.0, "50.0%")]


def test_titles_per_type(tables):
    out = [(t, n) for t, n, _, _ in rows(analyses.titles_per_type(tables[0]))]
    assert out == [("movie", 3), ("short", 1), ("tvSeries", 1)]


def test_most_credited_counts_double_roles(tables):
    assert rows(analyses.most_credited_performers(tables[3])) == [("Bo Lind", 4), ("Ari Vale", 3)]


def test_percent_text_boundaries(spark):
    from marquee.operators.shares import share_of_total

    counts = spark.createDataFrame([("a", 93), ("b", 4), ("c", 3)], "label string, n bigint")
    out = {r.label: r.pct_text for r in share_of_total(counts, "n").collect()}
    assert out == {"a": "93.0%", "b": "4.0%", "c": ""}
    halves = spark.createDataFrame([("a", 1), ("b", 15)], "label string, n bigint")
    assert {r.label: r.pct_text for r in share_of_total(halves, "n").collect()}["a"] == "6.3%"


def test_rounded_mean_half_up(spark):
    from marquee.functions import rounded_mean_rating

    df = spark.createDataFrame([("1.0",), ("1.0",), ("1.0",), ("1.1",)], "r string").select(
        F.col("r").cast("decimal(3,1)").alias("r")
    )
    assert df.agg(rounded_mean_rating("r")).first()[0] == 1.03


def test_lenient_reading(spark):
    from marquee.functions import parse_integer, parse_rating

    df = spark.createDataFrame(
        [
            (" 1999 ", "7"),
            ("19x5", "6,4"),
            ("1999.0", " 8.5 "),
            ("-12", "n/a"),
            ("99999999999", "10.0"),
            ("1999\n", "7.5\n"),
            ("\t1999", "\t7.5"),
        ],
        "y string, r string",
    )
    out = [(r[0], r[1]) for r in df.select(parse_integer("y"), parse_rating("r")).collect()]
    assert [o[0] for o in out] == [1999, None, None, -12, None, None, None]
    assert [None if o[1] is None else float(o[1]) for o in out] == [7.0, None, 8.5, None, 10.0, None, None]


def test_one_trailing_carriage_return_dropped(spark):
    from marquee.sources.tsv import scan_title_lines

    lines = spark.createDataFrame(
        [("a/titles.tsv", 1, "header"), ("a/titles.tsv", 2, "tt1\tmovie\r\r"), ("a/titles.tsv", 3, "\r")],
        "fileName string, lineNo bigint, line string",
    )
    rows = scan_title_lines(lines).collect()
    assert [(r.tconst, r.titleType) for r in rows] == [("tt1", "movie\r")]
