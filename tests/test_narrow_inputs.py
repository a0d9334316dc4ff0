"""Each analysis on a few made-up rows with only the columns it uses, answers worked by hand."""

from __future__ import annotations

from decimal import Decimal

from marquee.plans import analyses


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_genre_ratings_weigh_every_credit_and_need_votes(spark):
    df = spark.createDataFrame(
        [
            (["Western"], Decimal("4.1"), 5000),
            (["Western", "Noir"], Decimal("6.2"), 64000),
            (["Noir"], Decimal("5.5"), 4999),
            (["Musical"], Decimal("9.9"), 12),
        ],
        "genres array<string>, rating decimal(3,1), votes bigint",
    )
    # Western: (4.1 + 6.2) / 2 = 5.15; Noir keeps only 6.2; Musical has too few votes
    assert _rows(analyses.top_genres_by_rating(df)) == [("Noir", 6.2), ("Western", 5.15)]
    # without a vote floor Noir is (6.2 + 5.5) / 2 = 5.85
    assert _rows(analyses.top_genres_by_rating(df, min_votes=0, top_n=2)) == [("Musical", 9.9), ("Noir", 5.85)]


def test_top_titles_rank_within_their_own_type(spark):
    df = spark.createDataFrame(
        [
            ("short", "Lantern", Decimal("3.3"), 90210),
            ("video", "Harbour", Decimal("8.8"), 7777),
            ("short", "Ember", Decimal("3.4"), 5000),
            ("short", "Quarry", Decimal("9.7"), 4999),
        ],
        "title_type string, title string, rating decimal(3,1), votes bigint",
    )
    assert _rows(analyses.top_titles_per_type(df, top_n=2)) == [
        ("short", 1, "Ember", 3.4),
        ("short", 2, "Lantern", 3.3),
        ("video", 1, "Harbour", 8.8),
    ]


def test_top_performers_count_movies_only_and_break_ties_by_name(spark):
    df = spark.createDataFrame(
        [
            ("movie", "Wren", Decimal("2.0")),
            ("movie", "Wren", Decimal("5.0")),
            ("movie", "Finch", Decimal("3.5")),
            ("tvSeries", "Finch", Decimal("10.0")),
        ],
        "title_type string, performer string, rating decimal(3,1)",
    )
    assert _rows(analyses.top_performers_by_rating(df)) == [("Finch", 3.5), ("Wren", 3.5)]


def test_genre_counts_leave_out_genres_at_the_limit(spark):
    lists = [["Noir"]] * 5 + [["Noir", "Western"]] * 3 + [["Musical"]] * 2
    df = spark.createDataFrame([(g,) for g in lists], "genres array<string>")
    # of the kept 8 + 3 credits, 8 / 11 = 72.7 % and 3 / 11 = 27.3 %
    out = _rows(analyses.genre_counts(df, 2))
    assert [(g, n, t) for g, n, _, t in out] == [("Noir", 8, "72.7%"), ("Western", 3, "27.3%")]


def test_most_credited_counts_repeated_credits(spark):
    df = spark.createDataFrame(
        [("x1", "Wren"), ("x1", "Wren"), ("x2", "Finch"), ("x3", "Avocet")], "title_id string, performer string"
    )
    assert _rows(analyses.most_credited_performers(df)) == [("Wren", 2), ("Avocet", 1), ("Finch", 1)]
