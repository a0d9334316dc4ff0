"""The feed jobs on a few made-up updates, answers worked by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.plans import feed
from marquee.sources.catalog import RATING_UPDATE_SCHEMA


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour, minute, tzinfo=dt.timezone.utc)


UPDATES = [
    (1, "tt1", 7.0, 100, at(1, 23, 59), at(1, 23, 59), 23),  # a minute before midnight
    (2, "tt1", 7.4, 150, at(2, 0), at(2, 0, 5), 24),
    (2, "tt1", 7.4, 150, at(2, 0), at(2, 0, 5), 24),  # delivered again
    (3, "tt1", 7.8, 180, at(2, 0), at(4, 1), 73),  # as new as update 2, so the higher id wins; 49 hours late
    (4, "tt2", 1.0, 0, at(1, 5), at(1, 5), 5),  # the lowest values allowed
    (5, "tt2", 10.0, 40, at(3, 5), at(3, 5), 53),  # the highest rating allowed
    (6, "tt2", 10.1, 50, at(3, 6), at(3, 6), 54),
    (7, "tt2", 0.9, 50, at(3, 6), at(3, 6), 54),
    (8, "tt2", 5.0, -1, at(3, 7), at(3, 7), 55),
    (9, "tt3", None, 9, at(1, 1), at(1, 1), 1),
]
DAY = {d: dt.date(2026, 1, d) for d in range(1, 5)}


@pytest.fixture(scope="module")
def updates(spark):
    return spark.createDataFrame(UPDATES, RATING_UPDATE_SCHEMA)


@pytest.fixture(scope="module")
def ratings(spark):
    rows = spark.createDataFrame([("tt1", "6.5", 90), ("tt4", "3.0", 5)], "tconst string, rating string, votes long")
    return rows.withColumn("rating", F.col("rating").cast("decimal(3,1)"))


def rows_of(df) -> list[tuple]:
    """Sorted rows, times as epoch minutes and fractions to nine places."""
    times = [F.unix_seconds(c).alias(c) / 60 if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*times).collect()), key=repr)


def minutes(when: dt.datetime) -> float:
    return when.timestamp() / 60


def test_valid_updates_count_once(updates):
    assert [r[0] for r in rows_of(feed.dedup_updates(updates))] == [1, 2, 3, 4, 5]


def test_latest_update_wins_and_other_ratings_stay(updates, ratings):
    assert rows_of(feed.ratings_upsert(ratings, updates)) == [
        ("tt1", 7.8, 180, minutes(at(2, 0)), "feed"),
        ("tt2", 10.0, 40, minutes(at(3, 5)), "feed"),
        ("tt4", 3.0, 5, None, "base"),
    ]
    assert rows_of(feed.ratings_reconciliation(ratings, updates)) == [("tt1", 6.5, 90, 7.8, 180, 1.3)]


def test_ratings_as_of_a_moment_between_updates(updates):
    assert [r[:3] for r in rows_of(feed.ratings_as_of(updates, at(1, 23, 59)))] == [("tt1", 7.0, 100), ("tt2", 1.0, 0)]


def test_late_updates_by_arrival_day(updates):
    # every delivered id counts, valid or not; update 3 arrives 49 hours after its time
    assert rows_of(feed.late_update_report(updates)) == [
        (DAY[1], 3, 0, 0), (DAY[2], 1, 0, 300), (DAY[3], 4, 0, 0), (DAY[4], 1, 1, 49 * 3600),
    ]


def test_hours_and_days_split_at_midnight(updates):
    assert rows_of(feed.hourly_update_counts(updates)) == sorted([
        (minutes(at(1, 5)), "tt2", 1, 0), (minutes(at(1, 23)), "tt1", 1, 100),
        (minutes(at(2, 0)), "tt1", 2, 180), (minutes(at(3, 5)), "tt2", 1, 40),
    ], key=repr)
    assert rows_of(feed.title_rating_trajectory(updates)) == [
        ("tt1", DAY[1], 7.0, 100, 1), ("tt1", DAY[2], 7.8, 180, 2), ("tt2", DAY[1], 1.0, 0, 1), ("tt2", DAY[3], 10.0, 40, 1),
    ]
    # a day's gain is its highest vote count less its lowest
    assert (DAY[2], 1, "tt1", 30) in rows_of(feed.trending_titles_daily(updates))


def test_versions_moves_and_shares(updates):
    assert rows_of(feed.ratings_history_scd2(updates)) == sorted([
        ("tt1", 7.0, 100, minutes(at(1, 23, 59)), minutes(at(2, 0)), False),
        ("tt1", 7.8, 180, minutes(at(2, 0)), None, True),
        ("tt2", 1.0, 0, minutes(at(1, 5)), minutes(at(3, 5)), False),
        ("tt2", 10.0, 40, minutes(at(3, 5)), None, True),
    ], key=repr)
    assert rows_of(feed.rating_moves(updates)) == [("tt1", 7.0, 7.8, 0.8, 3), ("tt2", 1.0, 10.0, 9.0, 2)]
    assert rows_of(feed.heavy_hitter_titles(updates)) == [("tt1", 0.6), ("tt2", 0.4)]


def test_freshness_counts_whole_seconds_down(spark, updates, ratings):
    half = at(2, 0) + dt.timedelta(milliseconds=500)  # the catalogue is half a second newer
    times = spark.createDataFrame([("tt1", half), ("tt2", at(1, 0)), ("tt4", None)], "tconst string, ratedAt timestamp")
    got = feed.feed_freshness(ratings, times, updates).select("tconst", "delay_seconds")
    assert rows_of(got) == [("tt1", -1)]
