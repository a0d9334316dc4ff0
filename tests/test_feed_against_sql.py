"""Feed queries equal their DuckDB statements."""

from __future__ import annotations

import pytest
from compare import assert_same_rows
from conftest import duck, scale_dir

from marquee import runs
from marquee.plans import feed

CASES = [
    ("rating_updates_dedup", runs.rating_updates_dedup, feed.RATING_UPDATES_DEDUP_SQL),
    ("ratings_upsert", runs.ratings_upsert, feed.RATINGS_UPSERT_SQL),
    ("ratings_as_of", runs.ratings_as_of, feed.RATINGS_AS_OF_SQL),
    ("late_update_report", runs.late_update_report, feed.LATE_UPDATE_REPORT_SQL),
    ("hourly_update_counts", runs.hourly_update_counts, feed.HOURLY_UPDATE_COUNTS_SQL),
    ("trending_titles_daily", runs.trending_titles_daily, feed.TRENDING_TITLES_DAILY_SQL),
    ("rating_moves", runs.rating_moves, feed.RATING_MOVES_SQL),
    ("ratings_reconciliation", runs.ratings_reconciliation, feed.RATINGS_RECONCILIATION_SQL),
    ("heavy_hitter_titles", runs.heavy_hitter_titles, feed.HEAVY_HITTER_TITLES_SQL),
    ("ratings_history_scd2", runs.ratings_history_scd2, feed.RATINGS_HISTORY_SCD2_SQL),
    ("title_rating_trajectory", runs.title_rating_trajectory, feed.TITLE_RATING_TRAJECTORY_SQL),
    ("feed_freshness_by_title", runs.feed_freshness_by_title, feed.FEED_FRESHNESS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, run, sql):
    root = scale_dir(folder)
    n = assert_same_rows(run(spark, root), duck(root), sql)
    assert n > 0
