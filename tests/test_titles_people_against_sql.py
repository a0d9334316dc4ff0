"""Title, genre, people and quality analyses equal their DuckDB statements."""

from __future__ import annotations

import pytest
from compare import assert_same_rows
from conftest import duck, scale_dir

from marquee import runs
from marquee.plans import people, quality, titles

CASES = [
    ("type_decade_counts", runs.type_decade_counts, titles.TYPE_DECADE_COUNTS_SQL),
    ("adult_share_by_decade", runs.adult_share_by_decade, titles.ADULT_SHARE_BY_DECADE_SQL),
    ("retitled_share_by_decade", runs.retitled_share_by_decade, titles.RETITLED_SHARE_BY_DECADE_SQL),
    ("genre_share_by_decade", runs.genre_share_by_decade, titles.GENRE_SHARE_BY_DECADE_SQL),
    ("genre_pair_cooccurrence", runs.genre_pair_cooccurrence, titles.GENRE_PAIR_COOCCURRENCE_SQL),
    ("genre_rating_percentiles", runs.genre_rating_percentiles, titles.GENRE_RATING_PERCENTILES_SQL),
    ("duplicate_title_names", runs.duplicate_title_names, titles.DUPLICATE_TITLE_NAMES_SQL),
    ("runtime_stats_by_type", runs.runtime_stats_by_type, titles.RUNTIME_STATS_BY_TYPE_SQL),
    ("votes_weighted_genre_rating", runs.votes_weighted_genre_rating, titles.VOTES_WEIGHTED_GENRE_RATING_SQL),
    ("top_titles_per_genre", runs.top_titles_per_genre, titles.TOP_TITLES_PER_GENRE_SQL),
    ("top_titles_per_decade", runs.top_titles_per_decade, titles.TOP_TITLES_PER_DECADE_SQL),
    ("genre_ratings_by_title", runs.genre_ratings_by_title, titles.GENRE_RATINGS_BY_TITLE_SQL),
    ("genre_decade_ratings", runs.genre_decade_ratings, titles.GENRE_DECADE_RATINGS_SQL),
    ("rating_distribution", runs.rating_distribution, titles.RATING_DISTRIBUTION_SQL),
    ("cast_size_per_title", runs.cast_size_per_title, people.CAST_SIZE_PER_TITLE_SQL),
    ("costar_pairs", runs.costar_pairs, people.COSTAR_PAIRS_SQL),
    ("performer_top_genre", runs.performer_top_genre, people.PERFORMER_TOP_GENRE_SQL),
    ("top_performers_per_type", runs.top_performers_per_type, people.TOP_PERFORMERS_PER_TYPE_SQL),
    ("profession_counts", runs.profession_counts, people.PROFESSION_COUNTS_SQL),
    ("performer_career_span", runs.performer_career_span, people.PERFORMER_CAREER_SPAN_SQL),
    ("dangling_known_for", runs.dangling_known_for, quality.DANGLING_KNOWN_FOR_SQL),
    ("orphan_ratings", runs.orphan_ratings, quality.ORPHAN_RATINGS_SQL),
    ("title_coverage_by_type", runs.title_coverage_by_type, quality.TITLE_COVERAGE_BY_TYPE_SQL),
    ("catalog_quality_report", runs.catalog_quality_report, quality.CATALOG_QUALITY_REPORT_SQL),
    ("genre_title_counts_by_type", runs.genre_title_counts_by_type, titles.GENRE_TITLE_COUNTS_BY_TYPE_SQL),
    ("performer_rating_by_decade", runs.performer_rating_by_decade, people.PERFORMER_RATING_BY_DECADE_SQL),
    ("costar_pair_ratings", runs.costar_pair_ratings, people.COSTAR_PAIR_RATINGS_SQL),
    ("related_titles", runs.related_titles, people.RELATED_TITLES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, run, sql):
    root = scale_dir(folder)
    n = assert_same_rows(run(spark, root), duck(root), sql)
    assert n > 0
