"""Prepared tables and the seven analyses equal their DuckDB statements.

Run on the small scale and on the odd tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import pytest
from compare import assert_same_rows
from conftest import duck, scale_dir

from marquee import runs
from marquee.plans import analyses, prepare

CASES = [
    ("clean_titles", runs.clean_titles, prepare.CLEAN_TITLES_SQL, False),
    ("typed_ratings", runs.typed_ratings, prepare.TYPED_RATINGS_SQL, False),
    ("performers", runs.performers, prepare.PERFORMERS_SQL, False),
    ("credits", runs.credits, prepare.CREDITS_SQL, False),
    ("title_types", runs.title_types, prepare.TITLE_TYPES_SQL, False),
    ("title_genres", runs.title_genres, prepare.TITLE_GENRES_SQL, False),
    ("known_for_links", runs.known_for_links, prepare.KNOWN_FOR_LINKS_SQL, False),
    ("titles_per_decade", runs.titles_per_decade, analyses.TITLES_PER_DECADE_SQL, True),
    ("top_genres_by_rating", runs.top_genres_by_rating, analyses.TOP_GENRES_BY_RATING_SQL, True),
    ("top_titles_per_type", runs.top_titles_per_type, analyses.TOP_TITLES_PER_TYPE_SQL, False),
    ("top_performers_by_rating", runs.top_performers_by_rating, analyses.TOP_PERFORMERS_BY_RATING_SQL, True),
    ("genre_counts", lambda s, r: runs.genre_counts(s, r, 100), analyses.genre_counts_sql(100), True),
    ("titles_per_type", runs.titles_per_type, analyses.TITLES_PER_TYPE_SQL, True),
    ("most_credited_performers", runs.most_credited_performers, analyses.MOST_CREDITED_PERFORMERS_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, run, sql, ordered):
    root = scale_dir(folder)
    n = assert_same_rows(run(spark, root), duck(root), sql, ordered=ordered)
    assert n > 0
