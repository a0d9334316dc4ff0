"""The single job steps equal their DuckDB statements."""

from __future__ import annotations

import pytest
from compare import assert_same_rows
from conftest import duck, scale_dir

from marquee.plans import prepare, steps

CASES = [
    ("filter_present", steps.filter_present, steps.FILTER_PRESENT_SQL, False),
    ("filter_membership", steps.filter_membership, steps.FILTER_MEMBERSHIP_SQL, False),
    ("filter_min_votes", steps.filter_min_votes, steps.FILTER_MIN_VOTES_SQL, False),
    ("filter_title_type", steps.filter_title_type, steps.FILTER_TITLE_TYPE_SQL, False),
    ("filter_having", steps.filter_having, steps.FILTER_HAVING_SQL, False),
    ("project_columns", steps.project_columns, steps.PROJECT_COLUMNS_SQL, False),
    ("join_ratings", steps.join_ratings, steps.JOIN_RATINGS_SQL, False),
    ("group_count", steps.group_count, steps.GROUP_COUNT_SQL, False),
    ("group_count_non_null", steps.group_count_non_null, steps.GROUP_COUNT_NON_NULL_SQL, False),
    ("group_mean", steps.group_mean, steps.GROUP_MEAN_SQL, False),
    ("sort_rows", steps.sort_rows, steps.SORT_ROWS_SQL, True),
    ("top_k", steps.top_k, steps.TOP_K_SQL, True),
    ("decade_bucket", steps.decade_bucket, steps.DECADE_BUCKET_SQL, False),
    ("lenient_cast", steps.lenient_cast, steps.LENIENT_CAST_SQL, False),
    ("parquet_overwrite", steps.parquet_overwrite, prepare.CLEAN_TITLES_SQL, False),
    ("parquet_scan", steps.parquet_scan, steps.PARQUET_SCAN_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, run, sql, ordered):
    root = scale_dir(folder)
    assert assert_same_rows(run(spark, root), duck(root), sql, ordered=ordered) > 0
