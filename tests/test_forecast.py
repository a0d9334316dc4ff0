"""Vote forecasts: better than standing still, and blind to what comes later."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import duck, scale_dir
from pyspark.sql import functions as F

from marquee import runs
from marquee.plans import forecast

# Each title's target and its last votes before the cutoff, as a DuckDB statement.
TARGETS_SQL = """
WITH u AS (SELECT *, updatedAt >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AS later FROM rating_updates
           WHERE averageRating BETWEEN 1.0 AND 10.0 AND numVotes >= 0),
     g AS (SELECT tconst, later, max(updatedAt) AS at, arg_max(numVotes, (updatedAt, updateId)) AS votes FROM u GROUP BY ALL)
SELECT l.tconst, l.votes, e.votes FROM g l JOIN g e USING (tconst) WHERE l.later AND NOT e.later
"""


@pytest.mark.parametrize("folder, most", [("sf0.01", 0.15), ("sf0.1", 0.15), ("odd", None)])
def test_error_against_the_last_count(spark, folder, most):
    root = scale_dir(folder)
    rows = {r.tconst: r for r in runs.vote_forecast(spark, root).collect()}
    wanted = duck(root).sql(TARGETS_SQL).fetchall()
    assert {t: r.actual_votes for t, r in rows.items()} == {t: v for t, v, _ in wanted}
    assert all(r.predicted_votes >= 0 for r in rows.values())
    if most:
        error = sum(abs(r.predicted_votes - r.actual_votes) for r in rows.values())
        assert error <= most * sum(abs(v - before) for _, v, before in wanted)


def test_later_values_change_no_forecast(spark):
    updates = spark.read.parquet(f"{scale_dir('sf0.001')}/rating_updates.parquet")
    later = F.col("updatedAt") >= F.lit(forecast.CUTOFF)
    valid = F.col("numVotes") >= 0
    other = updates.withColumn("numVotes", F.when(later & valid, F.col("numVotes") * 7 + 13).otherwise(F.col("numVotes")))
    columns = ["tconst", "target_time", F.round("predicted_votes", 6)]
    before, after = (forecast.vote_forecast(u).select(*columns).collect() for u in (updates, other))
    assert len(before) > 50 and set(before) == set(after)


def test_steady_growth_goes_on(spark):
    start = forecast.CUTOFF - dt.timedelta(days=40)
    rows = [(i, "tt1", 7.0, 100 + 10 * i, start + dt.timedelta(days=i)) for i in range(0, 60, 3)]
    rows += [(100, "tt2", 7.0, 50, start), (101, "tt2", 7.0, 90, start + dt.timedelta(days=50)), (102, "tt3", 7.0, 1, start)]
    schema = "updateId long, tconst string, averageRating double, numVotes long, updatedAt timestamp"
    updates = spark.createDataFrame(rows, schema).withColumn("receivedAt", F.col("updatedAt")).withColumn("batchId", F.lit(0))
    found = {r.tconst: r for r in forecast.vote_forecast(updates).collect()}
    assert found.keys() == {"tt1", "tt2"}
    assert found["tt1"].predicted_votes == pytest.approx(found["tt1"].actual_votes, rel=0.01)
    assert found["tt2"].predicted_votes >= 50  # a single update: the usual growth of similar titles
