"""How many votes each title will have, from the rating feed up to a cutoff.

Votes grow steadily over weeks, so each title gets a straight trend through its latest count before
the cutoff. Most titles have only a few updates, often close together, and their own trend says little.
Each trend therefore leans on the usual growth of titles of the same size, as if that had been seen
for a day; after a week of updates of its own, a title hardly feels it.

All that a trend needs are sums over a title's updates, which Spark combines before the shuffle, so a
title with much of the feed costs no more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.plans.feed import MICROS_PER_DAY, dedup_updates

CUTOFF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
#: How much the growth of similar titles counts, in squared days of own history.
SHARED_WEIGHT = 1.0


def _days_from(moment: dt.datetime) -> Column:
    return (F.unix_micros("updatedAt") - F.unix_micros(F.lit(moment))) / MICROS_PER_DAY


def vote_trends(updates: DataFrame, cutoff: dt.datetime = CUTOFF, shared_weight: float = SHARED_WEIGHT) -> DataFrame:
    """Per title with an update before ``cutoff``: its last day (from the cutoff), votes then, and votes a day.

    ``updates`` are valid and hold each update once; later ones are left out first.
    """
    day, votes = F.col("day"), F.col("numVotes").cast("double")
    seen = updates.where(F.col("updatedAt") < F.lit(cutoff)).withColumn("day", _days_from(cutoff))
    sums = seen.groupBy("tconst").agg(
        F.max(F.struct("updatedAt", "updateId", "day", votes.alias("votes"))).alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.sum(day).alias("d"),
        F.sum(votes).alias("v"),
        F.sum(day * day).alias("dd"),
        F.sum(day * votes).alias("dv"),
    )
    d0, v0 = F.col("last.day"), F.col("last.votes")
    trends = sums.select(
        "tconst",
        d0.alias("last_day"),
        v0.alias("last_votes"),
        # least squares through the last update: growth * spread / spread
        (F.col("dv") - d0 * F.col("v") - v0 * F.col("d") + F.col("n") * d0 * v0).alias("growth"),
        F.greatest(F.col("dd") - 2 * d0 * F.col("d") + F.col("n") * d0 * d0, F.lit(0.0)).alias("spread"),
        F.floor(F.log2(v0 + 1)).alias("magnitude"),
    )
    # one row per power of two that vote counts reach
    weight = F.sum(F.col("spread") * F.greatest("last_votes", F.lit(1.0)))
    usual = trends.groupBy("magnitude").agg(F.try_divide(F.sum("growth"), weight).alias("rate"))
    shared = F.coalesce("rate", F.lit(0.0)) * F.col("last_votes") * shared_weight
    return trends.join(usual, "magnitude").select(
        "tconst", "last_day", "last_votes", ((F.col("growth") + shared) / (F.col("spread") + shared_weight)).alias("daily")
    )


def vote_forecast(updates: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Forecast and actual votes at the latest update of every title seen before and after ``cutoff``.

    Columns: tconst, target_time, actual_votes, predicted_votes. From later updates a forecast takes
    nothing but the time it is for.
    """
    valid = dedup_updates(updates)
    later = valid.where(F.col("updatedAt") >= F.lit(cutoff)).withColumn("target_day", _days_from(cutoff))
    target = later.groupBy("tconst").agg(F.max(F.struct("updatedAt", "updateId", "numVotes", "target_day")).alias("t"))
    predicted = F.col("last_votes") + F.col("daily") * (F.col("t.target_day") - F.col("last_day"))
    return target.join(vote_trends(valid, cutoff), "tconst").select(
        "tconst",
        F.col("t.updatedAt").alias("target_time"),
        F.col("t.numVotes").alias("actual_votes"),
        F.greatest(predicted, F.lit(0.0)).alias("predicted_votes"),
    )
