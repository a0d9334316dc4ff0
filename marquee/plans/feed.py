"""The rating-update feed: validation, de-duplication, merges, history and reports.

The feed delivers rating revisions per title with an event time (``updatedAt``)
and an arrival time (``receivedAt``). Deliveries can repeat (same ``updateId``,
same values), arrive late and out of event-time order. An update is *valid* when
its rating is within 1.0 to 10.0 and its vote count is at least 0, both present.

Picking a title's latest update is a maximum over ``(updatedAt, updateId)``, which
Spark combines map-side: a title holding a tenth of the feed costs one partial
result per partition, and repeated deliveries cannot change a maximum.
All calendar arithmetic is on epoch microseconds, so days and hours are UTC
whatever the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.ranking import top_k_per_group
from marquee.operators.sequence import epoch_bucket, next_in_sequence, previous_in_sequence
from marquee.plans import prepare
from marquee.plans import sql_text as q

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

UPDATE_COLUMNS = ("updateId", "tconst", "averageRating", "numVotes", "updatedAt", "receivedAt", "batchId")
DEFAULT_AS_OF = dt.datetime(2026, 2, 15, 0, 0, 0, tzinfo=dt.timezone.utc)


def is_valid() -> Column:
    """A valid update: rating within 1.0 to 10.0 and votes at least 0, both present."""
    r, v = F.col("averageRating"), F.col("numVotes")
    return r.isNotNull() & v.isNotNull() & (r >= 1.0) & (r <= 10.0) & (v >= 0)


def invalid_reason() -> Column:
    """Why an update is rejected; null for a valid one."""
    r, v = F.col("averageRating"), F.col("numVotes")
    return (
        F.when(r.isNull(), F.lit("missing_rating"))
        .when(v.isNull(), F.lit("missing_votes"))
        .when((r < 1.0) | (r > 10.0), F.lit("rating_out_of_range"))
        .when(v < 0, F.lit("negative_votes"))
    )


def valid_updates(updates: DataFrame) -> DataFrame:
    """Valid updates, repeated deliveries included."""
    return updates.where(is_valid())


def dedup_updates(updates: DataFrame) -> DataFrame:
    """Valid updates, each updateId once."""
    return valid_updates(updates).dropDuplicates(["updateId"]).select(*UPDATE_COLUMNS)


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c))


def utc_date(c: str) -> Column:
    """The UTC calendar date of a timestamp."""
    us = _micros(c)
    days = (us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_hour_start(c: str) -> Column:
    """The start of the UTC hour containing a timestamp."""
    us = _micros(c)
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def latest_updates(updates: DataFrame) -> DataFrame:
    """Per title, its latest valid update: greatest updatedAt, ties to the greater updateId."""
    best = valid_updates(updates).groupBy("tconst").agg(
        F.max(
            F.struct(
                F.col("updatedAt").alias("updated_at"),
                F.col("updateId").alias("update_id"),
                F.col("averageRating").alias("average_rating"),
                F.col("numVotes").alias("num_votes"),
            )
        ).alias("u")
    )
    return best.select(
        "tconst", "u.average_rating", "u.num_votes", "u.updated_at", "u.update_id"
    )


def ratings_as_of(updates: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each title's rating and votes as of ``as_of`` (event time; arrival is ignored)."""
    return latest_updates(updates.where(F.col("updatedAt") <= F.lit(as_of)))


def merge_ratings(base: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge latest feed values into catalogue ratings.

    ``base`` has ``tconst, average_rating, num_votes, updated_at, update_id``
    (null times for rows never touched by the feed); ``latest`` has the same
    columns. A feed row replaces a base row when it is newer by
    ``(updated_at, update_id)``; titles only in the feed are inserted. Merging
    the same updates again changes nothing.
    """
    b = base.select(
        "tconst",
        F.struct("updated_at", "update_id", "average_rating", "num_votes", "source").alias("b"),
    )
    f = latest.select(
        "tconst",
        F.struct(
            "updated_at", "update_id", "average_rating", "num_votes", F.lit("feed").alias("source")
        ).alias("f"),
    )
    feed_wins = F.col("f").isNotNull() & (
        F.col("b").isNull()
        | F.col("b.updated_at").isNull()
        | (F.struct("f.updated_at", "f.update_id") > F.struct("b.updated_at", "b.update_id"))
    )
    pick = F.when(feed_wins, F.col("f")).otherwise(F.col("b"))
    return b.join(f, "tconst", "full_outer").select(
        "tconst",
        pick.getField("average_rating").alias("average_rating"),
        pick.getField("num_votes").alias("num_votes"),
        pick.getField("updated_at").alias("updated_at"),
        pick.getField("update_id").alias("update_id"),
        pick.getField("source").alias("source"),
    )


def base_ratings(ratings: DataFrame) -> DataFrame:
    """Typed catalogue ratings in the merged-ratings layout, untouched by the feed."""
    return ratings.select(
        "tconst",
        F.col("rating").cast("double").alias("average_rating"),
        F.col("votes").alias("num_votes"),
        F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(None).cast("bigint").alias("update_id"),
        F.lit("base").alias("source"),
    )


def ratings_upsert(ratings: DataFrame, updates: DataFrame) -> DataFrame:
    """Catalogue ratings with the feed merged in: changed titles updated, new ones inserted."""
    return merge_ratings(base_ratings(ratings), latest_updates(updates)).select(
        "tconst", "average_rating", "num_votes", "updated_at", "source"
    )


def merged_typed_ratings(merged: DataFrame) -> DataFrame:
    """Merged ratings in the typed-ratings layout used to build credits."""
    return merged.select(
        "tconst",
        F.col("average_rating").cast("decimal(3,1)").alias("rating"),
        F.col("num_votes").alias("votes"),
    )


def late_update_report(updates: DataFrame, late_after: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Per UTC arrival date: distinct updates, late ones, and the worst delay in seconds."""
    late_us = int(late_after.total_seconds() * MICROS_PER_SECOND)
    delay_us = _micros("receivedAt") - _micros("updatedAt")
    delay_s = ((delay_us - F.pmod(delay_us, F.lit(MICROS_PER_SECOND))) / F.lit(MICROS_PER_SECOND)).cast("bigint")
    uniq = updates.dropDuplicates(["updateId"]).select(
        utc_date("receivedAt").alias("arrival_date"), delay_us.alias("delay_us"), delay_s.alias("delay_s")
    )
    return uniq.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count_if(F.col("delay_us") > late_us).alias("late_updates"),
        F.max("delay_s").alias("max_delay_seconds"),
    )


def hourly_update_counts(updates: DataFrame) -> DataFrame:
    """Per UTC event hour and title: distinct valid updates and the highest vote count.

    Late arrivals count in their own event hour. Repeated deliveries are removed
    inside each (hour, title) group, whose size is bounded by one hour of updates.
    """
    per_update = (
        valid_updates(updates)
        .groupBy(utc_hour_start("updatedAt").alias("window_start"), "tconst", "updateId")
        .agg(F.max("numVotes").alias("votes"))
    )
    return per_update.groupBy("window_start", "tconst").agg(
        F.count(F.lit(1)).alias("update_count"), F.max("votes").alias("max_votes")
    )


def trending_titles_daily(updates: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` titles gaining the most votes on each UTC day of the feed."""
    gains = (
        valid_updates(updates)
        .groupBy(utc_date("updatedAt").alias("day"), "tconst")
        .agg((F.max("numVotes") - F.min("numVotes")).alias("vote_gain"))
    )
    ranked = top_k_per_group(gains, ["day"], [F.col("vote_gain").desc(), F.col("tconst").asc()], top_n)
    return ranked.select("day", F.col("rank").cast("int"), "tconst", "vote_gain")


def title_rating_trajectory(updates: DataFrame) -> DataFrame:
    """Per title and UTC day of the feed: the closing rating and votes, and the updates that day.

    The closing values are those of the day's latest valid update (greatest
    updatedAt, then updateId); repeated deliveries count once.
    """
    return (
        valid_updates(updates)
        .groupBy("tconst", utc_date("updatedAt").alias("day"))
        .agg(
            F.max(F.struct("updatedAt", "updateId", "averageRating", "numVotes")).alias("close"),
            F.count_distinct("updateId").alias("update_count"),
        )
        .select(
            "tconst",
            "day",
            F.col("close.averageRating").alias("closing_rating"),
            F.col("close.numVotes").alias("closing_votes"),
            "update_count",
        )
    )


def rating_moves(updates: DataFrame, min_move: float = 0.5) -> DataFrame:
    """Titles whose rating moved by at least ``min_move`` between their first and last update.

    The threshold is tested on exact decimals, so a move of 0.5 is not lost to
    binary rounding of the two ratings.
    """
    per_title = (
        valid_updates(updates)
        .groupBy("tconst")
        .agg(
            F.min(F.struct("updatedAt", "updateId", "averageRating")).alias("first"),
            F.max(F.struct("updatedAt", "updateId", "averageRating")).alias("last"),
            F.count_distinct("updateId").alias("updates"),
        )
        .where(F.col("updates") >= 2)
    )
    first = F.col("first.averageRating")
    last = F.col("last.averageRating")
    exact_move = F.abs(last.cast("decimal(12,4)") - first.cast("decimal(12,4)"))
    return per_title.where(exact_move >= F.lit(min_move).cast("decimal(12,4)")).select(
        "tconst",
        first.alias("first_rating"),
        last.alias("last_rating"),
        (last - first).alias("change"),
        "updates",
    )


def ratings_reconciliation(ratings: DataFrame, updates: DataFrame) -> DataFrame:
    """Catalogue rating beside the latest feed value, for titles having both."""
    catalog = ratings.where(F.col("rating").isNotNull()).select(
        "tconst",
        F.col("rating").cast("double").alias("catalog_rating"),
        F.col("votes").alias("catalog_votes"),
    )
    latest = latest_updates(updates).select(
        "tconst", F.col("average_rating").alias("feed_rating"), F.col("num_votes").alias("feed_votes")
    )
    return catalog.join(latest, "tconst", "inner").select(
        "tconst",
        "catalog_rating",
        "catalog_votes",
        "feed_rating",
        "feed_votes",
        (F.col("feed_rating") - F.col("catalog_rating")).alias("rating_diff"),
    )


def heavy_hitter_titles(updates: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Titles holding at least ``min_share`` of the distinct valid updates.

    Counts combine map-side, so the heaviest title costs one partial count per
    partition; the answer is exact, which is within any approximation bound.
    """
    counts = dedup_updates(updates).groupBy("tconst").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .select("tconst", (F.col("n") / F.col("total")).alias("approx_share"))
        .where(F.col("approx_share") >= min_share)
    )


def ratings_history_scd2(updates: DataFrame, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Each title's rating history as versions with validity intervals.

    Valid updates are ordered by ``(updatedAt, updateId)``; of those sharing an
    ``updatedAt`` only the last is kept. A kept update opens a new version when
    its rating or votes differ from the kept update before it. ``valid_to`` is
    the next version's start; the last version is current. Neighbours are found
    with time-bucketed windows, so no title's whole history sits in one task.
    The kept updates and the version starts each feed two branches, so each is
    computed once and checkpointed.
    """
    kept = (
        valid_updates(updates)
        .groupBy("tconst", "updatedAt")
        .agg(F.max(F.struct("updateId", "averageRating", "numVotes")).alias("u"))
        .select(
            "tconst",
            "updatedAt",
            F.col("u.averageRating").alias("average_rating"),
            F.col("u.numVotes").alias("num_votes"),
            epoch_bucket("updatedAt", bucket_micros).alias("bucket"),
        )
        .checkpoint()
    )
    with_prev = previous_in_sequence(
        kept, ["tconst"], ["updatedAt"], "bucket", ["average_rating", "num_votes"]
    )
    changed = (
        F.col("prev").isNull()
        | ~F.col("prev.average_rating").eqNullSafe(F.col("average_rating"))
        | ~F.col("prev.num_votes").eqNullSafe(F.col("num_votes"))
    )
    starts = (
        with_prev.where(changed)
        .select("tconst", "updatedAt", "bucket", "average_rating", "num_votes")
        .checkpoint()
    )
    with_next = next_in_sequence(starts, ["tconst"], ["updatedAt"], "bucket", ["updatedAt"])
    return with_next.select(
        "tconst",
        "average_rating",
        "num_votes",
        F.col("updatedAt").alias("valid_from"),
        F.col("next.updatedAt").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
    )


# What each feed query returns, as DuckDB statements over the raw tables.
_VALID = (
    "averageRating IS NOT NULL AND numVotes IS NOT NULL "
    "AND averageRating BETWEEN 1.0 AND 10.0 AND numVotes >= 0"
)
_LATEST = f"""
SELECT tconst, u.average_rating AS average_rating, u.num_votes AS num_votes,
       u.updated_at AS updated_at, u.update_id AS update_id
FROM (
  SELECT tconst, max({{'updated_at': updatedAt, 'update_id': updateId,
                      'average_rating': averageRating, 'num_votes': numVotes}}) AS u
  FROM rating_updates WHERE {_VALID} __EXTRA__ GROUP BY tconst
)
"""

RATING_UPDATES_DEDUP_SQL = f"SELECT DISTINCT * FROM rating_updates WHERE {_VALID}"

RATINGS_AS_OF_SQL = _LATEST.replace("__EXTRA__", "AND updatedAt <= TIMESTAMPTZ '2026-02-15 00:00:00+00'")

LATEST_UPDATES_SQL = _LATEST.replace("__EXTRA__", "")

RATINGS_UPSERT_SQL = q.with_(
    {"typed_ratings": prepare.TYPED_RATINGS_SQL, "latest": LATEST_UPDATES_SQL},
    """
SELECT coalesce(l.tconst, r.tconst) AS tconst,
       CASE WHEN l.tconst IS NOT NULL THEN l.average_rating ELSE CAST(r.rating AS DOUBLE) END AS average_rating,
       CASE WHEN l.tconst IS NOT NULL THEN l.num_votes ELSE r.votes END AS num_votes,
       l.updated_at AS updated_at,
       CASE WHEN l.tconst IS NOT NULL THEN 'feed' ELSE 'base' END AS source
FROM typed_ratings r FULL OUTER JOIN latest l ON l.tconst = r.tconst
""",
)

LATE_UPDATE_REPORT_SQL = """
SELECT CAST(receivedAt AT TIME ZONE 'UTC' AS DATE) AS arrival_date, count(*) AS updates,
       count(*) FILTER (WHERE epoch_us(receivedAt) - epoch_us(updatedAt) > 3600000000) AS late_updates,
       max(CAST(floor((epoch_us(receivedAt) - epoch_us(updatedAt)) / 1000000.0) AS BIGINT)) AS max_delay_seconds
FROM (SELECT DISTINCT * FROM rating_updates)
GROUP BY 1
"""

HOURLY_UPDATE_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, updatedAt, 'UTC') AS window_start, tconst,
       count(DISTINCT updateId) AS update_count, max(numVotes) AS max_votes
FROM rating_updates WHERE {_VALID} GROUP BY 1, 2
"""

TRENDING_TITLES_DAILY_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, tconst, vote_gain FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY vote_gain DESC, tconst) AS rank FROM (
    SELECT CAST(updatedAt AT TIME ZONE 'UTC' AS DATE) AS day, tconst,
           max(numVotes) - min(numVotes) AS vote_gain
    FROM rating_updates WHERE {_VALID} GROUP BY 1, 2
  )
) WHERE rank <= 10
"""

RATING_MOVES_SQL = f"""
SELECT tconst, f AS first_rating, l AS last_rating, l - f AS change, n AS updates FROM (
  SELECT tconst, arg_min(averageRating, (updatedAt, updateId)) AS f,
         arg_max(averageRating, (updatedAt, updateId)) AS l, count(DISTINCT updateId) AS n
  FROM rating_updates WHERE {_VALID} GROUP BY tconst
) WHERE n >= 2 AND abs(CAST(l AS DECIMAL(12,4)) - CAST(f AS DECIMAL(12,4))) >= 0.5
"""

RATINGS_RECONCILIATION_SQL = q.with_(
    {"typed_ratings": prepare.TYPED_RATINGS_SQL, "latest": LATEST_UPDATES_SQL},
    """
SELECT r.tconst, CAST(r.rating AS DOUBLE) AS catalog_rating, r.votes AS catalog_votes,
       l.average_rating AS feed_rating, l.num_votes AS feed_votes,
       l.average_rating - CAST(r.rating AS DOUBLE) AS rating_diff
FROM typed_ratings r JOIN latest l ON l.tconst = r.tconst
WHERE r.rating IS NOT NULL
""",
)

HEAVY_HITTER_TITLES_SQL = f"""
SELECT tconst, CAST(n AS DOUBLE) / sum(n) OVER () AS approx_share FROM (
  SELECT tconst, count(DISTINCT updateId) AS n FROM rating_updates WHERE {_VALID} GROUP BY tconst
) QUALIFY approx_share >= 0.01
"""

RATINGS_HISTORY_SCD2_SQL = f"""
WITH kept AS (
  SELECT tconst, updatedAt,
         arg_max(averageRating, updateId) AS average_rating, arg_max(numVotes, updateId) AS num_votes
  FROM rating_updates WHERE {_VALID} GROUP BY tconst, updatedAt
),
flagged AS (
  SELECT *, lag(average_rating) OVER w AS pr, lag(num_votes) OVER w AS pv,
         row_number() OVER w AS rn
  FROM kept WINDOW w AS (PARTITION BY tconst ORDER BY updatedAt)
),
starts AS (
  SELECT tconst, updatedAt, average_rating, num_votes FROM flagged
  WHERE rn = 1 OR pr IS DISTINCT FROM average_rating OR pv IS DISTINCT FROM num_votes
)
SELECT tconst, average_rating, num_votes, updatedAt AS valid_from,
       lead(updatedAt) OVER (PARTITION BY tconst ORDER BY updatedAt) AS valid_to,
       lead(updatedAt) OVER (PARTITION BY tconst ORDER BY updatedAt) IS NULL AS is_current
FROM starts
"""

TITLE_RATING_TRAJECTORY_SQL = f"""
SELECT tconst, CAST(updatedAt AT TIME ZONE 'UTC' AS DATE) AS day,
       arg_max(averageRating, (updatedAt, updateId)) AS closing_rating,
       arg_max(numVotes, (updatedAt, updateId)) AS closing_votes,
       count(DISTINCT updateId) AS update_count
FROM rating_updates WHERE {_VALID} GROUP BY 1, 2
"""


def feed_freshness(ratings: DataFrame, rating_times: DataFrame, updates: DataFrame) -> DataFrame:
    """How far each title's newest valid update is ahead of its catalogue rating.

    Only titles with a catalogue rating of known time and a valid update give a row. The delay
    is in whole seconds, rounded down: negative where the catalogue rating is newer.
    """
    newest = updates.where(is_valid()).groupBy("tconst").agg(F.max("updatedAt").alias("feed_time"))
    times = rating_times.where("ratedAt is not null").select("tconst", F.col("ratedAt").alias("catalog_time"))
    delay = _micros("feed_time") - _micros("catalog_time")
    whole_seconds = (delay - F.pmod(delay, F.lit(MICROS_PER_SECOND))) / MICROS_PER_SECOND
    return (
        times.join(ratings.select("tconst"), "tconst", "left_semi")
        .join(newest, "tconst")
        .select("tconst", "catalog_time", "feed_time", whole_seconds.cast("bigint").alias("delay_seconds"))
    )


FEED_FRESHNESS_SQL = """
SELECT t.tconst, t.ratedAt AS catalog_time, u.feed_time,
       CAST(floor((epoch_us(u.feed_time) - epoch_us(t.ratedAt)) / 1e6) AS BIGINT) AS delay_seconds
FROM rating_times t
JOIN (SELECT tconst, max(updatedAt) AS feed_time FROM rating_updates
      WHERE averageRating BETWEEN 1 AND 10 AND numVotes >= 0 GROUP BY tconst) u ON u.tconst = t.tconst
WHERE t.ratedAt IS NOT NULL AND t.tconst IN (SELECT tconst FROM ratings)
"""
