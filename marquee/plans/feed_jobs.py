"""Stored jobs over the rating feed: accepted updates, merged ratings, history, credits.

Each job writes through the table store and can be rerun: appends skip what is
already stored, and a replacement is written beside the version that it is built from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import feed, prepare
from marquee.plans import sql_text as q
from marquee.sources.store import TableStore

ACCEPTED = "accepted_updates"
REJECTED = "rejected_updates"
MERGED = "merged_ratings"
HISTORY = "rating_history"


def _append_new(store: TableStore, rows: DataFrame, name: str, key: str) -> None:
    """Append rows whose ``key`` the stored table does not hold yet."""
    if store.exists(name):
        rows = rows.join(store.load(name).select(key), key, "left_anti")
    store.append(rows.checkpoint(), name)


def store_updates(spark: SparkSession, updates: DataFrame, root: str) -> DataFrame:
    """Store valid updates once per updateId and quarantine invalid ones with a reason.

    Reruns over the same or overlapping deliveries add nothing twice.
    Returns the stored accepted updates.
    """
    store = TableStore(spark, root)
    _append_new(store, feed.dedup_updates(updates), ACCEPTED, "updateId")
    rejected = (
        updates.where(~feed.is_valid())
        .dropDuplicates(["updateId"])
        .withColumn("reason", feed.invalid_reason())
    )
    _append_new(store, rejected, REJECTED, "updateId")
    return store.load(ACCEPTED)


def init_merged_ratings(spark: SparkSession, typed_ratings: DataFrame, root: str) -> None:
    """Start the merged-ratings table from the catalogue's typed ratings, unless it exists."""
    store = TableStore(spark, root)
    if not store.exists(MERGED):
        store.save(feed.base_ratings(typed_ratings), MERGED)


def merge_feed(spark: SparkSession, updates: DataFrame, root: str) -> DataFrame:
    """Merge the feed into the stored merged-ratings table, replacing it.

    Deliveries add up, and merging the same updates again changes nothing.
    """
    store = TableStore(spark, root)
    store.save(feed.merge_ratings(store.load(MERGED), feed.latest_updates(updates)), MERGED)
    return store.load(MERGED)


def store_history(spark: SparkSession, updates: DataFrame, root: str) -> DataFrame:
    """Store each title's rating versions, replacing any earlier history table."""
    store = TableStore(spark, root)
    store.save(feed.ratings_history_scd2(updates), HISTORY)
    return store.load(HISTORY)


def outdated_ratings(merged: DataFrame, credits: DataFrame) -> DataFrame:
    """Merged ratings that the credits don't carry: changed titles and titles without credits."""
    typed = feed.merged_typed_ratings(merged)
    carried = credits.select(F.col("title_id").alias("tconst"), "rating", "votes").distinct()
    same = [typed[c].eqNullSafe(carried[c]) for c in ("tconst", "rating", "votes")]
    return typed.join(carried, same, "left_anti")


def refresh_credits(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored credits up to date with the stored merged ratings.

    Only titles whose rating or votes differ from what their credits carry are
    rebuilt, from the performers, the clean titles and the merged ratings; all
    other rows are kept as stored. The result equals a full rebuild of credits
    over the merged ratings, with the same grain.
    """
    store = TableStore(spark, root)
    credits = store.load("credits")
    outdated = outdated_ratings(store.load(MERGED), credits).checkpoint()
    kept = credits.join(outdated.select(F.col("tconst").alias("title_id")), "title_id", "left_anti")
    redone = prepare.credits(store.load("performers"), outdated, store.load("clean_titles"))
    store.save(kept.select(*prepare.CREDIT_COLUMNS).unionByName(redone), "credits")
    return store.load("credits")


# The refreshed credits, as a DuckDB statement over the raw tables.
CREDITS_INCREMENTAL_REFRESH_SQL = q.with_(
    {
        "clean_titles": prepare.CLEAN_TITLES_SQL,
        "performers": prepare.PERFORMERS_SQL,
        "merged": feed.RATINGS_UPSERT_SQL,
        "typed_ratings": "SELECT tconst, CAST(average_rating AS DECIMAL(3,1)) AS rating, num_votes AS votes FROM merged",
        "links": "SELECT person_id, performer, unnest(known_for) AS title_id FROM performers",
    },
    """
SELECT l.person_id, l.performer, l.title_id, c.title_type, c.primary_title AS title,
       c.genres, r.rating, r.votes
FROM links l
JOIN typed_ratings r ON r.tconst = l.title_id
JOIN clean_titles c ON c.tconst = l.title_id
""",
)
