"""Alerts from the rating feed when a title's rating falls sharply against the day before.

An update's rating is compared with that of the title's latest update at least a day older. Updates
arrive late and out of order, and a late one can change what later ones are compared with, so the
stream keeps each title's updates in order of their event time, as Spark's keyed state.

Titles are dealt into groups, and their history into stretches of four weeks. Each group and stretch has
a state of its own, so a title with much of the feed is kept by many tasks, and an update only touches
its own stretch. The last day of a
stretch is also sent to the next one, where it is compared with. An update that finds nothing older
in its stretch stays open; it is settled on reading, with the last updates of earlier stretches.

Each micro-batch writes only what it changed, under its own number, so a batch that is repeated after
a stop neither loses nor doubles an alert.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marquee.plans.feed import MICROS_PER_DAY, MICROS_PER_SECOND, is_valid
from marquee.sources.catalog import RATING_UPDATE_SCHEMA
from marquee.streaming.feeds import change_writer, folded, read_table_stream, run_to_end, start_job

MIN_DROP = 0.3
SPAN = dt.timedelta(hours=24)
STRETCH = 28 * MICROS_PER_DAY
#: Titles are dealt into so many groups, each with one state for every stretch.
GROUPS = 4096

UPDATE = np.dtype([("at", "<i8"), ("update_id", "<i8"), ("rating", "<f8")])
#: A change is an update's comparison, or one of the last updates of a stretch: the last before its
#: final span, which the next stretch can't see, and the last of all, for those after the next.
COMPARISON, LAST_BEFORE_SPAN, LAST = 0, 1, 2
#: Stands for the earlier rating where a stretch has none; real ones are at least 1.
NONE_YET = 0.0
CHANGE = "tconst string, kind int, place long, at long, update_id long, rating double, earlier_rating double"
CHANGE_COLUMNS = [column.split()[0] for column in CHANGE.split(", ")]
KEYS = CHANGE_COLUMNS[:3]
#: A change as the state's arrays hold it, with the number of its title in place of the id.
ROW = np.dtype([("title", "<i8"), ("kind", "<i4"), ("place", "<i8"), *UPDATE.descr, ("earlier_rating", "<f8")])


def one_per_time(title: np.ndarray, updates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The updates in order of their title and time; of several at one time the greatest id counts."""
    order = np.lexsort((updates["update_id"], updates["at"], title))
    title, updates = title[order], updates[order]
    last = np.ones(len(title), bool)
    last[:-1] = (title[1:] != title[:-1]) | (updates["at"][1:] != updates["at"][:-1])
    return title[last], updates[last]


def comparisons(title: np.ndarray, updates: np.ndarray, start: int, end: int, span: int) -> np.ndarray:
    """What a stretch's ordered updates say: each one's comparison, and each title's last updates.

    All titles are compared at once: laid end to end, their times make one ascending line.
    """
    at = updates["at"]
    line = title * (end - start + span) + (at - (start - span))
    own = np.flatnonzero(at >= start)
    earlier = np.searchsorted(line, line[own] - span, side="right") - 1
    found = (earlier >= 0) & (title[earlier] == title[own])
    parts = [(COMPARISON, own, at[own], np.where(found, updates["rating"][earlier], NONE_YET))]
    for kind, before in ((LAST_BEFORE_SPAN, end - span), (LAST, end)):
        those = own[at[own] < before]
        parts.append((kind, those[np.diff(title[those], append=-1) != 0], start // (end - start), NONE_YET))
    rows = np.empty(sum(len(part[1]) for part in parts), ROW)
    first = 0
    for kind, those, place, rating in parts:
        part = rows[first : first + len(those)]
        part["title"], part["kind"], part["place"], part["earlier_rating"] = title[those], kind, place, rating
        for name in UPDATE.names:
            part[name] = updates[name][those]
        first += len(those)
    return rows


def _told(rows: np.ndarray, min_drop: float) -> np.ndarray:
    """Whether readers need a row; comparisons that are settled and no alert are no news.

    Readers round the drop and compare it again, so one just below the limit is told too.
    """
    return (rows["earlier_rating"] == NONE_YET) | (rows["earlier_rating"] - rows["rating"] >= min_drop - 1e-6)


def _news(before: np.ndarray, after: np.ndarray, min_drop: float) -> np.ndarray:
    """The rows of ``after`` that are new or other than before, if readers need them or were told before."""
    if not len(before):
        return after[_told(after, min_drop)]
    rows = np.concatenate([before, after])
    is_after = np.arange(len(rows)) >= len(before)
    order = np.lexsort((is_after, rows["place"], rows["kind"], rows["title"]))
    rows, is_after = rows[order], is_after[order]
    told = _told(rows, min_drop)
    known = np.zeros(len(rows), bool)  # the row above says what was known before
    known[1:] = np.logical_and.reduce([rows[name][1:] == rows[name][:-1] for name in ("title", "kind", "place")])
    other = np.ones(len(rows), bool)
    other[1:] = rows[1:] != rows[:-1]
    return rows[is_after & other & (told | (known & np.roll(told, 1)))]


def _tracker(span: int, min_drop: float, stretch: int):
    def track(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Add new updates to the state of their titles; give the comparisons that they change."""
        start, end = key[1] * stretch, (key[1] + 1) * stretch
        kept = dict(zip(*state.get)) if state.exists else {}
        rows = pd.concat(list(batches))
        added_to, titles = pd.factorize(rows["tconst"].to_numpy(object))
        added = np.empty(len(rows), UPDATE)
        for name in UPDATE.names:
            added[name] = rows[name]
        held = [kept.get(title, b"") for title in titles]
        old = np.frombuffer(b"".join(held), UPDATE)
        old_of = np.repeat(np.arange(len(titles)), [len(updates) // UPDATE.itemsize for updates in held])
        title, updates = one_per_time(np.concatenate([old_of, added_to]), np.concatenate([old, added]))
        ends = (np.cumsum(np.bincount(title)) * UPDATE.itemsize).tolist()
        data = updates.tobytes()
        kept.update((name, data[first:last]) for name, first, last in zip(titles, [0, *ends], ends))
        state.update((list(kept), list(kept.values())))
        before = comparisons(old_of, old, start, end, span)
        news = _news(before, comparisons(title, updates, start, end, span), min_drop)
        if len(news):
            yield pd.DataFrame({"tconst": titles[news["title"]]} | {name: news[name] for name in CHANGE_COLUMNS[1:]})

    return track


def start_drop_alerts(
    updates: DataFrame,
    out_root: str,
    min_drop: float = MIN_DROP,
    span: dt.timedelta = SPAN,
    trigger_once: bool = True,
    snapshot_every: int = 10,
) -> StreamingQuery:
    """Compare every valid update with the title's latest one at least ``span`` older.

    ``min_drop`` and ``span`` belong to the output folder: go on with those it was started with.
    """
    micros = int(span.total_seconds() * MICROS_PER_SECOND)
    stretch = max(STRETCH, micros)
    valid = updates.where(is_valid()).select(
        "tconst", F.unix_micros("updatedAt").alias("at"), F.col("updateId").alias("update_id"), F.col("averageRating").alias("rating")
    )
    number = stretch_of(F.col("at"), stretch)
    seen_in = F.array_distinct(F.array(number, stretch_of(F.col("at") + micros, stretch)))
    changes = (
        valid.withColumn("stretch", F.explode(seen_in))
        .withColumn("titles", F.pmod(F.xxhash64("tconst"), F.lit(GROUPS)))
        .groupBy("titles", "stretch")
        .applyInPandasWithState(
            _tracker(micros, min_drop, stretch),
            CHANGE,
            "titles array<string>, updates array<binary>",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    writer = change_writer(updates.sparkSession, out_root, KEYS, _change_value, snapshot_every)
    return start_job(changes, out_root, writer, "update", trigger_once)


def stretch_of(at: Column, stretch: int) -> Column:
    return F.floor((at - F.pmod(at, F.lit(stretch))) / stretch)


def _change_value() -> Column:
    return F.struct("epoch", "at", "update_id", "rating", "earlier_rating")


def current_alerts(spark: SparkSession, out_root: str, min_drop: float = MIN_DROP, span: dt.timedelta = SPAN) -> DataFrame:
    """All alerts as of the last micro-batch, one row per update."""
    stretch = max(STRETCH, int(span.total_seconds() * MICROS_PER_SECOND))
    rows = folded(spark, out_root, KEYS, _change_value).select("tconst", "kind", "place", "v.*")
    compared = rows.where(F.col("kind") == COMPARISON)
    last = rows.where(F.col("kind") != COMPARISON).select(
        "tconst", (F.col("place") + F.col("kind")).alias("seen_from"), F.struct("at", "rating").alias("last")
    )
    unsettled = compared.where(F.col("earlier_rating") == NONE_YET).drop("earlier_rating")
    settled = (
        unsettled.join(last, "tconst")
        .where(F.col("seen_from") <= stretch_of(F.col("at"), stretch))
        .groupBy("tconst", "at", "update_id", "rating")
        .agg(F.max("last")["rating"].alias("earlier_rating"))
    )
    columns = ["tconst", "at", "update_id", "rating", "earlier_rating"]
    every = compared.where(F.col("earlier_rating") != NONE_YET).select(*columns).unionByName(settled.select(*columns))
    drop = F.round(F.col("earlier_rating") - F.col("rating"), 6)
    return every.withColumn("rating_drop", drop).where(F.col("rating_drop") >= min_drop).select(
        "update_id", "tconst", F.timestamp_micros("at").alias("updated_at"), "rating", "earlier_rating", "rating_drop"
    )


def stream_drop_alerts(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Stream the feed table of ``folder`` through the alert job and return all alerts."""
    run_to_end(start_drop_alerts(read_table_stream(spark, folder, "rating_updates", RATING_UPDATE_SCHEMA), out_root))
    return current_alerts(spark, out_root)


# All alerts, as a DuckDB statement over the raw tables.
RATING_DROP_ALERTS_SQL = """
WITH counted AS (
  SELECT tconst, updatedAt AS at, max(updateId) AS id, arg_max(averageRating, updateId) AS rating
  FROM rating_updates WHERE averageRating BETWEEN 1.0 AND 10.0 AND numVotes >= 0 GROUP BY tconst, updatedAt
)
SELECT u.id AS update_id, u.tconst, u.at AS updated_at, u.rating, e.rating AS earlier_rating,
       round(e.rating - u.rating, 6) AS rating_drop
FROM counted u ASOF JOIN counted e ON u.tconst = e.tconst AND u.at - INTERVAL 24 HOUR >= e.at
WHERE round(e.rating - u.rating, 6) >= 0.3
"""
