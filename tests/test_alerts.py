"""Rating-drop alerts from the stream: against SQL, in any order of arrival, and after stops."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from compare import assert_same_rows
from conftest import duck, scale_dir

from marquee import runs
from marquee.sources.catalog import RATING_UPDATE_SCHEMA
from marquee.streaming import alerts, feeds


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_equal_sql(spark, tmp_dir, folder):
    root = scale_dir(folder)
    assert assert_same_rows(runs.rating_drop_alerts(spark, root, tmp_dir), duck(root), alerts.RATING_DROP_ALERTS_SQL)


def test_shuffled_arrival_with_a_stop(spark, tmp_dir, monkeypatch):
    """Rows come in random order over six batches, the third stops before it is written, some come twice."""
    root, source, out = scale_dir("sf0.001"), f"{tmp_dir}/in/rating_updates.parquet", f"{tmp_dir}/out"
    os.makedirs(source)
    table = pq.read_table(f"{root}/rating_updates.parquet")
    order = np.random.default_rng(7).permutation(len(table))
    for number, part in enumerate(np.array_split(np.append(order, order[:500]), 6)):
        pq.write_table(table.take(part), f"{source}/{number}.parquet")
    stream = feeds.read_table_stream(spark, f"{tmp_dir}/in", "rating_updates", RATING_UPDATE_SCHEMA, max_files=1)

    real = feeds.fold_into_snapshot

    def stop_once(*args):
        real(*args)
        monkeypatch.setattr(feeds, "fold_into_snapshot", real)
        raise RuntimeError("stopped")

    monkeypatch.setattr(feeds, "fold_into_snapshot", stop_once)
    with pytest.raises(Exception, match="stopped"):
        feeds.run_to_end(alerts.start_drop_alerts(stream, out, snapshot_every=3))
    feeds.run_to_end(alerts.start_drop_alerts(stream, out, snapshot_every=3))
    assert assert_same_rows(alerts.current_alerts(spark, out), duck(root), alerts.RATING_DROP_ALERTS_SQL)


def test_comparisons_across_stretches(spark, tmp_dir):
    """One title, far apart: the first update of a later stretch meets the last of an earlier one."""
    day = 86_400_000_000
    rows = [(1, 8.0, 0), (2, 7.0, 27 * day + day // 2), (3, 6.0, 28 * day + 1), (4, 5.0, 100 * day), (5, 4.5, 100 * day + day - 1), (6, 4.0, 101 * day)]
    frame = spark.createDataFrame([(i, "tt1", r, 1, at, at, 0) for i, r, at in rows], "updateId long, tconst string, averageRating double, numVotes long, u long, r long, batchId long")
    frame = frame.selectExpr("updateId", "tconst", "averageRating", "numVotes", "timestamp_micros(u) updatedAt", "timestamp_micros(r) receivedAt", "batchId")
    frame.repartition(1).write.parquet(f"{tmp_dir}/in/rating_updates.parquet")
    found = {r.update_id: (r.earlier_rating, r.rating_drop) for r in runs.rating_drop_alerts(spark, f"{tmp_dir}/in", f"{tmp_dir}/out").collect()}
    assert found == {2: (8.0, 1.0), 3: (8.0, 2.0), 4: (6.0, 1.0), 5: (6.0, 1.5), 6: (5.0, 1.0)}


def test_many_titles_are_compared_at_once():
    """Each title's updates only meet its own earlier ones, though all titles share one pass."""
    draw = np.random.default_rng(3)
    span, start, end = 10, 100, 200
    title = draw.integers(0, 40, 600)
    updates = np.empty(600, alerts.UPDATE)
    updates["at"], updates["update_id"], updates["rating"] = draw.integers(start - span, end, 600), np.arange(600), draw.integers(1, 11, 600)
    counted = {}
    for name, (at, number, rating) in zip(title.tolist(), updates.tolist()):
        counted.setdefault(name, {})[at] = (number, rating)  # ids ascend, so the last one counts
    want = {
        (name, at): (number, rating, seen[max(earlier)][1] if (earlier := [t for t in seen if t <= at - span]) else alerts.NONE_YET)
        for name, seen in counted.items()
        for at, (number, rating) in seen.items()
        if at >= start
    }
    rows = alerts.comparisons(*alerts.one_per_time(title, updates), start, end, span)
    got = {(r["title"], r["at"]): (r["update_id"], r["rating"], r["earlier_rating"]) for r in rows if r["kind"] == alerts.COMPARISON}
    assert got == want
    lasts = {r["title"]: r["at"] for r in rows if r["kind"] == alerts.LAST}
    assert lasts == {name: max(seen) for name, seen in counted.items() if max(seen) >= start}
