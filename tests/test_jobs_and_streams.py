"""Stored jobs, landed-file loads and streams: results, reruns and restarts."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from compare import assert_same_rows, spark_rows
from conftest import duck, scale_dir
from pyspark.sql import functions as F

from marquee import runs
from marquee.plans import feed, feed_jobs, jobs, landing
from marquee.sources.catalog import CATALOG_COLUMNS, CatalogTables
from marquee.sources.store import TableNotFoundError, TableStore
from marquee.sources.tsv import write_tsv
from marquee.streaming import feeds


@pytest.fixture(scope="module")
def root():
    return scale_dir("sf0.01")


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


def test_ingest_and_credits_counts(spark, root, con, tmp_dir):
    assert_same_rows(jobs.ingest_catalog(spark, root, tmp_dir), con, jobs.INGEST_CATALOG_SQL)
    assert_same_rows(jobs.build_credits(spark, tmp_dir), con, jobs.BUILD_CREDITS_SQL)
    # A rerun over the same stage tables stores identical tables.
    before = sorted(spark_rows(TableStore(spark, tmp_dir).load("credits")), key=repr)
    jobs.build_credits(spark, tmp_dir)
    assert sorted(spark_rows(TableStore(spark, tmp_dir).load("credits")), key=repr) == before


def test_report_matches_sql_and_order(spark, root, con, tmp_dir):
    report = runs.catalog_report(spark, root, tmp_dir)
    assert_same_rows(report, con, jobs.CATALOG_REPORT_SQL)
    rows = report.collect()
    keys = [(r.section_no, r.title_type or "", r.position) for r in rows]
    assert keys == sorted(keys)
    assert {r.section_no for r in rows} >= {1, 2, 3, 5, 6, 7}


def test_refresh_resumes_after_stop(spark, root, con, tmp_dir):
    # Stop after the first step: only the stage tables exist.
    jobs.ingest_catalog(spark, root, tmp_dir)
    store = TableStore(spark, tmp_dir)
    source = jobs.input_fingerprint(CatalogTables(spark, root))
    store.save(spark.range(1).select(F.lit("ingest").alias("step"), F.lit(source).alias("source")), "_done_ingest")
    # A half-written credits table from an interrupted second step.
    store.save(spark.range(3).select(F.col("id").cast("string").alias("person_id")), "credits")
    resumed = jobs.catalog_refresh(spark, root, tmp_dir)
    assert_same_rows(resumed, con, jobs.CATALOG_REPORT_SQL)
    # Running again skips every step and returns the same report.
    credits = store.current("credits")
    assert_same_rows(jobs.catalog_refresh(spark, root, tmp_dir), con, jobs.CATALOG_REPORT_SQL)
    assert store.current("credits") == credits
    # New input brings a new report.
    other = scale_dir("sf0.001")
    assert_same_rows(jobs.catalog_refresh(spark, other, tmp_dir), duck(other), jobs.CATALOG_REPORT_SQL)


def test_stage_table_roundtrip_and_missing_name(spark, root, con, tmp_dir):
    assert_same_rows(runs.stage_table_roundtrip(spark, root, tmp_dir), con, jobs.STAGE_TABLE_ROUNDTRIP_SQL)
    # Storing twice leaves one copy.
    assert_same_rows(runs.stage_table_roundtrip(spark, root, tmp_dir), con, jobs.STAGE_TABLE_ROUNDTRIP_SQL)
    store = TableStore(spark, tmp_dir)
    assert store.load("titles").schema == spark.read.parquet(os.path.join(root, "titles.parquet")).schema
    with pytest.raises(TableNotFoundError):
        store.load("never_stored")


def test_stored_updates_once_across_reruns(spark, root, con, tmp_dir):
    updates = spark.read.parquet(os.path.join(root, "rating_updates.parquet"))
    feed_jobs.store_updates(spark, updates, tmp_dir)
    stored = feed_jobs.store_updates(spark, updates, tmp_dir)
    assert_same_rows(stored, con, feed.RATING_UPDATES_DEDUP_SQL)
    rejected = TableStore(spark, tmp_dir).load(feed_jobs.REJECTED)
    assert rejected.where(F.col("reason").isNull()).count() == 0
    assert rejected.count() == rejected.select("updateId").distinct().count() > 0


def test_merge_replay_changes_nothing(spark, root, con, tmp_dir):
    first = runs.stored_ratings_upsert(spark, root, tmp_dir)
    assert_same_rows(first, con, feed.RATINGS_UPSERT_SQL)
    updates = spark.read.parquet(os.path.join(root, "rating_updates.parquet"))
    again = feed_jobs.merge_feed(spark, updates, tmp_dir).select(
        "tconst", "average_rating", "num_votes", "updated_at", "source"
    )
    assert_same_rows(again, con, feed.RATINGS_UPSERT_SQL)


def test_incremental_credits_equal_full_rebuild(spark, root, con, tmp_dir):
    refreshed = runs.credits_incremental_refresh(spark, root, tmp_dir)
    assert_same_rows(refreshed, con, feed_jobs.CREDITS_INCREMENTAL_REFRESH_SQL)


def test_history_store(spark, root, con, tmp_dir):
    assert_same_rows(runs.stored_ratings_history(spark, root, tmp_dir), con, feed.RATINGS_HISTORY_SCD2_SQL)


def test_tsv_scan(spark, root, con):
    assert_same_rows(runs.tsv_scan(spark, root), con, landing.TSV_SCAN_SQL)


def test_landed_files_load_once(spark, root, con, tmp_dir):
    lines = spark.read.parquet(os.path.join(root, "tsv_lines.parquet"))
    landing.load_landed_lines(spark, lines, tmp_dir)
    # Loading the same files again takes none of them.
    again = landing.load_landed_lines(spark, lines, tmp_dir)
    assert again.count() == 0
    assert_same_rows(landing.ledger_summary(spark, tmp_dir), con, landing.TSV_INGEST_VALIDATED_SQL)
    accepted = sum(r.accepted_lines for r in landing.ledger_summary(spark, tmp_dir).collect())
    loaded = sum(landing.committed(spark, tmp_dir, k).count() for k in ("titles", "ratings", "people"))
    assert loaded == accepted
    quarantine = landing.committed(spark, tmp_dir, landing.QUARANTINE)
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def _split_by_batch(spark, root, table, column, out, parts=4):
    """Write a table as several files, one per range of ``column``, to stream in order."""
    data = pq.read_table(os.path.join(root, f"{table}.parquet"))
    values = data.column(column)
    lo, hi = pc.min(values).as_py(), pc.max(values).as_py()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        keep = pc.and_(pc.greater_equal(values, lo + i * step), pc.less(values, lo + (i + 1) * step))
        pq.write_table(data.filter(keep), os.path.join(out, f"{table}-{i:03d}.parquet"))


def test_stream_latest_survives_restart(spark, root, con, tmp_dir):
    src = os.path.join(tmp_dir, "src", "rating_updates.parquet")
    out = os.path.join(tmp_dir, "out")
    os.makedirs(src)
    _split_by_batch(spark, root, "rating_updates", "batchId", src)
    stream = feeds.read_table_stream(
        spark, os.path.dirname(src), "rating_updates", spark.read.parquet(os.path.join(root, "rating_updates.parquet")).schema,
        max_files=1,
    )
    # First run takes one file per batch; a restart with the same folder resumes.
    q = feeds.start_latest_ratings(stream, out, snapshot_every=2)
    feeds.run_to_end(q)
    assert os.path.isdir(os.path.join(out, "snapshots"))
    # Re-deliver one file under a new name: the result must not change.
    first = sorted(os.listdir(src))[0]
    os.link(os.path.join(src, first), os.path.join(src, "rating_updates-redelivered.parquet"))
    feeds.run_to_end(feeds.start_latest_ratings(stream, out, snapshot_every=2))
    assert_same_rows(feeds.current_ratings(spark, out), con, feed.LATEST_UPDATES_SQL)


def test_stream_hourly_counts(spark, root, con, tmp_dir):
    src = os.path.join(tmp_dir, "src", "rating_updates.parquet")
    out = os.path.join(tmp_dir, "out")
    os.makedirs(src)
    _split_by_batch(spark, root, "rating_updates", "batchId", src, parts=3)
    stream = feeds.read_table_stream(
        spark, os.path.dirname(src), "rating_updates", spark.read.parquet(os.path.join(root, "rating_updates.parquet")).schema,
        max_files=1,
    )
    feeds.run_to_end(feeds.start_hourly_counts(stream, out, snapshot_every=2))
    assert os.path.isdir(os.path.join(out, "snapshots"))
    assert_same_rows(feeds.current_hourly_counts(spark, out), con, feed.HOURLY_UPDATE_COUNTS_SQL)


def test_landing_stream_matches_batch(spark, root, con, tmp_dir):
    out = os.path.join(tmp_dir, "out")
    result = feeds.stream_landing_ingest(spark, root, out)
    assert_same_rows(result, con, landing.TSV_INGEST_VALIDATED_SQL)
    # Started again, the stream finds nothing new and the ledger is unchanged.
    assert_same_rows(feeds.stream_landing_ingest(spark, root, out), con, landing.TSV_INGEST_VALIDATED_SQL)


def test_store_refuses_to_replace_a_non_table(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "notes.parquet")
    os.makedirs(folder)
    with open(os.path.join(folder, "readme.txt"), "w") as f:
        f.write("not a table")
    with pytest.raises(ValueError):
        TableStore(spark, tmp_dir).save(spark.range(1), "notes")
    assert os.path.exists(os.path.join(folder, "readme.txt"))


def test_stream_hourly_counts_with_late_limit(spark, root, con, tmp_dir):
    # Streamed in arrival order over several batches; updates in these tables arrive at
    # most three days after their event time, so a four-day limit must drop nothing.
    src = os.path.join(tmp_dir, "src", "rating_updates.parquet")
    out = os.path.join(tmp_dir, "out")
    os.makedirs(src)
    _split_by_batch(spark, root, "rating_updates", "batchId", src, parts=4)
    stream = feeds.read_table_stream(
        spark, os.path.dirname(src), "rating_updates", spark.read.parquet(os.path.join(root, "rating_updates.parquet")).schema,
        max_files=1,
    )
    feeds.run_to_end(feeds.start_hourly_counts(stream, out, late_limit="4 days"))
    assert_same_rows(feeds.current_hourly_counts(spark, out), con, feed.HOURLY_UPDATE_COUNTS_SQL)


def test_landing_stream_restart_and_relanded_file(spark, root, con, tmp_dir):
    src = os.path.join(tmp_dir, "src", "tsv_lines.parquet")
    out = os.path.join(tmp_dir, "out")
    os.makedirs(src)
    lines = pq.read_table(os.path.join(root, "tsv_lines.parquet"))
    names = sorted(set(lines.column("fileName").to_pylist()))
    groups = [names[i::4] for i in range(4)]
    parts = [lines.filter(pc.is_in(lines.column("fileName"), value_set=pa.array(g))) for g in groups]
    schema = spark.read.parquet(os.path.join(root, "tsv_lines.parquet")).schema
    for i in (0, 1):
        pq.write_table(parts[i], os.path.join(src, f"tsv_lines-{i:03d}.parquet"))
    stream = feeds.read_table_stream(spark, os.path.dirname(src), "tsv_lines", schema, max_files=1)
    feeds.run_to_end(feeds.start_landing_ingest(stream, out))
    # Stopped; more files land, one of them a second landing of part 0.
    for i in (2, 3):
        pq.write_table(parts[i], os.path.join(src, f"tsv_lines-{i:03d}.parquet"))
    pq.write_table(parts[0], os.path.join(src, "tsv_lines-relanded.parquet"))
    feeds.run_to_end(feeds.start_landing_ingest(stream, out))
    assert_same_rows(feeds.landing_summary(spark, out), con, landing.TSV_INGEST_VALIDATED_SQL)
    loaded = sum(landing.committed(spark, os.path.join(out, "data"), k).count() for k in ("titles", "ratings", "people"))
    accepted = sum(r.accepted_lines for r in feeds.landing_summary(spark, out).collect())
    assert loaded == accepted


def test_stream_hourly_counts_restart_and_redelivery(spark, root, con, tmp_dir):
    src = os.path.join(tmp_dir, "src", "rating_updates.parquet")
    out = os.path.join(tmp_dir, "out")
    os.makedirs(src)
    staged = os.path.join(tmp_dir, "staged")
    os.makedirs(staged)
    _split_by_batch(spark, root, "rating_updates", "batchId", staged, parts=3)
    files = sorted(os.listdir(staged))
    schema = spark.read.parquet(os.path.join(root, "rating_updates.parquet")).schema
    os.link(os.path.join(staged, files[0]), os.path.join(src, files[0]))
    stream = feeds.read_table_stream(spark, os.path.dirname(src), "rating_updates", schema, max_files=1)
    feeds.run_to_end(feeds.start_hourly_counts(stream, out, snapshot_every=2))
    # Stopped; the rest arrives, and the first file is delivered again under a new name.
    for name in files[1:]:
        os.link(os.path.join(staged, name), os.path.join(src, name))
    os.link(os.path.join(staged, files[0]), os.path.join(src, "rating_updates-again.parquet"))
    feeds.run_to_end(feeds.start_hourly_counts(stream, out, snapshot_every=2))
    assert_same_rows(feeds.current_hourly_counts(spark, out), con, feed.HOURLY_UPDATE_COUNTS_SQL)


def test_report_genre_section_with_lower_limit(spark, root, con, tmp_dir):
    from marquee.plans import analyses

    jobs.ingest_catalog(spark, root, tmp_dir)
    jobs.build_credits(spark, tmp_dir)
    report = jobs.catalog_report(spark, tmp_dir, min_genre_count=100)
    section = [
        (r.position, r.label, r.value, r.pct)
        for r in report.where(F.col("section_no") == 4).orderBy("position").collect()
    ]
    want = con.sql(analyses.genre_counts_sql(100)).fetchall()
    assert section == [(i + 1, g, float(n), p) for i, (g, n, p, _) in enumerate(want)]
    assert len(section) > 3 and abs(sum(p for *_, p in section) - 100.0) < 1e-9


def test_stream_ignores_neighbours_and_half_written_snapshots(spark, root, con, tmp_dir):
    src = os.path.join(tmp_dir, "src", "rating_updates.parquet")
    out = os.path.join(tmp_dir, "out")
    os.makedirs(src)
    _split_by_batch(spark, root, "rating_updates", "batchId", src)
    # made up: another table whose name only starts the same
    other = spark.createDataFrame([(1, "tt-other", 5.0, 1)], "updateId long, tconst string, averageRating double, numVotes long")
    other.write.parquet(os.path.join(tmp_dir, "src", "rating_updates_old.parquet"))
    schema = spark.read.parquet(os.path.join(root, "rating_updates.parquet")).schema
    stream = feeds.read_table_stream(spark, os.path.dirname(src), "rating_updates", schema, max_files=1)
    feeds.run_to_end(feeds.start_latest_ratings(stream, out, snapshot_every=2))
    # what a stop in the middle of batch 3 leaves: no commit, and a part of its snapshot
    snapshot = os.path.join(out, "snapshots", "upto=000000000003")
    os.remove(os.path.join(snapshot, "_SUCCESS"))
    os.remove(os.path.join(snapshot, sorted(f for f in os.listdir(snapshot) if f.startswith("part-"))[0]))
    assert_same_rows(feeds.current_ratings(spark, out), con, feed.LATEST_UPDATES_SQL)
    commits = os.path.join(out, "_checkpoint", "commits")
    os.remove(os.path.join(commits, "3"))
    if os.path.exists(os.path.join(commits, ".3.crc")):
        os.remove(os.path.join(commits, ".3.crc"))
    feeds.run_to_end(feeds.start_latest_ratings(stream, out, snapshot_every=2))
    assert os.path.exists(os.path.join(snapshot, "_SUCCESS"))
    assert_same_rows(feeds.current_ratings(spark, out), con, feed.LATEST_UPDATES_SQL)


def test_a_stopped_replacement_keeps_the_old_table(spark, tmp_dir):
    store = TableStore(spark, tmp_dir)
    store.save(spark.range(5), "numbers")
    # what a stop in the middle of a write leaves: part files without a success marker
    half = store.save(spark.range(3), "numbers")
    os.remove(os.path.join(half, "_SUCCESS"))
    assert store.load("numbers").count() == 5
    store.save(store.load("numbers").where("id > 0"), "numbers")  # built from the table itself
    assert store.load("numbers").count() == 4


def test_feed_deliveries_add_up(spark, root, con, tmp_dir):
    half = [os.path.join(tmp_dir, name) for name in ("first", "second")]
    updates = pq.read_table(os.path.join(root, "rating_updates.parquet"))
    odd = pc.equal(pc.bit_wise_and(updates.column("updateId"), 1), 1)
    for folder, rows in zip(half, (updates.filter(odd), updates.filter(pc.invert(odd)))):
        os.makedirs(folder)
        for name in ("titles", "ratings", "people"):
            shutil.copy(os.path.join(root, f"{name}.parquet"), folder)
        pq.write_table(rows, os.path.join(folder, "rating_updates.parquet"))
    out = os.path.join(tmp_dir, "out")
    runs.stored_ratings_upsert(spark, half[0], out)
    assert_same_rows(runs.stored_ratings_upsert(spark, half[1], out), con, feed.RATINGS_UPSERT_SQL)
    # credits built before either delivery catch up in two steps
    runs.credits_incremental_refresh(spark, half[0], os.path.join(tmp_dir, "credits"))
    both = runs.credits_incremental_refresh(spark, half[1], os.path.join(tmp_dir, "credits"))
    assert_same_rows(both, con, feed_jobs.CREDITS_INCREMENTAL_REFRESH_SQL)


def test_refresh_rebuilds_only_changed_titles(spark):
    # made-up ratings: tt1 is unchanged, tt2 has new votes, tt3 has no credits yet
    merged = spark.createDataFrame(
        [("tt1", 7.5, 10), ("tt2", 6.0, 21), ("tt3", 5.0, 1)], "tconst string, average_rating double, num_votes long"
    )
    credits = spark.createDataFrame([("tt1", 7.5, 10), ("tt1", 7.5, 10), ("tt2", 6.0, 20)], "title_id string, r double, votes long")
    credits = credits.select("title_id", F.col("r").cast("decimal(3,1)").alias("rating"), "votes")
    assert {r.tconst for r in feed_jobs.outdated_ratings(merged, credits).collect()} == {"tt2", "tt3"}


def test_redone_landing_load_leaves_one_copy(spark, tmp_dir):
    # made-up landed file
    lines = [("in/ratings.tsv", 1, "tconst\taverageRating\tnumVotes"), ("in/ratings.tsv", 2, "tt1\t7.0\t12")]
    lines = spark.createDataFrame(lines, "fileName string, lineNo long, line string")
    landing.load_landed_lines(spark, lines, tmp_dir)
    (load,) = landing.finished_loads(spark, tmp_dir)
    os.remove(os.path.join(tmp_dir, landing.LEDGER, load, "_SUCCESS"))  # as if stopped before the end
    assert landing.committed(spark, tmp_dir, "ratings") is None
    landing.load_landed_lines(spark, lines, tmp_dir)
    assert spark.read.parquet(os.path.join(tmp_dir, "ratings")).count() == 1
    assert landing.committed(spark, tmp_dir, "ratings").count() == 1


def test_batch_from_tab_separated_files(spark, odd, tmp_dir):
    raw, files, out = CatalogTables(spark, odd), os.path.join(tmp_dir, "files"), os.path.join(tmp_dir, "out")
    for name, columns in CATALOG_COLUMNS.items():
        rows = raw.read(name).where(~F.concat_ws("", *columns).rlike("[\t\n\r]")).select(*columns)
        rows.write.parquet(os.path.join(tmp_dir, "same", f"{name}.parquet"))
        # two files a table, the second with its columns in reverse and one to spare
        first = F.crc32(columns[0]) % 2 == 0
        write_tsv(rows.where(first).coalesce(1), os.path.join(files, f"{name}.tsv"), null="")
        turned = rows.where(~first).select(F.lit("x").alias("spare"), *reversed(columns))
        write_tsv(turned.coalesce(1), os.path.join(tmp_dir, "turned", name), null="")
        (part,) = [f for f in os.listdir(os.path.join(tmp_dir, "turned", name)) if f.startswith("part-")]
        os.link(os.path.join(tmp_dir, "turned", name, part), os.path.join(files, f"{name}.tsv", "part-turned.csv"))
    want = spark_rows(runs.catalog_report(spark, os.path.join(tmp_dir, "same"), os.path.join(tmp_dir, "plain")))
    got = runs.catalog_refresh(spark, files, out, file_format="tsv")
    assert sorted(spark_rows(got), key=repr) == sorted(want, key=repr)
    # a missing column is named, and replaces nothing
    with open(os.path.join(files, "people.tsv", "part-bad.csv"), "w") as f:
        f.write("nconst\tprimaryName\nnm1\tSomeone\n")
    with pytest.raises(ValueError, match="birthYear"):
        runs.catalog_refresh(spark, files, out, file_format="tsv")
    assert sorted(spark_rows(TableStore(spark, out).load("report")), key=repr) == sorted(want, key=repr)
