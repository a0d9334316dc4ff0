"""The stored catalogue kept current from landed files, and the star schema with lasting keys."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, spark_rows
from conftest import duck, scale_dir
from pyspark.sql import functions as F

from marquee import runs
from marquee.operators.numbering import numbered
from marquee.plans import merging, warehouse
from marquee.sources.catalog import CATALOG_COLUMNS, CatalogTables
from marquee.sources.releases import Release, Releases


def bag(df):
    return sorted(map(repr, spark_rows(df)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_outcomes_and_tables(spark, tmp_dir, folder):
    root = scale_dir(folder)
    con = duck(root)
    first = runs.landed_catalog_merge(spark, root, tmp_dir)
    assert assert_same_rows(first, con, merging.LANDED_CATALOG_MERGE_SQL)
    raw, merged = CatalogTables(spark, root), CatalogTables(spark, Releases(spark, tmp_dir).current())
    for kind, columns in CATALOG_COLUMNS.items():
        # every id once; rows without a landed record as they were
        table, landed = merged.read(kind), first.where(F.col("kind") == kind)
        assert table.count() == table.select(columns[0]).distinct().count()
        assert table.count() == raw.read(kind).count() + landed.where("outcome = 'inserted'").count()
        ids = landed.select(F.col("record_id").alias(columns[0]))
        assert bag(table.join(ids, columns[0], "left_anti")) == bag(raw.read(kind).select(*columns).join(ids, columns[0], "left_anti"))
    # the tables now hold the landed records, so the same files bring nothing new
    again = runs.landed_catalog_merge(spark, root, tmp_dir)
    assert {r.outcome for r in again.select("outcome").distinct().collect()} == {"unchanged"}
    assert bag(again.drop("outcome")) == bag(first.drop("outcome"))


LINES = {
    # made up: the same title in two files and twice in one, a landed copy, and a record without an id
    "landing/2026-02-02/1/ratings.tsv": ["tconst\taverageRating\tnumVotes", "tt1\t5.0\t10", "tt1\t6.0\t11\r", "\\N\t1.0\t1"],
    "landing/2026-02-01/9/ratings.tsv": ["tconst\taverageRating\tnumVotes", "tt1\t9.0\t99", "tt2\t7.0\t", "tt3\t8.0\t5", "tt4\t1.0"],
}


@pytest.fixture
def small_catalogue(spark, tmp_dir):
    rows = [(f, n, line) for f, lines in LINES.items() for n, line in enumerate(lines, 1)]
    spark.createDataFrame(rows + rows[:2], "fileName string, lineNo long, line string").write.parquet(f"{tmp_dir}/tsv_lines.parquet")
    ratings = [("tt2", "7.0", "\\N"), ("tt3", "8", "5"), ("tt9", "2.0", "2")]
    for kind, columns in CATALOG_COLUMNS.items():
        schema = ", ".join(f"{c} string" for c in columns)
        spark.createDataFrame(ratings if kind == "ratings" else [], schema).write.parquet(f"{tmp_dir}/{kind}.parquet")
    return tmp_dir


def test_last_record_wins(spark, small_catalogue):
    out = f"{small_catalogue}/out"
    rows = {r.record_id: (r.outcome, r.file_name[8:18], r.line_no) for r in runs.landed_catalog_merge(spark, small_catalogue, out).collect()}
    assert rows == {"tt1": ("inserted", "2026-02-02", 3), "tt2": ("unchanged", "2026-02-01", 3), "tt3": ("updated", "2026-02-01", 4)}
    assert set(spark_rows(Releases(spark, out).load("ratings"))) == {
        ("tt1", "6.0", "11"), ("tt2", "7.0", "\\N"), ("tt3", "8.0", "5"), ("tt9", "2.0", "2"),
    }


def test_stopped_merge_keeps_all_tables(spark, small_catalogue, monkeypatch):
    out = f"{small_catalogue}/out"
    runs.landed_catalog_merge(spark, small_catalogue, out)
    before = {kind: bag(Releases(spark, out).load(kind)) for kind in CATALOG_COLUMNS}
    newer = spark.createDataFrame(
        [("x/3/ratings.tsv", 1, "tconst\taverageRating\tnumVotes"), ("x/3/ratings.tsv", 2, "tt9\t9.9\t9")],
        "fileName string, lineNo long, line string",
    )
    save = Release.save

    def stop_at_people(release, df, name):
        if name == "people":
            raise KeyboardInterrupt
        return save(release, df, name)

    base = CatalogTables(spark, small_catalogue)
    with monkeypatch.context() as patched:
        patched.setattr(Release, "save", stop_at_people)
        with pytest.raises(KeyboardInterrupt):
            merging.merge_landed(spark, newer, base, out)
    assert {kind: bag(Releases(spark, out).load(kind)) for kind in CATALOG_COLUMNS} == before
    assert [r.outcome for r in merging.merge_landed(spark, newer, base, out).collect()] == ["updated"]
    assert ("tt9", "9.9", "9") in spark_rows(Releases(spark, out).load("ratings"))


def test_numbers_are_consecutive_and_in_order(spark):
    rows = spark.range(1000).repartitionByRange(7, F.desc("id")).sortWithinPartitions(F.desc("id"))
    assert sorted((r.n, r.id) for r in numbered(rows, "n", after=5).collect()) == [(6 + i, 999 - i) for i in range(1000)]
    assert numbered(rows.where("false"), "n").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_warehouse_sizes_and_references(spark, tmp_dir, folder):
    root = scale_dir(folder)
    assert assert_same_rows(runs.warehouse_load(spark, root, tmp_dir), duck(root), warehouse.WAREHOUSE_LOAD_SQL) == 6
    load = Releases(spark, tmp_dir).load
    for name in ("title", "person", "genre"):
        keys = load(f"{name}_dim").select(f"{name}_key")
        assert dict(keys.dtypes) == {f"{name}_key": "bigint"}
        assert keys.distinct().count() == keys.count()
        for table in ("title_genre", "credit", "daily_rating"):
            if f"{name}_key" in load(table).columns:
                assert load(table).join(keys, f"{name}_key", "left_anti").count() == 0
    # the day's last rating, by hand from the feed
    titles = load("title_dim").select("title_key", "title_id")
    rows = {(r.title_id, str(r.rating_date)): (r.rating, r.votes) for r in load("daily_rating").join(titles, "title_key").collect()}
    wanted = duck(root).sql(
        "SELECT tconst, CAST(CAST(updatedAt AS DATE) AS VARCHAR), arg_max(averageRating, (updatedAt, updateId)), "
        "arg_max(numVotes, (updatedAt, updateId)) FROM rating_updates WHERE averageRating BETWEEN 1 AND 10 AND numVotes >= 0 GROUP BY 1, 2"
    ).fetchall()
    clean = {r.title_id for r in titles.collect()}
    assert rows == {(t, d): (r, v) for t, d, r, v in wanted if t in clean}


def test_keys_outlive_loads(spark, tmp_dir):
    """Titles that leave the catalogue and come back have their old keys."""
    root, out = scale_dir("sf0.001"), f"{tmp_dir}/out"
    raw = CatalogTables(spark, root)

    class Half(CatalogTables):
        def read(self, name):
            rows = super().read(name)
            return rows.where(F.crc32(F.col(rows.columns[0])) % 2 == 0) if name in ("titles", "people") else rows

    def keys():
        load = Releases(spark, out).load
        parts = [load(f"{n}_dim").select(v, f"{n}_key") for n, v in (("title", "title_id"), ("person", "person_id"), ("genre", "genre"))]
        return [dict(map(tuple, p.collect())) for p in parts]

    loads = []
    for tables in (Half(spark, root), raw, Half(spark, root), raw):
        warehouse.load_warehouse(spark, tables, out)
        loads.append(keys())
    for half, whole, third, last in zip(*loads):
        assert half == third == {value: whole[value] for value in half}
        assert whole == last and len(set(whole.values())) == len(whole) > len(half) * 0.9
