"""The catalogue and its rating feed as a star schema for analysts.

Three dimensions (titles, people, genres) have 64-bit keys, and three tables refer to them:
genres per title, credits, and each title's rating at the end of every day. A key belongs to its
id for good: keys of all ids ever loaded are kept beside the dimensions, so an id that leaves the
catalogue and comes back has its old key. All tables of a load appear together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import parse_integer, present, split_list
from marquee.operators.numbering import numbered
from marquee.operators.skew import DEFAULT_HOT_ROWS, salted_join
from marquee.plans import prepare
from marquee.plans import sql_text as q
from marquee.plans.feed import utc_date, valid_updates
from marquee.sources.catalog import CatalogTables
from marquee.sources.releases import Release, Releases

TABLES = ("title_dim", "person_dim", "genre_dim", "title_genre", "credit", "daily_rating")


def keys_of(known: DataFrame | None, values: DataFrame, key: str) -> DataFrame:
    """Every value ever seen with its key: known ones keep theirs, new ones get the next numbers.

    ``values`` has one column, and ``known`` that column and ``key``.
    """
    values = values.distinct()
    if known is None:
        return numbered(values, key)
    last = known.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    return known.unionByName(numbered(values.join(known, values.columns, "left_anti"), key, after=last))


def daily_ratings(updates: DataFrame) -> DataFrame:
    """title_id, rating_date, rating, votes: each title's last valid update of every UTC day."""
    last = F.max(F.struct("updatedAt", "updateId", F.col("averageRating").alias("rating"), F.col("numVotes").alias("votes")))
    days = valid_updates(updates).groupBy(F.col("tconst").alias("title_id"), utc_date("updatedAt").alias("rating_date"))
    return days.agg(last.alias("u")).select("title_id", "rating_date", "u.rating", "u.votes")


def load_warehouse(spark: SparkSession, raw: CatalogTables, out_root: str, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Store a new release of the warehouse; returns table_name and row_count of its tables."""
    releases = Releases(spark, out_root)
    known = {key: releases.load(f"{key}s") for key in ("title_key", "person_key", "genre_key")}
    release = releases.begin()

    def keyed(rows: DataFrame, column: str, key: str) -> DataFrame:
        """A dimension's rows with their keys, which are stored too."""
        keys = release.save(keys_of(known[key], rows.select(column), key), f"{key}s")
        return rows.join(keys, column).select(key, *rows.columns)

    clean = prepare.clean_titles(raw.titles).withColumnRenamed("tconst", "title_id")
    titles = release.save(keyed(clean.drop("genres"), "title_id", "title_key"), "title_dim")
    people = raw.people.select(
        F.col("nconst").alias("person_id"),
        present("primaryName").alias("name"),
        parse_integer("birthYear").alias("birth_year"),
        parse_integer("deathYear").alias("death_year"),
        split_list("primaryProfession").alias("professions"),
    )
    people = release.save(keyed(people, "person_id", "person_key"), "person_dim")
    listed = clean.select("title_id", F.explode(F.array_distinct("genres")).alias("genre")).where("genre != ''")
    genres = release.save(keyed(listed.select("genre").distinct(), "genre", "genre_key"), "genre_dim")

    title_keys, person_keys = titles.select("title_id", "title_key"), people.select("person_id", "person_key")
    release.save(
        salted_join(listed, genres, ["genre"], hot_rows=hot_rows).join(title_keys, "title_id").select("title_key", "genre_key"),
        "title_genre",
    )
    credits = prepare.credits(
        prepare.performers(raw.people), prepare.typed_ratings(raw.ratings), prepare.clean_titles(raw.titles), hot_rows=hot_rows
    )
    pairs = credits.select("person_id", "title_id").distinct().join(person_keys, "person_id")
    release.save(
        salted_join(pairs, title_keys, ["title_id"], hot_rows=hot_rows).select("person_key", "title_key"), "credit"
    )
    daily = daily_ratings(raw.rating_updates).join(title_keys, "title_id")
    release.save(daily.select("title_key", "rating_date", "rating", "votes"), "daily_rating")
    release.finish()
    return table_sizes(release)


def table_sizes(release: Release) -> DataFrame:
    """table_name and row_count of the warehouse's tables."""
    tables = [release.spark.read.parquet(f"{release.folder}/{name}.parquet") for name in TABLES]
    counts = [t.agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(n)) for n, t in zip(TABLES, tables)]
    out = counts[0]
    for count in counts[1:]:
        out = out.unionByName(count)
    return out.select("table_name", "row_count")


# How many rows each table of the warehouse has, as a DuckDB statement over the raw tables.
WAREHOUSE_LOAD_SQL = q.with_(
    {"clean_titles": prepare.CLEAN_TITLES_SQL, "credits": prepare.CREDITS_SQL},
    """
SELECT 'title_dim' AS table_name, count(*) AS row_count FROM clean_titles
UNION ALL SELECT 'person_dim', count(*) FROM people
UNION ALL SELECT 'genre_dim', count(DISTINCT g) FROM (SELECT unnest(genres) AS g FROM clean_titles) WHERE g <> ''
UNION ALL SELECT 'title_genre', count(*) FROM
  (SELECT DISTINCT tconst, g FROM (SELECT tconst, unnest(genres) AS g FROM clean_titles) WHERE g <> '')
UNION ALL SELECT 'credit', count(*) FROM (SELECT DISTINCT person_id, title_id FROM credits)
UNION ALL SELECT 'daily_rating', count(*) FROM
  (SELECT DISTINCT tconst, CAST(updatedAt AS DATE) FROM rating_updates SEMI JOIN clean_titles USING (tconst)
   WHERE averageRating BETWEEN 1.0 AND 10.0 AND numVotes >= 0)
""",
)
