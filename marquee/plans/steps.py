"""The single steps the catalogue jobs are made of, each runnable over a folder.

Filters, joins, groupings, sorts and casts are plain Spark calls inside the
jobs. Running one alone over the whole tables shows what that step keeps or
produces, which helps when a job's result looks wrong. Each function takes a
session and a catalogue folder and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.functions import decade, is_missing, mean_rating, parse_integer, present, split_list
from marquee.operators.ranking import top_k as _top_k
from marquee.plans import prepare
from marquee.plans import sql_text as q
from marquee.plans.analyses import MIN_VOTES
from marquee.session import fresh_folder
from marquee.sources.store import TableStore


def filter_present(spark: SparkSession, root: str) -> DataFrame:
    """Raw titles whose start year and genres are both present."""
    return Catalog(spark, root).raw.titles.where(~is_missing("startYear") & ~is_missing("genres"))


def filter_membership(spark: SparkSession, root: str) -> DataFrame:
    """People's profession elements that are exactly actor or actress."""
    people = Catalog(spark, root).raw.people
    return people.select("nconst", F.explode(split_list("primaryProfession")).alias("profession")).where(
        F.col("profession").isin(*prepare.ACTING_PROFESSIONS)
    )


def filter_min_votes(spark: SparkSession, root: str, floor: int = MIN_VOTES) -> DataFrame:
    """Typed ratings with at least ``floor`` votes (null votes fail)."""
    return Catalog(spark, root).typed_ratings.where(F.col("votes") >= floor)


def filter_title_type(spark: SparkSession, root: str, title_type: str = "movie") -> DataFrame:
    """Credits of one title type."""
    return Catalog(spark, root).credits.where(F.col("title_type") == title_type)


def filter_having(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """Genres with more than ``limit`` credit rows."""
    credits = Catalog(spark, root).credits
    return (
        credits.select(F.explode("genres").alias("genre"))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("credit_count"))
        .where(F.col("credit_count") > limit)
    )


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw titles narrowed, renamed and typed to the columns a credit carries."""
    return Catalog(spark, root).raw.titles.select(
        "tconst",
        present("titleType").alias("title_type"),
        present("primaryTitle").alias("title"),
        split_list("genres").alias("genres"),
    )


def join_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Performers' known-for links joined to the ratings of those titles."""
    cat = Catalog(spark, root)
    links = cat.performers.select("person_id", F.explode("known_for").alias("title_id"))
    ratings = cat.typed_ratings.withColumnRenamed("tconst", "title_id")
    return links.join(ratings, "title_id", "inner").select("person_id", "title_id", "rating", "votes")


def group_count(spark: SparkSession, root: str) -> DataFrame:
    """Clean titles per title type."""
    return Catalog(spark, root).clean_titles.groupBy("title_type").agg(F.count(F.lit(1)).alias("title_count"))


def group_count_non_null(spark: SparkSession, root: str) -> DataFrame:
    """Non-null title ids per performer name over credits (not distinct)."""
    return Catalog(spark, root).credits.groupBy("performer").agg(F.count("title_id").alias("title_count"))


def group_mean(spark: SparkSession, root: str) -> DataFrame:
    """Exact mean credit rating per genre."""
    credits = Catalog(spark, root).credits
    return (
        credits.select(F.explode("genres").alias("genre"), "rating")
        .groupBy("genre")
        .agg(mean_rating("rating").alias("avg_rating"))
    )


def sort_rows(spark: SparkSession, root: str) -> DataFrame:
    """All typed ratings, most votes first, nulls last, then by title id."""
    return Catalog(spark, root).typed_ratings.orderBy(
        F.col("votes").desc_nulls_last(), F.col("tconst").asc()
    )


def top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` ratings rows with the most votes, ties by title id."""
    return _top_k(
        Catalog(spark, root).typed_ratings, [F.col("votes").desc_nulls_last(), F.col("tconst").asc()], k
    )


def decade_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Each clean title's start year and its decade."""
    return Catalog(spark, root).clean_titles.select(
        "tconst", "start_year", decade("start_year").alias("decade")
    )


def lenient_cast(spark: SparkSession, root: str) -> DataFrame:
    """Raw year and runtime text beside the numbers read from it (null if unreadable)."""
    return Catalog(spark, root).raw.titles.select(
        "tconst",
        "startYear",
        parse_integer("startYear").alias("start_year"),
        "runtimeMinutes",
        parse_integer("runtimeMinutes").alias("runtime_minutes"),
    )


def parquet_overwrite(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store clean titles twice under one name and read back the single stored copy."""
    store = TableStore(spark, out or fresh_folder(spark, "tables"))
    clean = Catalog(spark, root).clean_titles
    store.save(clean, "clean_titles")
    store.save(clean, "clean_titles")
    return store.load("clean_titles")


def parquet_scan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the raw titles by name, then read the table back by its name."""
    store = TableStore(spark, out or fresh_folder(spark, "tables"))
    store.save(Catalog(spark, root).raw.titles, "titles")
    return store.load("titles")


# What each step returns, as DuckDB statements over the raw tables.
FILTER_PRESENT_SQL = f"SELECT * FROM titles WHERE NOT {q.missing('startYear')} AND NOT {q.missing('genres')}"

FILTER_MEMBERSHIP_SQL = f"""
SELECT nconst, profession FROM (
  SELECT nconst, unnest({q.split_list('primaryProfession')}) AS profession FROM people
) WHERE profession IN ('actor', 'actress')
"""

FILTER_MIN_VOTES_SQL = q.with_(
    {"typed_ratings": prepare.TYPED_RATINGS_SQL}, f"SELECT * FROM typed_ratings WHERE votes >= {MIN_VOTES}"
)

FILTER_TITLE_TYPE_SQL = q.with_({"credits": prepare.CREDITS_SQL}, "SELECT * FROM credits WHERE title_type = 'movie'")

FILTER_HAVING_SQL = q.with_(
    {"credits": prepare.CREDITS_SQL},
    "SELECT genre, count(*) AS credit_count FROM (SELECT unnest(genres) AS genre FROM credits) "
    "GROUP BY genre HAVING count(*) > 100",
)

PROJECT_COLUMNS_SQL = (
    f"SELECT tconst, {q.present('titleType')} AS title_type, {q.present('primaryTitle')} AS title, "
    f"{q.split_list('genres')} AS genres FROM titles"
)

JOIN_RATINGS_SQL = q.with_(
    {
        "performers": prepare.PERFORMERS_SQL,
        "typed_ratings": prepare.TYPED_RATINGS_SQL,
        "links": "SELECT person_id, unnest(known_for) AS title_id FROM performers",
    },
    "SELECT l.person_id, l.title_id, r.rating, r.votes FROM links l JOIN typed_ratings r ON r.tconst = l.title_id",
)

GROUP_COUNT_SQL = q.with_(
    {"clean_titles": prepare.CLEAN_TITLES_SQL},
    "SELECT title_type, count(*) AS title_count FROM clean_titles GROUP BY title_type",
)

GROUP_COUNT_NON_NULL_SQL = q.with_(
    {"credits": prepare.CREDITS_SQL},
    "SELECT performer, count(title_id) AS title_count FROM credits GROUP BY performer",
)

GROUP_MEAN_SQL = q.with_(
    {"credits": prepare.CREDITS_SQL},
    f"SELECT genre, {q.mean('rating')} AS avg_rating FROM "
    "(SELECT unnest(genres) AS genre, rating FROM credits) GROUP BY genre",
)

SORT_ROWS_SQL = q.with_(
    {"typed_ratings": prepare.TYPED_RATINGS_SQL},
    "SELECT * FROM typed_ratings ORDER BY votes DESC NULLS LAST, tconst",
)

TOP_K_SQL = q.with_(
    {"typed_ratings": prepare.TYPED_RATINGS_SQL},
    "SELECT * FROM typed_ratings ORDER BY votes DESC NULLS LAST, tconst LIMIT 10",
)

DECADE_BUCKET_SQL = q.with_(
    {"clean_titles": prepare.CLEAN_TITLES_SQL},
    f"SELECT tconst, start_year, {q.decade('start_year')} AS decade FROM clean_titles",
)

LENIENT_CAST_SQL = (
    f"SELECT tconst, startYear, {q.parse_int('startYear')} AS start_year, runtimeMinutes, "
    f"{q.parse_int('runtimeMinutes')} AS runtime_minutes FROM titles"
)

PARQUET_SCAN_SQL = "SELECT * FROM titles"
