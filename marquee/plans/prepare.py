"""Preparing the catalogue: typed, cleaned tables and the credits table.

* :func:`clean_titles` keeps titles with a start year and genres, typed.
* :func:`typed_ratings` reads ratings text into a one-decimal rating and votes.
* :func:`performers` gives one row per person and acting profession.
* :func:`credits` links each performer row to every rated, clean known-for title:
  one row per credit. Nothing is de-duplicated, so a title known for 40
  performers gives 40 rows and a person listed as both actor and actress counts
  twice. Every analysis over credits is therefore weighted by cast.

All functions take and return lazy DataFrames; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import (
    is_missing,
    parse_flag,
    parse_integer,
    parse_rating,
    present,
    split_list,
)
from marquee.operators.skew import DEFAULT_HOT_ROWS, salted_join
from marquee.plans import sql_text as q

# The professions that make a person a performer, matched exactly.
ACTING_PROFESSIONS = ("actor", "actress")

CREDIT_COLUMNS = (
    "person_id",
    "performer",
    "title_id",
    "title_type",
    "title",
    "genres",
    "rating",
    "votes",
)


def clean_titles(titles: DataFrame) -> DataFrame:
    """Titles that have a start year and genres, typed.

    The presence test is on the text, so a year like ``19x5`` keeps its row and
    reads as a null year. Names keep their text as written; missing values
    become null. Genres split at every comma, empty elements and repeats kept.
    """
    return titles.where(~is_missing("startYear") & ~is_missing("genres")).select(
        F.col("tconst"),
        present("titleType").alias("title_type"),
        present("primaryTitle").alias("primary_title"),
        present("originalTitle").alias("original_title"),
        parse_flag("isAdult").alias("is_adult"),
        parse_integer("startYear").alias("start_year"),
        parse_integer("endYear").alias("end_year"),
        parse_integer("runtimeMinutes").alias("runtime_minutes"),
        F.split("genres", ",", -1).alias("genres"),
    )


def typed_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings as ``decimal(3,1)`` and votes as ``bigint``; unreadable text is null."""
    return ratings.select(
        F.col("tconst"),
        parse_rating("averageRating").alias("rating"),
        parse_integer("numVotes", "bigint").alias("votes"),
    )


def performers(people: DataFrame, professions: tuple[str, ...] = ACTING_PROFESSIONS) -> DataFrame:
    """One row per person and acting profession they list.

    Matching is exact and case-sensitive, so ``Actor`` and `` actor`` do not count.
    A person listing both actor and actress, or one of them twice, gets a row each.
    """
    listed = F.filter(split_list("primaryProfession"), lambda p: p.isin(*professions))
    return people.select(
        F.col("nconst").alias("person_id"),
        present("primaryName").alias("performer"),
        F.explode(listed).alias("profession"),
        parse_integer("birthYear").alias("birth_year"),
        parse_integer("deathYear").alias("death_year"),
        split_list("knownForTitles").alias("known_for"),
    )


def rated_titles(clean: DataFrame, ratings: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Clean titles joined to their ratings row: the titles a credit can point at.

    Both sides are keyed by title id, so this join is co-partitioned and the
    result is already partitioned for the join with the performer links.
    ``carry`` names further clean-title columns to keep.
    """
    return clean.select(
        "tconst", "title_type", F.col("primary_title").alias("title"), "genres", *carry
    ).join(ratings.select("tconst", "rating", "votes"), "tconst", "inner")


def credits(
    performer_rows: DataFrame,
    ratings: DataFrame,
    clean: DataFrame,
    carry: tuple[str, ...] = (),
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Link each performer row to every known-for title that is rated and clean.

    One row per performer row and known-for element that matches; repeated
    elements count each. Popular titles make the join key skewed, so titles
    with more than ``hot_rows`` links are split across tasks by a salted join.
    ``carry`` names further clean-title columns (such as ``start_year``) to
    add at the end.
    """
    links = performer_rows.select(
        "person_id", "performer", F.explode("known_for").alias("title_id")
    )
    targets = rated_titles(clean, ratings, carry).withColumnRenamed("tconst", "title_id")
    return salted_join(links, targets, ["title_id"], "inner", hot_rows).select(*CREDIT_COLUMNS, *carry)


def title_types(clean: DataFrame) -> DataFrame:
    """Distinct title types among clean titles; null is one row. Unordered."""
    return clean.select("title_type").distinct()


def title_genres(clean: DataFrame) -> DataFrame:
    """One row per clean title and listed genre, as written."""
    return clean.select("tconst", F.explode("genres").alias("genre"))


def known_for_links(people: DataFrame, titles: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Every person's known-for list as person-title links.

    One row per non-empty element, with its 1-based place in the list (empty
    elements count for the position) and whether any titles row has that id.
    The existence test is a left join on distinct title ids, salted for titles
    listed more than ``hot_rows`` times.
    """
    links = people.select(
        F.col("nconst").alias("person_id"),
        F.posexplode(split_list("knownForTitles")).alias("pos", "title_id"),
    ).where(F.col("title_id") != "")
    ids = titles.select(F.col("tconst").alias("title_id"), F.lit(True).alias("title_exists")).distinct()
    return salted_join(links, ids, ["title_id"], "left", hot_rows).select(
        "person_id",
        "title_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.coalesce(F.col("title_exists"), F.lit(False)).alias("title_exists"),
    )


# What the prepared tables hold, as DuckDB statements over the raw tables.
CLEAN_TITLES_SQL = f"""
SELECT tconst,
       {q.present('titleType')} AS title_type,
       {q.present('primaryTitle')} AS primary_title,
       {q.present('originalTitle')} AS original_title,
       {q.parse_flag('isAdult')} AS is_adult,
       {q.parse_int('startYear')} AS start_year,
       {q.parse_int('endYear')} AS end_year,
       {q.parse_int('runtimeMinutes')} AS runtime_minutes,
       string_split(genres, ',') AS genres
FROM titles
WHERE NOT {q.missing('startYear')} AND NOT {q.missing('genres')}
"""

TYPED_RATINGS_SQL = f"""
SELECT tconst,
       {q.parse_rating('averageRating')} AS rating,
       {q.parse_int('numVotes', 'BIGINT')} AS votes
FROM ratings
"""

PERFORMERS_SQL = f"""
SELECT person_id, performer, profession, birth_year, death_year, known_for
FROM (
  SELECT nconst AS person_id,
         {q.present('primaryName')} AS performer,
         unnest({q.split_list('primaryProfession')}) AS profession,
         {q.parse_int('birthYear')} AS birth_year,
         {q.parse_int('deathYear')} AS death_year,
         {q.split_list('knownForTitles')} AS known_for
  FROM people
)
WHERE profession IN ('actor', 'actress')
"""

CREDITS_SQL = q.with_(
    {
        "clean_titles": CLEAN_TITLES_SQL,
        "typed_ratings": TYPED_RATINGS_SQL,
        "performers": PERFORMERS_SQL,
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

TITLE_TYPES_SQL = q.with_({"clean_titles": CLEAN_TITLES_SQL}, "SELECT DISTINCT title_type FROM clean_titles")

TITLE_GENRES_SQL = q.with_(
    {"clean_titles": CLEAN_TITLES_SQL}, "SELECT tconst, unnest(genres) AS genre FROM clean_titles"
)

KNOWN_FOR_LINKS_SQL = f"""
WITH lists AS (
  SELECT nconst, {q.split_list('knownForTitles')} AS ids FROM people
),
links AS (
  SELECT nconst AS person_id, unnest(ids) AS title_id,
         CAST(generate_subscripts(ids, 1) AS INTEGER) AS position
  FROM lists WHERE ids IS NOT NULL
)
SELECT person_id, title_id, position,
       EXISTS (SELECT 1 FROM titles t WHERE t.tconst = links.title_id) AS title_exists
FROM links WHERE title_id <> ''
"""
