"""The seven catalogue analyses behind the report.

Two read clean titles (titles per decade, titles per type); five read the credits
table, whose grain is one row per credit: a title counts once per performer
credited on it. Names are grouping keys, so different people (or titles) sharing
a name merge. Every ranking breaks ties on the label in code-point order, with
nulls last, so results are the same on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import decade, mean_rating, rounded_mean_rating
from marquee.operators.ranking import top_k, top_k_per_group
from marquee.operators.shares import share_of_total
from marquee.plans import prepare
from marquee.plans import sql_text as q

# Titles need at least this many votes to count in the rating rankings.
MIN_VOTES = 5000
# Genres need more than this many credit rows to appear in the genre counts.
MIN_GENRE_CREDITS = 20000


def titles_per_decade(clean: DataFrame) -> DataFrame:
    """Clean titles per release decade, oldest first; unreadable years form a null decade."""
    return (
        clean.groupBy(decade("start_year").alias("decade"))
        .agg(F.count(F.lit(1)).alias("title_count"))
        .orderBy(F.col("decade").asc_nulls_first())
    )


def top_genres_by_rating(credits: DataFrame, min_votes: int = MIN_VOTES, top_n: int = 10) -> DataFrame:
    """Best genres by mean credit rating among titles with at least ``min_votes`` votes.

    Each credit gives one row per genre element, so a title counts once per
    credit. Means are rounded half up to two places before ranking.
    """
    genres = credits.where(F.col("votes") >= min_votes).select(
        F.explode("genres").alias("genre"), "rating"
    )
    agg = genres.groupBy("genre").agg(rounded_mean_rating("rating").alias("avg_rating"))
    return top_k(agg, [F.col("avg_rating").desc_nulls_last(), F.col("genre").asc_nulls_last()], top_n)


def top_titles_per_type(
    credits: DataFrame,
    min_votes: int = MIN_VOTES,
    top_n: int = 5,
    types: Sequence[str] | None = None,
) -> DataFrame:
    """For each title type, the ``top_n`` best title names by rounded mean credit rating."""
    rows = credits.where((F.col("votes") >= min_votes) & F.col("title_type").isNotNull())
    if types is not None:
        rows = rows.where(F.col("title_type").isin(list(types)))
    agg = rows.groupBy("title_type", "title").agg(rounded_mean_rating("rating").alias("avg_rating"))
    ranked = top_k_per_group(
        agg,
        ["title_type"],
        [F.col("avg_rating").desc_nulls_last(), F.col("title").asc_nulls_last()],
        top_n,
    )
    return ranked.select("title_type", F.col("rank").cast("int"), "title", "avg_rating")


def top_performers_by_rating(credits: DataFrame, top_n: int = 10, title_type: str = "movie") -> DataFrame:
    """Performer names with the highest exact mean rating over their movie credits."""
    agg = (
        credits.where(F.col("title_type") == title_type)
        .groupBy("performer")
        .agg(mean_rating("rating").alias("avg_rating"))
    )
    return top_k(agg, [F.col("avg_rating").desc_nulls_last(), F.col("performer").asc_nulls_last()], top_n)


def genre_counts(credits: DataFrame, min_count: int = MIN_GENRE_CREDITS) -> DataFrame:
    """Credit rows per genre above ``min_count``, largest first, with shares of the kept total."""
    counts = (
        credits.select(F.explode("genres").alias("genre"))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("credit_count"))
        .where(F.col("credit_count") > min_count)
    )
    return share_of_total(counts, "credit_count").orderBy(
        F.col("credit_count").desc(), F.col("genre").asc_nulls_last()
    )


def titles_per_type(clean: DataFrame) -> DataFrame:
    """Clean titles per title type, rated or not, with each type's share."""
    counts = clean.groupBy("title_type").agg(F.count(F.lit(1)).alias("title_count"))
    return share_of_total(counts, "title_count").orderBy(
        F.col("title_count").desc(), F.col("title_type").asc_nulls_last()
    )


def most_credited_performers(credits: DataFrame, top_n: int = 10) -> DataFrame:
    """Performer names with the most credit rows, across all title types.

    The count is of known-for credits, not of whole careers, and a person listed
    as both actor and actress counts each credit twice.
    """
    agg = credits.groupBy("performer").agg(F.count(F.lit(1)).alias("credit_count"))
    return top_k(agg, [F.col("credit_count").desc(), F.col("performer").asc_nulls_last()], top_n)


# What each analysis returns, as DuckDB statements over the raw tables.
_CLEAN = {"clean_titles": prepare.CLEAN_TITLES_SQL}
_CREDITS = {"credits": prepare.CREDITS_SQL}

TITLES_PER_DECADE_SQL = q.with_(
    _CLEAN,
    f"""
SELECT {q.decade('start_year')} AS decade, count(*) AS title_count
FROM clean_titles GROUP BY 1 ORDER BY 1 NULLS FIRST
""",
)

TOP_GENRES_BY_RATING_SQL = q.with_(
    _CREDITS,
    f"""
SELECT genre, {q.rounded_mean('rating')} AS avg_rating
FROM (SELECT unnest(genres) AS genre, rating FROM credits WHERE votes >= {MIN_VOTES})
GROUP BY genre
ORDER BY avg_rating DESC NULLS LAST, genre ASC NULLS LAST
LIMIT 10
""",
)

TOP_TITLES_PER_TYPE_SQL = q.with_(
    _CREDITS,
    f"""
SELECT title_type, CAST(rank AS INTEGER) AS rank, title, avg_rating FROM (
  SELECT title_type, title, avg_rating,
         row_number() OVER (PARTITION BY title_type
                            ORDER BY avg_rating DESC NULLS LAST, title ASC NULLS LAST) AS rank
  FROM (
    SELECT title_type, title, {q.rounded_mean('rating')} AS avg_rating
    FROM credits WHERE votes >= {MIN_VOTES} AND title_type IS NOT NULL
    GROUP BY title_type, title
  )
) WHERE rank <= 5
""",
)

TOP_PERFORMERS_BY_RATING_SQL = q.with_(
    _CREDITS,
    f"""
SELECT performer, {q.mean('rating')} AS avg_rating
FROM credits WHERE title_type = 'movie'
GROUP BY performer
ORDER BY avg_rating DESC NULLS LAST, performer ASC NULLS LAST
LIMIT 10
""",
)


def genre_counts_sql(min_count: int = MIN_GENRE_CREDITS) -> str:
    """Statement for :func:`genre_counts` at a given count limit."""
    return q.with_(
        {
            **_CREDITS,
            "counts": f"""
SELECT genre, count(*) AS credit_count
FROM (SELECT unnest(genres) AS genre FROM credits)
GROUP BY genre HAVING count(*) > {min_count}
""",
            "total": "SELECT CAST(sum(credit_count) AS BIGINT) AS total FROM counts",
        },
        f"""
SELECT genre, credit_count, {q.pct('credit_count', 'total')} AS pct,
       {q.pct_text('credit_count', 'total')} AS pct_text
FROM counts, total
ORDER BY credit_count DESC, genre ASC NULLS LAST
""",
    )


GENRE_COUNTS_SQL = genre_counts_sql()

TITLES_PER_TYPE_SQL = q.with_(
    {
        **_CLEAN,
        "counts": "SELECT title_type, count(*) AS title_count FROM clean_titles GROUP BY title_type",
        "total": "SELECT CAST(sum(title_count) AS BIGINT) AS total FROM counts",
    },
    f"""
SELECT title_type, title_count, {q.pct('title_count', 'total')} AS pct,
       {q.pct_text('title_count', 'total')} AS pct_text
FROM counts, total
ORDER BY title_count DESC, title_type ASC NULLS LAST
""",
)

MOST_CREDITED_PERFORMERS_SQL = q.with_(
    _CREDITS,
    """
SELECT performer, count(*) AS credit_count
FROM credits GROUP BY performer
ORDER BY credit_count DESC, performer ASC NULLS LAST
LIMIT 10
""",
)
