"""Data-quality checks on the raw catalogue: dangling ids, orphans, coverage, profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import MISSING_MARKER, is_missing, present, split_list
from marquee.functions.numbers import INTEGER_PATTERN, RATING_PATTERN
from marquee.plans import prepare
from marquee.plans import sql_text as q
from marquee.sources.catalog import CATALOG_COLUMNS


def _count() -> Column:
    return F.count(F.lit(1))


def _known_for_elements(people: DataFrame) -> DataFrame:
    return people.select(
        "nconst", F.explode(split_list("knownForTitles")).alias("title_id")
    ).where(F.col("title_id") != "")


def dangling_known_for(people: DataFrame, titles: DataFrame) -> DataFrame:
    """Known-for ids that match no title, with the number of distinct people listing each."""
    dangling = _known_for_elements(people).join(
        titles.select(F.col("tconst").alias("title_id")), "title_id", "left_anti"
    )
    return (
        dangling.distinct()
        .groupBy("title_id")
        .agg(_count().alias("person_count"))
    )


def orphan_ratings(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Ratings rows whose title id matches no title, copied as given."""
    return ratings.join(titles.select("tconst"), "tconst", "left_anti").select(
        "tconst", "averageRating", "numVotes"
    )


def title_coverage_by_type(titles: DataFrame, ratings: DataFrame, credits: DataFrame) -> DataFrame:
    """Per raw title type: titles, how many survive cleaning, are rated and are credited.

    Titles are joined once each to the distinct rated ids and the distinct
    credited ids; both joins are on the title id and share one partitioning.
    """
    rated_ids = ratings.select("tconst", F.lit(True).alias("rated")).distinct()
    credited_ids = credits.select(F.col("title_id").alias("tconst"), F.lit(True).alias("credited")).distinct()
    clean = ~is_missing("startYear") & ~is_missing("genres")
    flagged = (
        titles.select("tconst", present("titleType").alias("title_type"), clean.alias("clean"))
        .join(rated_ids, "tconst", "left")
        .join(credited_ids, "tconst", "left")
    )
    return flagged.groupBy("title_type").agg(
        _count().alias("raw_titles"),
        F.count_if(F.col("clean")).alias("clean_titles"),
        F.count_if(F.col("clean") & F.coalesce(F.col("rated"), F.lit(False))).alias("rated_titles"),
        F.count_if(F.col("clean") & F.coalesce(F.col("credited"), F.lit(False))).alias("credited_titles"),
    )


# How each numeric column's text must read; other columns have no number check.
_INTEGER_COLUMNS = ("startYear", "endYear", "runtimeMinutes", "numVotes", "birthYear", "deathYear")


def _bad_number(column: str) -> Column | None:
    c = F.col(column)
    if column in _INTEGER_COLUMNS:
        t = F.trim(c)
        data_type = "bigint" if column == "numVotes" else "int"
        reads = t.rlike(INTEGER_PATTERN) & t.try_cast(data_type).isNotNull()
    elif column == "isAdult":
        reads = c.isin("0", "1")
    elif column == "averageRating":
        reads = F.trim(c).rlike(RATING_PATTERN)
    else:
        return None
    return F.count_if(~is_missing(c) & ~reads)


def column_profile(df: DataFrame, table_name: str, columns: tuple[str, ...]) -> DataFrame:
    """Nulls, missing markers, empty values and unreadable numbers per column of one table.

    One aggregation pass over the table computes every count; the single
    result row is then turned into one row per column.
    """
    aggs = [_count().alias("row_count")]
    for c in columns:
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__null"),
            F.count_if(col == F.lit(MISSING_MARKER)).alias(f"{c}__marker"),
            F.count_if(col == F.lit("")).alias(f"{c}__empty"),
        ]
        bad = _bad_number(c)
        aggs.append((bad if bad is not None else F.lit(None).cast("bigint")).alias(f"{c}__bad"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__null").alias("null_count"),
                F.col(f"{c}__marker").alias("marker_count"),
                F.col(f"{c}__empty").alias("empty_count"),
                F.col(f"{c}__bad").cast("bigint").alias("bad_number_count"),
            )
            for c in columns
        ]
    )
    return wide.select(F.lit(table_name).alias("table_name"), "row_count", F.explode(rows).alias("p")).select(
        "table_name",
        "p.column_name",
        "row_count",
        "p.null_count",
        "p.marker_count",
        "p.empty_count",
        "p.bad_number_count",
    )


def catalog_quality_report(titles: DataFrame, ratings: DataFrame, people: DataFrame) -> DataFrame:
    """Profile every column of the three raw catalogue tables."""
    tables = {"titles": titles, "ratings": ratings, "people": people}
    out = None
    for name, df in tables.items():
        part = column_profile(df, name, CATALOG_COLUMNS[name])
        out = part if out is None else out.unionByName(part)
    return out


# What each check returns, as DuckDB statements over the raw tables.
DANGLING_KNOWN_FOR_SQL = f"""
SELECT title_id, count(DISTINCT nconst) AS person_count FROM (
  SELECT nconst, unnest({q.split_list('knownForTitles')}) AS title_id FROM people
) WHERE title_id <> '' AND title_id NOT IN (SELECT tconst FROM titles WHERE tconst IS NOT NULL)
GROUP BY title_id
"""

ORPHAN_RATINGS_SQL = """
SELECT tconst, averageRating, numVotes FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM titles t WHERE t.tconst = r.tconst)
"""

TITLE_COVERAGE_BY_TYPE_SQL = q.with_(
    {"credits": prepare.CREDITS_SQL},
    f"""
SELECT {q.present('titleType')} AS title_type, count(*) AS raw_titles,
       count(*) FILTER (WHERE clean) AS clean_titles,
       count(*) FILTER (WHERE clean AND rated) AS rated_titles,
       count(*) FILTER (WHERE clean AND credited) AS credited_titles
FROM (
  SELECT t.*, NOT {q.missing('startYear')} AND NOT {q.missing('genres')} AS clean,
         EXISTS (SELECT 1 FROM ratings r WHERE r.tconst = t.tconst) AS rated,
         EXISTS (SELECT 1 FROM credits c WHERE c.title_id = t.tconst) AS credited
  FROM titles t
) GROUP BY 1
""",
)


def _profile_sql(table: str, columns: tuple[str, ...]) -> str:
    parts = []
    for c in columns:
        if c in _INTEGER_COLUMNS:
            sql_type = "BIGINT" if c == "numVotes" else "INTEGER"
            bad = f"count(*) FILTER (WHERE NOT {q.missing(c)} AND {q.parse_int(c, sql_type)} IS NULL)"
        elif c == "isAdult":
            bad = f"count(*) FILTER (WHERE NOT {q.missing(c)} AND {c} NOT IN ('0', '1'))"
        elif c == "averageRating":
            bad = f"count(*) FILTER (WHERE NOT {q.missing(c)} AND {q.parse_rating(c)} IS NULL)"
        else:
            bad = "CAST(NULL AS BIGINT)"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
            f"count(*) FILTER (WHERE {c} = {q.MARKER}) AS marker_count, "
            f"count(*) FILTER (WHERE {c} = '') AS empty_count, "
            f"CAST({bad} AS BIGINT) AS bad_number_count FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


CATALOG_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    _profile_sql(name, cols) for name, cols in CATALOG_COLUMNS.items()
)
