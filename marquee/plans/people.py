"""Analyses of people and their credits: casts, co-stars, careers, names.

Counts that need distinct values are done in two map-side-combined steps (first
per key and value, then per key), so a title known for a large share of people
never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import decade, is_missing, mean_rating, name_key, non_empty_elements, split_list
from marquee.operators.ranking import top_k_per_group
from marquee.operators.skew import DEFAULT_HOT_ROWS, salted_join
from marquee.plans import prepare
from marquee.plans import sql_text as q


def _count() -> Column:
    return F.count(F.lit(1))


def cast_size_per_title(credits: DataFrame) -> DataFrame:
    """Per credited title: credit rows and distinct performers."""
    per_person = credits.groupBy("title_id", "person_id").agg(
        F.min("title").alias("title"), _count().alias("n")
    )
    return per_person.groupBy("title_id").agg(
        F.min("title").alias("title"),
        F.sum("n").alias("credit_count"),
        _count().alias("performer_count"),
    )


def _pairs_of(arr: Column, a: str, b: str) -> Column:
    """All pairs (x, y), x before y, of a sorted array of distinct values."""
    return F.flatten(
        F.transform(
            arr,
            lambda x, i: F.transform(
                F.slice(arr, i + 2, F.greatest(F.size(arr) - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias(a), y.alias(b)),
            ),
        )
    )


def _costar_shared(credits: DataFrame, min_shared: int) -> DataFrame:
    """Pairs of performers with the sorted list of the known-for titles they share.

    For ``min_shared >= 2`` no pair is formed inside a single title's cast:
    every person lists each pair of their own titles, and people are paired
    only within a pair of titles they both list. Each candidate is therefore a
    true result, so the work follows the size of the answer, not the square of
    a popular title's cast. The shared titles then come from the two people's
    title lists. Those lists feed four joins, so they are computed once and
    checkpointed.
    """
    person_titles = (
        credits.select("person_id", "title_id")
        .distinct()
        .groupBy("person_id")
        .agg(F.array_sort(F.collect_list("title_id")).alias("titles"))
        .checkpoint()
    )
    if min_shared <= 1:
        links = person_titles.select("person_id", F.explode("titles").alias("key"))
    else:
        links = person_titles.where(F.size("titles") >= 2).select(
            "person_id", F.explode(_pairs_of(F.col("titles"), "t1", "t2")).alias("key")
        )
    left = links.select(F.col("key"), F.col("person_id").alias("person_a"))
    right = links.select(F.col("key"), F.col("person_id").alias("person_b"))
    candidates = (
        left.join(right, "key", "inner")
        .where(F.col("person_a") < F.col("person_b"))
        .select("person_a", "person_b")
        .distinct()
    )
    ta = person_titles.select(F.col("person_id").alias("person_a"), F.col("titles").alias("ta"))
    tb = person_titles.select(F.col("person_id").alias("person_b"), F.col("titles").alias("tb"))
    return (
        candidates.join(ta, "person_a")
        .join(tb, "person_b")
        .select("person_a", "person_b", F.array_intersect("ta", "tb").alias("shared"))
        .where(F.size("shared") >= min_shared)
    )


def costar_pairs(credits: DataFrame, min_shared: int = 2) -> DataFrame:
    """Pairs of performers sharing at least ``min_shared`` known-for titles."""
    return _costar_shared(credits, min_shared).select(
        "person_a", "person_b", F.size("shared").cast("bigint").alias("shared_titles")
    )


def costar_pair_ratings(credits: DataFrame, min_shared: int = 2, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Co-star pairs with how many titles they share and those titles' exact mean rating.

    Each shared title counts once per pair. A popular title is shared by many
    pairs, so the join to title ratings is salted for titles in more than
    ``hot_rows`` pairs.
    """
    shared = _costar_shared(credits, min_shared).select(
        "person_a", "person_b", F.explode("shared").alias("title_id")
    )
    title_ratings = credits.select("title_id", "rating").distinct()
    rated = salted_join(shared, title_ratings, ["title_id"], "inner", hot_rows)
    return rated.groupBy("person_a", "person_b").agg(
        _count().alias("shared_titles"), mean_rating("rating").alias("avg_rating")
    )


def performer_career_span(credits_with_years: DataFrame) -> DataFrame:
    """First and last release year and distinct known-for titles per performer.

    Takes credits carrying ``start_year``.
    """
    per_title = credits_with_years.groupBy("person_id", "title_id").agg(
        F.min("performer").alias("performer"),
        F.min("start_year").alias("first_year"),
        F.max("start_year").alias("last_year"),
    )
    return per_title.groupBy("person_id").agg(
        F.min("performer").alias("performer"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        _count().alias("title_count"),
    )


def performer_rating_by_decade(credits_with_years: DataFrame) -> DataFrame:
    """Per performer and release decade: credit rows and their exact mean rating.

    Takes credits carrying ``start_year``; an unreadable year is a null decade.
    """
    return credits_with_years.groupBy("person_id", decade("start_year").alias("decade")).agg(
        _count().alias("credit_count"), mean_rating("rating").alias("avg_rating")
    )


def performer_top_genre(credits: DataFrame) -> DataFrame:
    """Each performer's most frequent genre over their credits, ties to the lower genre."""
    counts = (
        credits.select("person_id", F.explode(non_empty_elements("genres")).alias("genre"))
        .groupBy("person_id", "genre")
        .agg(_count().alias("n"))
    )
    best = counts.groupBy("person_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("genre").alias("genre"))).alias("best")
    )
    return best.select(
        "person_id",
        F.col("best.genre").alias("top_genre"),
        (-F.col("best.neg_n")).alias("credit_count"),
    )


def top_performers_per_type(credits: DataFrame, top_n: int = 5) -> DataFrame:
    """For each title type, the ``top_n`` performer names with the most credits."""
    counts = (
        credits.where(F.col("title_type").isNotNull())
        .groupBy("title_type", "performer")
        .agg(_count().alias("credit_count"))
    )
    ranked = top_k_per_group(
        counts,
        ["title_type"],
        [F.col("credit_count").desc(), F.col("performer").asc_nulls_last()],
        top_n,
    )
    return ranked.select("title_type", F.col("rank").cast("int"), "performer", "credit_count")


def profession_counts(people: DataFrame) -> DataFrame:
    """Number of people listing each profession (exact text, non-empty elements)."""
    pairs = (
        people.select("nconst", F.explode(split_list("primaryProfession")).alias("profession"))
        .where(F.col("profession") != "")
        .distinct()
    )
    return pairs.groupBy("profession").agg(_count().alias("person_count"))


def shared_name_performers(people: DataFrame) -> DataFrame:
    """Names held by two or more people, ignoring case, spacing and Unicode form.

    The result lists every id holding the name, so a name's row holds all its ids.
    """
    keyed = (
        people.where(~is_missing("primaryName"))
        .select(name_key("primaryName").alias("name_key"), "nconst")
        .where(F.col("name_key") != "")
        .distinct()
    )
    return (
        keyed.groupBy("name_key")
        .agg(_count().alias("person_count"), F.array_sort(F.collect_list("nconst")).alias("person_ids"))
        .where(F.col("person_count") >= 2)
    )


def approx_distinct_performers_per_genre(credits: DataFrame, relative_error: float = 0.005) -> DataFrame:
    """Approximate distinct performers per genre with a HyperLogLog++ sketch.

    Sketches merge map-side, so memory per genre is fixed whatever its size.
    """
    return (
        credits.select("person_id", F.explode("genres").alias("genre"))
        .groupBy("genre")
        .agg(F.approx_count_distinct("person_id", relative_error).cast("double").alias("approx_performers"))
    )


# What each analysis returns, as DuckDB statements over the raw tables.
_CREDITS = {"credits": prepare.CREDITS_SQL}

CAST_SIZE_PER_TITLE_SQL = q.with_(
    _CREDITS,
    "SELECT title_id, min(title) AS title, count(*) AS credit_count, "
    "count(DISTINCT person_id) AS performer_count FROM credits GROUP BY title_id",
)

COSTAR_PAIRS_SQL = q.with_(
    {**_CREDITS, "pt": "SELECT DISTINCT person_id, title_id FROM credits"},
    """
SELECT a.person_id AS person_a, b.person_id AS person_b, count(*) AS shared_titles
FROM pt a JOIN pt b ON a.title_id = b.title_id AND a.person_id < b.person_id
GROUP BY 1, 2 HAVING count(*) >= 2
""",
)

PERFORMER_TOP_GENRE_SQL = q.with_(
    {
        **_CREDITS,
        "g": "SELECT person_id, unnest(genres) AS genre FROM credits",
        "c": "SELECT person_id, genre, count(*) AS n FROM g WHERE genre <> '' GROUP BY 1, 2",
    },
    """
SELECT person_id, genre AS top_genre, n AS credit_count FROM (
  SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY n DESC, genre) AS r FROM c
) WHERE r = 1
""",
)

TOP_PERFORMERS_PER_TYPE_SQL = q.with_(
    {
        **_CREDITS,
        "c": "SELECT title_type, performer, count(*) AS credit_count FROM credits "
        "WHERE title_type IS NOT NULL GROUP BY 1, 2",
    },
    """
SELECT title_type, CAST(rank AS INTEGER) AS rank, performer, credit_count FROM (
  SELECT *, row_number() OVER (PARTITION BY title_type
                               ORDER BY credit_count DESC, performer ASC NULLS LAST) AS rank FROM c
) WHERE rank <= 5
""",
)

PROFESSION_COUNTS_SQL = f"""
SELECT profession, count(DISTINCT nconst) AS person_count FROM (
  SELECT nconst, unnest({q.split_list('primaryProfession')}) AS profession FROM people
) WHERE profession <> '' GROUP BY profession
"""

PERFORMER_CAREER_SPAN_SQL = q.with_(
    {
        **_CREDITS,
        "clean_titles": prepare.CLEAN_TITLES_SQL,
    },
    """
SELECT c.person_id, min(c.performer) AS performer, min(t.start_year) AS first_year,
       max(t.start_year) AS last_year, count(DISTINCT c.title_id) AS title_count
FROM credits c JOIN clean_titles t ON t.tconst = c.title_id
GROUP BY c.person_id
""",
)

PERFORMER_RATING_BY_DECADE_SQL = q.with_(
    {**_CREDITS, "clean_titles": prepare.CLEAN_TITLES_SQL},
    f"""
SELECT c.person_id, {q.decade('t.start_year')} AS decade, count(*) AS credit_count,
       {q.mean('c.rating')} AS avg_rating
FROM credits c JOIN clean_titles t ON t.tconst = c.title_id
GROUP BY 1, 2
""",
)

COSTAR_PAIR_RATINGS_SQL = q.with_(
    {
        **_CREDITS,
        "pt": "SELECT DISTINCT person_id, title_id FROM credits",
        "tr": "SELECT DISTINCT title_id, rating FROM credits",
        "pairs": "SELECT a.person_id AS person_a, b.person_id AS person_b, a.title_id FROM pt a "
        "JOIN pt b ON a.title_id = b.title_id AND a.person_id < b.person_id",
        "kept": "SELECT person_a, person_b FROM pairs GROUP BY 1, 2 HAVING count(*) >= 2",
    },
    f"""
SELECT p.person_a, p.person_b, count(*) AS shared_titles, {q.mean('tr.rating')} AS avg_rating
FROM pairs p JOIN kept k ON k.person_a = p.person_a AND k.person_b = p.person_b
JOIN tr ON tr.title_id = p.title_id
GROUP BY 1, 2
""",
)


def related_titles(credits: DataFrame, top_n: int = 10) -> DataFrame:
    """Per title, the ``top_n`` titles whose performers overlap most with its own.

    Similarity is the share of performers in both among those in either. Pairs are formed
    within each person's few titles, never within a title's cast, and counted before they
    are shuffled.
    """
    links = credits.select("person_id", "title_id").distinct().checkpoint()
    sizes = links.groupBy("title_id").agg(F.count(F.lit(1)).alias("n"))
    lists = links.groupBy("person_id").agg(F.collect_list("title_id").alias("titles"))
    pairs = (
        lists.select(F.explode("titles").alias("title_id"), "titles")
        .select("title_id", F.explode("titles").alias("related_id"))
        .where("title_id <> related_id")
        .groupBy("title_id", "related_id")
        .agg(F.count(F.lit(1)).alias("shared_performers"))
    )
    either = F.col("n") + F.col("related_n") - F.col("shared_performers")
    scored = (
        pairs.join(sizes, "title_id")
        .join(sizes.withColumnsRenamed({"title_id": "related_id", "n": "related_n"}), "related_id")
        .withColumn("similarity", F.col("shared_performers") / either)
    )
    best_first = Window.partitionBy("title_id").orderBy(F.desc("similarity"), "related_id")
    ranked = scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top_n)
    return ranked.select("title_id", "rank", "related_id", "shared_performers", "similarity")


RELATED_TITLES_SQL = q.with_(
    {
        "credits": prepare.CREDITS_SQL,
        "links": "SELECT DISTINCT person_id, title_id FROM credits",
        "sizes": "SELECT title_id, count(*) AS n FROM links GROUP BY title_id",
        "pairs": """
SELECT a.title_id, b.title_id AS related_id, count(*) AS shared_performers
FROM links a JOIN links b ON a.person_id = b.person_id AND a.title_id <> b.title_id
GROUP BY a.title_id, b.title_id""",
        "scored": """
SELECT p.*, p.shared_performers / (s.n + r.n - p.shared_performers) AS similarity
FROM pairs p JOIN sizes s ON s.title_id = p.title_id JOIN sizes r ON r.title_id = p.related_id""",
        "ranked": """
SELECT *, CAST(row_number() OVER (PARTITION BY title_id ORDER BY similarity DESC, related_id) AS INTEGER) AS rank
FROM scored""",
    },
    "SELECT title_id, rank, related_id, shared_performers, similarity FROM ranked WHERE rank <= 10",
)
