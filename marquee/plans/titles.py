"""Analyses of clean titles and their ratings: decades, types, genres, runtimes.

Unlike the credit-weighted report analyses, these count each title once. A title
counts once for each *distinct non-empty* genre it lists, compared as exact text.
Decades truncate the start year toward zero; an unreadable year is a null decade,
which is kept as its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import (
    decade,
    distinct_non_empty,
    folded_words,
    mean_from_tenths,
    rounded_mean_rating,
    tenths,
)
from marquee.operators.ranking import top_k_per_group
from marquee.operators.shares import with_total
from marquee.operators.similarity import similar_rows
from marquee.plans import prepare
from marquee.plans.analyses import MIN_VOTES
from marquee.plans import sql_text as q


def _count() -> Column:
    return F.count(F.lit(1))


def rated_clean_titles(clean: DataFrame, ratings: DataFrame) -> DataFrame:
    """Clean titles joined on tconst to their typed rating, where the rating is known."""
    return clean.join(ratings.where(F.col("rating").isNotNull()), "tconst", "inner")


def _title_genre_rows(df: DataFrame, *cols: str) -> DataFrame:
    """One row per title and distinct non-empty genre, with ``cols`` carried."""
    return df.select(*cols, F.explode(distinct_non_empty("genres")).alias("genre"))


def type_decade_counts(clean: DataFrame) -> DataFrame:
    """Clean titles per release decade and title type."""
    return clean.groupBy(decade("start_year").alias("decade"), "title_type").agg(
        _count().alias("title_count")
    )


def adult_share_by_decade(clean: DataFrame) -> DataFrame:
    """Share of adult titles among clean titles per decade (a null flag is not adult)."""
    return (
        clean.groupBy(decade("start_year").alias("decade"))
        .agg(
            _count().alias("title_count"),
            F.count_if(F.coalesce(F.col("is_adult"), F.lit(False))).alias("adult_count"),
        )
        .withColumn("adult_share", F.col("adult_count") / F.col("title_count"))
    )


def retitled_share_by_decade(clean: DataFrame) -> DataFrame:
    """Share of clean titles per decade whose display name differs from the original."""
    differs = (
        F.col("primary_title").isNotNull()
        & F.col("original_title").isNotNull()
        & (F.col("primary_title") != F.col("original_title"))
    )
    return (
        clean.groupBy(decade("start_year").alias("decade"))
        .agg(_count().alias("title_count"), F.count_if(differs).alias("retitled_count"))
        .withColumn("retitled_share", F.col("retitled_count") / F.col("title_count"))
    )


def genre_share_by_decade(clean: DataFrame) -> DataFrame:
    """Share of each genre among the clean titles of each decade.

    One aggregation does both counts: every title also contributes one row with a
    null genre, whose count is the decade's title total. Genres are never null,
    so that row cannot collide with a real genre. The total is then spread over
    the decade's rows by a window over the small aggregated table.
    """
    rows = clean.select(
        decade("start_year").alias("decade"),
        F.explode(
            F.concat(F.array(F.lit(None).cast("string")), distinct_non_empty("genres"))
        ).alias("genre"),
    )
    counts = rows.groupBy("decade", "genre").agg(_count().alias("title_count"))
    decade_titles = F.max(F.when(F.col("genre").isNull(), F.col("title_count"))).over(
        Window.partitionBy("decade")
    )
    return (
        counts.withColumn("share", F.col("title_count") / decade_titles)
        .where(F.col("genre").isNotNull())
        .select("decade", "genre", "title_count", "share")
    )


def genre_title_counts_by_type(clean: DataFrame) -> DataFrame:
    """Clean titles per genre and title type, each title once per distinct genre."""
    return _title_genre_rows(clean, "title_type").groupBy("genre", "title_type").agg(
        _count().alias("title_count")
    )


def _sorted_pairs(arr: Column) -> Column:
    """All pairs (a, b) with a before b of a sorted array of distinct values."""
    return F.flatten(
        F.transform(
            arr,
            lambda x, i: F.transform(
                F.slice(arr, i + 2, F.greatest(F.size(arr) - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("genre_a"), y.alias("genre_b")),
            ),
        )
    )


def genre_pair_cooccurrence(clean: DataFrame) -> DataFrame:
    """How many titles list each unordered pair of different genres together.

    Pairs are generated inside each title's own genre list, so the work per
    title is bounded by its list, and the counts combine map-side.
    """
    pairs = clean.select(
        F.explode(_sorted_pairs(F.array_sort(distinct_non_empty("genres")))).alias("p")
    )
    return pairs.groupBy(
        F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b")
    ).agg(_count().alias("title_count"))


def _nearest_rank(counts: DataFrame, group: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Nearest-rank percentiles from per-value counts.

    ``counts`` has one row per group and distinct value with its count ``n``.
    The p-th percentile is the smallest value whose cumulative count reaches
    p percent of the group. Groups are windows over distinct values only, so
    their size is bounded by the number of distinct values, not by rows.
    """
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(*group)
    cum = counts.withColumn("cum", F.sum("n").over(w)).withColumn("total", F.sum("n").over(total))
    aggs = [F.max("total").alias("title_count")]
    for name, p in percents.items():
        aggs.append(F.min(F.when(F.col("cum") * 100 >= F.col("total") * p, F.col(value))).alias(name))
    return cum.groupBy(*group).agg(*aggs)


def genre_rating_percentiles(clean: DataFrame, ratings: DataFrame) -> DataFrame:
    """Median and 90th-percentile rating per genre by nearest rank, each rated title once."""
    rows = _title_genre_rows(rated_clean_titles(clean, ratings), "rating")
    counts = rows.groupBy("genre", "rating").agg(_count().alias("n"))
    out = _nearest_rank(counts, ["genre"], "rating", {"p50": 50, "p90": 90})
    return out.select("genre", F.col("title_count").cast("bigint"), "p50", "p90")


def approx_genre_rating_quantiles(clean: DataFrame, ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per genre with Spark's quantile sketch.

    The rank error is at most ``n / accuracy``; the sketch merges map-side, so a
    popular genre costs one bounded sketch per partition.
    """
    rows = _title_genre_rows(rated_clean_titles(clean, ratings), "rating")
    agg = rows.groupBy("genre").agg(
        _count().alias("title_count"),
        F.percentile_approx(F.col("rating").cast("double"), [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select("genre", "title_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def duplicate_title_names(clean: DataFrame) -> DataFrame:
    """Groups of clean titles sharing type, display name and start year (two or more).

    The result lists every id of a group, so a group's row holds all its ids.
    """
    return (
        clean.groupBy("title_type", F.col("primary_title").alias("title"), "start_year")
        .agg(_count().alias("title_count"), F.array_sort(F.collect_list("tconst")).alias("tconsts"))
        .where(F.col("title_count") >= 2)
    )


def runtime_stats_by_type(clean: DataFrame) -> DataFrame:
    """Runtime minimum, exact median, mean and maximum per title type (runtimes above 0).

    The exact median keeps a count per distinct runtime in each group, which is
    bounded by the range of runtimes, and merges map-side.
    """
    return (
        clean.where(F.col("runtime_minutes") > 0)
        .groupBy("title_type")
        .agg(
            _count().alias("title_count"),
            F.min("runtime_minutes").alias("min_runtime"),
            F.median("runtime_minutes").cast("double").alias("median_runtime"),
            (F.sum("runtime_minutes").cast("double") / _count().cast("double")).alias("mean_runtime"),
            F.max("runtime_minutes").alias("max_runtime"),
        )
    )


def votes_weighted_genre_rating(clean: DataFrame, ratings: DataFrame) -> DataFrame:
    """Vote-weighted mean rating per genre, each title once (titles with votes above 0)."""
    rows = _title_genre_rows(
        rated_clean_titles(clean, ratings).where(F.col("votes") > 0), "rating", "votes"
    )
    agg = rows.groupBy("genre").agg(
        _count().alias("title_count"),
        F.sum("votes").alias("total_votes"),
        F.sum(tenths("rating") * F.col("votes")).alias("_weighted_tenths"),
    )
    return agg.select(
        "genre",
        "title_count",
        "total_votes",
        (F.col("_weighted_tenths").cast("double") / (F.col("total_votes") * 10).cast("double")).alias(
            "weighted_rating"
        ),
    )


def _well_voted(clean: DataFrame, ratings: DataFrame, min_votes: int) -> DataFrame:
    return rated_clean_titles(clean, ratings).where(F.col("votes") >= min_votes)


def _best_title_order() -> list[Column]:
    """Rating, then votes, both descending, then id: a total order on titles."""
    return [F.col("rating").desc(), F.col("votes").desc(), F.col("tconst").asc()]


def top_titles_per_genre(
    clean: DataFrame, ratings: DataFrame, min_votes: int = MIN_VOTES, top_n: int = 10
) -> DataFrame:
    """The ``top_n`` best-rated well-voted titles in each genre."""
    rows = _title_genre_rows(
        _well_voted(clean, ratings, min_votes), "tconst", "primary_title", "rating", "votes"
    )
    ranked = top_k_per_group(rows, ["genre"], _best_title_order(), top_n)
    return ranked.select(
        "genre", F.col("rank").cast("int"), "tconst", F.col("primary_title").alias("title"), "rating", "votes"
    )


def top_titles_per_decade(
    clean: DataFrame, ratings: DataFrame, min_votes: int = MIN_VOTES, top_n: int = 10
) -> DataFrame:
    """The ``top_n`` best-rated well-voted titles of each release decade."""
    rows = _well_voted(clean, ratings, min_votes).select(
        decade("start_year").alias("decade"), "tconst", "primary_title", "rating", "votes"
    )
    ranked = top_k_per_group(rows, ["decade"], _best_title_order(), top_n)
    return ranked.select(
        "decade", F.col("rank").cast("int"), "tconst", F.col("primary_title").alias("title"), "rating", "votes"
    )


def genre_ratings_by_title(clean: DataFrame, ratings: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Mean rating per genre over well-voted titles, each title once, rounded to 2 places."""
    rows = _title_genre_rows(_well_voted(clean, ratings, min_votes), "rating")
    return rows.groupBy("genre").agg(
        _count().alias("title_count"), rounded_mean_rating("rating").alias("avg_rating")
    )


def genre_decade_ratings(clean: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated titles, exact mean rating and total votes per genre and decade."""
    rows = _title_genre_rows(
        rated_clean_titles(clean, ratings), decade("start_year").alias("decade"), "rating", "votes"
    )
    agg = rows.groupBy("genre", "decade").agg(
        _count().alias("title_count"),
        F.sum(tenths("rating")).alias("_s"),
        F.coalesce(F.sum("votes"), F.lit(0)).cast("bigint").alias("total_votes"),
    )
    return agg.select(
        "genre",
        "decade",
        "title_count",
        mean_from_tenths(F.col("_s"), F.col("title_count")).alias("avg_rating"),
        "total_votes",
    )


def rating_distribution(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Ratings of titles that exist, in whole-point buckets, with each bucket's share."""
    rated = ratings.where(F.col("rating").isNotNull()).join(
        titles.select("tconst"), "tconst", "left_semi"
    )
    counts = rated.groupBy(F.floor("rating").cast("int").alias("bucket")).agg(
        _count().alias("title_count")
    )
    return (
        with_total(counts, "title_count")
        .withColumn("share", F.col("title_count") / F.col("_total"))
        .drop("_total")
    )


def title_word_frequency(clean: DataFrame) -> DataFrame:
    """Word counts over display names of clean titles, ignoring case and Unicode form.

    Counted in two map-side-combined steps, per (word, title) then per word, so
    a very common word never gathers its titles in one task.
    """
    words = clean.where(F.col("primary_title").isNotNull()).select(
        "tconst", F.explode(folded_words("primary_title")).alias("word")
    )
    per_title = words.groupBy("word", "tconst").agg(_count().alias("n"))
    return per_title.groupBy("word").agg(
        F.sum("n").alias("occurrences"), _count().alias("title_count")
    )


def title_sample_by_type(
    clean: DataFrame,
    fractions: dict[str | None, float] | None = None,
    default_fraction: float = 0.01,
    seed: int = 42,
) -> DataFrame:
    """A reproducible stratified sample of clean titles, a fraction per title type.

    Each row is kept independently when a hash of (seed, tconst) falls below its
    type's fraction. The draw depends only on the id, so the sample is the same
    for every partitioning and rerun, and needs no shuffle. A title appears at
    most once: sampled rows (a small share) are de-duplicated by id.
    """
    fractions = fractions or {}
    frac = F.lit(default_fraction)
    for t, f in fractions.items():
        cond = F.col("title_type").isNull() if t is None else F.col("title_type") == F.lit(t)
        frac = F.when(cond, F.lit(float(f))).otherwise(frac)
    # A uniform draw in [0, 1) from 53 bits of a 64-bit hash.
    h = F.xxhash64(F.lit(seed), F.col("tconst"))
    u = F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
    return (
        clean.where(u < frac)
        .select("tconst", "title_type")
        .dropDuplicates(["tconst"])
    )


def similar_title_names(clean: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of clean titles whose display-name word sets are near-duplicates.

    Words are case-folded NFKC words of the display name; pairs with the same
    word set are not near-duplicates and are left out. Every pair with Jaccard
    similarity at least ``threshold`` is found (an exact prefix-filtered join).
    """
    rows = clean.where(F.col("primary_title").isNotNull()).select(
        "tconst", folded_words("primary_title").alias("words")
    )
    return similar_rows(rows, "tconst", "words", threshold)


# What each analysis returns, as DuckDB statements over the raw tables.
_CLEAN = {"clean_titles": prepare.CLEAN_TITLES_SQL}
_RATED = {
    **_CLEAN,
    "typed_ratings": prepare.TYPED_RATINGS_SQL,
    "rated": "SELECT c.*, r.rating, r.votes FROM clean_titles c "
    "JOIN typed_ratings r ON r.tconst = c.tconst WHERE r.rating IS NOT NULL",
}
_DISTINCT_GENRES = "list_distinct(list_filter(genres, lambda g: g <> ''))"

TYPE_DECADE_COUNTS_SQL = q.with_(
    _CLEAN,
    f"SELECT {q.decade('start_year')} AS decade, title_type, count(*) AS title_count "
    "FROM clean_titles GROUP BY 1, 2",
)

ADULT_SHARE_BY_DECADE_SQL = q.with_(
    _CLEAN,
    f"""
SELECT {q.decade('start_year')} AS decade, count(*) AS title_count,
       count(*) FILTER (WHERE is_adult) AS adult_count,
       CAST(count(*) FILTER (WHERE is_adult) AS DOUBLE) / count(*) AS adult_share
FROM clean_titles GROUP BY 1
""",
)

RETITLED_SHARE_BY_DECADE_SQL = q.with_(
    _CLEAN,
    f"""
SELECT {q.decade('start_year')} AS decade, count(*) AS title_count,
       count(*) FILTER (WHERE primary_title <> original_title) AS retitled_count,
       CAST(count(*) FILTER (WHERE primary_title <> original_title) AS DOUBLE) / count(*) AS retitled_share
FROM clean_titles GROUP BY 1
""",
)

GENRE_SHARE_BY_DECADE_SQL = q.with_(
    {
        **_CLEAN,
        "g": f"SELECT {q.decade('start_year')} AS decade, unnest({_DISTINCT_GENRES}) AS genre FROM clean_titles",
        "d": f"SELECT {q.decade('start_year')} AS decade, count(*) AS n FROM clean_titles GROUP BY 1",
    },
    """
SELECT g.decade, g.genre, count(*) AS title_count, CAST(count(*) AS DOUBLE) / any_value(d.n) AS share
FROM g JOIN d ON g.decade IS NOT DISTINCT FROM d.decade
GROUP BY g.decade, g.genre
""",
)

GENRE_PAIR_COOCCURRENCE_SQL = q.with_(
    {
        **_CLEAN,
        "t": f"SELECT row_number() OVER () AS rid, {_DISTINCT_GENRES} AS gs FROM clean_titles",
        "g": "SELECT rid, unnest(gs) AS genre FROM t",
    },
    """
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS title_count
FROM g a JOIN g b ON a.rid = b.rid AND a.genre < b.genre
GROUP BY 1, 2
""",
)


def _nearest_rank_sql(p: int) -> str:
    return f"min(rating) FILTER (WHERE cum * 100 >= total * {p})"


GENRE_RATING_PERCENTILES_SQL = q.with_(
    {
        **_RATED,
        "g": f"SELECT unnest({_DISTINCT_GENRES}) AS genre, rating FROM rated",
        "c": "SELECT genre, rating, count(*) AS n FROM g GROUP BY 1, 2",
        "w": "SELECT genre, rating, sum(n) OVER (PARTITION BY genre ORDER BY rating "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum, "
        "sum(n) OVER (PARTITION BY genre) AS total FROM c",
    },
    f"""
SELECT genre, CAST(max(total) AS BIGINT) AS title_count,
       {_nearest_rank_sql(50)} AS p50, {_nearest_rank_sql(90)} AS p90
FROM w GROUP BY genre
""",
)

DUPLICATE_TITLE_NAMES_SQL = q.with_(
    _CLEAN,
    """
SELECT title_type, primary_title AS title, start_year, count(*) AS title_count,
       list_sort(list(tconst)) AS tconsts
FROM clean_titles GROUP BY title_type, primary_title, start_year
HAVING count(*) >= 2
""",
)

RUNTIME_STATS_BY_TYPE_SQL = q.with_(
    _CLEAN,
    """
SELECT title_type, count(*) AS title_count, min(runtime_minutes) AS min_runtime,
       CAST(quantile_cont(runtime_minutes, 0.5) AS DOUBLE) AS median_runtime,
       CAST(sum(runtime_minutes) AS DOUBLE) / count(*) AS mean_runtime,
       max(runtime_minutes) AS max_runtime
FROM clean_titles WHERE runtime_minutes > 0 GROUP BY title_type
""",
)

VOTES_WEIGHTED_GENRE_RATING_SQL = q.with_(
    {**_RATED, "g": f"SELECT unnest({_DISTINCT_GENRES}) AS genre, rating, votes FROM rated WHERE votes > 0"},
    f"""
SELECT genre, count(*) AS title_count, CAST(sum(votes) AS BIGINT) AS total_votes,
       CAST(sum({q.tenths('rating')} * votes) AS DOUBLE) / CAST(sum(votes) * 10 AS DOUBLE) AS weighted_rating
FROM g GROUP BY genre
""",
)

TOP_TITLES_PER_GENRE_SQL = q.with_(
    {
        **_RATED,
        "g": f"SELECT unnest({_DISTINCT_GENRES}) AS genre, tconst, primary_title, rating, votes "
        f"FROM rated WHERE votes >= {MIN_VOTES}",
    },
    """
SELECT genre, CAST(rank AS INTEGER) AS rank, tconst, primary_title AS title, rating, votes FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY rating DESC, votes DESC, tconst) AS rank FROM g
) WHERE rank <= 10
""",
)

TOP_TITLES_PER_DECADE_SQL = q.with_(
    {
        **_RATED,
        "g": f"SELECT {q.decade('start_year')} AS decade, tconst, primary_title, rating, votes "
        f"FROM rated WHERE votes >= {MIN_VOTES}",
    },
    """
SELECT decade, CAST(rank AS INTEGER) AS rank, tconst, primary_title AS title, rating, votes FROM (
  SELECT *, row_number() OVER (PARTITION BY decade ORDER BY rating DESC, votes DESC, tconst) AS rank FROM g
) WHERE rank <= 10
""",
)

GENRE_RATINGS_BY_TITLE_SQL = q.with_(
    {**_RATED, "g": f"SELECT unnest({_DISTINCT_GENRES}) AS genre, rating FROM rated WHERE votes >= {MIN_VOTES}"},
    f"SELECT genre, count(*) AS title_count, {q.rounded_mean('rating')} AS avg_rating FROM g GROUP BY genre",
)

GENRE_DECADE_RATINGS_SQL = q.with_(
    {
        **_RATED,
        "g": f"SELECT unnest({_DISTINCT_GENRES}) AS genre, {q.decade('start_year')} AS decade, rating, votes FROM rated",
    },
    f"""
SELECT genre, decade, count(*) AS title_count, {q.mean('rating')} AS avg_rating,
       CAST(coalesce(sum(votes), 0) AS BIGINT) AS total_votes
FROM g GROUP BY genre, decade
""",
)

RATING_DISTRIBUTION_SQL = q.with_(
    {
        "typed_ratings": prepare.TYPED_RATINGS_SQL,
        "r": "SELECT * FROM typed_ratings WHERE rating IS NOT NULL "
        "AND tconst IN (SELECT tconst FROM titles)",
    },
    """
SELECT CAST(floor(rating) AS INTEGER) AS bucket, count(*) AS title_count,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM r) AS share
FROM r GROUP BY 1
""",
)

GENRE_TITLE_COUNTS_BY_TYPE_SQL = q.with_(
    {**_CLEAN, "g": f"SELECT unnest({_DISTINCT_GENRES}) AS genre, title_type FROM clean_titles"},
    "SELECT genre, title_type, count(*) AS title_count FROM g GROUP BY genre, title_type",
)
