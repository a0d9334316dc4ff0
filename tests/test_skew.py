"""A title known for a third of all people: the credits join is split, not piled up.

The rows are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.operators.skew import salted_join
from marquee.plans import prepare
from marquee.sources.catalog import PEOPLE_COLUMNS, RATING_COLUMNS, TITLE_COLUMNS

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _tables(spark, n_people=60_000, n_titles=2_000):
    ids = F.format_string("tt%08d", F.col("id"))
    titles = spark.range(n_titles).select(
        ids.alias("tconst"),
        F.lit("movie").alias("titleType"),
        F.concat(F.lit("Title "), F.col("id").cast("string")).alias("primaryTitle"),
        F.lit(None).cast("string").alias("originalTitle"),
        F.lit("0").alias("isAdult"),
        F.lit("2001").alias("startYear"),
        F.lit("\\N").alias("endYear"),
        F.lit("90").alias("runtimeMinutes"),
        F.lit("Drama").alias("genres"),
    ).select(*TITLE_COLUMNS)
    ratings = spark.range(n_titles).select(
        ids.alias("tconst"), F.lit("7.0").alias("averageRating"), F.lit("6000").alias("numVotes")
    ).select(*RATING_COLUMNS)
    # One person in three lists the same title; the others list one spread-out title.
    known = F.when(F.col("id") % 3 == 0, F.lit("tt00000001")).otherwise(
        F.format_string("tt%08d", F.col("id") % n_titles)
    )
    people = spark.range(n_people).select(
        F.format_string("nm%08d", F.col("id")).alias("nconst"),
        F.lit("Someone").alias("primaryName"),
        F.lit("\\N").alias("birthYear"),
        F.lit("\\N").alias("deathYear"),
        F.lit("actor").alias("primaryProfession"),
        known.alias("knownForTitles"),
    ).select(*PEOPLE_COLUMNS)
    return titles, ratings, people


def test_hot_title_join_is_split(spark):
    saved = {k: spark.conf.get(k, None) for k in SETTINGS}
    try:
        for k, v in SETTINGS.items():
            spark.conf.set(k, v)
        titles, ratings, people = _tables(spark)
        args = (prepare.performers(people), prepare.typed_ratings(ratings), prepare.clean_titles(titles))
        salted = prepare.credits(*args, hot_rows=2_000)
        hot_rows = salted.where(F.col("title_id") == "tt00000001")
        # 20,000 people list the hot title directly and 20 more reach it by id % 2000;
        # those credits are spread over several join tasks.
        assert hot_rows.select(F.spark_partition_id()).distinct().count() > 1
        assert hot_rows.count() == 20_020
        plain = prepare.credits(*args, hot_rows=10**12)
        def per_title(df):
            return sorted(df.groupBy("title_id").count().collect())

        assert per_title(salted) == per_title(plain)
        assert salted.count() == 60_000
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_keys_are_counted_once_and_not_cached(spark, tmp_dir):
    spark.range(5000).select((F.col("id") % 7).alias("k"), "id").write.parquet(f"{tmp_dir}/big")
    big = spark.read.parquet(f"{tmp_dir}/big")
    joined = salted_join(big, spark.range(7).select(F.col("id").alias("k")), ["k"], hot_rows=100)
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert len(joined.collect()) == 5000
    assert "ReusedExchange" in joined._jdf.queryExecution().executedPlan().toString()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_salted_left_and_anti_joins_match_plain(spark):
    big = spark.range(5000).select((F.col("id") % 7 == 0).cast("int").alias("k"), F.col("id").alias("v"))
    small = spark.createDataFrame([(1, "one"), (2, "two")], "k int, name string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        want = sorted(map(tuple, big.join(small, ["k"], how).collect()))
        got = sorted(map(tuple, salted_join(big, small, ["k"], how, hot_rows=100).collect()))
        assert got == want, how
