"""Joins that stay balanced when one key holds a large share of the rows.

A popular title can be listed by a large share of all people. In a hash join on
the title id, all of that title's rows land in one task. Adaptive execution can
split such a partition only when both join inputs come straight from a shuffle;
when one side is itself a join or an aggregate partitioned by the key, the hot
partition stays whole. These operators split hot keys explicitly:

1. count the rows per key of the large side (combined map-side, so a hot key
   costs one partial count per partition);
2. keys with more than ``hot_rows`` rows are hot; each gets ``ceil(n / hot_rows)``
   salts. There are at most ``rows / hot_rows`` hot keys, which bounds the size
   of the table that is broadcast to tag rows;
3. each large-side row of a hot key takes a salt from a hash of the row; the
   small side repeats each hot key's rows once per salt;
4. the join runs on (key, salt), so a hot key's rows spread over its salts.

Rows of keys that are not hot take salt 0 and join as before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
DEFAULT_HOT_ROWS = 1_000_000


def hot_keys(big: DataFrame, keys: Sequence[str], hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Keys of ``big`` with more than ``hot_rows`` rows, and how many salts each gets."""
    return (
        big.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > hot_rows)
        .select(*keys, F.ceil(F.col("_n") / F.lit(hot_rows)).cast("int").alias("_salts"))
    )


def salt_large(big: DataFrame, hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Tag each row of ``big`` with a salt: spread by a row hash for hot keys, 0 otherwise."""
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.col("_salts"))
    return (
        big.join(F.broadcast(hot), list(keys), "left")
        .withColumn(SALT, F.coalesce(spread.cast("int"), F.lit(0)))
        .drop("_salts")
    )


def salt_small(small: DataFrame, hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repeat each hot key's rows of ``small`` once per salt; other rows take salt 0."""
    salts = F.when(
        F.col("_salts").isNotNull(), F.sequence(F.lit(0), F.col("_salts") - 1)
    ).otherwise(F.array(F.lit(0)))
    return (
        small.join(F.broadcast(hot), list(keys), "left")
        .withColumn(SALT, F.explode(salts))
        .drop("_salts")
    )


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_rows: int = DEFAULT_HOT_ROWS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """``big.join(small, keys, how)`` with hot keys of ``big`` split across tasks.

    ``how`` is one of inner, left, left_semi or left_anti: joins that keep or
    drop rows of ``big`` one by one, so splitting ``big`` cannot change them.
    ``hot`` may pass precomputed hot keys (from :func:`hot_keys`) when the same
    large side is joined repeatedly.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    # Both sides are tagged from the same broadcast table, which Spark computes once.
    hot = hot if hot is not None else hot_keys(big, keys, hot_rows)
    joined = salt_large(big, hot, keys).join(salt_small(small, hot, keys), [*keys, SALT], how)
    return joined.drop(SALT)
