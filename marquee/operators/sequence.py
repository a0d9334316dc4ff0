"""Neighbours in a per-key sequence without holding a whole key in one task.

A window ``partitionBy(key).orderBy(time)`` sends every row of a key to one task;
one hot key (a blockbuster title with a tenth of a feed) then makes one task do a
tenth of the work. These operators split each key's sequence into time buckets:
the window runs per (key, bucket), and the neighbour across a bucket edge comes
from a small per-bucket summary (one row per key and bucket) whose own window
holds at most one row per bucket of a key's time span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def epoch_bucket(ts: Column | str, micros: int = MICROS_PER_HOUR) -> Column:
    """A time bucket number: whole units of ``micros`` since the epoch (UTC)."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return ((us - F.pmod(us, F.lit(micros))) / F.lit(micros)).cast("bigint")


def previous_in_sequence(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    bucket: str,
    values: Sequence[str],
    name: str = "prev",
) -> DataFrame:
    """Add ``name``: a struct of ``values`` from the previous row of the same key.

    Rows are ordered by ``order`` (ascending, unique within a key); ``bucket``
    must not decrease along that order. Null for the first row of a key.
    """
    fields = list(dict.fromkeys([*order, *values]))
    inner = Window.partitionBy(*key, bucket).orderBy(*order)
    with_inner = df.withColumn("_inner", F.lag(F.struct(*values)).over(inner))
    last_per_bucket = df.groupBy(*key, bucket).agg(F.max(F.struct(*fields)).alias("_last"))
    across = Window.partitionBy(*key).orderBy(bucket)
    edges = last_per_bucket.select(
        *key, bucket, F.lag("_last").over(across).alias("_edge")
    )
    edge_values = F.struct(*[F.col(f"_edge.{v}").alias(v) for v in values])
    return (
        with_inner.join(edges, [*key, bucket], "inner")
        .withColumn(
            name,
            F.when(F.col("_inner").isNotNull(), F.col("_inner")).when(
                F.col("_edge").isNotNull(), edge_values
            ),
        )
        .drop("_inner", "_edge")
    )


def next_in_sequence(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    bucket: str,
    values: Sequence[str],
    name: str = "next",
) -> DataFrame:
    """Add ``name``: a struct of ``values`` from the next row of the same key.

    The mirror of :func:`previous_in_sequence`; null for the last row of a key.
    """
    fields = list(dict.fromkeys([*order, *values]))
    inner = Window.partitionBy(*key, bucket).orderBy(*order)
    with_inner = df.withColumn("_inner", F.lead(F.struct(*values)).over(inner))
    first_per_bucket = df.groupBy(*key, bucket).agg(F.min(F.struct(*fields)).alias("_first"))
    across = Window.partitionBy(*key).orderBy(bucket)
    edges = first_per_bucket.select(
        *key, bucket, F.lead("_first").over(across).alias("_edge")
    )
    edge_values = F.struct(*[F.col(f"_edge.{v}").alias(v) for v in values])
    return (
        with_inner.join(edges, [*key, bucket], "inner")
        .withColumn(
            name,
            F.when(F.col("_inner").isNotNull(), F.col("_inner")).when(
                F.col("_edge").isNotNull(), edge_values
            ),
        )
        .drop("_inner", "_edge")
    )
