"""Shares of a total: each group's percentage and its display text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import percent, percent_text


def with_total(df: DataFrame, value: str, total_name: str = "_total") -> DataFrame:
    """Add the sum of ``value`` over all rows as a column.

    ``df`` is an aggregate result (one row per group). The total is a one-row
    aggregate, broadcast to every partition: its size is fixed at one row.
    """
    total = df.agg(F.sum(value).cast("bigint").alias(total_name))
    return df.crossJoin(F.broadcast(total))


def share_of_total(df: DataFrame, value: str, pct: str = "pct", pct_text: str = "pct_text") -> DataFrame:
    """Add ``pct = 100 x value / total`` and its one-decimal text.

    The text is rounded half up from the exact ratio and is empty at 3% or less.
    """
    out = with_total(df, value)
    return out.withColumn(pct, percent(F.col(value), F.col("_total"))).withColumn(
        pct_text, percent_text(F.col(value), F.col("_total"))
    ).drop("_total")
