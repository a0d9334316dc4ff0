"""Ranking: top-k overall and top-k within each group, with total tie-breaks.

Every ranking here orders on the measure and then on a label, so ties at the cut
are decided the same way on every run and every partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``.

    Sort and limit stay adjacent so Spark plans a per-partition top-k followed
    by a merge of ``k`` rows per partition, not a full sort.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    A group with no rows gives nothing. The rank filter is a literal bound on a
    ``row_number`` window, which lets Spark insert a per-partition group limit
    before the shuffle, so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
