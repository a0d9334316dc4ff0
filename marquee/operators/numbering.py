"""Consecutive numbers for the rows of a table, handed out by all tasks at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import stored

#: Spark's increasing ids hold a row's place in its partition in their lower 33 bits.
PLACE_BITS = 33


def numbered(rows: DataFrame, name: str, after: int = 0) -> DataFrame:
    """The rows with numbers ``after + 1, after + 2, ...`` in column ``name``.

    Numbers follow the order of the partitions and of the rows within them, so a table sorted over
    its partitions is numbered in that order. The rows are stored once with their places; each then
    adds the sizes of the partitions before its own.
    """
    placed = stored(rows.withColumn("_at", F.monotonically_increasing_id()), "numbering")
    part = F.shiftright("_at", PLACE_BITS).alias("_part")
    sizes = placed.groupBy(part).agg(F.count(F.lit(1)).alias("_size"))
    # one row per partition
    sizes = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_before"))
    place = F.col("_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    number = F.col("_before") + place + 1 + after
    return placed.withColumn("_part", part).join(sizes, "_part").select(*rows.columns, number.alias(name))
