"""A catalogue folder and the prepared tables built from it.

``Catalog(spark, root)`` reads the raw tables under ``root`` (Parquet, or
tab-separated files with ``file_format="tsv"``) and builds the clean titles,
typed ratings, performers and credits on demand. Every property is a
lazy DataFrame: nothing runs until an action or a write.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.skew import DEFAULT_HOT_ROWS
from marquee.plans import prepare
from marquee.sources.catalog import CatalogTables


class Catalog:
    """Raw and prepared tables of one catalogue folder.

    ``hot_rows`` is the number of links per title above which the credits join
    splits that title across tasks.
    """

    def __init__(
        self, spark: SparkSession, root: str, file_format: str = "parquet", hot_rows: int = DEFAULT_HOT_ROWS
    ):
        self.spark = spark
        self.root = root
        self.hot_rows = hot_rows
        self.raw = CatalogTables(spark, root, file_format)

    @cached_property
    def clean_titles(self) -> DataFrame:
        return prepare.clean_titles(self.raw.titles)

    @cached_property
    def typed_ratings(self) -> DataFrame:
        return prepare.typed_ratings(self.raw.ratings)

    @cached_property
    def performers(self) -> DataFrame:
        return prepare.performers(self.raw.people)

    @cached_property
    def credits(self) -> DataFrame:
        return prepare.credits(self.performers, self.typed_ratings, self.clean_titles, hot_rows=self.hot_rows)
