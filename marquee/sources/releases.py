"""Several stored tables that change together.

A release is a folder with one copy of every table, laid out like any catalogue folder
(``<release>/<name>.parquet``). It counts once all of its tables are complete: the marker that
says so is written last, under ``<root>/finished``. So a stop at any moment leaves readers with
all tables as they were, and never with some old and some new. Old releases stay until someone
removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.catalog import read_table, table_path
from marquee.sources.files import finished_folders, matching_names

RELEASE = "release-"
FINISHED = "finished"


class Releases:
    """The releases under one root folder; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> str | None:
        """The folder of the newest finished release, if there is one."""
        done = finished_folders(self.spark, f"{self.root}/{FINISHED}/{RELEASE}*")
        return f"{self.root}/{done[-1]}" if done else None

    def load(self, name: str) -> DataFrame | None:
        """A table of the newest finished release; None before the first."""
        current = self.current()
        return read_table(self.spark, current, name) if current else None

    def begin(self) -> Release:
        """A new release, which nobody reads before it is finished."""
        there = matching_names(self.spark, f"{self.root}/{RELEASE}*")
        number = 1 + int(there[-1].removeprefix(RELEASE)) if there else 1
        return Release(self.spark, self.root, f"{RELEASE}{number:08d}")


class Release:
    """A release that is being written."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark, self.root, self.name = spark, root, name
        self.folder = f"{root}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table and return it as read from there, for the tables that build on it."""
        df.write.parquet(table_path(self.folder, name))
        return read_table(self.spark, self.folder, name)

    def finish(self) -> None:
        """Make all tables of the release visible at once."""
        self.spark.range(1).write.parquet(f"{self.root}/{FINISHED}/{self.name}")
