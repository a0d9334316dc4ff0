"""Named tables under a root folder: store by name, replacing, and read back.

Every stage of the catalogue batch hands its results to the next through this
store, so the steps can run as separate processes and be restarted. The table
``<name>`` is the newest finished version in the folder ``<root>/<name>.parquet``.
A replacement is written beside the version it replaces, so a stop loses nothing
and a table can be rebuilt from itself. Old versions stay until someone removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.catalog import table_path
from marquee.sources.files import finished_folders, matching_names

VERSION = "version-"


class TableNotFoundError(FileNotFoundError):
    """A table name that was never stored under the root."""


class TableStore:
    """Store and read named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        """The folder of all versions of a table."""
        return table_path(self.root, name)

    def current(self, name: str) -> str | None:
        """The folder of the newest finished version, if there is one."""
        done = finished_folders(self.spark, f"{self.path(name)}/{VERSION}*")
        return f"{self.path(name)}/{done[-1]}" if done else None

    def save(self, df: DataFrame, name: str) -> str:
        """Write ``df`` as the table ``name``; readers see it once it is complete."""
        there = matching_names(self.spark, f"{self.path(name)}/*")
        if foreign := [n for n in there if not n.startswith(VERSION)]:
            raise ValueError(f"{self.path(name)} holds {foreign[0]} and is not a stored table")
        number = 1 + int(there[-1].removeprefix(VERSION)) if there else 1
        path = f"{self.path(name)}/{VERSION}{number:08d}"
        df.write.parquet(path)
        return path

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows to the table ``name``, starting it if there is none.

        A stop can leave some of the rows, so callers leave out what the table already holds.
        """
        if current := self.current(name):
            df.write.mode("append").parquet(current)
        else:
            self.save(df, name)

    def load(self, name: str) -> DataFrame:
        """Read the table ``name``; :class:`TableNotFoundError` if it was never stored."""
        current = self.current(name)
        if current is None:
            raise TableNotFoundError(f"no table named {name!r} under {self.root}")
        return self.spark.read.parquet(current)

    def exists(self, name: str) -> bool:
        return self.current(name) is not None
