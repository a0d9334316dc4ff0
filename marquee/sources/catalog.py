"""The raw catalogue tables and their column layouts.

The catalogue is three tab-separated tables (titles, ratings, people) read as
text, plus two feeds: rating updates and the raw lines of landed files. Each is
stored as ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column names of the three catalogue files, in file order.
TITLE_COLUMNS = (
    "tconst",
    "titleType",
    "primaryTitle",
    "originalTitle",
    "isAdult",
    "startYear",
    "endYear",
    "runtimeMinutes",
    "genres",
)
RATING_COLUMNS = ("tconst", "averageRating", "numVotes")
PEOPLE_COLUMNS = (
    "nconst",
    "primaryName",
    "birthYear",
    "deathYear",
    "primaryProfession",
    "knownForTitles",
)

CATALOG_COLUMNS = {
    "titles": TITLE_COLUMNS,
    "ratings": RATING_COLUMNS,
    "people": PEOPLE_COLUMNS,
}

RATING_UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("updateId", T.LongType()),
        T.StructField("tconst", T.StringType()),
        T.StructField("averageRating", T.DoubleType()),
        T.StructField("numVotes", T.LongType()),
        T.StructField("updatedAt", T.TimestampType()),
        T.StructField("receivedAt", T.TimestampType()),
        T.StructField("batchId", T.LongType()),
    ]
)

TSV_LINE_SCHEMA = T.StructType(
    [
        T.StructField("fileName", T.StringType()),
        T.StructField("lineNo", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def text_schema(columns: tuple[str, ...] | list[str]) -> T.StructType:
    """All-string schema, as the catalogue files are read."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


class CatalogTables:
    """The raw tables of one catalogue folder, read lazily.

    ``file_format`` is ``parquet`` (``<root>/<name>.parquet``) or ``tsv``: the
    three catalogue tables as tab-separated files with a header
    (``<root>/<name>.tsv``, a file or a folder of files), read as text. The
    feed tables are always Parquet.
    """

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        if file_format not in ("parquet", "tsv"):
            raise ValueError(f"unknown catalogue format {file_format!r}")
        self.spark = spark
        self.root = root
        self.file_format = file_format

    def _is_tsv(self, name: str) -> bool:
        return self.file_format == "tsv" and name in CATALOG_COLUMNS

    def _tsv_path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.tsv"

    def read(self, name: str) -> DataFrame:
        if self._is_tsv(name):
            from marquee.sources.tsv import read_tsv

            return read_tsv(self.spark, self._tsv_path(name), CATALOG_COLUMNS[name])
        return read_table(self.spark, self.root, name)

    def files(self, name: str) -> DataFrame:
        """The table's files as Spark finds them, for their ``_metadata``."""
        return self.spark.read.text(self._tsv_path(name)) if self._is_tsv(name) else self.read(name)

    @property
    def titles(self) -> DataFrame:
        return self.read("titles")

    @property
    def ratings(self) -> DataFrame:
        return self.read("ratings")

    @property
    def people(self) -> DataFrame:
        return self.read("people")

    @property
    def rating_updates(self) -> DataFrame:
        return self.read("rating_updates")

    @property
    def tsv_lines(self) -> DataFrame:
        return self.read("tsv_lines")
