"""Finding finished writes in a shared folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for a path, and the path as its own type."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Sorted last path parts of the files and folders that match a glob pattern."""
    files, path = file_system(spark, pattern)
    return sorted(found.getPath().getName() for found in files.globStatus(path) or [])


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Sorted names of matching folders whose write finished.

    Spark puts a success marker into a folder last, so a write that stopped halfway has none.
    """
    files, path = file_system(spark, f"{pattern}/_SUCCESS")
    return sorted(found.getPath().getParent().getName() for found in files.globStatus(path) or [])
