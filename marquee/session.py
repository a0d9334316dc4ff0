"""Where jobs keep intermediate and output tables when no folder is given.

Jobs that store tables need a folder every executor can reach. The cluster
names one in ``spark.checkpoint.dir``; a job without an explicit output folder
makes a fresh subfolder there, so runs never share or clobber each other.
"""

from __future__ import annotations

import gc
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

#: Folders of the tables that ``stored`` wrote and that are still in use.
_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach, "
            "or pass an output folder to the job"
        )
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run of a job under the shared folder."""
    return f"{shared_folder(spark)}/marquee-{purpose}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows once to a fresh shared folder and read them from there.

    The written table cuts the lineage: an executor lost later costs a reread, not the
    work before it.
    """
    folder = fresh_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    table = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    _folders[table] = folder
    return table


def drop_stored(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` wrote in this run, once nothing will read them again.

    Only the very DataFrame that ``stored`` returned names its folder; any other is left alone.
    """
    for table in tables:
        folder = _folders.pop(table, None)
        if folder:
            spark = table.sparkSession
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def free_shuffle_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    Spark deletes them once nothing refers to their plans, which it only notices when
    Python and the JVM collect garbage; a large step between two such moments would fill
    the disks.
    """
    for _ in range(2):  # the first round lets go of the JVM objects that Python held
        gc.collect()
        spark.sparkContext._jvm.System.gc()
