"""Structured Streaming jobs over the rating feed and the landing area.

Each job keeps its progress in a checkpoint folder under its output folder, so a
stopped job started again with the same output folder continues where it left
off. Micro-batch outputs are written to a partition named after the batch id
with overwrite: a batch replayed after a failure rewrites the same partition,
so nothing is lost or applied twice.

* :func:`start_latest_ratings` keeps each title's latest valid rating. Spark's
  state store holds one row per title; each batch writes only the titles whose
  latest value changed, and every few batches a snapshot folds all changes so
  far into a new folder. :func:`current_ratings` reads the newest snapshot and
  the changes after it. Nothing is deleted, so a stop at any point loses
  nothing.
* :func:`start_hourly_counts` counts distinct valid updates per event hour and
  title, however late they arrive unless a watermark limit is given, and folds
  its changes into snapshots the same way.
* :func:`start_landing_ingest` validates and loads landed files batch by batch
  with the same rules and ledger as the batch load.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.plans.feed import is_valid
from marquee.plans.landing import ledger_summary, load_landed_lines
from marquee.sources.catalog import RATING_UPDATE_SCHEMA, TSV_LINE_SCHEMA
from marquee.sources.files import file_system, finished_folders

CHANGES = "changes"
SNAPSHOTS = "snapshots"
CHECKPOINT = "_checkpoint"


def read_table_stream(spark: SparkSession, folder: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream table ``<name>.parquet`` in ``folder``: one file, or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    table = f"{folder.rstrip('/')}/{name}.parquet"
    files, path = file_system(spark, table)
    if files.getFileStatus(path).isDirectory():
        return reader.parquet(table)
    # a stream reads folders, so a single file is picked out of its own by its exact name
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def newest_snapshot(spark: SparkSession, out_root: str, before: int | None = None) -> int | None:
    """The last batch folded into a finished snapshot, among those older than ``before``.

    A write that stopped halfway has no success marker and doesn't count.
    """
    folders = finished_folders(spark, f"{out_root.rstrip('/')}/{SNAPSHOTS}/upto=*")
    done = [int(name.removeprefix("upto=")) for name in folders]
    return max((upto for upto in done if before is None or upto < before), default=None)


def _epoch_path(out_root: str, epoch: int) -> str:
    return f"{out_root.rstrip('/')}/{CHANGES}/epoch={epoch:012d}"


def start_job(query_df: DataFrame, out_root: str, handler, mode: str, trigger_once: bool) -> StreamingQuery:
    writer = (
        query_df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{out_root.rstrip('/')}/{CHECKPOINT}")
        .foreachBatch(handler)
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def start_latest_ratings(
    updates: DataFrame, out_root: str, trigger_once: bool = True, snapshot_every: int = 10
) -> StreamingQuery:
    """Keep each title's latest valid update (greatest updatedAt, then updateId).

    The maximum is order-independent, so late, repeated and out-of-order
    deliveries give the same final table as one batch over everything. Every
    ``snapshot_every`` batches the table is folded into a snapshot.
    """
    spark = updates.sparkSession
    latest = (
        updates.where(is_valid())
        .groupBy("tconst")
        .agg(
            F.max(
                F.struct(
                    F.col("updatedAt").alias("updated_at"),
                    F.col("updateId").alias("update_id"),
                    F.col("averageRating").alias("average_rating"),
                    F.col("numVotes").alias("num_votes"),
                )
            ).alias("u")
        )
    )

    writer = change_writer(spark, out_root, ["tconst"], _rating_value, snapshot_every)
    return start_job(latest, out_root, writer, "update", trigger_once)


def change_writer(
    spark: SparkSession, out_root: str, keys: list[str], value: Callable[[], Column], snapshot_every: int
) -> Callable[[DataFrame, int], None]:
    """Writes each micro-batch's changes to its own folder and folds them every few batches."""

    def write_changes(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(_epoch_path(out_root, epoch))
        if snapshot_every and epoch % snapshot_every == snapshot_every - 1:
            fold_into_snapshot(spark, out_root, keys, value, epoch)

    return write_changes


def folded(
    spark: SparkSession,
    out_root: str,
    keys: list[str],
    value: Callable[[], Column],
    upto: int | None = None,
) -> DataFrame:
    """Per key, the greatest ``value()`` over the newest finished snapshot and later changes.

    A new snapshot (``upto`` given) builds on older ones only, never on what an earlier try
    at the same batch left.

    ``value()`` builds a comparable column from a change row (its batch id is
    the ``epoch`` column); snapshots store it as ``v``.
    """
    root = out_root.rstrip("/")
    newest = newest_snapshot(spark, out_root, before=upto)
    changes = spark.read.parquet(f"{root}/{CHANGES}")
    if upto is not None:
        changes = changes.where(F.col("epoch") <= upto)
    if newest is not None:
        changes = changes.where(F.col("epoch") > newest)
    parts = changes.select(*keys, value().alias("v"))
    if newest is not None:
        parts = parts.unionByName(spark.read.parquet(f"{root}/{SNAPSHOTS}/upto={newest:012d}").select(*keys, "v"))
    return parts.groupBy(*keys).agg(F.max("v").alias("v"))


def fold_into_snapshot(spark: SparkSession, out_root: str, keys: list[str], value: Callable[[], Column], epoch: int) -> None:
    """Fold everything up to batch ``epoch`` into a new snapshot folder."""
    rows = folded(spark, out_root, keys, value, upto=epoch)
    rows.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/{SNAPSHOTS}/upto={epoch:012d}")


def _rating_value() -> Column:
    return F.col("u")


def current_ratings(spark: SparkSession, out_root: str) -> DataFrame:
    """The current-ratings table: per title, its newest value."""
    return folded(spark, out_root, ["tconst"], _rating_value).select(
        "tconst",
        F.col("v.average_rating").alias("average_rating"),
        F.col("v.num_votes").alias("num_votes"),
        F.col("v.updated_at").alias("updated_at"),
        F.col("v.update_id").alias("update_id"),
    )


def start_hourly_counts(
    updates: DataFrame,
    out_root: str,
    trigger_once: bool = True,
    late_limit: str | None = None,
    snapshot_every: int = 10,
) -> StreamingQuery:
    """Distinct valid updates and the top vote count per UTC event hour and title.

    Redeliveries are dropped first, by ids spread over all tasks, so the state of
    an hour and title is two numbers even for a title with much of the feed. With no
    ``late_limit`` every update counts however late it arrives, and the state
    keeps every id and hour. With a limit such as ``"3 days"``, an event-time
    watermark lets Spark drop the state of ids and hours older than the limit, and
    updates arriving later than that are not counted. Every ``snapshot_every``
    batches the counts are folded into a snapshot.
    """
    spark = updates.sparkSession
    valid = updates.where(is_valid())
    if late_limit:
        valid = valid.withWatermark("updatedAt", late_limit)
    counts = (
        valid.dropDuplicates(["updateId", "updatedAt"])
        .groupBy(F.window("updatedAt", "1 hour").alias("w"), "tconst")
        .agg(F.count(F.lit(1)).alias("update_count"), F.max("numVotes").alias("max_votes"))
        .select(F.col("w.start").alias("window_start"), "tconst", "update_count", "max_votes")
    )

    writer = change_writer(spark, out_root, HOURLY_KEYS, _count_value, snapshot_every)
    return start_job(counts, out_root, writer, "update", trigger_once)


HOURLY_KEYS = ["window_start", "tconst"]


def _count_value() -> Column:
    """The counts of a change row, ordered by the batch that wrote them."""
    return F.struct("epoch", "update_count", "max_votes")


def current_hourly_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Per (hour, title), the counts from the latest batch that changed them.

    The batch id comes from each change's ``epoch=`` partition folder.
    """
    return folded(spark, out_root, HOURLY_KEYS, _count_value).select(
        *HOURLY_KEYS, F.col("v.update_count").alias("update_count"), F.col("v.max_votes").alias("max_votes")
    )


def start_landing_ingest(lines: DataFrame, out_root: str, trigger_once: bool = True) -> StreamingQuery:
    """Validate and load landed files as they arrive; each file must arrive whole."""
    spark = lines.sparkSession
    data_root = f"{out_root.rstrip('/')}/data"

    def load(batch: DataFrame, epoch: int) -> None:
        load_landed_lines(spark, batch, data_root, load_id=f"epoch-{epoch:012d}")

    return start_job(lines, out_root, load, "append", trigger_once)


def landing_summary(spark: SparkSession, out_root: str) -> DataFrame:
    """Every file loaded by the landing stream, with its summary."""
    return ledger_summary(spark, f"{out_root.rstrip('/')}/data")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_latest_ratings(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Stream the feed table of ``folder`` through the latest-ratings job and return the table."""
    run_to_end(start_latest_ratings(read_table_stream(spark, folder, "rating_updates", RATING_UPDATE_SCHEMA), out_root))
    return current_ratings(spark, out_root)


def stream_hourly_counts(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Stream the feed table of ``folder`` through the hourly-count job and return the counts."""
    run_to_end(start_hourly_counts(read_table_stream(spark, folder, "rating_updates", RATING_UPDATE_SCHEMA), out_root))
    return current_hourly_counts(spark, out_root)


def stream_landing_ingest(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Stream the landed lines of ``folder`` through the landing load and return the ledger."""
    run_to_end(start_landing_ingest(read_table_stream(spark, folder, "tsv_lines", TSV_LINE_SCHEMA), out_root))
    return landing_summary(spark, out_root)
