"""Token ids in binary files that can be read one document at a time.

A file is a plain Zstandard stream. Each document is an independent frame of its ids
(little-endian unsigned 32-bit). The last frame is a skippable one with a table of
all documents: id, compressed size, number of ids and CRC-32 of the ids. A reader takes
the table from the end of the file, seeks to the frames it wants and checks each one.

Spark's own text writer puts the files in place, with its commit protocol, so a task
that is lost or repeated leaves one whole file. It ends each record with a line feed;
every record closes with the header of a one-byte skippable frame, which that byte
fills, so decompressors pass over it.
"""

from __future__ import annotations

import io
import struct
import zlib
from array import array
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.pieces import library_ids
from marquee.session import fresh_folder, stored

SKIPPED = 0x184D2A5E
TABLE_END = b"docs"
ENTRY = np.dtype([("doc_id", "<i8"), ("packed", "<u4"), ("n_tokens", "<u4"), ("crc32", "<u4")])
#: Bytes of frames that one record gathers.
RECORD_BYTES = 1 << 18


def write_ids(docs: DataFrame, folder: str, vocabulary: str = "byte_bpe_50k.json", end_id: int = 2) -> None:
    """Encode every text, add the end id, and write files in ascending doc_id order."""

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, packer = library_ids(vocabulary), zstandard.ZstdCompressor(level=3)
        end = array("I", [end_id]).tobytes()
        entries, waiting, size = [], [], 0
        for batch in batches:
            for doc, ids in zip(batch["doc_id"], coder.code_all(text or "" for text in batch["text"])):
                ids += end
                frame = packer.compress(ids)
                entries.append((doc, len(frame), len(ids) // 4, zlib.crc32(ids)))
                waiting.append(frame)
                size += len(frame)
                if size >= RECORD_BYTES:
                    yield pd.DataFrame({"record": [b"".join(waiting) + struct.pack("<II", SKIPPED, 1)]})
                    waiting, size = [], 0
        if entries:
            if waiting:
                yield pd.DataFrame({"record": [b"".join(waiting) + struct.pack("<II", SKIPPED, 1)]})
            table = np.array(entries, ENTRY).tobytes() + struct.pack("<Q", len(entries)) + TABLE_END
            yield pd.DataFrame({"record": [struct.pack("<II", SKIPPED, len(table) + 1) + table]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(frames, "record binary").select(F.col("record").cast("string")).write.text(folder)


def read_table(file: BinaryIO) -> np.ndarray:
    """The table of a file's documents, with the place of each frame."""
    foot = 8 + len(TABLE_END) + 1
    file.seek(-foot, io.SEEK_END)
    count, end = struct.unpack("<Q4sx", file.read(foot))
    if end != TABLE_END:
        raise ValueError("not a token file: no table at its end")
    file.seek(-foot - count * ENTRY.itemsize, io.SEEK_END)
    return np.frombuffer(file.read(count * ENTRY.itemsize), ENTRY)


def read_documents(file: BinaryIO, wanted: Iterable[int] | None = None) -> Iterator[tuple[int, bytes]]:
    """(doc_id, ids) of the wanted documents, or of all; only their frames are decompressed."""
    table, unpacker = read_table(file), zstandard.ZstdDecompressor()
    chosen = None if wanted is None else set(wanted)
    at = record = 0
    for doc, packed, n_tokens, crc32 in table.tolist():
        if chosen is None or doc in chosen:
            file.seek(at)
            ids = unpacker.decompress(file.read(packed), max_output_size=4 * n_tokens)
            if zlib.crc32(ids) != crc32 or len(ids) != 4 * n_tokens:
                raise ValueError(f"ids of document {doc} are damaged")
            yield doc, ids
        at, record = at + packed, record + packed
        if record >= RECORD_BYTES:  # the record's closing frame
            at, record = at + 9, 0


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """file, place (order in the file), start (ids before it there), doc_id, ids of all documents in a folder's files."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows: list[tuple[int, int, int, bytes]] = []
                size = start = 0
                for place, (doc, ids) in enumerate(read_documents(io.BytesIO(content))):
                    rows.append((place, start, doc, ids))
                    start += len(ids) // 4
                    size += len(ids)
                    if size > RECORD_BYTES:
                        yield _rows(path, rows)
                        rows, size = [], 0
                if rows:
                    yield _rows(path, rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInPandas(read, "file string, place long, start long, doc_id long, ids binary")


def _rows(path: str, rows: list[tuple[int, int, int, bytes]]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["place", "start", "doc_id", "ids"])
    out.insert(0, "file", path)
    return out


def written_offsets(docs: DataFrame, vocabulary: str = "byte_bpe_50k.json", end_id: int = 2) -> DataFrame:
    """Write all documents' ids to files, read them back, and say where each document lies.

    Columns: doc_id, start (ids of all documents before it), n_tokens (with the end id),
    ids_crc32. A null text has only the end id; other columns are ignored. An empty table
    gives no rows.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "token-files")
    write_ids(docs, folder, vocabulary, end_id)

    n_tokens = (F.length("ids") / 4).cast("long")
    places = read_ids(spark, folder).select(
        "file", "doc_id", F.col("start").alias("start_in_file"), n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    rows = stored(places, "token-places")
    # one row per file: the files' order is that of their documents
    files = rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("in_file"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("in_file").over(before), F.lit(0)).alias("before_file"))
    return rows.join(files, "file").select(
        "doc_id", (F.col("before_file") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32"
    )
