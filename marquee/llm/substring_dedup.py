"""Removing repeated passages: every byte inside a 100-byte string that also starts earlier.

Sorting all suffixes of a large corpus would move every byte a hundred times. Here only
suffixes that can have an equal are sorted:

1. Each 100-byte string has an anchor, its 24-byte substring with the lowest hash. Equal
   strings have equal anchors. Neighbouring strings mostly share theirs, so a text has about
   one anchor for 39 bytes. Counting them shows which occur more than once.
2. The passages around shared anchors go, by anchor, to tasks that sort their suffixes
   (see ``suffix_sort``). Of equal strings, all but the first are repeats.
3. The repeats' byte ranges return to their documents.

Passages repeated within one batch of documents are settled there, so that one found in
a third of all documents reaches its task a few times only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marquee.llm.suffix_sort import repeats, suffix_words
from marquee.session import free_shuffle_files, stored

LENGTH = 100
ANCHOR = 24
#: Anchor places per string.
PLACES = LENGTH - ANCHOR + 1
#: String starts handled at once; their places fit the low bits of a sort key.
BLOCK = 1 << 19
PLACE_BITS = np.uint64((1 << 20) - 1)
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Marks the one row of a copied text.
COPY = -1
#: Passages sorted together.
SORTED_TOGETHER = 6000


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first start and last start of each run of strings with one anchor."""
    found = [_anchors(data[at : at + BLOCK + LENGTH - 1], at) for at in range(0, len(data) - LENGTH + 1, BLOCK)]
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(part) for part in zip(*found))


def _anchors(data: bytes, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = len(data)
    words = np.empty(n - 7, np.uint64)
    for shift in range(min(8, n - 7)):
        words[shift::8] = np.frombuffer(data, "<u8", (n - shift) // 8, shift)
    size = n - ANCHOR + 1
    hashes = words[:size] * MIX
    for part in range(8, ANCHOR, 8):
        hashes ^= hashes >> np.uint64(31)
        hashes += words[part : part + size]
        hashes *= MIX
    # the lowest hash of each string; the place in the low bits makes the leftmost win ties
    lowest = (hashes & ~PLACE_BITS) | np.arange(size, dtype=np.uint64)
    span = 1
    while 2 * span <= PLACES:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    if span < PLACES:
        lowest = np.minimum(lowest[: span - PLACES], lowest[PLACES - span :])
    first = np.flatnonzero(np.r_[True, lowest[1:] != lowest[:-1]])
    last = np.r_[first[1:], len(lowest)] - 1
    return hashes[(lowest[first] & PLACE_BITS).astype(np.int64)], first + at, last + at


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row per document and anchor; ``sure`` if the document alone shows that it is repeated.

    A copy of an earlier text in the batch gives one sure row without an anchor that counts.
    """
    for batch in batches:
        batch = batch.sort_values("doc_id", kind="stable")
        seen: set[bytes] = set()
        ids, parts, sure = [], [], []
        for doc, text in zip(batch["doc_id"], batch["text"]):
            data = (text or "").encode()
            if len(data) < LENGTH:
                continue
            key = hashlib.blake2b(data, digest_size=16).digest()
            if key in seen:
                hashes, times = np.array([doc], np.int64).view(np.uint64), np.array([COPY])
            else:
                hashes, times = np.unique(anchors(data)[0], return_counts=True)
            seen.add(key)
            ids.append(doc)
            parts.append(hashes)
            sure.append(np.where(times == COPY, COPY, times > 1))
        if ids:
            yield pd.DataFrame(
                {
                    "anchor": np.concatenate(parts).view(np.int64),
                    "doc_id": np.repeat(ids, [len(p) for p in parts]),
                    "sure": np.concatenate(sure),
                }
            )


def _passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Passages around shared anchors; those met before in the batch come without their text."""
    for batch in batches:
        batch = batch.sort_values("doc_id", kind="stable")
        seen: set[bytes] = set()
        rows: list[tuple] = []
        for doc, text, shared, copy in zip(batch["doc_id"], batch["text"], batch["shared"], batch["copy"]):
            data = text.encode()
            if copy:
                rows.append((doc, doc, 0, len(data) - LENGTH, None))
                continue
            hashes, first, last = anchors(data)
            chosen = np.isin(hashes.view(np.int64), shared)
            for anchor, a, b in zip(*(x[chosen].tolist() for x in (hashes.view(np.int64), first, last))):
                passage = data[a : b + LENGTH]
                key = hashlib.blake2b(passage, digest_size=12).digest()
                if key not in seen:
                    seen.add(key)
                    rows.append((anchor, doc, a, b, passage))
                elif rows and rows[-1][1] == doc and rows[-1][3] == a - 1 and rows[-1][4] is None:
                    rows[-1] = (doc, doc, rows[-1][2], b, None)
                else:  # settled, so it needs no other passage of its anchor and goes by document
                    rows.append((doc, doc, a, b, None))
            if len(rows) > 50_000:
                yield pd.DataFrame(rows, columns=["anchor", "doc_id", "first", "last", "passage"])
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=["anchor", "doc_id", "first", "last", "passage"])


def _repeated_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Byte ranges to remove; the passages come ordered by anchor, document and place."""
    waiting = None
    for batch in batches:
        known = batch["passage"].isna()
        if known.any():
            yield _ranges(batch["doc_id"][known], batch["first"][known], batch["last"][known])
        batch = batch[~known]
        for at in range(0, len(batch), SORTED_TOGETHER):
            part = batch[at : at + SORTED_TOGETHER]
            waiting = part if waiting is None else pd.concat([waiting, part])
            ranges, sources = _sort_passages(waiting)
            yield ranges
            # passages of the last anchor that hold a string for the first time can have equals to come
            waiting = waiting[sources & (waiting["anchor"] == waiting["anchor"].iloc[-1])]


def _ranges(doc: pd.Series, first: np.ndarray, last: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"doc_id": doc, "from_byte": first, "to_byte": last + LENGTH})


def _sort_passages(passages: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """Ranges of repeated strings, and which passages hold a string that none before has."""
    data = np.frombuffer(b"".join(passages["passage"]), np.uint8)
    sizes = passages["passage"].map(len).to_numpy()
    strings = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(passages)), strings)
    inside = np.arange(len(owner)) - np.repeat(strings.cumsum() - strings, strings)
    repeated = repeats(suffix_words(data, (sizes.cumsum() - sizes)[owner] + inside, LENGTH))
    sources = np.bincount(owner[~repeated], minlength=len(passages)) > 0
    # runs of repeated starts within a passage
    edge = np.diff(np.r_[False, repeated, False].astype(np.int8))
    change = np.r_[False, owner[1:] != owner[:-1], False]
    starts = np.flatnonzero((edge == 1) | change & np.r_[repeated, False])
    ends = np.flatnonzero((edge == -1) | change & np.r_[False, repeated]) - 1
    whose = owner[starts]
    begin = passages["first"].to_numpy()[whose]
    return _ranges(passages["doc_id"].to_numpy()[whose], begin + inside[starts], begin + inside[ends]), sources


def _shared_anchors(docs: DataFrame) -> DataFrame:
    """doc_id, shared (anchors that occur elsewhere or again), copy (all of the text does)."""
    rows = docs.mapInPandas(_anchor_rows, "anchor long, doc_id long, sure int")
    found_in = F.count(F.lit(1)).over(Window.partitionBy("anchor"))
    shared = rows.withColumn("found_in", found_in).where("found_in > 1 or sure <> 0").groupBy("doc_id")
    shared = shared.agg(F.collect_list("anchor").alias("shared"), (F.min("sure") == COPY).alias("copy"))
    return stored(shared, "shared-anchors")


def _sorted_passages(docs: DataFrame, shared: DataFrame) -> DataFrame:
    passages = docs.join(shared, "doc_id").mapInPandas(
        _passages, "anchor long, doc_id long, first long, last long, passage binary"
    )
    ranges = (
        passages.repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "first")
        .mapInPandas(_repeated_ranges, "doc_id long, from_byte long, to_byte long")
    )
    ranges = ranges.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("from_byte", "to_byte"))).alias("ranges"))
    return stored(ranges, "repeated-ranges")


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """doc_id, ranges: the byte ranges [from_byte, to_byte) of repeated strings, ascending."""
    shared = _shared_anchors(docs)
    free_shuffle_files(docs.sparkSession)
    ranges = _sorted_passages(docs, shared)
    free_shuffle_files(docs.sparkSession)
    return ranges


def cut(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    """The bytes outside the ranges, and the number of maximal removed runs."""
    edge = np.zeros(len(data) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, ends, -1)
    removed = edge.cumsum()[:-1] > 0
    spans = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum()) if len(data) else 0
    return np.frombuffer(data, np.uint8)[~removed].tobytes(), spans


def _with_ranges(docs: DataFrame) -> DataFrame:
    ranges = repeated_ranges(docs.select("doc_id", "text"))
    starts, ends = F.col("ranges.from_byte").alias("starts"), F.col("ranges.to_byte").alias("ends")
    return docs.join(ranges, "doc_id", "left").select(docs["*"], starts, ends)


def _cut_row(text: str | None, starts: np.ndarray | None, ends: np.ndarray | None) -> tuple[bytes, bytes, int]:
    data = (text or "").encode()
    return (data, *((data, 0) if starts is None else cut(data, starts, ends)))


def removal_digests(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of every document.

    Strings are judged on the input; "earlier" is a smaller doc_id, or an earlier start in one
    document. Null texts count as empty. doc_ids are taken as unique; other columns are ignored.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, starts, ends in zip(batch["doc_id"], batch["text"], batch["starts"], batch["ends"]):
                data, kept, spans = _cut_row(text, starts, ends)
                rows.append((doc, len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _with_ranges(docs.select("doc_id", "text")).mapInPandas(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut from their texts.

    Characters that a cut splits go too. A text without a repeat, null ones included, stays as
    it is.
    """

    @F.pandas_udf(StringType())
    def rest(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        rows = zip(texts, starts, ends)
        return pd.Series([t if a is None else cut(t.encode(), a, b)[0].decode("utf-8", "ignore") for t, a, b in rows])

    ranges = repeated_ranges(docs.select("doc_id", "text")).select(F.col("doc_id").alias("cut_doc"), "ranges")
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row"))
    joined = rows.join(ranges, F.col("doc_id") == F.col("cut_doc"), "left")
    text = rest("row.text", "ranges.from_byte", "ranges.to_byte")
    return joined.select("row", text.alias("kept")).select(
        *[F.col("kept").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    )
