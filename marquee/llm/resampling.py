"""Drawing documents that resemble a target collection, by importance resampling.

Both collections are reduced to counts of hashed word n-grams (one to three words). A
document's importance weight is the sum of its n-grams' log ratios between the two, and
Gumbel noise on top turns "take the highest" into a draw without replacement.

Corpora repeat themselves line by line: licences, menus, signatures. So the work is done for
distinct lines: texts are cut at line feeds, which never lie inside a word, the n-grams of each
distinct line are hashed once, and its counts and weight are multiplied by its occurrences.
Only n-grams that run across a line's end are hashed for each document.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.plain_words import plain_lines, plain_words
from marquee.session import stored

BUCKETS = 10_000
#: Percent of the eligible documents that are drawn, and the words that make one eligible.
DRAWN_PERCENT = 5
LEAST_WORDS = 20
SEED = 42
LINE = ["line_hash", "line_check"]


def hashed_ngrams(words: list[bytes]) -> list[int]:
    """CRC-32 of all runs of one to three words, each continued from the run a word shorter."""
    following = [b" " + w for w in words[1:]]
    one = list(map(crc32, words))
    two = list(map(crc32, following, one))
    return one + two + list(map(crc32, following[1:], two))


def hashed_across(lines: list[list[bytes]]) -> list[int]:
    """CRC-32 of all runs of two or three words that lie in more than one line."""
    lines = [line for line in lines if line]
    words = [w for line in lines for w in line]
    starts = np.cumsum([len(line) for line in lines[:-1]], dtype=int).tolist()
    pairs = [crc32(words[at - 1] + b" " + words[at]) for at in starts]
    triples = {first for at in starts for first in (at - 2, at - 1) if 0 <= first <= len(words) - 3}
    return pairs + [crc32(b" ".join(words[at : at + 3])) for at in triples]


def _bucket_lists(hashes: array, ends: list[int]) -> pa.ListArray:
    buckets = (np.frombuffer(hashes, np.uint32) % BUCKETS).astype(np.int16) if hashes else np.array([], np.int16)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(buckets))


def _texts(batch: pa.RecordBatch, name: str) -> list[bytes]:
    return [text or b"" for text in batch.column(name).cast(pa.binary()).to_pylist()]


def _line_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, ends = array("I"), [0]
        for line in _texts(batch, "line"):
            hashes.extend(hashed_ngrams(plain_words(line)))
            ends.append(len(hashes))
        kept = [batch.column(c) for c in (*LINE, "times")]
        yield pa.RecordBatch.from_arrays([*kept, _bucket_lists(hashes, ends)], [*LINE, "times", "buckets"])


def _across_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, ends, sizes = array("I"), [0], []
        for text in _texts(batch, "text"):
            lines = plain_lines(text)
            sizes.append(sum(map(len, lines)))
            hashes.extend(hashed_across(lines))
            ends.append(len(hashes))
        columns = [batch.column("doc_id"), batch.column("lines"), pa.array(sizes, pa.int64()), _bucket_lists(hashes, ends)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lines", "n_words", "buckets"])


def _line_key(line: Column) -> list[Column]:
    """Two independent 64-bit hashes, which together stand for the line."""
    return [F.xxhash64(line).alias(LINE[0]), F.xxhash64(F.lit(1), line).alias(LINE[1])]


def distinct_lines(texts: DataFrame) -> DataFrame:
    """line_hash, line_check, times and buckets (of its n-grams) of each distinct line, stored."""
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).where("line != ''")
    counted = lines.groupBy("line").agg(F.count(F.lit(1)).alias("times")).select(*_line_key(F.col("line")), "line", "times")
    kinds = "line_hash long, line_check long, times long, buckets array<short>"
    return stored(counted.mapInArrow(_line_ngrams, kinds), "line-ngrams")


def texts_by_line(texts: DataFrame) -> DataFrame:
    """row, doc_id, n_words, its lines' hashes and the buckets of n-grams across lines, stored."""
    hashes = F.transform(F.filter(F.split("text", "\n"), lambda line: line != ""), lambda line: F.struct(*_line_key(line)))
    kinds = f"doc_id {dict(texts.dtypes)['doc_id']}, lines array<struct<line_hash: long, line_check: long>>, n_words long, buckets array<short>"
    rows = texts.select("doc_id", "text", hashes.alias("lines")).mapInArrow(_across_lines, kinds)
    return stored(rows.withColumn("row", F.monotonically_increasing_id()), "texts-by-line")


def bucket_counts(lines: DataFrame, across: DataFrame) -> np.ndarray:
    """How many n-grams fall in each bucket: BUCKETS numbers, whatever the size of the corpus."""
    every = lines.select("times", F.explode("buckets").alias("bucket")).unionByName(
        across.select(F.lit(1).cast("long").alias("times"), F.explode("buckets").alias("bucket"))
    )
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, times in every.groupBy("bucket").agg(F.sum("times")).collect():
        counts[bucket] = times
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between the share of each bucket in the target and the source."""
    s_all, t_all = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array(
        [math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source.tolist(), target.tolist())]
    )


def with_weight(rows: DataFrame, gains: np.ndarray) -> DataFrame:
    """The rows with the sum of their buckets' gains in place of the buckets."""
    kept = [c for c in rows.columns if c != "buckets"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("buckets")
            so_far = np.concatenate([[0], np.cumsum(gains[lists.flatten().to_numpy(zero_copy_only=False)], dtype=np.int64)])
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(int)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(np.diff(so_far[ends]))], [*kept, "weight"])

    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes if name in kept)
    return rows.mapInArrow(weigh, f"{schema}, weight long")


def noise(seed: int) -> Column:
    """Thousandths of standard Gumbel noise that depends on the seed and doc_id only."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def ranks(scored: DataFrame, percent: int) -> DataFrame:
    """row and rank of the highest-scoring percent of rows, ties to the smaller doc_id.

    Rows are sorted over all tasks; a row's rank is its place in its part after all earlier parts.
    """
    order = [F.desc("score"), F.asc("doc_id")]
    in_order = scored.select("row", "doc_id", "score").repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(in_order.select("row", F.monotonically_increasing_id().alias("at")), "resampling-order")
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"))
    # one row per part of the sorted table
    earlier = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    sizes = sizes.select("part", earlier.alias("before"), F.sum("size").over(Window.partitionBy()).alias("all"))
    ranked = placed.select("row", part.alias("part"), place.alias("place")).join(sizes, "part")
    ranked = ranked.select("row", (F.col("before") + F.col("place") + 1).alias("rank"), "all")
    return ranked.where(F.col("rank") * 100 <= F.col("all") * percent).select("row", "rank")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED
) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of ``docs``; undrawn ones have no rank.

    ``target`` needs a column ``text``; other columns of both tables are ignored. Texts that are
    null, empty or without words have no n-grams and weight 0. Rows without a doc_id have no score
    and are never drawn. Repeated rows count and are ranked as often as they occur, in any order
    among themselves. An empty ``docs`` gives no rows; an empty target makes all n-grams of the
    corpus about equally unlikely, and drawing goes on.
    """
    texts = docs.select("doc_id", "text")
    lines, rows = distinct_lines(texts), texts_by_line(texts)
    wanted = target.select(F.lit(0).alias("doc_id"), "text")
    gains = bucket_gains(bucket_counts(lines, rows), bucket_counts(distinct_lines(wanted), texts_by_line(wanted)))

    weights = with_weight(lines.select(*LINE, "buckets"), gains)
    in_lines = rows.select("row", F.explode("lines").alias("line")).select("row", "line.*").join(weights, LINE)
    in_lines = in_lines.groupBy("row").agg(F.sum("weight").alias("in_lines"))
    across = with_weight(rows.select("row", "doc_id", "n_words", "buckets"), gains)
    n = F.col("n_words")
    weight = F.col("weight") + F.coalesce("in_lines", F.lit(0))
    scored = stored(
        across.join(in_lines, "row", "left").select(
            "row",
            "doc_id",
            "n_words",
            (n + F.greatest(n - 1, F.lit(0)) + F.greatest(n - 2, F.lit(0))).alias("n_features"),
            weight.alias("weight"),
            (weight + noise(seed)).alias("score"),
        ),
        "resampling-scores",
    )
    drawn = ranks(scored.where((n >= least_words) & F.col("score").isNotNull()), percent)
    return scored.join(drawn, "row", "left").select("doc_id", "n_features", "weight", "score", "rank")
