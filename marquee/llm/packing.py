"""Packing documents into fixed-length training sequences with little padding.

Only lengths matter for the plan. Documents longer than a sequence are cut at its
length; the pieces are counted by length. All combinations of up to three lengths that
exactly fill a sequence are enumerated, and non-negative least squares finds how often
to repeat each so that the lengths used match the counts. Repeats are rounded down to
what is there, and the residual lengths are packed greedily, largest first.

The plan is made from at most ``window`` counts whatever the corpus, and the pieces find
their places by their rank within their length.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.pieces import library_ids
from marquee.session import stored

#: Parts that the pieces of one length are ranked in, so that a common length is no single task.
RANK_PARTS = 256


def fill_combinations(window: int) -> np.ndarray:
    """All ways to fill the window with two or three lengths; a missing third is 0."""
    a, b = np.triu_indices(window // 2 + 1)
    c = window - a - b
    fits = (c >= b) & (b > 0)
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def repeat_counts(combinations: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative repeats x that bring the lengths used closest to the counts.

    Solves min |A x - counts| for x >= 0 by multiplicative updates, where A has a row per
    length and a column per combination. Each column has three entries, so A is never built.
    """
    size = len(counts)
    target = counts.astype(float)
    target[0] = 0.0  # no length: free to use

    def used(x: np.ndarray) -> np.ndarray:
        out = sum(np.bincount(combinations[:, k], x, size) for k in range(3))
        out[0] = 0.0
        return out

    def back(v: np.ndarray) -> np.ndarray:
        return v[combinations].sum(axis=1)

    wanted = back(target)
    x = np.where(target[combinations].min(axis=1, where=combinations > 0, initial=np.inf) > 0, 1.0, 0.0)
    for _ in range(rounds):
        x *= wanted / np.maximum(back(used(x)), 1e-9)
    return x


def plan_sequences(counts: np.ndarray, window: int) -> np.ndarray:
    """Where the pieces of each length go: rows (length, first_rank, times, sequence, offset).

    Piece number first_rank + i of the length, for i < times, lies at the offset of
    sequence + i.
    """
    left, taken, sequence = counts.astype(np.int64).copy(), np.zeros(window + 1, np.int64), 0
    slots: list[tuple[int, int, int, int, int]] = []

    def place(lengths: list[int], times: int) -> None:
        nonlocal sequence
        offset = 0
        for length in lengths:
            slots.append((length, int(taken[length]), times, sequence, offset))
            taken[length] += times
            left[length] -= times
            offset += length
        sequence += times

    if left[window]:
        place([window], int(left[window]))
    combinations = fill_combinations(window)
    repeats = repeat_counts(combinations, left)
    for k in np.argsort(-repeats, kind="stable"):
        if repeats[k] < 1:
            break
        lengths = [int(n) for n in combinations[k] if n]
        times = min(int(repeats[k]), *(int(left[n]) // m for n, m in Counter(lengths).items()))
        if times:
            place(lengths, times)
    while left.any():
        lengths, room, free = [], window, left.copy()
        while (fitting := np.flatnonzero(free[1 : room + 1])).size:
            lengths.append(int(fitting[-1]) + 1)
            free[lengths[-1]] -= 1
            room -= lengths[-1]
        place(lengths, min(int(left[n]) // m for n, m in Counter(lengths).items()))
    return np.array(sorted(slots), np.int64).reshape(-1, 5)


def pack_documents(
    docs: DataFrame,
    vocabulary: str = "word_bpe_49k.json",
    end_id: int = 1,
    window: int = 2048,
    with_ids: bool = False,
) -> DataFrame:
    """Place every token of every document in a sequence of at most ``window`` tokens.

    One row per piece: doc_id, start (the document's ids before it), length, ids_crc32,
    doc_tokens, sequence_id, offset, and ``ids`` if asked for. A null text counts as
    empty and still has its end id. Other columns are ignored. Sequences have gapless offsets
    from 0.
    """
    spark = docs.sparkSession

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, end, step = library_ids(vocabulary), array("I", [end_id]).tobytes(), 4 * window
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["doc_id"], coder.code_all(text or "" for text in batch["text"])):
                ids += end
                for at in range(0, len(ids), step):
                    piece = ids[at : at + step]
                    row = (doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                    rows.append((*row, piece) if with_ids else row)
            yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
    schema = ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n in names)
    pieces = stored(docs.select("doc_id", "text").mapInPandas(tokenize, schema), "packing-pieces")

    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_PARTS))
    parts = pieces.groupBy("length", part.alias("part")).count()
    before = Window.partitionBy("length").orderBy("part")
    parts = stored(parts.withColumn("before", F.sum("count").over(before) - F.col("count")), "packing-parts")
    counts = np.zeros(window + 1, np.int64)
    for row in parts.groupBy("length").agg(F.sum("count").alias("n")).collect():  # at most one row per length
        counts[row["length"]] = row["n"]
    slots = plan_sequences(counts, window)

    within = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    ranked = (
        pieces.withColumn("part", part)
        .withColumn("in_part", F.row_number().over(within) - 1)
        .join(parts.drop("count"), ["length", "part"])
        .select(*names, (F.col("before") + F.col("in_part")).alias("rank"))
    )

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = slots[:, 0] << 44 | slots[:, 1]
        for batch in batches:
            rank = batch.pop("rank").to_numpy()
            slot = slots[np.searchsorted(keys, batch["length"].to_numpy() << 44 | rank, "right") - 1]
            yield batch.assign(sequence_id=slot[:, 3] + rank - slot[:, 1], offset=slot[:, 4])

    return ranked.mapInPandas(place, schema + ", sequence_id long, offset long")
