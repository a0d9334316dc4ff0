"""Approximate nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Vectors are scaled by the greatest length and get one more component that brings each to length
1; queries are brought to length 1 themselves. Then the largest inner product belongs to the
smallest distance, and Gaussian (2-stable) projections cut into slots send close vectors to the
same or a neighbouring slot. A table's bucket is a combination of slots.

A neighbour at cosine s of a query whose projection is y has a projection spread as
N(s * y, 1 - s * s), so every bucket has a known chance of holding it. Queries visit buckets in
that order, in two rounds. The first visits the likeliest bucket of each table; the cosine of the
k-th best vector found there is a floor for all true neighbours. The second goes on from bucket
to bucket until a neighbour at that floor would be found with the wanted chance. So queries in
dense surroundings visit few buckets and isolated ones many, with no cap on either.

In a bucket, queries stream past blocks of its vectors and keep their best of each block, so
neither a common query nor a crowded bucket gathers pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import stored

TABLES = 3
#: The chance that a neighbour as far as the k-th found so far lies in a visited bucket.
WANTED = 0.98
#: Width of a slot; projections of vectors of length 1 have a standard deviation of at most 1.
SLOT = 1.0
#: Vectors that a bucket should hold on average, and those compared at once.
BUCKET_ROWS = 4096
BLOCK_ROWS = 4096
#: Slots within this many standard deviations are considered.
REACH = 5.0
#: The cosine taken for neighbours of a query that found too few vectors in the first round.
UNKNOWN = 0.0


def slot_functions(table: int, rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A table's projections and offsets; more of them the more rows there are."""
    number = round(math.log(max(rows / BUCKET_ROWS, 1), 4))
    rng = np.random.default_rng([table, size])
    # drawn one by one, so that a larger corpus adds functions to the same first ones
    drawn = [(rng.standard_normal(size + 1), rng.uniform(0, SLOT)) for _ in range(number)]
    return np.array([a for a, _ in drawn]).reshape(number, size + 1), np.array([b for _, b in drawn])


def combined(buckets: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The bucket numbers with one more function's slots."""
    return buckets * np.int64(6364136223846793005) + slots + np.int64(1442695040888963407)


def likely_buckets(projections: np.ndarray, offsets: np.ndarray, cosine: float, wanted: float) -> np.ndarray:
    """Buckets in the order of their chance to hold a neighbour, until the wanted chance is reached.

    Functions are added one at a time; combinations that the rest could do without are left out early.
    """
    buckets, chances = np.zeros(1, np.int64), np.ones(1)
    spread = math.sqrt(max(1 - cosine * cosine, 1e-6))
    spared = (1 - wanted) / max(len(offsets), 1)
    for projection, offset in zip(projections, offsets):
        centre = (cosine * projection + offset) / SLOT
        reach = REACH * spread / SLOT
        slots = np.arange(math.floor(centre - reach), math.floor(centre + reach) + 1)
        edges = (np.append(slots, slots[-1] + 1) - centre) * SLOT / spread
        below = np.array([0.5 * math.erfc(-e / math.sqrt(2)) for e in edges])
        chances = np.outer(chances, np.diff(below)).ravel()
        with np.errstate(over="ignore"):
            buckets = combined(np.repeat(buckets, len(slots)), np.tile(slots, len(buckets)))
        order = np.argsort(-chances, kind="stable")
        enough = np.searchsorted(np.cumsum(chances[order]), chances.sum() - spared) + 1
        buckets, chances = buckets[order[:enough]], chances[order[:enough]]
    return buckets


def _usable(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        vectors = [np.array([np.nan if x is None else x for x in v], np.float64) for v in batch["embedding"]]
        kept = [bool(len(v) and np.isfinite(v).all() and v.any()) for v in vectors]
        vectors = [v for v, keep in zip(vectors, kept) if keep]
        yield pd.DataFrame(
            {
                "vec_id": batch["vec_id"][kept],
                "size": [len(v) for v in vectors],
                "length": [math.hypot(*v) for v in vectors],
                "vector": [v.tobytes() for v in vectors],
            }
        )


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.float64).reshape(-1, size)


def _placed(tables: int):
    """One row per vector and table with the bucket that the vector lies in."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (size, rows, longest), same in batch.groupby(["size", "rows", "longest"]):
                scaled = _matrix(same["vector"], size) / longest
                last = np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))
                scaled = np.column_stack([scaled, last])
                for table in range(tables):
                    directions, offsets = slot_functions(table, rows, size)
                    buckets = np.zeros(len(same), np.int64)
                    with np.errstate(over="ignore"):
                        for a, b in zip(directions, offsets):
                            buckets = combined(buckets, np.floor((scaled @ a + b) / SLOT).astype(np.int64))
                    yield same[["vec_id", "size", "vector"]].assign(table=table, bucket=buckets)

    return place


def _visits(tables: int, wanted: float, first: bool):
    """One row per query and bucket that it visits: the likeliest of each table, or those after it."""
    in_table = 1 - (1 - wanted) ** (1 / tables)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                query = np.frombuffer(row.vector, np.float64) / row.length
                cosine = UNKNOWN if pd.isna(row.floor) else min(max(row.floor / row.length / row.longest, 0.0), 1.0)
                for table in range(tables):
                    directions, offsets = slot_functions(table, row.rows, row.size)
                    projections = directions[:, :-1] @ query
                    # the first bucket is the one the query lies in, which nothing else depends on
                    home = likely_buckets(projections, offsets, 1.0, 0.0)[:1]
                    buckets = home
                    if not first:
                        buckets = likely_buckets(projections, offsets, cosine, in_table)
                        buckets = buckets[buckets != home[0]]
                    out += [(row.vec_id, row.size, row.vector, row.floor, table, b) for b in buckets.tolist()]
            yield pd.DataFrame(out, columns=["vec_id", "size", "vector", "floor", "table", "bucket"])

    return visit


def _compared(k: int):
    """Each query's best vectors of each block; a block's vectors come before its queries."""

    def best(queries: pd.DataFrame, ids: np.ndarray, vectors: np.ndarray) -> Iterator[pd.DataFrame]:
        wanted = _matrix(queries["vector"], vectors.shape[1])
        scores = wanted @ vectors.T
        scores[queries["vec_id"].to_numpy()[:, None] == ids] = -np.inf
        least = queries["floor"].fillna(-np.inf).to_numpy()
        if len(ids) > k:
            least = np.maximum(least, np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k])
        # products of a whole matrix may differ in the last digits, so near ties stay in
        near = scores >= np.where(np.isfinite(least), least - 1e-9 * (1 + np.abs(least)), -np.finfo(float).max)[:, None]
        query, found = np.nonzero(near)
        exact = (wanted[query] * vectors[found]).sum(axis=1)
        order = np.lexsort((ids[found], -exact, query))
        query, found, exact = query[order], found[order], exact[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        first = place < k
        yield pd.DataFrame({"query_id": queries["vec_id"].to_numpy()[query[first]], "vec_id": ids[found[first]], "score": exact[first]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, parts, ids, vectors = None, [], None, None
        for batch in batches:
            for key, rows in batch.groupby(["table", "size", "bucket", "block"], sort=False):
                if key != current:
                    current, parts, ids = key, [], None
                members, queries = rows[~rows["asks"]], rows[rows["asks"]]
                if len(members):
                    parts.append(members)
                if len(queries) and parts:
                    if ids is None:
                        block = pd.concat(parts)
                        ids, vectors = block["vec_id"].to_numpy(), _matrix(block["vector"], key[1])
                    for at in range(0, len(queries), 1024):
                        yield from best(queries[at : at + 1024], ids, vectors)

    return compare


def _best_of(found: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of the k best; a pair met in several tables counts once."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k)
    return ranked.dropDuplicates(["query_id", "rank"])


def nearest_vectors(
    embeddings: DataFrame, every: int = 20, k: int = 20, tables: int = TABLES, wanted: float = WANTED
) -> DataFrame:
    """The k vectors of largest inner product found for each vec_id divisible by ``every``.

    Columns: query_id, rank (from 1), vec_id, score (the inner product in double precision); ties
    go to the smaller vec_id, and a vector isn't its own neighbour. Vectors that are null, empty or
    zero, or hold nulls or non-finite values, take no part, nor do rows without a vec_id; only
    vectors of equal size are compared. Of several rows with one vec_id the greatest vector counts.
    Other columns are ignored, and an empty table gives no rows.
    """
    one = embeddings.select("vec_id", "embedding").dropna().groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    vectors = stored(one.mapInPandas(_usable, "vec_id long, size int, length double, vector binary"), "vectors")
    # one row for each size that occurs
    sizes = vectors.groupBy("size").agg(F.max("length").alias("longest"), F.count(F.lit(1)).alias("rows"))
    vectors = vectors.join(sizes, "size")

    kinds = "vec_id long, size int, vector binary, table int, bucket long"
    bucket = ["table", "size", "bucket"]
    members = vectors.mapInPandas(_placed(tables), kinds)
    blocks = members.groupBy(*bucket).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    blocks = stored(blocks, "vector-buckets")
    dealt = members.join(blocks, bucket).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    dealt = dealt.select(*bucket, "block", "vec_id", "vector", F.lit(None).cast("double").alias("floor"), F.lit(False).alias("asks"))

    def ask(queries: DataFrame, first: bool) -> DataFrame:
        visits = queries.mapInPandas(_visits(tables, wanted, first), kinds + ", floor double").join(blocks, bucket)
        visits = visits.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        visits = visits.select(*bucket, "block", "vec_id", "vector", "floor", F.lit(True).alias("asks"))
        met = dealt.unionByName(visits).repartition(*bucket, "block").sortWithinPartitions(*bucket, "block", "asks")
        found = met.mapInPandas(_compared(k), "query_id long, vec_id long, score double")
        return stored(_best_of(found, k), "nearest-vectors")

    queries = vectors.where(F.col("vec_id") % every == 0)
    home = ask(queries.withColumn("floor", F.lit(None).cast("double")), True)
    floors = home.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
    further = ask(queries.join(floors, "vec_id", "left"), False)
    return _best_of(home.unionByName(further), k).select("query_id", "rank", "vec_id", "score")
