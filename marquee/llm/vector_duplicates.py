"""Near-duplicate embeddings by sorted projection passes.

Each pass draws random directions. Which side of each direction a vector lies on gives a
string of bits, and vectors are sorted by label and these strings. Similar vectors share long
prefixes, so most lie close together; every vector is compared exactly, in double precision,
with its neighbours in a window of bounded size. Pairs missed in one pass are met in another:
passes go on until a round of them finds no similar pair in separate groups.

Where far more vectors than a window holds are nearly similar, some similar pairs would never
meet. Passes therefore gather vectors up to twice the distance of similar ones into wide groups,
which such crowds join as a whole, and every wide group is then compared exactly: its vectors are
dealt into blocks, and each task compares two blocks. So links are found and counted whole, without
writing out the pairs of a group. Equal vectors count as one until the end.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.components import smallest_reachable
from marquee.session import drop_stored, stored

SIMILAR = 0.98
#: Passes in one round.
PASSES = 8
BITS = 62
#: Neighbours compared at once; windows overlap by half.
WINDOW = 512
#: Vectors in one block of a group, and those compared with a block at once.
BLOCK = 8192
TILE = 512


def unit(vector: np.ndarray | None) -> np.ndarray | None:
    """The vector at length 1 in double precision; None if it has no direction."""
    if vector is None:
        return None
    values = np.array([np.nan if v is None else v for v in vector], np.float64)
    size = np.abs(values).max(initial=0.0)
    if not 0 < size < np.inf:
        return None
    values /= size  # so that squares neither overflow nor vanish
    return values / np.sqrt(values @ values)


def directions(number: int, size: int) -> np.ndarray:
    return np.random.default_rng([number, size]).standard_normal((size, BITS))


def _valid(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        units = [unit(v) for v in batch["embedding"]]
        kept = [u is not None for u in units]
        units = [u for u in units if u is not None]
        yield pd.DataFrame(
            {
                "vec_id": batch["vec_id"][kept],
                "label": batch["label"][kept],
                "size": [len(u) for u in units],
                "vector": [u.tobytes() for u in units],
            }
        )


def _coded(passes: range):
    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = 1 << np.arange(BITS, dtype=np.int64)[::-1]
        for batch in batches:
            for size, rows in batch.groupby("size"):
                vectors = np.frombuffer(b"".join(rows["vector"]), np.float64).reshape(-1, size)
                for number in passes:
                    bits = vectors @ directions(number, size) > 0
                    yield rows.assign(number=number, code=bits @ weights)

    return code


def linked_roots(near: np.ndarray) -> np.ndarray:
    """For each vector the first one that it reaches, given which ones are linked directly."""
    roots = near.argmax(axis=1)
    while True:
        # the lowest root among a vector's links; then straight to that root's own
        lower = np.where(near, roots, len(roots)).min(axis=1)
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower


def linked_across(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of links between two blocks the first row that it reaches.

    Every row and column has a link.
    """
    tiles = [slice(i, i + TILE) for i in range(0, len(near), TILE)]
    rows = np.arange(len(near), dtype=np.int32)
    while True:
        columns = np.min([np.where(near[t], rows[t, None], len(near)).min(axis=0) for t in tiles], axis=0)
        lower = np.concatenate([np.where(near[t], columns, len(near)).min(axis=1) for t in tiles])
        lower = lower[lower]
        if (lower == rows).all():
            return rows, columns
        rows = lower


def _window_links(similar: float, wide: float):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            waiting = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            at = 0
            while len(waiting) - at > WINDOW:
                yield from _compare(waiting[at : at + WINDOW], similar, wide)
                at += WINDOW // 2
            waiting = waiting[at:]
        if waiting is not None:
            yield from _compare(waiting, similar, wide)

    return link


def _compare(rows: pd.DataFrame, similar: float, wide: float) -> Iterator[pd.DataFrame]:
    for (_, _, size), same in rows.groupby(["number", "label", "size"], sort=False):
        if len(same) > 1:
            vectors = np.frombuffer(b"".join(same["vector"]), np.float64).reshape(-1, size)
            cosines, ids = vectors @ vectors.T, same["vec_id"].to_numpy()
            np.fill_diagonal(cosines, 1.0)
            for close, least in ((True, similar), (False, wide)):
                roots = linked_roots(cosines >= least)
                moved = roots != np.arange(len(roots))
                if moved.any():
                    yield pd.DataFrame({"a": ids[moved], "b": ids[roots[moved]], "close": close})


def _block_links(similar: float):
    def link(group: pd.DataFrame) -> pd.DataFrame:
        """For two blocks of a group, or one: each vector's number of links and the first one reached."""
        low, high = group["low"].iloc[0], group["high"].iloc[0]
        a, b = group[group["block"] == low], group[group["block"] == high]
        x, y = (np.frombuffer(b"".join(g["vector"]), np.float64).reshape(len(g), -1) for g in (a, b))
        near = np.zeros((len(a), len(b)), bool)
        if len(a) and len(b):
            for i in range(0, len(a), TILE):
                near[i : i + TILE] = x[i : i + TILE] @ y.T >= similar
        if low == high:
            np.fill_diagonal(near, False)
        in_a, in_b = near.any(axis=1), near.any(axis=0)
        a, b, near = a[in_a], b[in_b], near[in_a][:, in_b]
        if not len(a):
            return pd.DataFrame({"vec_id": [], "n_links": [], "reached": []})
        rows, columns = linked_across(near)
        copies, ids = (np.concatenate([g[c].to_numpy() for g in (a, b)]) for c in ("copies", "vec_id"))
        links = np.r_[near @ copies[len(a) :], copies[: len(a)] @ near]
        if low == high:  # both sides are the same vectors; the second only adds what it reaches
            links[len(a) :] = 0
        return pd.DataFrame({"vec_id": ids, "n_links": links, "reached": ids[np.r_[rows, columns]]})

    return link


def _wide_groups(vectors: DataFrame, similar: float, wide: float, passes: int) -> DataFrame:
    """node, component: groups that hold both vectors of each similar pair."""
    order = ["number", "label", "size", "code", "vec_id"]
    kinds = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes) + ", number int, code long"
    rounds, groups, first = [], None, 0
    while True:
        coded = vectors.mapInPandas(_coded(range(first, first + passes)), kinds)
        in_order = coded.repartitionByRange(*order).sortWithinPartitions(*order)
        found = stored(in_order.mapInPandas(_window_links(similar, wide), "a long, b long, close boolean"), "window-links")
        if groups is not None:
            of_a, of_b = (groups.select(F.col("node").alias(c), F.col("component").alias(f"of_{c}")) for c in "ab")
            apart = found.where("close").join(of_a, "a", "left").join(of_b, "b", "left")
            if apart.where("of_a is null or of_b is null or of_a <> of_b").isEmpty():
                drop_stored(found, *rounds)
                return groups
            drop_stored(groups)
        rounds.append(found)
        groups = stored(smallest_reachable(functools.reduce(DataFrame.unionByName, rounds)), "vector-groups")
        first += passes


def near_duplicate_vectors(embeddings: DataFrame, similar: float = SIMILAR, passes: int = PASSES) -> DataFrame:
    """vec_id, n_links, component_id and kept for every vector.

    Only vectors of equal, non-null label and equal length are compared. Vectors that are null,
    empty or zero, or hold nulls or non-finite values, link with nothing. Of several rows with one
    vec_id the greatest vector counts, and each row gets its result. Other columns are ignored.
    """
    rows = embeddings.select("vec_id", "label", "embedding")
    one = rows.where("label is not null and embedding is not null").groupBy("vec_id")
    one = one.agg(F.max(F.struct("label", "embedding")).alias("v")).select("vec_id", "v.*")
    kinds = f"vec_id long, label {dict(rows.dtypes)['label']}, size int, vector binary"
    valid = stored(one.mapInPandas(_valid, kinds), "unit-vectors")
    alike = ["label", "size", "vector"]
    vectors = stored(valid.groupBy(*alike).agg(F.min("vec_id").alias("vec_id"), F.count("vec_id").alias("copies")), "distinct-vectors")

    wide = 1 - 4 * (1 - similar)  # the cosine at twice the distance
    groups = _wide_groups(vectors.select("vec_id", *alike), similar, wide, passes)
    blocks = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = groups.join(blocks, "component").withColumnRenamed("node", "vec_id").join(vectors, "vec_id")
    members = members.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    dealt = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "vec_id", "vector", "copies", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    links = dealt.groupBy("component", "low", "high").applyInPandas(_block_links(similar), "vec_id long, n_links long, reached long")
    links = stored(links, "vector-links")
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    reached = smallest_reachable(links.select(F.col("vec_id").alias("a"), F.col("reached").alias("b")))

    found = vectors.join(counts, "vec_id", "left").join(reached.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    found = stored(
        found.select(
            *alike,
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component"),
        ),
        "linked-vectors",
    )
    drop_stored(groups, links, vectors)
    found = valid.join(found, alike).select("vec_id", "n_links", "component")
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
