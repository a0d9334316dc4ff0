"""Near-duplicate documents: a Jaccard join on word 5-grams that misses no link.

Two documents are linked when their shingle sets have a Jaccard similarity of at least 0.75.
Linked documents miss few of each other's shingles, so they must share some among the
first ones of any common order (a prefix). The join works on prefixes in two steps:

1. Shingles are ordered by hash. A prefix is extended so that linked documents share at
   least ``sure_overlap`` shingles in it. Counting the prefix shingles shows which any other
   document has; a document with fewer shared ones has no partner and leaves.
2. Of the others, all shingles are counted and ordered by how many documents have them, rarest
   first, and a prefix of the shared ones is indexed. Rare shingles are index keys alone. Of frequent ones, combinations of two
   are keys. The prefix is longer by the number of classes that combinations come from, so
   that two linked documents without a common rare shingle share two of one class.

Within an index key all documents first meet a few of them; only documents still apart after
that meet each other. Before two whole texts are compared, the parities of their sets are:
each shingle flips one of 1,024 bits, so sets that differ in d shingles differ in at most d bits,
and similar ones differ in at most a seventh of their shingles. This leaves out no similar pair.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from marquee.llm.shingles import shingle_set
from marquee.operators.components import smallest_reachable
from marquee.session import free_shuffle_files, stored

#: Similarity in hundredths.
SIMILAR = 75
#: Documents that a frequent shingle has at least.
FREQUENT = 32
#: Documents of a key that all others of the key meet first.
MET_FIRST = 24
#: Words of 64 bits in a set's parities.
PARITY_WORDS = 16
#: Shingles with at least this share of all are known before the count, so that none is a task of its own.
HOT_SHARE = 1e-5
PAIR_MIX = np.uint64(0xC2B2AE3D27D4EB4F)


def smallest_partner(n: int) -> int:
    """Size of the smallest set that can be similar to one of size n."""
    return -(-SIMILAR * n // 100)


def sure_overlap(n: int) -> int:
    """Shingles that a set of size n shares with any similar one in the extended prefix."""
    return 1 + n // 5


def hash_prefix(shingles: np.ndarray) -> np.ndarray:
    n = len(shingles)
    return shingles[: n - smallest_partner(n) + sure_overlap(n)]


def size_class(n: int) -> int:
    """Sizes in one class differ by less than a tenth."""
    return int(12 * math.log(n))


def index_keys(shared: np.ndarray, found_in: np.ndarray, n: int) -> np.ndarray:
    """Index keys of a set of size n from its shared shingles, rarest first.

    Each class of partner sizes has its own keys, as larger partners must share more.
    """
    keys = [np.empty(0, np.uint64)]
    own, least = size_class(n), smallest_partner(n)
    for other in range(size_class(least), size_class(100 * n // SIMILAR) + 1):
        partner = max(least, int(math.exp(other / 12)))
        overlap = -(-SIMILAR * (n + partner) // (100 + SIMILAR))
        if len(shared) < overlap:
            break
        both = np.uint64(min(own, other) << 10 | max(own, other))
        classes = int(math.exp(min(own, other) / 12)) // 24
        prefix = min(len(shared), len(shared) - overlap + 1 + classes)
        rare = found_in[:prefix] < FREQUENT if classes else np.ones(prefix, bool)
        keys.append((shared[:prefix][rare] ^ both) * PAIR_MIX)
        often = shared[:prefix][~rare]
        if len(often) > 1:
            group = often % np.uint64(classes)
            often, group = often[np.argsort(group, kind="stable")], np.sort(group)
            for step in range(1, int(np.bincount(group.astype(np.int64)).max())):
                same = group[step:] == group[:-step]
                low, high = np.minimum(often[step:], often[:-step])[same], np.maximum(often[step:], often[:-step])[same]
                keys.append((low * PAIR_MIX ^ high) * PAIR_MIX + both)
    return np.unique(np.concatenate(keys))


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of the bits that shingles fall on, whether an odd number does."""
    bits = np.bincount((shingles % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def can_be_similar(a: str, b: str) -> Column:
    """False only for sets whose sizes or parities show that they aren't similar.

    The columns n_<a>, parity_<a>, n_<b> and parity_<b> describe them; a null parity says nothing.
    """
    n_a, n_b = F.col(f"n_{a}"), F.col(f"n_{b}")
    words = [F.bit_count(F.col(f"parity_{a}")[i].bitwiseXOR(F.col(f"parity_{b}")[i])) for i in range(PARITY_WORDS)]
    differ = functools.reduce(Column.__add__, words)
    sizes_fit = 100 * F.least(n_a, n_b) >= SIMILAR * F.greatest(n_a, n_b)
    return sizes_fit & F.coalesce((100 + SIMILAR) * differ <= (100 - SIMILAR) * (n_a + n_b), F.lit(True))


def digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _sets_and_hot(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row per document with the size, digest and parities of its set; rows for shingles common in a batch."""
    for batch in batches:
        sets = {}
        rows = []
        for doc, text in zip(batch["doc_id"], batch["text"]):
            shingles = shingle_set(text)
            key = digest(shingles)
            rows.append((doc, len(shingles), key, parities(shingles)))
            sets[key] = hash_prefix(shingles)
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "parity"]).assign(hot=None)
        shingles, counts = np.unique(np.concatenate(list(sets.values())), return_counts=True)
        hot = shingles[counts >= max(8, HOT_SHARE * counts.sum())].view(np.int64)
        yield pd.DataFrame({"doc_id": None, "n_shingles": None, "digest": None, "parity": None, "hot": hot})


def _shared_shingles(docs: DataFrame, hot: np.ndarray, whole: bool) -> DataFrame:
    """doc_id, shared, found_in: shingles that other documents have too, rarest first.

    Takes the whole sets or their prefixes by hash.
    """

    def rows_of(ids: list[int], parts: list[np.ndarray]) -> pd.DataFrame:
        shingle = np.concatenate(parts).view(np.int64)
        doc = np.repeat(np.array(ids, np.int64), [len(p) for p in parts])
        place = np.searchsorted(hot, shingle).clip(max=max(0, len(hot) - 1))
        is_hot = hot[place] == shingle if len(hot) else np.zeros(len(shingle), bool)
        return pd.DataFrame({"shingle": shingle, "doc_id": doc, "part": np.where(is_hot, 1 + doc % 1024, 0)})

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen, ids, parts, size = set(), [], [], 0
            for doc, text in zip(batch["doc_id"], batch["text"]):
                found = shingle_set(text)
                if len(found) and (key := (doc, digest(found))) not in seen:  # a repeated row adds nothing
                    seen.add(key)
                    ids.append(doc)
                    parts.append(found if whole else hash_prefix(found))
                    size += len(parts[-1])
                    if size > 400_000:
                        yield rows_of(ids, parts)
                        ids, parts, size = [], [], 0
            if parts:
                yield rows_of(ids, parts)

    rows = docs.select("doc_id", "text").mapInPandas(shingles, "shingle long, doc_id long, part long")
    found = F.count(F.lit(1)).over(Window.partitionBy("shingle", "part"))
    rows = rows.withColumn("found_in", F.when(F.col("part") > 0, F.lit(1 << 40)).otherwise(found))
    return rows.where("found_in > 1")


def _with_possible_partner(docs: DataFrame, sizes: DataFrame, hot: np.ndarray) -> DataFrame:
    """The rows of ``sizes`` that share enough prefix shingles with others, with their texts.

    ``docs`` holds the texts of exactly these documents, and maybe others without shingles.
    """
    shared = _shared_shingles(docs, hot, whole=False).groupBy("doc_id").count().join(sizes, "doc_id")
    least = 1 + F.floor(F.ceil(F.col("n_shingles") * SIMILAR / 100) / 5)  # sure_overlap of the smallest partner
    possible = stored(shared.where(F.col("count") >= least).drop("count"), "possible-partners")
    free_shuffle_files(docs.sparkSession)
    return stored(docs.join(possible, "doc_id"), "candidate-texts")


def _index(shared: DataFrame) -> DataFrame:
    """key, doc_id for documents with enough shared shingles."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = zip(batch["shared"], batch["found_in"], batch["n_shingles"])
            found = [index_keys(np.asarray(s, np.int64).view(np.uint64), np.asarray(f), int(n)) for s, f, n in rows]
            yield pd.DataFrame(
                {
                    "key": np.concatenate(found).view(np.int64) if found else np.empty(0, np.int64),
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(f) for f in found]),
                }
            )

    return shared.mapInPandas(keys, "key long, doc_id long")


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both > 0 and 100 * both >= SIMILAR * (len(a) + len(b) - both)


@F.pandas_udf(BooleanType())
def texts_similar(left: pd.Series, right: pd.Series) -> pd.Series:
    out, last, kept = [], None, np.empty(0, np.uint64)
    for a, b in zip(left, right):
        if b is not last and b != last:
            last, kept = b, shingle_set(b)
        out.append(similar(shingle_set(a), kept))
    return pd.Series(out, dtype=bool)


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole texts are similar."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return stored(pairs.where(texts_similar("text_a", "text_b")).select("a", "b"), "similar-pairs")


def _sides(rows: DataFrame) -> list[DataFrame]:
    """The same rows with their columns named for the first and the second of a pair."""
    names = {"component": "in", "n_shingles": "n", "parity": "parity"}
    return [
        rows.withColumnsRenamed({"doc_id": side} | {old: f"{new}_{side}" for old, new in names.items()})
        for side in ("a", "b")
    ]


def _first_pairs(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of each document with a few others of its keys."""
    drawn = F.struct(F.xxhash64("doc_id", F.pmod("key", F.lit(MET_FIRST))).alias("order"), F.col("doc_id").alias("b"))
    met = members.groupBy("key").agg(F.min(drawn)["b"].alias("b"))
    pairs = members.withColumnRenamed("doc_id", "a").join(met, "key").where("a <> b").select("a", "b").distinct()
    first, second = _sides(sets)
    return stored(pairs.join(first, "a").join(second, "b").where(can_be_similar("a", "b")).select("a", "b"), "candidates")


def _pairs_apart(members: DataFrame, sets: DataFrame, components: DataFrame) -> DataFrame:
    """All pairs that share a key, can be similar and are in different components.

    Most documents of a common key are in its largest component. They aren't compared with
    each other: the first of a pair is always in a smaller one. A document that shares so many
    keys with a component that it would meet its members over and over meets each of them once.
    """
    sizes = components.groupBy("component").count()
    size = F.struct(F.coalesce("count", F.lit(1)).alias("size"), F.coalesce("component", "doc_id").alias("component"))
    places = components.join(sizes, "component").withColumnRenamed("node", "doc_id")
    placed = members.join(places, "doc_id", "left").select("key", "doc_id", size.alias("component"))
    placed = stored(placed, "placed-keys")
    keys = placed.groupBy("key").agg(
        F.min("component").alias("least"), F.max("component").alias("largest"), F.count(F.lit(1)).alias("size")
    )
    placed = placed.join(keys.where("least < largest").drop("least"), "key")
    met = placed.where("component < largest").groupBy("doc_id", "largest").agg(F.sum("size").alias("met"))
    whole = stored(met.where("met > largest.size").select("doc_id", "largest", F.lit(True).alias("whole")), "met-components")

    first, second = _sides(placed.join(whole, ["doc_id", "largest"], "left").join(sets, "doc_id"))
    second = second.select("key", "b", "in_b", "n_b", "parity_b")
    fits = (F.col("in_a") < F.col("in_b")) & can_be_similar("a", "b") & (F.col("whole").isNull() | (F.col("in_b") < F.col("largest")))
    by_key = first.where("in_a < largest").join(second, "key").where(fits)
    first, second = _sides(sets)
    inside = second.join(places.select(F.col("doc_id").alias("b"), "component"), "b", "left")
    inside = inside.withColumn("component", F.coalesce("component", "b"))
    by_component = whole.select(F.col("doc_id").alias("a"), F.col("largest.component").alias("component")).join(first, "a")
    by_component = by_component.join(inside, "component").where(can_be_similar("a", "b"))
    return stored(by_key.select("a", "b").unionByName(by_component.select("a", "b")).distinct(), "candidates")


def _index_of(texts: DataFrame, hot: np.ndarray) -> DataFrame:
    """key, doc_id for the keys that several documents have."""
    ordered = F.sort_array(F.collect_list(F.struct("found_in", "shingle")))
    shared = _shared_shingles(texts, hot, whole=True).groupBy("doc_id").agg(ordered.alias("s"))
    shared = shared.select("doc_id", F.col("s.shingle").alias("shared"), F.col("s.found_in").alias("found_in"))
    index = stored(_index(shared.join(texts.select("doc_id", "n_shingles"), "doc_id")), "shingle-index")
    keys = index.groupBy("key").agg(F.min("doc_id").alias("x"), F.max("doc_id").alias("y")).where("x < y")
    return stored(index.join(keys.select("key"), "key", "left_semi"), "shared-keys")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id reachable over links.

    Null texts and texts without words have no shingles and no links. Rows that repeat a
    doc_id count as one document and give one row each. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    schema = "doc_id long, n_shingles long, digest binary, parity array<long>, hot long"
    found = stored(docs.mapInPandas(_sets_and_hot, schema), "shingle-sets")
    # a batch names at most 1 / HOT_SHARE shingles; those that few batches name are no danger
    hot = found.where("hot is not null").groupBy("hot").count().orderBy(F.desc("count"), "hot").limit(int(1 / HOT_SHARE))
    hot = np.sort(np.array([r["hot"] for r in hot.select("hot").collect()], np.int64))

    # copies are linked to the first document with their set, which stands for them from here on
    sets = found.where("n_shingles > 0").select("doc_id", "n_shingles", "digest", "parity")
    first = sets.groupBy("digest").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    placed = sets.join(first.select("digest", "b"), "digest", "left")
    links = stored(placed.select(F.col("doc_id").alias("a"), "b").where("a <> b"), "copies")
    one_text = F.min("digest") == F.max("digest")
    sets = placed.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"),
        F.when(one_text, F.first("parity")).alias("parity"),
        F.max(F.coalesce("b", "doc_id")).alias("stands_for"),
    )
    # stored, as the few ids then travel to the texts and not the texts to them
    stood_for = stored(sets.where("stands_for <> doc_id").select("doc_id"), "stood-for")
    sets = sets.where("stands_for = doc_id").drop("stands_for")
    docs = docs.join(stood_for, "doc_id", "left_anti")

    texts = _with_possible_partner(docs, sets, hot)
    free_shuffle_files(docs.sparkSession)
    members = _index_of(texts, hot)
    free_shuffle_files(docs.sparkSession)
    sets = texts.select("doc_id", "n_shingles", "parity").dropDuplicates(["doc_id"])

    near = _verified(_first_pairs(members, sets), texts)
    more = _verified(_pairs_apart(members, sets, smallest_reachable(near)), texts)
    components = smallest_reachable(links.unionByName(near).unionByName(more))
    rows = found.where("hot is null").select("doc_id", "n_shingles")
    return rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def keep_first(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: each group keeps its smallest doc_id."""
    groups = near_duplicates(docs)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
