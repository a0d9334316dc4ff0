"""Set-similarity join: pairs of word sets with Jaccard similarity above a threshold.

Finds every qualifying pair without comparing all pairs, and without letting sets
meet through a single word, since any fixed vocabulary has words that a growing
number of sets share:

* The sizes of two sets and the threshold fix how many words they must share, their
  overlap ``o``. Two different sets of few words can often not be similar at all:
  at 0.8 the smallest such sizes are 4 and 5. Other sets are left out at once.
* Words are ranked by how many distinct sets contain them, rarest first. If two sets
  share ``o`` words, they share ``l`` of the first ``|s| - o + l`` words of each in
  that order. So each set gives every choice of ``l`` of these words as a key, and
  sets meet only where such a key and both sizes agree.
* Every candidate is verified by its exact similarity.

``l`` is up to four, and less where long sets would give too many keys. Sizes above 15
are taken in bands, eight for every doubling, so that a long set has few partners.

Identical sets are merged before the join and expanded to their rows at the
end, so a name shared by many rows costs one set, not all its pairs. Tables
that are read more than once are written first.
"""

from __future__ import annotations

from math import ceil, comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.skew import DEFAULT_HOT_ROWS, salted_join
from marquee.session import drop_stored, stored

#: The most words in a key, and about how many keys a set gives for each band of partners.
KEY_WORDS = 4
KEYS_PER_BAND = 40
#: Rounding of products with the threshold must not lose a pair that just reaches it.
SLACK = 1e-9
#: More words than a set can have.
NO_SIZE = 2**31 - 1


def smallest_size(threshold: float) -> int:
    """The fewest words of a set that a different set can be similar to.

    Sets that share ``o`` words and differ have a similarity of at most ``o / (o + 1)``.
    """
    return max(1, ceil(threshold / (1 - threshold) - SLACK)) if threshold < 1 else NO_SIZE


def _band_width(size: Column) -> Column:
    """How many sizes the band of ``size`` holds: 1 up to 15, then an eighth of the power of two below it."""
    return F.greatest(F.lit(1), F.pow(F.lit(2), F.floor(F.log2(size)) - 3)).cast("int")


def _band(size: Column) -> Column:
    """The smallest size in the band of ``size``."""
    return (size - size % _band_width(size)).cast("int")


def _partners(size: Column, threshold: float) -> Column:
    """The bands of all sizes that a set similar to one of ``size`` words can have."""
    least = F.ceil(F.lit(threshold) * size - F.lit(SLACK)).cast("int")
    most = F.floor(size / F.lit(threshold) + F.lit(SLACK)).cast("int")
    return F.array_distinct(F.transform(F.sequence(least, most), _band))


def _choices(words: Column, length: int) -> Column:
    """Every choice of ``length`` of the words, in their order, as one hash each."""
    chosen = F.array(F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("key")))
    for _ in range(length):
        chosen = F.flatten(
            F.transform(
                chosen,
                lambda c: F.transform(
                    F.slice(words, c["end"] + 1, F.size(words)),
                    lambda word, i: F.struct((c["end"] + i + 1).alias("end"), F.xxhash64(c["key"], word).alias("key")),
                ),
            )
        )
    return F.transform(chosen, lambda c: c["key"])


def _keys(ranked: DataFrame, threshold: float) -> DataFrame:
    """Per set and band of partners, the keys by which it meets them.

    Returns ``set_key``, ``size``, the lower and upper band of the two, and ``key``.
    """
    size = F.col("size")
    pairs = ranked.withColumn("own", _band(size)).withColumn("other", F.explode(_partners(size, threshold)))
    pairs = pairs.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    top = F.col("high") + _band_width(F.col("high")) - 1
    needed = F.ceil(F.lit(threshold / (1 + threshold)) * (F.col("low") + F.col("high")) - F.lit(SLACK)).cast("int")
    # Of two different sets, at least one has a word more than they share.
    pairs = pairs.withColumn("needed", needed).withColumn("spare", top - needed).where(
        (F.col("spare") > 0) & (size >= F.col("needed"))
    )
    length = F.lit(1)
    for words in range(2, KEY_WORDS + 1):
        most_spare = max(d for d in range(KEYS_PER_BAND) if comb(d + words, words) <= KEYS_PER_BAND)
        length = F.when((F.col("spare") <= most_spare) & (F.col("needed") >= words), words).otherwise(length)
    pairs = pairs.withColumn("length", length)
    prefix = F.slice("ordered_words", 1, size - F.col("needed") + F.col("length"))
    keys = F.when(F.col("length") == 1, _choices(prefix, 1))
    for words in range(2, KEY_WORDS + 1):
        keys = keys.when(F.col("length") == words, _choices(prefix, words))
    return pairs.select("set_key", "size", "own", "low", "high", F.explode(keys).alias("key"))


def set_similarity_join(sets: DataFrame, threshold: float, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Pairs of distinct sets with Jaccard similarity at least ``threshold``.

    ``sets`` has ``set_key`` (unique) and ``words`` (a non-empty array of
    distinct strings). Returns ``key_a < key_b`` with their ``similarity``.
    """
    if not 0.0 < threshold <= 1.0:
        raise ValueError("threshold must be in (0, 1]")
    sets = stored(sets.where(F.size("words") >= smallest_size(threshold)), "word-sets")
    members = sets.select("set_key", F.explode("words").alias("word"))
    df_counts = members.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    ranked = (
        salted_join(members, df_counts, ["word"], hot_rows=hot_rows)
        .groupBy("set_key")
        .agg(F.array_sort(F.collect_list(F.struct("df", "word"))).alias("ordered"))
        .select(
            "set_key",
            F.size("ordered").alias("size"),
            F.transform("ordered", lambda s: s["word"]).alias("ordered_words"),
        )
    )
    keys = stored(_keys(ranked, threshold), "word-set-keys")
    meeting = ["low", "high", "key"]
    a = keys.where(F.col("own") == F.col("low")).select(*meeting, F.col("set_key").alias("key_a"), F.col("size").alias("size_a"))
    b = keys.where(F.col("own") == F.col("high")).select(*meeting, F.col("set_key").alias("key_b"), F.col("size").alias("size_b"))
    small, large = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    shared = F.when(small == large, small - 1).otherwise(small)  # at most, as the sets differ
    candidates = stored(
        a.join(b, meeting)
        .where((F.col("key_a") != F.col("key_b")) & (shared >= F.lit(threshold) * (small + large - shared) - F.lit(SLACK)))
        .select(F.least("key_a", "key_b").alias("key_a"), F.greatest("key_a", "key_b").alias("key_b"))
        .distinct(),
        "word-set-candidates",
    )
    drop_stored(keys)
    wa = sets.select(F.col("set_key").alias("key_a"), F.col("words").alias("wa"))
    wb = sets.select(F.col("set_key").alias("key_b"), F.col("words").alias("wb"))
    inter = F.size(F.array_intersect("wa", "wb"))
    union = F.size(F.array_union("wa", "wb"))
    with_a = stored(salted_join(candidates, wa, ["key_a"], hot_rows=hot_rows), "word-set-candidates")
    pairs = stored(
        salted_join(with_a, wb, ["key_b"], hot_rows=hot_rows)
        .select("key_a", "key_b", (inter.cast("double") / union.cast("double")).alias("similarity"))
        .where(F.col("similarity") >= F.lit(threshold) - F.lit(1e-12)),
        "similar-word-sets",
    )
    drop_stored(sets, candidates, with_a)
    return pairs


def similar_rows(
    rows: DataFrame, id_col: str, words_col: str, threshold: float, hot_rows: int = DEFAULT_HOT_ROWS
) -> DataFrame:
    """Pairs of rows whose word sets differ and have Jaccard similarity >= ``threshold``.

    Returns ``<id>_a < <id>_b`` with ``similarity``. Rows with empty sets are
    skipped. Joins on a word or a set shared by more than ``hot_rows`` rows
    are split across tasks.
    """
    keyed = rows.select(
        F.col(id_col).alias("id"), F.array_sort(F.array_distinct(words_col)).alias("words")
    ).where(F.size("words") >= smallest_size(threshold)).withColumn("set_key", F.concat_ws(" ", "words"))
    keyed = stored(keyed, "named-rows")
    sets = keyed.select("set_key", "words").dropDuplicates(["set_key"])
    pairs = set_similarity_join(sets, threshold, hot_rows)
    ids_a = keyed.select(F.col("set_key").alias("key_a"), F.col("id").alias("ia"))
    ids_b = keyed.select(F.col("set_key").alias("key_b"), F.col("id").alias("ib"))
    with_a = stored(salted_join(ids_a, pairs, ["key_a"], hot_rows=hot_rows), "similar-rows")
    expanded = salted_join(with_a, ids_b, ["key_b"], hot_rows=hot_rows)
    return expanded.select(
        F.least("ia", "ib").alias(f"{id_col}_a"),
        F.greatest("ia", "ib").alias(f"{id_col}_b"),
        "similarity",
    ).where(F.col(f"{id_col}_a") != F.col(f"{id_col}_b")).distinct()
