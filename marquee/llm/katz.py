"""A Katz backoff language model, counted over all training texts.

Every pair of adjacent words is counted. Frequent pairs keep their share of what follows their
first word; rare ones are discounted by Good-Turing. What the discounts free goes to the words
never seen there, in proportion to their own probability, with a weight for each history that
makes it sum to one. Single words are discounted alike, which leaves room for unknown words.

The counts are tables that grow with the corpus, and texts are joined to them. A pair's entry is
what it adds to backing off. Each word of a text (its end counts as the word before the first)
is a history once and a next word once, so backing off adds up over single words, and pairs
never seen need no entry. Tasks hold the entries of the most frequent words and pairs, so that
no common one gathers in one task. All others, and what texts look up, are dealt by ranges of
keys; they travel as sorted, compressed arrays, a fraction of the size and work of single rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.shingles import word_hashes
from marquee.session import drop_stored, free_shuffle_files, stored

#: Most frequent words, and pairs, whose entries every task holds; the others' are joined.
HELD = 1 << 18
#: Characters of training texts for each part that pairs, and the other entries, are dealt to.
PART_LENGTH = 1 << 24
#: Keys that a task sorts and packs together.
TOGETHER = 1 << 20
#: What is added up for each text.
SUMS = ("n_tokens", "n_known", "base", "gain")
#: Stands for a doc_id that is null.
NO_ID = -(1 << 63)
#: Counts above this are not discounted.
TRUSTED = 5
#: Stands for the end of a text; a line feed is in no word.
END = word_hashes([b"\n"]).view(np.int64)[0]


def tokens(text: str | None) -> np.ndarray:
    """Hashes of the words of a text, A-Z taken as lower case, and of its end."""
    return np.append(word_hashes((text or "").encode().lower().split()).view(np.int64), END)


def discounts(times_seen: dict[int, int]) -> np.ndarray:
    """Factor for each count up to TRUSTED by Good-Turing, 1 beyond; index 0 is unused.

    ``times_seen[r]`` is how many events were seen r times. Where the counts are too few for
    the rule to give a factor between 0 and 1, half an occurrence is taken off.
    """
    out = np.ones(TRUSTED + 2)
    n = [times_seen.get(r, 0) for r in range(TRUSTED + 2)]
    top = (TRUSTED + 1) * n[TRUSTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, TRUSTED + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - top) / (1 - top) if n[r] and top != 1 else 0.0
        out[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return out


def pair_keys(words: np.ndarray) -> np.ndarray:
    """A hash for each word of a text with the one before it, as ``_pair_key`` gives it."""
    return _mixed(np.r_[words[-1:], words[:-1]], words)


def _mixed(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    after = after.view(np.uint64)
    return before ^ (after << np.uint64(1) | after >> np.uint64(63)).view(np.int64)


def _pair_key() -> Column:
    turned = F.shiftleft("after", 1).bitwiseOR(F.shiftrightunsigned("after", 63))
    return F.col("before").bitwiseXOR(turned)


@dataclass(frozen=True)
class KatzModel:
    """Number of training tokens and of distinct ones, and the entries of words and pairs.

    An entry has key, n (0 for pairs) and gain: what a word adds to the log probability of
    an unknown one, or a pair to that of backing off. ``held`` are the most frequent, by key;
    ``entries`` are blocks of the others, dealt to ``parts`` equal ranges of keys.
    """

    n: int
    distinct: int
    entries: DataFrame
    parts: int
    held: pd.DataFrame
    log_unknown: float


def _squeezed(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones and so on, compressed."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _opened(data: bytes, kind: type) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(raw.T).view(kind).ravel()


def _count_pairs(docs: DataFrame, parts: int) -> DataFrame:
    """before, after, n: how often each word follows another.

    Each task's counts travel in blocks, a pair's part given by its key, so a common word's
    pairs lie in all parts.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, size = [], 0
        for words in chain((tokens(t) for batch in batches for t in batch["text"]), [None]):
            if words is not None:
                found.append(words)
                size += len(words)
            if found and (words is None or size >= 4 * TOGETHER):
                after = np.concatenate(found)
                before = np.concatenate([np.r_[END, words[:-1]] for words in found])
                keys, at, times = np.unique(np.concatenate([pair_keys(w) for w in found]), return_index=True, return_counts=True)
                part = keys.view(np.uint64) % np.uint64(parts)
                before, after = before[at], after[at]
                order = np.lexsort((before, part))
                rows = []
                for own in np.split(order, np.searchsorted(part[order], np.arange(1, parts, dtype=np.uint64))):
                    if len(own):
                        steps = np.diff(before[own], prepend=np.int64(0))
                        rows.append((int(part[own[0]]), _squeezed(steps), _squeezed(after[own]), _squeezed(times[own].astype(np.uint32))))
                yield pd.DataFrame(rows, columns=["part", "steps", "after", "n"])
                found, size = [], 0

    def merge(blocks: pd.DataFrame) -> pd.DataFrame:
        before = np.concatenate([np.cumsum(_opened(x, np.int64)) for x in blocks["steps"]])
        after, n = (np.concatenate([_opened(x, t) for x in blocks[c]]) for c, t in (("after", np.int64), ("n", np.uint32)))
        order = np.argsort(_mixed(before, after))
        before, after, n = before[order], after[order], n[order]
        first = np.flatnonzero(np.r_[True, (before[1:] != before[:-1]) | (after[1:] != after[:-1])])
        before, after, n = before[first], after[first], np.add.reduceat(n, first, dtype=np.int64)
        order = np.argsort(before)  # equal words in a row take little room
        return pd.DataFrame({"before": before[order], "after": after[order], "n": n[order]})

    blocks = docs.select("text").mapInPandas(pack, "part int, steps binary, after binary, n binary")
    return blocks.groupBy("part").applyInPandas(merge, "before long, after long, n long")


def _times_seen(counts: DataFrame) -> dict[int, int]:
    """How many rows have each count."""
    return {r["n"]: r["times"] for r in counts.groupBy("n").agg(F.count("n").alias("times")).collect()}


def least_held(times_seen: dict[int, int], most: int) -> int:
    """The smallest count that, with all greater ones, at most ``most`` events have."""
    least = max(times_seen, default=0) + 1
    for count in sorted(times_seen, reverse=True):
        most -= times_seen[count]
        if most < 0:
            break
        least = count
    return least


def _with_word(pairs: DataFrame, side: str, words: DataFrame, least: int) -> DataFrame:
    """The pairs with the columns of the word on one side; frequent words travel to the pairs."""
    words = words.withColumnRenamed("word", side)
    often, others = (words.where(c).drop("n_word") for c in (F.col("n_word") >= least, F.col("n_word") < least))
    rest = pairs.join(F.broadcast(often.select(side)), side, "left_anti").join(others, side)
    return pairs.join(F.broadcast(often), side).unionByName(rest)


def train(docs: DataFrame) -> KatzModel:
    """Count all words and word pairs of the texts."""
    parts = 1 + (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_LENGTH
    pairs = stored(_count_pairs(docs, parts), "word-pairs")
    free_shuffle_files(docs.sparkSession)
    words = stored(pairs.groupBy(F.col("after").alias("word")).agg(F.sum("n").alias("n_word")), "words")

    seen, pairs_seen = _times_seen(words.withColumnRenamed("n_word", "n")), _times_seen(pairs)
    n, distinct = sum(r * times for r, times in seen.items()), sum(seen.values())
    least, least_pair = least_held(seen, HELD), least_held(pairs_seen, HELD)
    factor, pair_factor = discounts(seen), discounts(pairs_seen)
    freed = sum((1 - factor[r]) * r * seen.get(r, 0) for r in range(1, TRUSTED + 1))
    # without rare words nothing is freed; unknown words then take one occurrence's worth
    unknown = freed / n if freed else 1 / (n + 1)
    if not freed:
        factor = factor * (1 - unknown)

    counted = pairs, words
    words = words.withColumn("p", _factor(F.col("n_word"), factor) * F.col("n_word") / float(max(1, n)))
    pairs = _with_word(pairs, "after", words, least).withColumn("kept", _factor(F.col("n"), pair_factor) * F.col("n"))
    histories = pairs.groupBy(F.col("before").alias("word")).agg(
        F.sum(F.col("n") - F.col("kept")).alias("freed"), F.greatest(1 - F.sum("p"), F.lit(unknown)).alias("left")
    )
    # where only frequent pairs follow a word, the others take half an occurrence's worth
    free = F.when(F.col("freed") > 0, F.col("freed")).otherwise(0.5)
    total = F.col("n_word") + F.when(F.col("freed") > 0, 0.0).otherwise(0.5)
    backoff = F.log10(free / F.col("left"))
    words = words.join(histories, "word").select(
        "word", "n_word", backoff.alias("backoff"), (F.log10(F.col("p") / unknown / total) + backoff).alias("gain")
    )
    words = stored(words, "word-entries")
    free_shuffle_files(docs.sparkSession)
    pairs = _with_word(pairs, "before", words.select("word", "n_word", "backoff"), least)
    gain = (F.log10(F.col("kept") / F.col("p")) - F.col("backoff")).cast("float")
    pairs = stored(pairs.select(_pair_key().alias("key"), "n", gain.alias("gain")), "pair-entries")
    drop_stored(*counted)
    free_shuffle_files(docs.sparkSession)

    entries = words.select(F.col("word").alias("key"), F.col("n_word").alias("n"), "gain", (F.col("n_word") >= least).alias("held"))
    entries = entries.unionByName(pairs.select("key", F.lit(0).cast("long").alias("n"), "gain", (F.col("n") >= least_pair).alias("held")))
    held = entries.where("held").drop("held").toPandas().sort_values("key")
    blocks = stored(_entry_blocks(entries.where("not held"), parts), "entry-blocks")
    drop_stored(words, pairs)
    return KatzModel(n, distinct, blocks, parts, held, float(np.log10(unknown)))


def _blocks(parts: int, keys: np.ndarray, **columns: np.ndarray) -> Iterator[dict]:
    """Sorted keys as blocks, one for each part of the range of keys; of the keys only the steps are kept."""
    keys = keys.view(np.uint64)
    order = np.argsort(keys)
    keys = keys[order]
    borders = np.searchsorted(keys, np.array([(p << 64) // parts for p in range(1, parts)], np.uint64))
    for part, at in enumerate(np.split(order, borders)):
        if len(at):
            steps = np.diff(keys[: len(at)], prepend=np.uint64(0))
            keys = keys[len(at) :]
            yield {"part": part, "steps": _squeezed(steps)} | {name: _squeezed(c[at]) for name, c in columns.items()}


def _entry_blocks(entries: DataFrame, parts: int) -> DataFrame:
    """part, steps (of the keys), n, gain: the entries in blocks."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                waiting.append([batch["key"].to_numpy(), batch["n"].to_numpy(np.uint32), batch["gain"].to_numpy(np.float32)])
                size += len(batch)
            if size >= TOGETHER or batch is None and size:
                keys, n, gain = map(np.concatenate, zip(*waiting))
                yield pd.DataFrame(_blocks(parts, keys, n=n, gain=gain))
                waiting, size = [], 0

    return entries.select("key", "n", "gain").mapInPandas(pack, "part int, steps binary, n binary, gain binary")


def _add_up(texts: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
    """What the entries of one part of the keys, and what tasks hold, add to each text."""
    keys = np.concatenate([np.empty(0, np.uint64), *(np.cumsum(_opened(x, np.uint64)) for x in entries["steps"])])
    order = np.argsort(keys)
    # a last entry that no key finds
    keys = keys[order]
    n, gain = (np.append(np.concatenate([np.empty(0, t), *(_opened(x, t) for x in entries[c])])[order], t(0)) for c, t in (("n", np.uint32), ("gain", np.float32)))
    out = []
    for steps, at, times, docs, sums in zip(*(texts[c] for c in ("steps", "at", "times", "docs", "sums"))):
        docs = np.cumsum(_opened(docs, np.int64))
        if sums is not None:
            out.append((docs, *_opened(sums, float).reshape(len(SUMS), -1)))
            continue
        wanted, at, times = np.cumsum(_opened(steps, np.uint64)), _opened(at, np.uint32), _opened(times, np.uint32)
        place = np.searchsorted(keys, wanted)
        place[np.append(keys, 0)[place] != wanted] = len(keys)
        count = n[place]
        adds = times * (count > 0), times * np.log10(count + 1.0), times * gain[place].astype(float)
        out.append((docs, np.zeros(len(docs)), *(np.bincount(at, x, len(docs)) for x in adds)))
    return pd.DataFrame(dict(zip(["doc_id", *SUMS], map(np.concatenate, zip(*out)) if out else [[]] * 5)))


def score_texts(docs: DataFrame, model: KatzModel) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score (log10 probabilities) of every text.

    ``base_score`` is that of single words with one added to each count. Null texts only have
    their end. Rows that repeat a doc_id are scored together; other columns are ignored.
    """
    # a last row that no key finds, so that the arrays are never empty
    held, held_counts, held_gains = (np.append(model.held[c].to_numpy(t), 0) for c, t in (("key", np.int64), ("n", np.int64), ("gain", float)))
    n_held, parts = len(held) - 1, model.parts

    def look_up(docs: list[int], found: list[tuple[np.ndarray, np.ndarray]], sums: list[tuple]) -> pd.DataFrame:
        """Blocks of the words and pairs to look up, and one with what the held entries give."""
        ids = np.array(docs, np.int64)
        at = np.repeat(np.arange(len(ids), dtype=np.uint32), [len(keys) for keys, _ in found])
        keys, times = map(np.concatenate, zip(*found))
        known = _squeezed(np.diff(ids, prepend=0))
        rows = [block | {"docs": known} for block in _blocks(parts, keys, at=at, times=times.astype(np.uint32))]
        rows.append({"part": int(ids[0] % parts), "docs": known, "sums": _squeezed(np.array(sums, float).T.ravel())})
        return pd.DataFrame(rows, columns=["part", "steps", "at", "times", "docs", "sums"]).replace({np.nan: None})

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, others, texts, size = [], [], [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                words = tokens(text)
                keys, times = np.unique(np.r_[words, pair_keys(words)], return_counts=True)
                place = np.searchsorted(held[:n_held], keys)
                known = (held[place] == keys) & (place < n_held)
                found, often = place[known], times[known]
                count = held_counts[found]
                ids.append(doc)
                texts.append((len(words), often[count > 0].sum(), often @ np.log10(count + 1), often @ held_gains[found]))
                others.append((keys[~known], times[~known]))
                size += len(keys)
                if size >= TOGETHER:
                    yield look_up(ids, others, texts)
                    ids, others, texts, size = [], [], [], 0
        if ids:
            yield look_up(ids, others, texts)

    # tasks pass ids on as plain numbers, so null has to be one
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    rows = docs.mapInPandas(score, "part int, steps binary, at binary, times binary, docs binary, sums binary")
    sums = rows.groupBy("part").cogroup(model.entries.groupBy("part")).applyInPandas(
        _add_up, "doc_id long, " + ", ".join(f"{name} double" for name in SUMS)
    )
    n_tokens = F.sum("n_tokens")
    return sums.groupBy("doc_id").agg(
        n_tokens.cast("long").alias("n_tokens"),
        F.sum("n_known").cast("long").alias("n_known"),
        (F.sum("base") - n_tokens * float(np.log10(model.n + model.distinct + 1))).alias("base_score"),
        (F.sum("gain") + n_tokens * model.log_unknown).alias("score"),
    ).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def _factor(seen: Column, factor: np.ndarray) -> Column:
    return F.element_at(F.array(*map(F.lit, factor[1:].tolist())), F.least(seen, F.lit(TRUSTED + 1)).cast("int"))


def score_documents(docs: DataFrame, folds: int = 7, held_out: int = 2) -> DataFrame:
    """Train on all documents but one fold (CRC-32 of the id as text) and score all.

    Adds ``held_out`` and ``train_tokens``, the number of tokens learnt from.
    """
    outside = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out
    docs = docs.select("doc_id", "text")
    model = train(docs.where(~outside).select("text"))
    free_shuffle_files(docs.sparkSession)
    return score_texts(docs, model).select(
        "doc_id",
        outside.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
