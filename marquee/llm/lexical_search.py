"""Ranked search over texts: a stored word index, searched with pair-bound MaxScore.

The index is cut into shards of a bounded number of words. A shard holds, for each of its
terms, the documents and how often the term occurs there. For pairs of the corpus's most
frequent terms it also holds the largest joint impact: the most that the two together add to
one document's score. Frequent terms add little, and two of them rarely reach their largest
impacts in the same document, so these bounds are much lower than the sum of the two maxima.

A search visits the terms of an item from the largest impact down. Once all terms that are left,
paired up as tightly as the index allows, could not lift a new document to the tenth-best score,
only documents met so far are completed, and each is dropped as soon as it can't get there.

Items are searched in blocks: a shard and a block meet once, in one task, through the terms they
share, and tasks carry an item's best score from shard to shard.
"""

from __future__ import annotations

import math
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.plain_words import plain_words
from marquee.session import stored

#: Words after which a shard is closed; a longer text has a shard of its own.
SHARD_WORDS = 1 << 20
#: The most frequent terms, whose pairs have joint bounds in every shard.
PAIRED_TERMS = 64
#: Items searched together in a shard.
BLOCK_ITEMS = 256
#: The term of the row that lists a shard's documents; no word is empty.
DOCUMENTS = ""

POSTINGS = "shard long, term string, docs array<int>, counts array<int>, doc_ids array<long>"


def _shard_rows(shard: int, ids: list[int], lengths: list[int], codes: array, terms: list[bytes]) -> pa.RecordBatch:
    """The shard's documents (counts: their lengths), then one row per term."""
    size = len(ids)
    occurrences = np.frombuffer(codes, np.int32).astype(np.int64) * size + np.repeat(np.arange(size), lengths)
    occurrences, times = np.unique(occurrences, return_counts=True)
    of_term, docs = np.divmod(occurrences, size)
    ends = size + np.searchsorted(of_term, np.arange(len(terms) + 1))
    ends = pa.array(np.concatenate([[0], ends]), pa.int32())
    ids_ends = pa.array(np.r_[0, np.full(len(terms) + 1, size)], pa.int32())
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(terms) + 1, shard)),
            pa.array([DOCUMENTS.encode(), *terms], pa.binary()).cast(pa.string()),
            pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.arange(size), docs]), pa.int32())),
            pa.ListArray.from_arrays(ends, pa.array(np.concatenate([lengths, times]), pa.int32())),
            pa.ListArray.from_arrays(ids_ends, pa.array(ids, pa.int64())),
        ],
        ["shard", "term", "docs", "counts", "doc_ids"],
    )


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() << 32
    ids, lengths, codes, numbers = [], [], array("i"), defaultdict(count().__next__)
    for batch in batches:
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
            words = plain_words(text)
            if words:
                ids.append(doc)
                lengths.append(len(words))
                codes.extend(map(numbers.__getitem__, words))
            if len(codes) >= SHARD_WORDS:
                yield _shard_rows(shard, ids, lengths, codes, list(numbers))
                shard += 1
                ids, lengths, codes, numbers = [], [], array("i"), defaultdict(count().__next__)
    if ids:
        yield _shard_rows(shard, ids, lengths, codes, list(numbers))


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(weight: int, times: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term adds to the scores of documents that hold it ``times`` times."""
    return weight * (1_000_000_000 * times // (1000 * times + 8 * damping))


def damping(lengths: np.ndarray, documents: int, words: int) -> np.ndarray:
    """How much documents of these lengths dampen their counts: 100 at the corpus's mean length."""
    return 100 - 90 + 90 * lengths.astype(np.int64) * documents // words


class Index:
    """A stored index of texts: postings by shard, weights of all terms, and pair bounds."""

    def __init__(self, docs: DataFrame):
        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").dropna()
        self.postings = stored(texts.mapInArrow(_index, POSTINGS), "word-index")
        lengths = self.postings.where(F.col("term") == DOCUMENTS).select(F.explode("counts").alias("n"))
        totals = lengths.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
        self.documents, self.words = totals
        held = self.postings.where(F.col("term") != DOCUMENTS).groupBy("term").agg(F.sum(F.size("docs")).alias("df"))
        documents = self.documents

        @F.pandas_udf("long")
        def weights(df: pd.Series) -> pd.Series:
            return df.map({n: term_weight(documents, n) for n in df.unique()})

        self.terms = stored(held.select("term", "df", weights("df").alias("weight")), "word-weights")
        self.pairs = stored(self._pair_bounds(), "word-pairs")

    def _pair_bounds(self) -> DataFrame:
        """For each shard and frequent term: its place, and its joint bound with every frequent term."""
        frequent = self.terms.orderBy(F.desc("df"), "term").limit(PAIRED_TERMS).collect()
        places = {DOCUMENTS: -1} | {row["term"]: place for place, row in enumerate(frequent)}
        weights, documents, words = [row["weight"] for row in frequent], self.documents, self.words

        def bound(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.set_index("term")
            dampings = damping(rows.at[DOCUMENTS, "counts"], documents, words)
            held = rows.drop(DOCUMENTS)
            table = np.zeros((len(held), len(dampings)), np.int64)
            for line, (term, docs, counts) in zip(table, held[["docs", "counts"]].itertuples()):
                line[docs] = impacts(weights[places[term]], counts.astype(np.int64), dampings[docs])
            joint = np.zeros((len(held), len(places) - 1), np.int64)
            for at, line in enumerate(table):
                both = np.where((line > 0) & (table > 0), line + table, 0)
                joint[at, [places[t] for t in held.index]] = both.max(axis=1)
            return pd.DataFrame(
                {"shard": rows["shard"].iloc[0], "term": held.index, "place": [places[t] for t in held.index], "joint": list(joint)}
            )

        rows = self.postings.where(F.col("term").isin(list(places))).select("shard", "term", "docs", "counts")
        return rows.groupBy("shard").applyInPandas(bound, "shard long, term string, place int, joint array<long>")

    def search(self, items: DataFrame, best: int = 10) -> DataFrame:
        """item_id, rank, doc_id and score of each item's best documents, ties to the smaller doc_id."""
        wanted = item_terms(items)
        blocks = wanted.groupBy("block", "term").agg(F.collect_list("item_id").alias("items"))
        blocks = blocks.join(self.terms.select("term", "weight"), "term")
        listed = wanted.select("block").distinct().select("block", F.lit(DOCUMENTS).alias("term"))
        # stored, so that Spark knows its size and takes a small one to the index, not the index to it
        blocks = stored(blocks.unionByName(listed, allowMissingColumns=True), "search-terms")
        rows = self.postings.unionByName(self.pairs, allowMissingColumns=True).join(blocks, "term")
        order = ["block", "shard", "term", "place"]
        met = rows.repartition("block", "shard").sortWithinPartitions(*order)
        kind = dict(wanted.dtypes)["item_id"]
        found = met.mapInPandas(_searcher(self.documents, self.words, best), f"item_id {kind}, doc_id long, score long")
        by_item = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(by_item)).where(F.col("rank") <= best)
        return ranked.select("item_id", "rank", "doc_id", "score")


def item_terms(items: DataFrame) -> DataFrame:
    """block, item_id and term: the distinct terms of every item, items dealt into blocks, stored."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            terms = [[w.decode() for w in set(plain_words(text.encode()))] for text in batch["text"]]
            yield batch.assign(term=terms)[["item_id", "term"]].explode("term").dropna()

    one = items.select("item_id", "text").dropna().groupBy("item_id").agg(F.max("text").alias("text"))
    terms = stored(one.mapInPandas(split, f"item_id {dict(items.dtypes)['item_id']}, term string"), "item-terms")
    blocks = math.ceil(terms.select("item_id").distinct().count() / BLOCK_ITEMS) or 1
    return terms.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)))


class Posting:
    """A term's documents in a shard with their impacts, and its joint bounds if it is frequent."""

    def __init__(self, docs: np.ndarray, impact: np.ndarray):
        self.docs, self.impact, self.most = docs, impact, int(impact.max())
        self.place, self.joint = -1, None


def bounds_from(terms: list[Posting]) -> list[int]:
    """For each position, the most that the terms from there on can add to one document.

    Terms are paired where their joint bound lies furthest below the sum of their own; a document
    with only one of the two gets at most that one's impact.
    """
    frequent = [i for i, t in enumerate(terms) if t.joint is not None]
    saved = []
    for k, i in enumerate(frequent):
        for j in frequent[k + 1 :]:
            together = max(terms[i].most, terms[j].most, int(terms[i].joint[terms[j].place]))
            saved.append((terms[i].most + terms[j].most - together, i, j))
    partner: dict[int, tuple[int, int]] = {}
    for less, i, j in sorted(saved, reverse=True):
        if less > 0 and i not in partner and j not in partner:
            partner[i], partner[j] = (j, less), (i, less)
    bounds = [0]
    for i in range(len(terms) - 1, -1, -1):
        other, less = partner.get(i, (-1, 0))
        bounds.append(bounds[-1] + terms[i].most - (less if other > i else 0))
    return bounds[::-1]


def best_documents(terms: list[Posting], size: int, best: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard that can be among the best, and their scores of at least ``least``."""
    terms = sorted(terms, key=lambda t: -t.most)
    bounds = bounds_from(terms)
    scores = np.zeros(size, np.int64)
    for at, term in enumerate(terms):
        if bounds[at] < least:
            break
        scores[term.docs] += term.impact
        if size > best:
            least = max(least, int(np.partition(scores, size - best)[size - best]))
    else:
        at = len(terms)
    docs = np.flatnonzero((scores > 0) & (scores + bounds[at] >= least))
    scores = scores[docs]
    for place in range(at, len(terms)):
        term = terms[place]
        found = np.minimum(np.searchsorted(term.docs, docs), len(term.docs) - 1)
        scores = scores + np.where(term.docs[found] == docs, term.impact[found], 0)
        if len(docs) > best:
            least = max(least, int(np.partition(scores, len(docs) - best)[len(docs) - best]))
        able = scores + bounds[place + 1] >= least
        docs, scores = docs[able], scores[able]
    return docs, scores


def _searcher(documents: int, words: int, best: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come by block, shard and term, so a shard's documents precede its postings."""
        block, found = None, {}
        for (number, _), rows in _groups(batches):
            if number != block:
                yield from _results(found)
                block, found = number, {}
            ids, dampings, terms, by_item = None, None, {}, defaultdict(list)
            for row in rows:
                if row.term == DOCUMENTS:
                    ids, dampings = row.doc_ids, damping(row.counts, documents, words)
                elif row.docs is None:
                    terms.setdefault(row.term, {})["pairs"] = (int(row.place), row.joint)
                else:
                    impact = impacts(int(row.weight), row.counts.astype(np.int64), dampings[row.docs])
                    terms.setdefault(row.term, {}).update(posting=Posting(row.docs, impact), items=row.items)
            for term in terms.values():
                if "pairs" in term:
                    term["posting"].place, term["posting"].joint = term["pairs"]
                if term["posting"].most > 0:
                    for item in term["items"]:
                        by_item[item].append(term["posting"])
            for item, postings in by_item.items():
                old_ids, old_scores = found.get(item, (np.array([], np.int64), np.array([], np.int64)))
                least = int(old_scores[-1]) if len(old_scores) == best else 1
                docs, scores = best_documents(postings, len(ids), best, least)
                all_ids, all_scores = np.concatenate([old_ids, ids[docs]]), np.concatenate([old_scores, scores])
                first = np.lexsort((all_ids, -all_scores))[:best]
                found[item] = all_ids[first], all_scores[first]
        yield from _results(found)

    return search


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple[int, int], list]]:
    """The rows of each block and shard, which may span batches."""
    key, rows = None, []
    for batch in batches:
        for row in batch.itertuples(index=False):
            if (row.block, row.shard) != key:
                if rows:
                    yield key, rows
                key, rows = (row.block, row.shard), []
            rows.append(row)
    if rows:
        yield key, rows


def _results(found: dict) -> Iterator[pd.DataFrame]:
    for item, (ids, scores) in found.items():
        yield pd.DataFrame({"item_id": item, "doc_id": ids, "score": scores})


def search_documents(docs: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """Index the texts of ``docs`` and rank them for every item.

    Columns: item_id, rank, doc_id, score; only scores above 0. Documents without an id, a text or
    a word are not part of the corpus; repeated rows are documents of their own. Items without an
    id, a text or a word get no rows; of several texts of one item the greatest counts. Other
    columns are ignored, and an empty table on either side gives no rows.
    """
    return Index(docs).search(items, best)
