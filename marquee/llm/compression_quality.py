"""Text quality by compression: does a text pack better beside good or beside bad examples?

Two Zstandard dictionaries are trained, one on good and one on bad labelled text. A text is
compressed with each, in chunks short enough for the dictionary to matter. The normalised
difference of the two sizes, with the share that is left of the text, is calibrated by a
logistic curve on labelled texts that the dictionaries have not seen.

Only the fit uses a sample, of at most ``max_labelled`` labelled texts. Every text is learnt
from and scored whole.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from marquee.session import drop_stored, stored

CHUNK = 1500
DICTIONARY_BYTES = 64 << 10
#: Labelled texts that a fit reads at most; half train dictionaries, half the curve.
MAX_LABELLED = 6000
THRESHOLD = 0.3


def fold(folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def chunks(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i : i + CHUNK] for i in range(0, len(data), CHUNK)]


@functools.lru_cache(4)
def packer(dictionary: bytes) -> zstandard.ZstdCompressor:
    packed = zstandard.ZstdCompressionDict(dictionary)
    packed.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=packed, write_content_size=False, write_dict_id=False)


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the weights of the calibration curve."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = ()

    def features(self, text: str | None) -> list[float]:
        """Constant, size difference, share left, and their squares and product."""
        parts = chunks(text)
        raw = sum(map(len, parts))
        if not raw:
            return [1.0, 0.0, 1.0, 0.0, 1.0, 0.0]
        good = sum(len(packer(self.good).compress(p)) for p in parts)
        bad = sum(len(packer(self.bad).compress(p)) for p in parts)
        difference, share = 10 * (bad - good) / (bad + good), min(good, bad) / raw
        return [1.0, difference, share, difference**2, share**2, difference * share]

    def score(self, texts: pd.Series) -> pd.Series:
        features = np.array([self.features(t) for t in texts]).reshape(-1, 6)
        return pd.Series(1 / (1 + np.exp(-np.clip(features @ np.array(self.weights), -30, 30))))


def fit_curve(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights of a logistic curve, by Newton's method with a small penalty."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - p) - penalty * weights
        curvature = (features * (p * (1 - p))[:, None]).T @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(curvature, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train_dictionary(texts: pd.Series) -> bytes:
    """A dictionary from the chunks of the texts; plain content if there are too few."""
    samples = [part for text in texts for part in chunks(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # fewer samples than the training needs
        return b"".join(samples)[-DICTIONARY_BYTES:].rjust(8, b" ")


def _dictionaries(texts: pd.DataFrame) -> pd.DataFrame:
    in_order = texts.sort_values(["doc_id", "text"])
    return pd.DataFrame({"quality": texts["quality"].iloc[:1], "dictionary": [train_dictionary(in_order["text"])]})


def _measured(model: QualityModel):
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"quality": batch["quality"], "features": [model.features(t) for t in batch["text"]]})

    return measure


def train(docs: DataFrame, labels: DataFrame, folds: int = 5, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit on labelled documents outside fold 0.

    The sample is the labelled documents that come first by a hash of their id, so it does
    not depend on how the tables are stored. Without both labels the model scores all
    texts alike.
    """
    labelled = labels.where(F.col("quality").isin(0, 1) & (fold(folds) != 0)).groupBy("doc_id")
    chosen = labelled.agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    sample = stored(texts.join(F.broadcast(chosen), "doc_id").withColumn("half", half), "labelled-texts")

    kinds = "quality long, dictionary binary"
    trained = sample.where("half = 0").groupBy("quality").applyInPandas(_dictionaries, kinds).collect()
    dictionaries = {row["quality"]: bytes(row["dictionary"]) for row in trained}
    model = QualityModel(*(dictionaries.get(q, b" " * 8) for q in (1, 0)))
    rest = sample.where("half = 1").select("quality", "text").mapInPandas(_measured(model), "quality long, features array<double>")
    rest = rest.toPandas().sort_values("features", key=lambda c: c.map(tuple))
    if rest["quality"].nunique() < 2:
        share = sample.agg(F.avg("quality")).first()[0]
        share = 1.0 if share is None else share
        odds = np.log((share + 0.01) / (1.01 - share))
        weights = (float(odds), 0.0, 0.0, 0.0, 0.0, 0.0)
    else:
        weights = tuple(fit_curve(np.array(rest["features"].tolist()), rest["quality"].to_numpy()).tolist())
    drop_stored(sample)
    return QualityModel(model.good, model.bad, weights)


def scorer(model: QualityModel):
    """A column function that scores texts, 0 to 1."""
    shared = model

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return shared.score(texts)

    return score


def score_documents(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """doc_id, held_out (fold 0, never learnt from), score and predicted label of every text.

    A null text scores as an empty one, repeated doc_ids give one row each, other columns are
    ignored.
    """
    scored = docs.select(
        "doc_id", (fold(folds) == 0).alias("held_out"), scorer(train(docs, labels, folds))("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_likely_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier takes for good, with the columns they had."""
    return docs.where(scorer(train(docs, labels))("text") >= THRESHOLD)
