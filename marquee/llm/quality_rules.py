"""Quality rules with a ledger: measure once, decide later as often as wanted.

Every rule runs once over each text. The ledger keeps what was measured and one integer in
which each set bit is a failed rule. A policy is a named, dated set of rules, so applying one is a
bitwise "and" over the ledger, and asking what a policy would lose or win without one of
its rules needs no text either.
"""

from __future__ import annotations

import functools
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marquee.llm.shingles import window_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_stutters",
]

#: Rules in bit order: a name and the condition under which a text fails. New rules go to the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 20 * n_words",
    "repeated_lines": "n_lines >= 4 and 100 * n_dup_lines > 30 * n_lines",
    "upper_case": "100 * n_upper_words > 30 * n_words",
    "stutters": "100 * n_stutters > 20 * n_words",
    "long_words": "word_chars > 20 * n_words",
}

#: Rules that reject a document, by version of the policy.
POLICIES = {
    "base": ["few_words", "repeated_passages"],
    "2027-01": [
        "few_words",
        "repeated_passages",
        "many_symbols",
        "repeated_lines",
        "upper_case",
        "stutters",
        "long_words",
    ],
}


def policy_mask(version: str) -> int:
    """The bits of a policy's rules."""
    order = list(RULES)
    return sum(1 << order.index(rule) for rule in POLICIES[version])


def measure(text: str) -> tuple[int, ...]:
    """The values of MEASURES for one text."""
    words = text.encode().split()  # splits at the six ASCII white-space characters only
    n = len(words)
    if not n:
        return (0,) * len(MEASURES)
    counts = Counter(line for line in text.split("\n") if line.encode().split())
    hashes = word_hashes(words)
    windows = window_hashes(hashes, REPEAT_WINDOW)
    repeated = 0
    if len(windows) > 1:
        order = np.argsort(windows, kind="stable")
        same = windows[order[1:]] == windows[order[:-1]]
        starts = np.union1d(order[1:][same], order[:-1][same])
        if len(starts):
            edge = np.zeros(n + 1, np.int64)
            np.add.at(edge, starts, 1)
            np.add.at(edge, starts + REPEAT_WINDOW, -1)
            repeated = int((edge.cumsum() > 0).sum())
    return (
        n,
        len(b"".join(words).decode()),
        sum(map(text.count, SYMBOLS)),
        sum(counts.values()) - len(counts),
        repeated,
        sum(counts.values()),
        sum(w.isupper() and len(w) > 1 for w in words),
        int((hashes[1:] == hashes[:-1]).sum()),  # words that repeat the one before
    )


@F.pandas_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t or "") for t in texts], columns=MEASURES, dtype="int64")


def failure_bits() -> Column:
    """One bit for each rule that the measures of a row fail."""
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES.values())]
    return functools.reduce(Column.bitwiseOR, bits).cast("long")


def rule_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measures, and ``failed``: one bit for each rule of RULES that the text fails.

    A null text counts as empty, repeated doc_ids give one row each, other columns are
    ignored.
    """
    measured = docs.select("doc_id", measures("text").alias("m")).select("doc_id", "m.*")
    return measured.withColumn("failed", failure_bits())


def apply_policy(ledger: DataFrame, version: str = "2027-01") -> DataFrame:
    """The ledger with ``base_failed`` and with ``kept``: no rule of the policy or the base failed."""
    base = policy_mask("base")
    failed = F.col("failed")
    return ledger.select(
        "*",
        (failed.bitwiseAND(F.lit(base)) != 0).alias("base_failed"),
        (failed.bitwiseAND(F.lit(base | policy_mask(version))) == 0).alias("kept"),
    )


def ablation(ledger: DataFrame, version: str = "2027-01") -> DataFrame:
    """What each rule of a policy does: documents it fails, and those that only it rejects.

    Failure bits are counted by pattern first, so the rules are compared on at most one row
    for each pattern that occurs.
    """
    mask = policy_mask(version)
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("failed")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit")) for r in POLICIES[version]]))
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return (
        patterns.select("failed", "count", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("failed_docs"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this_rule"),
        )
    )


def judged_documents(docs: DataFrame, version: str = "2027-01") -> DataFrame:
    """The ledger of all documents with the verdicts of a policy."""
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    judged = apply_policy(rule_ledger(docs), version)
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def keep_good(docs: DataFrame, version: str = "2027-01") -> DataFrame:
    """The rows of ``docs`` that the policy keeps, with the columns they had."""
    packed = docs.select(F.struct("*").alias("row"), measures("text").alias("m")).select("row", "m.*")
    mask = policy_mask("base") | policy_mask(version)
    return packed.where(failure_bits().bitwiseAND(F.lit(mask)) == 0).select("row.*")
