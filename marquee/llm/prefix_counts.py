"""Exact token counts at every prefix of a text, by dynamic programming.

The encoding of a prefix ends in exactly one token. It is the token that can stand
after the encoding of the shorter prefix before it, that is, no merge would have
joined the two across their border. So one pass over a piece finds the last token and
the count of each of its prefixes, and the count of any truncated text is read off
without encoding it again.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from marquee.llm.pieces import PieceCoder, byte_characters, vocabulary_path

NEVER = 1 << 60


class PrefixCounter:
    """Token counts of prefixes for a BPE vocabulary file."""

    def __init__(self, path: str):
        self.coder = PieceCoder(path, lambda p: array("I", [self.ended(*self.prefixes(p))]).tobytes(), self.one)
        model = self.coder.file["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.tokens = set(model["vocab"])
        self.longest = max(map(len, self.tokens))
        self.ranks: dict[tuple[str, str], int] = {}
        #: token -> the two parts that its merge joins
        self.parts: dict[str, tuple[str, str]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks[left, right] = rank
            self.parts.setdefault(left + right, (left, right))
        self.to_char = byte_characters()
        self.fits = functools.lru_cache(1 << 17)(self.border_stays)

    @staticmethod
    def one(special: int) -> bytes:
        return array("I", [1]).tobytes()

    def edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """Parts at one edge of a token, smallest first, each with the rank that ends it."""
        out, until = [(token, NEVER)], NEVER
        while token in self.parts:
            until = self.ranks[self.parts[token]]
            token = self.parts[token][side]
            out.append((token, until))
        return out[::-1]

    def border_stays(self, left: str, right: str) -> bool:
        """Whether encoding left + right gives these two tokens."""
        a, b = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            rank = self.ranks.get((x, y), NEVER)
            if rank < x_until and rank <= y_until and rank < NEVER:  # of equal ranks the leftmost pair merges first
                return False
            if x_until == y_until == NEVER:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def prefixes(self, piece: str) -> tuple[str, list[str], list[int]]:
        """Symbols of a piece; the last token and token count of each prefix that goes on."""
        symbols = "".join(map(self.to_char.__getitem__, piece.encode()))
        last, counts = [""], [0]
        for i in range(1, len(symbols) + 1):
            for start in range(max(0, i - self.longest), i):
                token = symbols[start:i]
                if token in self.tokens and (not start or self.fits(last[start], token)):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        return symbols, last, counts

    def ended(self, symbols: str, last: list[str], counts: list[int], at: int | None = None) -> int:
        """Token count of the first ``at`` symbols when the word ends there."""
        at = len(symbols) if at is None else at
        if not self.end or not at:
            return counts[at]
        for start in range(max(0, at - self.longest), at):
            token = symbols[start:at] + self.end
            if token in self.tokens and (not start or self.fits(last[start], token)):
                return counts[start] + 1
        raise ValueError(f"no token ends {symbols[:at]!r}")

    def count(self, text: str) -> int:
        return int(np.frombuffer(self.coder.code(text), np.uint32).sum())

    def sections(self, text: str) -> list[tuple[str, str]]:
        """Normalised sections of a text, each with the special token after it; the last has none."""
        out, at = [], 0
        for found in self.coder.special_pattern.finditer(text):
            out.append((self.coder.normalise(text[at : found.start()]), found.group()))
            at = found.end()
        return [*out, (self.coder.normalise(text[at:]), "")]

    def counts(self, text: str) -> np.ndarray:
        """Token count of each prefix of the text's joined ``sections``, from the empty one on."""
        out = [np.zeros(1, np.int64)]
        for plain, special in self.sections(text):
            counts = self.plain_counts(plain + special)  # a cut special token is ordinary text
            if special:
                counts[-1] = counts[len(plain)] + 1
            out.append(out[-1][-1] + counts[1:])  # only the last section can be empty
        return np.concatenate(out)

    def plain_counts(self, text: str) -> np.ndarray:
        """Token count of text[:i] for each i from 0 to the text's length.

        The text is taken as already normalised and free of special tokens.
        """
        out = np.zeros(len(text) + 1, np.int64)
        total = at = 0
        for piece in self.coder.split(text):
            start = text.index(piece, at)
            out[at + 1 : start + 1] = total
            state, size = self.prefixes(piece), 0
            for n in range(1, len(piece) + 1):
                size += len(piece[n - 1].encode())
                cut = self.coder.split(piece[:n])
                # a cut contraction or run of spaces splits otherwise than the whole one
                inside = self.ended(*state, size) if len(cut) == 1 else sum(self.ended(*self.prefixes(p)) for p in cut)
                out[start + n] = total + inside
            at = start + len(piece)
            total = out[at]
        out[at + 1 :] = total
        return out


@functools.cache
def prefix_counter(vocabulary: str) -> PrefixCounter:
    """One counter per worker process and vocabulary."""
    return PrefixCounter(vocabulary_path(vocabulary))


def prefix_token_counts(docs: DataFrame, vocabulary: str = "word_bpe_49k.json") -> DataFrame:
    """doc_id, text as the vocabulary sees it, and the token count at each of its prefixes.

    ``counts[i]`` answers how many tokens the first i characters take; the longest prefix
    within a budget is the last i with ``counts[i] <= budget``.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = prefix_counter(vocabulary)
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                seen = "".join(plain + special for plain, special in counter.sections(text or ""))
                yield pd.DataFrame({"doc_id": [doc], "text": [seen], "counts": [counter.counts(text or "")]})

    return docs.select("doc_id", "text").mapInPandas(count, "doc_id long, text string, counts array<long>")


def token_counts(docs: DataFrame, vocabulary: str = "word_bpe_49k.json", limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes, n_tokens, over_limit of every text.

    A null text counts as empty, repeated doc_ids give one row each, other columns are
    ignored.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = prefix_counter(vocabulary)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            tokens = np.array([counter.count(t) for t in texts], np.int64)
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": [len(t.encode()) for t in texts],
                    "n_tokens": tokens,
                    "over_limit": tokens > limit,
                }
            )

    return docs.select("doc_id", "text").mapInPandas(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )
