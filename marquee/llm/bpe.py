"""Byte-pair encoding and decoding with a contiguous array of ranks per piece.

A piece is short, so its parts and the merge ranks between neighbours sit in two
small lists. The lowest rank is found by scanning, the border there is deleted
and only the two ranks beside it are looked up again. Only the rare long piece
takes a heap. The result equals that of the library for the same vocabulary file.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from marquee.llm.pieces import PieceCoder, byte_characters, vocabulary_path

NO_MERGE = 1 << 60
#: Bytes up to which scanning a piece for its lowest rank is the faster way.
SHORT = 200


@functools.cache
def rank_array_bpe(vocabulary: str) -> RankArrayBPE:
    """One encoder per worker process and vocabulary."""
    return RankArrayBPE(vocabulary_path(vocabulary))


class RankArrayBPE:
    """Encoder and decoder for a byte-level vocabulary file."""

    def __init__(self, path: str):
        self.coder = PieceCoder(path, lambda p: array("I", self.merge(p.encode())).tobytes(), lambda i: array("I", [i]).tobytes())
        model = self.coder.file["model"]
        vocabulary = model["vocab"]
        to_char = byte_characters()
        to_byte = {c: b for b, c in enumerate(to_char)}
        self.byte_ids = [vocabulary[c] for c in to_char]
        #: (left id, right id) -> rank and id of the merged part, packed in one number
        self.merges = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[vocabulary[left], vocabulary[right]] = rank << 20 | vocabulary[left + right]
        self.id_bytes = {i: bytes(to_byte[c] for c in token) for token, i in vocabulary.items()}
        self.id_bytes |= {array("I", i)[0]: s.encode() for s, i in self.coder.special.items()}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        parts = [self.byte_ids[b] for b in piece]
        rank_of = self.merges.get
        if len(parts) > SHORT:
            return self.merge_long(parts)
        ranks = [rank_of(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks:
            lowest = min(ranks)
            if lowest == NO_MERGE:
                break
            i = ranks.index(lowest)
            parts[i] = lowest & 0xFFFFF
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of((parts[i - 1], parts[i]), NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank_of((parts[i], parts[i + 1]), NO_MERGE)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same for a long piece, with a heap of ranks and linked neighbours.

        Time grows with the length times its logarithm.
        """
        rank_of, end = self.merges.get, len(parts)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        waiting = [(rank, i) for i, pair in enumerate(zip(parts, parts[1:])) if (rank := rank_of(pair))]
        heapq.heapify(waiting)
        while waiting:
            rank, i = heapq.heappop(waiting)
            j = after[i]
            if parts[i] is None or j == end or rank_of((parts[i], parts[j])) != rank:
                continue  # one of the two parts has been merged since
            parts[i], parts[j] = rank & 0xFFFFF, None
            after[i] = j = after[j]
            if j < end:
                before[j] = i
            for left, right in ((before[i], i), (i, j)):
                if left >= 0 and right < end and (rank := rank_of((parts[left], parts[right]))):
                    heapq.heappush(waiting, (rank, left))
        return [part for part in parts if part is not None]

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        return self.coder.code(text)

    def decode(self, ids: bytes) -> str:
        """Text of the ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.id_bytes.__getitem__, array("I", ids))).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, vocabulary: str = "byte_bpe_50k.json") -> DataFrame:
    """doc_id, ids (binary: little-endian unsigned 32-bit) of every text; a null text has no ids."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = rank_array_bpe(vocabulary)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [bpe.encode(t or "") for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: str = "byte_bpe_50k.json") -> DataFrame:
    """doc_id, text of every row of ids."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = rank_array_bpe(vocabulary)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": [bpe.decode(i or b"") for i in batch["ids"]]})

    return encoded.select("doc_id", "ids").mapInPandas(decode, "doc_id long, text string")


def encoding_digests(docs: DataFrame, vocabulary: str = "byte_bpe_50k.json") -> DataFrame:
    """Encode and decode every text once; return token counts and digests of both.

    Columns: doc_id, n_tokens, ids_sha256, decoded_sha256. A null text counts as
    empty, repeated doc_ids give one row each, other columns are ignored.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = rank_array_bpe(vocabulary)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = bpe.encode(text or "")
                decoded = bpe.decode(ids).encode()
                rows.append((doc, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInPandas(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
