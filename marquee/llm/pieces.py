"""Splitting texts into the pieces a BPE vocabulary works on, with one lookup per piece.

Byte-pair merges never cross the borders of a vocabulary's split pattern, so a
text's ids are the ids of its pieces in a row. A few hundred thousand pieces make
up most of any corpus; each task keeps the ids of those it has met in a
dictionary and runs the merges only for the others.

``LibraryCoder`` does the same with the tokenizers library, for many texts at once: words
are numbered, new ones go through the library in one call, and the texts' ids are gathered
by number.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import numpy as np
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
#: Pieces of the byte-level vocabulary keep the space before a word.
BYTE_PATTERN = regex.compile(CONTRACTIONS + r"| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pieces of the word vocabulary drop white space and take digits one by one.
WORD_PATTERN = regex.compile(CONTRACTIONS + r"|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

#: A space that is not directly before a word; texts without one split at their spaces.
LOOSE_SPACE = re.compile(r" (?=\s|$)")

#: Separators to Python's str.split, but ordinary characters to the vocabularies.
NO_SPACES = re.compile("[\x1c-\x1f]")

#: The spaces that a byte-level piece can start with; pieces never go across them.
WORD_SPACE = re.compile(r" (?=\S)")

#: Text of characters that every Unicode version takes as letters, digits, spaces or others alike.
SETTLED = re.compile("[\0-\u024f\u2010-\u2027]*")

#: Characters of text whose new words are worked out together.
TOGETHER = 1 << 18
#: Characters of words that one worker numbers before it forgets those met only once.
NUMBERED = 1 << 22
#: Longer pieces are worked out each time.
KEPT_LENGTH = 64
#: Pieces whose result one worker keeps; later ones are worked out each time.
KEPT_PIECES = 1 << 18


def vocabulary_path(name: str) -> str:
    """The vocabulary file: a path as given, or a file name in the folder TOKENIZER_DIR."""
    return name if os.path.dirname(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> list[str]:
    """The character that stands for each byte value in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def normalised(text: str) -> str:
    """The text as a word vocabulary takes it.

    Lower case goes character by character: a final capital sigma becomes the
    ordinary small one.
    """
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class PieceTable(dict):
    """piece -> ``work(piece)``, kept for recently met pieces.

    When ``limit`` pieces are in, they become the older half: those met again come
    back, the others leave with the next change. Memory stays bounded by two halves.
    """

    def __init__(self, work: Callable[[str], bytes], limit: int = KEPT_PIECES):
        super().__init__()
        self.work = work
        self.limit = limit
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        value = self.older.get(piece)
        if value is None:
            value = self.work(piece)
        if len(piece) < KEPT_LENGTH:
            self.keep(piece, value)
        return value

    def keep(self, piece: str, value: bytes) -> None:
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[piece] = value


class PieceCoder:
    """Turns texts into one bytes value per piece, joined, for a vocabulary file.

    ``work`` gives the bytes of a piece: its ids, say, or its token count.
    Pieces never span a space before a word, so a text is first cut there and
    whole cuts ("word," or "end.\\nNext") are looked up; only new ones are split by the
    pattern. Strings of special tokens inside a text stand alone, as in the library.
    """

    def __init__(self, path: str, work: Callable[[str], bytes], special: Callable[[int], bytes]):
        with open(path, encoding="utf-8") as file:
            self.file = json.load(file)
        self.words = self.file["model"]["end_of_word_suffix"] == "</w>"
        self.special = {t["content"]: special(t["id"]) for t in self.file["added_tokens"]}
        self.special_pattern = regex.compile("|".join(regex.escape(s) for s in self.special) or r"(?!)")
        self.pieces = PieceTable(work)
        self.cuts = PieceTable(lambda cut: b"".join(map(self.pieces.__getitem__, self.split(cut))))

    def split(self, text: str) -> list[str]:
        """Pieces of a normalised text without special tokens."""
        return (WORD_PATTERN if self.words else BYTE_PATTERN).findall(text)

    def normalise(self, text: str) -> str:
        """The text as the split pattern gets it."""
        return normalised(text) if self.words else text

    def cuts_of(self, text: str) -> tuple[PieceTable, list[str]]:
        """A text without special tokens as parts to look up, and the table to look them up in."""
        text = self.normalise(text)
        if (NO_SPACES if self.words else LOOSE_SPACE).search(text):
            return self.pieces, self.split(text)
        if self.words:
            return self.cuts, text.split()
        first, *rest = text.split(" ")
        return self.cuts, [first, *[" " + cut for cut in rest]]

    def code_plain(self, text: str) -> bytes:
        table, cuts = self.cuts_of(text)
        return b"".join(map(table.__getitem__, cuts))

    def has_special(self, text: str) -> bool:
        return any(s in text for s in self.special)

    def code(self, text: str) -> bytes:
        if not self.has_special(text):
            return self.code_plain(text)
        out, at = [], 0
        for found in self.special_pattern.finditer(text):
            out += self.code_plain(text[at : found.start()]), self.special[found.group()]
            at = found.end()
        return b"".join(out) + self.code_plain(text[at:])


class LibraryCoder:
    """Texts to ids (little-endian unsigned 32-bit) by the tokenizers library.

    Words are cut at spaces, where pieces never go across. The new ones of many texts are
    joined to one text for the library, and its ids are dealt to them by their bytes.
    """

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        suffix = self.library.model.end_of_word_suffix or ""
        self.words = suffix == "</w>"
        #: the same merges for byte-level pieces that are already cut and spelt as in the vocabulary
        self.merges = Tokenizer(self.library.model)
        self.merges.pre_tokenizer = WhitespaceSplit()
        self.spelling = np.array([*map(ord, byte_characters()[:255]), ord(" ")], "<u2")  # no UTF-8 text has byte 255
        vocabulary = self.library.get_vocab()
        #: id -> bytes of text that it stands for
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.n_bytes[i] = len(token.removesuffix(suffix))
        #: ids of all numbered words in a row, and where those of each number start
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)
        self.number([])

    def number(self, words: list[str]) -> None:
        """Number these words anew, and later ones when they are first looked up."""
        self.numbers: defaultdict[str, int] = defaultdict(None, zip(words, range(len(words))))
        self.numbers.default_factory = self.numbers.__len__
        self.times_met = np.zeros(len(words), np.int64)
        self.size = sum(map(len, words))

    def forget_rare(self) -> None:
        """Keep only the words met more than once since the last time."""
        often = np.flatnonzero(self.times_met > 1)
        self.ids, self.starts = self.gathered(often)
        words = list(self.numbers)
        self.number([words[i] for i in often.tolist()])

    def gathered(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words with these numbers in a row, and where each word's start."""
        starts = self.starts[found]
        sizes = self.starts[found + 1] - starts
        ends = np.r_[0, np.cumsum(sizes)]
        return self.ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)], ends

    def cut(self, text: str) -> tuple[str, list[str]]:
        """What the library gets as it is, and the words after it."""
        if any(s in text for s in self.special) or self.words and NO_SPACES.search(text):
            return text, []
        if self.words:
            return "", text.split()
        first, *rest = WORD_SPACE.split(text) if LOOSE_SPACE.search(text) else text.split(" ")
        return first, rest

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def split(self, word: str) -> list[str]:
        """Byte-level pieces of a word with the space before it."""
        if SETTLED.fullmatch(word):
            return BYTE_PATTERN.findall(word)
        return [word[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(word)]

    def merged(self, text: str) -> np.ndarray:
        """The ids of a text of byte-level words; cutting it here takes half the library's time."""
        cut = BYTE_PATTERN.findall(text) if SETTLED.fullmatch(text) else chain.from_iterable(self.split(" " + w) for w in text[1:].split(" "))
        spelt = self.spelling[np.frombuffer(b"\xff".join(map(str.encode, cut)), np.uint8)].tobytes().decode("utf-16-le")
        return np.array(self.merges.encode_batch_fast([spelt], add_special_tokens=False)[0].ids, np.uint32)

    def learn(self, words: list[str]) -> None:
        """Add the ids of new words, which were numbered in this order."""
        text = " " + " ".join(words)
        ids = self.encode([text])[0] if self.words else self.merged(text)
        sizes = [len(w.encode()) for w in normalised(text).split()] if self.words else [len(w.encode()) + 1 for w in words]
        borders, read = np.cumsum(sizes), np.cumsum(self.n_bytes[ids])
        ends = np.searchsorted(read, borders, "right")
        if len(sizes) != len(words) or not np.isin(borders, read).all() or ends[-1] != len(ids):
            # the library changed some characters in another way: one by one
            each = self.encode(words if self.words else [" " + w for w in words])
            ids, ends = np.concatenate(each), np.cumsum([len(x) for x in each])
        self.starts = np.r_[self.starts, len(self.ids) + ends]
        self.ids = np.r_[self.ids, ids]
        self.size += len(text)

    def code_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size >= TOGETHER:
                yield from self._code_together(waiting)
                waiting, size = [], 0
        yield from self._code_together(waiting)

    def _code_together(self, texts: list[str]) -> Iterator[bytes]:
        if self.size > NUMBERED:
            self.forget_rare()
        firsts, words = zip(*map(self.cut, texts)) if texts else ((), ())
        known = len(self.numbers)
        found = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64)
        if new := len(self.numbers) - known:
            self.learn(list(islice(reversed(self.numbers), new))[::-1])
        met = np.bincount(found, minlength=len(self.numbers))
        met[: len(self.times_met)] += self.times_met
        self.times_met = met
        ids, ends = self.gathered(found)
        at = 0
        for first, rest in zip(self.encode(list(firsts)), words):
            yield first.tobytes() + ids[ends[at] : ends[at + len(rest)]].tobytes()
            at += len(rest)

    def code(self, text: str) -> bytes:
        return next(self.code_all([text]))


@functools.cache
def library_ids(vocabulary: str) -> LibraryCoder:
    """One coder per worker process and vocabulary."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return LibraryCoder(vocabulary_path(vocabulary))
