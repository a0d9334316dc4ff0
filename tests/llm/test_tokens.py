"""Token operators against the tokenizers library, and round trips."""

from __future__ import annotations

import io
import os
import random
import zlib
from array import array

import pytest
from tokenizers import Tokenizer

from marquee.llm import bpe, packing, pieces, prefix_counts, token_files


def _ids(name, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def test_encoding_equals_library_and_decodes(docs, texts):
    encoded = bpe.encode_documents(docs)
    assert {r.doc_id: array("I", r.ids).tolist() for r in encoded.collect()} == _ids("byte_bpe_50k.json", texts)
    assert {r.doc_id: r.text for r in bpe.decode_documents(encoded).collect()} == {i: t or "" for i, t in texts.items()}


def test_token_counts_equal_library(docs, texts):
    got = {r.doc_id: r.n_tokens for r in prefix_counts.token_counts(docs).collect()}
    assert got == {i: len(x) for i, x in _ids("word_bpe_49k.json", texts).items()}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_random_texts_equal_library(name):
    """Made-up strings of letters, spaces of all kinds, control characters and special tokens."""
    rng = random.Random(8)
    parts = [*"ab Z9'.,é\u00a0\u2003\n\t\r", *map(chr, range(0x1A, 0x22)), "\x85", "'s", "the ", " of", "<|endoftext|>"]
    texts = {i: "".join(rng.choices(parts, k=rng.randrange(30))) for i in range(3000)}
    coder, want = pieces.library_ids(name), _ids(name, texts)
    counter = prefix_counts.prefix_counter(name)
    assert [array("I", ids).tolist() for ids in coder.code_all(texts.values())] == list(want.values())
    assert [array("I", coder.code(text)).tolist() for text in texts.values()] == list(want.values())
    assert [counter.count(text) for text in texts.values()] == [len(ids) for ids in want.values()]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_rare_words_are_forgotten_and_ids_stay_right(name, monkeypatch):
    """Made-up texts of a few common words and many that come once."""
    monkeypatch.setattr(pieces, "TOGETHER", 1000)
    monkeypatch.setattr(pieces, "NUMBERED", 5000)
    rng = random.Random(10)
    texts = {i: " ".join(rng.choice(["the", "River,", "J\u030c", f"x{rng.randrange(10**9)}"]) for _ in range(40)) for i in range(500)}
    coder = pieces.LibraryCoder(pieces.vocabulary_path(name))
    assert [array("I", ids).tolist() for ids in coder.code_all(texts.values())] == list(_ids(name, texts).values())
    assert len(coder.numbers) < 1500 and "River," in coder.numbers


def test_words_of_any_script_equal_library():
    """Made-up words; letters that Unicode added late are letters to some libraries only."""
    parts = ["the", "don't", "caf\u00e9,", "x\n\ny", "12a\u0558b3", "\u208f", "\ua7cea", "\u4e2d\u6587", "\U0001f600!", "\u201cso\u201d", "\xff", "\u0120a"]
    rng = random.Random(11)
    texts = {i: " ".join(rng.choices(parts, k=6)) for i in range(200)}
    coder = pieces.LibraryCoder(pieces.vocabulary_path("byte_bpe_50k.json"))
    assert [array("I", ids).tolist() for ids in coder.code_all(texts.values())] == list(_ids("byte_bpe_50k.json", texts).values())


def test_files_tell_where_documents_start(docs, spark, tmp_dir):
    folder = os.path.join(tmp_dir, "starts")
    token_files.write_ids(docs, folder)
    rows = token_files.read_ids(spark, folder).orderBy("file", "place").collect()
    sizes = {}
    for row in rows:
        assert row.start == sizes.get(row.file, 0)
        sizes[row.file] = row.start + len(row.ids) // 4
    assert len(rows) == docs.count()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_prefix_count_equals_library(name, texts):
    counter = prefix_counts.prefix_counter(name)
    special = "<|startoftext|>stop!!<|endoftext|><|endoftext|>'s go <|endof"
    for text in ("we're there, don'll  go!!'s \n x 123", texts[10][:150], special):
        text = counter.coder.normalise(text)
        prefixes = {i: text[:i] for i in range(len(text) + 1)}
        assert counter.counts(text).tolist() == [len(x) for x in _ids(name, prefixes).values()]


def test_last_prefix_count_is_the_token_count(spark, docs, texts):
    # made up: only the exact string is a special token
    odd = spark.createDataFrame([(100, "A <|ENDOFTEXT|> b<|endoftext|>C")], "doc_id long, text string")
    rows = docs.select("doc_id", "text").unionByName(odd)
    want = {r.doc_id: r.n_tokens for r in prefix_counts.token_counts(rows).collect()}
    got = prefix_counts.prefix_token_counts(rows).collect()
    assert {r.doc_id: r.counts[-1] for r in got} == want
    assert all(len(r.counts) == len(r.text) + 1 for r in got)


def test_files_give_single_documents_back(docs, texts, spark, tmp_dir):
    folder = os.path.join(tmp_dir, "ids")
    token_files.write_ids(docs, folder)
    want = {i: x + [2] for i, x in _ids("byte_bpe_50k.json", texts).items()}
    found = {}
    for name in os.listdir(folder):
        if name.startswith("part-") and os.path.getsize(os.path.join(folder, name)):
            with open(os.path.join(folder, name), "rb") as file:
                found |= dict(token_files.read_documents(file, wanted=[6, 73]))
                file.seek(0)
                damaged = bytearray(file.read())
            damaged[6] ^= 255
            with pytest.raises(Exception):
                list(token_files.read_documents(io.BytesIO(bytes(damaged))))
    assert {i: array("I", x).tolist() for i, x in found.items()} == {i: want[i] for i in (6, 73)}
    start = 0
    for row in token_files.written_offsets(docs).orderBy("doc_id").collect():
        ids = want[row.doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(array("I", ids).tobytes()))
        start += len(ids)


def test_packing_places_every_token_once(docs, texts, no_docs):
    rows = packing.pack_documents(docs, with_ids=True, window=256).collect()
    found, ends = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert len(found.setdefault(r.doc_id, [])) == r.start
        found[r.doc_id] += array("I", r.ids).tolist()
    assert found == {i: x + [1] for i, x in _ids("word_bpe_49k.json", texts).items()}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert ends.get(r.sequence_id, 0) == r.offset
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256 and sum(ends.values()) >= 0.95 * 256 * len(ends)
    assert packing.pack_documents(no_docs).count() == 0


def test_long_pieces_equal_library():
    """Made-up pieces without a border, on both sides of the length where merging changes its way."""
    rng = random.Random(9)
    texts = {(letters, n): "".join(rng.choices(letters, k=n)) for letters in ("ab", "etaoinshrdlu", "éa") for n in (199, 200, 201, 20_000)}
    coder = bpe.rank_array_bpe("byte_bpe_50k.json")
    texts |= {0: "a" * 5000, 1: "the" * 300}
    assert {i: array("I", coder.encode(t)).tolist() for i, t in texts.items()} == _ids("byte_bpe_50k.json", texts)
