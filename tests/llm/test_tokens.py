"""Stored token ids against the tokenizer itself."""

from __future__ import annotations

import os
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from conftest_texts import LONG
from tokenizers import Tokenizer

from quern.llm import tokens


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def expected(file, rows):
    tokenizer, start = Tokenizer.from_file(file), 0
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        yield doc, start, ids
        start += len(ids)


@pytest.mark.parametrize("rows", [
    [(3, "one  two\n\nthree . four."), (1, "it's, a; b.\nC, d"), (2, " lead"), (4, "trail "), (5, "a b  c")],
    [(1, None), (2, ""), (None, "x y"), (7, "same, same"), (7, "same, same"), (8, LONG)],
    [(1, "stop <|endoftext|> go"), (2, "in<|endoftext|>side a word"), (3, "<|endoftext|>"), (4, "x <|endoftext|>"),
     (5, "a <|endoftext|><|endoftext|>b c<|endoftext|>  d"), (6, "next")],
])
def test_ids_equal_the_tokenizers(documents, file, rows):
    shards = tokens.write_shards(documents(rows), file)
    want = list(expected(file, rows))
    got = sorted(map(tuple, tokens.read_ids(shards).collect()), key=lambda r: r[1])
    assert got == want
    sums = sorted(map(tuple, tokens.read_digests(shards).collect()), key=lambda r: r[1])
    assert sums == [(d, s, len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for d, s, i in want]


def test_no_documents(documents, file):
    assert tokens.read_digests(tokens.write_shards(documents([]), file)).count() == 0


# Made-up texts: pieces that end in white space of several kinds, or in characters whose last byte is the same.
PIECES = ["alpha beta\n gamma", "", " ", "beta x  y", "à é　 語 ࠀ Ѕ", "gamma alpha  beta", "one", "語  語"]


@pytest.mark.parametrize("same_hash", [False, True])
def test_pieces_are_told_apart_by_their_bytes(file, monkeypatch, same_hash):
    if same_hash:
        monkeypatch.setattr(tokens, "range_hashes", lambda data, starts, ends: (ends - starts).astype(np.uint64))
    encoder, tokenizer = tokens.PieceEncoder(Path(file).read_text(encoding="utf-8")), Tokenizer.from_file(file)
    for texts in (PIECES, PIECES[::-1], [""], ["delta gamma epsi"]):
        want = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == want


def test_a_known_piece_takes_few_bytes():
    text = pa.array([" ".join(f"piece{i}" for i in range(100_000))])
    tracemalloc.start()
    try:
        pieces = tokens.Pieces()
        pieces.of(text)
        assert tracemalloc.get_traced_memory()[0] < 80 * 100_000
    finally:
        tracemalloc.stop()
