"""Token alignment against a direct comparison of every token's byte range."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from conftest_texts import LONG

from quern.llm import alignment

# Made-up texts with leading, double and closing white space, special strings, and characters of many scripts.
TEXTS = [None, "", " ", "a", "  two  spaces ", "\n line\n", "stop <|endoftext|> go </s> <0x41>", "naïve 語 текст 🙂 é",
         "has ▁ mark", "the same words the same words", "the same words the same words", "x\x00y \t z", "don't stop",
         "ﬁ   　", "the cat sat on the mat. " * 20]


def ranges(spelled):
    end, out = 0, []
    for token in spelled:
        out.append((end, end + len(token)))
        end += len(token)
    return out


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(texts, files):
    """Every text's tokens, groups and links from the two libraries alone."""
    import sentencepiece
    from tokenizers import Tokenizer
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    alphabet = alignment.byte_alphabet()
    found = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spell_a = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
        spell_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b for p in [second.id_to_piece(i)]]
        if text and not b"".join(spell_a) == b"".join(spell_b) == (" " + text).encode():
            a = b = spell_a = spell_b = []
        at_a, at_b = ranges(spell_a), ranges(spell_b)
        links, low = [], 0
        for i, (s, e) in enumerate(at_a):
            while at_b[low][1] <= s:
                low += 1
            j = low
            while j < len(b) and at_b[j][0] < e:
                links.append((a[i], b[j]))
                j += 1
        groups, i, j = [], 0, 0
        for end in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            k, m = i, j
            while k < len(a) and at_a[k][1] <= end:
                k += 1
            while m < len(b) and at_b[m][1] <= end:
                m += 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            i, j = k, m
        found.append((a, b, groups, links))
    counts = Counter(link for *_, links in found for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    return Counter((len(a), len(b), len(g), len(links), sum(counts[x] == most[x[1]] for x in links),
                    sum(counts[x] for x in links), hashlib.sha256(";".join(g).encode()).hexdigest() if g else "")
                   for a, b, g, links in found)


@pytest.mark.parametrize("limit", [1 << 20, 40, 0])
def test_alignment_equals_a_direct_comparison(spark, documents, files, monkeypatch, limit):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", limit)
    texts = [*TEXTS, LONG[:40_000]]
    table = documents(list(enumerate(texts)) + [(None, "a null id")]).repartition(3)
    got = alignment.alignments(table, *files).collect()
    assert Counter(tuple(r)[1:] for r in got) == plain([*texts, "a null id"], files)
    assert sorted(r["doc_id"] for r in got if r["doc_id"] is not None) == list(range(len(texts)))


def test_an_empty_table(documents, files):
    assert alignment.alignments(documents([]), *files).collect() == []


def test_new_pieces_are_encoded_a_few_at_a_time(files):
    both = alignment.TwoTokenizers(Path(files[0]).read_text(encoding="utf-8"), Path(files[1]).read_bytes())
    sizes = []
    for side in both.sides:
        def noted(texts, encode=side.encode):
            sizes.append(sum(map(len, texts)))
            return encode(texts)
        side.encode = noted
    text = " ".join(f"word{i}" for i in range(20_000))
    (a, b), = both.encode(pa.array([text]))
    assert len(a) and len(b) and max(sizes) < 10_000


def test_tokenizers_are_dropped_before_tokens_are_merged(spark, documents, files, monkeypatch):
    dropped = []

    class Table:
        def mapInArrow(self, count, schema):
            monkeypatch.setattr(alignment, "release", lambda: dropped.append(schema))
            next(count(iter([])))
            return documents([]).selectExpr("doc_id AS pair", "doc_id AS n")

    alignment.pair_counts(Table(), (alignment.np.ones(3, int), alignment.np.ones(3, int)))
    assert dropped
