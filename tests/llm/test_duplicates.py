"""Passages, byte strings and near-duplicate groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from quern.llm import passages, simhash, suffixes

R = random.Random(5)
PASSAGE = [f"p{i}" for i in range(60)]


def made_up(n=60):
    """Documents that share stretches of one passage, some repeated as a whole."""
    rows = []
    for i in range(n):
        own = [f"w{R.randrange(500)}" for _ in range(R.randrange(0, 40))]
        a = R.randrange(0, 50)
        rows.append((i, " ".join(own[:10] + PASSAGE[a:a + R.randrange(0, 40)] + own[10:])))
    return [*rows, (n, rows[0][1]), (n + 1, "same " * 80), *[(n + 2 + k, t) for k, (_, t) in enumerate(rows[:5])]]


def kept_words(rows, window):
    first, out = {}, []
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    for i, w in texts:
        for k in range(len(w) - window + 1):
            key = tuple(w[k:k + window])
            first[key] = min(first.get(key, i), i)
    for i, w in texts:
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k:k + window])] < i for j in range(window)}
        out.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(out)


@pytest.mark.parametrize("window", [5, 13, 26])
def test_passages(documents, window):
    rows = made_up()
    assert sorted(map(tuple, passages.without_repeats(documents(rows), window).collect())) == kept_words(rows, window)


def without_strings(rows, length):
    """Every text without repeated strings, by looking at all of them."""
    texts = [(i, t.encode()) for i, t in rows]
    seen = {}
    for _, b in texts:
        for k in range(len(b) - length + 1):
            seen[b[k:k + length]] = seen.get(b[k:k + length], 0) + 1
    want = []
    for i, b in texts:
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - length + 1):
            if seen[b[k:k + length]] > 1:
                gone[k:k + length] = True
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        want.append((i, len(b), int(gone.sum()), spans, bytes(x for x, g in zip(b, gone) if not g)))
    return sorted(want)


@pytest.mark.parametrize("collection", [20_000, 3])
@pytest.mark.parametrize("length, anchor", [(16, 4), (40, 10)])
def test_repeated_strings(documents, length, anchor, collection):
    rows = [*made_up(40), (90, "a" * 100), (91, "ab" * 30), (92, "é" * 45)]
    found = suffixes.without_repeated_strings(documents(rows), length, anchor, collection).collect()
    assert sorted((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found) == without_strings(rows, length)


def test_a_line_in_many_different_texts(documents):
    letters = "abcdefghijklmnopqrstuvwxyz"
    line = "".join(R.choices(letters, k=55))
    rows = []
    for i in range(400):
        before, after = ("".join(R.choices(letters, k=R.randrange(60))) for _ in range(2))
        # Some texts agree beyond the line, on one side or both.
        rows.append((i, before + "the same " * (i % 7 == 0) + line + " and more" * (i % 5 == 0) + after))
    found = suffixes.without_repeated_strings(documents(rows), 60, 15, collection=20).collect()
    assert sorted((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found) == without_strings(rows, 60)


def test_texts_move_once_for_repeated_strings(documents, monkeypatch):
    rounds, store = [], suffixes.stored
    monkeypatch.setattr(suffixes, "stored", lambda df, job: rounds.append(df) or store(df, job))
    rows = [(i, f"{i:04d}" * 15 + "a line in all of these texts" + f"{i * 7:05d}" * 12) for i in range(100)]
    found = suffixes.without_repeated_strings(documents([*rows, (100, rows[0][1])]), 60, 15, collection=20)
    found.collect()
    assert len(rounds) > 1
    assert not any("Join" in df._jdf.queryExecution().executedPlan().toString() for df in rounds)
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan


def test_hashes_with_many_pieces_are_marked():
    hashes, speaks = np.array([1, 1, 2, 2, 2, 2, 2, 3, 3, 4]), np.array([1, 1, 1, 0, 1, 1, 1, 1, 0, 1], bool)
    table = pa.table({"hash": hashes, "speaks": speaks})
    for size in (1, 2, 3, 10):
        out = pa.Table.from_batches(suffixes.marked(table.to_batches(max_chunksize=size), 2)).to_pylist()
        assert sorted((r["hash"], r["speaks"]) for r in out) == sorted(zip(hashes.tolist(), speaks.tolist()))
        assert [r["hash"] for r in out if r["hot"]] == [2] * 4 and all(r["speaks"] for r in out if r["hot"])


def test_hot_rows_are_settled_before_they_meet(documents):
    hashes, docs = np.array([7, 7, 9, 7, 7, 9]), np.array([3, 1, 2, 2, 3, 2])
    assert passages.between(hashes, docs).tolist() == [False, False, False, True, False, False]
    assert suffixes.beyond_two(np.array([4, 5, 4, 4, 5, 4])).tolist() == [False, False, False, True, False, True]
    rows = [(i, " ".join([f"own{i}", *PASSAGE])) for i in range(300)]
    left = {r["doc_id"]: r["text"] for r in passages.without_repeats(documents(rows)).collect()}
    assert left == {i: t if i == 0 else f"own{i}" for i, t in rows}


def test_texts_without_an_id_keep_their_own_words(documents):
    rows = [(None, " ".join(f"n{i}x{k}" for k in range(30 + i % 60))) for i in range(3000)]
    shared = [(None, f"{t} {' '.join(PASSAGE)} {t[::-1]}") for _, t in rows[::2]]
    table = documents([(1, " ".join(PASSAGE)), *shared, *rows[1::2]])
    want = sorted([" ".join(PASSAGE), *(f"{t} {t[::-1]}" for _, t in rows[::2]), *(t for _, t in rows[1::2])])
    assert sorted(r["text"] for r in passages.without_repeats(table).collect()) == want
    kept = suffixes.without_repeated_strings(documents([*shared[:1500], *rows[1::2]]), 150, 40).collect()
    alone = {t.encode() for _, t in rows[1::2]}
    assert alone <= {bytes(r["kept"]) for r in kept}


def test_a_repeated_row_loses_only_the_passage(documents):
    row = (2, " ".join(["before", *PASSAGE, *(f"after{i}" for i in range(20))]))
    found = passages.without_repeats(documents([(1, " ".join(PASSAGE)), row, row])).where("doc_id = 2").collect()
    assert [r["text"] for r in found] == ["before " + " ".join(f"after{i}" for i in range(20))] * 2


def test_every_pair_within_the_radius_is_linked(spark):
    centres = [R.getrandbits(64) for _ in range(30)]
    prints = sorted({c ^ sum(1 << b for b in R.sample(range(64), R.randrange(0, 5))) for c in centres for _ in range(12)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "fp bigint")
    want = {(min(a, b), max(a, b)) for a in signed for b in signed
            if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3}
    for large in (1000, 3):
        assert set(map(tuple, simhash.links(df, large=large).collect())) == want


def test_odd_rows_and_no_rows(odd, documents):
    assert passages.without_repeats(odd).count() == suffixes.without_repeated_strings(odd).count() == 7
    groups = {(r[0], r[2]) for r in simhash.components(odd).collect()}
    assert {(1, 1), (2, 1), (4, 1), (3, 3), (5, 5)} <= groups
    one = simhash.one_of_each(odd)
    assert one.columns == odd.columns and sorted(r[0] or 0 for r in one.collect()) == [0, 1, 3, 5]
    empty = documents([])
    assert passages.without_repeats(empty).count() == suffixes.without_repeated_strings(empty).count() == 0
    assert simhash.components(empty).count() == simhash.one_of_each(empty).count() == 0
