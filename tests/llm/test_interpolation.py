"""Deleted interpolation against counts in plain dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from conftest_texts import LONG
from pyspark.sql import functions as F

from quern.llm import interpolation, ngrams

ORDER = interpolation.ORDER


def made_up(n):
    rng = random.Random(3)
    names = ["ada", "Bob", "cy", "the", "a", "dog", "Cat", "saw", "met", "in", "park", "é", "."]
    texts = [" ".join(rng.choice(names) for _ in range(rng.randrange(0, 40))) for _ in range(n)]
    return list(enumerate([*texts, texts[0], texts[0], None, "", "only here", "tab\tand\nline", LONG[:9000]]))


def tokens(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for white in "\t\n\v\f\r":
        lower = lower.replace(white, " ")
    return [*(w for w in lower.split(" ") if w), None]


def sequences(words):
    padded = [None] * (ORDER - 1) + words
    return [[tuple(padded[i + ORDER - 1 - k:i + ORDER]) for k in range(ORDER)] for i in range(len(words))]


def plain(rows, trained):
    """``id -> (tokens, known, N, base, score)`` from dictionaries."""
    counts, n_texts = Counter(), 0
    for i, text in rows:
        if trained(i):
            n_texts += 1
            counts.update(s for place in sequences(tokens(text)) for s in place)
    total = sum(n for s, n in counts.items() if len(s) == 1)
    known = sum(len(s) == 1 for s in counts)

    def parts(place, own=Counter(), own_texts=0, own_words=0):
        """Relative frequencies by length, and the context's bucket."""
        shares, bucket = [(counts[place[0]] - own[place[0]]) / max(total - own_words, 1)], 0
        for k in range(1, ORDER):
            context = place[k][:-1]
            seen = n_texts - own_texts if set(context) == {None} else counts[context] - own[context]
            shares.append((counts[place[k]] - own[place[k]]) / seen if seen else 0.0)
            if seen:
                bucket = (k - 1) * interpolation.FREQUENCIES + 1 + int(math.log2(seen))
        return shares, bucket

    cells = Counter()
    for i, text in rows:
        if trained(i):
            places = sequences(tokens(text))
            own = Counter(s for place in places for s in place)
            for place in places:
                shares, bucket = parts(place, own, 1, len(places))
                cells[int(interpolation._cells(np.array(shares)[:, None], np.array([bucket]))[0])] += 1
    keys = sorted(cells)
    weights = interpolation.learned_weights(np.array(keys, np.int64), np.array([cells[k] for k in keys]), ORDER, known)
    out = {}
    for i, text in rows:
        places = sequences(tokens(text))
        score = 0.0
        for place in places:
            shares, bucket = parts(place)
            score += math.log10(sum(w * s for w, s in zip(weights[:, bucket], [*shares, 1 / (known + 1)])))
        base = sum(math.log10((counts[p[0]] + 1) / (total + known + 1)) for p in places)
        out[i] = (len(places), sum(counts[p[0]] > 0 for p in places), total, base, score)
    return out


@pytest.mark.parametrize("slice_words,range_keys", [(1_500_000, 4_000_000), (200, 100)])
def test_scores_equal_plain_counts(spark, documents, monkeypatch, slice_words, range_keys):
    monkeypatch.setattr(ngrams, "SLICE_WORDS", slice_words)
    monkeypatch.setattr(ngrams, "RANGE_KEYS", range_keys)
    rows = made_up(60)
    got = interpolation.scores(documents(rows).repartition(3), F.col("doc_id") % 5 != 1).collect()
    want = plain(rows, lambda i: i % 5 != 1)
    assert len(got) == len(rows)
    for r in got:
        assert r["held_out"] == (r["doc_id"] % 5 == 1)
        assert tuple(r)[2:5] == want[r["doc_id"]][:3]
        assert tuple(r)[5:] == pytest.approx(want[r["doc_id"]][3:], rel=1e-9)


def test_chances_behind_any_context_add_up_to_one():
    cells = interpolation._cells(np.array([[0.01, 0.2], [0.5, 0.0], [0.0, 0.0]]), np.array([5, 0]))
    weights = interpolation.learned_weights(cells, np.array([10, 3]), 3, 100)
    assert weights.sum(0) == pytest.approx(np.ones(weights.shape[1]))
    assert not weights[1:3, 0].any() and not weights[2, :interpolation.FREQUENCIES + 1].any()


def test_held_out_texts_are_better_predicted_than_by_single_words(spark, documents):
    rng = random.Random(1)
    follow = {w: [f"w{rng.randrange(300)}" for _ in range(3)] for w in (f"w{i}" for i in range(300))}

    def text():
        out = ["w0"]
        for _ in range(60):
            out.append(rng.choice(follow[out[-1]]))
        return " ".join(out)

    got = interpolation.scores(documents([(i, text()) for i in range(400)]), F.col("doc_id") % 7 != 2)
    held = got.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.4 * held[1]


def test_odd_rows(documents, odd):
    got = interpolation.scores(odd, F.lit(None)).collect()
    assert len(got) == odd.count() and sum(r["doc_id"] is None for r in got) == 1
    assert all(r["train_tokens"] == 0 and r["score"] == pytest.approx(0) for r in got)
    assert interpolation.scores(documents([]), F.lit(True)).collect() == []
