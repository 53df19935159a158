"""Sparse matrix product against plain sums over the inner index."""

from __future__ import annotations

import random

import pytest

from quern.operators import products


def plain(left, right):
    out = {}
    for (i, k), a in left.items():
        for (l, j), b in right.items():
            if k == l:
                out[i, j] = out.get((i, j), 0.0) + a * b
    return out


def frame(spark, cells):
    return spark.createDataFrame([(i, j, v) for (i, j), v in cells.items()], "i bigint, j bigint, v double").repartition(3)


@pytest.mark.parametrize("band,stretch", [(512, 16), (4, 1), (7, 2)])
def test_product_equals_plain_sums(spark, monkeypatch, band, stretch):
    monkeypatch.setattr(products, "BAND", band)
    monkeypatch.setattr(products, "STRETCH", stretch)
    rng = random.Random(band)
    left = {(rng.randrange(20), rng.randrange(30)): rng.choice([1.5, -2.0, 0.0, 3.25]) for _ in range(150)}
    right = {(rng.randrange(40), rng.randrange(15)): rng.choice([2.0, -1.0, 0.5]) for _ in range(150)}
    left |= {(i, 3): 1.0 for i in range(20)}  # one inner index that every row and column uses
    right |= {(3, j): 2.0 for j in range(15)}
    left |= {(10 ** 12, 5): 4.0}
    right |= {(5, 10 ** 13): -1.0, (10 ** 11, 1): 9.0}
    got = {(r["i"], r["j"]): r["v"] for r in products.multiply(frame(spark, left), frame(spark, right)).collect()}
    assert got == pytest.approx(plain(left, right))


def test_sums_of_zero_stay_and_unmatched_cells_vanish(spark):
    left, right = {(0, 0): 1.0, (0, 1): 1.0, (1, 7): 5.0}, {(0, 0): 2.0, (1, 0): -2.0}
    got = products.multiply(frame(spark, left), frame(spark, right)).collect()
    assert [tuple(r) for r in got] == [(0, 0, 0.0)]
    assert products.multiply(frame(spark, left), frame(spark, {(9, 9): 1.0})).collect() == []
