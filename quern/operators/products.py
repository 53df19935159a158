"""Sparse matrix product over a shared inner index.

Cells are dealt to pairs of a row band of the left and a column band of the
right matrix, and to stretches of the inner index, so a long or hot inner
index spreads over tasks. A cell only goes where the other matrix has cells
to meet it. Each task streams its cells sorted by band pair and inner index,
multiplies one small dense piece at a time (only rows, columns and inner
indices that occur), and adds the products up before anything leaves it;
what remains is one partial sum per result cell and stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a left band, columns of a right band, and inner indices multiplied at once.
BAND = 512
# Inner pieces whose products one task adds up.
STRETCH = 16

_KEYS = ("row_band", "col_band", "stretch", "piece")


def _piece(rows: np.ndarray, cols: np.ndarray, v: np.ndarray, left: np.ndarray,
           total: np.ndarray, met: np.ndarray) -> None:
    """Add one piece's product to ``total`` and how many pairs met to ``met``."""
    inner = np.intersect1d(cols[left], rows[~left])
    if not len(inner):
        return
    a_keep, b_keep = left & np.isin(cols, inner), ~left & np.isin(rows, inner)
    i, i_at = np.unique(rows[a_keep], return_inverse=True)
    j, j_at = np.unique(cols[b_keep], return_inverse=True)
    a, b = np.zeros((len(i), len(inner))), np.zeros((len(inner), len(j)))
    a_listed, b_listed = np.zeros(a.shape, np.float32), np.zeros(b.shape, np.float32)
    a_at = i_at, np.searchsorted(inner, cols[a_keep])
    b_at = np.searchsorted(inner, rows[b_keep]), j_at
    a[a_at], b[b_at], a_listed[a_at], b_listed[b_at] = v[a_keep], v[b_keep], 1, 1
    place = np.ix_(i % len(total), j % len(total))
    total[place] += a @ b
    met[place] |= a_listed @ b_listed > 0


def _multiply(batches: Iterator[pa.RecordBatch], band: int) -> Iterator[pa.RecordBatch]:
    """Products of sorted cells; a band pair's sums leave when its stretch ends."""
    key, parts = None, []
    total, met = np.zeros((band, band)), np.zeros((band, band), bool)

    def close_piece() -> None:
        if parts:
            _piece(*(np.concatenate(c) for c in zip(*parts)), total, met)
            parts.clear()

    def close_stretch() -> Iterator[pa.RecordBatch]:
        close_piece()
        i, j = np.nonzero(met)
        if len(i):
            yield pa.RecordBatch.from_arrays(
                [pa.array(i + key[0] * band), pa.array(j + key[1] * band), pa.array(total[i, j])], ["i", "j", "v"])
        total[:], met[:] = 0, False

    for batch in batches:
        keys = np.stack([batch.column(k).to_numpy() for k in _KEYS], 1)
        cells = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("i", "j", "v", "left")]
        edges = np.r_[0, np.flatnonzero((np.diff(keys, axis=0) != 0).any(1)) + 1, len(keys)]
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if a == b:
                continue
            new = tuple(keys[a].tolist())
            if key is not None and new != key:
                if new[:3] != key[:3]:
                    yield from close_stretch()
                else:
                    close_piece()
            key = new
            parts.append([c[a:b] for c in cells])
    if key is not None:
        yield from close_stretch()


def multiply(left: DataFrame, right: DataFrame) -> DataFrame:
    """``i, j, v`` of the product of two matrices given as distinct cells ``i, j, v``.

    A cell exists where at least one inner index is listed on both sides,
    even if the sum is 0.
    """
    def banded(cells: DataFrame, inner: str, outer: str, band: str) -> DataFrame:
        return cells.select("i", "j", "v", F.expr(f"{inner} div {BAND}").alias("piece"),
                            F.expr(f"{outer} div {BAND}").alias(band))

    a, b = banded(left, "j", "i", "row_band"), banded(right, "i", "j", "col_band")
    a_bands, b_bands = a.select("piece", "row_band").distinct(), b.select("piece", "col_band").distinct()
    dealt = (a.join(b_bands, "piece").withColumn("left", F.lit(True))
             .unionByName(b.join(a_bands, "piece").withColumn("left", F.lit(False)))
             .withColumn("stretch", F.expr(f"piece div {STRETCH}")))
    band = BAND
    products = (dealt.repartition(*_KEYS[:3]).sortWithinPartitions(*_KEYS)
                .select(*_KEYS, "i", "j", "v", "left").mapInArrow(lambda batches: _multiply(batches, band), "i bigint, j bigint, v double"))
    return products.groupBy("i", "j").agg(F.sum("v").alias("v"))
