"""Text columns as flat numpy arrays: words, their hashes, and hashes of word windows.

An Arrow text column is one buffer of UTF-8 bytes with offsets. The
functions here find words and hash them for a whole batch at once, so the
cost per word is a few array operations instead of a Python object.
Words are runs of bytes other than space and tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Bytes handled at once; temporaries are a few dozen times this size.
SLICE_BYTES = 1 << 20

# Odd multiplier (modulo 2**64) of the polynomial hashes, and its inverse.
_MULT = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULT, -1, 2 ** 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2 ** 63, 256, dtype=np.uint64)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes.

    A longer text is a run of its own: rows are never cut.
    """
    _, offsets = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column without nulls and the offsets of its rows."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if len(column) == 0 or column.buffers()[1] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = column.buffers()[2]
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of a run of texts: byte ranges, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def words(column: pa.Array) -> Words:
    """Find the words of every text; a word never crosses two texts."""
    data, rows = text_bytes(column)
    inside = ~IS_SPACE[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = rows[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, rows))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all others (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_UP, _DOWN = _powers(_MULT, SLICE_BYTES + 1), _powers(_INVERSE, SLICE_BYTES + 1)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range: equal bytes give equal hashes wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    n = len(data) + 1
    up, down = (_UP, _DOWN) if n <= len(_UP) else (_powers(_MULT, n), _powers(_INVERSE, n))
    sums = np.zeros(n, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:n - 1], out=sums[1:])
    h = (sums[ends] - sums[starts]) * down[starts]
    return mix(h ^ (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def word_hashes(w: Words) -> np.ndarray:
    return range_hashes(w.data, w.starts, w.ends)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` consecutive items from each position on.

    Windows are taken over the whole run; ``window_mask`` tells those that
    lie in one text.
    """
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= np.uint64(_MULT)
        out += hashes[k:k + n]
    return mix(out)


def window_mask(offsets: np.ndarray, size: int) -> np.ndarray:
    """True where ``size`` items from a position on belong to one text."""
    total = int(offsets[-1])
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(total)
    return left[:max(0, total - size + 1)] >= size


def sliding(values: np.ndarray, width: int, op) -> np.ndarray:
    """``op`` (minimum or maximum) over every ``width`` consecutive values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = op(values[:len(values) - step], values[step:])
        span += step
    return values


def window_minima(values: np.ndarray, valid: np.ndarray, width: int) -> np.ndarray:
    """True at positions that hold the least value of some window of ``width`` positions.

    ``valid`` marks windows that count, by their first position. Whether a
    position is the least of a window depends on that window alone, so two
    equal stretches of at least one window choose the same positions.
    """
    chosen = np.zeros(len(values), bool)
    if len(values) < width:
        return chosen
    least = np.where(valid[:len(values) - width + 1], sliding(values, width, np.minimum),
                     values.dtype.type(0))
    padded = np.zeros(len(values) + width - 1, values.dtype)
    padded[width - 1:width - 1 + len(least)] = least
    return sliding(padded, width, np.maximum) == values


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers ``starts[i] .. starts[i] + counts[i] - 1`` of all ``i``, in order."""
    total = int(counts.sum())
    first = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - first, counts)
