"""Simple-8b: variable numbers of integers packed into 64-bit words.

The top four bits of a word select how many values it holds and how wide
each is; the other 60 bits hold the values, the first one lowest. Values
come in blocks of fixed length: every block starts a new word, and the
word where it starts is stored, so blocks decode on their own and side by
side. A value of more than 60 bits takes two words: one with selector 0 for
its low 60 bits, then one that holds the others as a value.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
# Values per word and bits per value, by selector; selector 0 holds the low bits of the next word's value.
COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([60, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_SHIFT = np.uint64(60)
_LOW = np.uint64((1 << 60) - 1)

_SHORT = np.frexp(np.arange(1 << 16, dtype=np.float64))[1].astype(np.uint8)


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits each value needs (one too many at most, from 2**53 up)."""
    if values.max() < len(_SHORT):
        return _SHORT[values.astype(np.int64)]
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def _selectors(bits: np.ndarray) -> np.ndarray:
    """The selector that holds most values from each position of a row on.

    ``bits`` has 120 more columns than there are positions; places past a
    block's end hold 255, so no word reaches beyond its block.
    """
    n = bits.shape[1] - 120
    best = np.zeros((bits.shape[0], n), np.uint8)
    widest, span = bits, 1
    for selector in range(15, 0, -1):
        count, width = int(COUNTS[selector]), int(WIDTHS[selector])
        while span < count:
            step = min(span, count - span)
            widest = np.maximum(widest[:, :widest.shape[1] - step], widest[:, step:])
            span += step
        fits = widest[:, :n] <= width
        if not fits.any():  # then no longer and narrower run fits either
            break
        np.copyto(best, np.uint8(selector), where=fits)
    return best


def encode(values: np.ndarray, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Pack unsigned values; return the words and the first word of each block."""
    values = np.asarray(values, np.uint64)
    if not len(values):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    blocks = -(-len(values) // block)
    bits = np.full((blocks, block + 120), 255, np.uint8)
    flat = np.full(blocks * block, 255, np.uint8)
    flat[:len(values)] = _bits(values)
    bits[:, :block] = flat.reshape(blocks, block)
    best = _selectors(bits)
    sizes = np.full(blocks, block)
    sizes[-1] = len(values) - (blocks - 1) * block
    begins = np.zeros((blocks, block), bool)
    at, row = np.zeros(blocks, np.int64), np.arange(blocks)
    while len(row):
        begins[row, at] = True
        at = at + np.maximum(COUNTS[best[row, at]], 1)
        more = at < sizes[row]
        at, row = at[more], row[more]
    first = np.flatnonzero(begins)
    selector = best.reshape(-1)[first]
    escaped = np.flatnonzero(selector == 0)
    packed = np.zeros(len(first), np.uint64)
    for s in np.unique(selector):
        of = selector == s
        if s == 0:
            packed[of] = np.uint64(15) << _SHIFT | values[first[of]] >> _SHIFT
            continue
        at, word = first[of], np.full(int(of.sum()), np.uint64(s) << _SHIFT)
        for k in range(COUNTS[s] if WIDTHS[s] else 0):
            word |= values[at + k] << np.uint64(k * WIDTHS[s])
        packed[of] = word
    offsets = np.searchsorted(first, np.arange(blocks) * block)
    packed = np.insert(packed, escaped, values[first[escaped]] & _LOW)
    return packed, offsets + np.searchsorted(escaped, offsets)


def decode(words: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` values packed in ``words``."""
    out = np.zeros(total, np.uint64)
    if not total:
        return out
    counts = COUNTS[(words >> _SHIFT).astype(np.int64)]
    n = int(np.searchsorted(np.cumsum(counts), total)) + 1
    packed = words[:n]
    selector = packed >> _SHIFT
    first = np.cumsum(counts[:n]) - counts[:n]
    for s in np.unique(selector).astype(int):
        of = selector == s
        if s == 0:
            continue
        at, word, mask = first[of], packed[of], np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s] if WIDTHS[s] else 0):
            out[at + k] = (word >> np.uint64(k * WIDTHS[s])) & mask
    low = np.flatnonzero(selector == 0)
    out[first[low]] = out[first[low]] << _SHIFT | packed[low] & _LOW
    return out
