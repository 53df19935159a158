"""Counting word sequences of a whole corpus, and giving every text its counts back.

Texts are stored as slices: the words of many texts as numbers into the
slice's own list of word hashes. A slice asks for the totals of its distinct
keys (hashes of words or of longer sequences) by sending them, sorted and
packed, to the tasks that own their hash range; each such task holds one
range as sorted arrays, adds up what the slices sent and answers every
slice in its own order. A frequent key comes once from each slice, so all
ranges are alike, and a number crosses the network packed, not as a row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.llm.arrays import mix, slices
from quern.storage import stored

# Words of one slice; a longer text makes a longer slice.
SLICE_WORDS = 3_000_000
# Words and sequences that one range task adds up, about.
RANGE_KEYS = 4_000_000
# Words of texts that are worked on together within a slice.
BLOCK_WORDS = 250_000
# Bits of a word's hash that are kept.
BITS = 52
# Of a longer sequence's hash, so many bits more than it takes to number all words: a sequence
# that was never seen is mistaken for another about once in 250,000 times.
SPARE_BITS = 18
# Parts of the slices that meet their answers one after the other.
TURNS = 3
# Words of a slice that are numbered by their frequency.
SHORT = 1 << 14

SLICES = "slice bigint, ids array<bigint>, marks array<bigint>, counts array<int>, words binary, text binary"
SLICE_SCHEMA = pa.schema([("slice", pa.int64()), ("ids", pa.list_(pa.int64())), ("marks", pa.list_(pa.int64())),
                          ("counts", pa.list_(pa.int32())), ("words", pa.binary()), ("text", pa.binary())])
_MULT = np.uint64(0x9E3779B97F4A7C15)


def pack(values: np.ndarray, rising: bool = False) -> bytes:
    """Whole numbers from 0 on, byte by byte; sorted ones as differences."""
    values = values.astype("<u8", copy=False)
    if rising:
        values = np.diff(values, prepend=np.uint64(0))
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes)


def unpack(packed: bytes, rising: bool = False) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(8, -1)
    values = np.ascontiguousarray(planes.T).view("<u8").reshape(-1)
    return np.cumsum(values, dtype=np.uint64) if rising else values


def pack_text(numbers: np.ndarray) -> bytes:
    """A text as word numbers; the most frequent ones come first, which packs better."""
    n = np.bincount(numbers)
    frequent = np.argsort(-n, kind="stable")[:SHORT]
    code = np.arange(len(n)) + SHORT
    code[frequent] = np.arange(len(frequent))
    return pack(np.r_[len(frequent), frequent, code[numbers]])


def unpack_text(packed: bytes) -> np.ndarray:
    values = unpack(packed).astype(np.int64)
    frequent, code = values[1:1 + values[0]], values[1 + values[0]:]
    return np.where(code < SHORT, frequent[np.minimum(code, len(frequent) - 1)], code - SHORT)


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, sorted, and the number of each place's key; takes half the memory of ``np.unique``."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    keys = keys[new]
    numbers = np.empty(len(order), np.int32)
    numbers[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return keys, numbers


def pack_counts(counts: np.ndarray, numbers: np.ndarray) -> bytes:
    """``counts[numbers]`` as numbers into a list of the distinct counts, frequent ones first."""
    values, value = np.unique(counts, return_inverse=True)
    n = np.bincount(value, np.bincount(numbers, minlength=len(counts)), len(values))
    order = np.argsort(-n, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    packed = np.empty(1 + len(values) + len(numbers), np.int64)
    packed[0], packed[1:1 + len(values)] = len(values), values[order]
    np.take(place[value], numbers, out=packed[1 + len(values):])
    return pack(packed)


def unpack_counts(packed: bytes) -> np.ndarray:
    found = unpack(packed).view(np.int64)
    return found[1:1 + found[0]][found[1 + found[0]:]]


def shortened(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - BITS)


def followed(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of the sequences ``before`` with ``word`` behind them."""
    return shortened(mix(before * _MULT + word))


def sliced(texts: DataFrame, hashes: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Store the words of all ``texts`` (``id``, ``mark``, ``text``) in slices.

    ``hashes`` returns the word hashes of a batch and the number of words of
    each text. ``id`` and ``mark`` (both bigint) are kept with their text;
    texts without words are left out.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts = TaskContext.get().partitionId() << 32, []

        def emit() -> pa.RecordBatch:
            nonlocal number, parts
            words, text = np.unique(np.concatenate([p[3] for p in parts]), return_inverse=True)
            number += 1
            columns = [[number], *[[np.concatenate([p[k] for p in parts])] for k in range(3)],
                       [pack(words, True)], [pack_text(text)]]
            parts = []
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SLICE_SCHEMA)], schema=SLICE_SCHEMA)

        for batch in batches:
            for part in slices(batch, "text"):
                found, counts = hashes(part)
                worded = counts > 0
                if not worded.any():
                    continue
                parts.append((part.column("id").to_numpy()[worded], part.column("mark").to_numpy()[worded],
                              counts[worded].astype(np.int32), shortened(found)))
                if sum(len(p[3]) for p in parts) >= SLICE_WORDS:
                    yield emit()
        if parts:
            yield emit()

    return stored(texts.select("id", "mark", "text").mapInArrow(cut, SLICES), "text-slices")


class Texts:
    """The texts of one stored slice; ``words`` are sorted hashes and ``text`` numbers into them.

    ``stored`` is the slice's row, with whatever else was stored in it.
    """

    def __init__(self, row: dict):
        self.stored = row
        self.slice, self.ids, self.marks = row["slice"], np.array(row["ids"], np.int64), np.array(row["marks"], np.int64)
        self.counts = np.array(row["counts"], np.int64)
        self.offsets = np.r_[0, np.cumsum(self.counts)]
        self.words, self.text = unpack(row["words"], True), unpack_text(row["text"])


def text_blocks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``BLOCK_WORDS`` words."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_WORDS, side="right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


def own_counts(row: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """How often the sequence at each place occurs in its own text."""
    _, number, n = np.unique(row * (int(numbers.max()) + 1) + numbers, return_inverse=True, return_counts=True)
    return n[number]


REQUESTS = "slice bigint, part int, kind int, keys binary, numbers array<binary>"
REQUESTED = pa.schema([("slice", pa.int64()), ("part", pa.int32()), ("kind", pa.int32()), ("keys", pa.binary()),
                       ("numbers", pa.list_(pa.binary()))])


def requests(slice_id: int, kind: int, keys: np.ndarray, numbers: list[np.ndarray], parts: int,
             bits: int = BITS) -> list[dict]:
    """Rows that ask for the totals of sorted ``keys`` of ``bits`` bits, one for each hash range that holds some."""
    bounds = np.array([(i << bits) // parts for i in range(1, parts)], np.uint64)
    edges = np.r_[0, np.searchsorted(keys, bounds), len(keys)]
    return [{"slice": slice_id, "part": p, "kind": kind, "keys": pack(keys[a:b], True),
             "numbers": [pack(n[a:b]) for n in numbers]}
            for p, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())) if b > a]


def ranges(slices_stored: DataFrame) -> tuple[int, int]:
    """How many hash ranges the words of all slices fill, and how many bits tell their sequences apart."""
    words = slices_stored.select(F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, n: a + n))).first()[0] or 1
    return math.ceil(words / RANGE_KEYS), min(BITS, SPARE_BITS + math.ceil(math.log2(words)))


def totals(asked: DataFrame) -> DataFrame:
    """Answers to ``requests``: ``slice, part, kind, numbers``, added up over all slices.

    For kind 0, one more of ``numbers`` is 1 for keys of which this slice is the first to ask, else 0.
    """
    schema = pa.schema([("slice", pa.int64()), ("part", pa.int32()), ("kind", pa.int32()), ("numbers", pa.list_(pa.binary()))])

    def add(table: pa.Table) -> pa.Table:
        rows = table.select(["slice", "part", "kind"]).to_pylist()
        lists = [unpack(k.as_py(), True) for k in table.column("keys")]
        ends = np.cumsum([len(x) for x in lists])[:-1]
        keys = np.concatenate(lists)
        del lists
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        new = np.r_[True, keys[1:] != keys[:-1]]
        starts, place = np.flatnonzero(new), np.empty(len(keys), np.int32)
        place[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
        numbers = table.column("numbers").to_pylist()
        answers = []
        for column in range(len(numbers[0])):
            sent = np.concatenate([unpack(n[column]) for n in numbers])
            answers.append(np.split(np.add.reduceat(sent[order], starts)[place], ends))
        if rows[0]["kind"] == 0:
            first = np.zeros(len(keys), np.int64)
            first[order[starts]] = 1
            answers.append(np.split(first, ends))
        for i, row in enumerate(rows):
            row["numbers"] = [pack(a[i]) for a in answers]
        return pa.Table.from_pylist(rows, schema=schema)

    return asked.groupBy("part", "kind").applyInArrow(add, "slice bigint, part int, kind int, numbers array<binary>")


def answered(table: pa.Table, kind: int) -> list[np.ndarray]:
    """The totals a slice received for its sorted keys of ``kind``, one array for each number."""
    rows = sorted((r for r in table.to_pylist() if r["kind"] == kind), key=lambda r: r["part"])
    return [np.concatenate([unpack(r["numbers"][i]) for r in rows]).astype(np.int64) for i in range(len(rows[0]["numbers"]))]


def with_totals(slices_stored: DataFrame, answers: DataFrame, use: Callable[[Texts, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Call ``use`` for every slice with its texts and the answers to it."""
    def both(left: pa.Table, right: pa.Table) -> pa.Table:
        return use(Texts(left.to_pylist()[0]), right)

    return slices_stored.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(both, schema)


def with_totals_in_turns(slices_stored: DataFrame, answers: DataFrame, use: Callable[[Texts, pa.Table], pa.Table],
                         schema: str, job: str) -> DataFrame:
    """``with_totals``, stored, for one part of the slices after the other.

    Texts must move to meet their answers; so only a part of them is on disk a second time.
    """
    # Both halves of a slice's number count from the start, one for tasks and one for the slices of a task.
    turn = F.pmod(F.shiftright("slice", 32) + F.col("slice").bitwiseAND((1 << 32) - 1), F.lit(TURNS))
    return reduce(DataFrame.unionByName, [
        stored(with_totals(slices_stored.where(turn == k), answers.where(turn == k), use, schema), job, drop_shuffles=True)
        for k in range(TURNS)])
