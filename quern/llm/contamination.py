"""Benchmark items inside documents, found through an edit-distance embedding.

Texts are sequences of lower-case words. A document window as long as an
item is contaminated when at most a fifth of the item's words were edited.
The CGK random walk turns that edit distance into a Hamming distance: it
copies words to an output three times as long and lets a random function of
the word and the step decide whether to move on, so two sequences fall back
into step after an edit. Sampled output places then serve as keys of a
locality-sensitive hash; ``WALKS`` independent walks bring a match of the
allowed distance into some table with high probability (recall is tested).
Each candidate is verified with its exact edit distance.

Only windows that share an unbroken run of words with an item are embedded:
if few words of an item were edited, some run between two edits is intact,
so nothing within the distance is left out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.llm.arrays import mix, range_hashes, slices, window_hashes, window_mask, words
from quern.llm.tables import documents, keyed_documents
from quern.session import line_table

# Share of an item's words that may be edited.
EDITS = 0.2
# Independent embeddings, and output places sampled from each.
WALKS = 16
SAMPLED = 3
# Bytes of benchmark text that tasks hold at once; more items are searched in blocks.
BLOCK_BYTES = 16 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SEED_BITS = 22


def allowed(size: int) -> int:
    return int(EDITS * size)


def _seed_size(size: int) -> int:
    """Words of a run that stays intact when the allowed number of words is edited (3 at most)."""
    edits = allowed(size)
    return min(3, -(-(size - edits) // (edits + 1)))


def embed(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Keys of the sampled walks over windows: one row for each walk, one column for each window."""
    at = np.zeros((WALKS, len(starts)), np.int64)
    keys = np.zeros((WALKS, len(starts)), np.uint64)
    walk = mix(np.arange(1, WALKS + 1, dtype=np.uint64))[:, None]
    steps = 3 * sizes
    # Each walk samples its own places, as shares of the output's length.
    shares = np.random.default_rng(7).random((WALKS, SAMPLED, 1))
    places = (shares * steps * 0.9).astype(np.int64)
    for step in range(int(places.max(initial=-1)) + 1):
        inside = at < sizes
        word = np.where(inside, hashes[np.minimum(starts + at, len(hashes) - 1)], np.uint64(0))
        for k in range(SAMPLED):
            taken = places[:, k] == step
            keys[taken] = mix(keys[taken] + word[taken] + np.uint64(k + 1))
        coin = (word ^ walk) * np.uint64(0x9E3779B97F4A7C15 + 2 * step)
        at += (coin >> np.uint64(63)).astype(np.int64)
    return mix(keys ^ walk)


def best_match(item: list[int], text: list[int]) -> tuple[int, int]:
    """Least edit distance of ``item`` to any part of ``text``, and where that part ends.

    The columns of the distance table are kept as bits of two integers
    (Myers' bit-vector algorithm).
    """
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        places[word] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best = (score, 0)
    for j, word in enumerate(text):
        same = places.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (full & ~(diagonal | up)), up & diagonal
        score += bool(rise & last) - bool(fall & last)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (full & ~(diagonal | rise)), rise & diagonal
        best = min(best, (score, j + 1))
    return best


class Items:
    """Benchmark items prepared for the search: word hashes, seeds and walk keys."""

    def __init__(self, ids: list, texts: list[str]):
        w = words(pa.array(texts, pa.string()))
        self.ids, self.offsets = ids, w.offsets
        self.hashes = range_hashes(_LOWER[w.data], w.starts, w.ends)
        self.sizes = w.counts
        seeds = defaultdict(list)
        for i in np.flatnonzero(self.sizes):
            size, own = _seed_size(int(self.sizes[i])), self.hashes[w.offsets[i]:w.offsets[i + 1]]
            for at, seed in enumerate(window_hashes(own, size)):
                seeds[size].append((int(seed), int(self.sizes[i]), at))
        self.seeds = {}
        for size, found in seeds.items():
            found = np.array(sorted(set(found)), np.uint64)
            marks = np.zeros(1 << _SEED_BITS, bool)
            marks[(found[:, 0] >> np.uint64(64 - _SEED_BITS)).astype(np.int64)] = True
            self.seeds[size] = marks, found[:, 0].copy(), found[:, 1:].astype(np.int64)
        self.tables: dict[tuple[int, int], list[int]] = defaultdict(list)
        real = np.flatnonzero(self.sizes)
        for walk, keys in enumerate(embed(self.hashes, w.offsets[real], self.sizes[real])):
            for i, key in zip(real.tolist(), keys.tolist()):
                self.tables[walk, key].append(i)

    def words_of(self, i: int) -> list[int]:
        return self.hashes[self.offsets[i]:self.offsets[i + 1]].tolist()

    def windows(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """``start, size`` of item-sized windows around every seed."""
        found = [np.zeros((0, 2), np.int64)]
        for size, (marks, seeds, places) in self.seeds.items():
            runs = window_hashes(hashes, size)
            at = np.flatnonzero(marks[(runs >> np.uint64(64 - _SEED_BITS)).astype(np.int64)]
                                & window_mask(offsets, size))
            first = np.searchsorted(seeds, runs[at], "left")
            count = np.searchsorted(seeds, runs[at], "right") - first
            for k in range(int(count.max(initial=0))):
                more = count > k
                length, before = places[first[more] + k].T
                found.append(np.stack([at[more] - before, length], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def search(self, hashes: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], tuple]:
        """Matches by row and item: the fewest edits, and the first word and end of that part."""
        near = self.windows(hashes, offsets)
        if not len(near):
            return {}
        # A window may begin before its text where words were cut from the item's front.
        middle = np.clip(near[:, 0] + near[:, 1] // 2, 0, len(hashes) - 1)
        row = np.searchsorted(offsets, middle, "right") - 1
        first = np.maximum(near[:, 0], offsets[row])
        size = np.minimum(near[:, 1], offsets[row + 1] - first)
        candidates = set()
        for walk, keys in enumerate(embed(hashes, first, near[:, 1])):
            for k, key in enumerate(keys.tolist()):
                for item in self.tables.get((walk, key), ()):
                    candidates.add((int(row[k]), item, int(first[k]), int(size[k])))
        matches: dict[tuple[int, int], tuple] = {}
        for r, item, start, length in sorted(candidates):
            spare = allowed(int(self.sizes[item]))
            low = max(int(offsets[r]), start - spare)
            high = min(int(offsets[r + 1]), start + length + spare)
            edits, end = best_match(self.words_of(item), hashes[low:high].tolist())
            if edits <= spare:
                place = low - int(offsets[r])
                matches[r, item] = min(matches.get((r, item), (edits, place, place + end)),
                                       (edits, place, place + end))
        return matches


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark in blocks of bounded size (one, for any usual benchmark)."""
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // BLOCK_BYTES))
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        yield Items([r["item_id"] for r in rows], [r["text"] for r in rows])


def _search_rows(items: Items, texts: pa.Array) -> dict[tuple[int, int], tuple]:
    w = words(texts)
    return items.search(range_hashes(_LOWER[w.data], w.starts, w.ends), w.offsets) if len(w.starts) else {}


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, edits, item_words, first_word, last_word``: each item found in each row.

    Rows without a match give no result, and so do NULL and empty texts and
    items without a word. The place is that of the closest match, give or
    take the allowed edits in front of it.
    """
    schema = "doc_id bigint, item_id bigint, edits int, item_words int, first_word bigint, last_word bigint"
    found = None
    for items in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                for part in slices(batch, "text"):
                    ids = part.column("doc_id").to_pylist()
                    rows = [(ids[r], items.ids[i], edits, int(items.sizes[i]), first, last)
                            for (r, i), (edits, first, last) in _search_rows(items, part.column("text")).items()]
                    yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in rows], kinds)

        names = [c.split()[0] for c in schema.split(", ")]
        kinds = pa.schema([(c.split()[0], pa.int32() if c.endswith(" int") else pa.int64())
                           for c in schema.split(", ")])
        block = keyed_documents(docs).select("doc_id", "text").mapInArrow(search, schema)
        found = block if found is None else found.unionByName(block)
    return found


def uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found, with all their columns."""
    for items in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = pa.record_batch([batch.column("text").fill_null("")], ["text"])
                keep, first = np.ones(batch.num_rows, bool), 0
                for part in slices(texts, "text"):
                    keep[[first + r for r, _ in _search_rows(shared.value, part.column("text"))]] = False
                    first += part.num_rows
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_items(documents(spark, data_dir), spark.read.parquet(line_table(data_dir, "benchmark")))
