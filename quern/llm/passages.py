"""Remove passages that an earlier document already holds.

Every word covered by a window of ``WINDOW`` words is removed when the same
words also begin in a document with a smaller id. Windows are judged on the
input, so removing one passage never hides another.

The search doubles its length level by level. It starts with short windows
and keeps those that occur in two documents or more; only where they repeat
are windows of twice the length looked at, until the full length is reached
or nothing survives. On the way there not every window has to travel: the
least hash among the short windows inside a longer one stands for it, and
equal long windows choose the same one.

Each level sorts hashes by value and document. Equal ones are then
neighbours, read in a stream that remembers one document. Of a passage that
many documents hold, only the first and last document of every slice of
texts have to meet: those between them are settled where they are found and
spread over all partitions. The texts are shuffled once; all levels join the
same exchange.

Words are runs of bytes other than space and tab to carriage return. NULL
and empty texts have none. A NULL id counts as greater than all others.
Rows that share an id never remove each other's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.llm.arrays import sliding, slices, window_hashes, window_mask, window_minima, word_hashes, words
from quern.llm.tables import documents

WINDOW = 13
# Words of the first level; shorter windows repeat by chance.
SHORTEST = 6
_NO_ID = (1 << 63) - 1
_KEYS = ["doc", "copy"]


def levels(window: int = WINDOW) -> list[int]:
    """Window lengths, each about twice the one before; the last is ``window``."""
    out = [window]
    while out[0] // 2 >= SHORTEST:
        out.insert(0, out[0] // 2)
    return out


def between(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """True where both a smaller and a greater document have the same hash.

    Such a row is shared and not the first, whatever other tasks hold.
    """
    out = np.zeros(len(hashes), bool)
    if len(hashes):
        order = np.argsort(hashes)
        hashes, docs = hashes[order], docs[order]
        begins = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
        counts = np.diff(np.r_[begins, len(hashes)])
        low, high = (np.repeat(op.reduceat(docs, begins), counts) for op in (np.minimum, np.maximum))
        out[order] = (docs > low) & (docs < high)
    return out


def repeated(later_only: bool):
    """A pass over rows sorted by ``hash`` and ``doc`` that keeps those found in several documents.

    ``later_only`` leaves out the rows of the first document. A row settled
    before carries the complement of its place (a negative ``at``) and is kept.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first, shared = None, None, False  # the last hash, its first document, whether others have it
        waiting: list[pa.RecordBatch] = []      # rows of the last hash while only one document has it
        for batch in batches:
            if not batch.num_rows:
                continue
            hashes, docs, at = (batch.column(c).to_numpy() for c in ("hash", "doc", "at"))
            batch = batch.set_column(3, "at", pa.array(np.maximum(at, ~at)))
            begins = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
            counts = np.diff(np.r_[begins, len(hashes)])
            lead, goes_on = docs[begins].copy(), hashes[0] == key
            if goes_on:
                lead[0] = first
            later = (docs != np.repeat(lead, counts)) | (at < 0)
            several = np.logical_or.reduceat(later, begins)
            several[0] |= goes_on and shared
            if several[0] and goes_on:
                yield from waiting
            if several[0] or not goes_on or len(begins) > 1:
                waiting = []
            if not later_only and not several[-1]:
                waiting.append(batch.slice(int(begins[-1])).select(out))
            key, first, shared = hashes[-1], lead[-1], several[-1]
            yield batch.filter(pa.array(later if later_only else np.repeat(several, counts))).select(out)

    out = ["doc", "copy", "at"]
    return scan


def _windows(texts: pa.Array, lengths: list[int], level: int, survivors: list | None):
    """Row, first word and hash of the windows that one level compares."""
    w = words(texts)
    hashes, length = word_hashes(w), lengths[level]
    own, inside = window_hashes(hashes, length), window_mask(w.offsets, length)
    chosen = inside
    if survivors is not None:
        # A window counts only if the short window that stands for it was repeated.
        short = window_hashes(hashes, lengths[level - 1])
        width = length - lengths[level - 1] + 1
        counts = np.array([len(x) for x in survivors])
        kept = np.concatenate([np.asarray(x, np.int64) for x in survivors]) if len(survivors) else np.zeros(0, int)
        kept = kept + np.repeat(w.offsets[:-1], counts)
        alive = np.full(len(short), np.iinfo(np.uint64).max, np.uint64)
        alive[kept] = short[kept]
        if len(own):
            chosen = inside & (sliding(alive, width, np.minimum) == sliding(short, width, np.minimum))
    if level + 1 < len(lengths):
        chosen = chosen & window_minima(own, window_mask(w.offsets, lengths[level + 1]),
                                        lengths[level + 1] - length + 1)
    at = np.flatnonzero(chosen)
    row = np.searchsorted(w.offsets, at, "right") - 1
    return row, at - w.offsets[row], own[at].view(np.int64)


def _compared(texts: DataFrame, lengths: list[int], level: int) -> DataFrame:
    """``hash, doc, copy, at`` of one level; ``texts`` has ``survivors`` from the second level on."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                survivors = part.column("survivors").to_pylist() if level else None
                row, at, hashes = _windows(part.column("text"), lengths, level, survivors)
                docs = part.column("doc").to_numpy()[row]
                at = np.where(between(hashes, docs), ~at, at).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes), pa.array(docs), part.column("copy").take(pa.array(row)), pa.array(at)],
                    ["hash", "doc", "copy", "at"])

    return texts.mapInArrow(emit, "hash bigint, doc bigint, copy bigint, at int")


def repeated_windows(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc, copy, found``: first words of windows that an earlier document holds too."""
    lengths, survivors = levels(window), None
    for level in range(len(lengths)):
        last = level + 1 == len(lengths)
        rows = texts if survivors is None else texts.join(
            survivors.withColumnRenamed("found", "survivors"), _KEYS)
        # Settled rows need no company, so their documents spread them.
        ordered = (_compared(rows, lengths, level).repartition("hash", F.when(F.col("at") < 0, F.col("doc")))
                   .sortWithinPartitions("hash", "doc"))
        found = ordered.mapInArrow(repeated(later_only=last), "doc bigint, copy bigint, at int")
        # A list holds places in one document at most.
        survivors = found.groupBy(*_KEYS).agg(F.collect_list("at").alias("found"))
    return survivors


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: every row's remaining words, joined by one space."""
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc"),
        # Tells texts with one id apart.
        F.xxhash64(text).alias("copy"), text.alias("text"),
    ).repartition(*_KEYS)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                counts, removed, kept = [], [], []
                for text, found in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("found")):
                    own = text.split()  # bytes: splits at exactly the six ASCII white-space characters
                    counts.append(len(own))
                    if found.is_valid:
                        gone = np.zeros(len(own) + 1, np.int32)
                        starts = np.unique(found.values.to_numpy())  # a repeated row lists each place again
                        gone[starts] += 1
                        np.subtract.at(gone, starts + window, 1)
                        stay = np.flatnonzero(np.cumsum(gone[:-1]) == 0)
                        own = [own[i] for i in stay.tolist()]
                    removed.append(counts[-1] - len(own))
                    kept.append(b" ".join(own))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())], ["doc", "n_words", "n_removed", "text"])

    found = repeated_windows(texts, window)
    return (texts.join(found, _KEYS, "left").select("doc", "text", "found")
            .mapInArrow(strip, "doc bigint, n_words bigint, n_removed bigint, text string")
            .select(F.when(F.col("doc") != _NO_ID, F.col("doc")).alias("doc_id"), "n_words", "n_removed", "text"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of earlier ones, as counts and a hash of what is left."""
    return without_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
