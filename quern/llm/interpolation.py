"""Language-model scores by deleted interpolation.

The probability of a word is a mixture of its relative frequencies behind
the last two words, behind the last word and anywhere, and of an even
share for every known word and one unknown. The mixture depends on how
often the context was seen: contexts fall into buckets by the length and the
frequency of their longest part that was seen, and each bucket has its own
weights.

Weights are learned by expectation-maximisation on held-out counts: each
training text is predicted from the counts of all others. What that takes of
a text is a histogram over buckets and rounded probabilities. Buckets learn
apart from each other, and only their weights reach the driver.
Scores use exact counts of all training texts.

Words are lower-cased (A-Z); every text ends with one end mark, which
counts as a word and stands before each text. A NULL text is empty. Repeated
rows each have a result, other columns are ignored, and an empty table gives
an empty result. Without training texts, all words are equally unlikely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.llm.arrays import range_hashes, words
from quern.llm.ngrams import (BITS, BLOCK_WORDS, REQUESTED, REQUESTS, Texts, answered, followed, numbered, own_counts,
                              pack_counts, ranges, requests, sliced, text_blocks, totals, unpack_counts, with_totals)
from quern.llm.tables import documents
from quern.storage import stored

# Longest sequence of words that is counted.
ORDER = 3
# Steps to a factor of two when probabilities are rounded for learning; the greatest number of steps is ``ROUNDED - 2``.
STEPS = 4
ROUNDED = 200
FREQUENCIES = 48
ROUNDS = 60

END = np.uint64(0x5DEECE66D1234567)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def ended_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of every text, each with an end mark."""
    w = words(batch.column("text"))
    found = range_hashes(_LOWER[w.data], w.starts, w.ends)
    return np.insert(found, w.offsets[1:], END), w.counts + 1


def sequences(texts: Texts, order: int, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The word sequences of a slice by length: sorted keys, and the one that ends at each place."""
    yield texts.words, texts.text.astype(np.int32)
    key, end = texts.words[texts.text], END >> np.uint64(64 - BITS)
    word, context = key, end
    for _ in range(order - 1):
        key = np.roll(key, 1)
        key[texts.offsets[:-1]] = context
        for a in range(0, len(key), BLOCK_WORDS):
            here = slice(a, a + BLOCK_WORDS)
            key[here] = followed(key[here], word[here])
        context = followed(np.array([context], np.uint64), np.array([end], np.uint64))[0]
        yield numbered(key >> np.uint64(BITS - bits))


def _shares(counts: list[np.ndarray], first: np.ndarray, texts_seen, all_words) -> tuple[np.ndarray, np.ndarray]:
    """Relative frequencies by length, and the bucket of each place's context.

    ``texts_seen`` is how often the end mark, which stands before each text, was counted.
    """
    shares = [counts[0] / np.maximum(all_words, 1)]
    bucket = np.zeros(len(first), np.int64)
    for length in range(1, len(counts)):
        context = np.where(first, texts_seen, np.roll(counts[length - 1], 1))
        seen = context > 0
        shares.append(np.where(seen, counts[length] / np.maximum(context, 1), 0.0))
        power = np.log2(np.maximum(context, 1)).astype(np.int64)
        bucket = np.where(seen, (length - 1) * FREQUENCIES + 1 + np.minimum(power, FREQUENCIES - 1), bucket)
    return np.array(shares), bucket


def _cells(shares: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """One number for each place's bucket and rounded relative frequencies."""
    cell = bucket
    with np.errstate(divide="ignore"):
        for share in shares:
            steps = np.where(share > 0, np.minimum(np.rint(-STEPS * np.log2(share)), ROUNDED - 2) + 1, 0)
            cell = cell * ROUNDED + steps.astype(np.int64)
    return cell


def learned_weights(cells: np.ndarray, n: np.ndarray, order: int, known: int) -> np.ndarray:
    """Mixture weights of every bucket, by expectation-maximisation over counted cells.

    The last weight belongs to the even share. A bucket without held-out
    words keeps even weights for the parts that its contexts can have.
    """
    shares, rest = [], cells
    for _ in range(order):
        rest, steps = np.divmod(rest, ROUNDED)
        shares.insert(0, np.where(steps > 0, 2.0 ** (-(steps - 1) / STEPS), 0.0))
    parts = np.array([*shares, np.full(len(cells), 1 / (known + 1))])
    buckets = (order - 1) * FREQUENCIES + 1
    possible = np.ones((order + 1, buckets))
    possible[0] = known > 0
    for length in range(1, order):
        possible[length, :(length - 1) * FREQUENCIES + 1] = 0  # a sequence needs a context of its length
    weights = possible / possible.sum(0)
    for _ in range(ROUNDS):
        if not len(cells):
            break
        mixed = weights[:, rest] * parts
        mixed *= n / mixed.sum(0)
        gained = np.array([np.bincount(rest, part, buckets) for part in mixed]) + 1e-3 * possible
        weights = gained / gained.sum(0)
    return weights


def fitted(cells: DataFrame, order: int, known: int) -> np.ndarray:
    """Weights of all buckets; each learns from its own cells, so buckets are spread over tasks."""
    def fit(table: pa.Table) -> pa.Table:
        found = table.column("cells").to_numpy()
        bucket = int(found[0]) // ROUNDED ** order
        weights = learned_weights(found, table.column("n").to_numpy(), order, known)[:, bucket]
        return pa.table({"bucket": [bucket], "weights": [weights]})

    weights = learned_weights(np.zeros(0, np.int64), np.zeros(0), order, known)
    learned = (cells.groupBy("cells").agg(F.sum("n").alias("n")).groupBy(F.expr(f"cells div {ROUNDED ** order}"))
               .applyInArrow(fit, "bucket bigint, weights array<double>"))
    for row in learned.collect():  # one row for each bucket, of which there are at most a few hundred
        weights[:, row["bucket"]] = row["weights"]
    return weights


def _counted(slices: DataFrame, order: int, parts: int, bits: int) -> DataFrame:
    """Ask for the training counts of all sequences of all slices."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                texts = Texts(row)
                training = np.repeat(texts.marks, texts.counts)
                for kind, (keys, numbers) in enumerate(sequences(texts, order, bits)):
                    n = np.bincount(numbers, training, len(keys)).astype(np.int64)
                    for asked in requests(texts.slice, kind, keys, [n], parts, bits if kind else BITS):
                        yield pa.RecordBatch.from_pylist([asked], schema=REQUESTED)

    return totals(slices.mapInArrow(ask, REQUESTS))


def scores(docs: DataFrame, training: Column, order: int = ORDER) -> DataFrame:
    """Score every row of ``docs`` with a model of the rows for which ``training`` is true.

    Columns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``; the scores are base-10 logarithms, the base one of a single-word
    model with one added to each count.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(training, F.lit(False)).cast("bigint").alias("mark"))
    # A NULL id is stored as 0 and told by the mark's second bit.
    texts = texts.select(F.coalesce("doc_id", F.lit(0)).alias("id"), "text",
                         (F.col("mark") + F.when(F.col("doc_id").isNull(), 2).otherwise(0)).alias("mark"))
    slices = sliced(texts, ended_words)
    parts, bits = ranges(slices)
    trained = F.zip_with("counts", "marks", lambda n, mark: n * (mark % 2))
    all_words = slices.select(F.sum(F.aggregate(trained, F.lit(0).cast("bigint"), lambda a, n: a + n))).first()[0] or 0

    def look(texts: Texts, answers: pa.Table) -> pa.Table:
        places, counts = [], []
        for kind, (_, numbers) in enumerate(sequences(texts, order, bits)):
            total, *new = answered(answers, kind)
            places.append(numbers)
            counts.append(total)
            if kind == 0:
                known = int(np.count_nonzero(new[0] & (total > 0)))
                end = int(total[np.searchsorted(texts.words, END >> np.uint64(64 - BITS))])
        cells = []
        for i, j in text_blocks(texts.offsets):
            here, lengths = slice(texts.offsets[i], texts.offsets[j]), texts.counts[i:j]
            row, first = np.repeat(np.arange(j - i), lengths), np.zeros(int(lengths.sum()), bool)
            first[np.cumsum(lengths) - lengths] = True
            training = texts.marks[i:j][row] % 2 == 1
            left = [c[p[here]] - np.where(training, own_counts(row, p[here]), 0) for c, p in zip(counts, places)]
            cells.append(_cells(*_shares(left, first, end - 1, all_words - lengths[row]))[training])
        cells, n = np.unique(np.concatenate(cells), return_counts=True)
        return pa.Table.from_pylist([{
            "ids": texts.ids, "marks": texts.marks, "counts": texts.counts, "known": known, "end": end,
            "found": [pack_counts(c, p) for c, p in zip(counts, places)], "cells": cells, "n": n}], schema=schema)

    longs = pa.list_(pa.int64())
    schema = pa.schema([("ids", longs), ("marks", longs), ("counts", longs), ("known", pa.int64()), ("end", pa.int64()),
                        ("found", pa.list_(pa.binary())), ("cells", longs), ("n", longs)])
    counted = stored(with_totals(slices, _counted(slices.withColumn("marks", F.transform("marks", lambda m: m % 2)), order, parts, bits), look,
                                 "ids array<bigint>, marks array<bigint>, counts array<bigint>, known bigint, end bigint, "
                                 "found array<binary>, cells array<bigint>, n array<bigint>"), "word-counts")
    known = counted.select(F.sum("known")).first()[0] or 0
    weights = fitted(counted.select(F.explode(F.arrays_zip("cells", "n")).alias("c")).select("c.cells", "c.n"), order, known)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            all_counts = [unpack_counts(f) for f in row["found"]]
            offsets = np.r_[0, np.cumsum(row["counts"])]
            for i, j in text_blocks(offsets):
                counts = [c[offsets[i]:offsets[j]] for c in all_counts]
                lengths, marks, starts = np.diff(offsets[i:j + 1]), np.array(row["marks"][i:j]), offsets[i:j] - offsets[i]
                first = np.zeros(len(counts[0]), bool)
                first[starts] = True
                shares, bucket = _shares(counts, first, row["end"], all_words)
                chance = (weights[:-1, bucket] * shares).sum(0) + weights[-1, bucket] / (known + 1)
                base = np.add.reduceat(np.log10(counts[0] + 1.0), starts) - lengths * np.log10(all_words + known + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"][i:j], pa.int64(), mask=marks >= 2), pa.array(marks % 2 == 0), pa.array(lengths),
                     pa.array(np.add.reduceat((counts[0] > 0).astype(np.int64), starts)),
                     pa.array(np.full(len(lengths), all_words)), pa.array(base),
                     pa.array(np.add.reduceat(np.log10(chance), starts))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return counted.select("ids", "marks", "counts", "found", "end").mapInArrow(
        score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
               "base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; one id in seven, by its checksum, is held out from learning."""
    return scores(documents(spark, data_dir), F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
