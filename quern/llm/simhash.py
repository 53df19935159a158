"""SimHash near-duplicates by covering locality-sensitive hashing.

Each text gets a 64-bit fingerprint: a bit is set when more than half of
its shingle hashes set it. Two fingerprints are linked when they differ in
at most ``RADIUS`` bits, and linked fingerprints form components.

Links are found with a covering code: every bit position carries a short
nonzero label, and one table exists for every nonzero vector of the
labels' length. A table keeps the bits whose label has an odd product with
its vector. For any ``RADIUS`` positions some vector is orthogonal to all
their labels, so a pair within the radius agrees on everything that table
keeps: no link is missed, by construction and not only on average.

Equal fingerprints are reduced to one before the search. A bucket that
stays large is keyed again by the same code over the bits it left out, so
that what meets in one place is bounded by the few bits still free, not by
the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.llm.arrays import slices
from quern.llm.tables import documents, joined_once, keyed_documents
from quern.llm.workers import release
from quern.operators.components import component_labels
from quern.session import run_dir
from quern.storage import stored

SHINGLE = 3
RADIUS = 3
SEED = 42
# Fingerprints of a bucket beyond which its free bits are used to deal it out again.
LARGE_BUCKET = 1000
# Shingle hashes gathered before their bits are counted.
_CHUNK = 1 << 17


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of a text; zero when it has no word."""
    words = text.lower().split()  # bytes: A-Z only, and exactly the six ASCII white-space characters
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.r_[0, ends[:-1]]
    size = min(shingle, len(words))
    total = len(words) - size + 1
    starts, ends = starts[:total].tolist(), (ends[size - 1:] - 1).tolist()
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for i in range(0, total, _CHUNK):
        hashes = b"".join([digest(joined[a:b], SEED)
                           for a, b in zip(starts[i:i + _CHUNK], ends[i:i + _CHUNK])])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big", signed=True)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release()
    for batch in batches:
        for part in slices(batch, "text"):
            texts = part.column("text").cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("row"), pa.array([fingerprint(t) for t in texts], pa.int64())],
                ["doc_id", "row", "fingerprint"])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, row, fingerprint`` (a signed 64-bit integer) for every row."""
    return keyed_documents(docs).mapInArrow(_fingerprints, "doc_id bigint, row bigint, fingerprint bigint")


def covering_masks(bits: Sequence[int], radius: int = RADIUS) -> list[int]:
    """Masks over ``bits`` such that any ``radius`` of them are all left out by some mask."""
    masks = []
    for vector in range(1, 2 ** (radius + 1)):
        kept = [b for i, b in enumerate(bits)
                if ((1 + i % (2 ** (radius + 1) - 1)) & vector).bit_count() % 2]
        masks.append(sum(1 << b for b in kept))
    return masks


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _tables(masks: Sequence[int]) -> Column:
    """One entry for each mask: its number and what it keeps of the fingerprint."""
    return F.explode(F.array(*[
        F.struct(F.lit(t).alias("table"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key"))
        for t, m in enumerate(masks)]))


def buckets(distinct: DataFrame, radius: int = RADIUS, large: int = LARGE_BUCKET) -> DataFrame:
    """``fp, table, key``: the places where distinct fingerprints (``fp``) meet.

    A bucket of more than ``large`` fingerprints is dealt out again with
    masks over the bits that its table ignores.
    """
    masks = covering_masks(range(64), radius)
    keyed = stored(distinct.select("fp", _tables(masks).alias("t")).select("fp", "t.table", "t.key"),
                   "simhash-tables")
    crowded = stored(keyed.groupBy("table", "key").count().where(F.col("count") > large)
                     .drop("count"), "simhash-crowded")
    keyed_again = keyed.join(crowded, ["table", "key"])
    out = keyed.join(crowded, ["table", "key"], "left_anti").select("fp", "table", "key")
    for t, mask in enumerate(masks):
        free = [b for b in range(64) if not mask >> b & 1]
        finer = [mask | m for m in covering_masks(free, radius)]
        again = keyed_again.where(F.col("table") == t).select("fp", _tables(finer).alias("t"))
        out = out.unionByName(again.select(
            "fp", (F.col("t.table") + F.lit((t + 1) * len(masks))).alias("table"), "t.key"))
    return out


def links(distinct: DataFrame, radius: int = RADIUS, large: int = LARGE_BUCKET) -> DataFrame:
    """``src, dst``: all pairs of distinct fingerprints that differ in at most ``radius`` bits.

    Only pairs within the radius leave the join, and a fingerprint has a
    bounded number of them, however many documents there are.
    """
    left = buckets(distinct, radius, large)
    right = left.withColumnRenamed("fp", "other")
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= radius
    return (left.join(right, ["table", "key"]).where((F.col("fp") < F.col("other")) & near)
            .select(F.col("fp").alias("src"), F.col("other").alias("dst")).distinct())


def components(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the row's own
    included. A NULL or empty text has fingerprint zero and is linked like
    any other. Repeated rows give repeated results; a NULL id never names a
    component unless all its ids are NULL.
    """
    marked, named = _grouped(docs, radius)
    return (marked.join(named, F.col("fingerprint") == F.col("fp"))
            .select("doc_id", "fingerprint", "component_id"))


def _grouped(docs: DataFrame, radius: int) -> tuple[DataFrame, DataFrame]:
    """Stored fingerprints of all rows, and for each one (``fp``) its group: ``label, component_id``."""
    spark = docs.sparkSession
    marked = stored(fingerprints(docs), "simhash-fingerprints")
    distinct = stored(marked.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("first")),
                      "simhash-distinct")
    edges = stored(links(distinct.select("fp"), radius), "simhash-links")
    linked = component_labels(spark, distinct.select(F.col("fp").alias("id")), edges,
                              run_dir(spark, "simhash-stars"))
    first = stored(distinct.join(linked, F.col("fp") == F.col("id")), "simhash-labels")
    lowest = stored(first.groupBy("label").agg(F.min("first").alias("component_id")), "simhash-lowest")
    return marked, stored(first.select("fp", "label").join(lowest, "label"), "simhash-components")


def one_of_each(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """One row of every near-duplicate group, with all its columns: the one with the smallest id.

    A NULL id counts as greater than all others; equal ids are told apart
    by a hash of the text.
    """
    marked, named = _grouped(docs, radius)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    best = (marked.join(named, F.col("fingerprint") == F.col("fp")).groupBy("label")
            .agg(F.min(order).getField("row").alias("row")).select("row"))
    key = F.xxhash64(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")))
    return joined_once(docs, key, best).select("doc.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return components(documents(spark, data_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
