"""Mix sources to target weights by cutting each one at an exact budget of words.

Every row gets a random key from its content, so reruns agree. Rows are
range-sorted by source and key; running sums inside each range plus the
totals of earlier ranges give each row the number of words before it in
its source. A source's budget is a number of full passes over it (epochs)
and a rest; the rest takes rows from the front of the random order until
it is used up, cutting the last one at the budget's word.

A source never goes through one task: the sort spreads it over ranges, and
only one row for each range and source is summed up across them.

Words are runs of characters other than space and tab to carriage return.
A NULL or empty text has none and is never taken. A NULL source is a source of its own, ordered last.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quern.llm.tables import documents, joined_once, unused_name
from quern.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# Relative weights, repeated over the sources in order.
WEIGHTS = (5, 2, 1)
# Words of the mix for each word of all sources together.
SHARE = 1.5
# Passes over one source at most.
EPOCHS = 2.0


def targets(sizes: Sequence[int], weights: Sequence[float], total: float,
            epochs: float = EPOCHS) -> list[float]:
    """Share ``total`` by weight; what is over ``epochs`` times a size goes to the other sources."""
    out, free, left = [0.0] * len(sizes), list(range(len(sizes))), float(total)
    while free:
        weight = sum(weights[i] for i in free)
        full = [i for i in free if left * weights[i] / weight > epochs * sizes[i]]
        for i in full or free:
            out[i] = epochs * sizes[i] if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(out[i] for i in full)
        free = [i for i in free if i not in full]
    return out


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   epochs: float = EPOCHS) -> DataFrame:
    """``source, source_size, target``: one row for each source.

    Sources are labels chosen by people, a short list beside the documents;
    their sizes are summed in the cluster and shared out here.
    """
    spark = sized.sparkSession
    sums = sized.groupBy("source").agg(F.sum("size").alias("n")).collect()
    # UTF-8 order is the order of code points.
    rows = sorted(sums, key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [int(r["n"]) for r in rows]
    goals = targets(sizes, [weights[i % len(weights)] for i in range(len(rows))],
                    share * sum(sizes), epochs)
    return spark.createDataFrame(
        [(r["source"], n, float(t)) for r, n, t in zip(rows, sizes, goals)],
        "source string, source_size bigint, target double")


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the range's number and, for each row, the words before it in its range and source."""
    part, last, carry = TaskContext.get().partitionId(), None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        size = batch.column("size").to_numpy()
        codes = pc.dictionary_encode(batch.column("source"), null_encoding="encode")
        code = codes.indices.to_numpy()
        begins = np.flatnonzero(np.r_[True, code[1:] != code[:-1]])
        before = np.cumsum(size) - size
        base = before[begins].copy()
        if (codes.dictionary[int(code[0])].as_py(),) == last:
            base[0] -= carry
        before = before - np.repeat(base, np.diff(np.r_[begins, len(size)]))
        last, carry = (codes.dictionary[int(code[-1])].as_py(),), int(before[-1] + size[-1])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(size), part, np.int32)), pa.array(before)],
            [*batch.schema.names, "part", "before"])


def running_sums(sized: DataFrame) -> DataFrame:
    """Rows with ``position``: the words before them in their source's random order.

    ``sized`` holds ``source``, ``key``, ``size`` and columns to carry along.
    """
    schema = ", ".join(f"`{n}` {t}" for n, t in sized.dtypes) + ", part int, before bigint"
    others = [c for c in sized.columns if c not in ("source", "key")]
    ordered = (sized.repartitionByRange("source", "key")
               .sortWithinPartitions("source", "key", *others))
    ranged = stored(ordered.mapInArrow(_running, schema), "mix-order")
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranged.groupBy("source", "part").agg(F.sum("size").alias("n"))
             .select(F.col("source").alias("s"), F.col("part").alias("p"),
                     F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("skipped")))
    # A range holds a stretch of the sorted sources: as many rows as ranges and sources together.
    return (ranged.join(F.broadcast(parts), F.col("part").eqNullSafe(F.col("p"))
                        & F.col("source").eqNullSafe(F.col("s")))
            .withColumn("position", F.col("before") + F.col("skipped"))
            .drop("part", "before", "s", "p", "skipped"))


def _row() -> Column:
    return F.xxhash64("doc_id", "text", "source")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
        epochs: float = EPOCHS) -> DataFrame:
    """``doc_id, row, size, source_size, target, taken`` for each row of ``docs``.

    ``taken`` counts the words the mix takes, repeats included; ``row`` is
    the hash that tells rows with one id apart.
    """
    sized = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "source",
        _row().alias("row"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
    ).withColumn("key", F.xxhash64(F.lit("mix"), "row"))
    goals = source_targets(sized, weights, share, epochs)
    rows = running_sums(sized).join(F.broadcast(goals.withColumnRenamed("source", "s")),
                                    F.col("source").eqNullSafe(F.col("s")))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.floor(F.col("target") - passes * F.col("source_size"))
    partial = F.least(F.col("size"), F.greatest(rest - F.col("position"), F.lit(0)))
    return rows.select("doc_id", "row", "size", "source_size", "target",
                       (passes * F.col("size") + partial).cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                    epochs: float = EPOCHS) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, as often as they are taken.

    The last document of a source ends at the budget's last word.
    """
    taken = (mix(docs, weights, share, epochs).groupBy("row")
             .agg(F.sum("taken").alias("taken"), F.max("size").alias("size")).where(F.col("taken") > 0))
    rows = joined_once(docs, _row(), taken)
    copies = F.floor(F.col("taken") / F.col("size")).cast("int")
    whole = rows.select("doc", F.explode(F.array_repeat(F.lit(1), copies)).alias("copy")).select("doc.*")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, texts = batch.schema.get_field_index("text"), []
            for text, words in zip(batch.column("text").to_pylist(), batch.column(last).to_pylist()):
                ends = (m.end() for m in re.finditer(WORD, text))
                texts.append(text[:next(end for n, end in enumerate(ends, 1) if n == words)])
            batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            yield batch.select(docs_columns)

    last, docs_columns = unused_name(docs, "words"), docs.columns
    part = (rows.withColumn("rest", F.col("taken") % F.col("size")).where(F.col("rest") > 0)
            .select("doc.*", F.col("rest").alias(last)).mapInArrow(cut, docs.schema))
    return whole.unionByName(part)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix(documents(spark, data_dir)).drop("row")
