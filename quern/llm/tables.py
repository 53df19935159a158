"""Reading the corpus tables, with a key for every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quern.session import line_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(line_table(data_dir, "documents"))


def row_key() -> Column:
    """A key of one document row: rows that share an id but not a text differ in it."""
    return F.xxhash64("doc_id", "text")


def keyed_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (NULL becomes empty) and ``row``, the key to join results on.

    Repeated rows share a key and therefore the same result; every other
    column of ``docs`` is left aside, whatever its name.
    """
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text")) \
        .withColumn("row", row_key())


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def joined_once(docs: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Rows of ``docs`` that have a result (``row`` and others), one for each ``key``.

    Rows of one key have the same id and text, so any of them stands for
    all; the choice is settled by a hash of their other columns.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    place = unused_name(docs, "place")
    numbered = Window.partitionBy("row").orderBy(place)
    # The caller's columns travel in a struct, whatever they are called.
    packed = docs.select(F.struct(*columns).alias("doc"), F.xxhash64(*columns).alias(place), key.alias("row"))
    return (packed.join(results, "row").withColumn("number", F.row_number().over(numbered))
            .where(F.col("number") == 1).drop("row", "number", place))
