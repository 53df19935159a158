"""Publishing a streaming aggregate as numbered snapshots.

An aggregate in complete mode hands every micro-batch the whole current
result; it is written as ``epoch=<batch id>``, so a replayed batch finds its
snapshot there. Readers take the newest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern import storage


def publish(out_dir: str):
    def write(batch: DataFrame, epoch: int) -> None:
        storage.store(batch, f"{out_dir}/epoch={epoch}", once=True)
    return write


def newest_rows(spark: SparkSession, out_dir: str, key: str) -> DataFrame:
    """The newest published row of every ``key``, where batches publish only the rows they changed."""
    changes = spark.read.option("basePath", out_dir).parquet(f"{out_dir}/epoch=*")
    columns = [c for c in changes.columns if c not in (key, "epoch")]
    return (changes.groupBy(key).agg(F.max_by(F.struct(*columns), "epoch").alias("row"))
            .select(key, *[F.col("row")[c].alias(c) for c in columns]))


def latest(spark: SparkSession, out_dir: str) -> DataFrame:
    epochs = [int(n[6:]) for n in storage.list_dirs(spark, out_dir)
              if n.startswith("epoch=") and storage.committed(spark, f"{out_dir}/{n}")]
    if not epochs:
        raise FileNotFoundError(f"no published snapshot under {out_dir}")
    return spark.read.parquet(f"{out_dir}/epoch={max(epochs)}")
