"""Tables and folders on the cluster file system (through Spark's Hadoop client)."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from quern.session import run_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` in full: with its file system, and absolute."""
    hpath, fs = _fs(spark, path)
    return fs.makeQualified(hpath).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder."""
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def store(df: DataFrame, path: str, fmt: str = "parquet", once: bool = False,
          partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` so that ``path`` appears only when it is complete; return ``path``.

    Nothing that exists is replaced: a finished ``path`` raises, or with
    ``once`` stays as it is, as a resumed job wants it. A stopped write
    leaves only a folder beside it that readers pass over.
    """
    if exists(df.sparkSession, path):
        if once:
            return path
        raise FileExistsError(f"{path} exists; name another output folder")
    target, fs = _fs(df.sparkSession, path)
    part = f"{path.rstrip('/').rpartition('/')[0] or '.'}/_new-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).format(fmt).save(part)
    if not fs.rename(_fs(df.sparkSession, part)[0], target):
        raise OSError(f"cannot rename {part} to {path}")
    return path


def fingerprint(spark: SparkSession, path: str) -> str:
    """A text that changes when a file of the table ``path`` does: by name, size or time."""
    files = spark.read.format("binaryFile").load(path)
    marks = files.selectExpr("xxhash64(path, length, modificationTime) AS mark")
    count, mark = marks.selectExpr("count(*)", "coalesce(bit_xor(mark), 0)").first()
    return f"{count}-{mark & (1 << 64) - 1:016x}"


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query as soon as it ends, not when the driver next collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, job: str, drop_shuffles: bool = False) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it back.

    Later steps then start from files every executor can reach, so a lost
    executor costs only the tasks it ran, and two readers of the table see
    the same rows in the same partitions. With ``drop_shuffles``, the disk
    holds the shuffle files of this write only while it runs.
    """
    path = run_dir(df.sparkSession, job)
    with _shuffles_dropped(df.sparkSession) if drop_shuffles else nullcontext():
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
