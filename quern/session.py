"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts at run time and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = 8,
                  app_name: str = "quern", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    ``master=None`` leaves the master to ``spark-submit``;
    ``shuffle_partitions=None`` keeps the cluster's setting.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for stored tables, from ``spark.checkpoint.dir``.

    Stored job state and lineage cuts must live where every executor can
    read them. Only a local session, whose executors are this process, gets
    a temporary folder when none is set; a cluster without one is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="quern-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder all executors can reach")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/quern/{job}/{uuid.uuid4().hex}"


def line_table(data_dir: str, name: str) -> str:
    """Path of the line table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
