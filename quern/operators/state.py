"""State tables that grow batch by batch (upserts), at a cost that follows the batch.

A state table is a folder of runs ``version=<n>`` and a ledger. Merging a batch
writes its rows as a run of its own and records it; nothing stored before is
read. Batches that arrive together are written in one pass, however many there
are. Readers combine the rows that live runs hold for a key. Now and then
the newest runs are folded into one: whenever the runs behind an older one
hold as many rows as it does. So a table has few runs, and a row is written
again only when the rows behind it have doubled.

A batch in the ledger is skipped, so merging it again changes nothing. A run
that was written but not recorded is never read; the next one takes another
number.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quern import storage

LEDGER = "batch string, version bigint, since bigint, rows bigint"


class StateTable:
    """A keyed table under ``root``; ``combine`` makes one row per key from those of several runs.

    Its argument has one more column, ``version``, which rises from run to run.
    """

    def __init__(self, spark: SparkSession, root: str, combine: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.combine = combine

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/_ledger"

    def ledger(self) -> list[Row]:
        """A row for each run: its batch (NULL for folded runs), number, first run it replaces, and size."""
        if not storage.exists(self.spark, self.ledger_path):
            return []
        return sorted(self.spark.read.schema(LEDGER).json(self.ledger_path).collect(), key=lambda r: r["version"])

    def live(self) -> list[Row]:
        """Runs with rows that no later one replaces, oldest first."""
        runs: list[Row] = []
        for entry in self.ledger():
            while runs and runs[-1]["version"] >= entry["since"]:
                runs.pop()
            runs.append(entry)
        return [r for r in runs if r["rows"]]

    def _rows(self, versions: list[int]) -> DataFrame:
        """The rows of these runs, each with its ``version``."""
        rows = self.spark.read.option("basePath", self.root).parquet(*[f"{self.root}/version={v}" for v in versions])
        return rows.withColumn("version", F.col("version").cast("bigint"))

    def _read(self, runs: list[Row]) -> DataFrame:
        rows = self._rows([r["version"] for r in runs])
        return rows.drop("version") if len(runs) == 1 else self.combine(rows)

    def current(self) -> DataFrame | None:
        """One row per key, or None before the first row."""
        runs = self.live()
        return self._read(runs) if runs else None

    def _versions(self) -> list[int]:
        return [int(n[8:]) for n in storage.list_dirs(self.spark, self.root) if n.startswith("version=")]

    def _next(self) -> int:
        return max([0, *self._versions(), *[r["version"] for r in self.ledger()]]) + 1

    def _append(self, rows: DataFrame, batches: dict[int, str | None], since: int | None = None) -> None:
        """Write ``rows`` as one run for each ``version``, then record all of ``batches`` (by version) at once."""
        rows.write.mode("append").partitionBy("version").parquet(self.root)
        written = [v for v in self._versions() if v in batches]
        sizes = dict(self._rows(written).groupBy("version").count().collect()) if written else {}
        entries = [(json.dumps({"batch": b, "version": v, "since": since or v, "rows": sizes.get(v, 0)}),)
                   for v, b in batches.items()]
        (self.spark.createDataFrame(entries, "value string").coalesce(1)
         .write.mode("append").text(self.ledger_path))

    def missing(self, batches: list[str]) -> list[str]:
        """Those of ``batches`` that were not merged yet."""
        merged = {r["batch"] for r in self.ledger()}
        return [b for b in batches if b not in merged]

    def merge(self, batch: str, rows: DataFrame) -> bool:
        """Add ``rows``, one per key, as batch ``batch``; return False when it was merged before."""
        if not self.missing([batch]):
            return False
        version = self._next()
        self._append(rows.withColumn("version", F.lit(version)), {version: batch})
        self._fold()
        return True

    def merge_all(self, batches: list[str], rows: DataFrame) -> list[str]:
        """Merge ``batches`` in the given order; return those that were not merged before.

        ``rows`` has one row per ``batch`` and key. Its size decides the cost, not the number of batches.
        """
        new = self.missing(batches)
        if new:
            numbers = dict(enumerate(new, self._next()))
            versions = self.spark.createDataFrame([*numbers.items()], "version bigint, batch string")
            # Small batches share a task, and a large one is split.
            runs = rows.join(F.broadcast(versions), "batch").drop("batch").hint("rebalance", "version")
            self._append(runs, numbers)
            self._fold()
        return new

    def _fold(self) -> None:
        runs = self.live()
        first, behind = len(runs), 0
        for n in reversed(range(len(runs))):
            if runs[n]["rows"] <= behind:
                first = n
            behind += runs[n]["rows"]
        if first < len(runs):
            version = self._next()
            self._append(self._read(runs[first:]).withColumn("version", F.lit(version)), {version: None}, runs[first]["since"])


def add_counts(keys: list[str], measures: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Combine by adding ``measures`` per key (count and sum states)."""
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def latest_values(keys: list[str], values: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Combine by keeping each key's values from the latest run that has it."""
    def combine(rows: DataFrame) -> DataFrame:
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "version").alias("newest"))
        return newest.select(*keys, *[F.col("newest")[v].alias(v) for v in values])

    return combine


def least_values(keys: list[str], value: str) -> Callable[[DataFrame], DataFrame]:
    """Combine by keeping each key's least value."""
    return lambda rows: rows.groupBy(*keys).agg(F.min(value).alias(value))
