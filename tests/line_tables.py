"""Small line tables built from lists of texts."""

from __future__ import annotations


def lines_df(spark, rows, path="f.txt"):
    """A line table from a list of texts (line numbers from 1)."""
    return spark.createDataFrame([(path, i + 1, t) for i, t in enumerate(rows)],
                                 "path string, line_no bigint, line string")


def write_tables(tmp_path, spark, tables: dict) -> str:
    """Write small line tables (name -> list of (path, line)) as a data folder."""
    folder = tmp_path / "data"
    for name, rows in tables.items():
        numbered, counters = [], {}
        for path, text in rows:
            counters[path] = counters.get(path, 0) + 1
            numbered.append((path, counters[path], text))
        spark.createDataFrame(numbered, "path string, line_no bigint, line string") \
            .write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)
