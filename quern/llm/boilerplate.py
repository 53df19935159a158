"""Lines that many sites share, removed from pages.

A line is boilerplate when it appears on ``MIN_SITES`` different hosts or
more. Every line hash has a HyperLogLog sketch of its hosts; sketches merge
like any partial aggregate, so a line found on a third of all pages costs
one small state in each task. Estimates far from the threshold decide on
their own; lines near it get an exact count of their distinct hosts.

A NULL or empty page has no lines. Pages without a readable host belong to
one nameless site. Repeated pages share a site and add nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.llm.arrays import slices
from quern.llm.html import text_lines
from quern.session import line_table
from quern.storage import stored

MIN_SITES = 10
# A sketch keeps 2**SKETCH_BITS registers; its relative error is 1.04 / sqrt(registers).
SKETCH_BITS = 10
# Standard errors within which an estimate is near the threshold.
NEAR = 4

_HOST = re.compile(r"[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/:?#]+)", re.I)


def site(url: str | None) -> str:
    """Host of an address without ``www.``, in lower case."""
    found = _HOST.match(url or "")
    return found[1].lower() if found else ""


def _hash(line: str) -> int:
    value = xxhash.xxh64_intdigest(line.encode())
    return value - (1 << 64) if value >> 63 else value


def _keyed(pages: DataFrame) -> DataFrame:
    return pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url",
                        F.coalesce("html", F.lit("")).alias("html"),
                        F.xxhash64("page_id", "url", "html").alias("row"))


def page_lines(pages: DataFrame) -> DataFrame:
    """``row, site, line``: the hash of each different line of each page."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                found = [(row, site(url), line)
                         for row, url, page in zip(*(part.column(c).to_pylist() for c in ("row", "url", "html")))
                         for line in {_hash(x) for x in text_lines(page)}]
                rows, sites, lines = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows, pa.int64()), pa.array(sites, pa.string()), pa.array(lines, pa.int64())],
                    ["row", "site", "line"])

    return _keyed(pages).select("row", "url", "html").mapInArrow(split, "row bigint, site string, line bigint")


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line``: hashes found on ``min_sites`` different sites or more."""
    error = NEAR * 1.04 / 2 ** (SKETCH_BITS / 2)
    estimates = stored(
        lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sites"))
        .select("line", F.hll_sketch_estimate("sites").alias("n"))
        .where(F.col("n") >= min_sites * (1 - error) - 1), "line-estimates")
    sure = F.col("n") > min_sites * (1 + error) + 1
    exact = (lines.join(estimates.where(~sure), "line").groupBy("line")
             .agg(F.countDistinct("site").alias("n")).where(F.col("n") >= min_sites))
    return estimates.where(sure).select("line").unionByName(exact.select("line"))


def without_boilerplate(pages: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``page_id, n_lines, n_removed, text``: every page's own lines, one a row of text."""
    lines = stored(page_lines(pages), "page-lines")
    shared = stored(shared_lines(lines, min_sites), "shared-lines")
    drop = (lines.join(shared, "line").groupBy(F.col("row").alias("of"))
            .agg(F.collect_set("line").alias("drop")))  # at most the lines of one page

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                counts, removed, texts = [], [], []
                for page, gone in zip(part.column("html").to_pylist(), part.column("drop").to_pylist()):
                    found, gone = text_lines(page), set(gone or ())
                    kept = [x for x in found if _hash(x) not in gone] if gone else found
                    counts.append(len(found))
                    removed.append(len(found) - len(kept))
                    texts.append("\n".join(kept))
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(texts, pa.string())], ["page_id", "n_lines", "n_removed", "text"])

    return (_keyed(pages).join(drop, F.col("row") == F.col("of"), "left").select("page_id", "html", "drop")
            .mapInArrow(strip, "page_id bigint, n_lines bigint, n_removed bigint, text string"))


def page_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages without the lines that many sites share."""
    return without_boilerplate(spark.read.parquet(line_table(data_dir, "pages")))
