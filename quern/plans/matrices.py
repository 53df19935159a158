"""Matrix jobs: tile two coordinate-format matrices into dense blocks and add them.

The whole job (``matrix_block_sum``) tiles M and N in one pass (the matrix
name is part of the grouping key, so both share one shuffle by block),
stores the tiles as a block table, then adds the stored tiles with a full
outer join on the block key and writes block text. ``matrix_tiles`` keeps its
tiles in the shared folder under a name made from the input's files and the
block shape; ``matrix_sum_from_tiles`` is the last stage alone and finds them
there, so it tiles only input that is new or has changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.operators.blocks import add_blocks, block_text, tile, unpack
from quern.operators.products import multiply
from quern.session import line_table, run_dir, shared_dir
from quern.sinks.text import write_lines
from quern.sources.lines import read_line_table
from quern.sources.matrices import classify_cells
from quern.sources.matrices import matrix_cells as parse_cells
from quern.sources.matrices import matrix_rejects as parse_rejects
from quern.sources.policy import require_accepted
from quern.storage import fingerprint, store

TABLE = "matrix_lines"
# Block shape of the matrix job, and of its small local variant.
BLOCK_ROWS, BLOCK_COLS = 200, 300
FINE_ROWS, FINE_COLS = 8, 6


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, line_table(data_dir, TABLE))


def matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted cells: ``matrix, path, line_no, i, j, v``."""
    return parse_cells(_lines(spark, data_dir))


def matrix_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines with the first reason: ``path, line_no, line, reason``."""
    return parse_rejects(_lines(spark, data_dir))


def distinct_cells(cells: DataFrame) -> DataFrame:
    """One row per matrix and cell, keeping the greatest listed value: ``matrix, i, j, v``."""
    return cells.groupBy("matrix", "i", "j").agg(F.max("v").alias("v"))


def matrix_duplicate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells listed twice or more in one matrix: ``matrix, i, j, listings, kept_value``."""
    return (matrix_cells(spark, data_dir).groupBy("matrix", "i", "j")
            .agg(F.count(F.lit(1)).alias("listings"), F.max("v").alias("kept_value"))
            .where(F.col("listings") >= 2))


def matrix_cell_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse sum: one row per cell listed in M or N, ``i, j, v = 0.0 + M + N``.

    Deduplication and the sum share one grouping by cell: each matrix's
    greatest value is taken separately, and a matrix without the cell adds 0.
    """
    cells = matrix_cells(spark, data_dir)
    per = cells.groupBy("i", "j").agg(
        F.max(F.when(F.col("matrix") == "M", F.col("v"))).alias("m"),
        F.max(F.when(F.col("matrix") == "N", F.col("v"))).alias("n"))
    return per.select("i", "j", (F.lit(0.0) + F.coalesce("m", F.lit(0.0))
                                 + F.coalesce("n", F.lit(0.0))).alias("v"))


def matrix_block_presence(spark: SparkSession, data_dir: str, rows: int = BLOCK_ROWS,
                          cols: int = BLOCK_COLS) -> DataFrame:
    """Blocks each matrix has: ``block_i, block_j, cells_m, cells_n`` (distinct cells)."""
    cells = distinct_cells(matrix_cells(spark, data_dir))
    blocks = cells.select(
        "matrix", F.expr(f"i div {rows}").alias("block_i"), F.expr(f"j div {cols}").alias("block_j"))
    return blocks.groupBy("block_i", "block_j").agg(
        F.count(F.when(F.col("matrix") == "M", F.lit(1))).alias("cells_m"),
        F.count(F.when(F.col("matrix") == "N", F.lit(1))).alias("cells_n"))


def tile_matrices(cells: DataFrame, rows: int, cols: int) -> DataFrame:
    """Both matrices as dense blocks: ``matrix, block_i, block_j, data``."""
    return tile(cells.select("matrix", "i", "j", "v"), rows, cols, keys=("matrix",))


def shared_tiles(spark: SparkSession, data_dir: str,
                 rows: int = BLOCK_ROWS, cols: int = BLOCK_COLS) -> str:
    """Folder of the block table (partitioned by matrix) of M and N, stored on first use."""
    mark = fingerprint(spark, line_table(data_dir, TABLE))
    tiles = tile_matrices(matrix_cells(spark, data_dir), rows, cols)
    return store(tiles, f"{shared_dir(spark)}/quern/tiles/{mark}-{rows}x{cols}", once=True, partition_by=("matrix",))


# Stored tile table: one row per block of each matrix, partitioned by matrix.
TILE_SCHEMA = "block_i bigint, block_j bigint, data array<double>, matrix string"


def stored_tiles(spark: SparkSession, tiles_dir: str) -> DataFrame:
    """The stored tile table (readable even when no block was stored)."""
    return (spark.read.schema(TILE_SCHEMA).option("columnarReaderBatchSize", 64)
            .parquet(tiles_dir))


def read_tiles(spark: SparkSession, tiles_dir: str, matrix: str) -> DataFrame:
    """One matrix's stored blocks: ``block_i, block_j, data``.

    Blocks are large rows (``rows * cols`` doubles), so the Parquet reader
    is given small batches.
    """
    return stored_tiles(spark, tiles_dir).where(F.col("matrix") == matrix).select(
        "block_i", "block_j", "data")


def sum_stored_tiles(spark: SparkSession, tiles_dir: str, rows: int, cols: int) -> DataFrame:
    """``block_i, block_j, data`` of M + N from a stored block table."""
    return add_blocks(read_tiles(spark, tiles_dir, "M"), read_tiles(spark, tiles_dir, "N"),
                      rows, cols)


def matrix_tiles(spark: SparkSession, data_dir: str,
                 rows: int = BLOCK_ROWS, cols: int = BLOCK_COLS) -> DataFrame:
    """Tile and store both matrices; return every position of every stored block.

    Columns ``matrix, block_i, block_j, row, col, v``.
    """
    return unpack(stored_tiles(spark, shared_tiles(spark, data_dir, rows, cols)), rows, cols, keys=("matrix",))


def write_block_text(texts: DataFrame, path: str) -> str:
    """Write block texts in block order so the files are the texts back to back.

    The text writer ends every value with a newline, so each block text is
    written without its own last newline.
    """
    body = F.expr("substring(text, 1, length(text) - 1)").alias("line")
    return write_lines(texts.select("block_i", "block_j", body), path,
                       order_by=["block_i", "block_j"])


def _sum_and_write(spark: SparkSession, tiles_dir: str, out_dir: str,
                   rows: int, cols: int) -> DataFrame:
    store(sum_stored_tiles(spark, tiles_dir, rows, cols), f"{out_dir}/sum")
    stored = spark.read.option("columnarReaderBatchSize", 64).parquet(f"{out_dir}/sum")
    write_block_text(block_text(stored, rows, cols), f"{out_dir}/text")
    return unpack(stored, rows, cols)


def block_sum_job(spark: SparkSession, lines: DataFrame, out_dir: str,
                  rows: int = BLOCK_ROWS, cols: int = BLOCK_COLS,
                  cell_lines: DataFrame | None = None, strict: bool = False,
                  last_listing: bool = False) -> DataFrame:
    """The matrix job over any line table (stored, or read from raw text).

    Writes rejects (``rejects/``), the stored tiles (``tiles/``), the summed
    blocks (``sum/``) and the block text in block order (``text/``); returns
    one row per position of every summed block: ``block_i, block_j, row,
    col, v``. ``cell_lines`` may give the same lines without line numbers
    (cheaper to read from raw text); only the rejects need them, and
    ``last_listing``, with which a repeated cell keeps the value of its last
    listing (by path, then line number) instead of its greatest one. With
    ``strict``, a rejected line stops the job before it writes anything.
    """
    if strict:
        require_accepted(classify_cells(lines))
    store(parse_rejects(lines), f"{out_dir}/rejects")
    if last_listing:
        listed = parse_cells(lines).select("matrix", "i", "j", "v", F.struct("path", "line_no").alias("listing"))
        tiles = tile(listed, rows, cols, keys=("matrix",), order_by="listing")
    else:
        tiles = tile_matrices(parse_cells(cell_lines if cell_lines is not None else lines), rows, cols)
    tiles_dir = store(tiles, f"{out_dir}/tiles", partition_by=("matrix",))
    return _sum_and_write(spark, tiles_dir, out_dir, rows, cols)


def matrix_block_sum(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     rows: int = BLOCK_ROWS, cols: int = BLOCK_COLS, strict: bool = False) -> DataFrame:
    """The whole matrix job, text lines to block text (see ``block_sum_job``)."""
    out_dir = out_dir or run_dir(spark, "matrix_block_sum")
    return block_sum_job(spark, _lines(spark, data_dir), out_dir, rows, cols, strict=strict)


def matrix_block_sum_last_listing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The matrix job for files that carry corrections: a repeated cell keeps its last listing."""
    out_dir = out_dir or run_dir(spark, "matrix_block_sum_last_listing")
    return block_sum_job(spark, _lines(spark, data_dir), out_dir, last_listing=True)


def matrix_product(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """M times N, from text to cells: ``i, j, v`` wherever an inner index is listed in both.

    Rejected lines are stored beside the product (``rejects/``, ``product/``).
    """
    out_dir = out_dir or run_dir(spark, "matrix_product")
    store(matrix_rejects(spark, data_dir), f"{out_dir}/rejects")
    cells = spark.read.parquet(store(distinct_cells(matrix_cells(spark, data_dir)), f"{out_dir}/cells"))
    m, n = (cells.where(F.col("matrix") == name).select("i", "j", "v") for name in ("M", "N"))
    return spark.read.parquet(store(multiply(m, n), f"{out_dir}/product"))


def matrix_block_sum_text_tail(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Length and SHA-256 of each block's text, to compare whole runs: ``block_i, block_j, bytes, sha256``."""
    texts = matrix_block_text(spark, data_dir, out_dir or run_dir(spark, "matrix_block_sum_text_tail"))
    return texts.select("block_i", "block_j", F.octet_length("text").cast("bigint").alias("bytes"),
                        F.sha2("text", 256).alias("sha256"))


def matrix_block_sum_fine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The matrix job with 8 by 6 blocks."""
    return matrix_block_sum(spark, data_dir, out_dir or run_dir(spark, "matrix_block_sum_fine"),
                            FINE_ROWS, FINE_COLS)


def matrix_sum_from_tiles(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          rows: int = BLOCK_ROWS, cols: int = BLOCK_COLS) -> DataFrame:
    """Last stage of the matrix job, from the tiles that ``matrix_tiles`` stored."""
    out_dir = out_dir or run_dir(spark, "matrix_sum_from_tiles")
    return _sum_and_write(spark, shared_tiles(spark, data_dir, rows, cols), out_dir, rows, cols)


def matrix_block_text(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      rows: int = BLOCK_ROWS, cols: int = BLOCK_COLS) -> DataFrame:
    """Each summed block as text: ``block_i, block_j, text``; also written in block order."""
    out_dir = out_dir or run_dir(spark, "matrix_block_text")
    tiles = tile_matrices(matrix_cells(spark, data_dir), rows, cols)
    summed = add_blocks(tiles.where(F.col("matrix") == "M").drop("matrix"),
                        tiles.where(F.col("matrix") == "N").drop("matrix"), rows, cols)
    texts = block_text(spark.read.parquet(store(summed, f"{out_dir}/sum")), rows, cols)
    write_block_text(texts, f"{out_dir}/text")
    return texts


# Reference SQL (DuckDB) over the line table ``matrix_lines``, used by the tests.
_MATRIX_PARSE_SQL = r"""
WITH f AS (
  SELECT CASE WHEN starts_with(path, 'm/') THEN 'M' ELSE 'N' END AS matrix, path, line_no, line,
         string_split(regexp_replace(line, ',+$', ''), ',') AS fs
  FROM matrix_lines
  WHERE (starts_with(path, 'm/') OR starts_with(path, 'n/'))
    AND regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') <> ''),
p AS (
  SELECT matrix, path, line_no, line, len(fs) AS n,
         CASE WHEN regexp_matches(trim(fs[1]), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(fs[1]) AS BIGINT) END AS i,
         CASE WHEN regexp_matches(trim(fs[2]), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(fs[2]) AS BIGINT) END AS j,
         CASE WHEN regexp_matches(trim(fs[3]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(trim(fs[3]) AS DOUBLE) END AS v0
  FROM f),
c AS (SELECT *, CASE WHEN isfinite(v0) THEN v0 END AS v FROM p),
acc AS (SELECT * FROM c WHERE n >= 3 AND i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL
        AND i >= 0 AND j >= 0),
cell AS (SELECT matrix, i, j, max(v) AS v FROM acc GROUP BY ALL)
"""

MATRIX_CELLS_SQL = _MATRIX_PARSE_SQL + "SELECT matrix, path, line_no, i, j, v FROM acc"

MATRIX_REJECTS_SQL = _MATRIX_PARSE_SQL + """
SELECT path, line_no, line,
       CASE WHEN n < 3 THEN 'too_few_fields'
            WHEN i IS NULL OR j IS NULL OR v IS NULL THEN 'bad_number'
            ELSE 'negative_index' END AS reason
FROM c WHERE NOT (n >= 3 AND i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL AND i >= 0 AND j >= 0)"""

MATRIX_DUPLICATE_CELLS_SQL = _MATRIX_PARSE_SQL + """
SELECT matrix, i, j, count(*) AS listings, max(v) AS kept_value FROM acc
GROUP BY matrix, i, j HAVING count(*) >= 2"""

MATRIX_CELL_SUMS_SQL = _MATRIX_PARSE_SQL + """
SELECT i, j, 0.0 + coalesce(max(v) FILTER (WHERE matrix = 'M'), 0.0)
                 + coalesce(max(v) FILTER (WHERE matrix = 'N'), 0.0) AS v
FROM cell GROUP BY i, j"""


def _block_sql(rows: int, cols: int) -> str:
    return _MATRIX_PARSE_SQL + f""",
blk AS (SELECT DISTINCT i // {rows} AS block_i, j // {cols} AS block_j FROM cell),
pos AS (SELECT block_i, block_j, r.range AS row, c.range AS col
        FROM blk, range({rows}) r, range({cols}) c),
s AS (SELECT i, j, 0.0 + coalesce(max(v) FILTER (WHERE matrix = 'M'), 0.0)
                      + coalesce(max(v) FILTER (WHERE matrix = 'N'), 0.0) AS v
      FROM cell GROUP BY i, j)
SELECT block_i, block_j, CAST(row AS INTEGER) AS row, CAST(col AS INTEGER) AS col,
       coalesce(s.v, 0.0) AS v
FROM pos LEFT JOIN s ON s.i = block_i * {rows} + row AND s.j = block_j * {cols} + col"""


MATRIX_BLOCK_SUM_SQL = _block_sql(BLOCK_ROWS, BLOCK_COLS)
MATRIX_BLOCK_SUM_FINE_SQL = _block_sql(FINE_ROWS, FINE_COLS)

MATRIX_TILES_SQL = _MATRIX_PARSE_SQL + f""",
blk AS (SELECT DISTINCT matrix, i // {BLOCK_ROWS} AS block_i, j // {BLOCK_COLS} AS block_j FROM cell),
pos AS (SELECT matrix, block_i, block_j, r.range AS row, c.range AS col
        FROM blk, range({BLOCK_ROWS}) r, range({BLOCK_COLS}) c)
SELECT pos.matrix, block_i, block_j, CAST(row AS INTEGER) AS row, CAST(col AS INTEGER) AS col,
       coalesce(cell.v, 0.0) AS v
FROM pos LEFT JOIN cell ON cell.matrix = pos.matrix AND cell.i = block_i * {BLOCK_ROWS} + row
                       AND cell.j = block_j * {BLOCK_COLS} + col"""

MATRIX_BLOCK_PRESENCE_SQL = _MATRIX_PARSE_SQL + f"""
SELECT i // {BLOCK_ROWS} AS block_i, j // {BLOCK_COLS} AS block_j,
       count(*) FILTER (WHERE matrix = 'M') AS cells_m, count(*) FILTER (WHERE matrix = 'N') AS cells_n
FROM cell GROUP BY 1, 2"""

MATRIX_CELL_UPSERT_SQL = _MATRIX_PARSE_SQL + """,
per_file AS (SELECT matrix, path, i, j, max(v) AS v FROM acc GROUP BY ALL)
SELECT matrix, i, j, arg_max(v, path) AS v FROM per_file GROUP BY matrix, i, j"""

MATRIX_PRODUCT_SQL = _MATRIX_PARSE_SQL + """
SELECT m.i, n.j, sum(m.v * n.v) AS v FROM cell m JOIN cell n ON m.matrix = 'M' AND n.matrix = 'N' AND m.j = n.i
GROUP BY 1, 2"""

MATRIX_BLOCK_SUM_LAST_LISTING_SQL = MATRIX_BLOCK_SUM_SQL.replace(
    "SELECT matrix, i, j, max(v) AS v FROM acc", "SELECT matrix, i, j, arg_max(v, (path, line_no)) AS v FROM acc")
