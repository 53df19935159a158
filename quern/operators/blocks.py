"""Sparse matrices as dense blocks: tiling, block-wise addition, unpacking.

A block matrix is a DataFrame ``block_i, block_j, data`` where ``data`` is a
row-major ``ARRAY<DOUBLE>`` of ``rows * cols`` values. Cell ``(i, j)`` lies
in block ``(i div rows, j div cols)`` at offset ``(i mod rows) * cols +
(j mod cols)``. Only blocks holding at least one listed cell exist; they are
zero-filled, and edge blocks are padded to full size.

Building a block is linear in its size: the block's distinct cells are
sorted by offset once, and each cell contributes the run of zeros before
it followed by its value (``zip_with`` pairs every cell with the previous
offset), with a final run of zeros to the end. A block holds at most
``rows * cols`` distinct cells, so no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quern.functions.render import fixed3

BLOCK_COLUMNS = ["block_i", "block_j", "data"]


def _check_shape(rows: int, cols: int) -> None:
    if rows < 1 or cols < 1:
        raise ValueError(f"block shape must be positive, got {rows}x{cols}")


def with_block_coords(cells: DataFrame, rows: int, cols: int,
                      i: str = "i", j: str = "j") -> DataFrame:
    """Add ``block_i``, ``block_j`` and the in-block offset ``pos``.

    A NULL or negative index raises: integer division truncates toward
    zero, so such a cell would silently land in the wrong block.
    """
    _check_shape(rows, cols)
    bad = F.col(i).isNull() | F.col(j).isNull() | (F.col(i) < 0) | (F.col(j) < 0)
    checked = cells.select(
        "*", F.when(bad, F.raise_error(F.lit("matrix cell with a NULL or negative index")))
        .alias("__bad"))
    return checked.where(F.col("__bad").isNull()).select(
        *cells.columns,
        F.expr(f"{i} div {rows}").alias("block_i"),
        F.expr(f"{j} div {cols}").alias("block_j"),
        (F.expr(f"{i} % {rows}") * F.lit(cols) + F.expr(f"{j} % {cols}")).cast("int").alias("pos"),
    )


def dense_from_cells(ordered: Column, size: int) -> Column:
    """Dense array of ``size`` from ``struct(pos, v)`` cells sorted by distinct ``pos``."""
    previous = F.concat(F.array(F.lit(-1)), ordered.getField("pos"))

    def piece(cell, prev):
        gap_then_value = F.concat(
            F.array_repeat(F.lit(0.0), cell.getField("pos") - prev - F.lit(1)),
            F.array(cell.getField("v")))
        tail = F.array_repeat(F.lit(0.0), F.lit(size) - prev - F.lit(1))
        return F.when(cell.isNull(), tail).otherwise(gap_then_value)

    return F.flatten(F.zip_with(ordered, previous, piece))


def tile(cells: DataFrame, rows: int, cols: int, *, keys: tuple[str, ...] = (),
         i: str = "i", j: str = "j", v: str = "v", order_by: str | None = None) -> DataFrame:
    """Tile coordinate cells into dense blocks: ``*keys, block_i, block_j, data``.

    A cell listed more than once keeps its greatest value (never a sum), or
    with ``order_by`` the value of its listing with the greatest ``order_by``
    (such as a line number, so the last listing wins).
    ``keys`` (such as a matrix name) tile several matrices in one pass.
    Both aggregations group by the block key, so the plan shuffles the cells
    once, by block, and the per-cell step runs inside that partitioning.
    Negative indices are rejected by the readers; here they raise.
    """
    size = rows * cols
    placed = with_block_coords(cells, rows, cols, i, j)
    placed = placed.select("*", F.when(F.col(v).isNull(), F.raise_error(
        F.lit("matrix cell with a NULL value"))).alias("__null")).where(F.col("__null").isNull())
    bkeys = [*keys, "block_i", "block_j"]
    placed = placed.repartition(*bkeys)
    kept = F.max(v) if order_by is None else F.max_by(v, order_by)
    per_cell = placed.groupBy(*bkeys, "pos").agg(kept.alias("v"))
    per_block = per_cell.groupBy(*bkeys).agg(
        F.sort_array(F.collect_list(F.struct(F.col("pos"), F.col("v")))).alias("cells"))
    return per_block.select(*bkeys, dense_from_cells(F.col("cells"), size).alias("data"))


def add_blocks(a: DataFrame, b: DataFrame, rows: int, cols: int,
               keys: tuple[str, ...] = ()) -> DataFrame:
    """Element-wise sum of two block matrices; a block missing on one side is zeros.

    A full outer join on the block key keeps one-sided blocks. Sums start
    from 0.0, so a cell of -0.0 comes out as 0.0.
    """
    size = rows * cols
    zeros = F.array_repeat(F.lit(0.0), F.lit(size))
    on = [*keys, "block_i", "block_j"]
    joined = a.withColumnRenamed("data", "__a").join(
        b.withColumnRenamed("data", "__b"), on, "full")
    left = F.coalesce(F.col("__a"), zeros)
    right = F.coalesce(F.col("__b"), zeros)
    return joined.select(*on, F.zip_with(left, right, lambda x, y: F.lit(0.0) + x + y)
                         .alias("data"))


def sum_blocks(matrices: list[DataFrame], rows: int, cols: int) -> DataFrame:
    """Element-wise sum of any number of block matrices; missing blocks count as zeros.

    The blocks are unioned and grouped by block key; each group holds at
    most one block per input matrix, so it is bounded by the number of
    inputs, and the fold starts from a zero block.
    """
    size = rows * cols
    zeros = F.array_repeat(F.lit(0.0), F.lit(size))
    union = matrices[0].select(*BLOCK_COLUMNS)
    for m in matrices[1:]:
        union = union.unionByName(m.select(*BLOCK_COLUMNS))
    grouped = union.groupBy("block_i", "block_j").agg(F.collect_list("data").alias("__all"))
    return grouped.select("block_i", "block_j", F.aggregate(
        "__all", zeros, lambda acc, d: F.zip_with(acc, d, lambda x, y: x + y)).alias("data"))


def unpack(blocks: DataFrame, rows: int, cols: int, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per block position: ``*keys, block_i, block_j, row, col, v``."""
    exploded = blocks.select(*keys, "block_i", "block_j", F.posexplode("data").alias("pos", "v"))
    return exploded.select(
        *keys, "block_i", "block_j",
        (F.col("pos") / F.lit(cols)).cast("int").alias("row"),
        (F.col("pos") % F.lit(cols)).cast("int").alias("col"),
        "v")


def block_text(blocks: DataFrame, rows: int, cols: int) -> DataFrame:
    """Render each block as text: ``block_i, block_j, text``.

    The text is ``block_i TAB block_j TAB newline``, then per row a TAB and
    the value with three decimals for each column and a newline, then one
    more newline. One pass over the array: the cell that ends a row carries
    the newline.
    """
    def cell(x, idx):
        end = F.when(idx % F.lit(cols) == F.lit(cols - 1), F.lit("\n")).otherwise(F.lit(""))
        return F.concat(F.lit("\t"), fixed3(x), end)

    body = F.array_join(F.transform(F.col("data"), cell), "")
    return blocks.select(
        "block_i", "block_j",
        F.concat(F.col("block_i").cast("string"), F.lit("\t"), F.col("block_j").cast("string"),
                 F.lit("\t\n"), body, F.lit("\n")).alias("text"))
