"""Join the members of equal blocks with tasks of equal work.

A block with m left and n right members makes m * n pairs, so a task's work follows the product and not
the rows it reads. A block with too many pairs is cut into a grid of cells: each left member goes to one
row of the grid and is copied along it, each right member to one column. Every pair is then made in
exactly one cell, and the cells are dealt to all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pairs that one cell makes at most, on average over the block's grid, unless all blocks together
#: make more than ``MAX_CUT_BLOCKS`` times as many.
CELL_PAIRS = 200_000
#: Blocks that may be cut. Fewer than this many blocks can each hold more than one part in this many of
#: all pairs, so the table of cut blocks, which is broadcast, has a fixed bound.
MAX_CUT_BLOCKS = 10_000


def block_sizes(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, n_left, n_right, pairs) of every block with members on both sides."""
    n_left = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_left"))
    n_right = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_right"))
    return n_left.join(n_right, list(keys)).withColumn("pairs", F.col("n_left") * F.col("n_right"))


def cut_blocks(sizes: DataFrame, keys: Sequence[str], cell_pairs: int = CELL_PAIRS) -> DataFrame:
    """(keys, grid_rows, grid_columns) of the blocks that are too large for one cell."""
    share = sizes.agg(F.coalesce(F.sum("pairs"), F.lit(0)) / MAX_CUT_BLOCKS).scalar()
    side = F.sqrt("most")
    # A side shorter than a square cell's stays whole, and the other is cut so much finer.
    rows = F.ceil(F.col("n_left") / F.greatest(side, F.col("most") / F.col("n_right")))
    columns = F.ceil(F.col("n_right") / F.greatest(side, F.col("most") / F.col("n_left")))
    large = sizes.withColumn("most", F.greatest(F.lit(float(cell_pairs)), share)).where("pairs > most")
    return large.select(*keys, rows.cast("int").alias("grid_rows"), columns.cast("int").alias("grid_columns"))


def join_blocks(left: DataFrame, right: DataFrame, keys: Sequence[str], cell_pairs: int = CELL_PAIRS, tasks: int | None = None) -> DataFrame:
    """Every left row with every right row of equal ``keys``, as ``left.join(right, keys)`` gives them.

    Null keys join nothing. The other column names of both sides must differ. ``tasks`` defaults to the
    session's number of shuffle partitions; each makes about the same number of pairs.
    """
    tasks = tasks or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = F.broadcast(cut_blocks(block_sizes(left, right, keys), keys, cell_pairs))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        place: Column = F.pmod(F.xxhash64(*rows.columns), F.coalesce(own, F.lit(1))).cast("int")
        copies = F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1))
        return rows.join(cut, list(keys), "left").select(*rows.columns, place.alias(own[5:]), copies.alias(other[5:]))

    cells = [*keys, "rows", "columns"]
    pairs = dealt(left, "grid_rows", "grid_columns").repartition(tasks, *cells).join(dealt(right, "grid_columns", "grid_rows").repartition(tasks, *cells), cells)
    return pairs.drop("rows", "columns")
