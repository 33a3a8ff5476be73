"""Sort-based blocking: compare only rows that stand close together in one sorted order.

The order is global: rows are range-partitioned, sorted and numbered without a gap, then cut into
chunks of a fixed number of rows. The last rows of each chunk are also copied into the next one, so
every row meets all rows before it within reach, whatever partition either of them was sorted in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlink.operators.cluster import number_consecutively

#: Rows that one window of the sorted order covers, besides those copied into it.
CHUNK_ROWS = 5_000


def sorted_neighbors(
    rows: DataFrame,
    order: Sequence[str],
    side: str,
    reach: int,
    keep: Sequence[str],
    chunk_rows: int = CHUNK_ROWS,
    partitions: int | None = None,
) -> DataFrame:
    """(x, y): every two rows at most ``reach`` places apart whose ``side`` differs, as structs of
    the columns in ``keep``, x being the row with the smaller ``side``.

    ``order`` must tell all rows apart, so that their places do not depend on the run. Rows with equal
    leading values are spread over partitions by the others.
    """
    if not 0 < reach <= chunk_rows:
        raise ValueError("a row's neighbours must fit into one chunk")
    place = F.col("_place") - 1
    chunk = F.floor(place / chunk_rows)
    carried = place % chunk_rows >= chunk_rows - reach
    placed = number_consecutively(rows, order, "_place", partitions).select(
        F.struct(side, *keep).alias("row"), "_place", chunk.alias("own"), F.explode(F.when(carried, F.array(chunk, chunk + 1)).otherwise(F.array(chunk))).alias("chunk")
    )
    before = Window.partitionBy("chunk").orderBy("_place").rowsBetween(-reach, -1)
    met = placed.withColumn("earlier", F.collect_list("row").over(before)).where("own = chunk")
    pairs = met.select("row", F.explode("earlier").alias("earlier")).where(F.col(f"row.{side}") != F.col(f"earlier.{side}"))
    first = F.col(f"row.{side}") < F.col(f"earlier.{side}")
    return pairs.select(F.when(first, F.col("row")).otherwise(F.col("earlier")).alias("x"), F.when(first, F.col("earlier")).otherwise(F.col("row")).alias("y"))
