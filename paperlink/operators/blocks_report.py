"""Block reports: members per block, block sizes, candidate pair counts and block diffs.

Sizes are counted with grouped aggregates (partial aggregation before the shuffle), never
by collecting a block's members. Only the member-list reports build arrays, and the diff
builds them just for the blocks that differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_members(blocked: DataFrame, keys: Sequence[str], id_col: str = "paper_id") -> DataFrame:
    """One row per block: its signature, sorted distinct member ids and their count."""
    return blocked.groupBy(*keys).agg(
        F.min("signature").alias("signature"),
        F.sort_array(F.collect_set(id_col)).alias("ids"),
        F.countDistinct(id_col).alias("n"),
    )


def block_sizes(blocked: DataFrame, keys: Sequence[str], id_col: str = "paper_id") -> DataFrame:
    """Distinct member count ``n`` per block."""
    return blocked.select(*keys, id_col).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def block_stats(blocked: DataFrame, group: str, id_col: str = "paper_id") -> DataFrame:
    """Per group: number of blocks, within-block pairs sum(n(n-1)/2) and the largest block."""
    sizes = block_sizes(blocked, [group, "block_key"], id_col)
    return sizes.groupBy(group).agg(
        F.count(F.lit(1)).alias("blocks"),
        F.sum(F.col("n") * (F.col("n") - 1) / 2).cast("bigint").alias("pairs"),
        F.max("n").alias("largest"),
    )


def block_pair_counts(blocked: DataFrame, id_col: str = "paper_id") -> DataFrame:
    """For each key present in both catalogs: n_a, n_b and the candidate pairs n_a * n_b."""
    sizes = block_sizes(blocked, ["catalog", "block_key"], id_col)
    na = sizes.where(F.col("catalog") == "a").select("block_key", F.col("n").alias("n_a"))
    nb = sizes.where(F.col("catalog") == "b").select("block_key", F.col("n").alias("n_b"))
    return na.join(nb, "block_key").withColumn("pairs", F.col("n_a") * F.col("n_b"))


def blocks_diff(x: DataFrame, y: DataFrame, id_col: str = "paper_id") -> DataFrame:
    """Blocks whose member sets differ between two blockings (keys in one only included).

    Memberships are compared with one full outer join on (block_key, id); member arrays
    are built only for the keys that differ.
    """
    mx = x.select("block_key", id_col).distinct().withColumn("in_x", F.lit(True))
    my = y.select("block_key", id_col).distinct().withColumn("in_y", F.lit(True))
    both = mx.join(my, ["block_key", id_col], "full_outer")
    changed = both.where(F.col("in_x").isNull() | F.col("in_y").isNull()).select("block_key").distinct()
    ids_x = mx.join(changed, "block_key", "left_semi").groupBy("block_key").agg(
        F.sort_array(F.collect_list(id_col)).alias("ids_x")
    )
    ids_y = my.join(changed, "block_key", "left_semi").groupBy("block_key").agg(
        F.sort_array(F.collect_list(id_col)).alias("ids_y")
    )
    return ids_x.join(ids_y, "block_key", "full_outer")
