"""Clustering matched records into entities, and choosing one surviving record per entity.

* ``connected_components`` labels every node of an undirected edge table with the smallest
  node of its component. It alternates the large-star and small-star steps of Kiveris et al.
  ("Connected Components in MapReduce and Beyond", SoCC 2014): each step is a grouped minimum
  and a join, so a node with millions of edges is reduced by partial aggregation and its
  edges can be split among several tasks for the join. Every round is checkpointed to the shared folder, so lineage
  stays short and a lost executor recomputes one round at most. The loop stops only at a
  verified fixpoint (a forest of stars) and raises at the round cap rather than return a
  partial answer.
* ``block_star_edges`` turns "all members of a block match each other" into one edge per
  member (to the block's smallest member) instead of all member pairs, which has the same
  components at linear cost. ``block_components`` labels the members of such blocks.
* ``number_consecutively`` numbers rows 1..n in a sort order without a single-partition window.
* ``choose_survivors`` keeps one record per cluster by a priority order, using a grouped
  ``min_by`` so a large cluster is reduced map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperlink.session import cut_lineage

DEFAULT_MAX_ROUNDS = 64


def _both_ways(edges: DataFrame) -> DataFrame:
    """Undirected edges as (u, v) in both directions, without loops or repeats."""
    return (
        edges.select("u", "v")
        .unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _large_star(d: DataFrame) -> DataFrame:
    """Every neighbour larger than u is linked to the smallest node of u's neighbourhood.

    Here and in the small star the minima are written before the join: Spark splits a hub's edges among
    several tasks in a join of two plain tables, but not where one side is still being grouped."""
    m = cut_lineage(d.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m")))
    return d.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(d: DataFrame) -> DataFrame:
    """u and its smaller neighbours are linked to the smallest of them; returns (x, p), p < x."""
    down = d.where(F.col("v") < F.col("u"))
    m = cut_lineage(down.groupBy("u").agg(F.min("v").alias("m")))
    linked = down.join(m, "u").select(F.col("v").alias("x"), F.col("m").alias("p")).where(F.col("x") != F.col("p"))
    return linked.unionByName(m.select(F.col("u").alias("x"), F.col("m").alias("p"))).distinct()


def _is_star_forest(parents: DataFrame) -> bool:
    """True when every node has at most one smaller neighbour and that one is a root."""
    multi = parents.groupBy("x").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
    if not multi.isEmpty():
        return False
    chained = parents.join(parents.select(F.col("x").alias("p")), "p", "left_semi")
    return chained.isEmpty()


def connected_components(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    max_rounds: int = DEFAULT_MAX_ROUNDS,
) -> DataFrame:
    """(node, cluster_id) for every node of ``edges``; cluster_id is the smallest node of the
    component (in the column's sort order, for strings code-point order). The rounds run on numbers in
    that order, which are far shorter than most nodes."""
    nodes = edges.select(F.col(src).alias("node")).unionByName(edges.select(F.col(dst).alias("node"))).distinct()
    nodes = number_consecutively(nodes, ["node"], "number")
    numbered = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    for end, name in (("src", "u"), ("dst", "v")):
        numbered = numbered.join(nodes.select(F.col("node").alias(end), F.col("number").alias(name)), end)
    return _label_nodes(nodes, numbered, max_rounds)


def block_components(members: DataFrame, block: str = "block_key", node: str = "node", max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """(node, cluster_id) as ``connected_components`` gives them where all members of a block are linked; a
    node without others in its blocks is its own cluster.

    Nodes are numbered before the smallest one of each block is sought: Spark keeps the least number of a
    group in a hash table, but has to sort all rows of a task for the least string.
    """
    known = members.select(F.col(block).alias("block"), F.col(node).alias("node")).where("block is not null and node is not null")
    nodes = number_consecutively(known.select("node").distinct(), ["node"], "number")
    numbered = cut_lineage(known.join(nodes, "node").select("block", F.col("number").alias("node")))
    edges = block_star_edges(numbered, "block").select(F.col("src").alias("u"), F.col("dst").alias("v"))
    return _label_nodes(nodes, edges, max_rounds)


def _label_nodes(nodes: DataFrame, edges: DataFrame, max_rounds: int) -> DataFrame:
    """(node, cluster_id) of all ``nodes`` (node, number), linked by ``edges`` (u, v) between their numbers."""
    d = cut_lineage(_both_ways(edges))
    for _ in range(max_rounds):
        d = cut_lineage(_both_ways(_large_star(d)))
        parents = cut_lineage(_small_star(d))
        if _is_star_forest(parents):
            break
        d = _both_ways(parents.select(F.col("x").alias("u"), F.col("p").alias("v")))
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    roots = nodes.select(F.col("number").alias("p"), F.col("node").alias("cluster_id"))
    labels = parents.join(roots, "p").select(F.col("x").alias("number"), "cluster_id")
    return nodes.join(labels, "number", "left").select("node", F.coalesce("cluster_id", "node").alias("cluster_id"))


def block_star_edges(members: DataFrame, block: str = "block_key", node: str = "node") -> DataFrame:
    """One edge (member, smallest member) per block member: the same components as linking
    every pair of members, with as many edges as members."""
    first = members.groupBy(block).agg(F.min(node).alias("dst"))
    return members.join(first, block).select(F.col(node).alias("src"), "dst").where(F.col("src") != F.col("dst"))


def number_consecutively(df: DataFrame, order: Sequence[str], out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1..n following ``order`` (ascending), without moving all rows to one task.

    Rows are range-partitioned and sorted; each partition numbers its rows locally and a
    small table of partition sizes (one row per partition) gives every partition its offset.
    The result is checkpointed, so the numbers do not change if a later step recomputes.
    """
    parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    local = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    local = cut_lineage(local)
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = sizes.select(
        "_pid",
        "_first",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(out, (F.coalesce("_off", F.lit(0)) + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
        .drop("_pid", "_mid", "_first", "_off")
    )


def nulls_last(c: Column) -> Column:
    """A sort key that orders nulls after every value (ascending)."""
    return F.struct(c.isNull().alias("missing"), c.alias("value"))


def choose_survivors(rows: DataFrame, group: str, priority: Sequence[Column], keep: Sequence[str]) -> DataFrame:
    """One row per ``group``: the row with the smallest ``priority`` tuple (a grouped min_by,
    partially aggregated, so a large group never lands whole in one task)."""
    packed = F.struct(*[F.col(c) for c in keep])
    best = rows.groupBy(group).agg(F.min_by(packed, F.struct(*priority)).alias("row"))
    return best.select(group, *[F.col(f"row.{c}").alias(c) for c in keep])


def running_min(df: DataFrame, group: str, order: str, value: str, chunk: str) -> DataFrame:
    """Replace ``value`` by its running minimum within ``group`` in ``order`` (nulls ignored).

    ``chunk`` must grow with ``order``, such as a fixed-size range of a global position. Each
    (group, chunk) is windowed on its own and a per-chunk summary carries the minimum of the
    group's earlier chunks forward, so a group with a large share of the rows spreads over
    as many tasks as it has chunks.
    """
    inside = Window.partitionBy(group, chunk).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        df.groupBy(group, chunk)
        .agg(F.min(value).alias("_chunk_min"))
        .select(group, chunk, F.min("_chunk_min").over(earlier).alias("_carry"))
    )
    return (
        df.withColumn("_local", F.min(value).over(inside))
        .join(carry, [group, chunk])
        .withColumn(value, F.least("_local", "_carry"))
        .drop("_local", "_carry")
    )


def first_fit_clusters(
    edges: DataFrame,
    left: str = "src",
    right: str = "dst",
    chunk_rows: int = 1 << 20,
) -> DataFrame:
    """Greedy clusters of ordered edges: each edge, in ascending (left, right) order, joins the
    lowest-numbered cluster already holding either node, else starts a new cluster; clusters
    never merge. Returns (cluster_no, node) memberships; a node may be in several clusters.

    Left and right nodes must be disjoint name spaces. The cluster of an edge is the minimum
    of the clusters of the previous edge on the same left node and the previous edge on the
    same right node (clusters only get lower along a node's edges), and an edge with neither
    starts a new cluster. So an edge's cluster is the earliest starting edge reachable
    backwards through such links. Running minimums along left chains and right chains,
    alternated until nothing changes, compute exactly that; the number of rounds is the
    number of left/right alternations on the longest such path, not the number of edges.
    """
    distinct = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct()
    e = number_consecutively(distinct, ["l", "r"], "pos")
    first_l = e.groupBy("l").agg(F.min("pos").alias("fl"))
    first_r = e.groupBy("r").agg(F.min("pos").alias("fr"))
    e = (
        e.join(first_l, "l")
        .join(first_r, "r")
        .select(
            "l",
            "r",
            "pos",
            F.floor(F.col("pos") / chunk_rows).alias("chunk"),
            F.when((F.col("pos") == F.col("fl")) & (F.col("pos") == F.col("fr")), F.col("pos")).alias("c"),
        )
    )
    e = cut_lineage(e)
    while True:  # every round but the last lowers a value, so this ends
        nxt = running_min(running_min(e, "l", "pos", "c", "chunk"), "r", "pos", "c", "chunk")
        nxt = cut_lineage(nxt.select("l", "r", "pos", "chunk", "c"))
        changed = nxt.join(e.select("pos", F.col("c").alias("before")), "pos").where(
            ~F.col("c").eqNullSafe(F.col("before"))
        )
        e = nxt
        if changed.isEmpty():
            break
    starts = number_consecutively(e.where(F.col("c") == F.col("pos")).select(F.col("pos").alias("c")), ["c"], "cluster_no")
    members = e.join(starts, "c").select("cluster_no", F.explode(F.array("l", "r")).alias("node"))
    return members.distinct()
