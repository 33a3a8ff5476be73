"""Keyed upserts: keep a record table current as later versions of records arrive.

The target is a folder of numbered snapshots ``v=<batch>``. Merging batch k reads the newest
complete snapshot before k, combines it with the batch, keeps for every key the version with
the largest ordering value (updating existing keys and inserting new ones) and writes
snapshot k in overwrite mode. The latest-wins rule is idempotent and order-free for batches
fed in ordering order, so replaying a batch after a failure rewrites the same snapshot.

The combine step is one shuffle on the key with a partial ``max_by`` aggregate, so a key that
arrives many times is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SNAPSHOT_COLUMN = "v"


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """For every key, the whole row with the largest ``order`` (ties: largest row text)."""
    values = [c for c in rows.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in values])
    best = rows.groupBy(*keys).agg(
        F.max_by(packed, F.struct(F.col(order), F.to_json(packed))).alias("row")
    )
    return best.select(*keys, *[F.col(f"row.{c}").alias(c) for c in values])


def _snapshots(spark: SparkSession, target: str) -> list[int]:
    """Numbers of the complete snapshots in ``target`` (those with a _SUCCESS marker)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(target)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(f"{SNAPSHOT_COLUMN}="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_current(spark: SparkSession, target: str, schema: StructType, before: int | None = None) -> DataFrame | None:
    """The newest complete snapshot (older than ``before`` when given), or None."""
    snaps = [s for s in _snapshots(spark, target) if before is None or s < before]
    if not snaps:
        return None
    return spark.read.schema(schema).parquet(f"{target}/{SNAPSHOT_COLUMN}={snaps[-1]}")


def merge_batch(
    spark: SparkSession,
    target: str,
    batch: DataFrame,
    batch_no: int,
    keys: Sequence[str],
    order: str,
) -> DataFrame:
    """Upsert ``batch`` into the keyed table at ``target`` as snapshot ``batch_no``.

    Returns the new snapshot, read back.
    """
    schema = batch.schema
    current = read_current(spark, target, schema, before=batch_no)
    rows = batch if current is None else current.unionByName(batch)
    merged = latest_per_key(rows, keys, order)
    path = f"{target}/{SNAPSHOT_COLUMN}={batch_no}"
    merged.select(*batch.columns).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)
