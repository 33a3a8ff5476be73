"""Session helpers: where jobs keep intermediate tables and outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "paperlink.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses the cluster's ``spark.checkpoint.dir`` when set, else ``paperlink.output.dir``.
    Both must name storage every executor can reach; a job never invents a local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or paperlink.output.dir)"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at the shared folder so ``DataFrame.checkpoint()`` works."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/paperlink/{job}-{uuid.uuid4().hex}"


def cut_lineage(df):
    """Reliable checkpoint: materialise ``df`` in the shared folder and drop its lineage.

    Iterative jobs call this every round so that a lost executor re-reads the checkpoint
    instead of recomputing every earlier round.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
