"""Small helpers shared by the jobs: writing a result and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paperlink.session import new_output_dir


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def persist_table(spark: SparkSession, df: DataFrame, job: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh output folder and return it read back.

    Downstream steps then read the written table instead of recomputing the lineage, and a
    lost executor never forces the upstream join to run again.
    """
    path = new_output_dir(spark, job)
    write_parquet(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)
