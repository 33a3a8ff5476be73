"""Intermediate tables of one run, kept in the shared folder so that lost executors cost no rework."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paperlink.session import new_output_dir


class Workspace:
    """A fresh folder under the cluster's shared folder for the tables of one run.

    A saved table is read by several later steps without being computed again, and a join of two
    saved tables is a join of two plain shuffles, which Spark can split when a key is hot.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_output_dir(spark, job)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a Parquet table and return a reader of it."""
        path = f"{self.root}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that ``save`` wrote in this run and no later step reads."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
