"""Streaming title-initials matching of arriving catalog B records against a fixed catalog A.

Each arriving B row is blocked by title initials and joined with catalog A's blocks (a
stream-static join; catalog A is read once per batch). A pair can appear again, from a repeated
row or a later batch. An A record with one key meets a B record through that key alone, so it is
enough to let each (key, B record) through once. Only pairs of A ids with several keys are
remembered themselves. The state lives in the query's checkpoint and grows with the records, not
with their pairs (use the RocksDB state store provider on a cluster). The Parquet file sink commits each batch's files through its own log, so a restart neither loses
nor repeats a pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlink.operators import blocking
from paperlink.operators.matching import mark_several
from paperlink.sources.tables import CATALOG_SCHEMA
from paperlink.streaming.batches import batch_size

PAIR_SCHEMA = "left_id string, right_id string, score double"
#: Records of catalog A in one part of a large block; an arriving record meets each part in a task of its own.
PART_RECORDS = 1000


def catalog_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", files_per_batch: int | None = 1) -> DataFrame:
    """Catalog rows arriving as Parquet files in ``folder`` (oldest file first)."""
    reader = spark.readStream.schema(CATALOG_SCHEMA).option("pathGlobFilter", file_glob)
    return reader.options(**batch_size(files_per_batch)).parquet(folder)


def streaming_title_initials_pairs(a: DataFrame, b_stream: DataFrame, part_records: int = PART_RECORDS) -> DataFrame:
    keys_a = blocking.block_title_initials(a).select("block_key", F.col("paper_id").alias("left_id")).distinct()
    sizes = keys_a.groupBy("block_key").agg(F.ceil(F.count(F.lit(1)) / part_records).cast("int").alias("parts"))
    large = F.broadcast(sizes.where("parts > 1"))  # one row for each part_records records at most
    parts = F.coalesce("parts", F.lit(1))
    dealt = mark_several(keys_a, "left_id").join(large, "block_key", "left").withColumn("part", F.pmod(F.xxhash64("left_id"), parts).cast("int")).drop("parts")
    keys_b = blocking.block_title_initials(b_stream).select("block_key", F.col("paper_id").alias("right_id"))

    def pairs(arrived: DataFrame, several: bool) -> DataFrame:
        copies = arrived.join(large, "block_key", "left").select("block_key", "right_id", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
        return copies.join(dealt.where(F.col("several") == several), ["block_key", "part"]).select("left_id", "right_id")

    once = pairs(keys_b.dropDuplicates(["block_key", "right_id"]), False)
    repeated = pairs(keys_b, True).dropDuplicates(["left_id", "right_id"])
    return once.unionByName(repeated).withColumn("score", F.lit(1.0))


def run_match(
    spark: SparkSession,
    a: DataFrame,
    folder: str,
    output_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Match every B file now in ``folder`` (resuming from the checkpoint) and return the
    pair table written so far."""
    query = (
        streaming_title_initials_pairs(a, catalog_stream(spark, folder, file_glob, files_per_batch))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(PAIR_SCHEMA).parquet(output_dir)
