"""Block joins deal work by pairs: same result as a plain join, and no task with much more than its share."""

from pyspark.sql import functions as F

from paperlink.operators.balance import join_blocks


def test_pairs_are_dealt_evenly(spark):
    """A third of the left rows and half of the right ones stand in one block."""
    left = spark.range(3000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 500)).alias("key"), F.col("id").alias("l"))
    right = spark.range(2000).select(F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 700)).alias("key"), F.col("id").alias("r"))
    pairs = join_blocks(left, right, ["key"], cell_pairs=5000, tasks=16).withColumn("task", F.spark_partition_id()).cache()
    plain = left.join(right, "key")
    assert pairs.count() == plain.count() and pairs.select("key", "l", "r").exceptAll(plain).isEmpty()
    by_task = [r["count"] for r in pairs.groupBy("task").count().collect()]
    assert len(by_task) == 16 and max(by_task) < 2 * sum(by_task) / 16


def test_one_long_side_and_null_keys(spark):
    left = spark.createDataFrame([("hot", 1), (None, 2), ("alone", 3)], "key string, l int")
    right = spark.range(4000).select(F.lit("hot").alias("key"), F.col("id").alias("r")).unionByName(spark.createDataFrame([(None, -1)], "key string, r long"))
    pairs = join_blocks(left, right, ["key"], cell_pairs=100, tasks=8).withColumn("task", F.spark_partition_id())
    assert sorted(r.r for r in pairs.collect()) == list(range(4000))
    assert pairs.groupBy("task").count().agg(F.max("count")).first()[0] < 1200
