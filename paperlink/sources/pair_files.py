"""Saved pair files: validate lines, keep good pairs, quarantine the rest with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def classify_pairs(pairs: DataFrame, a: DataFrame, b: DataFrame) -> DataFrame:
    """Status of every saved pair line, decided in order:

    'null_id' (no right id), 'swapped' (a B id on the left and an A id on the right),
    'unknown_id' (left not an A id or right not a B id), else 'ok' -- except that among ok
    lines with equal (run, left_id, right_id) only the smallest pair_row stays 'ok' and the
    others become 'repeat'. Ids compare exactly.

    Id membership is four semi-join flags against the distinct id sets; the first 'ok' line
    of a repeated pair comes from a grouped minimum (partially aggregated, so a pair repeated
    many times never lands in one task).
    """
    ids_a = a.select(F.col("paper_id").alias("id")).distinct()
    ids_b = b.select(F.col("paper_id").alias("id")).distinct()

    def flag(df: DataFrame, ids: DataFrame, col: str, name: str) -> DataFrame:
        hit = ids.select(F.col("id").alias(col)).withColumn(name, F.lit(True))
        return df.join(hit, col, "left")

    x = pairs.select("pair_row", "run", "left_id", "right_id")
    x = flag(x, ids_a, "left_id", "left_in_a")
    x = flag(x, ids_b, "left_id", "left_in_b")
    x = flag(x, ids_a, "right_id", "right_in_a")
    x = flag(x, ids_b, "right_id", "right_in_b")
    base = (
        F.when(F.col("right_id").isNull(), "null_id")
        .when(F.col("left_in_b").isNotNull() & F.col("right_in_a").isNotNull(), "swapped")
        .when(F.col("left_in_a").isNull() | F.col("right_in_b").isNull(), "unknown_id")
        .otherwise("ok")
    )
    x = x.select("pair_row", "run", "left_id", "right_id", base.alias("status"))
    key = ["run", "left_id", "right_id"]
    first = (
        x.where(F.col("status") == "ok")
        .groupBy(*key)
        .agg(F.min("pair_row").alias("first_row"))
    )
    y = x.join(first, key, "left")
    status = F.when(
        (F.col("status") == "ok") & (F.col("pair_row") != F.col("first_row")), F.lit("repeat")
    ).otherwise(F.col("status"))
    return y.select("pair_row", "run", "left_id", "right_id", status.alias("status"))
