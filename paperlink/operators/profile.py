"""Profiles of a numeric column per group: distribution shape and an equal-width histogram.

Both are single aggregations per group (Spark's ``skewness``/``kurtosis`` and a bin count), so
they need one shuffle of partial aggregates and never move a group's rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shape labels: skew beyond +-0.1; kurtosis (normal = 3) above 3.2 peaked, below 2.8 flat.
SKEW_LIMIT = 0.1
PEAKED_ABOVE = 3.2
FLAT_BELOW = 2.8


def distribution_profile(df: DataFrame, key: str = "source", column: str = "year_value") -> DataFrame:
    """Per key: n, population skewness, population excess kurtosis and shape labels.

    Null values are left out. A constant column has no shape: skewness, kurtosis and both
    labels are null.
    """
    stats = df.where(F.col(column).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.skewness(column).alias("skewness"),
        F.kurtosis(column).alias("kurtosis"),
    )
    skew = F.col("skewness")
    tail = F.col("kurtosis") + 3
    return stats.select(
        key,
        "n",
        "skewness",
        "kurtosis",
        F.when(skew > SKEW_LIMIT, "right").when(skew < -SKEW_LIMIT, "left").when(skew.isNotNull(), "symmetric").alias("skew_label"),
        F.when(tail > PEAKED_ABOVE, "peaked").when(tail < FLAT_BELOW, "flat").when(tail.isNotNull(), "normal").alias("tail_label"),
    )


def histogram(df: DataFrame, key: str = "source", column: str = "year_value", bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal-width bins per key between the key's min and max.

    Bin b covers [lo + (b-1)w, lo + bw) and the last bin also holds the max. The bin of a
    value is found by comparing it with the edges themselves, so a value on an edge always
    lands in the bin the edges define. Every bin is reported, empty ones with 0; a key whose
    values are all equal gets one bin from lo to lo.
    """
    values = df.where(F.col(column).isNotNull()).select(key, column)
    ranges = values.groupBy(key).agg(F.min(column).alias("lo"), F.max(column).alias("hi")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / bins
    )
    v = F.col(column)
    above = [F.when(v >= F.col("lo") + b * F.col("w"), 1).otherwise(0) for b in range(1, bins)]
    bin_no = F.lit(1)
    for a in above:
        bin_no = bin_no + a
    bin_no = F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(bin_no)
    counts = values.join(ranges, key).groupBy(key, bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    all_bins = ranges.select(
        key,
        "lo",
        "w",
        F.explode(
            F.when(F.col("lo") == F.col("hi"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))
        ).alias("bin"),
    )
    return all_bins.join(counts, [key, "bin"], "left").select(
        key,
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )
