"""Variants and counted matches against brute force on small tables."""

import itertools
import random

from pyspark.sql import functions as F

from paperlink.functions import text


def test_augmentations(spark):
    df = spark.createDataFrame([("r-tree b2b Über",), (None,)], "t string")
    got = {v: [r[0] for r in df.select(text.augment(F.col("t"), v)).collect()] for v in text.AUGMENTATIONS}
    assert got["title"] == ["R-Tree B2B Über", None]
    assert got["alphanumerical"] == ["rtreeb2bÜber", None]
    assert got["reverse"] == ["rebÜ b2b eert-r", None]
    assert got["lower"] == ["r-tree b2b über", None]
