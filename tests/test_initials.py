"""Title initials against plain Python, with spaces around, between and instead of words."""

from pyspark.sql import functions as F

from paperlink.functions import text


def _initials(title):
    return "".join(w[0] for w in title.split())


def test_initials_ignore_edge_spaces(spark):
    titles = ["fast hash join", "fast hash ", "  fast hash", "   ", "", "a\t b ", None]
    rows = spark.createDataFrame([(t,) for t in titles], "t string").select("t", text.initials("t").alias("k")).collect()
    assert {r.t: r.k for r in rows} == {t: None if t is None else _initials(t) for t in titles}
