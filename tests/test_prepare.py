"""Preparation steps: stemming, number parsing, imputation, ids, profiles and upserts."""

import pytest
from pyspark.sql import functions as F
from paperlink.operators import profile, upsert

# Published Porter2 examples: word, stem.
STEMS = [
    ("consign", "consign"), ("consigned", "consign"), ("consignment", "consign"),
    ("consistency", "consist"), ("consolatory", "consolatori"), ("conspiracy", "conspiraci"),
    ("knackeries", "knackeri"), ("knives", "knive"), ("knightly", "knight"),
    ("generously", "generous"), ("conference", "confer"), ("editorial", "editori"),
    ("untitled", "untitl"), ("preface", "prefac"), ("relational", "relat"),
    ("cries", "cri"), ("ties", "tie"), ("hopping", "hop"), ("hoping", "hope"),
    ("dying", "die"), ("proceed", "proceed"), ("news", "news"), ("by", "by"),
]


def _years(spark, rows):
    return spark.createDataFrame(rows, "first_line_id bigint, source string, year_value double")


def test_profile_labels_and_constant_source(spark):
    df = _years(spark, [(i, "a", float(v)) for i, v in enumerate([1, 2, 2, 3, 3, 3, 10])]
                + [(100 + i, "c", 5.0) for i in range(4)])
    rows = {r["source"]: r for r in profile.distribution_profile(df).collect()}
    assert rows["a"]["skew_label"] == "right" and rows["a"]["n"] == 7
    assert rows["c"]["skewness"] is None and rows["c"]["tail_label"] is None


def test_histogram_bins(spark):
    df = _years(spark, [(i, "a", float(v)) for i, v in enumerate([0, 1, 5, 9.99, 10, 10])] + [(50, "c", 3.0), (51, "c", 3.0)])
    rows = {(r["source"], r["bin"]): r for r in profile.histogram(df).collect()}
    assert sum(1 for k in rows if k[0] == "a") == 10
    assert rows[("a", 1)]["n"] == 1 and rows[("a", 2)]["n"] == 1 and rows[("a", 6)]["n"] == 1
    assert rows[("a", 10)]["n"] == 3 and rows[("a", 3)]["n"] == 0
    assert rows[("c", 1)]["n"] == 2 and rows[("c", 1)]["bin_upper"] == 3.0 and ("c", 2) not in rows


def test_upsert_batches_and_replays_agree(spark, tmp_path):
    schema = "source string, paper_index string, first_line_id bigint, title string"
    rows = [("a", "1", 1, "x"), ("a", "2", 2, "y"), ("a", "1", 3, "x2"), ("b", "1", 4, "z"), ("a", "2", 5, "y2")]
    whole = upsert.merge_batch(spark, str(tmp_path / "one"), spark.createDataFrame(rows, schema), 0, ["source", "paper_index"], "first_line_id")
    target = str(tmp_path / "many")
    for n, part in enumerate([rows[:2], rows[2:4], rows[4:]]):
        batch = spark.createDataFrame(part, schema)
        upsert.merge_batch(spark, target, batch, n, ["source", "paper_index"], "first_line_id")
        last = upsert.merge_batch(spark, target, batch, n, ["source", "paper_index"], "first_line_id")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, whole.collect()))
    assert sorted(map(tuple, whole.collect())) == [("a", "1", 3, "x2"), ("a", "2", 5, "y2"), ("b", "1", 4, "z")]


def test_sql_functions_agree_with_columns(spark):
    from paperlink.functions import similarity as sim

    sim.register_sql_functions(spark)
    df = spark.createDataFrame(
        [(["a", "b"], ["b", "c"]), ([], []), (None, ["a"]), (["x", "x", "y"], ["x"])], "a array<string>, b array<string>"
    )
    df.createOrReplaceTempView("token_pairs")
    got = spark.sql("SELECT jaccard_similarity(a, b) AS j, dice_similarity(a, b) AS d FROM token_pairs").collect()
    want = df.select(
        sim.jaccard(F.array_distinct("a"), F.array_distinct("b")).alias("j"),
        sim.dice(F.array_distinct("a"), F.array_distinct("b")).alias("d"),
    ).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]
