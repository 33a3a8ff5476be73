"""Pairs of equal blocks: the best of each two ids, without shuffling pairs that occur once."""

import random

import pytest
from pyspark.sql import functions as F

from paperlink.functions import similarity
from paperlink.operators import matching


def made_up_rows(seed, ids):
    """Rows made up for these tests; some ids have several, and one block is far larger than the others."""
    rng = random.Random(seed)
    rows = [(f"{seed}-{rng.randrange(ids)}", rng.choice(["hot", "hot", "a", "b", None]), rng.randrange(10)) for _ in range(ids)]
    return rows + rows[:5]


def test_best_pairs_equal_comparing_all_rows(spark):
    left, right = made_up_rows(1, 90), made_up_rows(2, 70)
    best = {}
    for i, key, x in left:
        for j, other, y in right:
            if key is not None and key == other and x + y >= 6:
                best[i, j] = max(x + y, best.get((i, j), 0))
    got = matching.best_pairs_in_blocks(
        spark.createDataFrame(left, "left_id string, key string, x int"), spark.createDataFrame(right, "right_id string, key string, y int"), ["key"], F.col("x") + F.col("y"), 6
    ).collect()
    assert len(got) == len(best) and {(r.left_id, r.right_id): r.score for r in got} == best


def test_pairs_that_occur_once_are_not_shuffled(spark, capsys):
    rows = spark.createDataFrame(made_up_rows(3, 50), "paper_id string, key string, x int")
    matching.pair_on_keys(rows, rows, ["key"]).explain()
    plan = capsys.readouterr().out.splitlines()
    top = next(line for line in plan if not line.startswith("==") and "AdaptiveSparkPlan" not in line)
    assert "Union" in top


@pytest.mark.parametrize("baseline", [matching.char_dice_baseline, matching.edit_baseline])
def test_large_baselines_do_not_shuffle_pairs_that_occur_once(spark, capsys, baseline):
    rows = spark.createDataFrame([("1", "some title", "an author", 1999, "vldb")], "paper_id string, title string, authors string, year int, venue string")
    baseline(rows, rows).explain()
    plan = capsys.readouterr().out.splitlines()
    assert "Union" in next(line for line in plan if not line.startswith("==") and "AdaptiveSparkPlan" not in line)


def test_given_pairs_have_the_score_of_all_pairs(spark):
    left = spark.createDataFrame(made_up_rows(4, 60), "left_id string, key string, x int")
    right = spark.createDataFrame(made_up_rows(5, 60), "right_id string, key string, y int")
    every = {tuple(r) for r in matching.best_pairs_in_blocks(left, right, ["key"], F.col("x") + F.col("y"), 6).collect()}
    some = sorted(every)[::7]
    given = spark.createDataFrame([(i, j) for i, j, _ in some] + [("4-0", "nobody")], "left_id string, right_id string")
    got = matching.best_of_given_pairs(given, left, right, ["key"], F.col("x") + F.col("y"), 6).collect()
    assert sorted(map(tuple, got)) == some


def test_means_near_a_threshold_are_rounded(spark):
    values = [0.7, 0.6999999996, 0.6999999994, 0.7 - 1e-7, 0.7 + 1e-7, 0.1, 1.0]
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    scores = [F.col("x"), F.col("x"), F.col("x")]
    assert rows.where(similarity.mean_reaches(scores, 0.7) != (similarity.field_mean(scores) >= 0.7)).isEmpty()
