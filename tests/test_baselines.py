"""The year-split Jaccard baseline equals the plain bound on one pruning field set."""

import random

import pytest

from paperlink.operators import matching
from paperlink.sources.tables import read_catalogs


@pytest.mark.parametrize("threshold", [0.7, 0.85, 0.95])
def test_year_split_equals_plain_bound(spark, odd, threshold):
    a, b = read_catalogs(spark, odd)
    split = matching.all_pairs_baseline(a, b, threshold)
    plain = matching.all_pairs_baseline(a, b, threshold, single_word_field=None)
    assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0


def made_up_catalog(seed, size=160):
    """Records made up for these tests: few words, so that sets of nought to five words overlap in every way."""
    rng = random.Random(seed)

    def words(pool, most):
        return None if rng.random() < 0.05 else " ".join(rng.choice(pool) for _ in range(rng.randint(0, most)))

    return [(f"{seed}-{i}", words("abcdef", 5), words("uvwxyz", 4), rng.choice([1999, 2000, 2000, None]), words("pq", 2)) for i in range(size)]


@pytest.mark.parametrize("threshold", [0.7, 0.75, 0.85])
def test_baseline_equals_comparing_all_rows(spark, threshold):
    left, right = made_up_catalog(1), made_up_catalog(2)

    def likeness(x, y):
        if x is None or y is None:
            return 0
        x, y = set(str(x).split()), set(str(y).split())
        return len(x & y) / len(x | y) if x | y else 0

    scores = {(l[0], r[0]): round((likeness(l[2], r[2]) + likeness(l[1], r[1]) + likeness(l[3], r[3]) + likeness(l[4], r[4])) / 4, 9) for l in left for r in right}
    schema = "paper_id string, title string, authors string, year int, venue string"
    got = matching.all_pairs_baseline(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), threshold).collect()
    assert {(r.left_id, r.right_id): r.score for r in got} == {pair: s for pair, s in scores.items() if s >= threshold}


def test_baseline_sends_no_catalog_to_the_driver(spark, odd, capsys):
    matching.all_pairs_baseline(*read_catalogs(spark, odd), 0.7).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_too_low_threshold_is_refused(spark, odd):
    a, b = read_catalogs(spark, odd)
    with pytest.raises(ValueError):
        matching.all_pairs_baseline(a, b, 0.4, single_word_field=None)


def test_bit_mask_dice_equals_set_dice(spark):
    from pyspark.sql import functions as F

    from paperlink.functions import similarity as sim

    rng = random.Random(2)
    # Made-up character sets: alphabet letters mixed with characters outside the mask.
    pool = list("abcxyz019,.-'") + ["é", "ß", "ø", "中", "!", "?"]
    rows = [(sorted(set(rng.sample(pool, rng.randint(0, 8)))), sorted(set(rng.sample(pool, rng.randint(0, 8))))) for _ in range(300)]
    rows += [(None, ["a"]), ([], [])]
    df = spark.createDataFrame(rows, "a array<string>, b array<string>")
    ma, oa, na = sim.char_set_bits(F.col("a"))
    mb, ob, nb = sim.char_set_bits(F.col("b"))
    got = df.select(sim.dice_of_bits(ma, oa, na, mb, ob, nb).alias("x"), sim.dice(F.col("a"), F.col("b")).alias("y")).collect()
    assert all(r["x"] == r["y"] for r in got)
