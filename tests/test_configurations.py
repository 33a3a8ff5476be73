"""Every configuration of the sweep against plain Python over all pairs of rows."""

from collections import Counter

import pytest

from paperlink.operators import  matching
from paperlink.sources.tables import read_catalogs


def _grams(key, n):
    return {key[i : i + n] for i in range(len(key) - n + 1)}


def _jaccard(a, b):
    return len(a & b) / len(a | b) if a and b else 0.0


@pytest.fixture(scope="module")
def catalogs(spark, odd):
    return read_catalogs(spark, odd)


@pytest.fixture(scope="module")
def some(catalogs):
    """The records that come first by title, few enough to compare all pairs."""
    return [c.where("title is null or lower(title) < 'd'").cache() for c in catalogs]


def test_close_sets_lose_no_pair(spark):
    keys = ["ab", "abc", "abcd", "aabbcc", "xyxyx", "x", "", "abcabd", "abcabe", "fghij", "fghik", "fghijk", "gfhij"] + [f"k{i:03d}" for i in range(60)]
    sets = {k: sorted(_grams(k, 2)) for k in keys}
    table = spark.createDataFrame([(k, s) for k, s in sets.items() if s], "rk string, g array<string>")
    for t in (0.55, 0.7, 0.9):
        want = {(x, y): round(_jaccard(set(a), set(b)), 9) for x, a in sets.items() for y, b in sets.items() if a and b and round(_jaccard(set(a), set(b)), 9) >= t}
        got = matching.close_set_pairs(table, table, "g", t).collect()
        assert {(r.lk, r.rk2): r.score for r in got} == want and Counter((r.lk, r.rk2) for r in got).most_common(1)[0][1] == 1
