"""Pairs of records that stand in few large groups: all of them, each once. The records are made up."""

import pytest

from paperlink.operators import matching as operators
from paperlink.plans import matching
from paperlink.sources.tables import CATALOG_SCHEMA, read_catalogs

RECORDS = 300


@pytest.fixture(scope="module")
def alike(spark, tmp_path_factory):
    """Two catalogs of records with one title, year and venue, each by another author."""
    folder = str(tmp_path_factory.mktemp("alike"))
    for side in "ab":
        rows = [(f"{side}{i}", "editori note", f"author{side}{i}", 1999, "vldb") for i in range(RECORDS)]
        spark.createDataFrame(rows, CATALOG_SCHEMA).write.parquet(f"{folder}/papers_{side}.parquet")
    return folder


@pytest.mark.parametrize("job", [matching.match_keyed_values])
def test_large_groups_are_whole(spark, alike, job):
    pairs = job(spark, alike)
    assert pairs.count() == pairs.select("left_id", "right_id").distinct().count() == RECORDS**2


def test_exact_pairs_are_grouped_only_for_repeated_ids(spark, alike, capsys):
    """The plan's last step joins two parts, and the first of them is a plain join."""
    operators.exact_baseline(*read_catalogs(spark, alike)).explain("simple")
    steps = [line.lstrip(" :+-*()0123456789").split("(")[0].split(" ")[0] for line in capsys.readouterr().out.splitlines()]
    first = steps[steps.index("Union") + 1 :]
    joins = [i for i, s in enumerate(first) if s.endswith("Join")]
    assert not {"Exchange", "HashAggregate", "SortAggregate"} & set(first[: joins[0]])


def test_baseline_lists_pairs_of_copies_without_grouping_them(spark, alike, capsys):
    """Pairs of records are made by the plan's last join, from lists of ids, and go straight to the result."""
    a, b = read_catalogs(spark, alike)
    same = operators.F.lit("ann lee").alias("authors")
    copies = [c.select("paper_id", "title", same, "year", "venue") for c in (a, b)]
    pairs = operators.all_pairs_baseline(*copies, 0.85)
    assert pairs.count() == pairs.select("left_id", "right_id").distinct().count() == RECORDS**2
    capsys.readouterr()
    pairs.explain("simple")
    steps = [line.lstrip(" :+-*()0123456789").split("(")[0].split(" ")[0] for line in capsys.readouterr().out.splitlines()]
    joins = [i for i, s in enumerate(steps) if s.endswith("Join")]
    assert not {"Exchange", "HashAggregate", "SortAggregate"} & set(steps[: joins[0]])
