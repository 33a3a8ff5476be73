"""Sorted neighbours and one-to-one links against plain Python. Records made up here hold invented titles."""

import random

import pytest
from paperlink.plans import matching
from paperlink.sources.tables import CATALOG_SCHEMA, read_catalogs

FIELDS = ("authors", "title", "year", "venue")


def _score(x, y):
    def jaccard(field):
        if x[field] is None or y[field] is None:
            return 0.0
        a, b = set(str(x[field]).lower().split()), set(str(y[field]).lower().split())
        return len(a & b) / len(a | b) if a | b else 0.0

    return round(sum(map(jaccard, FIELDS)) / 4, 9)


def _rows(catalog):
    return [dict(zip(catalog.columns, r)) for r in {tuple(r) for r in catalog.collect()}]


def _greedy(candidates):
    used, links = set(), set()
    for score, left, right in sorted((-s, l, r) for (l, r), s in candidates.items()):
        if ("a", left) not in used and ("b", right) not in used:
            used |= {("a", left), ("b", right)}
            links.add((left, right, -score))
    return links


def _first_letters(title):
    return "".join(w[0] for w in (title or "").split())


@pytest.mark.parametrize("partitions, chunk_rows", [(1, 100_000), (7, 100_000), (7, 50), (3, 9)])
def test_neighbors_equal_a_python_sort(spark, odd, partitions, chunk_rows):
    a, b = read_catalogs(spark, odd)
    rows = [("a", r) for r in _rows(a)] + [("b", r) for r in _rows(b)]

    def order(item):
        side, r = item
        ordered = [r["paper_id"], r["title"], r["authors"], r["year"], r["venue"]]
        return (" ".join(r["title"].lower().split()), side, *[(v is not None, v) for v in ordered])

    rows = sorted([item for item in rows if (item[1]["title"] or "").split()], key=order)
    want = {}
    for i, (side, x) in enumerate(rows):
        for other, y in rows[i + 1 : i + 10]:
            if side != other:
                left, right = (x, y) if side == "a" else (y, x)
                key = (left["paper_id"], right["paper_id"])
                want[key] = max(want.get(key, 0.0), _score(left, right))
    got = matching.sorted_neighbor_pairs(a, b, partitions=partitions, chunk_rows=chunk_rows).collect()
    assert {(r.left_id, r.right_id): r.score for r in got} == {k: s for k, s in want.items() if s >= 0.7}
    assert len(got) == len({(r.left_id, r.right_id) for r in got}) > 50


def _links_of(a, b):
    """Greedy links of two lists of rows, over all pairs."""
    score, initials = {}, {}
    for side, rows in (("a", a), ("b", b)):
        for r in rows:
            initials.setdefault((side, r["paper_id"]), set()).add(_first_letters(r["title"]))
    for x in a:
        for y in b:
            key = (x["paper_id"], y["paper_id"])
            if (initials["a", key[0]] & initials["b", key[1]]) - {""}:
                score[key] = max(score.get(key, 0.0), _score(x, y))
    return _greedy({k: s for k, s in score.items() if s >= 0.7})


def test_links_equal_the_sequential_choice(spark, odd):
    a, b = read_catalogs(spark, odd)
    got = [tuple(r) for r in matching.link_one_to_one(spark, odd).select("left_id", "right_id", "score").collect()]
    assert set(got) == _links_of(_rows(a), _rows(b)) and len(got) == len(set(got)) > 50


def test_links_of_copies_and_ties(spark):
    """Many copies under own ids, and years that tie at the same score."""
    pick = random.Random(11)
    titles = ["untitl", "prefac", "fast join in graph", "fast join in graphs"]

    def rows(side, n):
        return [(f"{side}{pick.randrange(10**6)}", pick.choice(titles), pick.choice(["unamed", "ann lee"]), pick.choice([1999, 2000, None]), pick.choice(["vldb", "vldb journal"])) for _ in range(n)]

    a, b = rows("x", 160), rows("y", 130)
    got = matching.one_to_one_links(spark.createDataFrame(a, CATALOG_SCHEMA), spark.createDataFrame(b + b, CATALOG_SCHEMA)).collect()
    names = CATALOG_SCHEMA.replace(",", "").split()[::2]
    assert {tuple(r) for r in got} == _links_of([dict(zip(names, r)) for r in a], [dict(zip(names, r)) for r in b])


def test_links_read_a_catalog_for_its_classes_alone(spark):
    """Once for the records of each class and once for their contents; later steps read the written tables."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(f"x{i}", f"fast join {i}", "ann lee", 1999, "vldb") for i in range(20)]
    b = spark.createDataFrame(rows, CATALOG_SCHEMA)
    assert matching.one_to_one_links(b.mapInArrow(counted, CATALOG_SCHEMA), b).count() == len(rows)
    assert read.value == 2 * len(rows)


def test_no_candidates(spark):
    none = spark.createDataFrame([], CATALOG_SCHEMA)
    assert matching.one_to_one_links(none, none).count() == matching.sorted_neighbor_pairs(none, none).count() == 0
