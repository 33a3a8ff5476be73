"""Scoring a candidate-pair table: join each side's features by id and add ``score``.

Features are computed once per distinct catalog row, before the join; the per-pair work is
one array or string expression. When an id has several rows, the pair keeps its best score.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlink.functions import similarity as sim
from paperlink.functions import text
from paperlink.operators.matching import RECORD_FIELDS, distinct_rows

Feature = Callable[[Column], Column]
Measure = Callable[[Column, Column], Column]


def valid_candidates(pairs: DataFrame, a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct (left_id, right_id) with a non-null right id, an A left id and a B right id."""
    ids_a = a.select(F.col("paper_id").alias("left_id")).distinct()
    ids_b = b.select(F.col("paper_id").alias("right_id")).distinct()
    return (
        pairs.where(F.col("right_id").isNotNull())
        .select("left_id", "right_id")
        .distinct()
        .join(ids_a, "left_id", "left_semi")
        .join(ids_b, "right_id", "left_semi")
    )


def score_candidates(
    candidates: DataFrame,
    a: DataFrame,
    b: DataFrame,
    fields: Sequence[str],
    feature: Feature,
    measure: Measure,
    combine: Callable[[list[Column]], Column] | None = None,
) -> DataFrame:
    """Score each candidate pair: ``combine`` of ``measure`` over ``fields`` (default: the
    single field's score, or the rounded mean of several), best over the ids' rows."""
    def feats(df: DataFrame, id_alias: str, prefix: str) -> DataFrame:
        rows = distinct_rows(df, ["paper_id", *RECORD_FIELDS])
        return rows.select(
            F.col("paper_id").alias(id_alias),
            *[feature(F.col(f).cast("string")).alias(f"{prefix}{f}") for f in fields],
        ).dropDuplicates()

    fa = feats(a, "left_id", "l_")
    fb = feats(b, "right_id", "r_")
    scores = [measure(F.col(f"l_{f}"), F.col(f"r_{f}")) for f in fields]
    if combine is None:
        combine = (lambda s: s[0]) if len(fields) == 1 else sim.field_mean
    joined = candidates.join(fa, "left_id").join(fb, "right_id")
    return joined.groupBy("left_id", "right_id").agg(F.max(combine(scores)).alias("score"))


def score_exact_lengths(candidates: DataFrame, a: DataFrame, b: DataFrame) -> DataFrame:
    """1 when the (authors, title, venue) character lengths agree, else 0 (any null: 0)."""
    def feats(df: DataFrame, id_alias: str, name: str) -> DataFrame:
        return df.select(
            F.col("paper_id").alias(id_alias),
            text.lengths_key("authors", "title", "venue").alias(name),
        ).dropDuplicates()

    joined = candidates.join(feats(a, "left_id", "lk"), "left_id").join(feats(b, "right_id", "rk"), "right_id")
    return joined.groupBy("left_id", "right_id").agg(
        F.max(sim.exact(F.col("lk"), F.col("rk"))).alias("score")
    )
