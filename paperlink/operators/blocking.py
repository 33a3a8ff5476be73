"""Blocking: give each record one or more block keys so matching compares only within blocks.

Every blocker takes a record frame and returns it with extra columns (``block_key`` and, where
the scheme has one, ``signature``); rows that get no block are dropped, and a row that falls
in several blocks is repeated. Grouping members per block is a separate step (``block_members``).
All keys are built from JVM expressions, so blocking is a single narrow projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlink.functions import text

# Yearly bin edges used for publication years: bins [1995, 1996) ... [2004, 2005).
YEAR_EDGES = tuple(range(1995, 2006))
# Publisher keywords looked for in prepared venues.
PUBLISHER_KEYWORDS = ("sigmod", "vldb")
# Canonical venue rules as (keyword, label), first match wins; None matches any venue.
DEFAULT_VENUE_RULES = (("sigmod", "sigmod"), ("vldb", "vldb"), (None, "vldb"))


def year_label(year: Column, edges: Sequence[int] = YEAR_EDGES) -> Column:
    """Label of the half-open bin [edges[i], edges[i+1]) holding ``year``: str(edges[i]).

    Null outside all bins or for a null year.
    """
    expr = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = (year >= lo) & (year < hi)
        expr = F.when(cond, F.lit(str(lo))) if expr is None else expr.when(cond, F.lit(str(lo)))
    return expr


def canonical_venue(venue: Column, rules: Sequence[tuple[str | None, str]] = DEFAULT_VENUE_RULES) -> Column:
    """Label of the first rule whose keyword occurs in ``venue`` (case-sensitive substring).

    A ``None`` keyword matches any venue; a null venue gives null.
    """
    expr = None
    for keyword, label in rules:
        cond = venue.isNotNull() if keyword is None else venue.contains(keyword)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(venue.isNotNull(), expr)


def rules_from_table(rules_df: DataFrame) -> list[tuple[str | None, str]]:
    """Read an ordered rule table (rule_no, keyword, label) into a rule list.

    The rule table is configuration, not data: it is small and does not grow with the
    catalogs, so it is read once on the driver to build one ``CASE WHEN`` expression.
    """
    return [(r["keyword"], r["label"]) for r in rules_df.orderBy("rule_no").collect()]


def block_title_initials(df: DataFrame, column: str = "title") -> DataFrame:
    """Key = first character of every word of ``column``, in order; signature = MD5 of the key.

    Rows with a null value or no words get no block.
    """
    key = text.initials(F.col(column))
    return (
        df.withColumn("block_key", key)
        .where(F.col("block_key").isNotNull() & (F.col("block_key") != ""))
        .withColumn("signature", F.md5(F.col("block_key")))
    )


def block_initials_ngrams(df: DataFrame, n: int = 2, column: str = "title") -> DataFrame:
    """Title-initials blocks whose signature is the ordered list of the key's n-grams."""
    return block_title_initials(df, column).withColumn(
        "signature", text.char_ngrams(F.col("block_key"), n)
    )


def block_hash(df: DataFrame, columns: Sequence[str], sep: str = "") -> DataFrame:
    """Key = MD5 of the selected values as text, joined by ``sep``; any null value: no block."""
    parts = [F.col(c).cast("string") for c in columns]
    return df.withColumn("block_key", F.md5(text.concat_strict(*parts, sep=sep))).where(
        F.col("block_key").isNotNull()
    )


def block_value_ngrams(df: DataFrame, n: int = 3, column: str = "title") -> DataFrame:
    """Character n-grams of the whole value (spaces included); equal sequences share a key.

    The key is the SHA-256 of the gram list's JSON text, a stable digest of the sequence.
    Values shorter than n (or null) get no block.
    """
    return (
        df.withColumn("grams", text.char_ngrams(F.col(column), n))
        .where(F.col("grams").isNotNull() & (F.size("grams") > 0))
        .withColumn("block_key", F.sha2(F.to_json(F.col("grams")), 256))
    )


def block_lengths(df: DataFrame, columns: Sequence[str] = ("authors", "title", "venue")) -> DataFrame:
    """Key = character lengths of the columns joined by '_'; any null: no block."""
    return df.withColumn("block_key", text.lengths_key(*columns)).where(
        F.col("block_key").isNotNull()
    )


def block_year_range(df: DataFrame, edges: Sequence[int] = YEAR_EDGES, column: str = "year") -> DataFrame:
    """Key = label of the year bin; rows outside all bins get no block."""
    return df.withColumn("block_key", year_label(F.col(column), edges)).where(
        F.col("block_key").isNotNull()
    )


def block_year_venue(
    df: DataFrame,
    edges: Sequence[int] = YEAR_EDGES,
    keywords: Sequence[str] = PUBLISHER_KEYWORDS,
) -> DataFrame:
    """Year bin crossed with each publisher keyword the venue contains.

    Adds ``year_label`` and ``keyword``; a venue with two keywords gives two rows, with none
    (or null) no row.
    """
    kws = F.array(*[F.lit(k) for k in keywords])
    venue = F.col("venue")
    return (
        df.withColumn("year_label", year_label(F.col("year"), edges))
        .where(F.col("year_label").isNotNull() & venue.isNotNull())
        .withColumn("keyword", F.explode(F.filter(kws, lambda k: F.instr(venue, k) > 0)))
    )


def block_year_full_venue(df: DataFrame, edges: Sequence[int] = YEAR_EDGES) -> DataFrame:
    """Key = year bin label, '-', then the whole venue string."""
    return df.withColumn(
        "block_key", F.concat(year_label(F.col("year"), edges), F.lit("-"), F.col("venue"))
    ).where(F.col("block_key").isNotNull())


def block_nested(df: DataFrame, edges: Sequence[int] = YEAR_EDGES) -> DataFrame:
    """Title-initials blocks formed inside each year-and-publisher block."""
    return block_title_initials(block_year_venue(df, edges))
