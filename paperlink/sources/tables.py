"""Read the catalog, pair, dump and rule tables with explicit schemas.

Each reader takes the folder holding ``<name>.parquet`` and reads only with a declared schema,
so ids such as ``'0000012345'`` stay text and a changed file fails loudly instead of drifting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG_SCHEMA = "paper_id string, title string, authors string, year int, venue string"
PAIRS_SCHEMA = "pair_row bigint, run string, left_id string, right_id string"
LINES_SCHEMA = "line_id bigint, source string, file string, line string"
RULES_SCHEMA = "rule_no int, keyword string, label string"
CATALOG_COLUMNS = ["paper_id", "title", "authors", "year", "venue"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_catalog(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One catalog (``papers_a`` or ``papers_b``): paper_id, title, authors, year, venue."""
    return spark.read.schema(CATALOG_SCHEMA).parquet(table_path(tables_dir, name))


def read_catalogs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Catalog A (``papers_a``) and catalog B (``papers_b``)."""
    return read_catalog(spark, tables_dir, "papers_a"), read_catalog(spark, tables_dir, "papers_b")


def tagged(a: DataFrame, b: DataFrame, column: str = "catalog") -> DataFrame:
    """Both catalogs in one frame with a ``catalog`` column ('a' or 'b')."""
    return a.withColumn(column, F.lit("a")).unionByName(b.withColumn(column, F.lit("b")))


def read_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved pair lines of earlier runs: pair_row, run, left_id, right_id."""
    return spark.read.schema(PAIRS_SCHEMA).parquet(table_path(tables_dir, "matched_pairs"))


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw dump lines: line_id, source, file, line."""
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(tables_dir, "tagged_lines"))


def read_venue_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered keyword rules: rule_no, keyword, label."""
    return spark.read.schema(RULES_SCHEMA).parquet(table_path(tables_dir, "venue_rules"))
