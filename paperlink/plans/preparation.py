"""Preparation jobs: raw tagged dump lines to record tables, profiles and prepared catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlink.operators import blocking, prepare, profile, upsert
from paperlink.plans.common import persist_table
from paperlink.session import new_output_dir
from paperlink.sources import csv_files, dumps
from paperlink.sources.tables import read_catalog, read_catalogs, read_lines, read_venue_rules, tagged


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump records of ``tagged_lines`` (not yet written anywhere)."""
    return dumps.dump_records(read_lines(spark, tables_dir))


def ingest_tagged_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per citation of the raw dumps, every field as raw text; written as a table."""
    return persist_table(spark, records(spark, tables_dir), "dump_records")


def ingest_text_dumps(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """One row per citation of the dump text files in ``dumps_dir`` (``source=<source>/file=<file>/``),
    with the number of its first line in the file; written as a table."""
    blocks = persist_table(spark, dumps.read_text_blocks(spark, dumps_dir), "dump_lines")
    found = dumps.dump_records(dumps.number_lines(blocks)).withColumnRenamed("first_line_id", "first_line_no")
    return persist_table(spark, found.select("source", "file", "first_line_no", *dumps.RECORD_FIELDS), "text_dump_records")


def parse_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record's year text as a number; unparseable text gives null."""
    return prepare.parse_years(records(spark, tables_dir)).select("first_line_id", "source", "year", "year_value")


def drop_missing_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a parseable year, ahead of profiling."""
    return (
        prepare.parse_years(records(spark, tables_dir))
        .na.drop(subset=["year_value"])
        .select("first_line_id", "source", "year_value")
    )


def year_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skewness and excess kurtosis of parsed years per dump source, with shape labels."""
    return profile.distribution_profile(prepare.parse_years(records(spark, tables_dir)))


def year_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten equal-width year bins per dump source and their record counts."""
    return profile.histogram(prepare.parse_years(records(spark, tables_dir)))


def _impute(spark: SparkSession, tables_dir: str, method: str) -> DataFrame:
    years = prepare.parse_years(records(spark, tables_dir))
    return prepare.impute_years(years, method).select("first_line_id", "source", "year_filled", "imputed")


def impute_year_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing years filled with the mean year of the record's source."""
    return _impute(spark, tables_dir, "mean")


def impute_year_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing years filled with the exact median year of the record's source."""
    return _impute(spark, tables_dir, "median")


def impute_year_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing years filled with the most frequent year of the record's source (smallest of ties)."""
    return _impute(spark, tables_dir, "mode")


def filter_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of 1995-2004 (after mean imputation) whose venue names SIGMOD or VLDB."""
    years = prepare.impute_years(prepare.parse_years(records(spark, tables_dir)), "mean")
    return prepare.filter_scope(years).select("first_line_id", "source", "year_filled", "venue")


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing titles become 'Untitled' and missing authors 'unamed'."""
    return prepare.fill_defaults(records(spark, tables_dir)).select("first_line_id", "title", "authors")


def assign_missing_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new, stable and unique id for every record without an index."""
    return prepare.assign_missing_ids(records(spark, tables_dir)).select(
        "first_line_id", "source", "paper_index", "assigned"
    )


def strip_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ASCII punctuation deleted from titles and venues; authors unchanged."""
    return prepare.strip_punctuation(records(spark, tables_dir)).select("first_line_id", "title", "authors", "venue")


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles, authors and venues lower-cased with single spaces and no edge spaces."""
    return prepare.normalize_text(records(spark, tables_dir)).select("first_line_id", "title", "authors", "venue")


def stem_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and venue words replaced by their English Snowball stems, after punctuation
    stripping and normalization."""
    cleaned = prepare.normalize_text(prepare.strip_punctuation(records(spark, tables_dir)))
    return prepare.stem_columns(cleaned).select("first_line_id", "title", "venue")


def prepare_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, scoped, stemmed catalog tables, one per dump source, written with columns
    title, authors, year, venue, id (plus the record's first line) and read back."""
    recs = persist_table(spark, records(spark, tables_dir), "dump_records")
    catalog = prepare.prepare_records(recs)
    out = new_output_dir(spark, "catalogs")
    catalog = catalog.select("title", "authors", "year", "venue", "paper_id", "first_line_id", "source")
    catalog.write.partitionBy("source").parquet(out)
    return spark.read.schema(catalog.schema).parquet(out).select(
        "source", "first_line_id", "paper_id", "title", "authors", "year", "venue"
    )


def canonical_venue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog row's venue mapped to a label by the ordered keyword rules."""
    a, b = read_catalogs(spark, tables_dir)
    rules = blocking.rules_from_table(read_venue_rules(spark, tables_dir))
    return tagged(a, b).select(
        "catalog", "paper_id", "venue", blocking.canonical_venue(F.col("venue"), rules).alias("canonical")
    )


def export_catalog_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog A written as CSV in the exchange layout and read back as text."""
    out = new_output_dir(spark, "catalog_a_csv")
    csv_files.write_catalog_csv(read_catalog(spark, tables_dir, "papers_a"), out)
    return csv_files.read_catalog_csv(spark, out)


UPSERT_KEYS = ("source", "paper_index")


def upsert_records(spark: SparkSession, target: str, batch: DataFrame, batch_no: int) -> DataFrame:
    """Merge dump records into the keyed record table at ``target``: later versions (larger
    first_line_id) of a (source, paper_index) replace earlier ones; records without an index
    take no part."""
    keyed = batch.where(F.col("paper_index").isNotNull() & (F.col("paper_index") != "")).select(
        "source", "paper_index", "first_line_id", "title", "authors", "year", "venue"
    )
    return upsert.merge_batch(spark, target, keyed, batch_no, UPSERT_KEYS, "first_line_id")


def upsert_catalog_from_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed record table after merging every dump record, one row per (source, index)."""
    target = new_output_dir(spark, "record_table")
    return upsert_records(spark, target, records(spark, tables_dir), 0)
