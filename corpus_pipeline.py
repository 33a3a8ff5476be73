"""The stages that turn raw documents into packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns what it keeps; ``docs`` has the columns of the
documents table. Every result is written as Parquet and read again before the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlink.llm import contamination, near_duplicates, packing, repeated_spans, toxicity
from paperlink.llm.subwords import vocabulary_file
from paperlink.llm.workspace import Workspace

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
OTHERS = ("lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without insults, judged by a model that the labels teach."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = toxicity.score_toxicity(docs, labels, keep=("text", *OTHERS))
    return scored.where(F.col("score") < toxicity.TOXIC_FROM).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id, null ids last.

    Ids may repeat or be null, so rows are told apart by a number. It is saved with them, as tasks
    that run again may number rows anew.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("number"))
    rows = Workspace(spark, "numbered-documents").save(docs.select(*COLUMNS, key.alias("row")), "rows")
    groups = near_duplicates.near_duplicate_groups(rows, id_column="row")
    first = groups.where("row.number = component_id.number").select(F.col("row.number").alias("number"))
    return rows.withColumn("number", F.col("row.number")).join(first, "number", "left_semi").select(*COLUMNS)


def trim_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, without the long passages that occur elsewhere too."""
    kept = repeated_spans.remove_repeated_spans(docs, keep=OTHERS)
    n_chars = F.when(F.col("n_removed") > 0, F.length("kept_text").cast("long")).otherwise(F.col("n_chars"))
    return kept.select("doc_id", F.col("kept_text").alias("text"), "lang", "source", n_chars.alias("n_chars"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not to a notable part benchmark text."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = contamination.benchmark_matches(docs, benchmark, keep=OTHERS)
    return found.where(~contamination.is_contaminated()).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens as pieces of training sequences."""
    return packing.pack_sequences(docs, vocabulary_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated spans", trim_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, tables_dir), f"stage-{number}")
    return docs
