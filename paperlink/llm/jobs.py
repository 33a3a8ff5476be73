"""Each operator applied to the tables of a folder: ``job(spark, tables_dir) -> DataFrame``.

Tables are ``<name>.parquet`` files or folders: documents (doc_id, text, lang, source, n_chars),
labels (doc_id, quality, toxic), benchmark (item_id, text) and pages (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlink.llm import contamination, importance_sampling, language_model, license_scan, near_duplicates, packing, page_text, quality_rules, repeated_spans, token_alignment, toxicity, web_archive
from paperlink.llm.subwords import model_file, vocabulary_file


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def trim_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document loses with the passages that occur elsewhere, and a digest of the rest."""
    kept = repeated_spans.remove_repeated_spans(_table(spark, tables_dir, "documents"))
    words = F.trim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    packed = packing.pack_sequences(_table(spark, tables_dir, "documents"), vocabulary_file())
    length = (F.octet_length("ids") / 4).cast("long")
    return packed.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is verbatim benchmark text, and from which items."""
    found = contamination.benchmark_matches(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_compact(F.array_distinct(F.transform("matches", lambda m: m.item_id))))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near duplicates it belongs to."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document's text and whether it is kept: neither too short, nor too repetitive,
    nor rejected by a certified rule."""
    judged = quality_rules.judge_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & F.col("passed")).alias("kept")
    )


def _held_out(folds: int, fold: int):
    """Whether a document belongs to the fold that models must not learn from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from the labels of two thirds of them."""
    labels = _table(spark, tables_dir, "labels").where(~_held_out(3, 1))
    scored = toxicity.score_toxicity(_table(spark, tables_dir, "documents"), labels)
    predicted = (F.col("score") >= toxicity.TOXIC_FROM).cast("int")
    return scored.select("doc_id", F.coalesce(_held_out(3, 1), F.lit(False)).alias("held_out"), "score", predicted.alias("predicted"))


def archive_and_read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives hold of each page, read back through the capture index."""
    read = web_archive.archive_pages(_table(spark, tables_dir, "pages"))
    return read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page and its length."""
    text = page_text.extract_main_text(_table(spark, tables_dir, "pages"))
    return text.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def score_document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a language model trained on six sevenths of them."""
    scored = language_model.score_documents(_table(spark, tables_dir, "documents"), ~_held_out(7, 2), vocabulary_file())
    held_out = F.coalesce(_held_out(7, 2), F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def align_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how usual its links are."""
    found = token_alignment.align_tokens(_table(spark, tables_dir, "documents"), vocabulary_file(), model_file())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def draw_benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are distributed as in the benchmark."""
    return importance_sampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def label_document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names or quotes."""
    found = license_scan.scan_licenses(_table(spark, tables_dir, "documents"))
    labels = F.array_sort(F.array_union("base_labels", F.transform("matches", lambda m: m.label)))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"), "score")
