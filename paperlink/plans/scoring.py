"""Score saved candidate pairs (from earlier runs' pair files) with one similarity measure.

Candidates are the distinct saved pairs whose ids exist on the right sides; each job adds
``score``, the best over the catalog rows of the two ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlink.functions import similarity as sim
from paperlink.functions import text
from paperlink.operators import scoring
from paperlink.sources.tables import read_catalogs, read_pairs


def _inputs(spark: SparkSession, tables_dir: str):
    a, b = read_catalogs(spark, tables_dir)
    return scoring.valid_candidates(read_pairs(spark, tables_dir), a, b), a, b


def _title(spark, tables_dir, feature, measure) -> DataFrame:
    cands, a, b = _inputs(spark, tables_dir)
    return scoring.score_candidates(cands, a, b, ["title"], feature, measure)


def _bigram_set(c: Column) -> Column:
    return F.array_distinct(text.char_ngrams(F.lower(c), 2))


def score_token_jaccard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jaccard of lower-cased title word sets."""
    return _title(spark, tables_dir, text.word_set, sim.jaccard)


def score_char_jaccard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jaccard of lower-cased title character sets, spaces included."""
    return _title(spark, tables_dir, text.char_set, sim.jaccard)


def score_bigram_jaccard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jaccard of lower-cased title character bigram sets."""
    return _title(spark, tables_dir, _bigram_set, sim.jaccard)


def score_dice_flattened(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dice of the distinct characters of the lower-cased title words."""
    return _title(spark, tables_dir, text.word_char_set, sim.dice)


def score_bigram_dice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dice of lower-cased title character bigram sets."""
    return _title(spark, tables_dir, _bigram_set, sim.dice)


def score_edit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 - Levenshtein / (sum of lengths) of the lower-cased titles."""
    return _title(spark, tables_dir, F.lower, sim.edit_similarity)


def score_exact_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 when authors, title and venue lengths all agree, else 0."""
    cands, a, b = _inputs(spark, tables_dir)
    return scoring.score_exact_lengths(cands, a, b)


def score_field_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean word-set Jaccard over authors, title, year and venue, rounded to 9 places."""
    cands, a, b = _inputs(spark, tables_dir)
    return scoring.score_candidates(
        cands, a, b, ["authors", "title", "year", "venue"], text.word_set, sim.jaccard
    )
