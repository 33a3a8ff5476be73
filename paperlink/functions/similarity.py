"""Set and sequence similarity measures as column expressions.

Inputs are arrays that already hold distinct elements (sets) unless stated. Every measure
returns a double in [0, 1], is symmetric, and gives 0 when either input is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _inter(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b))


def jaccard(a: Column, b: Column) -> Column:
    """|a & b| / |a | b|; 0 when both are empty or either is null."""
    i = _inter(a, b)
    u = F.size(a) + F.size(b) - i
    return F.when(a.isNull() | b.isNull() | (u == 0), F.lit(0.0)).otherwise(i / u)


def dice(a: Column, b: Column) -> Column:
    """2|a & b| / (|a| + |b|); 0 when both are empty or either is null."""
    s = F.size(a) + F.size(b)
    return F.when(a.isNull() | b.isNull() | (s == 0), F.lit(0.0)).otherwise(2 * _inter(a, b) / s)


def exact(a: Column, b: Column) -> Column:
    """1 when the two values are equal, else 0; 0 when either is null."""
    return F.when(a.isNull() | b.isNull(), F.lit(0.0)).otherwise((a == b).cast("double"))


def edit_similarity(a: Column, b: Column) -> Column:
    """1 - d / (|a| + |b|) over characters, d the Levenshtein distance; 0 for two empty values.

    The divisor is the sum of the lengths, so two disjoint values of equal length score 0.5.
    """
    s = F.length(a) + F.length(b)
    return F.when(a.isNull() | b.isNull() | (s == 0), F.lit(0.0)).otherwise(
        1.0 - F.levenshtein(a, b) / s
    )


def token_sequence_codes(a: Column, b: Column) -> tuple[Column, Column]:
    """Encode two word sequences as strings, one character per distinct word of the pair.

    Each word becomes the character at code point 0x10000 + its position in the pair's union,
    so the built-in character Levenshtein distance equals the word-level edit distance. A pair
    may have over a million distinct words.
    """
    u = F.array_union(a, b)

    def enc(arr: Column) -> Column:
        return F.array_join(
            F.transform(
                arr,
                lambda w: F.decode(
                    F.unhex(F.lpad(F.hex(F.lit(0xFFFF) + F.array_position(u, w)), 8, "0")),
                    "UTF-32",
                ),
            ),
            "",
        )

    return enc(a), enc(b)


def word_edit_similarity(a: Column, b: Column) -> Column:
    """Edit similarity of two word sequences (arrays): 1 - d / (|a| + |b|), d word-level."""
    ea, eb = token_sequence_codes(a, b)
    s = F.size(a) + F.size(b)
    return F.when(a.isNull() | b.isNull() | (s == 0), F.lit(0.0)).otherwise(
        1.0 - F.levenshtein(ea, eb) / s
    )


def word_edit_upper_bound(a: Column, b: Column) -> Column:
    """An upper bound of ``word_edit_similarity`` for arrays of distinct words, from sizes and
    the shared-word count only: the edit distance is at least max(|a|, |b|) - |a & b|."""
    s = F.size(a) + F.size(b)
    d_min = F.greatest(F.size(a), F.size(b)) - F.size(F.array_intersect(a, b))
    return F.when(a.isNull() | b.isNull() | (s == 0), F.lit(0.0)).otherwise(1.0 - d_min / s)


# Characters held as bits of a 64-bit mask; any other character stays in a small array.
MASK_ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789,.-' "


def char_set_bits(chars: Column) -> tuple[Column, Column, Column]:
    """(mask, others, size) of a character set: the characters of ``MASK_ALPHABET`` as bits,
    the rest as an array, and the set size. Computed once per record, so pair scoring needs
    only a popcount and, rarely, a small array intersection."""
    alphabet = F.array(*[F.lit(ch) for ch in MASK_ALPHABET])
    in_mask = F.filter(chars, lambda ch: F.array_position(alphabet, ch) > 0)
    mask = F.aggregate(
        in_mask,
        F.lit(0).cast("long"),
        lambda acc, ch: acc.bitwiseOR(F.pow(F.lit(2.0), F.array_position(alphabet, ch) - 1).cast("long")),
    )
    others = F.filter(chars, lambda ch: F.array_position(alphabet, ch) == 0)
    return mask, others, F.size(chars)


def _shared_chars(ma: Column, oa: Column, mb: Column, ob: Column) -> Column:
    """Characters that two sets share. Few records have characters outside the alphabet, and only two
    such records have their arrays compared, which costs far more than the masks."""
    outside = F.when((F.size(oa) > 0) & (F.size(ob) > 0), F.size(F.array_intersect(oa, ob))).otherwise(0)
    return F.bit_count(ma.bitwiseAND(mb)) + outside


def dice_of_bits(ma: Column, oa: Column, na: Column, mb: Column, ob: Column, nb: Column) -> Column:
    """Dice of two character sets given as ``char_set_bits``; equal to ``dice`` of the sets
    (the alphabet and the remaining characters are disjoint, so the intersections add up)."""
    s = na + nb
    i = _shared_chars(ma, oa, mb, ob)
    return F.when(na.isNull() | nb.isNull() | (s == 0), F.lit(0.0)).otherwise(2 * i / s)


def jaccard_of_bits(ma: Column, oa: Column, na: Column, mb: Column, ob: Column, nb: Column) -> Column:
    """Jaccard of two character sets given as ``char_set_bits``; equal to ``jaccard``."""
    i = _shared_chars(ma, oa, mb, ob)
    u = na + nb - i
    return F.when(na.isNull() | nb.isNull() | (u == 0), F.lit(0.0)).otherwise(i / u)


def rounded(score: Column, places: int = 9) -> Column:
    """Round a score before a threshold test, so (0.7 + 0.7 + 0.7) / 3 passes 0.7."""
    return F.round(score, places)


def field_mean(scores: list[Column]) -> Column:
    """Unweighted mean of per-field scores, in argument order, rounded to 9 places."""
    total = scores[0]
    for s in scores[1:]:
        total = total + s
    return rounded(total / len(scores))


def mean_reaches(scores: list[Column], threshold: float) -> Column:
    """Whether ``field_mean(scores)`` is at least ``threshold``. Only means close to it are rounded:
    with billions of pairs, rounding takes longer than the measures."""
    mean = sum(scores[1:], scores[0]) / len(scores)
    return F.when(F.abs(mean - F.lit(threshold)) > 1e-8, mean >= threshold).otherwise(rounded(mean) >= threshold)


# SQL text of the set measures, for sessions that query with SQL.
SQL_FUNCTIONS = {
    "jaccard_similarity": (
        "CREATE OR REPLACE TEMPORARY FUNCTION jaccard_similarity(a ARRAY<STRING>, b ARRAY<STRING>) "
        "RETURNS DOUBLE RETURN CASE WHEN a IS NULL OR b IS NULL "
        "OR size(array_union(array_distinct(a), array_distinct(b))) = 0 THEN 0.0 "
        "ELSE size(array_intersect(a, b)) / size(array_union(array_distinct(a), array_distinct(b))) END"
    ),
    "dice_similarity": (
        "CREATE OR REPLACE TEMPORARY FUNCTION dice_similarity(a ARRAY<STRING>, b ARRAY<STRING>) "
        "RETURNS DOUBLE RETURN CASE WHEN a IS NULL OR b IS NULL "
        "OR size(array_distinct(a)) + size(array_distinct(b)) = 0 THEN 0.0 "
        "ELSE 2 * size(array_intersect(a, b)) / (size(array_distinct(a)) + size(array_distinct(b))) END"
    ),
}


def register_sql_functions(spark) -> list[str]:
    """Create the set measures as temporary SQL functions (``jaccard_similarity``,
    ``dice_similarity``) in ``spark``, so SQL queries can score token arrays; returns their
    names. They are plain SQL expressions, evaluated inside generated code like the columns
    above."""
    for statement in SQL_FUNCTIONS.values():
        spark.sql(statement)
    return list(SQL_FUNCTIONS)
