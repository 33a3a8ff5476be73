"""Text column expressions: word splitting, initials, n-grams, cleaning and case variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Whitespace: the Unicode White_Space set plus the ASCII information separators 0x1C-0x1F,
# which Python's str.split() also treats as spaces.
_WS = r"\s\x{1c}-\x{1f}"
WORD_PATTERN = rf"(?U)[^{_WS}]+"
WHITESPACE_RUN = rf"(?U)[{_WS}]+"
BLANK_LINE = rf"(?U)^[{_WS}]*$"
EDGE_SPACE = rf"(?U)^[{_WS}]+|[{_WS}]+$"
# The 32 ASCII punctuation characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ as four code ranges.
ASCII_PUNCTUATION = r"[!-/:-@\[-`{-~]"


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(c: ColumnOrName) -> Column:
    """Maximal runs of non-whitespace characters, in order (null stays null)."""
    return F.regexp_extract_all(_c(c), F.lit(WORD_PATTERN), 0)


def word_set(c: ColumnOrName) -> Column:
    """Distinct lower-cased words: the token set used by the word-level measures."""
    return F.array_distinct(words(F.lower(_c(c))))


def sorted_word_set(c: ColumnOrName) -> Column:
    """Distinct lower-cased words sorted by code point: a canonical form of the word set."""
    return F.array_sort(word_set(c))


def initials(c: ColumnOrName) -> Column:
    """First character of every word, concatenated with no separator, case kept.

    ``'fast hash join'`` gives ``'fhj'``, with or without spaces around it; a value with no words
    gives ``''``.
    """
    return F.regexp_replace(strip_edges(c), rf"(?U)[{_WS}]*([^{_WS}])[^{_WS}]*", "$1")


def chars(c: ColumnOrName) -> Column:
    """Every character (code point) of the value, in order."""
    return F.regexp_extract_all(_c(c), F.lit(r"(?s)."), 0)


def char_set(c: ColumnOrName) -> Column:
    """Distinct characters of the lower-cased value, whitespace included."""
    return F.array_distinct(chars(F.lower(_c(c))))


def word_char_set(c: ColumnOrName) -> Column:
    """Distinct characters of the lower-cased value's words (whitespace excluded)."""
    return F.array_distinct(F.regexp_extract_all(F.lower(_c(c)), F.lit(rf"(?U)[^{_WS}]"), 0))


def char_ngrams(c: ColumnOrName, n: int) -> Column:
    """Consecutive n-character substrings in order, with repeats, unpadded.

    A value shorter than n has none. Implemented as overlapping look-ahead matches.
    """
    return F.regexp_extract_all(_c(c), F.lit(rf"(?s)(?=(.{{{n}}}))"), 1)


def strip_punctuation(c: ColumnOrName) -> Column:
    """Delete the 32 ASCII punctuation characters, putting nothing in their place."""
    return F.regexp_replace(_c(c), ASCII_PUNCTUATION, "")


def normalize_text(c: ColumnOrName) -> Column:
    """Lower case, every whitespace run to one space, no edge spaces; idempotent."""
    collapsed = F.regexp_replace(F.lower(_c(c)), WHITESPACE_RUN, " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def strip_edges(c: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace (Unicode and ASCII separators)."""
    return F.regexp_replace(_c(c), EDGE_SPACE, "")


def title_case(c: ColumnOrName) -> Column:
    """In every maximal run of letters, upper-case the first and lower-case the rest.

    ``'r-tree b2b'`` gives ``'R-Tree B2B'``. The value is cut into letter and non-letter
    runs; letter runs are recased, the others kept.
    """
    runs = F.regexp_extract_all(_c(c), F.lit(r"\p{L}+|\P{L}+"), 0)
    recased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.array_join(recased, "")


def alphanumerical(c: ColumnOrName) -> Column:
    """Only Unicode letters and digits kept; spaces and everything else dropped."""
    return F.regexp_replace(_c(c), r"[^\p{L}\p{N}]", "")


# Augmentations of text columns, in their canonical list order.
AUGMENTATIONS = ("identity", "lower", "title", "alphanumerical", "reverse")


def augment(c: ColumnOrName, name: str) -> Column:
    """Apply one named augmentation to a string column; nulls stay null."""
    col = _c(c)
    if name == "identity":
        return col
    if name == "lower":
        return F.lower(col)
    if name == "upper":
        return F.upper(col)
    if name == "title":
        return title_case(col)
    if name == "alphanumerical":
        return alphanumerical(col)
    if name == "reverse":
        return F.reverse(col)
    raise ValueError(f"unknown augmentation {name!r}")


def augment_chain(c: ColumnOrName, chain: list[str] | tuple[str, ...]) -> Column:
    """Apply augmentations one after another."""
    col = _c(c)
    for name in chain:
        col = augment(col, name)
    return col


def lengths_key(*cols: ColumnOrName, sep: str = "_") -> Column:
    """Character lengths (code points) of the columns joined by ``sep``; null if any is null."""
    parts = [F.length(_c(c).cast("string")) for c in cols]
    anynull = F.lit(False)
    for p in parts:
        anynull = anynull | p.isNull()
    return F.when(~anynull, F.concat_ws(sep, *[p.cast("string") for p in parts]))


def concat_strict(*cols: Column, sep: str = "") -> Column:
    """Concatenate with ``sep``; null when any part is null (unlike ``concat_ws``)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i and sep:
            parts.append(F.lit(sep))
        parts.append(c)
    return F.concat(*parts)
