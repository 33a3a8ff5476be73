"""Find licences that documents name or quote.

Hundreds of hand-written signatures (``license_rules``) are tried in order. Each needs a word that the
text must hold, so most texts are passed after one look at their words. Where signatures find nested
passages, the surer kind stands: a sentence of a licence before a name with a version, that before a
name alone, and that before a grant that names nothing known. Of one kind the longer passage stands,
and of equal passages the earlier rule. Documents are read once and never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlink.llm import license_rules
from paperlink.llm.contamination import split_words
from paperlink.llm.words import Carried, text_slices

#: Phrases whose places are always counted, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Kinds of signatures, surest first, and how sure each makes it that the licence applies.
KINDS = ((license_rules.SENTENCES, 1.0), (license_rules.VERSIONS, 0.9), (license_rules.NAMES, 0.7), (license_rules.HINTS, 0.4))
PHRASE_SURE = 0.7

_MATCHES = pa.list_(pa.struct([("label", pa.string()), ("begin", pa.int64()), ("words", pa.int64())]))
_MATCHES_SQL = "array<struct<label: string, begin: long, words: long>>"


class Rules:
    """All signatures, compiled for text in which one space stands before and after each word."""

    def __init__(self, kinds: Sequence[tuple[str, float]] = KINDS):
        self.rules: list[tuple[str, int, re.Pattern]] = []
        self.by_word: dict[bytes, list[int]] = {}
        for kind, (lines, _) in enumerate(kinds):
            for line in lines.strip().splitlines():
                label, word, pattern = line.split(None, 2)
                pattern = pattern.replace("<v>", "(?:version |v ?)?").replace("<l>", "licen[sc]e").strip()
                self.by_word.setdefault(word.encode(), []).append(len(self.rules))
                self.rules.append((label, kind, re.compile(f" (?:{pattern})(?= )".encode())))
        self.words = frozenset(self.by_word)
        self.sure = [sure for _, sure in kinds]

    def find(self, words: list[bytes], text: bytes) -> list[tuple[int, int, int]]:
        """(rule, first byte, last byte) of every passage that stands."""
        tried = sorted(i for word in self.words.intersection(words) for i in self.by_word[word])
        found = [(i, m.start(), m.end()) for i in tried for m in self.rules[i][2].finditer(text)]
        if not found:
            return []
        rule, begin, end = np.array(found, np.int64).T
        kind = np.array([self.rules[i][1] for i in tried])[np.searchsorted(tried, rule)]
        kept = np.zeros(0, np.int64)
        for k in np.unique(kind):
            own = np.flatnonzero(kind == k)
            own = own[~_nested(begin[own], end[own], begin[kept], end[kept])]
            # By first byte, longer ones first: a passage lies in an earlier one that ends no sooner.
            own = own[np.lexsort((rule[own], -end[own], begin[own]))]
            reach = np.maximum.accumulate(end[own])
            kept = np.append(kept, own[np.append(True, end[own][1:] > reach[:-1])[: len(own)]])
        return [found[i] for i in sorted(kept.tolist(), key=lambda i: found[i][1:])]


def _nested(begin: np.ndarray, end: np.ndarray, others_begin: np.ndarray, others_end: np.ndarray) -> np.ndarray:
    """Which intervals lie in, or around, any of the others."""
    if not len(others_begin):
        return np.zeros(len(begin), bool)
    order = np.argsort(others_begin)
    starts, ends = others_begin[order], others_end[order]
    reach = np.append(-1, np.maximum.accumulate(ends))  # of those that start no later
    least = np.append(np.minimum.accumulate(ends[::-1])[::-1], np.iinfo(np.int64).max)  # of those that start no sooner
    return (reach[np.searchsorted(starts, begin, "right")] >= end) | (least[np.searchsorted(starts, begin, "left")] <= end)


def _places(phrase: bytes, text: bytes) -> list[int]:
    """First bytes of all places where a phrase's words stand in a row."""
    found, at = [], text.find(b" " + phrase + b" ")
    while at >= 0:
        found.append(at)
        at = text.find(b" " + phrase + b" ", at + 1)
    return found


def _scan(rules: Rules, phrases: Mapping[str, str], carried: Carried):
    sought = [(phrase.encode(), label) for phrase, label in phrases.items()]

    def judge(words: list[bytes]) -> dict:
        text = b" %s " % b" ".join(words)
        places = {phrase: _places(phrase, text) for phrase, _ in sought}
        found = rules.find(words, text)
        base = sorted({label for phrase, label in sought if places[phrase]})
        row = {"n_words": len(words), "n_base": sum(map(len, places.values())), "base_labels": base, "matches": [], "score": 0.0}
        if not base and not found:
            return row
        starts = np.cumsum([0] + [len(w) + 1 for w in words[:-1]])
        at = np.searchsorted(starts, sorted(p for own in places.values() for p in own)).tolist()
        for rule, begin, end in found:
            first, after = np.searchsorted(starts, (begin, end)).tolist()
            row["matches"].append({"label": rules.rules[rule][0], "begin": first, "words": after - first})
        sure = [rules.sure[rules.rules[rule][1]] for rule, *_ in found] + [PHRASE_SURE] * bool(base)
        return row | {"score": max(sure)} | ({"first_word": at[0], "last_word": at[-1]} if at else {})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch):
                rows = [judge(split_words(t)) for t in texts]
                kinds = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(), "base_labels": pa.list_(pa.string()), "matches": _MATCHES, "score": pa.float64()}
                own = [pa.array([r.get(name) for r in rows], kind) for name, kind in kinds.items()]
                part = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([part.column("id"), *own, *carried.arrays(part)], ["id", *kinds, *carried.own])

    return run


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, id_column: str = "doc_id", text_column: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """(id, n_words, n_base, first_word, last_word, base_labels, matches, score) and the columns in
    ``keep`` for each row of ``docs``.

    n_base counts the places of all ``phrases``, first_word and last_word are the smallest and largest
    of them, in words from 0, and base_labels the labels of those found. ``matches`` are the passages that
    signatures found: a label, the first word and the length in words. score is how sure the surest
    finding makes it that a licence applies, from 0 to 1.

    Null and empty texts have no words and no findings. Repeated rows are scanned each on its own, ids
    may be null, and other columns are ignored.
    """
    carried = Carried(docs, keep)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *carried.columns())
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, matches {_MATCHES_SQL}, score double{carried.schema}"
    found = rows.mapInArrow(_scan(Rules(), phrases, carried), schema)
    return found.select(F.col("id").alias(id_column), *[c for c in found.columns if c != "id" and c not in carried.own], *carried.back())
