"""Importance resampling against plain Python over all runs. All texts are made up."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from paperlink.llm import importance_sampling


def _runs(text, max_words):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]


def _want(texts, target, max_words, buckets, percent, min_words):
    runs = [_runs(t, max_words) for t in texts]
    s = Counter(crc32(r.encode()) % buckets for _, own in runs for r in own)
    t = Counter(crc32(r.encode()) % buckets for text in target for r in _runs(text, max_words)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)}
    rows = {}
    for i, (_, own) in enumerate(runs):
        weight = sum(gain[crc32(r.encode()) % buckets] for r in own)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    able = sorted((-rows[i][2], i) for i, (n, _) in enumerate(runs) if n >= min_words)
    rank = {i: place for place, (_, i) in enumerate(able[: percent * len(able) // 100], 1)}
    return {i: (*row, rank.get(i)) for i, row in rows.items()}


@pytest.mark.parametrize("max_words, head", [(1, 20_000), (1, 3), (2, 20_000), (2, 3)])
def test_equals_plain_python(spark, monkeypatch, max_words, head):
    """With the usual head, which holds every run here, and with one that leaves most to the tail."""
    monkeypatch.setattr(importance_sampling, "HEAD_WORDS", head)
    pick = random.Random(3)
    words = ["The", "naïve", "日本", "x1", "don't", "end.", "a,b", "Ω" * 90] + [f"w{i}" for i in range(40)]
    texts = [" ".join(pick.choices(words, k=pick.choice([0, 5, 19, 20, 60, 400]))) for _ in range(80)] + [None, "", "  ", "same words " * 30, "same words " * 30]
    target = [" ".join(pick.choices(words[:12], k=30)) for _ in range(9)] + [None]
    docs = spark.createDataFrame([(i, t, "k", -1) for i, t in enumerate(texts)], "doc_id long, text string, row string, score int").repartition(4)
    wanted = spark.createDataFrame([(str(i), t) for i, t in enumerate(target)], "item_id string, text string")
    got = importance_sampling.resample(docs, wanted, percent=30, max_words=max_words, buckets=500, keep=("row",)).collect()
    assert {r.doc_id: (r.n_features, r.weight, r["score"], r["rank"]) for r in got} == _want(texts, target, max_words, 500, 30, 20)
    assert len(got) == len(texts) and {r.row for r in got} == {"k"}


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance_sampling.resample(none, none).count() == 0
    rows = [(7, "word " * 20)] * 10 + [(None, "word " * 20)] * 10
    got = importance_sampling.resample(spark.createDataFrame(rows, "doc_id long, text string"), none, percent=50).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 11)) and len({(r.doc_id, r["score"]) for r in got}) == 2
