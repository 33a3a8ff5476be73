"""Licence signatures on texts made up for these tests, and phrase places against plain Python."""

import random
import re

import pytest

from paperlink.llm.license_scan import PHRASES, Rules, scan_licenses

CASES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3.0"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "Released under the MIT License.": ["mit"],
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted": ["bsd"],
    "Dual licensed: MIT license or Apache-2.0": ["mit", "apache-2.0"],
    "BSD 3-Clause License and GPLv2": ["bsd-3-clause", "gpl-2.0"],
    "licensed under the Example Corp community license": ["other"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "He came mit dem Zug, a common reserve": [],
    "The driver needs a license to drive": [],
}


@pytest.mark.parametrize("text", CASES)
def test_signatures(spark, text):
    row = scan_licenses(spark.createDataFrame([(1, f"Some words. {text} More words.", 3)], "doc_id long, text string, matches int")).first()
    assert [m.label for m in row.matches] == CASES[text]
    assert (row.score > 0) == bool(CASES[text])
    words = re.findall("[a-z0-9]+", f"some words {text}".lower())
    for m in row.matches:
        assert 2 <= m.begin and m.begin + m.words <= len(words)


def test_nested_passages_give_way():
    rules = Rules((("full  gnu  gnu general public license version \\d you may copy it", 1.0), ("v3  gnu  gnu general public license version 3\nv  gnu  license version \\d", 0.9), ("any  gnu  gnu general public license\ngrant  under  under the gnu general public license version 3", 0.5)))
    words = b"under the gnu general public license version 3 and gnu general public license version 2 you may copy it".split()
    text = b" %s " % b" ".join(words)
    assert [rules.rules[r][0] for r, *_ in rules.find(words, text)] == ["v3", "full"]


def test_phrases_equal_plain_python(spark):
    pick = random.Random(5)
    words = ["GNU", "general", "Public", "license", "apache", "cc", "by", "mit", "naïve", "x"]
    texts = [pick.choice([" ", "-", ".\n"]).join(pick.choices(words, k=n)) for n in (0, 1, 2, 50, 400, 3000) for _ in range(5)] + [None, " ", "cc by" * 3, "cc by " * 500]
    found = scan_licenses(spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, id string"), keep=("id",)).collect()
    assert len(found) == len(texts)
    for row in found:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row.doc_id] or "").lower())
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()]
        starts = sorted(i for i, _ in places)
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(own), len(places), starts[0] if starts else None, starts[-1] if starts else None)
        assert row.base_labels == sorted({label for _, label in places}) and row.id == "k"


def test_no_documents(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
