"""Token alignment against plain Python over the tokenizers themselves. All texts are made up."""

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from paperlink.llm.subwords import model_file, vocabulary_file
from paperlink.llm.token_alignment import align_tokens, shared_cuts

TEXTS = [
    None, "", " ", "a", "Plain words, once.", "Plain words, once.", "two  spaces   and more", " leading", "trailing ", "line\n\n  indented\n \n x",
    "Überraschung naïve 日本語テキスト 🙂👩‍👩‍👧", "a▁b changes", "<|endoftext|> is </s> text <0x41>", "\x00\x01 control", "tab\tand\r\nreturn ", "x" * 1500, "ab " * 900,
    "　wide\xa0space em", "1234567890 3.14159 ... !!!???", "ＦＵＬＬ width ﬁ ligature",
]


def _tokens(texts):
    """(a ids, b ids, a ends, b ends) of each text that both tokenizers spell out."""
    a = Tokenizer.from_str(vocabulary_file())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(c): c for c in printable} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in printable)}
    for text in texts:
        a_ids, b_ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
        b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if b"".join(a_bytes) != b"".join(b_bytes) or b"".join(a_bytes) != b" " + (text or "").encode():
            a_ids = b_ids = a_bytes = b_bytes = []
        yield a_ids, b_ids, np.cumsum([len(t) for t in a_bytes]).tolist(), np.cumsum([len(t) for t in b_bytes]).tolist()


def test_aligned_documents(spark):
    rows = [(i, t, 5, "x") for i, t in enumerate(TEXTS)]
    got = {r.doc_id: r for r in align_tokens(spark.createDataFrame(rows, "doc_id long, text string, block int, pairs string").repartition(3), vocabulary_file(), model_file()).collect()}
    want, links = [], []
    for a, b, a_end, b_end in _tokens(TEXTS):
        cuts = sorted(set(a_end) & set(b_end))
        groups = [([t for t, e in zip(a, a_end) if low < e <= high], [t for t, e in zip(b, b_end) if low < e <= high]) for low, high in zip([0, *cuts], cuts)]
        want.append((len(a), len(b), len(groups), ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)))
        starts = [0, *a_end], [0, *b_end]
        links.append(sum(starts[0][i] < b_end[j] and starts[1][j] < a_end[i] for i in range(len(a)) for j in range(len(b))))
    for i, n_links in enumerate(links):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.groups, r.n_links) == (*want[i], n_links), TEXTS[i]


def test_counts_over_the_corpus(spark):
    texts = ["one two three", "one two", "twofold onefold", None, "one  two"]
    rows = align_tokens(spark.createDataFrame(list(enumerate(texts * 2)), "doc_id long, text string").repartition(4), vocabulary_file(), model_file()).collect()
    tokens = list(_tokens(texts))
    links = [[(a[i], b[j]) for i in range(len(a)) for j in range(len(b)) if ([0, *ae][i] < be[j] and [0, *be][j] < ae[i])] for a, b, ae, be in tokens]
    count = Counter(pair for own in links for pair in own for _ in range(2))
    best = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    assert len(rows) == 10
    for r in rows:
        own = links[r.doc_id % 5]
        assert (r.n_links, r.n_best, r.count_sum) == (len(own), sum(count[p] == best[p[1]] for p in own), sum(count[p] for p in own))


@pytest.mark.parametrize("seed", range(5))
def test_cuts_are_all_shared_ends(seed):
    """Random ends, among them long stretches without a shared one."""
    pick = np.random.default_rng(seed)
    a = np.flatnonzero(pick.random(5000) < 0.4) + 1
    b = np.flatnonzero(pick.random(5000) < 0.3) + 1
    b = b[(b < 1000) | (b > 4000) | ~np.isin(b, a)]
    a, b = np.union1d(a, [5000]), np.union1d(b, [5000])
    a_cut, b_cut = shared_cuts(a, b, np.array([len(a)]), np.array([len(b)]))
    assert a[a_cut - 1].tolist() == b[b_cut - 1].tolist() == np.intersect1d(a, b).tolist()


def test_no_documents(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), vocabulary_file(), model_file()).count() == 0
