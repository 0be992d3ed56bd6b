"""Spelling variants against a comparison of all pairs of words."""

import re
from collections import Counter

import numpy as np
import pytest

from panelforge.llm import spelling_variants as sv


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def by_hand(texts, min_letters=6, min_count=5, ratio=5):
    lower = lambda s: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in s)
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t or "")))
    n = {w: k for w, k in n.items() if len(w) >= min_letters and k >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, n[w], len(near[w]), n.get(form[w])


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    words = []
    for _ in range(60):
        word = "".join(rng.choice(list("abcdeéÉß"), rng.integers(9, 14)))
        words += [word] * int(rng.integers(5, 400))
        for _ in range(8):
            at, c = rng.integers(len(word)), rng.choice(list("abcdÉ"))
            word = [word[:at] + word[at + 1:], word[:at] + c + word[at:], word[:at] + c + word[at + 1:]][rng.integers(3)]
            words += [word] * int(rng.integers(1, 30))
    words += ["chained"] * 5 + ["chaine"] * 25 + ["chainee"] * 5 + ["chainer"] * 125 + ["x" * 30_000] * 6 + ["x" * 30_001] * 40
    rng.shuffle(words)
    return [" ".join(words[at::50]) for at in range(50)] + [None, "", "1234567 Ābcdefg"]


@pytest.mark.parametrize("cell, leaf", [(20_000, 24), (15, 2)])
def test_variants_equal_all_pairs(spark, monkeypatch, texts, cell, leaf):
    monkeypatch.setattr(sv, "CELL_WORDS", cell)
    monkeypatch.setattr(sv, "LEAF_WORDS", leaf)
    monkeypatch.setattr(sv, "COUNTED_WORDS", 50)
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = sv.spelling_variants(docs)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = sorted(by_hand(texts))
    assert sorted(map(tuple, got.collect())) == want
    assert sum(row[1] is not None for row in want) > 20 and any(row[1] not in (None, row[2]) for row in want)


def test_search_visits_few_leaves():
    rng = np.random.default_rng(6)
    words = rng.integers(97, 123, (20_000, 9), dtype=np.uint8)
    counts = sv.letter_counts(words)
    tree = sv.grown(counts, np.arange(len(words)), 24)
    compared = sum(len(leaf.rows) * len(who) for leaf, who in sv.within(tree, counts, np.arange(200), 1))
    assert compared < 200 * len(words) / 5


def test_no_words(spark):
    assert sv.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
    assert sv.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
