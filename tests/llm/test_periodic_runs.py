"""Periodic runs against a search through all starts and periods."""

import numpy as np
import pytest

from panelforge.llm.byte_hashes import mixed
from panelforge.llm.periodic_runs import bands, kept_words, periodic_runs, run_digests, with_periodic_runs


def brute_force(words, min_words, min_repeats):
    n, found = len(words), {}
    for q in range(1, n // min_repeats + 1):
        at = 0
        while at + q < n:
            end = at
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(min_words, min_repeats * q):
                found.setdefault((at, end + q - at), q)
            at = max(end, at) + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def samples():
    rng = np.random.default_rng(8)
    for _ in range(150):
        parts = []
        for _ in range(rng.integers(1, 5)):
            block = rng.integers(0, rng.choice([1, 2, 3, 50]), rng.integers(1, 45))
            parts.append(np.resize(block, int(len(block) * rng.choice([1, 1.5, 2.9, 3, 3.1, 6]))))
        yield np.concatenate(parts)
    yield from (np.zeros(n, int) for n in (0, 1, 23, 24, 25, 300))
    inner = np.arange(40) % 20  # a period that holds the same k-gram twice
    yield np.resize(np.concatenate([inner, [99]]), 41 * 4)


@pytest.mark.parametrize("min_words, min_repeats", [(24, 3), (5, 3), (10, 4)])
def test_runs_equal_a_full_search(min_words, min_repeats):
    total = 0
    for words in samples():
        want = brute_force(words.tolist(), min_words, min_repeats)
        assert periodic_runs(mixed(words.astype(np.uint64) + np.uint64(5)), min_words, min_repeats) == want
        total += len(want)
    assert total > 50


def test_bands_cover_every_period_with_its_overlap():
    seen = []
    for low, high, k in bands(1000, 24, 3):
        seen += range(low, high + 1)
        assert k == min(max(24 - q, 2 * q) for q in range(low, high + 1)) >= high
    assert seen[:333] == list(range(1, 334))


def test_first_period_of_each_run_is_kept():
    assert kept_words(10, [(2, 6, 2)]).tolist() == [True] * 4 + [False] * 4 + [True] * 2
    assert kept_words(10, [(0, 6, 2), (5, 5, 1)]).tolist() == [True, True, False, False, False, False] + [False] * 4


def test_documents_with_odd_rows(spark):
    loop = "a b c " * 10
    rows = [(1, "Start  here:\n" + loop + "end", 0), (2, None, 0), (3, "", 0), (None, loop, 0), (1, "x y z", 0), (4, "é " * 200_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = {(r.doc_id, r.text): (r.periodic.collapsed, [tuple(x) for x in r.periodic.runs]) for r in with_periodic_runs(docs).collect()}
    assert got == {(1, rows[0][1]): ("Start here: a b c end", [(2, 30, 3)]), (2, None): ("", []), (3, ""): ("", []), (None, loop): ("a b c", [(0, 30, 3)]),
                   (1, "x y z"): ("x y z", []), (4, rows[5][1]): ("é", [(0, 200_000, 1)])}
    digests = {r.doc_id: r for r in run_digests(docs.filter("doc_id > 1")).collect()}
    assert digests[4][1:6] == (1, 0, 200_000, 1, 200_000_000) and digests[2][1:6] == (0, None, None, None, None)
    assert run_digests(docs.limit(0)).count() == 0
