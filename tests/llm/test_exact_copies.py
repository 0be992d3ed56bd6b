"""Exact copies against a grouping of all texts in plain Python."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from panelforge.llm import exact_copies as ec


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def by_hand(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[lowered(text)].append(key)
    for key, text in rows:
        same = groups[lowered(text)]
        yield key, max(same), len(same), key == max(same), hashlib.sha256(lowered(text).encode()).hexdigest()


@pytest.mark.parametrize("segments", [1 << 14, 1])
def test_groups_equal_a_plain_grouping(spark, monkeypatch, tmp_path, segments):
    monkeypatch.setattr(ec, "MAX_SEGMENTS", segments)
    rng = np.random.default_rng(2)
    texts = [f"text number {n}" for n in range(9_000)] + [f"Copied {n % 40}" for n in range(700)] + ["hot"] * 5_000
    texts += ["ÀB", "àb", "Àb", "É", "é", None, "", " ", "Ab" * 100_000, "aB" * 100_000, "a\x00b"]
    rows = [(int(key), text) for key, text in zip(rng.permutation(len(texts)), texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = ec.document_copies(spark, str(tmp_path))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.collect())) == sorted(by_hand(rows))


def test_the_filter_clears_most_single_texts_and_no_copy(spark):
    rows = spark.range(20_000).selectExpr("if(id < 100, id % 50, id) digest")
    asked = ec.possibly_repeated(rows, "digest", 20_000)
    assert asked.filter("digest < 50 and not repeated").count() == 0
    assert asked.filter("repeated").count() < 100 + 200


def test_odd_rows(spark):
    rows = [(None, "a", 1), (None, "A", 2), (3, "b", 3), (3, "b", 4), (3, "c", 5), (None, None, 6), (4, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest long").selectExpr("*", "0 as size", "0 as place")
    got = ec.exact_copies(docs).drop("digest").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (None, None, 2, True), (None, None, 2, False), (3, 3, 2, True), (3, 3, 2, False), (3, 3, 1, True), (None, 4, 2, False), (4, 4, 2, True)]))
    assert ec.exact_copies(docs.limit(0)).count() == 0
