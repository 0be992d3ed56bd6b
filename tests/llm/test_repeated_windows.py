"""Removal of repeated byte strings against a count of every window."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from panelforge.llm import repeated_windows as rw


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        yield bytes(np.frombuffer(d, np.uint8)[~gone]), len(d), int(gone.sum()), runs


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("abcdefgé ß."), rng.integers(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, edge = prose(120), prose(78)
    rows = [None, "", "short", prose(300), "Pf. " * 400, "Pf. " * 99, "x" * 399, "x" * 400, "y" * 401]
    rows += [prose(40) + passage + prose(30) for _ in range(6)] + [passage[: 380 + k] + prose(50) for k in range(0, 60, 7)]
    rows += [prose(20) + edge + prose(20), edge, edge[3:] + "!" + edge[:-9]]
    copy = prose(200)
    rows += [copy, copy, copy[:600] + "Z" + copy[601:], copy[250:] + copy[:250]]
    return rows


@pytest.mark.parametrize("task_texts", [20_000, 3])
def test_matches_a_count_of_every_window(spark, monkeypatch, texts, task_texts):
    monkeypatch.setattr(rw, "TASK_TEXTS", task_texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "kept long, text string").withColumnRenamed("kept", "key")
    got = {r.key: (bytes(r.kept.bytes), r.kept.n_bytes, r.kept.n_removed, r.kept.n_spans) for r in rw.without_repeats(docs).collect()}
    want = dict(enumerate(brute_force(texts, 400)))
    assert got == want
    assert sum(w[2] > 0 for w in want.values()) > 10


def test_no_rows(spark):
    assert rw.without_repeats(spark.createDataFrame([], "text string")).count() == 0


def test_registered_job_gives_digests_and_texts(spark, tmp_path, texts):
    rows = [*texts, *texts[10:30:3]]
    spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in rw.document_repeats(spark, str(tmp_path)).collect()}
    for doc_id, (left, n_bytes, n_removed, n_spans) in enumerate(brute_force(rows, 400)):
        r = got.pop(doc_id)
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (n_bytes, n_removed, n_spans, hashlib.sha256(left).hexdigest())
        assert r.text.replace("\ufffd", "") == left.decode("utf-8", "ignore")
    assert not got


def test_a_third_of_all_rows_share_one_text(spark, texts):
    skewed = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    rows = [*texts, *[texts[3]] * (len(texts) // 2)]
    before = {k: spark.conf.get(k) for k in skewed}
    try:
        for k, v in skewed.items():
            spark.conf.set(k, v)
        docs = spark.createDataFrame(list(enumerate(rows)), "key long, text string").repartition(6)
        got = {r.key: (bytes(r.kept.bytes), r.kept.n_bytes, r.kept.n_removed, r.kept.n_spans) for r in rw.without_repeats(docs).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == dict(enumerate(brute_force(rows, 400)))
