"""Near-duplicate groups against a comparison of all pairs."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from panelforge.llm import simhash
from panelforge.llm.components import connected_components


def all_pairs_components(prints, max_bits):
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= max_bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {p: find(p) for p in prints}


@pytest.mark.parametrize("split", [20_000, 7])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, split):
    monkeypatch.setattr(simhash, "SPLIT_ROWS", split)
    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 2**62, 60)
    prints = {0, 1, 7, *map(int, seeds)}
    for s in seeds[:25]:
        for _ in range(12):
            flips = rng.choice(62, rng.integers(1, 5), replace=False)
            prints.add(int(s) ^ sum(1 << int(b) for b in flips))
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = {r.node: r.root for r in connected_components(simhash.fingerprint_links(frame, 3)).collect()}
    want = all_pairs_components(sorted(prints), 3)
    assert {p: got.get(p, p) for p in prints} == want


def test_thresholds_add_up():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 16, (50, 4))
    balls = [simhash.ball_counts(np.bincount(v, minlength=1 << 16), 3) for v in values.T]
    chosen = simhash.thresholds(values, balls, 3)
    assert (chosen.sum(axis=1) == 0).all()
    assert balls[0][3].sum() == 50 * (1 + 16 + 120 + 560)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The cat sat\ton the mat the cat sat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode(), 3) % 2**64 == want
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(b" \n", 3) == 0
    assert simhash.fingerprint(b"One two", 3) % 2**64 == xxhash.xxh64_intdigest(b"one two", 42)


def test_groups_and_survivors_with_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(5, long, "a"), (3, long + " more", "b"), (9, None, "c"), (8, "", None), (7, "quite another text", "d"),
            (7, "quite another text", "d"), (None, "no key here at all", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {(5, 3), (3, 3), (9, 8), (8, 8), (7, 7), (None, None)}
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 7, 8]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_survivors_are_rows_not_keys(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(300))
    rows = [(None, text("a")), (None, text("b")), (None, text("c")), (4, text("d")), (4, text("e")), (2, text("f")), (4, text("f")), (None, text("d"))]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=lambda r: r[1]) == rows[:6]


def test_long_chains_of_edges(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 400), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(201)}, 400: 400, 500: 400}


def test_survivors_are_read_where_they_lie(spark):
    text = F.concat_ws(" ", *(F.concat(F.lit(f"w{i}-"), (F.col("id") % 500).cast("string")) for i in range(40)))
    docs = spark.range(1_000, numPartitions=5).select(F.col("id").alias("doc_id"), text.alias("text"))
    kept = simhash.one_per_group(docs)
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == list(range(500))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    scan = plan.index("Bucketed: true")
    assert "Exchange" not in plan[plan.index("ShuffledHashJoin"):scan]
