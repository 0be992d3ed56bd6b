"""Greedy string tiling, and benchmark items in documents.  All texts are made up for the test."""

import numpy as np

from panelforge.llm import decontamination as dc


def longest_run(a, b, free_a, free_b):
    """Length of the longest common run of unmarked words."""
    best = 0
    for i in range(len(a)):
        for j in range(len(b)):
            n = 0
            while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and free_a[i + n] and free_b[j + n]:
                n += 1
            best = max(best, n)
    return best


def test_each_tile_is_a_longest_match_of_its_time():
    rng = np.random.default_rng(14)
    for _ in range(60):
        a, b = (rng.integers(0, 3, n).astype(np.uint64) for n in rng.integers(0, 25, 2))
        free_a, free_b = [True] * len(a), [True] * len(b)
        for x, y, n in dc.tiles(a, b, 3):
            assert n == longest_run(a, b, free_a, free_b) and (a[x:x + n] == b[y:y + n]).all()
            assert all(free_a[x:x + n] + free_b[y:y + n])
            free_a[x:x + n] = free_b[y:y + n] = [False] * n
        assert longest_run(a, b, free_a, free_b) < 3


def test_leaks_in_any_order_and_form(spark, monkeypatch):
    rng = np.random.default_rng(15)
    word = lambda: "".join(rng.choice(list("abcdefghij"), 6))
    item, other = [word() for _ in range(40)], [word() for _ in range(30)]
    fill = lambda n: " ".join(word() for _ in range(n))
    rows = [(1, f"{fill(50)} {' '.join(item)} {fill(9)}"), (2, f"{' '.join(item[20:])} {fill(5)} {' '.join(item[:20])}"),
            (3, ", ".join(item).upper()), (4, f"{fill(30)} {' '.join(item[:20])}"), (5, fill(300)), (6, None), (7, ""),
            (8, " ".join(item + other)), (None, "so it is"), (9, "and so it is today"), (1, "again " + " ".join(other))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(10, " ".join(item)), (11, " ".join(other)), (12, None), (13, ""), (14, "So, it is"), (10, " ".join(item))], "item_id long, text string")
    want = {(1, 10), (2, 10), (3, 10), (8, 10), (8, 11), (1, 11), (None, 14)}
    for size in (16 << 20, 200):
        monkeypatch.setattr(dc, "BLOCK_BYTES", size)
        found = [docs.select("doc_id", m.alias("m")).collect() for m in dc.benchmark_matches(items)]
        assert {(r.doc_id, m.item_id) for block in found for r in block for m in r.m} == want and len(found) > (size < 1000)
        assert sorted(r.doc_id for r in dc.without_matches(docs, items).collect()) == [4, 5, 6, 7, 9]
    assert dc.without_matches(docs, items.limit(0)).count() == len(rows)


def test_case_and_punctuation_of_any_script(spark):
    items = spark.createDataFrame([(1, "¿QUÉ ÁRBOL CRECIÓ MÁS RÁPIDO EL AÑO PASADO?"), (2, "Die große Straße führt über fünf Brücken"),
                                   (3, "какая река длиннее всех других рек")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Dice: «qué árbol creció más rápido el año pasado»"), (2, "„DIE GROSSE STRASSE FÜHRT ÜBER FÜNF BRÜCKEN“"),
                                  (3, "КАКАЯ РЕКА — ДЛИННЕЕ ВСЕХ ДРУГИХ РЕК…"), (4, "que arbol crecio mas rapido el ano pasado")], "doc_id long, text string")
    found = docs.select("doc_id", next(dc.benchmark_matches(items)).alias("m")).collect()
    assert {(r.doc_id, m.item_id, m.coverage) for r in found for m in r.m} == {(1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0)}
