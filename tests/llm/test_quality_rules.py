"""Text statistics against plain counts, and rules on held-out documents.  All texts are made up for the test."""

import numpy as np
import pandas as pd

from panelforge.llm import quality_rules as qr

ODD = ["", " \n\t", "a b", "a b c a b c", "x x x x", "é ñ#*\n\n é ñ#*\né ñ#* ", "one two three\none two three\none two\x0bthree", "a\x85b c&d|<e>$%", "A1! " * 40, "日本 語 日本 語 日本 語"]


def plain_counts(text):
    words = [w.decode() for w in text.encode().split()]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = text.split("\n")
    dup = sum(bool(x.encode().split()) and x in lines[:i] for i, x in enumerate(lines))
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(covered)]


def test_statistics_match_plain_counts(spark):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(98, None), (None, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: list(r.statistics)[:5] for r in qr.with_statistics(docs).collect()}
    assert got == {i: plain_counts(t or "") for i, t in rows}
    assert qr.with_statistics(docs.limit(0)).count() == 0


def test_rules_find_the_planted_thresholds():
    rng = np.random.default_rng(12)
    values = pd.DataFrame(rng.random((6000, 3)), columns=["words", "symbols_per_char", "flagged_words"])
    truth = lambda v: ((v["words"] < 0.2) & (v["symbols_per_char"] > 0.5) | (v["flagged_words"] > 0.9)).to_numpy()
    rules = qr.learn_rules(values[:4000], truth(values[:4000]))
    said = np.zeros(2000, bool)
    for rule in rules:
        said |= qr.covers(rule, values[4000:])
    assert (said == truth(values[4000:])).mean() > 0.98 and len(rules) <= 6
    assert qr.learn_rules(values, np.zeros(6000, bool)) == [] == qr.learn_rules(values[:0], np.zeros(0, bool))


def test_learned_rules_on_held_out_documents(spark):
    rng = np.random.default_rng(13)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 5))
    prose = lambda n: " ".join(word() for _ in range(n)) + "."
    kinds = [lambda: prose(120), lambda: prose(60) + "\n" + prose(60), lambda: "### " * 100, lambda: prose(50) + " nitwit " + prose(50)]
    rows = [(i, kinds[i % 4](), int(i % 4 != 2), int(i % 4 == 3)) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "r") for i, t, _, _ in rows] + [(None, None, None)], "doc_id long, text string, rule string").selectExpr("*", "1 as statistics", "2 as n_words", "3 as `row`")
    labels = spark.createDataFrame([(i, q, x) for i, _, q, x in rows if i < 400] + [(None, 0, 0), (5, 1, None), (9999, 0, 0)], "doc_id long, quality int, toxic int")
    rules, flagged = qr.fit(docs, labels)
    assert "nitwit" in flagged
    kept = {r.doc_id for r in qr.rejected_by(docs, rules, flagged).filter("rule is null").collect()}
    assert np.mean([(i in kept) == (i % 4 < 2) for i in range(400, 600)]) > 0.97
    same = qr.accepted(docs, rules, flagged)
    assert same.columns == docs.columns and {r.doc_id for r in same.filter("coalesce(rule, 'r') = 'r'").collect()} == kept
    nothing = qr.fit(docs, labels.limit(0))
    assert qr.rejected_by(docs, *nothing).filter("rule is null").count() == 601
