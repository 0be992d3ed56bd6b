"""The bigram model against counts in dictionaries."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from panelforge.llm import language_model as lm


def reference(train):
    """Probability and base probability as functions of (word before, word)."""
    pairs, words = Counter(), Counter()
    for text in train:
        tokens = (text or "").lower().split() + ["</s>"]
        words.update(tokens)
        pairs.update(zip(["<s>"] + tokens, tokens))
    after, before = defaultdict(list), Counter(w for _, w in pairs)
    for (v, _), n in pairs.items():
        after[v].append(n)
    of = lambda values: lm.discounts(np.array([sum(x == k for x in values) for k in range(1, 5)]))
    pair_off, word_off = (0, *of(pairs.values())), (0, *of(before.values()))
    left = sum(word_off[min(n, 3)] for n in before.values()) / len(pairs)

    def chance(v, w):
        single = max(before[w] - word_off[min(before[w], 3)], 0) / len(pairs) + left / (len(words) + 1)
        if v not in after:
            return single
        n, total = pairs[v, w], sum(after[v])
        return (n - pair_off[min(n, 3)]) / total + sum(pair_off[min(x, 3)] for x in after[v]) / total * single

    base = lambda w: (words[w] + 1) / (words.total() + len(words) + 1)
    return chance, base, words


@pytest.fixture(scope="module")
def corpus():
    rng = np.random.default_rng(9)
    ranks = rng.zipf(1.5, 9000) % 300
    words = [f"W{r}é" if r % 7 == 0 else f"w{r}," for r in ranks]
    return [" ".join(words[i:i + 60]) + "\n" for i in range(0, 9000, 60)] + [None, "", "w1, only"]


@pytest.mark.parametrize("shard_bytes", [8 << 20, 2000])
def test_scores_match_dictionary_counts(spark, monkeypatch, corpus, shard_bytes):
    monkeypatch.setattr(lm, "SHARD_BYTES", shard_bytes)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(corpus)], "id long, text string")
    model = lm.train(docs.filter("id % 3 <> 1"))
    chance, base, words = reference([t for i, t in enumerate(corpus) if i % 3 != 1])
    assert (model.tokens, model.words) == (words.total(), len(words))
    known = ["w1,", "never seen", "</s>", "<s>"]
    assert all(abs(sum(chance(v, w) for w in [*words, "unknown"]) - 1) < 1e-9 for v in known)
    for r in docs.select("id", lm.scores(model).alias("s")).collect():
        tokens = (corpus[r.id] or "").lower().split() + ["</s>"]
        assert r.s.n_tokens == len(tokens) and r.s.n_known == sum(w in words for w in tokens)
        assert math.isclose(r.s.base_score, sum(math.log10(base(w)) for w in tokens), rel_tol=1e-9)
        assert math.isclose(r.s.score, sum(math.log10(chance(v, w)) for v, w in zip(["<s>"] + tokens, tokens)), rel_tol=1e-6)


def test_counts_beyond_32_bits(tmp_path):
    keys, counts = np.array([3, 9], np.uint64), np.array([[2**32 + 7], [1]])
    parts = lm.pd.concat([lm.sharded(keys, counts, np.zeros(2, int)), lm.sharded(keys, counts[::-1] * 0 + 1, np.zeros(2, int))])
    merged = lm.merged(parts, 1)
    assert merged[1].ravel().tolist() == [2**32 + 8, 2]
    lm.save(str(tmp_path), "counts", 0, lm.narrow(merged[1]).ravel())
    assert lm.load_counts(str(tmp_path), "counts", 0, 2).tolist() == [2**32 + 8, 2]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([], "text string")
    model = lm.train(docs)
    assert docs.select(lm.scores(model)).count() == 0
    assert model.score([b"some words"])["score"].tolist() == [0.0]


def test_lookups_per_text_do_not_grow_with_the_shards():
    sizes = [lm.lookup_bytes(bits) for bits in (1, 6, 10, 11)]
    assert sizes == [1 << 18, 1 << 18, 1 << 21, 1 << 22]
    assert lm.load.cache_info().maxsize is None
