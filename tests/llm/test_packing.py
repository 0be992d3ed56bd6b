"""Packing: every token once, gapless sequences, little padding."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelforge.llm.packing import Packer, WordTokenizer, packed_sequences, tokenizer_path

ODD = ["", " ", "a  b", "x \n y", "tab\t end ", "\n\n", "été  niño 12 345", "it's <|endoftext|> here", "日本 語", " lead", "a\n b\r\n  c", "🙂 🙂", "a\x1c b\x85 c"]


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_path()


def reference(path):
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    return lambda text: whole.encode(text or "", add_special_tokens=False).ids


def test_word_by_word_ids_equal_whole_text_ids(path):
    words, whole = WordTokenizer(path), reference(path)
    rng = np.random.default_rng(2)
    pieces = [" ", "  ", "\n", "\t", "a", "Be", "9", ".", "é", "'s", "　", "!?", "the"]
    texts = ODD + ["".join(rng.choice(pieces, 30)) for _ in range(300)]
    for text, ids in zip(texts, words.encode(texts), strict=True):
        assert ids.tolist() == whole(text), repr(text)


def test_round_trip_and_padding(spark, path):
    rng = np.random.default_rng(4)
    texts = ODD + [None] + [" ".join(rng.choice(["alpha", "beta,", "gam"], int(n))) for n in rng.integers(1, 700, 150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, tokens string").coalesce(1)
    rows = packed_sequences(docs, path, 128).collect()
    whole, back, fill = reference(path), {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(back.setdefault(r.doc_id, []))
        back[r.doc_id] += np.frombuffer(r.tokens, "<u4").tolist()
        assert r.length == len(r.tokens) // 4 > 0
    assert back == {i: whole(t) + [1] for i, t in enumerate(texts)}
    assert all(r.doc_tokens == len(back[r.doc_id]) for r in rows)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) == 128 and sum(n < 128 for n in fill.values()) <= 1


def test_level_has_the_least_sum_of_squares():
    rng = np.random.default_rng(6)
    packer = Packer(20)
    for size in rng.integers(1, 20, 300):
        open_ = packer.counts.copy()
        costs = {}
        for level in range(0, 20 - size + 1):
            if level == 0 or open_[level]:
                after = open_.copy()
                after[level] -= level > 0
                after[level + size] += level + size < 20
                costs[level] = (after[:20] ** 2).sum()
        assert costs[packer.level_for(int(size))] == min(costs.values())
        list(packer.add("row", np.zeros(size, np.uint32)))


def test_no_rows(spark, path):
    assert packed_sequences(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
