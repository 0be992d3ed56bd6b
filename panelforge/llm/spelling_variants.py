"""Spelling variants: rare words one letter away from a much more frequent one.

Words become vectors of letter counts.  One inserted letter adds one to one count, and
one replaced letter moves one from a count to another, so the words near another lie
within a distance of two.  K-d trees over the vectors of each word length find them: a
branch is left out when its bounding box is too far from the word, and the words of
the remaining leaves are compared letter by letter.

The upper levels of each tree deal the words to cells, one cell to a task; each task
grows the rest of its tree.  The upper cuts come from a sample of words, which decides
only how evenly cells are filled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.storage import stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Letters are dealt to this many counts; a to z have one each.
DIMENSIONS = 32
#: Words, about, that are searched in one task, and in one leaf of its tree.
CELL_WORDS, LEAF_WORDS = 20_000, 24
#: Words, about, from which the upper cuts are chosen.
SAMPLE_WORDS = 100_000
#: Distinct words that a task counts before it hands its counts on.
COUNTED_WORDS = 200_000
#: Letters compared at once.
STEP = 1 << 22


@dataclass
class Node:
    """A branch of a k-d tree: the box that holds its words, and its halves or rows."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    halves: tuple["Node", ...] = ()


def letter_counts(words: np.ndarray) -> np.ndarray:
    """Counts (at most 120, which keeps distances lower bounds) of words in Latin-1 rows."""
    counts = np.zeros((len(words), DIMENSIONS), np.int64)
    for at in range(0, words.shape[1], 64):
        part = words[:, at : at + 64] % DIMENSIONS
        np.add.at(counts, (np.arange(len(words))[:, None], part), 1)
    return np.minimum(counts, 120).astype(np.int8)


def grown(counts: np.ndarray, rows: np.ndarray, leaf: float, box: tuple[np.ndarray, np.ndarray] | None = None) -> Node:
    """The tree of ``counts[rows]``, cut at medians of the widest count down to ``leaf``
    rows.  Boxes hold just their rows, or with ``box`` all of the space on their side."""
    own = counts[rows]
    tight = (own.min(axis=0), own.max(axis=0)) if len(rows) else (np.zeros(DIMENSIONS, np.int8),) * 2
    node = Node(*(box or tight), rows)
    spread = tight[1] - tight[0]
    if len(rows) <= leaf or not spread.any():
        return node
    widest = int(np.argmax(np.where(spread > 0, own.std(axis=0), -1)))
    value = own[:, widest]
    cut = min(int(np.median(value)), int(tight[1][widest]) - 1)
    sides = []
    for below in (True, False):
        side = None
        if box:
            side = box[0].copy(), box[1].copy()
            side[1 if below else 0][widest] = cut if below else cut + 1
        sides.append(grown(counts, rows[(value <= cut) == below], leaf, side))
    node.halves = tuple(sides)
    return node


def within(node: Node, counts: np.ndarray, asking: np.ndarray, removed: int) -> Iterator[tuple[Node, np.ndarray]]:
    """Leaves, each with those of ``asking`` that may be in it after one letter is added
    and ``removed`` letters are taken away."""
    own = counts[asking]
    add = np.maximum(node.low - own, 0).sum(axis=1, dtype=np.int64)
    take = np.maximum(own - node.high, 0).sum(axis=1, dtype=np.int64)
    asking = asking[(add <= 1) & (take <= removed)]
    if len(asking) and node.halves:
        for half in node.halves:
            yield from within(half, counts, asking, removed)
    elif len(asking):
        yield node, asking


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by one replaced letter, or by one that ``b`` has more."""
    n = a.shape[1]
    if b.shape[1] == n:
        return (a != b).sum(axis=1) == 1
    ahead = np.logical_and.accumulate(a == b[:, :n], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= n


def near_rows(asking: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows one edit apart; words of ``known`` are as long or one letter longer."""
    both = letter_counts(asking)
    tree = grown(letter_counts(known), np.arange(len(known)), LEAF_WORDS)
    found = [(np.empty(0, np.int64),) * 2]
    for leaf, who in within(tree, both, np.arange(len(asking)), int(asking.shape[1] == known.shape[1])):
        a, b = np.repeat(who, len(leaf.rows)), np.tile(leaf.rows, len(who))
        step = max(1, STEP // known.shape[1])
        for at in range(0, len(a), step):
            near = one_edit(asking[a[at : at + step]], known[b[at : at + step]])
            found.append((a[at : at + step][near], b[at : at + step][near]))
    a, b = map(np.concatenate, zip(*found))
    return a, b


def as_rows(words: pd.Series) -> np.ndarray:
    """Words of one length as rows of Latin-1 letters."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(LETTERS.findall((text or b"").lower().decode("utf-8", "replace")))
            if len(counts) > COUNTED_WORDS:
                yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                counts.clear()
    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())}).astype({"word": str, "n": int})


def word_counts(docs: DataFrame, min_letters: int, min_count: int, text: str = "text") -> DataFrame:
    """``(word, n)`` of the runs of letters, A to Z in lower case, in all of ``docs``."""
    counted = docs.select(F.col(text).cast("binary").alias("text")).mapInPandas(_count, "word string, n long")
    counted = counted.filter(F.char_length("word") >= min_letters)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def upper_trees(sample: pd.Series, share: float) -> dict[int, Node]:
    """For each word length, a tree whose leaves hold about ``CELL_WORDS`` of all words,
    of which ``sample`` is the given share."""
    space = np.full(DIMENSIONS, -1, np.int8), np.full(DIMENSIONS, 121, np.int8)
    trees = {}
    for length, words in sample.groupby(sample.str.len()):
        tree = grown(letter_counts(as_rows(words)), np.arange(len(words)), CELL_WORDS * share, space)
        for number, leaf in enumerate(leaves(tree)):
            leaf.rows = np.array([number])
        trees[int(length)] = tree
    return trees


def leaves(node: Node) -> Iterator[Node]:
    if node.halves:
        for half in node.halves:
            yield from leaves(half)
    else:
        yield node


def _deal(trees: dict[int, Node]) -> Callable:
    """Each word goes to its own cell and asks in all cells that may hold one near it."""
    space = Node(np.full(DIMENSIONS, -1, np.int8), np.full(DIMENSIONS, 121, np.int8), np.array([0]))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, words in batch.groupby(batch["word"].str.len()):
                counts, every = letter_counts(as_rows(words["word"])), np.arange(len(words))
                for more in (0, 1):
                    for leaf, who in within(trees.get(length + more, space), counts, every, 1 - more):
                        held = ((counts[who] >= leaf.low) & (counts[who] <= leaf.high)).all(axis=1) & (more == 0)
                        yield words.iloc[who].assign(length=length + more, cell=leaf.rows[0], held=held)

    return rows


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs (word, near) of one cell.  A longer word is found by the shorter, for both."""
    known, length = rows[rows["held"]], rows["length"].iloc[0]
    found = []
    for size, asking in rows.groupby(rows["word"].str.len()) if len(known) else ():
        a, b = near_rows(as_rows(asking["word"]), as_rows(known["word"]))
        one, other = asking.iloc[a][["word", "n"]].to_numpy(), known.iloc[b][["word", "n"]].to_numpy()
        found.append(np.hstack([one, other]))
        if size < length:
            found.append(np.hstack([other, one]))
    pairs = np.concatenate(found) if found else np.empty((0, 4), object)
    return pd.DataFrame(pairs, columns=["word", "n", "near", "near_n"]).astype({"n": "int64", "near_n": "int64"})


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs ``(word, n, near, near_n)`` of ``words(word, n)``, distinct and of
    Latin-1 letters, that one inserted, deleted or replaced letter turns into each other."""
    total = words.count()
    every = max(1, total // SAMPLE_WORDS)
    sample = words.filter(F.pmod(F.xxhash64("word"), F.lit(every)) == 0).select("word").toPandas()["word"].astype(str)
    dealt = words.select("word", "n").mapInPandas(_deal(upper_trees(sample, 1 / every)), "word string, n long, length long, cell long, held boolean")
    return dealt.groupBy("length", "cell").applyInPandas(_search, "word string, n long, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the end of each chain of ``forms(word, form)``.  Chains have no
    loops; every step doubles the length that is covered."""
    ends = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        ends = step.select("word", "root")
        if step.filter("moved").isEmpty():
            return ends


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5, text: str = "text") -> DataFrame:
    """One row ``(word, form, root, n, n_near, form_n)`` for each word of ``docs``.

    Words are runs of letters (A to Z and the accented ones of Latin-1; only A to Z are
    lower-cased) with ``min_letters`` letters and ``min_count`` occurrences.  ``form`` is
    the most frequent of the ``n_near`` words one edit away (ties: the first in
    code-point order) if it occurs ``ratio`` times as often, else null; ``root`` follows
    forms to the last one.  Null texts have no words, and repeated rows count again."""
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    words = stored(word_counts(docs, min_letters, min_count, text), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left")
    usual = -F.col("best.n") >= F.col("n") * ratio
    found = stored(joined.select("word", F.when(usual, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, -F.col("best.n")).alias("form_n")), "variants")
    ends = last_forms(found.filter("form is not null"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
