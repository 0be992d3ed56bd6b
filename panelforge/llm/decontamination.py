"""Benchmark passages in documents, found by greedy string tiling.

Runs of words that a document shares with a benchmark item seed the comparison.
The longest matches are then marked first, each word at most once, until no match
of the minimum length is left; the marked share of the item tells whether the
document gives it away, in whatever order its parts stand.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.byte_hashes import WordArrays, joined_hashes, text_groups
from panelforge.llm.storage import read_table, stored

#: Bytes of benchmark text that go to every task at once; more is taken in blocks.
BLOCK_BYTES = 16 << 20


def tiles(item: np.ndarray, text: np.ndarray, min_words: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of two word sequences: (start in item, start in text, length).

    Karp-Rabin hashes of all runs of ``min_words`` give the starting points, which
    are joined along their diagonals into maximal matches."""
    a, b = joined_hashes(item, min_words), joined_hashes(text, min_words)
    order = np.argsort(b, kind="stable")
    lo, hi = np.searchsorted(b[order], a, "left"), np.searchsorted(b[order], a, "right")
    i = np.repeat(np.arange(len(a)), hi - lo)
    j = order[np.arange(len(i)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo) + np.repeat(lo, hi - lo)]
    along = np.lexsort((i, j - i))
    i, j = i[along], j[along]
    fresh = np.ones(len(i), bool)
    fresh[1:] = (np.diff(j - i) != 0) | (np.diff(i) != 1)
    first = np.flatnonzero(fresh)
    sizes = np.diff(np.append(first, len(i))) + min_words - 1
    heap = [(-int(n), int(x), int(y)) for n, x, y in zip(sizes, i[first], j[first])]
    heapq.heapify(heap)
    in_item, in_text, found = np.zeros(len(item), bool), np.zeros(len(text), bool), []
    while heap:
        n, x, y = heapq.heappop(heap)
        taken = in_item[x : x - n] | in_text[y : y - n]
        if not taken.any():
            in_item[x : x - n] = in_text[y : y - n] = True
            found.append((x, y, -n))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[True], taken, [True]])))
        for at, to in edges.reshape(-1, 2):
            if to - at >= min_words:
                heapq.heappush(heap, (int(at - to), int(x + at), int(y + at)))
    return found


def plain_words(text: str) -> Column:
    """Column ``text`` in lower case as UTF-8 bytes, with spaces for all characters but
    letters, marks and numbers, and ss for ß, whose upper case is SS."""
    words = F.lower(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", " "))
    return F.replace(words, F.lit("ß"), F.lit("ss")).cast("binary")


class Items:
    """Benchmark items, given as plain words, with the hashes of their word runs.  An item
    shorter than ``min_words`` is ordinary language and found only in a text of no other
    words; one without words is never found."""

    def __init__(self, ids: list[int], texts: list[bytes | None], min_words: int):
        words = WordArrays([t or b"" for t in texts])
        self.min_words, self.ids, self.words = min_words, ids, [words.hashes[a:b] for a, b in zip(words.first, words.first[1:])]
        self.runs = [min(min_words, len(w)) for w in self.words]
        self.seeds = {}
        for n in sorted({r for r in self.runs if r}):
            own = [k for k, r in enumerate(self.runs) if r == n]
            seeds = [np.unique(joined_hashes(self.words[k], n)) for k in own]
            hashes, owner = np.concatenate(seeds), np.repeat(own, [len(s) for s in seeds])
            order = np.argsort(hashes, kind="stable")
            self.seeds[n] = hashes[order], owner[order]

    def found_in(self, texts: list[bytes], coverage: float) -> list[list[tuple[int, int, int, float]]]:
        """Per text: (item id, tiles, shared words, covered share) of the items it covers."""
        words = WordArrays(texts)
        found: list[list[tuple[int, int, int, float]]] = [[] for _ in texts]
        for n, (hashes, owner) in self.seeds.items():
            runs = joined_hashes(words.hashes, n)
            known = np.zeros(1 << 20, bool)
            known[hashes >> np.uint64(44)] = True
            at = np.flatnonzero(known[runs >> np.uint64(44)])
            lo, hi = np.searchsorted(hashes, runs[at], "left"), np.searchsorted(hashes, runs[at], "right")
            which = np.arange((hi - lo).sum()) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo) + np.repeat(lo, hi - lo)
            text = np.searchsorted(words.first, np.repeat(at, hi - lo), "right") - 1
            for t, k in np.unique(np.column_stack([text, owner[which]]), axis=0):
                if n < self.min_words and words.first[t + 1] - words.first[t] > n:
                    continue
                own = tiles(self.words[k], words.hashes[words.first[t] : words.first[t + 1]], n)
                shared = sum(size for _, _, size in own)
                if shared and shared >= coverage * len(self.words[k]):
                    found[t].append((self.ids[k], len(own), shared, shared / len(self.words[k])))
        return found


MATCHES = "array<struct<item_id: long, n_tiles: int, n_words: int, coverage: double>>"


def _search(items: Items, coverage: float) -> Callable[[Column], Column]:
    @F.pandas_udf(MATCHES)
    def sought(texts: pd.Series) -> pd.Series:
        return pd.Series([found for _, group in text_groups(texts.tolist()) for found in items.found_in(group, coverage)], dtype=object)

    return sought


def benchmark_matches(benchmark: DataFrame, min_words: int = 5, coverage: float = 0.8, text: str = "text") -> Iterator[Column]:
    """For each block of ``benchmark(item_id, text)``, an array of ``(item_id, n_tiles,
    n_words, coverage)`` for its items that column ``text`` covers; empty if none (or null).

    Upper and lower case and punctuation do not matter, in any script.  Blocks are of
    bounded size.  Use each in a pass of its own: then a task holds one at a time, and a
    large benchmark costs more passes, not memory."""
    blocks = 1 + (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    rows = benchmark.select("item_id", plain_words("text").alias("text")).distinct()
    for block in range(blocks):
        own = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield _search(Items([r.item_id for r in own], [r.text for r in own], min_words), coverage)(plain_words(text))


def without_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that cover no item of ``benchmark``."""
    for number, found in enumerate(benchmark_matches(benchmark)):
        docs = (stored(docs, "unmatched") if number else docs).filter(F.size(found) == 0)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least 80 % of a benchmark item, one row per pair."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    passes = [docs.select("doc_id", F.explode(found).alias("match")) for found in benchmark_matches(items)]
    return reduce(DataFrame.union, passes).select("doc_id", "match.*")
