"""Stretches of text that repeat with a fixed period, found by seeds and diagonals.

Two places ``period`` words apart that hold the same words form a diagonal.  A run of
``length`` words matches itself over ``length - period`` words of its diagonal, so it
holds a seed: the same k-gram at both ends of the lag, where k is the shortest such
overlap that a run of that period can have.  Periods are dealt to bands in which k is at
least the period.  Then the next place of a k-gram inside a run is one period on, and
pairs of neighbouring occurrences are enough.  Seeds are extended word by word, and a
table of the furthest word covered on each lag skips seeds that lie in a known stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.byte_hashes import WordArrays, summed, slice_hashes, text_groups


def bands(n: int, min_words: int, min_repeats: int) -> Iterator[tuple[int, int, int]]:
    """(shortest period, longest period, k) up to the longest period that n words allow."""
    low = 1
    while max(min_words, min_repeats * low) <= n:
        # The overlap falls while min_words rules, then grows with the period.
        high = low
        k = max(min_words - low, (min_repeats - 1) * low)
        while True:
            shorter = min(k, max(min_words - high - 1, (min_repeats - 1) * (high + 1)))
            if shorter < high + 1:
                break
            k, high = shorter, high + 1
        yield low, high, k
        low = high + 1


def seeds(sums: np.ndarray, k: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(lag, first, last) for the stretches of k-grams whose next occurrence is one lag on."""
    starts = np.arange(len(sums) - k)
    grams = slice_hashes(sums, starts, starts + k)
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    lag = np.zeros(len(grams), np.int64)
    lag[order[:-1][same]] = (order[1:] - order[:-1])[same]
    cuts = np.flatnonzero(np.diff(lag, prepend=-1))
    last = np.append(cuts[1:], len(lag)) - 1
    wanted = (lag[cuts] >= low) & (lag[cuts] <= high)
    return lag[cuts][wanted], cuts[wanted], last[wanted]


def extent(equal_from: np.ndarray, equal_to: np.ndarray) -> int:
    """How many leading words of two slices agree, compared in growing steps."""
    n, at, step = min(len(equal_from), len(equal_to)), 0, 16
    while at < n:
        differs = np.flatnonzero(equal_from[at : min(n, at + step)] != equal_to[at : min(n, at + step)])
        if len(differs):
            return at + int(differs[0])
        at, step = at + step, step * 2
    return n


def periodic_runs(words: np.ndarray, min_words: int = 24, min_repeats: int = 3) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every longest stretch of ``words`` (hashes) with
    this smallest period, ``min_words`` words and ``min_repeats`` periods, in order."""
    found, sums = [], summed(words)
    for low, high, k in bands(len(words), min_words, min_repeats):
        covered: dict[int, int] = {}
        for lag, first, last in zip(*(x.tolist() for x in seeds(sums, k, low, high))):
            if first < covered.get(lag, 0):
                continue
            start = first - extent(words[:first][::-1], words[: first + lag][::-1])
            end = last + k + lag
            end += extent(words[end - lag :], words[end:])
            covered[lag] = end - lag
            if end - start >= max(min_words, min_repeats * lag):
                found.append((start, end - start, lag))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeating(texts: WordArrays, k: int) -> np.ndarray:
    """Which texts hold any k-gram of words twice."""
    n = len(texts.first) - 1
    if len(texts.hashes) < k:
        return np.zeros(n, bool)
    starts = np.arange(len(texts.hashes) - k + 1)
    owner = np.repeat(np.arange(n), np.diff(texts.first))
    inside = owner[starts] == owner[starts + k - 1]
    grams = slice_hashes(summed(texts.hashes), starts, starts + k)[inside]
    owner = owner[starts][inside]
    order = np.lexsort((grams, owner))
    again = (grams[order[1:]] == grams[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    found = np.zeros(n, bool)
    found[owner[order[1:][again]]] = True
    return found


def kept_words(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of ``n`` words lie in no run, or in the first period of all they lie in."""
    change = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:n]) == 0


def with_periodic_runs(docs: DataFrame, min_words: int = 24, min_repeats: int = 3, text: str = "text", name: str = "periodic") -> DataFrame:
    """``docs`` with a struct ``periodic`` of ``(runs, collapsed)``.

    ``runs`` lists ``(start, length, period)``, counted in words from 0, of every longest
    stretch that repeats with that smallest period, is ``min_words`` long and holds
    ``min_repeats`` periods; runs may overlap.  ``collapsed`` is the text with the first
    period of each run only, its words joined by one space.  A null text counts as empty."""
    if min_repeats < 3:
        raise ValueError("seeds are sure to find runs of three periods or more")
    shortest = min(k for _, _, k in bands(min_repeats * min_words, min_words, min_repeats))

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def described(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for _, group in text_groups(texts.tolist()):
            words = WordArrays(group)
            several = repeating(words, shortest)
            for i, value in enumerate(group):
                own = slice(words.first[i], words.first[i + 1])
                runs = periodic_runs(words.hashes[own], min_words, min_repeats) if several[i] else []
                parts = value.split()
                if runs:
                    parts = [parts[at] for at in np.flatnonzero(kept_words(len(parts), runs))]
                rows.append(([dict(zip(("start", "length", "period"), run)) for run in runs], b" ".join(parts).decode("utf-8", "replace")))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return docs.withColumn(name, described(F.col(text).cast("binary")))


def run_digests(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document: its run with the most periods (ties: the first, then the
    shortest period), and SHA-256 digests of all runs and of the collapsed text."""
    found = with_periodic_runs(docs).select(key, "periodic.*")
    most = F.array_max(F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    found = found.select(key, F.size("runs").cast("long").alias("n_runs"), most.alias("most"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select(key, "n_runs", (-F.col("most.start")).alias("start"), "most.length", (-F.col("most.period")).alias("period"),
                        F.expr("1000 * most.length div -most.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
