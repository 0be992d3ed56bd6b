"""Interpolated modified Kneser-Ney bigram model, counted by Spark.

The model is a set of sorted hash arrays in shared storage: one for words, with the
statistics of each word as a context, and one for word pairs.  Workers map them into
memory, so scoring needs no shuffle and machines hold one copy each.  Arrays are cut
into shards by the first bits of the hash; their number follows the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.byte_hashes import BASE, INVERSE, WordArrays, text_groups
from panelforge.llm.storage import new_folder, read_table

END, START = np.uint64(0x5BD1E9955BD1E995), np.uint64(0xC2B2AE3D27D4EB4F)
#: Bytes of text per shard, and tokens that a worker sums up before it passes them on.
SHARD_BYTES, BUFFER = 8 << 20, 2_000_000
#: Bytes of text that are looked up together: so many per shard, within these bounds.
LOOKUP_BYTES, LOOKUP_BOUNDS = 2048, (1 << 18, 1 << 22)
#: Of each word as a context: tokens after it, words seen once, twice, three times,
#: four times and at all after it; then words seen before it.
STATISTICS = ("total", "once", "twice", "thrice", "four", "after", "before")


def local_path(folder: str) -> str:
    """The mount point of a shared folder; memory maps need one."""
    parsed = urlparse(folder)
    if parsed.scheme not in ("", "file"):
        raise ValueError(f"the model is mapped into memory, so {folder} must be a mounted folder (file:)")
    return parsed.path


def token_arrays(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each followed by END, and where the texts begin."""
    words = WordArrays([t.lower() for t in texts])
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def contexts(tokens: np.ndarray, first: np.ndarray, start: object) -> np.ndarray:
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[first[:-1]] = start
    return before


def planes(values: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then the second ones: sorted or small
    numbers then compress well on their way."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def narrow(counts: np.ndarray) -> np.ndarray:
    """Counts in 32 bits where they fit, else in 64."""
    return counts.astype(np.uint32 if counts.max(initial=0) < 2**32 else np.uint64)


def sharded(keys: np.ndarray, counts: np.ndarray, shard: np.ndarray) -> pd.DataFrame:
    """Sorted keys with counts (rows, columns) as one row per shard."""
    cuts = np.flatnonzero(np.diff(shard, prepend=-1))
    ends = np.append(cuts[1:], len(keys))
    return pd.DataFrame({
        "shard": shard[cuts], "n": ends - cuts,
        "keys": [planes(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in zip(cuts, ends)],
        "counts": [planes(narrow(counts[a:b]).T.ravel()) for a, b in zip(cuts, ends)]})


PARTS = "shard long, n long, keys binary, counts binary"


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts[order].astype(np.int64), first, axis=0) if len(keys) else counts


def merged(parts: pd.DataFrame, columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and summed counts of all rows of one shard."""
    keys = np.concatenate([np.cumsum(from_planes(k, np.uint64), dtype=np.uint64) for k in parts["keys"]])
    kinds = [np.uint32 if len(c) == 4 * columns * n else np.uint64 for c, n in zip(parts["counts"], parts["n"])]
    counts = np.concatenate([from_planes(c, kind).astype(np.int64).reshape(columns, -1).T for c, kind in zip(parts["counts"], kinds)])
    return summed(keys, counts)


def save(folder: str, name: str, shard: int, values: np.ndarray) -> None:
    """Write one array; a task that runs twice leaves the same file."""
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/{name}-{shard}"
    values.tofile(part := f"{path}.{os.getpid()}")
    os.replace(part, path)


def lookup_bytes(bits: int) -> int:
    """Size of the groups of texts that are looked up together.  Every group visits every
    shard, so groups of one size would cost more per text the larger the corpus is."""
    return int(np.clip(LOOKUP_BYTES << bits, *LOOKUP_BOUNDS))


@lru_cache(None)  # one entry per array of the model: a bounded cache would drop each before its next use
def load(folder: str, name: str, shard: int, kind: type) -> np.ndarray:
    path = f"{folder}/{name}-{shard}"
    return np.memmap(path, kind, "r") if os.path.exists(path) and os.path.getsize(path) else np.empty(0, kind)


def load_counts(folder: str, name: str, shard: int, keys: int) -> np.ndarray:
    """Counts of ``keys`` keys, saved in 32 or 64 bits."""
    wide = os.path.getsize(f"{folder}/{name}-{shard}") == 8 * keys
    return load(folder, name, shard, np.uint64 if wide else np.uint32)


def by_shard(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64)


@dataclass(frozen=True)
class Model:
    """Where the arrays are and the totals over the training tokens.  ``offsets[s]`` is
    the number of the first word of shard s; words are numbered by hash."""

    folder: str
    bits: int
    offsets: np.ndarray
    tokens: int = 0
    words: int = 0
    pair_discounts: tuple[float, ...] = ()
    word_discounts: tuple[float, ...] = ()
    pairs: int = 0
    base_backoff: float = 1.0

    def find(self, name: str, keys: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
        """For sorted keys, per shard: (shard, the keys' slice, position, found)."""
        cuts = np.searchsorted(by_shard(keys, self.bits), np.arange((1 << self.bits) + 1))
        for shard in np.flatnonzero(np.diff(cuts)):
            own = slice(int(cuts[shard]), int(cuts[shard + 1]))
            known = load(self.folder, name, int(shard), np.uint64)
            at = np.searchsorted(known, keys[own])
            at[at == len(known)] = 0
            yield int(shard), own, at, known[at] == keys[own] if len(known) else np.zeros(len(at), bool)

    def word_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each of the sorted hashes, -1 if it is not in the training tokens."""
        numbers = np.full(len(hashes), -1, np.int64)
        for shard, own, at, found in self.find("words", hashes):
            numbers[own] = np.where(found, at + self.offsets[shard], -1)
        return numbers

    def word_values(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers, counts and ``STATISTICS`` (rows, columns) of sorted hashes."""
        numbers, counts = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
        stats = np.zeros((len(hashes), len(STATISTICS)))
        for shard, own, at, found in self.find("words", hashes):
            numbers[own] = np.where(found, at + self.offsets[shard], -1)
            if found.any():
                size = int(self.offsets[shard + 1] - self.offsets[shard])
                counts[own][found] = load_counts(self.folder, "word-counts", shard, size)[at[found]]
                stats[own][found] = load_counts(self.folder, "statistics", shard, size * len(STATISTICS)).reshape(-1, len(STATISTICS))[at[found]]
        return numbers, counts, stats

    def pair_counts(self, keys: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(keys), np.int64)
        for shard, own, at, found in self.find("pairs", keys):
            if found.any():
                size = len(load(self.folder, "pairs", shard, np.uint64))
                counts[own][found] = load_counts(self.folder, "pair-counts", shard, size)[at[found]]
        return counts

    def score(self, texts: list[bytes]) -> pd.DataFrame:
        """Per text: tokens, known tokens, base score and model score (log10)."""
        tokens, first = token_arrays(texts)
        hashes, which = np.unique(np.append(tokens, START), return_inverse=True)
        numbers, counts, stats = self.word_values(hashes)
        now, before = which[:-1], contexts(which[:-1], first, which[-1])

        own = stats[:, STATISTICS.index("before")]
        single = np.full(len(hashes), self.base_backoff / (self.words + 1))
        if self.pairs:
            single += np.maximum(own - np.take((0, *self.word_discounts), np.minimum(own, 3).astype(int)), 0) / self.pairs
        total, once, twice, *_ = stats.T
        more = stats[:, STATISTICS.index("after")] - once - twice
        seen = total > 0
        backoff = np.ones(len(hashes))
        if self.pair_discounts:
            backoff[seen] = (np.column_stack([once, twice, more]) @ self.pair_discounts)[seen] / total[seen]

        chance = backoff[before] * single[now]
        known = (numbers[now] >= 0) & (numbers[before] >= 0)
        keys, pair = np.unique(pair_keys(numbers[before[known]], numbers[now[known]]), return_inverse=True)
        times = self.pair_counts(keys)[pair]
        if self.pair_discounts:
            discount = np.take((0, *self.pair_discounts), np.minimum(times, 3))
            chance[known] += np.where(times > 0, (times - discount) / np.maximum(total[before[known]], 1), 0)
        base = np.log10((counts + 1) / (self.tokens + self.words + 1))
        sums = lambda values: np.add.reduceat(values, first[:-1])
        return pd.DataFrame({"n_tokens": np.diff(first), "n_known": sums((counts > 0)[now].astype(np.int64)),
                             "base_score": sums(base[now]), "score": sums(np.log10(chance))})


def pair_keys(before: np.ndarray, now: np.ndarray) -> np.ndarray:
    """Two word numbers as one evenly spread number, from which they can be had back."""
    return ((before.astype(np.uint64) << np.uint64(32)) | now.astype(np.uint64)) * np.uint64(BASE)


def discounts(n: np.ndarray) -> tuple[float, float, float]:
    """Chen and Goodman's discounts from the numbers of entries seen 1, 2, 3 and 4
    times; a half of each count where the corpus is too small to estimate them."""
    if min(n) <= 0:
        return 0.5, 1.0, 1.5
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(float(np.clip(k + 1 - (k + 1) * y * n[k + 1] / n[k], 0.05 * (k + 1), k + 0.95)) for k in range(3))


def _count(bits: int, keys_of: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
           group_bytes: int = LOOKUP_BOUNDS[0]) -> Callable:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for _, group in text_groups(batch["text"].tolist(), group_bytes):
                held.append(summed(*keys_of(group)))
                size += len(held[-1][0])
                if size > BUFFER:
                    keys, counts = summed(*map(np.concatenate, zip(*held)))
                    yield sharded(keys, counts, by_shard(keys, bits))
                    held, size = [], 0
        if held:
            keys, counts = summed(*map(np.concatenate, zip(*held)))
            yield sharded(keys, counts, by_shard(keys, bits))

    return rows


def _word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    tokens, _ = token_arrays(texts)
    return np.append(tokens, START), np.append(np.ones((len(tokens), 1), np.int64), [[0]], axis=0)


def train(docs: DataFrame, text: str = "text") -> Model:
    """Count ``docs`` and write the model.  Null texts count as empty: an end token."""
    spark = docs.sparkSession
    folder = local_path(new_folder(spark, "language-model"))
    texts = docs.select(F.col(text).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, int(np.ceil(np.log2(size / SHARD_BYTES + 1))))

    def keep_words(parts: pd.DataFrame) -> pd.DataFrame:
        keys, counts = merged(parts, 1)
        shard = int(parts["shard"].iloc[0])
        save(folder, "words", shard, keys)
        save(folder, "word-counts", shard, narrow(counts).ravel())
        return pd.DataFrame({"shard": [shard], "size": [len(keys)], "tokens": [counts.sum()], "words": [(counts > 0).sum()]})

    words = texts.mapInPandas(_count(bits, _word_keys), PARTS).groupBy("shard").applyInPandas(keep_words, "shard long, size long, tokens long, words long").toPandas()
    sizes = np.zeros((1 << bits) + 1, np.int64)
    sizes[words["shard"] + 1] = words["size"]
    if sizes.sum() >= 2**32:
        raise ValueError("the corpus has more distinct words than 32 bits can number")
    model = Model(folder, bits, np.cumsum(sizes), int(words["tokens"].sum()), int(words["words"].sum()))

    def keys_of_pairs(group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        tokens, first = token_arrays(group)
        hashes, which = np.unique(np.append(tokens, START), return_inverse=True)
        numbers = model.word_numbers(hashes)[which]
        return pair_keys(contexts(numbers[:-1], first, numbers[-1]), numbers[:-1]), np.ones((len(tokens), 1), np.int64)

    def keep_pairs(parts: pd.DataFrame) -> pd.DataFrame:
        keys, counts = merged(parts, 1)
        shard, counts = int(parts["shard"].iloc[0]), counts.ravel()
        save(folder, "pairs", shard, keys)
        save(folder, "pair-counts", shard, narrow(counts))
        both = keys * np.uint64(INVERSE)
        after = np.column_stack([counts, counts == 1, counts == 2, counts == 3, counts == 4, np.ones_like(counts), np.zeros_like(counts)])
        ahead = np.zeros((len(keys), len(STATISTICS)), np.int64)
        ahead[:, -1] = 1
        numbers, stats = summed(np.concatenate([both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)]), np.concatenate([after, ahead]))
        return sharded(numbers, stats, np.searchsorted(model.offsets, numbers.astype(np.int64), "right") - 1)

    def keep_statistics(parts: pd.DataFrame) -> pd.DataFrame:
        numbers, found = merged(parts, len(STATISTICS))
        shard = int(parts["shard"].iloc[0])
        stats = np.zeros((model.offsets[shard + 1] - model.offsets[shard], len(STATISTICS)), np.int64)
        stats[numbers.astype(np.int64) - model.offsets[shard]] = found
        save(folder, "statistics", shard, narrow(stats))
        before = stats[:, -1]
        return pd.DataFrame([[*stats[:, 1:5].sum(axis=0, dtype=np.int64), *((before == k).sum() for k in range(1, 5)), (before > 2).sum(), before.sum(dtype=np.int64)]], columns=[f"c{k}" for k in range(10)])

    pairs = texts.mapInPandas(_count(bits, keys_of_pairs, lookup_bytes(bits)), PARTS).groupBy("shard").applyInPandas(keep_pairs, PARTS)
    sums = pairs.groupBy("shard").applyInPandas(keep_statistics, ", ".join(f"c{k} long" for k in range(10))).toPandas().sum().to_numpy()
    if not model.tokens:
        return model
    single = discounts(sums[4:8])
    freed = single[0] * sums[4] + single[1] * sums[5] + single[2] * sums[8]
    return Model(folder, bits, model.offsets, model.tokens, model.words, discounts(sums[:4]), single, int(sums[9]), float(freed / sums[9]))


def scores(model: Model, text: str = "text") -> Column:
    """Struct of ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of a text column.

    Perplexity is ``pow(10, -score / n_tokens)``.  A null text is scored as empty."""

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        parts = [model.score(group) for _, group in text_groups(texts.tolist(), lookup_bytes(model.bits))]
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=["n_tokens", "n_known", "base_score", "score"])

    return scored(F.col(text).cast("binary"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them (by a checksum of the
    id; rows without an id are learned from)."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = train(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), scores(model).alias("s"))
    return found.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score")
