"""Near-duplicate documents by SimHash fingerprints a few bits apart.

All pairs of fingerprints within ``max_bits`` are found with the generalised
pigeonhole principle.  The 64 bits are grouped into blocks of 16 bits that vary
together.  Each fingerprint shares out thresholds over the blocks that add up to
``max_bits - blocks + 1``; any fingerprint within ``max_bits`` of it must then lie
within the threshold of at least one block.  Thresholds are chosen per
fingerprint to visit the fewest candidates, counted in a histogram of each block's
65,536 values, so a fingerprint avoids the blocks in which it is common.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.byte_hashes import mixed
from panelforge.llm.components import connected_components, local_roots
from panelforge.llm.storage import flagged_rows, numbered, read_table, stored

BLOCKS, WIDTH = 4, 16
SEED = 42
#: Fingerprints whose bits are compared to group correlated bits.
BIT_SAMPLE = 20_000
#: Fingerprints of one block value that are compared in one task; larger sets are split.
SPLIT_ROWS = 20_000
#: Cost of one probe, in candidates compared.
PROBE_COST = 8


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64 bits, each 1 if set in more than half of the hashes of the text's word
    shingles.  A shorter text is one shingle; a text without words gives 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    n = min(shingle_words, len(words))
    starts, ends = np.concatenate([[0], gaps + 1]).tolist(), np.append(gaps, len(joined)).tolist()
    total = len(words) - n + 1
    counts, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, total, 1 << 16):
        to = min(total, at + (1 << 16))
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[at:to], ends[at + n - 1 : to + n - 1])), np.uint64, to - at)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, shingle_words: int, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with its SimHash as a long in column ``name``."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(name, hashed(F.col(text).cast("binary")))


def correlated_blocks(sample: np.ndarray) -> np.ndarray:
    """The 64 bit positions, dealt to blocks of bits that vary together."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    spread = bits.std(axis=0)
    bits = (bits - bits.mean(axis=0)) / np.where(spread > 0, spread, 1)
    alike, left, order = np.abs(bits.T @ bits), set(range(64)), []
    for _ in range(BLOCKS):
        block = [min(left)]
        left.remove(block[0])
        while len(block) < WIDTH:
            best = max(left, key=lambda b: (alike[b, block].sum(), -b))
            block.append(best)
            left.remove(best)
        order += block
    return np.array(order)


def block_values(prints: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The value of each fingerprint in each block, as an array (rows, blocks)."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, order]
    return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view(np.uint16).astype(np.int64)


def ball_counts(counts: np.ndarray, radius: int) -> np.ndarray:
    """Fingerprints within 0 .. ``radius`` bits of every value of a block."""
    values, shells = np.arange(1 << WIDTH), [counts.astype(np.int64)]
    for r in range(1, radius + 1):
        around = sum(shells[-1][values ^ (1 << b)] for b in range(WIDTH))
        if r > 1:
            around = around - (WIDTH - r + 2) * shells[-2]
        shells.append(around // r)
    return np.cumsum(shells, axis=0)


def thresholds(values: np.ndarray, balls: list[np.ndarray], max_bits: int) -> np.ndarray:
    """Per fingerprint, the thresholds (-1: skip the block) with the fewest expected
    candidates among those that add up to ``max_bits - BLOCKS + 1``."""
    probes = [sum(1 for _ in masks(r)) for r in range(max_bits + 1)]
    best = {0: (np.zeros(len(values)), np.zeros((len(values), 0), np.int8))}
    for block in range(BLOCKS):
        grown: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for total, (cost, chosen) in best.items():
            for limit in range(-1, max_bits + 1):
                if total + limit + 1 > max_bits + 1:
                    continue
                more = cost if limit < 0 else cost + balls[block][limit][values[:, block]] + PROBE_COST * probes[limit]
                taken = np.column_stack([chosen, np.full(len(values), limit, np.int8)])
                key = total + limit + 1
                if key in grown:
                    old, kept = grown[key]
                    less = more < old
                    grown[key] = np.where(less, more, old), np.where(less[:, None], taken, kept)
                else:
                    grown[key] = more, taken
        best = grown
    return best[max_bits + 1][1]


def masks(radius: int) -> Iterator[int]:
    """All values of a block with at most ``radius`` bits set."""
    for r in range(radius + 1):
        for bits in combinations(range(WIDTH), r):
            yield sum(1 << b for b in bits)


def _repeated(times: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each row ``times`` times, and the number 0 .. times - 1 of the copy."""
    copy = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return copy, *(np.repeat(c, times) for c in columns)


def _probes(order: np.ndarray, counts: np.ndarray, max_bits: int, tasks: int) -> Callable:
    """Rows (task, value, print, stored) that bring each fingerprint, stored once per
    block, together with those that ask for its value."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        balls = [ball_counts(c, max_bits) for c in counts]
        splits = -(-np.maximum(counts, 1) // SPLIT_ROWS)
        flips = [np.array(list(masks(r))) for r in range(max_bits + 1)]

        def frame(who: np.ndarray, block: int, value: np.ndarray, part: np.ndarray, held: bool) -> pd.DataFrame:
            key = (part << 18) | (block << 16) | value
            return pd.DataFrame({"task": mixed(key.view(np.uint64)) % np.uint64(tasks), "value": key, "print": who, "stored": held})

        for batch in batches:
            prints = batch["fingerprint"].to_numpy(np.int64)
            values = block_values(prints, order)
            chosen = thresholds(values, balls, max_bits)
            for block in range(BLOCKS):
                value = values[:, block]
                home = (mixed(prints.view(np.uint64)) >> np.uint64(33)).astype(np.int64) % splits[block][value]
                yield frame(prints, block, value, home, True)
                for limit in range(max_bits + 1):
                    own = chosen[:, block] == limit
                    near = (value[own, None] ^ flips[limit][None, :]).ravel()
                    who = np.repeat(prints[own], len(flips[limit]))
                    part, near, who = _repeated(np.where(counts[block][near] > 0, splits[block][near], 0), near, who)
                    yield frame(who, block, near, part, False)

    return rows


def _links(max_bits: int) -> Callable:
    def links(group: pd.DataFrame) -> pd.DataFrame:
        held = group[group["stored"]].sort_values("value")
        asks = group[~group["stored"]]
        keys, known = held["value"].to_numpy(), held["print"].to_numpy()
        lo, hi = np.searchsorted(keys, asks["value"], "left"), np.searchsorted(keys, asks["value"], "right")
        who, ends = asks["print"].to_numpy(), np.cumsum(hi - lo)
        node = root = np.empty(0, np.int64)
        at = 0
        while at < len(who):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + 2_000_000, "right")))
            sizes = (hi - lo)[at:to]
            a = np.repeat(who[at:to], sizes)
            b = known[np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(lo[at:to], sizes)]
            close = (np.bitwise_count(a ^ b) <= max_bits) & (a != b)
            if close.any():
                node, root = local_roots(np.concatenate([node, a[close]]), np.concatenate([root, b[close]]))
            at = to
        return pd.DataFrame({"a": node[node != root], "b": root[node != root]})

    return links


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``(a, b)`` that connect the distinct values of ``prints(fingerprint)``
    exactly as all pairs at most ``max_bits`` apart do (a spanning forest per task)."""
    prints = stored(prints.filter("fingerprint is not null").select("fingerprint").distinct(), "fingerprints")
    total = prints.count()
    sample = prints.orderBy(F.xxhash64("fingerprint")).limit(BIT_SAMPLE).toPandas()["fingerprint"].to_numpy(np.int64)
    order = correlated_blocks(sample) if len(sample) else np.arange(64)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((BLOCKS, 1 << WIDTH), np.int64)
        for batch in batches:
            for block, values in enumerate(block_values(batch["fingerprint"].to_numpy(np.int64), order).T):
                sums[block] += np.bincount(values, minlength=1 << WIDTH)
        block, value = np.nonzero(sums)
        yield pd.DataFrame({"block": block, "value": value, "n": sums[block, value]})

    known = prints.mapInPandas(counted, "block long, value long, n long").groupBy("block", "value").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((BLOCKS, 1 << WIDTH), np.int64)
    counts[known["block"], known["value"]] = known["n"]
    tasks = max(1, total * 2 * BLOCKS // 200_000)
    probes = prints.mapInPandas(_probes(order, counts, max_bits, tasks), "task long, value long, print long, stored boolean")
    return probes.groupBy("task").applyInPandas(_links(max_bits), "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row ``(key, fingerprint, component_id)`` for each row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest key reachable over links.  Null texts
    count as empty, and texts without words all have fingerprint 0.  Repeated rows
    stay; a null key never becomes a component id unless its group has no other."""
    prints = stored(with_fingerprint(docs.select(F.col(key), F.col(text).alias("text")), shingle_words).select(key, "fingerprint"), "prints")
    roots = connected_components(fingerprint_links(prints, max_bits))
    least = prints.groupBy("fingerprint").agg(F.min(key).alias("least"))
    grouped = least.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    ids = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = grouped.join(ids, "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(key, "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, key: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest key
    (null last).  Only texts decide what is a copy: unlike rows that share a key, or
    have none, all stay."""
    rows = numbered(docs, "rows")
    place = F.struct(F.col(key).isNull().alias("keyless"), F.col(key).alias("key"), F.col("_row").alias("row"))
    groups = near_duplicate_groups(rows.withColumn("_place", place), shingle_words, max_bits, "_place")
    kept = stored(groups.select(F.col("_place.row").alias("_row"), (F.col("_place") == F.col("component_id")).alias("flag")), "kept")
    return flagged_rows(rows, kept).select(*(F.col(c) for c in docs.columns))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, three bits."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), 3, 3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
