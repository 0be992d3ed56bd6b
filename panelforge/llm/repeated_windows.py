"""Exact removal of long byte strings that occur more than once.

Every string of ``length`` bytes (a window) that also starts elsewhere is removed.
Windows are put in order by their leading ``length`` bytes only, digit by digit from
the most significant, and a group of one leaves at once; the groups that reach the
last digit are exactly the repeated windows.

The first digit is dealt by Spark.  Each window is filed under its anchor, the
128 bytes inside it with the smallest hash, so neighbouring windows share a row and
equal windows meet.  Most rows end there: an anchor seen once repeats nothing, and
rows that agree in all their windows need no text.  Only windows around the ends of
repeated strings are compared further, in digits of 50 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.byte_hashes import mixed, prefix_sums, slice_hashes
from panelforge.llm.storage import read_table, stored

ANCHOR = 128
DIGIT = 50
#: Windows of a text that are filed at once.
STEP = 1 << 19
#: Texts around one anchor that are compared in one task; more are compared by shuffling their windows.
TASK_TEXTS = 20_000


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the (leftmost) smallest of every ``width`` neighbouring hashes."""
    packed = (hashes & ~np.uint64(0xFFFFF)) | np.arange(len(hashes), dtype=np.uint64)
    whole = np.full(-(-len(packed) // width) * width, np.iinfo(np.uint64).max)
    whole[: len(packed)] = packed
    grid = whole.reshape(-1, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(packed) - width + 1
    return (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & np.uint64(0xFFFFF)).astype(np.int64)


def anchored(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays (anchor hash, hash of the run's bytes, first window, windows, anchor
    position) for the runs of windows of ``text`` that share an anchor."""
    whole = np.frombuffer(text, np.uint8)
    for at in range(0, len(whole) - length + 1, STEP):
        data = whole[at : at + STEP + length - 1]
        sums = prefix_sums(data)
        starts = np.arange(len(data) - ANCHOR + 1)
        hashes = slice_hashes(sums, starts, starts + ANCHOR)
        anchor = sliding_argmin(hashes, length - ANCHOR + 1)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        count = np.diff(np.append(first, len(anchor)))
        place = anchor[first]
        run = mixed(slice_hashes(sums, first, first + count + length - 1) + (place - first).astype(np.uint64))
        yield hashes[place], run, first + at, count, place + at


def _file(length: int) -> Callable:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, size = [], 0
            for key, text in zip(batch["key"], batch["text"]):
                for anchor, run, first, count, place in anchored(text or b"", length):
                    found.append((np.full(len(run), key), anchor.view(np.int64), run.view(np.int64), first, count, place - first))
                    size += len(run)
                if size > 200_000:
                    yield pd.DataFrame(dict(zip(("key", "anchor", "run", "first", "count", "lead"), map(np.concatenate, zip(*found)))))
                    found, size = [], 0
            if found:
                yield pd.DataFrame(dict(zip(("key", "anchor", "run", "first", "count", "lead"), map(np.concatenate, zip(*found)))))

    return rows


def _cut(length: int) -> Callable:
    """The bytes of the wanted runs of each text; copies of a text give them once."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            for key, text, runs in zip(batch["key"], batch["text"], batch["runs"]):
                if key != last:
                    own = pd.DataFrame([r if isinstance(r, dict) else r.asDict() for r in runs])
                    own["bytes"] = [text[a : a + n + length - 1] for a, n in zip(own["first"], own["count"])]
                    yield own.assign(key=key)
                last = key

    return rows


def repeated_windows(texts: list[bytes], counts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Which windows (all of text 0, all of text 1, ...) are equal to another one
    with the same value in ``groups``; orders them by one digit after the other."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sums = prefix_sums(data)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.repeat(np.cumsum(sizes) - sizes, counts) + inside
    left, group = np.arange(len(start)), groups
    for digit in range(-1, -(-length // DIGIT)):
        if digit >= 0:
            lo = start[left] + digit * DIGIT
            group = mixed(slice_hashes(sums, lo, np.minimum(lo + DIGIT, start[left] + length)) + mixed(group))
        _, which, times = np.unique(group, return_inverse=True, return_counts=True)
        again = times[which] > 1
        left, group = left[again], group[again]
    found = np.zeros(len(start), bool)
    found[left] = True
    return found


def _window_groups(frame: pd.DataFrame) -> np.ndarray:
    """A window's first digit: its anchor and where the anchor lies in it."""
    counts = frame["count"].to_numpy()
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    lead = np.repeat(frame["lead"].to_numpy(), counts) - inside
    return mixed(np.repeat(frame["anchor"].to_numpy(np.int64).view(np.uint64), counts) + mixed(lead.astype(np.uint64)))


def _compare(length: int) -> Callable:
    def spans(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("anchor", kind="stable")
        cuts = np.flatnonzero(np.diff(frame["anchor"].to_numpy(), prepend=0, append=0) != 0)
        found = []
        at = 0
        while at < len(frame):  # whole anchors, about 4,000 texts at once
            to = int(cuts[min(np.searchsorted(cuts, at + 4_000), len(cuts) - 1)])
            part = frame.iloc[at : to if to > at else len(frame)]
            counts = part["count"].to_numpy()
            again = repeated_windows(part["bytes"].tolist(), counts, _window_groups(part), length)
            owner = np.repeat(np.arange(len(part)), counts)
            where = np.repeat(part["first"].to_numpy() - (np.cumsum(counts) - counts), counts) + np.arange(len(owner))
            edge = np.diff(again.astype(np.int8), prepend=0) != 0
            edge |= np.diff(owner, prepend=-1) != 0
            begin = np.flatnonzero(edge & again)
            ends = np.append(np.flatnonzero(edge), len(again))
            end = ends[np.searchsorted(ends, begin, "right")] - 1
            found.append(pd.DataFrame({"key": part["key"].to_numpy()[owner[begin]], "lo": where[begin], "hi": where[end] + length}))
            at += len(part)
        return pd.concat(found)

    return spans


def _windows(length: int) -> Callable:
    """One row (window hash, key, start) per window, for anchors too common for one task."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2_000):
                part = batch.iloc[at : at + 2_000]
                counts = part["count"].to_numpy()
                texts = part["bytes"].tolist()
                sizes = np.fromiter(map(len, texts), np.int64, len(texts))
                inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                start = np.repeat(np.cumsum(sizes) - sizes, counts) + inside
                hashes = slice_hashes(prefix_sums(np.frombuffer(b"".join(texts), np.uint8)), start, start + length)
                yield pd.DataFrame({"anchor": np.repeat(part["anchor"].to_numpy(), counts), "window": hashes.view(np.int64),
                                    "key": np.repeat(part["key"].to_numpy(), counts), "lo": np.repeat(part["first"].to_numpy(), counts) + inside})

    return rows


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for lo, hi in sorted(spans):
        if out and lo <= out[-1][1]:
            out[-1] = out[-1][0], max(hi, out[-1][1])
        else:
            out.append((lo, hi))
    return out


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``(key, spans)`` of the byte ranges of ``texts(key, text)`` that windows found
    elsewhere cover.  Equal texts must have equal keys.

    An anchor, a run or a text may hold a large share of all rows.  What is known of
    each is therefore stored before the rows are joined with it: a merge join of two
    plain tables can deal one value's rows to several tasks."""
    rows = stored(texts.mapInPandas(_file(length), "key long, anchor long, run long, first long, count long, lead long"), "anchors")
    common = rows.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("run") != F.max("run")).alias("varied"))
    common = stored(common.filter("n > 1").select("anchor", "varied"), "anchor-counts")
    rows = stored(rows.join(common.hint("merge"), "anchor"), "common-anchors")
    span = [F.col("first").alias("lo"), (F.col("first") + F.col("count") + (length - 1)).alias("hi")]
    varied = rows.filter("varied")
    home = F.struct("key", "first", "count", "lead")
    runs = stored(varied.groupBy("anchor", "run").agg(F.count("*").alias("n"), F.min(home).alias("home")), "runs")
    whole = varied.join(runs.filter("n > 1").select("anchor", "run").hint("merge"), ["anchor", "run"])

    sizes = stored(runs.groupBy("anchor").agg(F.count("*").alias("texts")), "run-counts")
    sized = runs.join(sizes.hint("merge"), "anchor").select("anchor", "home.*", "texts")
    wanted = stored(sized.groupBy("key").agg(F.collect_list(F.struct("anchor", "first", "count", "lead", "texts")).alias("runs")), "wanted")
    # copies of a text that reach several tasks are cut in each: their windows do repeat
    cut = texts.join(wanted.hint("merge"), "key").mapInPandas(_cut(length), "anchor long, first long, count long, lead long, texts long, bytes binary, key long")
    total, largest = sizes.agg(F.sum("texts"), F.max("texts")).first()
    tasks = max(1, (total or 0) // 10_000)
    task = F.pmod(F.xxhash64("anchor"), F.lit(tasks))
    edges = cut.filter(F.col("texts") <= TASK_TEXTS).groupBy(task.alias("task")).applyInPandas(_compare(length), "key long, lo long, hi long")
    found = rows.filter("not varied").select("key", *span).union(whole.select("key", *span)).union(edges)
    if (largest or 0) > TASK_TEXTS:
        windows = cut.filter(F.col("texts") > TASK_TEXTS).mapInPandas(_windows(length), "anchor long, window long, key long, lo long")
        again = stored(windows.groupBy("anchor", "window").count().filter("count > 1").drop("count"), "common-windows")
        found = found.union(windows.join(again.hint("merge"), ["anchor", "window"]).select("key", "lo", (F.col("lo") + length).alias("hi")))
    return stored(found.groupBy("key").agg(F.collect_set(F.struct("lo", "hi")).alias("spans")), "spans")


def without_repeats(docs: DataFrame, length: int = 400, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``kept`` of ``(bytes, n_bytes, n_removed, n_spans)``: the
    UTF-8 bytes of ``text`` outside all strings of ``length`` bytes that also start
    anywhere else, in the same or another row.

    Strings are judged on the input, overlaps count, and repeated rows repeat each
    other.  A null text counts as empty."""
    keyed = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")).cast("binary")).withColumn("_key", F.xxhash64("_text"))
    spans = repeated_spans(keyed.select(F.col("_key").alias("key"), F.col("_text").alias("text")), length)

    @F.pandas_udf("bytes binary, n_bytes long, n_removed long, n_spans long")
    def kept(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for value, found in zip(texts, spans):
            own = merged([(s["lo"], s["hi"]) for s in found]) if found is not None else []
            ends = [0, *(x for span in own for x in span), len(value)]
            left = b"".join(value[a:b] for a, b in zip(ends[::2], ends[1::2]))
            rows.append((left, len(value), len(value) - len(left), len(own)))
        return pd.DataFrame(rows, columns=["bytes", "n_bytes", "n_removed", "n_spans"])

    joined = keyed.join(spans.select(F.col("key").alias("_key"), F.col("spans").alias("_spans")).hint("merge"), "_key", "left")
    return joined.select(*(F.col(c) for c in docs.columns), kept("_text", "_spans").alias("kept"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice:
    its digest and, as ``text``, the text itself (U+FFFD where a character was cut)."""
    docs = without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"), 400)
    return docs.select("doc_id", "kept.n_bytes", "kept.n_removed", "kept.n_spans", F.sha2("kept.bytes", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("kept.bytes").cast("string")).alias("text"))
