"""Removal of near-duplicate paragraphs with banded MinHash signatures.

A paragraph is a line of text.  Paragraphs that share a band of their MinHash
signature are compared by the exact Jaccard similarity of their word shingles;
similar ones form components, and only the first occurrence of each component stays
in the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.byte_hashes import WordArrays, joined_hashes, mixed, text_groups
from panelforge.llm.components import connected_components
from panelforge.llm.storage import read_table, stored

SHINGLE_WORDS = 5
#: Hashes per band: enough to keep unlike paragraphs apart, few enough for high recall.
BAND_ROWS = 3
#: Bytes of text, and a share for each paragraph, that share a band value and are compared
#: as a whole; larger sets are split, and each part is compared with itself and all others.
SPLIT_BYTES, ROW_BYTES = 4_000_000, 400
#: Bytes of text, about, that are compared in one task.
TASK_BYTES = 16_000_000


def bands_for(similarity: float, recall: float = 0.99) -> int:
    """The fewest bands that bring pairs of this similarity together with this chance."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**BAND_ROWS)))


def paragraphs(text: bytes | None, min_words: int) -> Iterator[tuple[int, bytes]]:
    """(line number, words in lower case) of the lines with ``min_words`` words."""
    for at, line in enumerate((text or b"").split(b"\n")):
        words = line.lower().split()
        if len(words) >= min_words:
            yield at, b" ".join(words)


def line_shingles(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all lines, and where those of each line begin (and the end).
    A line too short for a shingle is one as a whole."""
    words = WordArrays(lines)
    owner = np.repeat(np.arange(len(lines)), np.diff(words.first))
    own = owner[: 1 - SHINGLE_WORDS] == owner[SHINGLE_WORDS - 1 :]
    first = np.searchsorted(owner[: 1 - SHINGLE_WORDS][own], np.arange(len(lines) + 1))
    hashes = joined_hashes(words.hashes, SHINGLE_WORDS)[own]
    short = np.flatnonzero(np.diff(first) == 0)
    if len(short):
        hashes = np.insert(hashes, first[short], np.array([xxhash.xxh3_64_intdigest(lines[i]) for i in short], np.uint64))
        first = first + np.searchsorted(short, np.arange(len(lines) + 1))
    return hashes, first


def band_hashes(lines: list[bytes], bands: int) -> np.ndarray:
    """One hash per line and band of its MinHash signature."""
    shingles, first = line_shingles(lines)
    salts = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, (bands, BAND_ROWS), dtype=np.uint64) | np.uint64(1)
    found = np.empty((len(lines), bands), np.uint64)
    for band in range(bands):
        value = np.full(len(lines), band, np.uint64)
        for salt in salts[band]:
            value = mixed(value + np.minimum.reduceat((shingles ^ (shingles >> np.uint64(31))) * salt, first[:-1]))
        found[:, band] = value
    return found.view(np.int64)


def _describe(bands: int, min_words: int) -> Callable:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, order = batch["key"].to_numpy(), batch["order"].to_numpy()
            for start, group in text_groups(batch["text"].tolist()):
                own = [(start + i, at, line) for i, text in enumerate(group) for at, line in paragraphs(text, min_words)]
                if own:
                    who, place, lines = zip(*own)
                    yield pd.DataFrame({
                        "key": keys[list(who)], "order": order[list(who)], "line": place, "size": [len(x) for x in lines],
                        "paragraph": np.array([xxhash.xxh3_64_intdigest(x) for x in lines], np.uint64).view(np.int64),
                        "bands": list(band_hashes(list(lines), bands))})

    return rows


def _cut(min_words: int) -> Callable:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, wanted in zip(batch["text"], batch["wanted"]):
                lines = dict(paragraphs(text, min_words))
                yield pd.DataFrame([(w["paragraph"], lines[w["line"]]) for w in wanted], columns=["paragraph", "words"])

    return rows


def cell_links(held: list[int], asking: list[int], shingles: dict[int, np.ndarray], similarity: float) -> set[tuple[int, int]]:
    """Links that connect all similar pairs between ``held`` and ``asking``.  Those already
    connected are not compared again, so a cell of copies costs one comparison each."""
    sets = {p: frozenset(shingles[p].tolist()) for p in {*held, *asking}}

    def alike(a: int, b: int) -> bool:
        x, y = sets[a], sets[b]
        if min(len(x), len(y)) < similarity * max(len(x), len(y)):
            return False
        both = len(x & y)
        return both >= similarity * (len(x) + len(y) - both)

    found: set[tuple[int, int]] = set()
    groups, at = {p: [p] for p in held}, {p: p for p in held}
    for a in asking:
        for root in [r for r in groups if r != at.get(a)]:
            b = next((b for b in groups[root] if alike(a, b)), None)
            if b is None:
                continue
            found.add((a, b))
            if a not in at:
                at[a] = root
            elif at[a] != root:
                for p in groups[root]:
                    at[p] = at[a]
                groups[at[a]] += groups.pop(root)
    return found


def _verify(similarity: float) -> Callable:
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        names, shingles = rows["paragraph"].tolist(), {}
        for start, group in text_groups(rows["words"].tolist()):
            hashes, first = line_shingles(group)
            shingles |= {names[start + i]: np.unique(hashes[first[i] : first[i + 1]]) for i in range(len(group))}
        cells: dict[int, tuple[list[int], list[int]]] = {}
        for paragraph, own in zip(names, rows["cells"]):
            for cell in own:
                held, asking = cells.setdefault(cell["cell"], ([], []))
                if cell["held"]:
                    held.append(paragraph)
                if cell["asks"]:
                    asking.append(paragraph)
        found = {link for held, asking in cells.values() for link in cell_links(held, asking, shingles, similarity)}
        return pd.DataFrame(sorted(found), columns=["a", "b"], dtype="int64")

    return links


def similar_paragraphs(texts: DataFrame, found: DataFrame, similarity: float, min_words: int) -> DataFrame:
    """Edges ``(a, b)`` between distinct paragraphs, connecting all that collide in a
    band and reach the similarity."""
    # Exact repeats are combined before any join, so a very common line is one row there.
    bands = found.select("paragraph", "size", "bands").dropDuplicates(["paragraph"])
    bands = bands.select(F.explode(F.array_distinct("bands")).alias("band"), "paragraph", (F.col("size") + ROW_BYTES).alias("size"))
    shared = bands.groupBy("band").agg((F.min("paragraph") != F.max("paragraph")).alias("several"), F.sum("size").alias("total")).filter("several")
    colliding = stored(bands.join(shared.select("band", "total"), "band"), "colliding")
    homes = found.groupBy("paragraph").agg(F.min(F.struct("key", "line")).alias("home")).join(colliding.select("paragraph").distinct(), "paragraph", "left_semi")
    wanted = homes.groupBy("home.key").agg(F.collect_list(F.struct("paragraph", "home.line")).alias("wanted"))
    words = texts.join(wanted, "key").mapInPandas(_cut(min_words), "paragraph long, words binary").dropDuplicates(["paragraph"])
    parts = F.ceil(F.col("total") / SPLIT_BYTES).cast("int")
    home = F.pmod(F.xxhash64("paragraph"), parts).cast("int")
    member = colliding.select("band", "paragraph", "size", home.alias("home"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    low, high = F.least("home", "part"), F.greatest("home", "part")
    member = member.select("paragraph", "size", F.struct(F.xxhash64("band", low, high).alias("cell"), (F.col("home") == low).alias("held"), (F.col("home") == high).alias("asks")).alias("cell"))
    total = member.agg(F.sum("size")).first()[0] or 0
    task = F.pmod(F.col("cell.cell"), F.lit(1 + total // TASK_BYTES)).alias("task")
    dealt = member.groupBy(task, "paragraph").agg(F.collect_list("cell").alias("cells"))
    return dealt.join(words, "paragraph").groupBy("task").applyInPandas(_verify(similarity), "a long, b long")


def without_repeated_paragraphs(docs: DataFrame, similarity: float = 0.8, min_words: int = SHINGLE_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with a struct ``kept`` of ``(text, n_bytes, n_removed, n_spans)``: the
    text without paragraphs that an earlier document, or an earlier line, has already.

    Order is that of ``key`` (null first), then of lines.  Lines of fewer than
    ``min_words`` words always stay: by default those too short for a shingle, such as
    list marks, brackets and greetings, which texts share without being copies.  With a
    smaller ``min_words`` such lines go where they are equal.  A null text counts as empty;
    rows that repeat both key and text count as one document and are treated alike."""
    keyed = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")).cast("binary")).withColumn("_key", F.xxhash64(key, "_text"))
    texts = keyed.select(F.col("_key").alias("key"), F.col("_text").alias("text"))
    found = keyed.select(F.col("_key").alias("key"), F.col(key).cast("long").alias("order"), F.col("_text").alias("text"))
    shape = "key long, order long, line int, size int, paragraph long, bands array<long>"
    found = found.withColumn("order", F.coalesce("order", F.lit(-(2**63))))
    found = stored(found.mapInPandas(_describe(bands_for(similarity), min_words), shape), "paragraphs")
    roots = connected_components(similar_paragraphs(texts, found, similarity, min_words))
    place = found.join(roots, F.col("paragraph") == F.col("node"), "left").select(F.coalesce("root", "paragraph").alias("root"), F.struct("order", "key", "line").alias("place"))
    several = place.groupBy("root").agg(F.min("place").alias("first"), F.max("place").alias("last")).filter("first <> last").select("root", "first")
    removed = place.join(several, "root").filter("place <> first").groupBy("place.key").agg(F.collect_set("place.line").alias("removed"))

    @F.pandas_udf("text string, n_bytes long, n_removed long, n_spans long")
    def kept(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        rows = []
        for value, gone in zip(texts, removed):
            gone = set() if gone is None else set(gone)
            left = b"\n".join(x for i, x in enumerate(value.split(b"\n")) if i not in gone) if gone else value
            rows.append((left.decode("utf-8", "replace"), len(value), len(value) - len(left), sum(i - 1 not in gone for i in gone)))
        return pd.DataFrame(rows, columns=["text", "n_bytes", "n_removed", "n_spans"])

    joined = keyed.join(removed.select(F.col("key").alias("_key"), F.col("removed").alias("_removed")), "_key", "left")
    return joined.select(*(F.col(c) for c in docs.columns), kept("_text", "_removed").alias("kept"))


def document_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the paragraphs that earlier documents have already."""
    docs = without_repeated_paragraphs(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "kept.*")
