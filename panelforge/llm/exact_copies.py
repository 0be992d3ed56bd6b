"""Exact copies of texts, found with a Bloom filter in two passes.

The first pass enters a hash of every text in a filter that tells bits set once from
bits set again.  The second asks it: a text with a bit that was set only once has no
copy and is done.  Only the other rows, copies and a few false finds, are shuffled and
grouped by the SHA-256 of their text, so the filter never decides what is a copy.

The filter is made of segments of 65,536 bits, and all bits of a text lie in one
segment.  Segments are merged by Spark and broadcast, 8 KB each and at most
``MAX_SEGMENTS``.  Larger corpora get fewer bits a text: more rows are then grouped,
each with a digest and never a text, and the result is the same.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.storage import read_table, stored

SEGMENT_BITS = 1 << 16
#: Bits of the filter for each text: with four set, about 1 in 400 texts is a false find.
BITS_PER_TEXT = 16
#: 128 MB of filter, enough for 67 million texts at the bits above.
MAX_SEGMENTS = 1 << 14
#: Texts entered at once by a task.
STEP = 1 << 18


def _positions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per segment and step: the bits set, those set again listed twice."""
    for batch in batches:
        for at in range(0, len(batch), STEP):
            part = batch.iloc[at : at + STEP]
            bits = part["bits"].to_numpy(np.int64).view(np.uint16).reshape(-1, 4)
            places = part["segment"].to_numpy(np.int64)[:, None] * SEGMENT_BITS + bits
            found, times = np.unique(places, return_counts=True)
            found = np.repeat(found, np.minimum(times, 2))
            segment = found // SEGMENT_BITS
            cuts = np.flatnonzero(np.diff(segment, prepend=-1))
            offsets = np.split((found % SEGMENT_BITS).astype(np.uint16), cuts[1:])
            yield pd.DataFrame({"segment": segment[cuts], "offsets": [o.tobytes() for o in offsets]})


def _merge(parts: pd.DataFrame) -> pd.DataFrame:
    """The bits of one segment that were set more than once."""
    times = np.zeros(SEGMENT_BITS, np.int64)
    for offsets in parts["offsets"]:
        times += np.bincount(np.frombuffer(offsets, np.uint16), minlength=SEGMENT_BITS)
    words = np.packbits(times > 1, bitorder="little").view(np.int64)
    return pd.DataFrame({"segment": parts["segment"].iloc[:1], "words": [words]})


def possibly_repeated(rows: DataFrame, digest: str, total: int) -> DataFrame:
    """``rows`` with a boolean ``repeated``: false only where no other of the ``total``
    rows has the same ``digest``."""
    segments = min(MAX_SEGMENTS, max(1, -(-total * BITS_PER_TEXT // SEGMENT_BITS)))
    rows = rows.withColumn("segment", F.pmod(F.xxhash64(digest), F.lit(segments))).withColumn("bits", F.xxhash64(digest, F.lit(1)))
    filled = rows.select("segment", "bits").mapInPandas(_positions, "segment long, offsets binary")
    again = filled.groupBy("segment").applyInPandas(_merge, "segment long, words array<long>")

    def is_set(k: int) -> Column:
        place = F.shiftrightunsigned("bits", 16 * k).bitwiseAND(F.lit(SEGMENT_BITS - 1))
        return F.getbit(F.col("words")[F.shiftright(place, 6).cast("int")], place.bitwiseAND(F.lit(63)).cast("int")) == 1

    asked = rows.join(F.broadcast(again), "segment", "left")
    return asked.withColumn("repeated", is_set(0) & is_set(1) & is_set(2) & is_set(3)).drop("segment", "bits", "words")


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row ``(key, keep_id, group_size, kept, digest)`` for each row of ``docs``.

    Texts are equal when they differ at most in the case of A to Z; ``digest`` is the
    SHA-256 of the text in lower case.  Of equal texts the row with the largest key
    stays (``kept``), and ``keep_id`` is its key.  A null text counts as empty, a null
    key is smaller than any other, and of rows that repeat key and text one stays."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    rows = docs.select(F.struct(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row")).alias("place"), F.unhex(F.sha2(lower, 256)).alias("digest"))
    rows = stored(rows, "digests")
    total = rows.count()
    rows = stored(possibly_repeated(rows, "digest", total), "possible-copies")
    several, single = rows.filter("repeated"), rows.filter("not repeated")
    groups = several.groupBy("digest").agg(F.max("place").alias("stays"), F.count("*").alias("size"))
    groups = stored(groups.filter("size > 1"), "copies")
    # A group with a thousandth of all rows would burden one task of a join; there are at most a thousand such groups.
    hot = F.col("size") * 1000 > total
    large = F.broadcast(groups.filter(hot))
    found = several.join(large, "digest").unionByName(several.join(large, "digest", "left_anti").join(groups.filter(~hot), "digest", "left"))
    found = found.unionByName(single, allowMissingColumns=True)
    stays = F.coalesce("stays", "place")
    return found.select(F.col("place.key").alias(key), stays["key"].alias("keep_id"), F.coalesce("size", F.lit(1)).alias("group_size"),
                        (F.col("place.row") == stays["row"]).alias("kept"), "digest")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its exact copies."""
    copies = exact_copies(read_table(spark, data_dir, "documents"))
    return copies.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
