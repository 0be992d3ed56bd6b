"""Upload parsing against a brute-force reading, and the streaming upsert."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from panelforge.plans import panel

MISSING = {"", "NA", "N/A", "null", "NaN"}
NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
DATE = re.compile(r"(\d{4}-\d{2}-\d{2})( 00:00:00)?")


def brute_force(data_dir):
    """Line-by-line reading of the uploads in plain Python."""
    path = os.path.join(data_dir, "upload_lines.parquet")
    rows = duckdb.sql(f"SELECT upload_id, file_name, line_no, line FROM '{path}'").fetchall()
    first = {}
    for uid, fname, _, _ in rows:
        first[fname] = min(first.get(fname, uid), uid)
    good, bad = {}, {}
    for uid, fname, no, line in rows:
        if first[fname] != uid or no == 1:
            continue
        clean = line[1:] if line.startswith("﻿") else line
        clean = clean.rstrip("\r")
        if clean == "":
            continue
        f = next(csv.reader([clean]), [])
        reason = None
        if len(f) != 7:
            reason = "field_count"
        else:
            m = DATE.fullmatch(f[3])
            d = None
            if m:
                try:
                    d = dt.date.fromisoformat(m.group(1))
                except ValueError:
                    d = None
            if d is None:
                reason = "bad_date"
            elif not all(v in MISSING or NUMBER.fullmatch(v) for v in f[4:]):
                reason = "bad_number"
        if reason:
            bad[(uid, no)] = (fname, line, reason)
        else:
            nums = [None if v in MISSING else float(v) for v in f[4:]]
            good[(uid, no)] = (f[0], f[1], f[2], d, *nums)
    return good, bad


def test_stream_resumes_and_equals_current_panel(spark, data_root):
    from panelforge.streaming import upsert

    src = os.path.join(data_root, "sf0.001", "volume_obs.parquet")
    obs = spark.read.parquet(src)
    scratch = tempfile.mkdtemp(prefix="upsert-")
    feed = os.path.join(scratch, "feed")
    # rows arrive shuffled and in uneven files; half now, half after a restart
    parts = obs.orderBy(F.xxhash64(*obs.columns)).randomSplit([0.2, 0.3, 0.1, 0.4], seed=7)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    for i, part in enumerate(parts[:2]):
        part.write.parquet(os.path.join(feed, f"part{i}"))
    q = upsert.start_upsert(spark, feed + "/*", table, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    for i, part in enumerate(parts[2:], start=2):
        part.write.parquet(os.path.join(feed, f"part{i}"))
    q = upsert.start_upsert(spark, feed + "/*", table, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    q = upsert.start_upsert(spark, feed + "/*", table, ckpt)
    q.awaitTermination()
    got = upsert.read_panel_table(spark, table)
    cp = panel.load_current_panel(spark, os.path.join(data_root, "sf0.001"))
    assert got.count() == cp.count()
    assert got.exceptAll(cp.select(*got.columns)).count() == 0


def test_replayed_batch_after_partial_table_write(spark, data_root):
    """A batch replayed after its marker was written reuses the staging folder,
    even when the table lost the touched months in between."""
    from panelforge.streaming import upsert

    obs = spark.read.parquet(os.path.join(data_root, "sf0.001", "volume_obs.parquet"))
    scratch = tempfile.mkdtemp(prefix="replay-")
    table, staging = os.path.join(scratch, "table"), os.path.join(scratch, "staging")
    first, second = obs.randomSplit([0.5, 0.5], seed=3)
    upsert.merge_batch(first, 0, table, staging)
    upsert.merge_batch(second, 1, table, staging)
    want = upsert.read_panel_table(spark, table).collect()
    # the replay of batch 1 must not depend on what the table holds now
    upsert.merge_batch(second.limit(0), 1, table, staging)
    got = upsert.read_panel_table(spark, table).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)
