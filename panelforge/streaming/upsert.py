"""Streaming upsert of volume loads into the curated panel.

Volume loads are read as a file stream.  Every micro-batch is reduced to its
latest load per (series, month end) and merged into the curated panel table,
which is partitioned by month end: only the months a batch touches are read,
merged and rewritten.  A stored row is replaced only by a later ``loaded_at``,
so late or out-of-order loads never overwrite newer ones and exact repeats
change nothing.

The table itself is the state, so the stream keeps no state store.  Restarts
are safe: the stream's checkpoint records which files were processed, and the
merge of a batch is first written complete to a staging folder, marked with
the batch id, and only then copied over the touched months.  A batch replayed
after a crash reuses a marked staging folder instead of merging again, so no
row is lost or doubled.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge import REGRESSORS, SERIES_KEYS
from panelforge.functions.columns import month_end, nan_to_null

VOLUME_SCHEMA = T.StructType([
    T.StructField("market_code", T.StringType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("ds", T.DateType()),
    T.StructField("y", T.DoubleType()),
    *[T.StructField(c, T.DoubleType()) for c in REGRESSORS],
    T.StructField("source_batch", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

#: Rows of a month, about, that one task writes.
ROWS_PER_FILE = 5_000_000
PANEL_COLUMNS = list(SERIES_KEYS) + ["ds", "y", *REGRESSORS, "loaded_at"]
TABLE_SCHEMA = T.StructType([
    T.StructField("market_code", T.StringType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("y", T.DoubleType()),
    *[T.StructField(c, T.DoubleType()) for c in REGRESSORS],
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("source_ds", T.DateType()),
    T.StructField("ds", T.DateType()),
])


def _latest(rows: DataFrame) -> DataFrame:
    """Latest load per series and month end of rows shaped like the table."""
    keys = list(SERIES_KEYS)
    picked = rows.groupBy(*keys, "ds").agg(F.max(F.struct(
        "loaded_at", "source_ds", "y", *REGRESSORS)).alias("r"))
    return picked.select(*keys, *[F.col(f"r.{c}").alias(c) for c in ("y", *REGRESSORS)],
                         F.col("r.loaded_at").alias("loaded_at"),
                         F.col("r.source_ds").alias("source_ds"), "ds")


def _batch_rows(batch: DataFrame) -> DataFrame:
    return batch.select(
        *SERIES_KEYS, *[nan_to_null(c).alias(c) for c in ("y", *REGRESSORS)],
        "loaded_at", F.col("ds").alias("source_ds"), month_end("ds").alias("ds"))


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the reader API."""
    try:
        spark.read.format("text").load(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def read_panel_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The curated panel as a DataFrame with the panel's columns."""
    return spark.read.schema(TABLE_SCHEMA).parquet(table_path).select(*PANEL_COLUMNS)


def _marked_batch(spark: SparkSession, marker: str) -> int | None:
    if not _exists(spark, marker):
        return None
    rows = spark.read.schema("batch_id bigint").json(marker).collect()
    return rows[0]["batch_id"] if rows else None


def _by_month(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """``rows`` dealt by month and a share of the series.  Shares follow the average month
    of ``sizes(ds)``, so that a large month is written by several tasks."""
    n, months = sizes.agg(F.count("*"), F.count_distinct("ds")).first()
    shares = 1 + n // max(months, 1) // ROWS_PER_FILE
    return rows.repartition("ds", F.pmod(F.xxhash64(*SERIES_KEYS), F.lit(shares)))


def merge_batch(batch: DataFrame, batch_id: int, table_path: str, staging_root: str) -> None:
    """Merge one micro-batch into the month-partitioned panel table.

    The merged months are first written to one staging folder, then a marker
    records the batch id, then the touched months of the table are replaced
    from the staging folder.  A replayed batch whose marker is already written
    reuses the complete staging folder (the table may be half replaced);
    otherwise the table is still intact and the merge is simply redone.  Each
    batch overwrites the same staging folder, so storage stays bounded."""
    spark = batch.sparkSession
    staging, marker = f"{staging_root}/merged", f"{staging_root}/marker"
    if _marked_batch(spark, marker) != batch_id:
        updates = _latest(_batch_rows(batch)).persist()
        months = [row.ds for row in updates.select("ds").distinct().collect()]
        merged = sizes = updates
        if _exists(spark, table_path):
            stored = spark.read.schema(TABLE_SCHEMA).parquet(table_path)
            touched = stored.filter(F.col("ds").isin(months)).select(*updates.columns)
            merged, sizes = _latest(touched.unionByName(updates)), touched.select("ds").union(updates.select("ds"))
        _by_month(merged, sizes).write.mode("overwrite").partitionBy("ds").parquet(staging)
        updates.unpersist()
        spark.createDataFrame([(batch_id,)], "batch_id bigint").coalesce(1).write \
            .mode("overwrite").json(marker)
    staged = spark.read.schema(TABLE_SCHEMA).parquet(staging)
    (_by_month(staged, staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("ds").parquet(table_path))


def start_upsert(spark: SparkSession, source: str, table_path: str, checkpoint_path: str,
                 glob: str | None = None, max_files_per_trigger: int | None = None,
                 available_now: bool = True):
    """Start the upsert stream from Parquet files under ``source``."""
    reader = spark.readStream.schema(VOLUME_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source)
    staging_root = f"{checkpoint_path}/staging"
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: merge_batch(df, bid, table_path, staging_root))
              .option("checkpointLocation", f"{checkpoint_path}/stream"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_source(volume_path: str) -> tuple[str, str | None]:
    """Stream source folder and file filter for a volume table path, which
    may be a single Parquet file or a folder of them."""
    if os.path.isfile(volume_path):
        return os.path.dirname(volume_path), os.path.basename(volume_path)
    return volume_path, None
