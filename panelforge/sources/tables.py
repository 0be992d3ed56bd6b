"""Reading the input tables.

Every table is one Parquet file or folder under a data directory.  Readers
select only the columns a job needs so the scan's ReadSchema stays narrow, and
filters written after them are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("markets", "products", "volume_obs", "planned_drivers",
              "long_forecasts", "run_requests", "upload_lines")

VOLUME_COLUMNS = ("market_code", "product_code", "ds", "y", "var1", "var2",
                  "var3", "var4", "var5", "source_batch", "loaded_at")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    if columns:
        df = df.select(*columns)
    return df


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df`` (a rerun never duplicates rows)."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def publish_table(spark: SparkSession, df: DataFrame, name: str,
                  partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as the curated table ``name`` under the session's output
    folder (replacing any earlier run) and return the table as read back.

    Reading the written table back cuts the lineage, so later jobs start from
    the stored files instead of recomputing the reduction."""
    from panelforge.session import output_dir

    path = f"{output_dir(spark)}/{name}"
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


def store_intermediate(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a folder of its own and read back.  Results of
    different runs stay readable side by side."""
    return publish_table(spark, df, f"_runs/{name}-{uuid.uuid4().hex}")
