"""The streaming curation job."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from panelforge.session import output_dir
from panelforge.sources.tables import table_path
from panelforge.streaming import upsert


def panel_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the volume loads into the curated panel and return the table.

    The table and the stream checkpoint live under the session's output folder,
    keyed by the source path, so a rerun resumes where the last run stopped."""
    volume = table_path(data_dir, "volume_obs")
    tag = hashlib.sha1(volume.encode()).hexdigest()[:12]
    root = f"{output_dir(spark)}/panel_stream/{tag}"
    source, glob = upsert.stream_source(volume)
    query = upsert.start_upsert(spark, source, f"{root}/table", f"{root}/checkpoint", glob)
    query.awaitTermination()
    return upsert.read_panel_table(spark, f"{root}/table")
