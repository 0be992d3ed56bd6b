"""Shared storage for intermediate tables that cut lineage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which all machines must share.

    A single-machine session without the setting gets a temporary folder; on a
    cluster its absence is an error."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
    folder = "file://" + tempfile.mkdtemp(prefix="corpus-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own for one run's intermediate data."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back, so that a lost
    executor costs a re-read and not a recomputation."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` written once, with a number ``_row`` for each row and the number
    ``_task`` of the task that wrote it.  The table is bucketed by ``_task``: each task
    writes one bucket, so rows are not moved now, nor when they are joined on it."""
    spark = docs.sparkSession
    path = new_folder(spark, name)
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    buckets = min(100_000, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = docs.withColumn("_row", F.monotonically_increasing_id()).withColumn("_task", F.shiftright("_row", 33))
    rows.write.bucketBy(buckets, "_task").option("path", path).saveAsTable(table)
    rows = spark.table(table)
    spark.sql(f"drop table {table}")  # only its name: the files stay
    return rows


def flagged_rows(rows: DataFrame, flags: DataFrame) -> DataFrame:
    """The :func:`numbered` rows that ``flags(_row, flag)`` marks, without a shuffle of
    ``rows``.  ``flags`` lists every row once; they travel as one bit each, packed into
    an array for each task that wrote rows."""
    place = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    bit = F.expr("if(flag, shiftleft(1L, int(_row & 63)), 0L)")
    words = flags.groupBy(F.shiftright("_row", 33).alias("_task"), F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits"))
    words = words.groupBy("_task").agg(F.sort_array(F.collect_list(F.struct("at", "bits"))).alias("words"))
    words = words.select("_task", F.col("words.bits").alias("_bits")).hint("shuffle_hash")
    marked = F.getbit(F.col("_bits")[F.shiftright(place, 6).cast("int")], F.col("_row").bitwiseAND(F.lit(63)).cast("int")) == 1
    return rows.join(words, "_task").filter(marked)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
