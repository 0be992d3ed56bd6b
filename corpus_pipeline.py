"""From raw documents to training sequences, stage by stage.

    run(spark, data_dir)

reads ``documents``, ``labels`` and ``benchmark`` and returns the packed sequences.
Each stage gets what its predecessor kept, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.decontamination import without_matches
from panelforge.llm.packing import packed_sequences, tokenizer_path
from panelforge.llm.quality_rules import accepted, fit
from panelforge.llm.simhash import one_per_group
from panelforge.llm.storage import read_table, stored
from panelforge.llm.surrogates import with_surrogates


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no learned quality rule rejects."""
    rules, flagged = fit(docs, read_table(spark, data_dir, "labels"))
    return accepted(docs, rules, flagged)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: three-word shingles, three bits."""
    return one_per_group(docs, shingle_words=3, max_bits=3)


def keep_unseen(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that give no benchmark item away."""
    return without_matches(docs, read_table(spark, data_dir, "benchmark"))


def make_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    private = with_surrogates(docs, "documents")
    if "n_chars" in docs.columns:
        private = private.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return private


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of 2,048, one row per piece of a document."""
    return packed_sequences(docs, tokenizer_path(), 2048)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_unseen),
    ("personal data", make_private),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
