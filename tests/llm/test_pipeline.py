"""The corpus pipeline on the small tables, and on odd rows."""

import os

import pytest

import corpus_pipeline
from panelforge.llm.storage import read_table


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_every_stage_keeps_part_of_its_input(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").cache()
    counts, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).cache()
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[1] > counts[2] and counts[-1] > counts[0] / 3
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == counts[-1]
