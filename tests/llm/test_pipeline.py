"""Test the corpus pipeline and its stages on edge-case and empty inputs."""

import os
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from dealwright.llm.jobs import read_corpus_table
from tests.llm.corpus import documents, make_edge_case_documents
from tests.support.compare import rows


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]).values())
def test_stage_filters_edge_case_rows_without_modifying_them(spark, sample_dir, stage):
    docs = documents(spark, make_edge_case_documents()).selectExpr(
        "*", "bigint(NULL) AS n_chars"
    )
    filtered_df = stage(spark, docs, sample_dir)
    assert filtered_df.dtypes == docs.dtypes
    assert Counter() < Counter(rows(filtered_df)) <= Counter(rows(docs))


def test_empty_input_returns_no_sequences(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = read_corpus_table(spark, sample_dir, name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
