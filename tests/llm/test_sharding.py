"""Tests that shards are balanced, complete and independent of partitioning, even with skew."""

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from dealwright.llm import jobs
from dealwright.llm.sharding import sort_globally, shard_documents, write_shards
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support.compare import column, rows


def size(text):
    return len((text or "").encode()) + 1


def assert_balanced(assignments, num_shards):
    """Assert that slots are contiguous and shard sizes are within the largest record of the mean.

    ``assignments`` holds one ``(shard, slot, record_size)`` tuple per record.
    """
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for shard, slot, record_size in assignments:
        shard_sizes[shard] += record_size
        slots_by_shard[shard].append(slot)
    assert set(shard_sizes) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    max_record_size = max(record_size for *_, record_size in assignments)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / num_shards) <= max_record_size
        for shard in range(num_shards)
    )


def test_shards_are_balanced_and_deterministic_with_many_duplicates(spark, settings):
    docs = [(n, generate_text(n, n % 40)) for n in range(1000)] + [
        (7, generate_text(7, 20))
    ] * 1000
    actual = rows(
        shard_documents(documents(spark, docs), 7), "shard", "slot", "doc_id", "text"
    )
    assert Counter(row[2:] for row in actual) == Counter(docs)
    assert_balanced([(shard, slot, size(text)) for shard, slot, _, text in actual], 7)
    settings({"spark.sql.shuffle.partitions": "29"})
    rerun_df = shard_documents(documents(spark, docs[::-1]), 7)
    assert sorted(rows(rerun_df, "shard", "slot", "doc_id", "text")) == sorted(actual)


def test_global_sort_limits_partition_skew(spark, settings):
    settings({"spark.sql.shuffle.partitions": "20"})
    key = F.expr("if(id % 3 = 0, 0, id)")
    weight = F.expr("if(id % 3 = 0, 1, 5000)")
    sorted_df = sort_globally(spark.range(30_000), [key], weight).records
    assignments = rows(sorted_df.select(F.spark_partition_id(), "position"))
    assert sorted(position for _, position in assignments) == list(range(30_000))
    assert (
        max(Counter(partition_id for partition_id, _ in assignments).values())
        < 30_000 * 4 / 20
    )


def test_written_shards_preserve_edge_case_rows_and_columns(spark, tmp_path):
    sharded_df = shard_documents(
        documents(spark, make_edge_case_documents()).withColumn("slot", F.lit("x")), 3
    )
    assert sharded_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "slot",
        "shard",
    ]
    write_shards(sharded_df, str(tmp_path / "shards"))
    actual = rows(spark.read.parquet(str(tmp_path / "shards")))
    assert Counter(row[:-2] for row in actual) == Counter(
        (*d, *CONFLICTING_COLUMN_NAMES) for d in make_edge_case_documents()
    )
    assert_balanced([(row[-1], row[-2], size(row[1])) for row in actual], 3)


def test_empty_input_returns_no_shards(spark):
    assert column(shard_documents(documents(spark, []), 4), "shard") == []


def test_document_shards_job_produces_sixteen_balanced_shards(spark, sample_dir):
    docs = rows(jobs.read_corpus_table(spark, sample_dir), "doc_id", "text")
    actual = rows(jobs.document_shards(spark, sample_dir))
    expected = [
        (doc_id, size(text), zlib.crc32(text.encode()), "bytes")
        for doc_id, text in docs
    ]
    assert sorted(row[:4] for row in actual) == sorted(expected)
    assert_balanced([(row[4], row[5], row[1]) for row in actual], 16)
