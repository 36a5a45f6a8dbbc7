"""Test benchmark matches against a brute-force search, with one or several broadcast tables."""

from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from dealwright.llm import expected, jobs
from dealwright.llm.decontamination import (
    ContaminationConfig,
    compute_benchmark_overlap,
    remove_benchmark_passages,
    drop_contaminated,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    assert_matches_sql,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
    words,
)
from tests.support.compare import rows


def benchmark(spark, records):
    return table(spark, records, item_id=pa.int64(), text=pa.string())


def brute_force_contamination(docs, items, window):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = words(text)
        for start in range(max(len(tokens) - window + 1, bool(tokens))):
            ngram_index[tuple(tokens[start : start + window])].add(item_id)
    for doc_id, text in docs:
        tokens = words(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(tokens) - width + 1):
                if tuple(tokens[start : start + width]) in ngram_index:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= ngram_index[tuple(tokens[start : start + width])]
        item_ids = tuple(sorted(map(str, matched_ids - {None})))
        yield doc_id, len(tokens), len(hit_positions), item_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(tokens)


@pytest.mark.parametrize("table_bytes", [2**24, 500])
def test_overlap_matches_brute_force(spark, table_bytes):
    items = [(n, generate_text(-n, 3 + n, vocabulary=7)) for n in range(25)]
    items += [(3, "ÀÉ İSTANBUL"), (None, "X"), (30, None), (31, "?!")]
    items += [(32, items[9][1]), items[5]]
    docs = [
        (n, generate_text(n + 1, n, vocabulary=7 + n % 9).upper()) for n in range(200)
    ]
    docs += make_edge_case_documents()
    config = ContaminationConfig(window=5, max_table_bytes=table_bytes)
    overlap = compute_benchmark_overlap(
        documents(spark, docs), benchmark(spark, items), config
    )
    actual = [(*row[:3], tuple(row[3]), row[5]) for row in rows(overlap)]
    assert Counter(actual) == Counter(brute_force_contamination(docs, items, 5))


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = generate_text("item", 13)
    docs = [
        (1, f"{item} {generate_text(1, 247)}"),
        (2, f"{item} {generate_text(2, 248)}"),
        *make_edge_case_documents(),
    ]
    clean_df = drop_contaminated(documents(spark, docs), benchmark(spark, [(1, item)]))
    assert Counter(rows(clean_df)) == Counter(
        (*doc, *CONFLICTING_COLUMN_NAMES) for doc in docs[1:]
    )


def test_removes_benchmark_passages_from_text(spark):
    docs = [(1, "é: What IS, two + two? ü what is two two"), (2, "what is"), (3, None)]
    clean_df = remove_benchmark_passages(
        documents(spark, docs), benchmark(spark, [(1, "what is two two")])
    )
    assert sorted(rows(clean_df, "doc_id", "text")) == [(1, "é: ? ü "), *docs[1:]]


def test_handles_empty_documents_or_benchmark(spark):
    overlap = compute_benchmark_overlap(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    )
    assert rows(overlap) == [(1, 2, 0, [], [], False)]
    assert (
        compute_benchmark_overlap(
            documents(spark, []), benchmark(spark, [(1, "a")])
        ).count()
        == 0
    )


def test_job_matches_reference_sql(spark, sample_dir):
    report = jobs.benchmark_contamination(spark, sample_dir)
    assert_matches_sql(report, expected.BENCHMARK_CONTAMINATION, sample_dir)
