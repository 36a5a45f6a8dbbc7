"""Tests for substring deduplication against a brute-force sliding-window count."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealwright.llm import jobs, repeats
from dealwright.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from dealwright.llm.repeats import remove_repeats
from dealwright.llm.workers import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    SCAN_ROWS,
    SCAN_ROWS_SETTING,
)
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support.compare import rows
from tests.support.plans import written_plans


def brute_force_remove_repeats(docs, length):
    texts = [(text or "").encode() for _, text in docs]
    hashes = [
        [hash(t[i : i + length]) for i in range(len(t) - length + 1)] for t in texts
    ]
    window_counts = Counter(window for windows in hashes for window in windows)
    for (doc_id, _), text, windows in zip(docs, texts, hashes, strict=True):
        duplicate_mask = np.zeros(len(text), dtype=bool)
        for start, window in enumerate(windows):
            if window_counts[window] > 1:
                duplicate_mask[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        spans = tuple(zip(boundaries[::2], boundaries[1::2], strict=True))
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def assert_matches_brute_force(spark, docs, length, **options):
    actual = [
        (doc_id, size, tuple((span["start"], span["end"]) for span in spans), retained)
        for doc_id, size, spans, retained in rows(
            remove_repeats(documents(spark, docs), length, **options)
        )
    ]
    assert Counter(actual) == Counter(brute_force_remove_repeats(docs, length))


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 256]), min_size=1, max_size=60), st.integers(1, 20)
)
def test_lcp_array_matches_sorted_rotations(symbols, limit):
    suffixes = build_suffix_array(np.array(symbols), limit)
    rotations = [(symbols * (limit + 1))[start : start + limit] for start in suffixes]
    assert rotations == sorted(rotations)
    expected = [len(os.path.commonprefix(pair)) for pair in pairwise(rotations)]
    assert build_lcp_array(np.array(symbols)[suffixes - 1], limit).tolist() == [
        0,
        *expected,
        0,
    ]


@pytest.mark.parametrize("anchor_bytes", [2**18, 600])
def test_handles_boundaries_periodic_text_and_edge_case_rows(spark, anchor_bytes):
    passage = generate_text("passage", 200)
    long_text = make_edge_case_documents()[-1][1]
    docs = [
        (n, f"{generate_text(n, n)}|{passage[n : 190 + 2 * n]}|{generate_text(-n, 30)}")
        for n in range(40)
    ]
    docs += [
        (50, "a" * 200),
        (51, "b" * 201),
        (52, "é😀" * 3000),
        (53, generate_text("period", 9) * 5),
        (54, passage[600:700]),
        (55, passage[700:800]),
        (56, passage[600:799]),
        (57, passage[600:800]),
        (58, long_text[2**19 - 150 : 2**19 + 250]),
    ]
    assert_matches_brute_force(
        spark, docs + make_edge_case_documents(), 200, max_anchor_bytes=anchor_bytes
    )


@pytest.mark.parametrize(("length", "anchor_bytes"), [(1, 100), (16, 300), (17, 2**18)])
def test_matches_brute_force_on_two_letter_alphabet(spark, length, anchor_bytes):
    rng = random.Random(length)
    docs = [
        (n, "".join(rng.choices("ab", [3, 1], k=rng.randrange(150)))) for n in range(80)
    ]
    assert_matches_brute_force(
        spark, [*docs, (99, "c")], length, max_anchor_bytes=anchor_bytes
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 200)


def test_text_is_not_reread_per_segment(spark):
    docs = [
        (n, f"{generate_text(n, 50)} {generate_text('shared', 100)}") for n in range(2)
    ]
    with written_plans() as plans:
        assert_matches_brute_force(spark, docs, 200)
    substring_sources = {
        source
        for plan in plans
        for source in re.findall(r"substr(?:ing)?\((\w+)", plan)
    }
    assert "lambda" in substring_sources
    assert "data" not in substring_sources


def test_texts_are_read_and_hashed_in_small_batches(spark, settings, monkeypatch):
    for setting in (BATCH_BYTES_SETTING, SCAN_ROWS_SETTING):
        settings({setting: 1})
        spark.conf.unset(setting)
    num_docs = 100
    doc_bytes = 2**16
    original_cut_segments = repeats._cut_segments

    def cut_segments_with_size_check(batches, **options):
        for batch in batches:
            if batch.nbytes > BATCH_BYTES + 2 * doc_bytes:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            yield from original_cut_segments([batch], **options)

    monkeypatch.setattr(repeats, "_cut_segments", cut_segments_with_size_check)
    docs = [
        (n, random.Random(n).randbytes(doc_bytes // 2).hex()) for n in range(num_docs)
    ]
    with written_plans(lambda _: spark.conf.get(SCAN_ROWS_SETTING)) as scan_rows:
        result_df = remove_repeats(documents(spark, docs).coalesce(1))
    assert sorted(rows(result_df, "doc_id", "kept")) == [
        (n, text.encode()) for n, text in docs
    ]
    assert set(scan_rows) == {str(SCAN_ROWS)}


def test_repeated_passages_job_hashes_retained_bytes(spark, sample_dir):
    docs = rows(jobs.read_corpus_table(spark, sample_dir), "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force_remove_repeats(docs, 200)
    ]
    assert sorted(rows(jobs.repeated_passages(spark, sample_dir))) == sorted(expected)
