"""Test near-duplicate groups against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from dealwright.llm import expected, jobs
from dealwright.llm.components import smallest_reachable
from dealwright.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from dealwright.llm.signatures import NUM_HASHES, SimilarityConfig, signature
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    assert_matches_sql,
    documents,
    find_min_reachable_nodes,
    lower,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support.compare import rows


def shingles(text, width):
    tokens = lower(text).encode().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_clusters(docs, width):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in docs]
    cluster_ids = find_min_reachable_nodes(
        (a, b)
        for (a, x), (b, y) in combinations(
            [s for s in shingle_sets if s[0] is not None and s[1]], 2
        )
        if 100 * len(x & y) >= 80 * (len(x) + len(y) - len(x & y))
    )
    return [
        (d, len(shingle_set), cluster_ids.get(d, d), cluster_ids.get(d, d) == d)
        for d, shingle_set in shingle_sets
    ]


def apply_random_edits(text, seed, num_edits):
    rng, tokens = random.Random(seed), text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)


@pytest.mark.parametrize(("width", "block"), [(2, 2048), (5, 2048), (2, 12)])
def test_groups_match_brute_force(spark, width, block):
    chain = generate_text("chain", 600).split()
    original = generate_text("original", 60)
    docs = [(n, apply_random_edits(original, n, n % 7)) for n in range(150)]
    docs += [(400 - n, " ".join(chain[9 * n : 9 * n + 100])) for n in range(50)]
    docs += [
        (500 + n, f"{generate_text('footer', 70)} {generate_text(n, n)}".upper())
        for n in range(60)
    ]
    docs += [
        (600, "X"),
        (601, " "),
        (602, generate_text("one", 50)),
        (603, generate_text("other", 51)),
    ]
    docs += make_edge_case_documents()
    groups = near_duplicate_groups(
        documents(spark, docs), SimilarityConfig(words=width), block
    )
    assert Counter(rows(groups)) == Counter(brute_force_clusters(docs, width))


def test_lsh_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    rng = np.random.default_rng(0)
    similarity = SimilarityConfig()

    def run_candidate_filters(num_shared, num_unique):
        pair_hashes = rng.integers(
            2**64, size=(2000, num_shared + 2 * num_unique), dtype=np.uint64
        )
        signatures = np.array(
            [
                signature(side)
                for p in pair_hashes
                for side in (p[num_unique:], p[:-num_unique])
            ]
        )
        is_candidate = similarity.plausible(pa.array(map(bytes, signatures)))
        width = similarity.band_width
        bands = (signatures[::2] == signatures[1::2])[
            :, : NUM_HASHES // width * width
        ].reshape(2000, -1, width)
        return bands.all(2).any(1), is_candidate(
            np.arange(0, 4000, 2), np.arange(1, 4000, 2)
        )

    assert np.all(run_candidate_filters(80, 10)) and np.all(run_candidate_filters(8, 1))
    assert not run_candidate_filters(50, 25)[1].any()


def test_keeps_one_row_per_group(spark):
    docs = [
        (3, generate_text(1, 200)),
        (1, apply_random_edits(generate_text(1, 200), 0, 1)),
        (2, generate_text(1, 200)),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, docs + make_edge_case_documents())
    )
    dropped_doc = min(doc for doc in make_edge_case_documents() if doc[0] == 906)
    expected_docs = {docs[1], *make_edge_case_documents()} - {dropped_doc}
    assert Counter(rows(deduplicated_df)) == Counter(
        (*doc, *CONFLICTING_COLUMN_NAMES) for doc in expected_docs
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("final_links", [0, 60, 10_000])
def test_connected_components_are_independent_of_contraction_threshold(
    spark, final_links
):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(80)] + [(500, 600 + n) for n in range(80)]
    edges += [(rng.randrange(100, 300), rng.randrange(300, 500)) for _ in range(150)]
    actual = smallest_reachable(
        table(spark, edges, a=pa.int64(), b=pa.int64()), final_links
    )
    assert sorted(rows(actual)) == sorted(find_min_reachable_nodes(edges).items())


def test_job_matches_reference_sql(spark, sample_dir):
    report = jobs.near_duplicate_documents(spark, sample_dir)
    assert_matches_sql(report, expected.NEAR_DUPLICATE_DOCUMENTS, sample_dir)
