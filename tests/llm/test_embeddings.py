"""Test that the grid order join finds exactly the same matches as an all-pairs comparison."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dealwright.llm import embeddings, jobs
from dealwright.llm.embeddings import near_duplicate_vectors
from tests.llm.corpus import find_min_reachable_nodes, table
from tests.support.compare import rows


def vectors(spark, records, dtype=pa.float32()):
    padded = [(*row, "clash") for row in records]
    return table(
        spark, padded, vec_id=pa.int64(), embedding=pa.list_(dtype), vector=pa.string()
    )


def brute_force_clusters(records, min_cosine=0.9):
    ids = [vec_id for vec_id, _ in records]
    unit_vectors = np.array([vector for _, vector in records], dtype=np.float64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    cluster_ids = find_min_reachable_nodes(
        (ids[i], ids[j]) for i, j in np.argwhere(np.triu(adjacency))
    )
    degrees = adjacency.sum(axis=1) - 1
    return [
        (v, n, cluster_ids[v], cluster_ids[v] == v)
        for v, n in zip(ids, degrees.tolist(), strict=True)
    ]


@pytest.mark.parametrize(
    ("length", "cosine", "block"), [(3, 0.998, 25), (3, 0.998, 1200), (12, 0.9, 700)]
)
def test_clusters_match_brute_force(spark, length, cosine, block):
    rng = np.random.default_rng(length)
    points = rng.normal(size=(1900, length)) * rng.uniform(0.1, 9, size=(1900, 1))
    points[:200] = points[0]
    points[200:350] = points[200] + rng.normal(size=(150, length)) / 50
    records = list(enumerate(rng.permutation(points).astype(np.float32).tolist()))
    actual = near_duplicate_vectors(vectors(spark, records), cosine, block)
    assert sorted(rows(actual)) == brute_force_clusters(records, cosine)


def test_distinguishes_cosines_within_float32_precision_of_threshold(spark):
    # The vectors lie in a low-dimensional subspace, so the cheap cosine bound is tight.
    rng = np.random.default_rng(0)
    basis = np.linalg.qr(rng.normal(size=(64, 24))).Q
    points = []
    for cosine in [0.9 + 1e-8, 0.9 - 1e-8] * 300:
        direction, orthogonal = (basis @ np.linalg.qr(rng.normal(size=(24, 2))).Q).T
        points += [
            direction,
            cosine * direction + math.sqrt(1 - cosine**2) * orthogonal,
        ]
    records = list(enumerate(np.array(points).tolist()))
    actual = rows(
        near_duplicate_vectors(vectors(spark, records, pa.float64()), block_vectors=20)
    )
    assert sorted(actual) == brute_force_clusters(records)
    assert sum(degree for _, degree, _, _ in actual) == 600


def test_blocks_are_replicated_once_per_tile_and_tile_size_is_bounded(spark):
    pairs = spark.range(12).selectExpr("id AS a", "explode(sequence(id, 11)) AS b")
    replica_counts = Counter(
        block
        for (block,) in rows(
            embeddings._assign_blocks_to_tiles(pairs, width=4), "block"
        )
    )
    assert replica_counts == dict.fromkeys(range(12), 3)
    assert embeddings._choose_tile_size(
        10**7, 64, cores=8
    ) == embeddings._choose_tile_size(10**10, 64, cores=8)


def test_distant_blocks_are_never_paired(spark):
    blocks = spark.range(100).select(
        F.col("id").alias("block"), F.array("id").alias("point")
    )
    pairs = rows(embeddings._find_candidate_block_pairs(blocks, axes=1, epsilon=1.5))
    assert sorted(pairs) == [(a, b) for a in range(100) for b in (a, a + 1) if b < 100]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [1, None, 0],
        [1, math.nan, 0],
        [math.inf, 0, 0],
    ] * 2
    cases = [
        ((20 + n, vector), (0, 20 + n, True))
        for n, vector in enumerate(invalid_vectors)
    ] + [
        ((1, [3, 1, 0]), (2, 1, True)),
        ((2, [3, 0, 1]), (2, 1, False)),
        ((2, [3, 0, 1]), (2, 1, False)),
        ((None, [3, 1, 0]), (0, None, True)),
        ((3, [1e300, 1e300]), (1, 3, True)),
        ((4, [1e-300, 1e-300]), (1, 3, False)),
        ((5, [3, 1, 0, 0]), (0, 5, True)),
    ]
    actual = near_duplicate_vectors(
        vectors(spark, [record for record, _ in cases], pa.float64())
    )
    assert Counter(rows(actual)) == Counter(
        (record[0], *expected) for record, expected in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(vectors(spark, [])).count() == 0


def test_job_matches_brute_force(spark, sample_dir):
    records = rows(
        jobs.read_corpus_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
    )
    actual = rows(jobs.near_duplicate_embeddings(spark, sample_dir))
    assert sorted(actual) == sorted(brute_force_clusters(records))
