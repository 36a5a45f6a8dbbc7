"""Tests that the quality classifier trains on text alone and generalizes to held-out documents."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dealwright.llm import jobs
from dealwright.llm.batches import Texts
from dealwright.llm.boosting import fit_forest
from dealwright.llm.quality import (
    drop_low_quality,
    fit_quality_classifier,
    quality_score,
    extract_text_features,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support.compare import column, rows


def labels(spark, values):
    return table(spark, values, doc_id=pa.int64(), quality=pa.int32())


def test_vectorized_predictions_match_tree_traversal():
    points = np.random.default_rng(0).normal(size=(3000, 3))
    targets = (points[:, 0] ** 2 + points[:, 1] ** 2 < 1.4).astype(int)
    forest = fit_forest(points[:2000], targets[:2000])
    probabilities = forest.predict(points[2000:])
    assert np.mean((probabilities >= 0.5) == targets[2000:]) > 0.95
    for point, probability in zip(points[2000:2020], probabilities, strict=False):
        margin = forest.prior
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if point[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_text_features_are_independent_of_batching():
    texts = [text for _, text in make_edge_case_documents()] + ["a a", "a\na"]
    batched = extract_text_features(Texts.of(pa.array(texts)))
    unbatched = [
        extract_text_features(Texts.of(pa.array([text], pa.string())))[0]
        for text in texts
    ]
    assert np.array_equal(batched, unbatched) and np.isfinite(batched).all()
    assert not batched[:2].any()


def test_held_out_recall_is_high_for_both_classes(spark, sample_dir):
    true_labels = dict(
        rows(jobs.read_corpus_table(spark, sample_dir, "labels"), "doc_id", "quality")
    )
    scored = rows(jobs.quality_scores(spark, sample_dir))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in scored
    )
    confusion = Counter(
        (true_labels[d], predicted)
        for d, held_out, _, predicted in scored
        if held_out and d in true_labels
    )
    for label in (0, 1):
        assert confusion[label, label] >= 0.9 * (
            confusion[label, 0] + confusion[label, 1]
        )


def test_filter_handles_edge_case_rows_and_labels(spark):
    # Synthetic spam: a single uppercase word, repeated.
    spam_docs = [(100 + n, "BUY!! " * (20 + n)) for n in range(40)]
    good_docs = [(n, generate_text(n, 20 + n)) for n in range(40)]
    label_rows = [(d, int(d < 100)) for d, _ in good_docs + spam_docs] + [
        (1, 1),
        (2, None),
        (None, 0),
        (555, 0),
    ]
    docs_df = documents(spark, good_docs + spam_docs + make_edge_case_documents())
    forest = fit_quality_classifier(
        docs_df, labels(spark, [*label_rows, (906, 1), (3, 7)]), max_labelled=50
    )
    retained = rows(drop_low_quality(docs_df, forest))
    assert {row[2:] for row in retained} == {CONFLICTING_COLUMN_NAMES}
    assert set(good_docs) <= {row[:2] for row in retained} and not set(spam_docs) & {
        row[:2] for row in retained
    }


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "text")]])
def test_score_defaults_to_one_half_without_labels(spark, docs):
    df = documents(spark, docs)
    score = quality_score(fit_quality_classifier(df, labels(spark, [])))
    assert column(df.withColumn("score", score), "score") == [0.5] * len(docs)
