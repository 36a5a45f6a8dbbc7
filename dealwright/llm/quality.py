"""Text quality classification with boosted trees over document-level features.

Features are computed on the executors for both training and scoring. The trees are fitted on a
bounded sample of labelled documents; scoring is a single pass with no shuffle. Scores depend only
on the text. Null text is scored as an empty string.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwright.functions.expressions import alias_columns
from dealwright.llm.batches import (
    WHITESPACE,
    Texts,
    WordBatch,
    sizes_to_offsets,
    is_run_start,
    iter_text_chunks,
)
from dealwright.llm.boosting import BoostingParams, Forest, fit_forest
from dealwright.llm.workers import lean

MAX_LABELLED = 100_000
THRESHOLD = 0.5

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    WHITESPACE,
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_SENTENCE_ENDS = list(b".!?\"'")
_SHORT_WORD_BYTES = 3


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train on the ``quality`` labels (0 or 1) of at most ``max_labelled`` documents.

    Documents are sampled by id hash, so the sample does not depend on partitioning. Labels that are
    null, invalid or have no matching document are ignored. Duplicate ids count once, using the
    lowest label and the shortest text. With no labels, every score is 0.5.
    """
    sample = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(*alias_columns(label="min(quality)"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )

    @F.arrow_udf("array<double>")
    @lean
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [
                row
                for _, texts in iter_text_chunks(batch)
                for row in extract_text_features(texts)
            ]
            yield pa.array(rows, pa.list_(pa.float64()))

    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "label", extract_features("text").alias("statistics"))
        .groupBy("doc_id", "label")
        .agg(*alias_columns(statistics="min(statistics)"))
        .toArrow()
        .sort_by("doc_id")
    )
    values = examples["statistics"].combine_chunks().flatten().to_numpy()
    features = values.reshape(len(examples), len(values) // max(len(examples), 1))
    return fit_forest(features, examples["label"].to_numpy(), params)


def quality_score(forest: Forest, text: str | Column = "text") -> Column:
    """Return the predicted probability that a text is high quality."""

    @F.arrow_udf("double")
    @lean
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            scores = np.empty(len(batch))
            for rows, texts in iter_text_chunks(batch):
                scores[rows] = forest.predict(extract_text_features(texts))
            yield pa.array(scores)

    return score(text)


def drop_low_quality(
    docs: DataFrame, forest: Forest, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows scoring at least ``threshold``, with all columns. Rows are scored independently."""
    return docs.filter(quality_score(forest) >= threshold)


def extract_text_features(texts: Texts) -> np.ndarray:
    """Return one feature row per text: size, byte distribution, and word and line statistics.

    No feature depends on a language's vocabulary. All are 0 for an empty text.
    """
    sizes = np.diff(texts.borders)
    bin_indices = np.repeat(256 * np.arange(len(texts)), sizes) + texts.codes
    byte_counts = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    byte_probs = byte_counts / np.maximum(sizes, 1)[:, None]
    words = texts.words(WHITESPACE)
    lines = texts.words(b"\r\n")
    return np.column_stack(
        [
            sizes,
            -(byte_probs * np.log2(np.where(byte_probs > 0, byte_probs, 1))).sum(
                axis=1
            ),
            *(
                _safe_ratio(byte_counts[:, list(byte_class)].sum(axis=1), sizes)
                for byte_class in _BYTE_CLASSES
            ),
            *_repetition_features(words),
            *_repetition_features(lines),
            _mean_per_text(words, words.ends - words.starts <= _SHORT_WORD_BYTES),
            _mean_per_text(lines, np.isin(texts.codes[lines.ends - 1], _SENTENCE_ENDS)),
        ]
    )


def _repetition_features(tokens: WordBatch) -> list[np.ndarray]:
    """Return token count, mean length, and distinct, most-frequent and adjacent-repeat ratios."""
    counts = tokens.counts
    token_keys = (
        tokens.owners << 32 | tokens.values.dictionary_encode().indices.to_numpy()
    )
    sorted_keys = np.sort(token_keys)
    run_starts = np.flatnonzero(is_run_start(sorted_keys))
    text_indices = sorted_keys[run_starts] >> 32
    max_frequency = np.zeros_like(counts)
    np.maximum.at(
        max_frequency, text_indices, np.diff(run_starts, append=len(sorted_keys))
    )
    return [
        counts,
        _mean_per_text(tokens, tokens.ends - tokens.starts),
        _safe_ratio(np.bincount(text_indices, minlength=len(counts)), counts),
        _safe_ratio(max_frequency, counts),
        _mean_per_text(tokens, ~is_run_start(token_keys)),
    ]


def _mean_per_text(tokens: WordBatch, values: np.ndarray) -> np.ndarray:
    return _safe_ratio(np.diff(sizes_to_offsets(values)[tokens.borders]), tokens.counts)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
