"""Shingling, MinHash signatures and sequential Bayesian pruning of candidate pairs.

Pruning follows Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast
similarity search" (2012). Signatures keep one byte per MinHash value, so a byte matches with
probability ``s + (1 - s) / 256`` at Jaccard similarity ``s``.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from dealwright.llm.batches import WHITESPACE, Texts, is_run_start, iter_text_chunks

NUM_HASHES = 256
BATCH = 32

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PERMUTATIONS = np.array(
    [xxh3_64_intdigest(b"", seed) >> 32 | 1 for seed in range(NUM_HASHES)], "u4"
)
_SHINGLES_PER_CHUNK = 512

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their ``words``-word shingles reaches ``percent``.

    ``miss_probability`` bounds the false negative rate for a pair exactly at the threshold. It is
    split evenly between LSH banding and pruning. More similar pairs are missed far less often.
    """

    words: int = 5
    percent: int = 80
    miss_probability: float = 1e-5

    def __post_init__(self) -> None:
        if (
            self.words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(f"Not a usable similarity: {self}")

    @cached_property
    def band_width(self) -> int:
        """The widest LSH band, up to seven bytes, that stays within the false negative budget."""
        for width in range(7, 1, -1):
            if (1 - self._agreement**width) ** (
                NUM_HASHES // width
            ) <= self.miss_probability / 2:
                return width
        return 1

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum number of matching bytes for a pair to remain a candidate after each batch.

        Under a uniform prior, ``m`` matches out of ``n`` give a beta posterior. Its mass above the
        threshold is the probability of at most ``m`` successes in ``n + 1`` trials at the threshold.
        """
        error_budget = self.miss_probability / 2 / (NUM_HASHES // BATCH)
        p = self._agreement
        min_matches = []
        for trials in range(BATCH + 1, NUM_HASHES + 2, BATCH):
            pmf = (
                math.comb(trials, m) * p**m * (1 - p) ** (trials - m)
                for m in range(trials)
            )
            min_matches.append(
                min(sum(mass < error_budget for mass in accumulate(pmf)), trials - 1)
            )
        return min_matches

    @property
    def _agreement(self) -> float:
        return self.percent / 100 + (1 - self.percent / 100) / 256

    def shingle_sets(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Yield sorted, distinct 64-bit shingle hashes per text. A too-short text is one shingle."""
        for _, texts in iter_text_chunks(column):
            words = texts.words(WHITESPACE)
            encoded = words.values.dictionary_encode()
            vocab_hashes = np.fromiter(
                map(xxh3_64_intdigest, encoded.dictionary.to_pylist()), "u8"
            )
            hashes = vocab_hashes[encoded.indices.to_numpy()]
            for start, end in pairwise(words.borders.tolist()):
                shingles = hashes[start:end]
                for step in range(1, min(self.words, end - start)):
                    shingles = (
                        shingles[:-1] * _HASH_MULTIPLIER + hashes[start + step : end]
                    )
                shingles = np.sort(shingles)
                yield shingles[is_run_start(shingles)]

    def plausible(self, signatures: pa.Array) -> PairPredicate:
        """Return a predicate for pairs of these signatures that pass Bayesian pruning."""
        signature_matrix = Texts.of(signatures).codes.reshape(-1, NUM_HASHES)
        return lambda left, right: self._survives(signature_matrix, left, right)

    def confirmed(self, texts: pa.Array) -> PairPredicate:
        """Return a predicate for pairs of these texts that pass pruning and an exact Jaccard check."""
        sets = list(self.shingle_sets(texts))
        signature_matrix = np.array([signature(shingles) for shingles in sets])

        def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_similar = self._survives(signature_matrix, left, right)
            for pair in np.flatnonzero(is_similar):
                merged = np.sort(np.concatenate([sets[left[pair]], sets[right[pair]]]))
                intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
                is_similar[pair] = 100 * intersection_size >= self.percent * (
                    len(merged) - intersection_size
                )
            return is_similar

        return verify_pairs

    def _survives(
        self, signature_matrix: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compare signatures batch by batch, pruning a pair as soon as its posterior rules it out."""
        batches = signature_matrix.reshape(len(signature_matrix), -1, BATCH)
        pairs = np.arange(len(left))
        matches = np.zeros(len(left), dtype=np.int64)
        for batch, min_matches in enumerate(self.least_matches):
            if not len(pairs):
                break
            matches += (
                batches[left[pairs], batch] == batches[right[pairs], batch]
            ).sum(axis=1)
            pairs = pairs[matches >= min_matches]
            matches = matches[matches >= min_matches]
        is_candidate = np.zeros(len(left), dtype=bool)
        is_candidate[pairs] = True
        return is_candidate


def signature(shingles: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature, keeping one byte of the minimum hash per permutation."""
    values = (
        (shingles ^ shingles >> np.uint64(29)) * _HASH_MULTIPLIER >> np.uint64(32)
    ).astype("u4") | 1
    min_hashes = np.full(NUM_HASHES, 2**32 - 1, dtype="u4")
    for start in range(0, len(values), _SHINGLES_PER_CHUNK):
        permuted = values[start : start + _SHINGLES_PER_CHUNK, None] * _PERMUTATIONS
        np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
    return (min_hashes * _HASH_MULTIPLIER >> np.uint64(56)).astype("u1")
