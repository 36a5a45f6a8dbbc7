"""Pack documents into as few training sequences as possible, using exact-fit bin packing.

Pieces of the same length are interchangeable, so packing is planned on the length histogram,
which has at most ``capacity`` entries regardless of corpus size. The plan is a list of patterns,
each with the number of sequences that use it. Spark sorts the pieces by length, and each piece's
global position determines its pattern, sequence and offset.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.expressions import alias_columns
from dealwright.llm.batches import sizes_to_offsets
from dealwright.llm.sharding import sort_globally
from dealwright.llm.tokens import tokenize_documents

SEQUENCE_LENGTH = 2048


class PackingPattern(NamedTuple):
    """The piece lengths in one sequence, and the number of sequences packed that way."""

    lengths: tuple[int, ...]
    sequences: int


def pack_documents(
    docs: DataFrame, capacity: int = SEQUENCE_LENGTH, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the output of :func:`tokenize_documents` with ``sequence_id`` and ``offset`` added."""
    return pack_pieces(tokenize_documents(docs, capacity, tokenizer_file), capacity)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``doc_id``, ``piece`` and ``length``.

    Both are zero-based with no gaps, and overwrite existing columns of the same name. Pieces of
    equal length are ordered by a hash of their ids; duplicate rows are all packed. Empty input
    produces no sequences. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    ordered = sort_globally(
        pieces, [F.col("length"), F.xxhash64("doc_id", "piece")], F.col("length")
    )
    valid_length = F.expr(f"if(length BETWEEN 1 AND {capacity}, length, NULL)")
    histogram = dict(ordered.unordered.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Pieces must hold 1 to {capacity} tokens")
    placements = pieces.sparkSession.createDataFrame(
        _build_placement_table(plan_patterns(histogram, capacity))
    )
    join_condition = F.expr(
        "row.length = length AND position >= first AND position < last"
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.expr("sequence + (position - first) DIV uses"))
        .withField("offset", F.expr("offset + (position - first) % uses * length"))
    )
    joined = ordered.records.join(F.broadcast(placements), join_condition)
    return joined.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    return (
        packed.groupBy("sequence_id")
        .agg(*alias_columns(pieces=sorted_pieces, length="sum(length)"))
        .select(
            "sequence_id",
            "length",
            *alias_columns(
                doc_ids="pieces.doc_id",
                offsets="pieces.offset",
                ids="aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids))",
            ),
        )
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Plan patterns covering the histogram: exact fits first, then best-fit decreasing.

    Each pattern is repeated until too few pieces of one of its lengths remain, so the number of
    patterns depends on ``capacity`` and not on the number of pieces.
    """
    index = _SubsetSumIndex(histogram, capacity)
    patterns, residuals = [], {}
    for longest in sorted(histogram, reverse=True):
        while index.counts[longest]:
            lengths = index.exact_fill(longest)
            if lengths:
                patterns.append(index.take_all(lengths))
            else:
                residuals[longest] = index.take_all((longest,)).sequences
    return patterns + _best_fit_decreasing(residuals, capacity)


class _SubsetSumIndex:
    """Counts of unpacked pieces by length, with a subset-sum index over those lengths.

    ``_ways[k][gap]`` counts the ordered choices of ``k`` available lengths that sum to ``gap``.
    This is a constant-time check of whether to search for a single piece, a pair or a triple.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, dtype=np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        self._ways = [(np.arange(capacity + 1) == 0).astype(np.int64)]
        for _ in range(3):
            self._ways.append(
                np.convolve(self._ways[-1], self.counts > 0)[: capacity + 1]
            )

    def exact_fill(self, first_length: int) -> tuple[int, ...] | None:
        """Search for an exact fit, adding the longest piece that fits until a complement exists."""
        remaining = self.counts.copy()
        chosen = [first_length]
        while True:
            remaining[chosen[-1]] -= 1
            gap = self.capacity - sum(chosen)
            for num_pieces in range(len(self._ways)):
                complement = self._complement(gap, num_pieces, remaining)
                if complement is not None:
                    return (*chosen, *complement)
            candidates = np.flatnonzero(remaining[:gap])
            if not len(candidates):
                return None
            chosen.append(int(candidates[-1]))

    def take_all(self, lengths: tuple[int, ...]) -> PackingPattern:
        """Consume the combination as many times as the counts allow."""
        length_counts = Counter(lengths)
        num_sequences = min(
            int(self.counts[length]) // count for length, count in length_counts.items()
        )
        for length, count in length_counts.items():
            self.counts[length] -= count * num_sequences
            if not self.counts[length]:
                self._unindex(length)
        return PackingPattern(lengths, num_sequences)

    def _complement(
        self, gap: int, num_pieces: int, remaining: np.ndarray
    ) -> tuple[int, ...] | None:
        """Find ``num_pieces`` lengths summing to ``gap``, preferring those with most tokens left."""
        if not self._ways[num_pieces][gap]:
            return None
        if not num_pieces:
            return ()
        candidates = np.flatnonzero(
            remaining[: gap + 1] * (self._ways[num_pieces - 1][gap::-1] > 0)
        )
        for length in candidates[
            np.argsort(-remaining[candidates] * candidates, kind="stable")
        ].tolist():
            remaining[length] -= 1
            other_lengths = self._complement(gap - length, num_pieces - 1, remaining)
            remaining[length] += 1
            if other_lengths is not None:
                return (length, *other_lengths)
        return None

    def _unindex(self, length: int) -> None:
        """Remove the combinations that use ``length`` one, two or three times from the index."""
        for num_pieces in range(1, len(self._ways)):
            for count in range(1, min(num_pieces, self.capacity // length) + 1):
                other_ways = self._ways[num_pieces - count][: -count * length]
                self._ways[num_pieces][count * length :] -= (
                    comb(num_pieces, count) * other_ways
                )


def _best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces, longest first, into the tightest gap, updating identical sequences in bulk."""
    patterns_by_gap = [(capacity, PackingPattern((), sum(histogram.values())))]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            gap, pattern = patterns_by_gap.pop(bisect_left(patterns_by_gap, (length,)))
            per_sequence = min(gap // length, remaining)
            num_filled = min(pattern.sequences, remaining // per_sequence)
            extended = PackingPattern(
                pattern.lengths + (length,) * per_sequence, num_filled
            )
            insort(patterns_by_gap, (gap - per_sequence * length, extended))
            if num_filled < pattern.sequences:
                insort(
                    patterns_by_gap,
                    (
                        gap,
                        PackingPattern(pattern.lengths, pattern.sequences - num_filled),
                    ),
                )
            remaining -= per_sequence * num_filled
    return [pattern for _, pattern in patterns_by_gap if pattern.lengths]


def _build_placement_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per pattern and length, covering piece positions in ``[first, last)``."""
    placements, sequence_id = [], 0
    for lengths, num_sequences in patterns:
        offset = 0
        for length, count in Counter(lengths).items():
            placements.append(
                (length, sequence_id, offset, count, count * num_sequences)
            )
            offset += count * length
        sequence_id += num_sequences
    *columns, piece_counts = (
        np.array(sorted(placements), dtype=np.int64).reshape(-1, 5).T
    )
    bounds = sizes_to_offsets(piece_counts)
    names = ["length", "sequence", "offset", "uses", "first", "last"]
    return pa.table([*columns, bounds[:-1], bounds[1:]], names)
