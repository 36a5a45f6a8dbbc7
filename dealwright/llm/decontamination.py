"""Detect and remove benchmark passages in training text using a broadcast n-gram index.

Texts are tokenized into words: runs of letters, digits and non-ASCII characters, with ASCII letters
lowercased. Every n-gram of ``window`` words in a benchmark item is added to a hash table; shorter
items are indexed whole. Each document's n-grams are looked up in the table, and matches are
verified word by word to rule out hash collisions. Documents are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwright.functions.expressions import alias_columns
from dealwright.llm.batches import (
    NOT_ALPHANUMERIC,
    Texts,
    WordBatch,
    sizes_to_offsets,
    is_run_start,
    expand_ranges,
    iter_text_chunks,
)
from dealwright.llm.spans import (
    SPANS_TYPE,
    replace_spans,
    merge_spans,
    total_span_length,
    unpack_with_text,
)
from dealwright.llm.tables import materialize_compressed, row_as_struct
from dealwright.llm.workers import lean

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_OVERLAP_TYPE = (
    f"n_words long, words {SPANS_TYPE}, bytes {SPANS_TYPE}, item_ids array<string>"
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for benchmark contamination detection.

    A document is contaminated if it has any matches and they cover at least ``min_percent`` of its
    words. Each hash table indexes up to roughly ``max_table_bytes`` of benchmark text. Larger
    benchmarks are sharded across several tables, which are broadcast and applied sequentially.
    """

    window: int = 13
    min_percent: int = 5
    max_table_bytes: int = 2**24


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Compute each input row's overlap with ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` (sorted as strings), the matched
    ``spans`` (byte offsets) and ``contaminated``. Null text is treated as empty in both tables.
    Items that share an ID count as one; items with a null ID can match but are not listed. Each
    document row is evaluated independently, even if its ID is null or duplicated.
    """
    flagged = _flag_contamination(docs.select("doc_id", "text"), benchmark, config)
    return flagged.select(
        "row.doc_id", "n_words", "n_hit", "item_ids", "spans", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop contaminated rows and return the rest unchanged."""
    return (
        _flag_contamination(docs, benchmark, config)
        .filter("NOT contaminated")
        .select("row.*")
    )


def remove_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Remove all matches from the text, ignoring ``min_percent``. All rows and columns are kept."""
    cleaned_text = replace_spans(F.expr("binary(row.text)"), F.col("spans")).cast(
        "string"
    )
    return unpack_with_text(_flag_contamination(docs, benchmark, config), cleaned_text)


def _flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    if config.window < 1:
        raise ValueError("A window must hold at least one word")
    items = (
        benchmark.filter("text != ''")
        .select(F.col("item_id").cast("string"), "text")
        .distinct()
    )
    (total_bytes,) = items.selectExpr(
        "sum(octet_length(concat_ws('', item_id, text)))"
    ).first()
    num_shards = math.ceil((total_bytes or 1) / config.max_table_bytes)
    scanned = docs.select(row_as_struct(), F.array().alias("overlaps"))
    for shard_id in range(num_shards):
        shard = items.filter(
            f"pmod(xxhash64(item_id, text), {num_shards}) = {shard_id}"
        ).toArrow()
        broadcast_table = docs.sparkSession.sparkContext.broadcast(
            vars(_WindowTable.of(shard, config.window))
        )
        overlaps = F.concat(
            "overlaps", F.array(_compute_overlap(broadcast_table, F.col("row.text")))
        )
        scanned = scanned.withColumn("overlaps", overlaps)
        if shard_id < num_shards - 1:
            scanned = materialize_compressed(scanned)
            broadcast_table.destroy()
    return scanned.select(
        "row",
        *alias_columns(
            n_words="overlaps[0].n_words",
            n_hit=total_span_length(merge_spans(F.flatten("overlaps.words"))),
            item_ids="sort_array(array_distinct(array_compact(flatten(overlaps.item_ids))))",
            spans=merge_spans(F.flatten("overlaps.bytes")),
        ),
    ).selectExpr(
        "*",
        f"n_hit > 0 AND 100 * n_hit >= {config.min_percent} * n_words AS contaminated",
    )


def _compute_overlap(broadcast_table: Broadcast, text: Column) -> Column:
    @F.arrow_udf(_OVERLAP_TYPE)
    @lean
    def overlap(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _WindowTable(**broadcast_table.value)
        for batch in batches:
            yield pa.concat_arrays(
                [table.overlap(texts) for _, texts in iter_text_chunks(batch)]
            )

    return overlap(text)


@dataclass(frozen=True)
class _WindowTable:
    """A chained hash table of distinct benchmark n-grams, bucketed by the top bits of their hash.

    ``tokens`` are indices into ``vocabulary``. N-gram ``w`` is the ``widths[w]`` tokens starting at
    ``starts[w]``. The items that contain it are
    ``holders[holder_borders[w]:holder_borders[w + 1]]``.
    """

    item_ids: pa.Array
    vocabulary: pa.Array
    tokens: np.ndarray
    all_widths: set[int]
    hashes: np.ndarray
    starts: np.ndarray
    widths: np.ndarray
    holders: np.ndarray
    holder_borders: np.ndarray
    shift: np.uint64
    slots: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, ngram_size: int) -> "_WindowTable":
        """Build the n-gram index from benchmark items (``item_id``, ``text``)."""
        words = Texts.of(items["text"].combine_chunks()).words(NOT_ALPHANUMERIC)
        encoded = words.values.dictionary_encode()
        tokens = encoded.indices.to_numpy()

        width_per_item = np.clip(words.counts, 1, ngram_size)
        ngrams_per_item = words.counts - width_per_item + 1
        starts = expand_ranges(words.borders[:-1], ngrams_per_item)
        widths = np.repeat(width_per_item, ngrams_per_item)
        all_widths = set(np.unique(widths).tolist())
        hashes = np.zeros(len(starts), dtype=np.uint64)
        for width, ngram_hashes in _iter_ngram_hashes(tokens, all_widths):
            hashes[widths == width] = ngram_hashes[starts[widths == width]]

        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = starts[order]
        widths = widths[order]
        is_new_ngram = is_run_start(widths)
        for offset in range(ngram_size):
            is_new_ngram |= is_run_start(
                tokens[starts + np.minimum(offset, widths - 1)]
            )

        bucket_bits = int(is_new_ngram.sum()).bit_length() + 1
        shift = np.uint64(64 - bucket_bits)
        bucket_sizes = np.bincount(
            (hashes[is_new_ngram] >> shift).view(np.int64), minlength=2**bucket_bits
        )
        return cls(
            item_ids=items["item_id"].combine_chunks(),
            vocabulary=encoded.dictionary,
            tokens=tokens,
            all_widths=all_widths,
            hashes=hashes[is_new_ngram],
            starts=starts[is_new_ngram].astype("i4"),
            widths=widths[is_new_ngram].astype("i4"),
            holders=words.owners[starts].astype("i4"),
            holder_borders=np.append(np.flatnonzero(is_new_ngram), len(starts)).astype(
                "i4"
            ),
            shift=shift,
            slots=sizes_to_offsets(bucket_sizes).astype("i4"),
        )

    def overlap(self, texts: Texts) -> pa.StructArray:
        """Return each text's word count, matched word and byte spans, and matched item IDs."""
        words = texts.words(NOT_ALPHANUMERIC)
        starts, ngram_ids = self._occurrences(words)
        text_indices = np.searchsorted(words.borders, starts, side="right") - 1
        running_max_end = np.maximum.accumulate(starts + self.widths[ngram_ids])
        is_span_start = starts >= np.append(0, running_max_end)[:-1]
        span_starts = starts[is_span_start]
        span_ends = running_max_end[np.roll(is_span_start, -1)]
        span_text_indices = text_indices[is_span_start]

        def group_by_text(parent_indices: np.ndarray, values: pa.Array) -> pa.ListArray:
            offsets = np.searchsorted(parent_indices, np.arange(len(texts) + 1))
            return pa.ListArray.from_arrays(offsets.astype("i4"), values)

        def build_spans(
            lower: np.ndarray, upper: np.ndarray, text_offsets: np.ndarray
        ) -> pa.ListArray:
            bounds = [
                lower - text_offsets[span_text_indices],
                upper - text_offsets[span_text_indices],
            ]
            return group_by_text(
                span_text_indices, pa.StructArray.from_arrays(bounds, ["start", "end"])
            )

        matched_text_indices, item_indices = self._items_hit(text_indices, ngram_ids)
        columns = {
            "n_words": words.counts,
            "words": build_spans(span_starts, span_ends, words.borders),
            "bytes": build_spans(
                words.starts[span_starts], words.ends[span_ends - 1], texts.borders
            ),
            "item_ids": group_by_text(
                matched_text_indices, self.item_ids.take(item_indices)
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _occurrences(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and n-gram ID of each verified match, sorted by position."""
        tokens = pc.index_in(words.values, self.vocabulary).fill_null(-1).to_numpy()
        unknown_cumsum = sizes_to_offsets(tokens < 0)
        matches = [np.empty((2, 0), dtype=np.int64)]
        for width, hashes in _iter_ngram_hashes(tokens, self.all_widths):
            starts = np.flatnonzero(unknown_cumsum[width:] == unknown_cumsum[:-width])
            buckets = (hashes[starts] >> self.shift).view(np.int64)
            bucket_sizes = self.slots[buckets + 1] - self.slots[buckets]
            starts = np.repeat(starts, bucket_sizes)
            ngram_ids = expand_ranges(self.slots[buckets], bucket_sizes)
            is_candidate = (self.hashes[ngram_ids] == hashes[starts]) & (
                self.widths[ngram_ids] == width
            )
            starts = starts[is_candidate]
            ngram_ids = ngram_ids[is_candidate]
            is_match = (
                starts + width
                <= words.borders[np.searchsorted(words.borders, starts, "right")]
            )
            for offset in range(width):
                is_match &= (
                    tokens[starts + offset]
                    == self.tokens[self.starts[ngram_ids] + offset]
                )
            matches.append(np.array([starts[is_match], ngram_ids[is_match]]))
        starts, ngram_ids = np.hstack(matches)
        order = np.argsort(starts)
        return starts[order], ngram_ids[order]

    def _items_hit(
        self, text_indices: np.ndarray, ngram_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text, item) index pairs that share an n-gram, sorted by text."""
        text_indices, ngram_ids = np.divmod(
            np.unique(text_indices << 32 | ngram_ids), 2**32
        )
        posting_starts = self.holder_borders[ngram_ids]
        posting_sizes = self.holder_borders[ngram_ids + 1] - posting_starts
        pairs = (
            np.repeat(text_indices, posting_sizes) << 32
            | self.holders[expand_ranges(posting_starts, posting_sizes)]
        )
        return np.divmod(np.unique(pairs), 2**32)


def _iter_ngram_hashes(
    tokens: np.ndarray, widths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with the hashes of all n-grams of that width, indexed by start position."""
    values = (tokens + 2).astype(np.uint64)
    hashes = np.zeros(len(values) + 1, dtype=np.uint64)
    for width in range(1, max(widths, default=0) + 1):
        hashes = (hashes[:-1] + values[width - 1 :]) * _HASH_MULTIPLIER
        if width in widths:
            yield width, hashes
