"""Exact substring deduplication across a corpus, using many small suffix arrays.

A suffix array of the whole corpus would not fit on one machine, so it is partitioned by content.
Every window of the minimum length has an anchor (minimizer): the smallest hash among its shorter
substrings. Equal windows have equal anchors, and consecutive windows usually share one, which
splits a text into segments. A window can only repeat in a segment with the same anchor, so:

* a segment whose anchor occurs once contains no repeats, and its bytes are never shuffled;
* identical segments are duplicates in full, and are counted rather than indexed;
* the distinct segments of an anchor are grouped into one block, whose Burrows-Wheeler transform
  identifies the repeated windows;
* the segments of a skewed anchor that exceeds a block are repartitioned by longer anchors. The
  longest anchor is the window itself, which leaves only exact duplicates.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from dealwright.functions.expressions import alias_columns
from dealwright.llm.batches import Texts, is_run_start, iter_text_chunks, rebatch_by_key
from dealwright.llm.bloom import BloomFilter, bloom_left_join
from dealwright.llm.burrows_wheeler import MAX_SYMBOLS, find_repeated_windows
from dealwright.llm.spans import replace_spans, merge_spans, evaluate_once
from dealwright.llm.tables import fingerprint, materialize_compressed, stored_alone
from dealwright.llm.workers import lean, limit_scan_batches
from dealwright.primitives.frames import repartition_by_keys, union_all

MIN_LENGTH = 200
# Maximum number of bytes that one anchor's segments may contribute to a block.
MAX_ANCHOR_BYTES = 2**18

_BLOCK_BYTES = 2**17
# Long texts are hashed in chunks of this many windows, so a position fits in a hash's low bits.
_STRIDE = 2**19
_POSITION_MASK = np.uint64(2 * _STRIDE - 1)
_BYTE_HASHES = np.array(
    [xxh3_64_intdigest(bytes([code])) for code in range(256)], dtype=np.uint64
)


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes per input row.

    A byte is removed if it lies in a window of ``min_length`` UTF-8 bytes that also occurs at any
    other position in any row, including overlaps. All occurrences are removed, so a duplicate row
    loses its whole text unless it is shorter than ``min_length``. Spans are maximal and may end
    mid-character. Null text is treated as empty. Ids are ignored and may be null or duplicated.
    """
    if not 1 <= min_length <= _BLOCK_BYTES or max_anchor_bytes > MAX_SYMBOLS // 4:
        raise ValueError(
            "The minimum length or the bytes per anchor do not fit a block"
        )
    limit_scan_batches(docs.sparkSession)
    texts = docs.select(
        "doc_id",
        *alias_columns(key=fingerprint("text"), data="coalesce(binary(text), X'')"),
    )
    spans = _find_repeated_spans(texts.drop("doc_id"), min_length, max_anchor_bytes)
    return bloom_left_join(texts, spans, "key").select(
        "doc_id",
        *alias_columns(
            n_bytes="bigint(length(data))",
            spans="coalesce(spans, array())",
            kept=replace_spans(F.col("data"), F.col("spans")),
        ),
    )


@stored_alone
def _find_repeated_spans(
    texts: DataFrame, length: int, max_anchor_bytes: int
) -> DataFrame:
    anchor_lengths = sorted({max(length // 4, 1), length - length // 8, length})
    return _merge_spans_by_key(
        _find_repeated_runs(texts, length, anchor_lengths, max_anchor_bytes), length
    )


def _merge_spans_by_key(runs: DataFrame, width: int) -> DataFrame:
    """Merge each key's runs into maximal ``spans``, where a window covers ``width`` positions."""
    span = (
        f"struct(bigint(first) AS start, bigint(first) + windows + {width - 1} AS end)"
    )
    return runs.groupBy("key").agg(
        merge_spans(F.collect_set(F.expr(span))).alias("spans")
    )


def _find_repeated_runs(
    texts: DataFrame, length: int, anchor_lengths: Sequence[int], max_anchor_bytes: int
) -> DataFrame:
    """Find runs of repeated windows in ``data``: ``key``, offset ``first`` and count ``windows``."""
    anchor_length, *longer_lengths = anchor_lengths
    candidates = _find_candidate_segments(texts, length, anchor_length)
    is_skewed = (
        F.col("anchor_bytes") > max_anchor_bytes if longer_lengths else F.lit(False)
    )
    unresolved = candidates.filter("NOT all_copies").withColumn("crowded", is_skewed)
    occurrences = materialize_compressed(_with_segment_bytes(unresolved, texts, length))
    variants = materialize_compressed(
        occurrences.groupBy(
            "anchor", "crowded", F.col("variant").alias("key"), "data"
        ).agg(*alias_columns(copies="sum(copies)"))
    )

    full_run_columns = alias_columns(first="0", windows=f"length(data) - {length - 1}")
    search = lean(partial(_search_blocks, length=length))
    runs = [
        variants.filter("copies > 1").select("key", *full_run_columns),
        repartition_by_keys(
            variants.filter("NOT crowded").select("anchor", "key", "data"), "anchor"
        )
        .sortWithinPartitions("anchor")
        .mapInArrow(search, "key binary, first int, windows int"),
    ]
    skewed_variants = variants.filter("crowded").select("key", "data")
    if not skewed_variants.isEmpty():
        runs.append(
            _find_repeated_runs(
                skewed_variants, length, longer_lengths, max_anchor_bytes
            )
        )
    variant_spans = materialize_compressed(
        _merge_spans_by_key(union_all(runs), width=1)
    ).toDF("variant", "spans")
    return (
        occurrences.select("key", "first", "variant")
        .join(variant_spans, "variant")
        .select("key", "first", F.inline("spans"))
        .select("key", *alias_columns(first="first + start", windows="end - start"))
        .union(candidates.filter("all_copies").select("key", "first", "windows"))
    )


@stored_alone
def _find_candidate_segments(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return the segments that may contain a repeat, joined with per-anchor statistics."""
    split_segments = lean(
        partial(_cut_segments, length=length, anchor_length=anchor_length)
    )
    schema = (
        "key binary, first int, windows int, anchor long, digest long, periodic boolean"
    )
    segments = materialize_compressed(texts.mapInArrow(split_segments, schema))
    anchors = (
        segments.groupBy("anchor")
        .agg(
            *alias_columns(
                suspect="count(*) > 1 OR bool_or(periodic)",
                all_copies="count(*) > 1 AND min(digest) = max(digest)",
                anchor_bytes=f"sum(windows + {length})",
            )
        )
        .filter("suspect")
        .drop("suspect")
    )
    anchors = materialize_compressed(anchors)
    segment_positions = segments.select("anchor", "key", "first", "windows")
    return (
        BloomFilter.of(anchors, "anchor")
        .possible(segment_positions)
        .join(anchors, "anchor")
    )


def _with_segment_bytes(
    segments: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    """Deduplicate segments per distinct text and add each one's ``data`` and its fingerprint."""
    segments_by_key = materialize_compressed(
        segments.groupBy("key", "first", "windows", "anchor", "crowded")
        .agg(*alias_columns(copies="count(*)"))
        .groupBy("key")
        .agg(
            *alias_columns(
                wanted="collect_list(struct(first, windows, anchor, crowded, copies))"
            )
        )
    )

    def slice_segment(segment: Column, text: Column) -> Column:
        data = text.substr(segment["first"] + 1, segment["windows"] + (length - 1))
        fields = [
            segment[name].alias(name)
            for name in ("first", "anchor", "crowded", "copies")
        ]
        return F.struct(*fields, data.alias("data"))

    # Reading a binary column copies it, so read each text once rather than once per segment.
    slices = evaluate_once(
        F.col("data"),
        lambda text: F.transform("wanted", lambda s: slice_segment(s, text)),
    )
    return (
        BloomFilter.of(segments_by_key, "key")
        .possible(texts)
        .dropDuplicates(["key"])
        .join(segments_by_key, "key")
        .select("key", F.inline(slices))
        .withColumn("variant", fingerprint("data"))
    )


def _search_blocks(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_key(batches, "anchor", "data", _BLOCK_BYTES):
        text_indices, starts, window_counts = find_repeated_windows(
            Texts.of(block["data"]), length
        )
        columns = [
            block["key"].take(text_indices),
            starts.astype("i4"),
            window_counts.astype("i4"),
        ]
        yield pa.record_batch(columns, ["key", "first", "windows"])


def _cut_segments(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["data"]):
            segments = []
            for text_index, (start, end) in enumerate(pairwise(texts.borders.tolist())):
                for chunk_start in range(start, end - length + 1, _STRIDE):
                    chunk = texts.data[
                        chunk_start : min(chunk_start + _STRIDE + length - 1, end)
                    ]
                    offsets, *fields = _segment_by_anchor(chunk, length, anchor_length)
                    segments.append(
                        (
                            np.full(len(offsets), text_index),
                            offsets + (chunk_start - start),
                            *fields,
                        )
                    )
            if segments:
                text_indices, *columns = map(
                    np.concatenate, zip(*segments, strict=True)
                )
                names = ["key", "first", "windows", "anchor", "digest", "periodic"]
                yield pa.record_batch(
                    [batch["key"][rows].take(text_indices), *columns], names
                )


def _segment_by_anchor(
    data: bytes, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's first window, window count, anchor, digest and periodic flag.

    Equal windows have their anchors at equal offsets, so windows sharing one anchor occurrence are
    all distinct. In periodic text the same anchor recurs immediately; those windows are grouped
    into normal-sized segments, which are flagged because they can contain internal repeats.
    """
    anchors_per_window = length - anchor_length + 1
    hashes = _sliding_reduce(
        _BYTE_HASHES.take(np.frombuffer(data, np.uint8)), anchor_length, _combine_hashes
    )
    indexed_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_reduce(
        indexed_hashes,
        anchors_per_window,
        lambda left, right, _: np.minimum(left, right),
    )
    run_starts = np.flatnonzero(is_run_start(minimizers))
    anchors = hashes[minimizers[run_starts] & _POSITION_MASK]
    is_segment_start = is_run_start(anchors) | is_run_start(
        run_starts // anchors_per_window
    )
    bounds = np.append(run_starts[is_segment_start], len(minimizers)).astype("i4")
    digests = [
        xxh3_64_intdigest(data[start : end + length - 1])
        for start, end in pairwise(bounds.tolist())
    ]
    return (
        bounds[:-1],
        bounds[1:] - bounds[:-1],
        anchors[is_segment_start].view(np.int64),
        np.array(digests, dtype=np.uint64).view(np.int64),
        np.append(~is_segment_start[1:], False)[is_segment_start],
    )


def _sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width in each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], covered)
        covered += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, covered: int) -> np.ndarray:
    return left * (_BYTE_HASHES[covered.bit_length()] | np.uint64(1)) + right
