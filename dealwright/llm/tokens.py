"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import string
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from dealwright.llm.batches import (
    NOT_ALPHANUMERIC,
    Texts,
    sizes_to_offsets,
    to_binary_array,
    expand_ranges,
    iter_text_chunks,
)
from dealwright.llm.workers import lean

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_CHUNK_BYTES = 2**21
_MAX_CACHE_BYTES = 2**25
_SEGMENTS_PER_CALL = 256


def tokenize_documents(
    docs: DataFrame, max_length: int, tokenizer_file: str | None = None, eos_id: int = 0
) -> DataFrame:
    """Return one row per piece: ``doc_id``, 0-based ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded as its tokens followed by ``eos_id``; null or empty text yields only
    ``eos_id``. Only documents longer than ``max_length`` are split, and only their first piece can
    be shorter than that. ``ids`` holds little-endian uint32 values. Rows with a null or duplicate
    ``doc_id`` are processed too. The default tokenizer is the byte-level one in ``TOKENIZER_DIR``.
    """
    if max_length < 1:
        raise ValueError("A sequence must hold at least one token")
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(path).read_text(encoding="utf-8")
    )

    @lean
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = CachingTokenizer(tokenizer_json.value)
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                ids, offsets = tokenizer.encode(texts)
                ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype(
                    "<u4", copy=False
                )
                yield _build_piece_batch(
                    batch["doc_id"][rows],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_length,
                )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    texts_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    )
    return texts_df.mapInArrow(tokenize_batches, schema)


class CachingTokenizer:
    """A tokenizer that encodes each distinct word once and caches its token ids.

    Byte-level tokenizers never merge across word boundaries, so a text's ids are the concatenated
    ids of its words and punctuation. Other tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        self._separators = _word_separators(json.loads(tokenizer_json))
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if not self._separators:
            ids_per_text = [
                self._ids_of(texts.data, bounds) for bounds in pairwise(texts.borders)
            ]
            return np.concatenate(ids_per_text), sizes_to_offsets(
                [len(ids) for ids in ids_per_text]
            )
        if self._known.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        splits = self._safe_cuts(texts)
        splits[texts.borders] = True
        splits = np.flatnonzero(splits)
        segments = to_binary_array(texts.data, splits).dictionary_encode()
        cache_indices = (
            pc.index_in(segments.dictionary, self._known)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._learn(segments.dictionary.take(misses))
        occurrences = segments.indices.to_numpy()
        starts = sizes_to_offsets(self._sizes)[cache_indices]
        sizes = self._sizes[cache_indices].take(occurrences)
        ids = self._ids[expand_ranges(starts.take(occurrences), sizes)]
        return ids, sizes_to_offsets(sizes)[np.searchsorted(splits, texts.borders)]

    def _safe_cuts(self, texts: Texts) -> np.ndarray:
        """Return a mask of the byte offsets where splitting does not change the tokenization."""
        is_alnum = texts.is_any_of(_ALPHANUMERIC)
        is_newline = texts.codes == ord("\n")
        is_visible = texts.is_any_of(_ALPHANUMERIC + string.punctuation.encode())
        is_word_end = is_alnum[:-1] & texts.is_any_of(self._separators)[1:]
        can_split = np.zeros(len(texts.data) + 1, dtype=bool)
        can_split[1:-1] = is_word_end | is_visible[:-1] & texts.is_any_of(b" \n")[1:]
        # Within whitespace, a split is only guaranteed at a word's leading space or a lone newline.
        can_split[:-2] |= (texts.codes[:-1] == ord(" ")) & is_alnum[1:]
        can_split[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_alnum[2:]
        return can_split

    def _learn(self, segments: pa.Array) -> None:
        """Encode and cache new segments, concatenating them at safe split points to reduce cost."""
        joined = Texts.of(segments)
        splits = joined.borders[~self._safe_cuts(joined)[joined.borders]]
        batch_offsets = np.union1d(
            joined.borders[::_SEGMENTS_PER_CALL], joined.borders[-1:]
        )
        splits = np.union1d(splits, batch_offsets)
        encoded = [
            self._ids_of(joined.data, splits[first : last + 1].tolist())
            for first, last in pairwise(np.searchsorted(splits, batch_offsets))
        ]
        ids = np.concatenate([self._ids, *encoded])
        token_offsets = sizes_to_offsets(self._token_bytes[ids[len(self._ids) :]])
        sizes = np.diff(np.searchsorted(token_offsets, joined.borders))
        self._known = pa.concat_arrays([self._known, segments])
        self._ids, self._sizes = ids, np.concatenate([self._sizes, sizes])

    def _ids_of(self, data: bytes, offsets: Sequence[int]) -> np.ndarray:
        """Encode each slice between consecutive offsets independently and concatenate the ids."""
        parts = [data[start:end].decode() for start, end in pairwise(offsets)]
        (encoded,) = self._tokenizer.encode_batch_fast(
            [parts], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoded.ids, dtype=np.uint32)

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._ids, self._sizes = np.empty(0, np.uint32), np.empty(0, np.int64)


def _word_separators(config: dict) -> bytes:
    """Return the bytes that always start a token after a letter; empty for unknown tokenizers."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(map(_is_simple_added_token, added_tokens))
        and all(byte in config["model"]["vocab"] for byte in ByteLevel.alphabet())
    )
    added_token_bytes = "".join(token["content"] for token in added_tokens).encode()
    return NOT_ALPHANUMERIC.translate(None, added_token_bytes) if is_byte_level else b""


def _is_simple_added_token(token: dict) -> bool:
    content = token["content"]
    has_match_flags = token["lstrip"] or token["rstrip"] or token["single_word"]
    is_one_word = content.isascii() and content.split() == [content]
    return is_one_word and not has_match_flags and not content[0].isalnum()


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = doc_lengths[doc_indices] - max_length * (
        piece_counts[doc_indices] - 1 - piece_indices
    )
    lengths = np.minimum(ends, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_array(ids, ids.itemsize * sizes_to_offsets(lengths)).cast(
                pa.binary()
            ),
        }
    )
