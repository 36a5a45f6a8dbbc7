"""Test that packing emits every token exactly once, in a near-minimal number of sequences."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dealwright.llm import jobs
from dealwright.llm.batches import Texts
from dealwright.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_pieces,
    plan_patterns,
)
from dealwright.llm.tokens import DEFAULT_TOKENIZER, CachingTokenizer
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support.compare import rows


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def expected_pieces(docs, capacity):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def assert_gapless(placements, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    fragments = [
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\x1c",
        "a",
        "The",
        "'s",
        "'",
    ]
    fragments += ["7", "é", "!", "😀", "<|endoftext|>", "<"]
    rng = random.Random(1)
    encoder = CachingTokenizer(read_tokenizer_definition(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)
        ]
        ids, offsets = encoder.encode(Texts.of(pa.array(texts)))
        for text, token_ids in zip(texts, np.split(ids, offsets[1:-1]), strict=True):
            assert (
                token_ids.tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12) | st.integers(1, 4)))
def test_patterns_use_every_piece_once(histogram):
    packed_counts = Counter()
    for lengths, num_sequences in plan_patterns(histogram, 40):
        assert sum(lengths) <= 40 and num_sequences > 0
        for length in lengths:
            packed_counts[length] += num_sequences
    assert packed_counts == histogram


def test_prefers_exact_fit_over_greedy_best_fit():
    # Best fit would pack the two 4s together and then need two more sequences for the four 3s.
    assert plan_patterns({4: 2, 3: 4}, 10) == [((4, 3, 3), 2)]
    assert [
        sorted(lengths) for lengths, _ in plan_patterns({11: 1, 4: 1, 3: 1, 2: 1}, 20)
    ] == [[2, 3, 4, 11]]


def test_packed_sequences_preserve_document_tokens(spark):
    docs = [(n, generate_text(n, n)) for n in range(150)] + make_edge_case_documents()
    packed = pack_documents(documents(spark, docs), capacity=128)
    actual = rows(packed)
    assert Counter(row[:5] for row in actual) == Counter(expected_pieces(docs, 128))
    assert_gapless([(row[5], row[6], row[3]) for row in actual], 128)
    sequences = dict(rows(assemble_sequences(packed), "sequence_id", "ids"))
    for *_, length, ids, sequence_id, offset in actual:
        assert sequences[sequence_id][4 * offset : 4 * (offset + length)] == ids


def test_job_sequence_count_is_near_lower_bound(spark, sample_dir):
    docs = rows(jobs.read_corpus_table(spark, sample_dir), "doc_id", "text")
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(docs, 2048)
    ]
    actual = rows(jobs.packed_pieces(spark, sample_dir))
    assert sorted(row[:5] for row in actual) == sorted(expected)
    num_sequences = assert_gapless([(row[5], row[6], row[3]) for row in actual], 2048)
    assert num_sequences <= math.ceil(sum(piece[3] for piece in expected) / 2048) + 1


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, [])).count() == 0


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 to 8"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)
