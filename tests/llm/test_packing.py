"""Tests that token pieces match the reference tokenizer and sequence packing is near-optimal."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from inkmill.llm import jobs, patterns, recipe
from inkmill.llm.packing import assemble, pack
from inkmill.llm.tokens import ID_TYPE, tokenize_pieces
from inkmill.llm.vocabulary import read_vocabulary
from tests.llm.support import documents, needs_tokenizers, generate_text, read_rows


def sequence_lengths(packed_pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**9]), min_size=1, max_size=40))
def test_packing_plan_uses_each_piece_once_within_capacity(counts):
    plan = patterns.plan_packing(np.array([0, *counts]))
    used_counts = Counter()

    for pattern, repeats in plan:
        assert repeats > 0 and sum(length * n for length, n in pattern) <= len(counts)
        for length, n in pattern:
            used_counts[length] += n * repeats
    assert used_counts == Counter(dict(enumerate(counts, 1)))


def test_least_squares_finds_the_exact_fit_that_best_fit_misses():
    # Best fit pairs the length-4 pieces and needs 234 sequences; 200 of 4 + 3 + 3 need no padding.
    histogram = np.bincount([4] * 200 + [3] * 400, minlength=11)

    assert patterns.plan_packing(histogram) == [(((4, 1), (3, 2)), 200)]
    assert sum(repeats for _, repeats in patterns.best_fit_decreasing(histogram)) == 234


def test_patterns_cover_most_tokens_in_large_corpus():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 200_000).astype(int) % 4096 + 1
    histogram = np.bincount(lengths, minlength=4097)
    candidates = patterns.enumerate_patterns(histogram)

    _, residual_histogram = patterns.round_repeats(
        candidates, patterns.fit_repeats(candidates, histogram), histogram
    )

    assert residual_histogram @ np.arange(4097) < 0.05 * lengths.sum()
    assert (
        sum(n for _, n in patterns.plan_packing(histogram))
        < 1.001 * lengths.sum() / 4096
    )


@needs_tokenizers
def test_packed_pieces_job_matches_reference_tokenizer_and_is_near_optimal(
    spark, corpus
):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(recipe.VOCABULARY_FILE))
    expected = Counter()
    for row in read_rows(corpus):
        token_ids = [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            1,
        ]
        for piece_index, start in enumerate(range(0, len(token_ids), 4096)):
            chunk = np.array(token_ids[start : start + 4096], ID_TYPE)
            expected[
                row["doc_id"], piece_index, start, len(chunk), zlib.crc32(chunk)
            ] += 1

    packed_pieces = jobs.packed_pieces(spark, corpus).collect()

    assert Counter(tuple(piece[:5]) for piece in packed_pieces) == expected
    lengths = sequence_lengths(packed_pieces)
    assert max(lengths) <= 4096
    assert len(lengths) <= math.ceil(sum(lengths) / 4096) + 1


@needs_tokenizers
def test_packed_per_word_tokens_match_whole_text_tokenization(frame):
    docs = frame(
        documents(
            [
                "It's  Ünḯ ́x y\x1cz ΟΔΟΣ a<|endoftext|>b 12'll",
                " ",
                None,
                "a " * 15,
                "a " * 16,
                generate_text(1, 200, "east"),
            ]
        )
    )
    whole_text_df, per_word_df = (
        tokenize_pieces(docs, recipe.VOCABULARY_FILE, 1, 16, by_word)
        for by_word in (False, True)
    )
    packed_df = pack(per_word_df, 16)

    sequences = {row.sequence_id: row.ids for row in assemble(packed_df).collect()}

    recovered = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    assert sorted(recovered) == sorted(map(tuple, whole_text_df.collect()))


def test_pack_handles_duplicate_rows_and_column_name_collisions(spark):
    pieces_df = spark.createDataFrame(
        [(3, "x", "y")] * 7, "length INT, offset STRING, hash STRING"
    )

    packed_pieces = pack(pieces_df, 10).collect()

    assert sorted(sequence_lengths(packed_pieces)) == [3, 9, 9]
    assert {row.hash for row in packed_pieces} == {"y"}


def test_pack_rejects_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack(spark.createDataFrame([(None,), (0,), (11,), (5,)], "length INT"), 10)
