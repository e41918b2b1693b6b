"""Tests for BWT merging and substring deduplication against brute-force implementations."""

import hashlib
import itertools
import math
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from inkmill.functions.arrays import lengths_to_offsets
from inkmill.llm import jobs
from inkmill.llm.bwt import Transforms
from inkmill.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import documents, replace_random_words, generate_text, read_rows


def expected_removals(rows, window):
    """Yield the expected (doc_id, byte count, removed spans, kept bytes) for each row."""
    texts = [(row.get("text") or "").encode() for row in rows]
    doc_ids = [math.inf if row["doc_id"] is None else row["doc_id"] for row in rows]
    min_id_by_window = {}
    for doc_id, text in sorted(zip(doc_ids, texts)):
        for start in range(len(text) - window + 1):
            min_id_by_window.setdefault(text[start : start + window], doc_id)
    for row, doc_id, text in zip(rows, doc_ids, texts):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if min_id_by_window[text[start : start + window]] < doc_id:
                removed_mask[start : start + window] = True
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        kept_bytes = bytes(itertools.compress(text, ~removed_mask))
        yield row["doc_id"], len(text), tuple(map(tuple, spans.tolist())), kept_bytes


def collect_removals(docs, window, shard_bytes):
    rows = remove_duplicate_substrings(docs, window, shard_bytes).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), row.kept)
        for row in rows
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text("ab", min_size=1, max_size=24), min_size=1, max_size=3),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 12),
    st.integers(1, 5),
)
def test_bwt_merge_sorts_suffixes_and_computes_lcp(shards, depth, stride):
    passages = [passage for shard in shards for passage in shard]
    lengths = np.array([len(passage) for passage in passages])
    text = np.frombuffer("".join(passages).encode(), np.uint8)
    transforms = Transforms.build(
        text, lengths_to_offsets(lengths)[:-1], lengths, np.array([*map(len, shards)])
    )

    interleave, lcp = transforms.merge(depth, stride)

    suffixes = [
        passage[start:][:depth] for passage in passages for start in range(len(passage))
    ]
    suffix_by_row = dict(
        zip(transforms.rows_in_text_order().tolist(), suffixes, strict=True)
    )
    merged = [suffix_by_row.get(row, "") for row in interleave.tolist()]
    assert merged == sorted(suffixes + [""] * len(passages))
    for pair, length in zip(itertools.pairwise(merged), lcp[1:]):
        if min(map(len, pair)) == depth:
            assert len(commonprefix(pair)) - stride < length <= len(commonprefix(pair))
            assert (length == depth) == (pair[0] == pair[1])


def test_repeated_passages_job_matches_brute_force(spark, corpus):
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in expected_removals(
            read_rows(corpus), 50
        )
    )

    assert (
        Counter(map(tuple, jobs.repeated_passages(spark, corpus).collect())) == expected
    )


@pytest.mark.parametrize("shard_bytes", [8_000, 60_000])
def test_deduplicates_passages_with_skewed_frequencies(frame, shard_bytes):
    line = generate_text(1, 12)
    passage = generate_text(2, 60, "east")
    original = generate_text(3, 1500)
    texts = [
        f"{generate_text(seed, 9)} {line} {generate_text(-seed, 9, 'south')}"
        for seed in range(10, 400)
    ]
    texts += [generate_text(seed, 5) + passage for seed in range(400, 500)]
    texts += [
        original,
        replace_random_words(original, 1, 30),
        replace_random_words(original, 2, 5),
        "a" * 9000,
        "a" * 60,
        line,
    ]
    random.Random(0).shuffle(texts)
    rows = documents(texts)

    assert collect_removals(frame(rows), 50, shard_bytes) == Counter(
        expected_removals(rows, 50)
    )


@pytest.mark.parametrize("window", [1, 9])
def test_handles_overlaps_and_document_boundaries_with_small_alphabet(frame, window):
    rng = random.Random(window)
    rows = documents(
        "".join(rng.choices("ab\x00é", [8, 8, 1, 1], k=rng.randrange(40)))
        for _ in range(150)
    )

    assert collect_removals(frame(rows), window, 1000) == Counter(
        expected_removals(rows, window)
    )


def test_preserves_row_count_when_duplicate_rows_exceed_shard_size(frame):
    text = generate_text(1, 40)
    rows = (
        documents([text[:80], text, f"{text}!"]) + documents([text], first_id=1) * 200
    )

    assert collect_removals(frame(rows), 50, 4000) == Counter(
        expected_removals(rows, 50)
    )


def test_three_passes_reuse_one_corpus_shuffle(frame):
    result = remove_duplicate_substrings(frame(documents([generate_text(1, 50)] * 2)))

    result.collect()

    assert (
        result._jdf.queryExecution().executedPlan().toString().count("ReusedExchange")
        == 2
    )


def test_removal_requires_full_window_match_in_earlier_document(frame):
    text = "".join(random.Random(0).choices("abcdefgh", k=100))
    rows = documents([text + text, f"<{text[:49]}>", f"<{text[50:]}>"])

    spans = {
        doc_id: removed
        for doc_id, _, removed, _ in collect_removals(frame(rows), 50, 1000)
    }

    assert spans == {0: (), 1: (), 2: ((1, 51),)}
