"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from inkmill.functions.arrays import (
    flatten_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    to_binary_array,
)
from inkmill.functions.arrow import ArrowColumn, OutputSchema
from inkmill.llm.text import Words, map_texts, sanitize_text
from inkmill.llm.vocabulary import read_vocabulary

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Limits for each worker's cache of tokenized words: about 100 MB.
CACHED_WORDS = 680_000
CACHED_WORD_LENGTH = 32

WORDS_PER_BATCH = 512


def tokenize_pieces(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    max_length: int,
    by_word: bool = False,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``max_length``.

    Returns ``doc_id``, a zero-based ``piece``, its ``start`` and ``length``, and its ``ids`` as
    bytes. Null text is treated as empty and yields only the end id. Duplicate rows produce
    duplicate pieces, and other columns are ignored.

    Set ``by_word`` if the tokenizer drops whitespace and has no token that spans it. Each distinct
    word is then tokenized once, which gives the same ids several times faster.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(read_vocabulary(vocabulary, tokenizer_dir))
    encoder = _Encoder(tokenizer_broadcast, sc.broadcast({}))
    texts_df = docs.select("doc_id", sanitize_text().alias("text"))
    output_schema = OutputSchema(
        texts_df, ["doc_id"], "piece INT, start BIGINT, length BIGINT, ids BINARY"
    )

    def tokenize_batch(batch: pa.Table) -> pa.Table:
        ids, counts = (encoder.by_word if by_word else encoder.by_text)(batch["text"])
        ids = np.insert(ids, lengths_to_offsets(counts)[1:], end_id)
        n_pieces = counts // max_length + 1
        doc_indices = lengths_to_parent_indices(n_pieces)
        piece_indices = concat_ranges(0, n_pieces)
        lengths = np.minimum(
            counts[doc_indices] + 1 - piece_indices * max_length, max_length
        )
        return output_schema.table(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices,
                "start": piece_indices * max_length,
                "length": lengths,
                "ids": to_binary_array(ids, lengths),
            }
        )

    return map_texts(texts_df, tokenize_batch, output_schema)


@dataclass(frozen=True)
class _Encoder:
    """Encodes texts into concatenated token ids and a token count per text.

    ``known_words`` is a cache that starts as an empty dictionary. A worker reuses its copy of a
    broadcast variable across tasks, so all of its tasks share the cached entries.
    """

    definition: Broadcast
    known_words: Broadcast

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def by_text(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self.tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])

    def by_word(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        cache = self.known_words.value
        distinct = words.distinct.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(cache.get, distinct), object, len(distinct))
        cache_misses = np.flatnonzero(np.equal(encoded, None))
        for start in range(0, len(cache_misses), WORDS_PER_BATCH):
            indices = cache_misses[start : start + WORDS_PER_BATCH]
            encoded[indices] = self._encode_words(distinct[indices].tolist())
        to_cache = cache_misses[: max(CACHED_WORDS - len(cache), 0)]
        cache.update(
            entry
            for entry in zip(distinct[to_cache], encoded[to_cache])
            if len(entry[0]) <= CACHED_WORD_LENGTH
        )

        id_bytes, n_bytes = flatten_binary_array(
            pa.array(encoded, pa.large_binary()).take(words.codes)
        )
        text_offsets = lengths_to_offsets(n_bytes)[lengths_to_offsets(words.counts)]
        return id_bytes.view(ID_TYPE), np.diff(text_offsets) // ID_TYPE.itemsize

    def _encode_words(self, words: list[str]) -> np.ndarray:
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_binary_array(np.array(encoding.ids, ID_TYPE), counts).to_numpy(
            zero_copy_only=False
        )
