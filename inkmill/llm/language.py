"""Word-based language identification with backoff to successively shorter character n-grams.

Follows Jauhiainen, Lindén and Jauhiainen (2016). A word seen in any language is scored by its log
relative frequency in each language, with a penalty where it is unseen. An out-of-vocabulary word
gets the mean score of its longest known n-grams, which are scored the same way.

The model contains every word and n-gram in the training data. The most frequent are broadcast with
their entries for all languages. The rest stay in a stored table that is sharded by hash.
Each *block* of texts sends one lookup request per shard for its missing features and is scored from
the responses. Scoring shuffles no text, and each rare word is looked up once per block, by hash.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkmill.functions.arrays import (
    GOLDEN_RATIO,
    flatten_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
    to_list_array,
)
from inkmill.functions.arrow import (
    OutputSchema,
    as_array,
    map_tables,
    iter_slices,
    split_by,
    to_matrix,
)
from inkmill.functions.compression import (
    compress_buffer,
    decompress_buffer,
    pack_deltas,
    unpack_deltas,
)
from inkmill.llm.rows import unwrap_rows, wrap_rows
from inkmill.llm.text import (
    Words,
    annotate,
    hash_strings,
    map_texts,
    iter_text_slices,
    sanitize_text,
)
from inkmill.sources.workspace import Workspace

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE"

# Sentinel order for whole-word features; an n-gram's order is its length.
WORD = 0

# A word is a run of letters and combining marks. Newlines also match, to delimit joined tokens.
WORD_OR_NEWLINE_PATTERN = r"\p{L}[\p{L}\p{M}]*|\n"

# Pseudocount for a feature unseen in a language, relative to the largest language's total.
SMOOTHING_COUNT = 0.25

# Counting uses larger slices than scoring because each slice emits all of its distinct words.
COUNT_SLICE_BYTES = 16 << 20

# Counts are quantized in steps of 1/8 on a log2 scale when selecting entries to broadcast.
LEVELS_PER_DOUBLING = 8
BUCKETS_PER_LEVEL = 64

# Approximate number of gain values that each shard of the stored table holds and returns.
GAINS_PER_SHARD = 1 << 21

# Per text: key, word count, rare word count and summed gains of the common words. Per block: the
# rare word dictionary, each occurrence's dictionary index, and the number of features to look up.
_BLOCK_SCHEMA = (
    "keys ARRAY<BINARY>, n_words ARRAY<BIGINT>, n_rare ARRAY<BIGINT>, gains ARRAY<DOUBLE>, "
    "words BINARY, codes BINARY, n_lacking BIGINT"
)


@dataclass(frozen=True)
class LanguageModel:
    """Hashed word and n-gram entries for all languages, sorted by ``features``.

    An entry's ``gain`` is its log relative frequency minus the score of an unseen feature.
    ``stored`` contains each ``feature`` that is not in memory with its per-language ``gains``, or
    is None if the whole model is in memory. It contains only words unless ``stores_ngrams`` is set.
    """

    languages: list[str]
    max_order: int
    features: np.ndarray
    language_nos: np.ndarray
    gains: np.ndarray
    stored: DataFrame | None = None
    stores_ngrams: bool = False

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_order: int = 4,
        max_entries: int = 1_000_000,
        work_dir: str | None = None,
    ) -> "LanguageModel":
        """Train on all rows with non-null ``text`` and ``lang``, including duplicates.

        ``max_entries`` limits the entries held in memory and broadcast; it does not affect results.
        """
        workspace = Workspace.fresh(docs.sparkSession, "language-model", work_dir)
        labelled = docs.select(
            F.col("lang").cast("string"), sanitize_text().alias("text")
        ).dropna()
        words = (
            _count_words(labelled).groupBy("lang", "text").agg(F.sum("n").alias("n"))
        )
        counts = workspace.write(
            "counts",
            _count_features(words, max_order)
            .groupBy("lang", "order", "feature")
            .agg(F.sum("n").alias("n")),
        )
        languages, gains_df = _compute_feature_gains(counts)
        gains_df = workspace.write("gains", gains_df)
        word_cutoff, ngram_cutoff = _find_bucket_cutoffs(gains_df, max_entries)
        is_common = F.col("lot") > F.when(F.col("is_word"), word_cutoff).otherwise(
            ngram_cutoff
        )
        entries = (
            gains_df.filter(is_common)
            .select("feature", F.posexplode("gains").alias("place", "gain"))
            .filter("gain > 0")
            .toArrow()
            .sort_by("feature")
        )
        fits_in_memory = max(word_cutoff, ngram_cutoff) < 0
        stored = (
            None
            if fits_in_memory
            else gains_df.filter(~is_common).select("feature", "gains")
        )
        arrays = (column.to_numpy() for column in entries.columns)
        return cls(languages, max_order, *arrays, stored, ngram_cutoff >= 0)

    def predict(self, docs: DataFrame, work_dir: str | None = None) -> DataFrame:
        """Add ``lang_pred`` and a ``score`` between 0 and 1, based only on each row's full ``text``.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        is empty. Ties resolve to the first language by name. Existing columns with the output names
        are overwritten. All rows are preserved, including duplicates.
        """
        shared = docs.sparkSession.sparkContext.broadcast(
            vars(replace(self, stored=None))
        )
        if self.stored is not None:
            return self._predict_by_join(docs, shared, work_dir)
        return annotate(
            docs,
            lambda texts: LanguageModel(**shared.value).identify(texts),
            PREDICTION_SCHEMA,
        )

    def identify(self, texts: pa.Array) -> dict[str, object]:
        """Return the ``predict`` columns for an array of texts. Requires a fully in-memory model.

        The score is a softmax over mean word scores scaled by the square root of the word count.
        """
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words, codes, text_indices = _index_word_occurrences(texts)
        totals = _sum_scores_by_text(
            self.score_words(words), codes, text_indices, len(texts)
        )
        return _build_predictions(
            self.languages, totals, np.bincount(text_indices, minlength=len(texts))
        )

    def score_words(self, words: pa.Array) -> np.ndarray:
        """Return a row of per-language gains for each lowercase word; zeros if no feature matches."""
        if self.stored is not None:
            raise ValueError(
                "a part of the model is stored; use predict, or raise max_entries"
            )
        return _compute_word_scores(words, self)

    def _predict_by_join(
        self, docs: DataFrame, shared: Broadcast, work_dir: str | None
    ) -> DataFrame:
        """Score common words map-side, then add rare word scores from per-block lookups."""
        workspace = Workspace.fresh(docs.sparkSession, "languages", work_dir)
        join_key = F.unhex(F.sha2(sanitize_text(), 256)).alias("key")
        texts = docs.select(join_key, sanitize_text().alias("text"))
        block_schema = OutputSchema(texts, [], _BLOCK_SCHEMA)
        prediction_schema = OutputSchema(texts, ["key"], PREDICTION_SCHEMA)

        def build_block(rows: pa.Table) -> pa.Table:
            return block_schema.table(LanguageModel(**shared.value)._begin_block(rows))

        def predict_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            return prediction_schema.table(
                LanguageModel(**shared.value)._finish_block(block, responses)
            )

        blocks = workspace.write(
            "blocks",
            map_texts(texts, build_block, block_schema).withColumn(
                "block", F.monotonically_increasing_id()
            ),
        )
        cogrouped = blocks.groupBy("block").cogroup(
            self._answers(blocks, shared).groupBy("block")
        )
        predictions = cogrouped.applyInArrow(
            predict_block, prediction_schema.schema
        ).dropDuplicates(["key"])
        joined = wrap_rows(docs, join_key).join(
            workspace.write("verdicts", predictions), "key", "left"
        )
        return unwrap_rows(
            joined, **{name: F.col(name) for name in prediction_schema.added}
        )

    def _begin_block(self, rows: pa.Table) -> dict[str, object]:
        """Build a single ``_BLOCK_SCHEMA`` row from a batch of ``key`` and ``text`` rows."""
        words, codes, text_indices = _index_word_occurrences(rows["text"])
        scores, n_known = self._look_up(
            hash_strings(words), np.arange(len(words)), len(words)
        )
        is_rare, n_texts = n_known == 0, rows.num_rows
        rare_words = words.filter(is_rare)
        is_rare_occurrence = is_rare[codes]
        return {
            "keys": to_list_array(as_array(rows["key"]), [n_texts]),
            "n_words": [np.bincount(text_indices, minlength=n_texts)],
            "n_rare": [
                np.bincount(text_indices[is_rare_occurrence], minlength=n_texts)
            ],
            "gains": [
                _sum_scores_by_text(scores, codes, text_indices, n_texts)
                .ravel()
                .astype(float)
            ],
            "words": [
                compress_buffer(
                    "".join(
                        f"{word}\n" for word in _to_numpy_strings(rare_words)
                    ).encode()
                )
            ],
            "codes": [
                pack_deltas(lengths_to_offsets(is_rare)[codes[is_rare_occurrence]])
            ],
            "n_lacking": [len(self._lacking(rare_words))],
        }

    def _lacking(self, rare_words: pa.Array) -> np.ndarray:
        """Return the sorted, distinct features that are not in memory but may affect the scores."""
        missing = [hash_strings(rare_words).view(np.int64)]
        searchsorted = self.features.searchsorted
        for order in range(self.max_order, WORD, -1) if self.stores_ngrams else ():
            features, word_indices = _hash_ngrams(rare_words, order)
            features = features.view(np.int64)
            is_known = searchsorted(features) < searchsorted(features, "right")
            missing.append(features[~is_known])
            rare_words = rare_words.filter(
                np.bincount(word_indices, is_known, len(rare_words)) == 0
            )
        features = np.sort(np.concatenate(missing))
        return features[find_runs(features)[0]]

    def _answers(self, blocks: DataFrame, shared: Broadcast) -> DataFrame:
        """Look up the missing features' ``gains`` per ``block`` and ``shard``; zeros if not found."""
        n_languages = len(self.languages)
        n_requested = blocks.agg(F.sum("n_lacking")).first()[0] or 0
        n_shards = math.ceil(
            n_languages * (self.stored.count() + n_requested) / GAINS_PER_SHARD
        )
        request_schema = OutputSchema(
            blocks, ["block"], "shard BIGINT, features ARRAY<BIGINT>"
        )
        response_schema = OutputSchema(
            blocks, ["block"], "shard BIGINT, gains ARRAY<DOUBLE>"
        )

        def build_requests(rows: pa.Table) -> Iterator[pa.Table]:
            for block in iter_slices(rows, 1):
                features = LanguageModel(**shared.value)._lacking(
                    _decode_rare_words(block)
                )
                starts, counts = find_runs(shards := (features >> 32) * n_shards >> 32)
                yield request_schema.summarize(
                    block,
                    {
                        "shard": shards[starts],
                        "features": to_list_array(features, counts),
                    },
                )

        def look_up_gains(requests: pa.Table, entries: pa.Table) -> pa.Table:
            if not requests.num_rows:
                return response_schema.arrow_schema.empty_table()
            features, counts = flatten_list_array(requests["features"])
            gain_matrix = np.zeros((entries.num_rows + 1, n_languages))
            if entries.num_rows:
                gain_matrix[:-1] = to_matrix(entries["gains"])
            entry_indices = (
                pc.index_in(features, as_array(entries["feature"]))
                .fill_null(-1)
                .to_numpy()
            )
            gains = to_list_array(
                gain_matrix[entry_indices].ravel(), counts * n_languages
            )
            return response_schema.extend(
                requests, {"shard": requests["shard"], "gains": gains}
            )

        requests = map_tables(
            blocks.select("block", "words"), build_requests, request_schema
        ).groupBy("shard")
        shard = F.shiftright(F.shiftright("feature", 32) * n_shards, 32)
        entries = self.stored.withColumn("shard", shard).groupBy("shard")
        return requests.cogroup(entries).applyInArrow(
            look_up_gains, response_schema.schema
        )

    def _finish_block(self, block: pa.Table, responses: pa.Table) -> dict[str, object]:
        """Return the ``key`` and prediction for each text in a block."""
        words = _decode_rare_words(block)
        n_languages = len(self.languages)
        # Shards are hash ranges, so sorting by shard aligns the responses with the sorted features.
        gains = (
            pc.list_flatten(responses.sort_by("shard")["gains"])
            .to_numpy()
            .reshape(-1, n_languages)
        )
        feature_indices, language_indices = np.nonzero(gains)
        fetched_model = replace(
            self,
            features=self._lacking(words)[feature_indices],
            language_nos=language_indices,
            gains=gains[feature_indices, language_indices],
        )
        n_words, n_rare, common_totals = (
            flatten_list_array(block[name])[0]
            for name in ("n_words", "n_rare", "gains")
        )
        rare_totals = _sum_scores_by_text(
            _compute_word_scores(words, self, fetched_model),
            unpack_deltas(block["codes"][0]),
            lengths_to_parent_indices(n_rare),
            len(n_rare),
        )
        predictions = _build_predictions(
            self.languages,
            common_totals.reshape(-1, n_languages) + rare_totals,
            n_words,
        )
        return {"key": block["keys"][0].values, **predictions}

    def _look_up(
        self, features: np.ndarray, word_indices: np.ndarray, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's summed feature gains by language and its count of known features."""
        encoded = pa.array(features.view(np.int64)).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy()
        starts = self.features.searchsorted(distinct)[codes]
        n_entries = self.features.searchsorted(distinct, "right")[codes] - starts
        entry_indices = concat_ranges(starts, n_entries)
        n_languages = len(self.languages)
        flat_indices = (
            word_indices.repeat(n_entries) * n_languages
            + self.language_nos[entry_indices]
        )
        sums = np.bincount(
            flat_indices, self.gains[entry_indices], n_words * n_languages
        ).astype(float)
        return sums.reshape(n_words, n_languages), np.bincount(
            word_indices, n_entries > 0, n_words
        )


def _compute_word_scores(words: pa.Array, *submodels: LanguageModel) -> np.ndarray:
    """Compute ``score_words`` across submodels, which must have disjoint features."""

    def look_up(
        features: np.ndarray, word_indices: np.ndarray, n_words: int
    ) -> Iterator[np.ndarray]:
        return map(
            sum,
            zip(
                *[
                    model._look_up(features, word_indices, n_words)
                    for model in submodels
                ]
            ),
        )

    scores, n_known = look_up(hash_strings(words), np.arange(len(words)), len(words))
    oov_indices = np.flatnonzero(n_known == 0)
    for order in range(submodels[0].max_order, WORD, -1):
        sums, n_known = look_up(
            *_hash_ngrams(words.take(oov_indices), order), len(oov_indices)
        )
        scores[oov_indices] = sums / np.maximum(n_known, 1)[:, None]
        oov_indices = oov_indices[n_known == 0]
    return scores


def _decode_rare_words(block: pa.Table) -> pa.Array:
    return pa.array(
        decompress_buffer(block["words"][0]).tobytes().decode().split("\n")[:-1],
        pa.string(),
    )


def _index_word_occurrences(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, plus the dictionary index and text index of each occurrence."""
    tokens = Words.of(texts)
    words, token_indices = _extract_words(tokens.distinct)
    words_per_token = np.bincount(token_indices, minlength=len(tokens.distinct))
    lengths = words_per_token[tokens.codes]
    codes = words.indices.to_numpy()[
        concat_ranges(lengths_to_offsets(words_per_token)[tokens.codes], lengths)
    ]
    return (
        words.dictionary,
        codes,
        lengths_to_parent_indices(tokens.counts).repeat(lengths),
    )


def _sum_scores_by_text(
    scores: np.ndarray, codes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(text_indices, gains[codes], n_texts) for gains in scores.T]
    )


def _build_predictions(
    languages: list[str], totals: np.ndarray, n_words: np.ndarray
) -> dict[str, object]:
    exp_scores = np.exp(
        (totals.T - totals.max(axis=1)) / np.sqrt(np.maximum(n_words, 1))
    )
    predicted_indices = np.where(n_words > 0, totals.argmax(axis=1), len(languages))
    return {
        "lang_pred": pa.array([*languages, UNDETERMINED]).take(predicted_indices),
        "score": (n_words > 0) / exp_scores.sum(axis=0),
    }


def _extract_words(tokens: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Extract lowercase words from whitespace-free tokens, along with each word's token index."""
    matches = pa.array(
        regex.findall(
            WORD_OR_NEWLINE_PATTERN, "\n".join(_to_numpy_strings(tokens)).lower()
        ),
        pa.string(),
    )
    is_newline = pc.equal(matches, "\n").to_numpy(zero_copy_only=False)
    return (
        matches.filter(~is_newline).dictionary_encode(),
        np.cumsum(is_newline)[~is_newline],
    )


def _hash_ngrams(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of words padded with a space on each side, and their word indices."""
    code_points = np.frombuffer(
        f" {'  '.join(_to_numpy_strings(words))} ".encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(words).to_numpy() + 2
    counts = np.maximum(lengths - order + 1, 0)
    starts = concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
    hashes = np.full(len(starts), order, np.uint64)
    for offset in range(order):
        hashes = hashes * GOLDEN_RATIO + code_points[starts + offset]
    return mix64(hashes), lengths_to_parent_indices(counts)


def _to_numpy_strings(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _count_words(labelled: DataFrame) -> DataFrame:
    output_schema = OutputSchema(labelled, ["lang"], "text STRING, n BIGINT")

    def count_batch(batch: pa.Table) -> Iterator[pa.Table]:
        for _, rows in split_by(batch, ["lang"]):
            for text_slice in iter_text_slices(rows["text"], COUNT_SLICE_BYTES):
                tokens = Words.of(rows["text"][text_slice])
                words, token_indices = _extract_words(tokens.distinct)
                token_counts = np.bincount(tokens.codes)[token_indices]
                counts = np.bincount(words.indices.to_numpy(), token_counts).astype(
                    np.int64
                )
                yield output_schema.summarize(
                    rows, {"text": words.dictionary, "n": counts}
                )

    return map_tables(labelled, count_batch, output_schema)


def _count_features(words: DataFrame, max_order: int) -> DataFrame:
    """Convert word counts to hashed word counts and partially aggregated n-gram counts."""
    output_schema = OutputSchema(words, ["lang"], "order INT, feature BIGINT, n BIGINT")

    def count_batch(batch: pa.Table) -> Iterator[pa.Table]:
        for _, rows in split_by(batch, ["lang"]):
            texts = rows["text"].combine_chunks()
            counts = rows["n"].to_numpy()
            for order in range(max_order + 1):
                features, word_indices = (
                    _hash_ngrams(texts, order) if order else (hash_strings(texts), ...)
                )
                encoded = pa.array(features.view(np.int64)).dictionary_encode()
                yield output_schema.summarize(
                    rows,
                    {
                        "order": np.full(len(encoded.dictionary), order),
                        "feature": encoded.dictionary,
                        "n": np.bincount(
                            encoded.indices.to_numpy(), counts[word_indices]
                        ).astype(np.int64),
                    },
                )

    return map_tables(words, count_batch, output_schema, min_bytes=4 << 20)


def _compute_feature_gains(counts: DataFrame) -> tuple[list[str], DataFrame]:
    """Return the sorted languages and each ``feature`` with its ``gains`` and bucket (``lot``).

    Counts are scaled to the size of the largest language. More frequent features get higher
    buckets, and features with similar counts are spread across buckets by hash.
    """
    totals = counts.groupBy("lang", "order").agg(F.sum("n").alias("total"))
    languages = sorted(row.lang for row in totals.select("lang").distinct().collect())
    totals = totals.withColumn(
        "largest", F.max("total").over(Window.partitionBy("order"))
    )
    gain = F.log(F.expr("n / total * largest") / SMOOTHING_COUNT)
    gains = [
        F.sum(F.when(F.col("lang") == name, gain).otherwise(0)) for name in languages
    ]
    frequency_level = F.floor(LEVELS_PER_DOUBLING * F.log2(F.sum("n")))
    return languages, counts.join(F.broadcast(totals), ["lang", "order"]).groupBy(
        "feature"
    ).agg(
        F.array(*gains).cast("array<double>").alias("gains"),
        F.count("*").alias("size"),
        (F.max("order") == WORD).alias("is_word"),
        (
            frequency_level * BUCKETS_PER_LEVEL + F.pmod("feature", BUCKETS_PER_LEVEL)
        ).alias("lot"),
    )


def _find_bucket_cutoffs(gains_df: DataFrame, max_entries: int) -> tuple[int, int]:
    """Return the highest word and n-gram buckets that do not fit in ``max_entries``; -1 if all fit.

    Each out-of-vocabulary word needs several n-grams, so n-grams get priority on half the budget.
    """
    bucket_sizes = sorted(
        gains_df.groupBy("lot", "is_word").sum("size").collect(), reverse=True
    )

    def find_cutoff(for_words: bool, budget: int) -> tuple[int, int]:
        """Return the first bucket to exceed ``budget`` (or -1) and the entry count above it."""
        n_entries = 0
        for bucket, _, size in (
            row for row in bucket_sizes if row.is_word == for_words
        ):
            if n_entries + size > budget:
                return bucket, n_entries
            n_entries += size
        return -1, n_entries

    n_word_entries = sum(size for _, is_word, size in bucket_sizes if is_word)
    ngram_cutoff, n_ngram_entries = find_cutoff(
        False, max(max_entries // 2, max_entries - n_word_entries)
    )
    return find_cutoff(True, max_entries - n_ngram_entries)[0], ngram_cutoff
