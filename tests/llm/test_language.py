"""Test language identification using held-out accuracy and hand-computed scores."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from inkmill.llm import jobs, language
from inkmill.llm.language import SMOOTHING_COUNT, LanguageModel
from tests.llm.support import (
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
    read_rows,
)
from tests.traffic import measure_shuffle_bytes


def test_identifies_language_of_held_out_documents(spark, corpus):
    rows = read_rows(corpus)

    result = jobs.identify_languages(spark, corpus).collect()

    predictions = {row.doc_id: row for row in result}
    assert len(result) == len(rows)
    for row in (row for row in rows if row["doc_id"] is not None):
        prediction = predictions[row["doc_id"]]
        assert prediction.held_out == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        assert (prediction.lang_pred == "und") != any(
            map(str.isalpha, row["text"] or "")
        )
        assert 0 <= prediction.score <= 1
    test_rows = [
        row for row in rows if row["lang"] and predictions[row["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in test_rows]
        )
        >= 0.98
    )


def test_scoring_backs_off_from_words_to_shorter_ngrams(frame):
    model = LanguageModel.fit(
        frame(
            [
                {"text": "ab ab AB, cd", "lang": "one"},
                {"text": "cd cd xy xy", "lang": "two"},
            ]
        ),
        max_order=2,
    )

    scores = model.score_words(pa.array(["ab", "cd", "qxyq", "qyq"]))

    def log_ratio(count):
        return math.log(count / SMOOTHING_COUNT)

    assert model.languages == ["one", "two"]
    assert scores == pytest.approx(
        np.array(
            [
                [log_ratio(3), 0],
                [log_ratio(1), log_ratio(2)],
                # The only known bigram in "qxyq" is "xy".
                [0, log_ratio(2)],
                # "qyq" has no known bigrams, so it backs off to unigrams: two padding spaces and "y".
                [2 * log_ratio(8) / 3, (2 * log_ratio(8) + log_ratio(2)) / 3],
            ]
        )
    )


def test_small_model_respects_max_entries_and_scores_full_text(frame):
    train_rows = [
        {"text": generate_text(seed, 400, lang), "lang": lang}
        for seed, lang in enumerate(SYLLABLES)
    ]
    model = LanguageModel.fit(frame(train_rows), max_entries=600)
    mostly_south = (
        generate_text(1, 3000, "north") + " " + generate_text(2, 20_000, "south")
    )

    predictions = model.predict(
        frame(documents([mostly_south, "sukasuka", "приприприпри"]))
    ).collect()

    assert 300 < len(model.features) <= 600
    assert [row.lang_pred for row in sorted(predictions)] == ["south", "south", "east"]


@pytest.mark.parametrize("max_entries", [0, 600])
def test_scores_are_independent_of_broadcast_size(frame, max_entries):
    train_df = frame(
        [*make_edge_case_documents()[:9], {"text": "vik malo", "lang": "east"}]
    )
    short_texts = [
        f"{generate_text(seed, 2)} {generate_text(seed, 2, 'south')} qsuq"
        for seed in range(60)
    ]
    docs_df = frame([*make_edge_case_documents(), *documents(short_texts, 1000)])
    full_model = LanguageModel.fit(train_df)

    result_df = LanguageModel.fit(train_df, max_entries=max_entries).predict(docs_df)

    rows = result_df.collect()
    expected = full_model.identify(pa.array([row.text or "" for row in rows]))
    assert (
        result_df.columns == full_model.predict(docs_df).columns
        and len(rows) == docs_df.count()
    )
    assert [row.lang_pred for row in rows] == expected["lang_pred"].to_pylist()
    assert [row.score for row in rows] == pytest.approx(expected["score"], abs=1e-12)


def test_rare_word_lookup_has_bounded_shuffle_bytes_per_word(spark, frame, monkeypatch):
    # Generate synthetic words from random letters.
    letters = np.random.default_rng(0).choice(list("abcdefgh"), (200, 300, 9))
    texts = [" ".join(map("".join, words)) for words in letters]
    rows = documents(texts[:100], lang="one") + documents(texts[100:], 100, lang="two")
    docs_df, actual = frame(rows), []
    model = LanguageModel.fit(docs_df.filter("doc_id % 3 > 0"), max_entries=30_000)
    monkeypatch.setattr(language, "GAINS_PER_SHARD", 30_000)

    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: actual.extend(
            model.predict(docs_df).select("doc_id", "lang_pred", "score").collect()
        ),
    )

    expected = LanguageModel.fit(docs_df.filter("doc_id % 3 > 0")).identify(
        pa.array(texts)
    )
    assert model.stored is not None and shuffle_bytes < 35 * 200 * 300
    assert [row.lang_pred for row in sorted(actual)] == expected[
        "lang_pred"
    ].to_pylist()
    assert [row.score for row in sorted(actual)] == pytest.approx(
        expected["score"], abs=1e-12
    )


def test_ties_resolve_to_first_language_and_untrained_model_returns_und(frame):
    texts = pa.array(["same"])
    tied = LanguageModel.fit(
        frame([{"text": "same", "lang": lang} for lang in "ba"])
    ).identify(texts)
    untrained = LanguageModel.fit(frame([{"text": "same"}, {"lang": "a"}])).identify(
        texts
    )

    assert (tied["lang_pred"].to_pylist(), tied["score"].tolist()) == (["a"], [0.5])
    assert (untrained["lang_pred"], untrained["score"].tolist()) == (["und"], [0])
