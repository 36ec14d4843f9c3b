from __future__ import annotations

import random
import zlib
from statistics import mean

import pytest
from pyspark.sql import functions as F

from ordermill.llm.language import fit_languages, identify_languages
from ordermill.llm.queries import language_id
from ordermill.operators import frames
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus,
    read_sample_column,
    make_corpus_with_ids,
)

# Two synthetic languages. The word "kakakika" belongs to the second, although it uses the alphabet of the first.
TRAINING = [
    ("kaka kika kakaki kikaka " * 30, "ka"),
    ("lolo lulo kakakika olü " * 20, "lo"),
]
TRAINING += [("zzz", None), (None, "xx")]


@pytest.fixture(scope="module")
def training(spark):
    return spark.createDataFrame(TRAINING, "text string, lang string")


def predict_languages(spark, model, texts) -> dict:
    return {
        row.text: (row.lang_pred, row.score)
        for row in identify_languages(make_corpus(spark, texts), model).collect()
    }


def test_backs_off_from_whole_words_to_shorter_ngrams(spark, training):
    expected = {
        "KAKAKIKA!": "lo",
        "kakakikak": "ka",
        "lololulo": "lo",
        "xxlux": "lo",
        "xÜx": "lo",
        "xix": "ka",
    }
    predictions = predict_languages(spark, fit_languages(training), list(expected))
    assert {text: language for text, (language, _) in predictions.items()} == expected
    assert all(0.5 < score <= 1 for _, score in predictions.values())


def test_rare_word_scores_match_fully_broadcast_model(without_broadcasts):
    spark = without_broadcasts
    rows = [
        ("kaka kika " * 150_000 + "lolo", "ka"),
        ("lolo lulo " * 150_000 + "kakakika", "lo"),
    ]
    training_df = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    texts = [
        "kakakika",
        "kaka " * 50 + "kakakika " * 2000,
        "kika " * 500 + "kakakika",
        "lolo",
        *EDGE_CASE_TEXTS[:4],
        "zzz",
    ]
    conflicting_columns = dict.fromkeys(
        ["digest", "score", "row", "a.b"], F.create_map(F.lit(1), F.lit(2))
    )
    docs = make_corpus_with_ids(
        spark, [*enumerate(texts), *[(None, texts[0])] * 2]
    ).withColumns(conflicting_columns)
    predictions = identify_languages(docs, fit_languages(training_df)).collect()
    languages = {row.doc_id: row.lang_pred for row in predictions}
    assert [languages[doc_id] for doc_id in range(4)] == ["lo", "lo", "ka", "lo"]
    expected = identify_languages(
        docs, fit_languages(training_df, min_frequency=1 / 300_001)
    ).collect()
    assert sorted(map(repr, predictions)) == sorted(map(repr, expected))


def test_resolves_low_margin_predictions_without_materializing_texts(
    without_broadcasts, monkeypatch
):
    spark, rng = without_broadcasts, random.Random(1)
    # Two synthetic languages that share every frequent word and differ in one rare word each.
    shared_words = ["".join(rng.choices("aeiklou", k=8)) for _ in range(50)]
    rare_words = {"ka": "kakika", "lo": "lolulo"}
    rows = [
        (" ".join([*shared_words * 100, word]), language)
        for language, word in rare_words.items()
    ]
    training_df = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    languages = {
        " ".join([*rng.choices(shared_words, k=20_000), rare_words[language]]): language
        for language in [*rare_words] * 10
    }
    model = fit_languages(training_df, min_frequency=0.01)
    stored_bytes = []
    original_stored_in = frames._stored_in

    def store_and_record_size(folder, df):
        stored_df = original_stored_in(folder, df)
        stored_bytes.append(frames.estimated_bytes(stored_df))
        return stored_df

    monkeypatch.setattr(frames, "_stored_in", store_and_record_size)
    predictions = predict_languages(spark, model, list(languages))
    assert [predictions[text][0] for text in languages] == list(languages.values())
    # The rare word is twice as likely in its own language, and all other words cancel out.
    assert [score for _, score in predictions.values()] == pytest.approx(
        [1 / (1 + 0.5 ** (20_001**-0.5))] * 20
    )
    assert 0 < sum(stored_bytes) < sum(map(len, languages)) / 100


def test_texts_without_known_ngrams_are_undetermined_or_tied(spark, training):
    predictions = predict_languages(
        spark, fit_languages(training), [None, "", "12 !? ́", "日本語", "zzz"]
    )
    assert predictions == {
        **dict.fromkeys([None, "", "12 !? ́"], ("und", 0)),
        "日本語": ("ka", 0.5),
        "zzz": ("ka", 0.5),
    }


def test_model_trained_without_labels_predicts_undetermined(spark, training):
    assert predict_languages(
        spark, fit_languages(training.filter("lang IS NULL")), ["zzz"]
    ) == {"zzz": ("und", 0)}


def test_rejects_oversized_model(training):
    with pytest.raises(ValueError, match="min_frequency"):
        fit_languages(training, max_weights=10)


def test_accuracy_on_held_out_sample_documents(spark, data_root):
    languages = read_sample_column(data_root / "sf0.01", "lang")
    rows = language_id(spark, str(data_root / "sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in languages
    }
    assert (
        mean(row.lang_pred == languages[row.doc_id] for row in rows if row.held_out)
        > 0.99
    )
