"""Tests that the language classifier is accurate and calibrated on held-out texts."""

import math
from collections import defaultdict
from dataclasses import replace
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from opslake.llm import language_id
from opslake.llm.corpus import read_documents
from opslake.llm.jobs import document_languages
from opslake.llm.language_id import TrainingConfig, train_language_model, with_language
from tests.comparison import collect_rows
from tests.llm.samples import SYLLABLES, prose, create_texts_df


@pytest.fixture(scope="module")
def model(spark):
    labelled_rows = [
        (prose(seed, 40, lang), lang) for lang in SYLLABLES for seed in range(60)
    ]
    invalid_rows = [(None, "none"), ("12 34", "digits"), ("unlabelled", None)]
    duplicate_rows = [labelled_rows[0]] * 500
    training_df = spark.createDataFrame(
        labelled_rows + invalid_rows + duplicate_rows, "text string, lang string"
    )
    conflicting_columns_df = training_df.withColumns(
        {name: lit("x") for name in ("label", "place", "shard")}
    )
    return train_language_model(
        conflicting_columns_df,
        training=TrainingConfig(examples_per_language=40, l1=0.01),
    )


def test_counts_ngrams_per_text():
    rows, features, counts = language_id.count_ngrams(pa.array(["aA", "", "a\na"]))
    padded_texts = [" aa ", "  ", " a a "]
    for row, text in enumerate(padded_texts):
        ngrams = [text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)]
        assert sorted(counts[rows == row]) == sorted(map(ngrams.count, set(ngrams)))
    assert len(set(features[rows == 0]) & set(features[rows == 2])) == len(
        [" ", "a", " a", "a "]
    )


def test_sparse_model_classifies_unseen_texts(spark, model):
    assert model.languages == ("east", "north", "south")
    observed_feature_weights = model.weights[model.idf < model.idf.max()]
    assert (
        0 < np.count_nonzero(observed_feature_weights) < observed_feature_weights.size
    )
    cases = [
        (prose(900 + n, n, lang), lang) for lang in SYLLABLES for n in (3, 50, 90_000)
    ]
    predictions_df = with_language(
        create_texts_df(spark, [text for text, _ in cases]), model
    )
    actual = collect_rows(predictions_df, "lang_pred", "score")
    assert [lang for lang, _ in actual] == [lang for _, lang in cases]
    assert all(0.5 < score <= 1 for _, score in actual)


def test_prediction_uses_full_text(spark, model):
    text = prose(1, 300, "north") + prose(2, 30_000, "east")
    assert collect_rows(
        with_language(create_texts_df(spark, [text]), model), "lang_pred"
    ) == [("east",)]


def test_handles_texts_without_letters_and_tied_scores(spark, model):
    texts_df = create_texts_df(
        spark, [None, "", " 12, 3! 😀", "ж", "ж"], score="taken", other=7
    )
    zero_weight_model = replace(model, weights=np.zeros_like(model.weights))
    expected = [("und", 0.0, 7)] * 3 + [("east", pytest.approx(1 / 3), 7)] * 2
    assert (
        collect_rows(
            with_language(texts_df, zero_weight_model), "lang_pred", "score", "other"
        )
        == expected
    )
    assert with_language(texts_df.limit(0), model).collect() == []


def test_trains_with_zero_or_hundreds_of_labels(spark):
    alphabets = [
        [chr(0x4E00 + 4 * label + n) for n in range(4)] for label in range(300)
    ]
    texts_df = create_texts_df(
        spark, [" ".join(["".join(letters)] * 3) for letters in alphabets]
    )
    empty_model = train_language_model(texts_df.limit(0), label="doc_id")
    assert collect_rows(
        with_language(texts_df.limit(1), empty_model), "lang_pred", "score"
    ) == [("und", 0.0)]
    multilingual_model = train_language_model(texts_df, label="doc_id")
    assert multilingual_model.weights.size <= language_id.MODEL_WEIGHTS
    assert (
        with_language(texts_df, multilingual_model).filter("lang_pred = doc_id").count()
        == 300
    )


def test_ftrl_state_matches_published_update_rule():
    texts = ["abba", "cab c", "ab ab", "cc"]
    labels = [0, 1, 0, 1]
    config = TrainingConfig(l1=0.05)
    idf = np.linspace(1, 3, language_id.FEATURES, dtype=np.float32)
    z, n = defaultdict(float), defaultdict(float)
    for text, label in zip(texts, labels):
        _, features, counts = language_id.count_ngrams(pa.array([text]))
        tfidf = {
            feature: (1 + math.log(count)) * idf[feature]
            for feature, count in zip(features, counts)
        }
        x = {
            feature: value / math.hypot(*tfidf.values())
            for feature, value in tfidf.items()
        }
        w = {
            coord: -(z[coord] - math.copysign(config.l1, z[coord]))
            * (abs(z[coord]) > config.l1)
            / (
                (config.smoothing + math.sqrt(n[coord])) / config.learning_rate
                + config.l2
            )
            for coord in ((feature, lang) for feature in x for lang in (0, 1))
        }
        exp_logits = [
            math.exp(sum(x[feature] * w[feature, lang] for feature in x))
            for lang in (0, 1)
        ]
        for feature, lang in w:
            gradient = (exp_logits[lang] / sum(exp_logits) - (lang == label)) * x[
                feature
            ]
            prev_n, n[feature, lang] = n[feature, lang], n[feature, lang] + gradient**2
            sigma = (
                math.sqrt(n[feature, lang]) - math.sqrt(prev_n)
            ) / config.learning_rate
            z[feature, lang] += gradient - sigma * w[feature, lang]
    state = np.zeros((2, len(idf), 2), np.float32)
    language_id.update_ftrl_state(state, pa.array(texts), np.array(labels), idf, config)
    assert np.count_nonzero(state[1]) == len(n)
    for coord in n:
        assert state[:, *coord] == pytest.approx([z[coord], n[coord]], abs=1e-5)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3)) * 2
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language_id.fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_predicts_held_out_documents_without_label_leakage(spark, usual_data, tmp_path):
    documents_df = read_documents(spark, usual_data)
    true_labels = dict(collect_rows(documents_df, "doc_id", "lang"))
    held_out_ids = {
        doc_id for doc_id in true_labels if crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_label = when(col("doc_id").isin(held_out_ids), "leaked").otherwise(
        col("lang")
    )
    documents_df.withColumn("lang", masked_label).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = collect_rows(document_languages(spark, str(tmp_path)))
    assert len(predictions) == len(true_labels)
    assert {
        doc_id for doc_id, is_held_out, _, _ in predictions if is_held_out
    } == held_out_ids
    held_out_results = [
        (lang == true_labels[doc_id], score)
        for doc_id, is_held_out, lang, score in predictions
        if is_held_out
    ]
    accuracy, confidence = np.mean(held_out_results, axis=0)
    assert accuracy > 0.98 and abs(accuracy - confidence) < 0.03
