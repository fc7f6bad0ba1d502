"""Tests for text statistics, robust covariance estimation and document quality filtering."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from opslake.llm.jobs import document_quality
from opslake.llm.quality import (
    EQUAL_WEIGHT_COUNT,
    evaluate_quality,
    compute_text_statistics,
)
from opslake.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_estimates,
    squared_mahalanobis_distance,
)
from tests.comparison import assert_rows, collect_rows
from tests.datasets import create_df
from tests.llm.samples import EDGE_CASE_TEXTS, prose, create_texts_df

DOCUMENTS_SCHEMA = "doc_id string, text string, lang string, source string"


def reference_quality_counts(text):
    word_pattern = re.compile(r"[^ \t\n\v\f\r]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeat_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def test_text_statistics_match_reference(spark):
    rng = Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "A ", "b\n", "#😀\t"], k=n)) for n in range(80)
    ]
    texts += [None, *EDGE_CASE_TEXTS, "a a a a a", "a a a a a a", "x\n \n \nx\nx\r\nx"]
    texts.append(prose(1, 60_000) * 2)
    stats_df = compute_text_statistics(create_texts_df(spark, texts), "text", "doc_id")
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert collect_rows(stats_df, *columns) == [
        reference_quality_counts(text or "") for text in texts
    ]


@pytest.mark.parametrize(
    "level, degrees, value", [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.975, 7, 16.013)]
)
def test_chi_square_quantiles_match_tabulated_values(level, degrees, value):
    assert chi_square_quantile(level, degrees) == pytest.approx(value, abs=1e-3)


def test_estimates_are_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[4, 1.8, 0], [1.8, 1, 0], [0, 0, 1]])
    inliers = rng.multivariate_normal([5, -2, 0], covariance, 4000)
    # Each coordinate is in its typical range, so only the correlation identifies these outliers.
    outliers = rng.normal([8, -4, 0], 0.2, (1000, 3))
    cohorts = {
        "clean": inliers,
        "tainted": np.vstack((inliers, outliers)),
        "flat": np.ones((50, 3)),
    }
    rows = [
        (name, vector)
        for name, vectors in cohorts.items()
        for vector in vectors.tolist()
    ]
    vectors_df = spark.createDataFrame(
        rows, "cohort string, vector array<double>"
    ).cache()
    estimates_df = fit_robust_estimates(vectors_df, floors=[0.02] * 3)
    estimates_by_cohort = {
        name: estimate for name, *estimate in collect_rows(estimates_df)
    }
    for name in ("clean", "tainted"):
        center, precision, log_determinant = estimates_by_cohort[name]
        estimated_covariance = np.linalg.inv(np.reshape(precision, (3, 3)))
        assert np.allclose(center, [5, -2, 0], atol=0.15)
        assert np.allclose(estimated_covariance, covariance, rtol=0.15, atol=0.12)
        assert log_determinant == pytest.approx(
            np.log(np.linalg.det(estimated_covariance))
        )
    point_df = estimates_df.filter("cohort = 'flat'").withColumn(
        "vector", lit([1.0, 1.06, 0.92])
    )
    assert collect_rows(point_df.select(squared_mahalanobis_distance(3))) == [
        (pytest.approx(25),)
    ]


def test_quality_is_evaluated_per_source(spark):
    def make_tabular_text(seed):
        return " | ".join(prose(seed, 150).split())

    rows = [("clean", prose(n, 15 + 3 * n), "a", "blog") for n in range(120)]
    rows += [("clean", make_tabular_text(n), "a", None) for n in range(55)]
    rows += [("clean", prose(n, 100), "a", "news") for n in range(100)]
    rows += [
        ("clean", prose(1, 20_000), "a", "blog"),
        (None, prose(2, 100), None, None),
        ("twice", prose(3, 100), "a", "tiny"),
        ("twice", prose(3, 100), "a", "tiny"),
        ("table", make_tabular_text(4), "a", "blog"),
        ("shouting", prose(5, 200).upper(), "a", "tiny"),
        ("numbers", " ".join(map(str, range(1000, 1200))), "b", "blog"),
        ("short", prose(6, 9), "a", "blog"),
        (
            "repetitive",
            prose(7, 11) + " " + prose(8, 78) + " " + prose(7, 11),
            "a",
            "blog",
        ),
        ("missing", None, "a", "blog"),
    ]
    conflicting_cols = {
        name: lit(1) for name in ("kept", "cohort", "vector", "carried", "parts")
    }
    quality_df = evaluate_quality(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(conflicting_cols)
    )
    assert_rows(
        quality_df.groupBy("doc_id", "base_failed", "kept", "cohort").count(),
        [
            ("clean", False, True, '["a","blog"]', 121),
            ("clean", False, True, '["a",null]', 55),
            ("clean", False, True, '["a","news"]', 100),
            (None, False, True, "[null,null]", 1),
            ("twice", False, True, '["a","tiny"]', 2),
            ("table", False, False, '["a","blog"]', 1),
            ("shouting", False, False, '["a","tiny"]', 1),
            ("numbers", False, False, '["b","blog"]', 1),
            ("short", True, False, '["a","blog"]', 1),
            ("repetitive", True, False, '["a","blog"]', 1),
            ("missing", True, False, '["a","blog"]', 1),
        ],
    )


def test_handles_tiny_and_empty_corpora(spark):
    text_at_repeat_limit = prose(7, 10) + " " + prose(8, 80) + " " + prose(7, 10)
    rows = [
        ("a", text_at_repeat_limit, "a", "b"),
        ("b", prose(1, 10), "a", "b"),
        ("c", "", "a", "b"),
    ]
    documents_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    quality_df = evaluate_quality(documents_df).select(
        "doc_id", "kept", col("distance") > 0, "own_weight"
    )
    weight = 2**2 / (2**2 + EQUAL_WEIGHT_COUNT**2)
    assert_rows(
        quality_df,
        [
            ("a", True, True, weight),
            ("b", True, True, weight),
            ("c", False, None, weight),
        ],
    )
    assert evaluate_quality(documents_df.limit(0)).collect() == []


def test_center_matches_minimum_covariance_determinant_subset(spark):
    rng, cohorts = np.random.default_rng(2), {}
    for name in "abcde":
        inliers = rng.uniform(-3, 3, (9, 1)) * [1, 1] + rng.uniform(-0.2, 0.2, (9, 2))
        cohorts[name] = np.vstack((inliers, rng.uniform(-0.5, 0.5, (3, 2)) + [2, -2]))
    rows = [
        (name, vector)
        for name, vectors in cohorts.items()
        for vector in vectors.tolist()
    ]
    vectors_df = create_df(spark, "cohort string, vector array<double>", rows)
    for name, center in collect_rows(
        fit_robust_estimates(vectors_df, floors=[0.01] * 2), "cohort", "center"
    ):
        subsets = map(np.array, combinations(cohorts[name], 9))
        best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
        assert center == pytest.approx(best_subset.mean(axis=0))


def test_job_agrees_with_quality_labels(spark, usual_data):
    quality_df = document_quality(spark, usual_data).filter("NOT base_failed")
    assert (
        quality_df.filter("own_weight > 0 AND distance >= 0").count()
        == quality_df.count()
    )
    labelled_df = quality_df.join(
        spark.read.parquet(f"{usual_data}/labels.parquet"), "doc_id"
    )
    retention_rates = dict(
        collect_rows(labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert retention_rates[0] < 0.1 and retention_rates[1] > 0.99
