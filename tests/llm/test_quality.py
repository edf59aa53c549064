"""Tests for text counts, the boosted quality classifier and the robust quality rules."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hourvane.llm.boosting import fit_forest
from hourvane.llm.covariance import chi_square_quantile, fit_robust_covariance
from hourvane.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from hourvane.llm.quality_rules import apply_quality_rules
from hourvane.llm.text_counts import count_text
from tests.llm.corpora import (
    make_corpus,
    make_corpus_from_texts,
    make_edge_case_rows,
    generate_prose,
    words_of,
)
from tests.tables import row_multiset

LABELS_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed: int) -> str:
    """Generate prose with one of three kinds of corruption, selected by the seed."""
    corrupt_word = [
        lambda w: f"{w}$$$",
        lambda w: f"{w.upper()}!!",
        lambda w: f"{w} |",
    ][seed % 3]
    return " ".join(map(corrupt_word, generate_prose(seed, 60 + seed % 90).split()))


def reference_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(
            {
                i + j
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for j in range(3)
            }
        ),
    )


@given(st.text("aab  \n\r\x1c é😀#<\x00", max_size=60))
def test_text_counts_match_reference(text):
    counts = count_text(text)
    assert counts[:3] + counts[4:6] == reference_counts(text)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).normal(size=(4000, 4))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    probabilities = fit_forest(features[:3000], labels[:3000]).probability(
        features[3000:]
    )
    assert np.mean((probabilities > 0.5) == labels[3000:]) > 0.95


def test_classifier_generalizes_to_unseen_documents(spark):
    docs = make_corpus_from_texts(
        spark,
        [
            generate_prose(n, 20 + n) if n % 4 else generate_low_quality_text(n)
            for n in range(300)
        ],
    )
    train_labels = [(n, int(n % 4 > 0)) for n in range(150)] + [
        (1, 1),
        (None, 0),
        (151, None),
    ]
    model = fit_quality_model(
        docs, spark.createDataFrame(train_labels, LABELS_SCHEMA), 120
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert row_multiset(filtered_df, "doc_id", "score") == Counter(
        (n, "extra") for n in range(300) if n % 4
    )


def test_classifier_fits_and_scores_edge_case_rows(spark):
    docs = make_corpus(spark, make_edge_case_rows())
    labels = spark.createDataFrame([(n, int(n > 3)) for n in range(10)], LABELS_SCHEMA)
    scored = score_quality(docs, fit_quality_model(docs, labels)).collect()
    assert [row.doc_id for row in scored] == [row[0] for row in make_edge_case_rows()]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    assert scored[0].score == scored[1].score < 0.3


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality_model(
        make_corpus(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert row_multiset(
        score_quality(make_corpus_from_texts(spark, ["a", None]), model), "score"
    ) == {(0.5,): 2}
    assert score_quality(make_corpus(spark, []), model).collect() == []


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-4)
    assert chi_square_quantile(0.975, 7) == pytest.approx(16.0128, abs=1e-4)


def test_multi_block_covariance_is_robust_to_outliers_and_duplicates(spark):
    rng = np.random.default_rng(2)
    center = np.array([50.0, -20.0])
    covariance = np.array([[900.0, 480.0], [480.0, 400.0]])
    inliers = rng.multivariate_normal(center, covariance, 4000)
    vectors = [*inliers, *rng.normal([150, -120], 5, (900, 2)), *[np.zeros(2)] * 3000]
    scopes = ["few"] * 9 + ["many"] * (len(vectors) - 9)
    points_df = spark.createDataFrame(pa.table({"scope": scopes, "vector": vectors}))
    (estimate,) = fit_robust_covariance(
        points_df, 2, min_points=10, block_rows=500
    ).collect()
    whitening = np.reshape(estimate.whitening, (2, 2))
    np.testing.assert_allclose(estimate.center, center, atol=1.5)
    np.testing.assert_allclose(
        np.linalg.inv(whitening.T @ whitening), covariance, rtol=0.1
    )


def test_rules_detect_outliers_per_language_and_source(spark):
    rng = random.Random(3)
    good_docs = [
        (n, generate_prose(n, rng.randint(60, 900)), "en", "web") for n in range(300)
    ]
    table_docs = [
        (n, generate_low_quality_text(3 * n + 2), "en", "tables")
        for n in range(300, 340)
    ]
    singleton_docs = [
        (400, generate_prose(400, 99), "en", None),
        (401, generate_prose(401, 99), None, "web"),
    ]
    bad_docs = [
        (n, generate_low_quality_text(n), "en", "web") for n in range(500, 530)
    ] + [(530, generate_low_quality_text(530), None, None)]
    results = apply_quality_rules(
        make_corpus(spark, good_docs + table_docs + singleton_docs + bad_docs)
    ).collect()
    assert not any(row.base_failed for row in results)
    assert {row.doc_id for row in results if not row.kept} == {
        row[0] for row in bad_docs
    }


def test_rules_reject_repetitive_texts_but_allow_one_duplicate_line(spark):
    # The repetitive texts are synthetic test data.
    def generate_lines(seed: int, num_lines: int, words_per_line: int) -> list[str]:
        return [
            " ".join(generate_prose(100 * seed + n, words_per_line).split())
            for n in range(num_lines)
        ]

    def make_repetitive_text(percent: int) -> str:
        return "\n".join(
            generate_lines(percent, 9 - percent // 10, 150)
            + ["more"] * (percent // 10 + 1)
        )

    def make_text_with_duplicate_line(seed: int) -> str:
        return "\n".join(
            generate_lines(seed, 1, 70) + generate_lines(seed + 50, 1, 9) * 2
        )

    good_texts = [generate_prose(n, 60 + 2 * n) for n in range(300)] + [
        make_text_with_duplicate_line(n) for n in range(10, 20)
    ]
    bad_texts = [make_repetitive_text(percent) for percent in (60, 70, 80)]
    bad_texts.append(
        " ".join(generate_lines(90, 1, 110) + generate_lines(91, 1, 45) * 2)
    )
    results = sorted(
        apply_quality_rules(
            make_corpus_from_texts(spark, good_texts + bad_texts)
        ).collect()
    )
    assert not any(row.base_failed for row in results)
    assert [row.kept for row in results] == [True] * len(good_texts) + [False] * len(
        bad_texts
    )


def test_small_edge_case_corpus_uses_only_base_rules(spark):
    def make_expected_row(doc_id: int | None, text: str | None) -> tuple:
        counts = reference_counts(text)
        base_failed = counts[0] < 50 or 2 * counts[4] > counts[0]
        return doc_id, *counts, base_failed, not base_failed, None

    unique_prefix = " ".join(f"w{n}" for n in range(25))
    rows = make_edge_case_rows() + [
        (20, unique_prefix + " a" * 25),
        (21, unique_prefix + " a" * 26),
        (22, generate_prose(22, 49)),
    ]
    assert row_multiset(apply_quality_rules(make_corpus(spark, rows))) == Counter(
        make_expected_row(*r[:2]) for r in rows
    )


def test_rules_return_no_rows_for_empty_input(spark):
    assert apply_quality_rules(make_corpus(spark, [])).collect() == []
