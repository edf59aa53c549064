"""Tests for PII detection: base spans against brute force, classifier spans on examples and simulations."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from hourvane.llm.label_model import estimate_labeler_accuracies, fit_classifier
from hourvane.llm.personal_data import find_personal_data
from tests.llm.corpora import make_corpus, make_corpus_from_texts, make_edge_case_rows

# All names, addresses and numbers in this file are synthetic test data.
FRAGMENTS = [
    *"@..+- (a😀\n",
    "255.",
    "256",
    "0001.",
    "7",
    "4111 1111",
    "11111111",
    "a@b.c",
]

EXTENDED_CASES = {
    "Dear Maria Schmidt, welcome.": [("name", "Maria Schmidt")],
    "Seen by Dr. Quenby Vorlat today.": [("name", "Quenby Vorlat")],
    "Lake Maria and Quenby Vorlat and The The The": [],
    "Please call (555) 010-0199 soon.": [("phone", "(555) 010-0199")],
    "Your order 555-010-0199 has shipped.": [],
    "call +1 (555) 010-0199": [],
    "write to ann [at] example [dot] org": [("email", "ann [at] example [dot] org")],
    "SSN: 078-05-1120.": [("ssn", "078-05-1120")],
    "Amex 3782 822463 10005": [("card", "3782 822463 10005")],
    "tracking 4111111111111112": [],
    "She lives at 12 Quenby Road, Vorlat 01234.": [("address", "12 Quenby Road")],
}


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(match)))
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


BASE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
]


def reference_spans(text: str | None) -> tuple:
    return tuple(
        (kind, *match.span())
        for kind, pattern, is_valid in BASE_RULES
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=200)) for _ in range(300)]
    texts += ["1 " * 50_000, "a@b" + ".c" * 50_000, "a@b.c_d@e.f", "1.2.3." + "9" * 30]
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    actual = Counter(
        (row.doc_id, tuple(span[:3] for span in row.spans if span.base))
        for row in find_personal_data(make_corpus(spark, rows)).collect()
    )
    assert actual == Counter((row[0], reference_spans(row[1])) for row in rows)
    assert {span[0] for _, spans in actual for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


@pytest.fixture(scope="module")
def added(spark):
    rows = sorted(
        find_personal_data(
            make_corpus_from_texts(spark, list(EXTENDED_CASES))
        ).collect()
    )
    return {
        text: [span for span in row.spans if not span.base]
        for text, row in zip(EXTENDED_CASES, rows)
    }


@pytest.mark.parametrize("text", EXTENDED_CASES)
def test_classifier_adds_spans_supported_by_labelers(added, text):
    assert [
        (span.kind, text[span.start : span.end]) for span in added[text]
    ] == EXTENDED_CASES[text]


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(1)
    accuracy = np.array([0.95, 0.7, 0.6])
    true_labels = np.where(rng.random((30_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((30_000, 3)) < accuracy, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated_accuracy, posteriors = estimate_labeler_accuracies(
        patterns, counts, np.zeros(len(counts), bool)
    )
    np.testing.assert_allclose(estimated_accuracy, accuracy, atol=0.02)

    intercept, *weights = fit_classifier(
        np.insert(patterns, 0, 1, axis=1), posteriors, counts
    )
    classifier_accuracy = np.mean(
        (intercept + votes @ weights > 0) == (true_labels[:, 0] > 0)
    )
    assert (
        classifier_accuracy
        > np.mean((votes.sum(axis=1) > 0) == (true_labels[:, 0] > 0)) + 0.05
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_corpus(spark, [])).collect() == []
