"""Test credential detection against reference regexes and hand-labeled linked spans."""

import random
import re
from collections import Counter

import pytest

from hourvane.llm.credentials import find_secrets
from tests.llm.corpora import make_corpus, make_corpus_from_texts, make_edge_case_rows

# All credentials in this file are fake test values.
ACCESS_ID = "AKIA" + "MADEUP00" * 2
RANDOM_KEY = "madeUp0Key1For2The3Tests4Only"
OPTIONS = "# wait between attempts\nretries=3\n" * 500
FRAGMENTS = [*"=:\"' \n😀é", "Token", "API_KEY", "ſecret", "secret", "abc123"]
FRAGMENTS += ["AKIA", "0F" * 4, "ab" * 6]

ASSIGNMENT_PATTERN = (
    r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
BASE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]

CONNECTION_CASES = {
    "pwd=x!z9": [],
    "user=ann host=db.example": [],
    f"{RANDOM_KEY} see https://www.example.com/about": [],
    "😀 user=ann pwd=x!z9": [("identifier", "user=ann"), ("phrase", "pwd=x!z9")],
    "user=ann\n \npwd=x!z9": [],
    "user=ann\n[other]\npwd=x!z9": [],
    "user=ann\npwd=${FROM_VAULT}": [],
    "user=ann"
    + " " * 200
    + "pin=1234": [("identifier", "user=ann"), ("phrase", "pin=1234")],
    "user=ann"
    + " " * 201
    + "pin=1234": [("identifier", "user=ann"), ("phrase", "pin=1234")],
    f"user=ann\n{OPTIONS}pwd=x!z9": [
        ("identifier", "user=ann"),
        ("phrase", "pwd=x!z9"),
    ],
    f"user=ann\n{OPTIONS}[other]\npwd=x!z9": [],
    f"user=ann\n{OPTIONS}host=db.example": [],
    f"{ACCESS_ID}\n{OPTIONS}{RANDOM_KEY}": [
        ("access", ACCESS_ID),
        ("random", RANDOM_KEY),
    ],
    f"{ACCESS_ID}\n{RANDOM_KEY}": [("access", ACCESS_ID), ("random", RANDOM_KEY)],
    "host=db:5 token=madeup": [("endpoint", "host=db:5"), ("assign", "token=madeup")],
    "sql://ann:pw@db/x": [("endpoint", "sql://ann:pw@db/x"), ("userinfo", "ann:pw")],
}


def reference_spans(text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in BASE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=200)) for _ in range(300)]
    texts += ["f" * 300_000, "token=token: abcdefg", "user=ann token=abcdef " * 5_000]
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    actual = Counter(
        (row.doc_id, tuple(span[:3] for span in row.spans if span.base))
        for row in find_secrets(make_corpus(spark, rows)).collect()
    )
    assert actual == Counter((row[0], reference_spans(row[1])) for row in rows)
    assert {span[0] for _, spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.fixture(scope="module")
def linked(spark):
    findings = sorted(
        find_secrets(make_corpus_from_texts(spark, list(CONNECTION_CASES))).collect()
    )
    return {text: row.spans for text, row in zip(CONNECTION_CASES, findings)}


@pytest.mark.parametrize("text", CONNECTION_CASES, ids=range(len(CONNECTION_CASES)))
def test_weak_matches_require_complementary_match_in_scope(linked, text):
    assert [
        (span.kind, text[span.start : span.end]) for span in linked[text]
    ] == CONNECTION_CASES[text]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_corpus(spark, [])).collect() == []
