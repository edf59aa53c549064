"""Test line deduplication against a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from hourvane.llm.deletion_join import is_within_edit_distance
from hourvane.llm.line_dedup import deduplicate_lines
from tests.llm.corpora import (
    make_corpus,
    make_corpus_from_texts,
    generate_prose,
    words_of,
)
from tests.tables import row_multiset


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def generate_mutated_lines(count: int) -> list[str]:
    """Generate clusters of near-duplicate lines, with lengths near the thresholds where anchors change."""
    rng = random.Random(count)
    lines = [rng.choices("abcdefg", k=size) for size in (0, 3, 5, 6, 8, 12, 16, 24)]
    while len(lines) < count:
        words = list(rng.choice(lines))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abcdefg", k=rng.randint(0, 1)
            )
        lines.append(words)
    rng.shuffle(lines)
    return [
        rng.choice([" ", "  ", "\t"]).join(words) + rng.choice(["", "\r"])
        for words in lines
    ]


def reference_line_dedup(
    texts: list[str], max_edits: int, min_words: int
) -> list[tuple]:
    seen, result = [], []
    for doc_id, text in enumerate(texts):
        lines, exact_dups, near_dups = text.split("\n"), [], []
        for index, words in enumerate(map(words_of, lines)):
            candidates = (
                other for other in seen if min(len(other), len(words)) >= min_words
            )
            if words and words in seen:
                exact_dups.append(index)
            elif any(edit_distance(words, other) <= max_edits for other in candidates):
                near_dups.append(index)
            seen.append(words)
        deduped_text = "\n".join(
            line
            for index, line in enumerate(lines)
            if index not in exact_dups + near_dups
        )
        result.append((doc_id, deduped_text, len(lines), exact_dups, near_dups))
    return result


@pytest.mark.parametrize("max_edits, min_words", [(0, 1), (1, 8), (2, 3)])
def test_removed_lines_match_brute_force(spark, max_edits, min_words):
    lines = generate_mutated_lines(240)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    result_df = deduplicate_lines(
        make_corpus_from_texts(spark, texts), max_edits, min_words
    )
    assert sorted(map(tuple, result_df.collect())) == reference_line_dedup(
        texts, max_edits, min_words
    )


def is_within_edit_budget(
    left: list, right: list, max_edits: int, left_budget: int, right_budget: int
) -> bool:
    """Return whether two word lists match within `max_edits` edits and each side's character budget."""
    if min(max_edits, left_budget, right_budget) < 0:
        return False
    if left == right:
        return True
    if left[:1] == right[:1] and is_within_edit_budget(
        left[1:], right[1:], max_edits, left_budget, right_budget
    ):
        return True
    return any(
        is_within_edit_budget(
            left[i:],
            right[j:],
            max_edits - 1,
            left_budget - left_cost,
            right_budget - right_cost,
        )
        for i, j in [(0, 1), (1, 0), (1, 1)]
        for left_cost, right_cost in [
            (sum(map(len, left[:i])), sum(map(len, right[:j])))
        ]
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_lines_of_every_length_match_brute_force(spark, max_edits):
    rng = random.Random(4)
    vocabulary = ["a", "b", "cc", "ddd", "e" * 6, "f" * 12]
    lines = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 6))) for _ in range(200)]
    lines += generate_mutated_lines(160)
    tokenized_lines = [words_of(line) for line in lines]
    char_budgets = [
        sum(map(len, words)) // (4 if len(words) <= 4 else 1)
        for words in tokenized_lines
    ]
    expected = [
        n
        for n, words in enumerate(tokenized_lines)
        if words and words not in tokenized_lines[:n]
        if any(
            is_within_edit_budget(
                words, tokenized_lines[m], max_edits, char_budgets[n], char_budgets[m]
            )
            for m in range(n)
        )
    ]
    (result,) = deduplicate_lines(
        make_corpus_from_texts(spark, ["\n".join(lines)]), max_edits
    ).collect()
    assert result.near_lines == expected


def test_removes_short_near_duplicates_and_keeps_distinct_lines(spark):
    # All lines are synthetic test data.
    notice = "Copyright {} Example Inc. All rights reserved"
    near_dup_pairs = {
        notice.format(2023): notice.format(2024),
        "one two three four five six seven eight": "one two three five six seven eight",
        "sign up for our newsletter": "sign up for newsletter",
        "Page 1 of 9": "Page 2 of 9",
        "Comments (3)": "Comments (3) >",
        "Advertisement -": "Advertisement",
    }
    distinct_pairs = {
        "Yes.": "No.",
        "Good morning": "Good night",
        "It is raining": "It is freezing",
    }
    pairs = near_dup_pairs | distinct_pairs
    docs_df = make_corpus_from_texts(
        spark, ["\n".join(pairs), "\n".join(pairs.values())]
    )
    expected = [(0, "\n".join(pairs)), (1, "\n".join(distinct_pairs.values()))]
    assert row_multiset(deduplicate_lines(docs_df), "doc_id", "text") == Counter(
        expected
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_is_within_edit_distance_matches_reference(spark, max_edits):
    rng = random.Random(1)
    pairs = [
        [rng.choices("ab", k=rng.randint(0, 6)) for _ in range(2)] for _ in range(500)
    ]
    pairs_df = spark.createDataFrame(pairs, "a array<string>, b array<string>")
    actual = pairs_df.select(
        is_within_edit_distance(col("a"), col("b"), max_edits)
    ).collect()
    assert [row[0] for row in actual] == [
        edit_distance(a, b) <= max_edits for a, b in pairs
    ]


def test_handles_edge_case_rows_and_very_long_line(spark):
    long_line = generate_prose(1, 60_000).replace("\n", " ")
    rows = [
        (None, "a\nz"),
        (1, None),
        (2, "\n \n"),
        (3, "a\nb\na"),
        (3, "a\nb\na"),
        (4, long_line),
    ]
    rows += [(5, f"new {long_line}\nc"), (6, "b\nd"), (6, "b\ne")]
    expected = [
        (None, "z"),
        (1, ""),
        (2, "\n \n"),
        (3, "a\nb"),
        (3, "a\nb"),
        (4, long_line),
    ]
    expected += [(5, "c"), (6, "d"), (6, "e")]
    assert row_multiset(
        deduplicate_lines(make_corpus(spark, rows)), "doc_id", "text"
    ) == Counter(expected)


def test_deduplicates_many_template_variants_to_one_line(spark):
    docs_df = make_corpus_from_texts(
        spark, [f"this page was seen {n} times so far" for n in range(20_000)]
    )
    assert row_multiset(
        deduplicate_lines(docs_df).filter(col("text") != ""), "doc_id"
    ) == {(0,): 1}


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_corpus(spark, [])).collect() == []
