"""Test exact deduplication against SQL and brute-force reference implementations."""

from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import pytest

from hourvane.llm import queries
from hourvane.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.corpora import make_corpus, id_order, make_edge_case_rows, words_of
from tests.tables import row_multiset

ROWS = make_edge_case_rows() + [
    (20, "ab c"),
    (21, "a  b\nc"),
    (22, "a b  c"),
    (23, "ab c"),
    (24, "AB c"),
]


def reference_exact_dedup() -> list[tuple]:
    ids_by_digest = defaultdict(list)
    for doc_id, text, *_ in sorted(
        ROWS, key=lambda row: (-len(row[1] or ""), id_order(row[0]))
    ):
        ids_by_digest[sha256(b"".join(words_of(text))).hexdigest()].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, digest)
        for digest, ids in ids_by_digest.items()
        for rank, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize("max_filter_words", [1, 1000])
def test_groups_are_exact_regardless_of_filter_saturation(spark, max_filter_words):
    assert row_multiset(
        exact_duplicates(make_corpus(spark, ROWS), max_filter_words)
    ) == Counter(reference_exact_dedup())


def test_keeps_one_row_per_group_with_all_columns(spark):
    docs_df = make_corpus(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert row_multiset(deduped_df, "doc_id", "rank") == Counter(
        (r[0], "extra") for r in reference_exact_dedup() if r[3]
    )


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert row_multiset(queries.exact_duplicate_groups(spark, sample_dir)) == Counter(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(make_corpus(spark, [])).collect() == []
