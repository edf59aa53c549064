"""Test source mixing against hand-computed targets and expected sampling properties."""

import random
from collections import Counter

import pytest

from hourvane.llm.mixing import cyclic_weights, mix_documents, plan_mix
from tests.llm.corpora import make_corpus, make_edge_case_rows, words_of
from tests.tables import row_multiset

WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_over_sources_in_code_point_order_nulls_last(spark):
    docs_df = make_corpus(
        spark, [(1, "", "en", source) for source in ["é", None, "a", "B", "a", ""]]
    )
    assert dict(cyclic_weights(docs_df).collect()) == {
        "": 1,
        "B": 2,
        "a": 3,
        "é": 1,
        None: 2,
    }


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    sizes = {"big": 800, "tiny": 10, "small": 140, "unweighted": 50, "blank": 0}
    docs_df = make_corpus(
        spark, [(n, "w " * sizes[name], "en", name) for n, name in enumerate(sizes)]
    )
    weights = [
        ("big", 1.0),
        ("tiny", 3.0),
        ("small", 1.0),
        ("blank", 1.0),
        ("absent", 9.0),
    ]
    plan = sorted(
        plan_mix(docs_df, spark.createDataFrame(weights, WEIGHTS_SCHEMA)).collect()
    )
    assert [row.target for row in plan] == [550, 30, 420, 0, 0]
    assert [row.copies for row in plan] == [1, 3, 3, 0, 0]


def test_sampling_matches_targets_and_probabilities_and_is_deterministic(spark):
    rng = random.Random(1)
    sources = rng.choices("abc", [5, 3, 2], k=6000)
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1.2)), "en", s)
        for n, s in enumerate(sources)
    ]
    docs_df = make_corpus(spark, rows)
    weights_df = cyclic_weights(docs_df)
    plan = sorted(plan_mix(docs_df, weights_df).collect())
    for source in "abc":
        source_rows = [
            row for row in plan if sources[row.doc_id] == source and row.size
        ]
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.005
        )
        base_copies = source_rows[0].target // source_rows[0].source_size
        assert {row.copies - base_copies for row in source_rows} == {0, 1}
        short_docs, long_docs = (
            [row for row in source_rows if (row.size > 20) == is_long]
            for is_long in (False, True)
        )
        assert max(row.chance for row in short_docs) < min(
            row.chance for row in long_docs
        )
        for group in (short_docs, long_docs):
            num_sampled = sum(row.copies - base_copies for row in group)
            assert num_sampled == pytest.approx(sum(row.chance for row in group), abs=5)
    assert sorted(plan_mix(docs_df.repartition(5), weights_df).collect()) == plan
    assert sorted(plan_mix(docs_df, weights_df, seed=1).collect()) != plan


def test_edge_case_rows_are_replicated_as_planned(spark):
    docs_df = make_corpus(spark, make_edge_case_rows())
    weights_df = cyclic_weights(docs_df)
    plan_df = plan_mix(docs_df, weights_df)
    assert row_multiset(plan_df, "doc_id", "size") == Counter(
        (r[0], len(words_of(r[1]))) for r in make_edge_case_rows()
    )
    mixed_df = mix_documents(docs_df, weights_df)
    assert mixed_df.columns == docs_df.columns
    planned_counts = Counter(
        (row.doc_id, row.size) for row in plan_df.collect() for _ in range(row.copies)
    )
    assert (
        Counter((row.doc_id, len(words_of(row.text))) for row in mixed_df.collect())
        == planned_counts
    )
    assert planned_counts[7, 70] == 6


def test_mix_matches_plan_without_shuffling_text(spark):
    rng = random.Random(2)
    rows = [
        (n, "w " * rng.randrange(200), "en", rng.choice(["a", "b", None]))
        for n in range(900)
    ]
    docs_df = make_corpus(spark, rows)
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("b", 4.0), (None, 2.0)], WEIGHTS_SCHEMA
    )
    mixed_df = mix_documents(docs_df, weights_df, budget_share=0.9, seed=3)
    plan = plan_mix(docs_df, weights_df, budget_share=0.9, seed=3).collect()
    assert row_multiset(mixed_df, "doc_id") == Counter(
        {(row.doc_id,): row.copies for row in plan}
    )
    assert (
        "hashpartitioning"
        not in mixed_df._jdf.queryExecution().executedPlan().toString()
    )


def test_cutoff_among_identical_rows_selects_exact_quota(spark):
    docs_df = make_corpus(spark, [(1, "the same row")] * 10)
    mixed_df = mix_documents(
        docs_df, spark.createDataFrame([("web", 1.0)], WEIGHTS_SCHEMA), budget_share=1.3
    )
    assert mixed_df.collect() == [docs_df.first()] * 13


def test_empty_input_returns_no_rows(spark):
    docs_df = make_corpus(spark, [])
    assert plan_mix(docs_df, cyclic_weights(docs_df)).collect() == []
