"""Test the corpus jobs and pipeline on the sample tables."""

from collections import Counter
from hashlib import sha256

from pyspark.sql.functions import avg, col

import corpus_pipeline
from hourvane.llm import queries
from hourvane.llm.corpus import read_documents, read_labels
from hourvane.llm.transducers import Decoder
from tests.llm.corpora import make_corpus, make_edge_case_rows, generate_prose


def write_corpus(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    make_corpus(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def accuracy(df, prediction_col: str, label_col: str) -> float:
    is_correct = (col(prediction_col) == col(label_col)).cast("int")
    return df.filter("held_out").agg(avg(is_correct)).first()[0]


def test_quality_and_language_predictions_are_accurate_on_held_out_data(
    spark, sample_dir
):
    docs_df = read_documents(spark, sample_dir)
    labels_df = read_labels(spark, sample_dir)
    scores_df = queries.quality_scores(spark, sample_dir)
    assert accuracy(scores_df.join(labels_df, "doc_id"), "predicted", "quality") > 0.9
    languages_df = queries.language_predictions(spark, sample_dir)
    assert accuracy(languages_df.join(docs_df, "doc_id"), "lang_pred", "lang") > 0.95


def test_findings_and_tokens_are_reported_with_checksums(spark, tmp_path):
    # The token and addresses are fake test values.
    text = "é 1.2.3.4 a@b.org token=" + "0f" * 12
    data_dir = write_corpus(
        spark, tmp_path, [(1, text), (2, None), (3, "Hello world")], []
    )

    def sha256_hex(value: str) -> str:
        return sha256(value.encode()).hexdigest()

    secret_spans = "assign:18:48,hex:24:48"
    pii_spans = "email:10:17,ip:2:9"
    assert sorted(queries.secret_findings(spark, data_dir).collect())[:2] == [
        (1, 1, 0, 1, sha256_hex(secret_spans), secret_spans),
        (2, 0, 0, 0, sha256_hex(""), ""),
    ]
    pii_row = min(queries.personal_data_findings(spark, data_dir).collect())
    assert pii_row == (1, 1, 1, 0, 0, sha256_hex(pii_spans), pii_spans)
    assert sorted(queries.token_digests(spark, data_dir).collect())[1:] == [
        (2, 0, sha256_hex(""), sha256_hex("")),
        (3, 2, sha256_hex("15496,995"), sha256_hex("Hello world")),
    ]


def test_round_trip_uses_one_python_worker_per_task(spark, sample_dir):
    encoded_df = corpus_pipeline.encode_tokens(
        spark, read_documents(spark, sample_dir), sample_dir
    )
    plan = encoded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == plan.count("bpe_round_trip") == 1


def test_pipeline_applies_every_stage(spark, tmp_path):
    original = generate_prose(1, 4000)
    high_quality = [
        (100 + n, generate_prose(100 + n, 100), "en", "ab"[n % 2]) for n in range(80)
    ]
    # These texts are deliberately corrupted.
    low_quality = [
        (200 + n, generate_prose(n, 80).replace(" ", "$$$ "), "en", "b")
        for n in range(20)
    ]
    duplicates = [(300, original), (301, f"{original} "), (302, f"{original} more")]
    labels = [(100 + n, 1) for n in range(40)] + [(200 + n, 0) for n in range(10)]
    rows = high_quality + low_quality + duplicates + make_edge_case_rows()
    result = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, labels)
    ).collect()

    doc_counts = Counter(row.doc_id for row in result)
    assert not any(doc_counts[row[0]] for row in low_quality)
    assert doc_counts[300] == doc_counts[302] == 0 < doc_counts[301]
    assert (
        all(doc_counts[row[0]] for row in high_quality) and max(doc_counts.values()) > 1
    )
    assert all(row.lossless for row in result)
    decoder = Decoder(queries.load_standard_vocabulary())
    texts = {(r[0], r[1] or "") for r in rows}
    assert all(
        (row.doc_id, decoder.feed(row.token_ids, final=True)) in texts for row in result
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
