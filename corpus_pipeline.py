"""Training corpus pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every
stage except the last returns document rows and preserves the input schema.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hourvane.llm.bpe import tokenize
from hourvane.llm.corpus import read_documents, apply_corpus_defaults, sanitized_text
from hourvane.llm.exact_dedup import drop_exact_duplicates
from hourvane.llm.mixing import cyclic_weights, mix_documents
from hourvane.llm.quality_classifier import drop_low_quality
from hourvane.llm.queries import train_quality_model, load_standard_vocabulary
from hourvane.llm.simhash import drop_near_duplicates
from hourvane.sources.scratch import run_in_stages


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels in `sf_dir` and drop low-quality documents."""
    return drop_low_quality(
        docs, train_quality_model(apply_corpus_defaults(spark), docs, sf_dir)
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicate documents, ignoring whitespace differences."""
    apply_corpus_defaults(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates."""
    apply_corpus_defaults(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match source weights that cycle through 1, 2 and 3."""
    apply_corpus_defaults(spark)
    return mix_documents(docs, cyclic_weights(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document; `lossless` flags whether the tokens decode to the sanitized text."""
    apply_corpus_defaults(spark)
    lossless = (col("decoded") == sanitized_text()).alias("lossless")
    encoded_df = tokenize(docs, load_standard_vocabulary())
    return encoded_df.select("doc_id", "source", "token_ids", "n_tokens", lossless)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet.

    Each intermediate output is deleted as soon as the next one is fully written.
    """
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return run_in_stages(read_documents(spark, sf_dir), stages)
