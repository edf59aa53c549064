"""Exact deduplication that shuffles only candidate duplicates.

Texts are duplicates if they are identical after removing ASCII whitespace. The longest original
text is kept, with ties broken by smallest id. Among fully identical rows, exactly one is kept.

The first pass runs an 8-byte hash of every text through a sharded Bloom filter and adds possibly
repeated hashes to a second filter. The second pass probes that filter: rows that miss are
guaranteed unique and skip the shuffle, and the rest are compared by SHA-256. False positives
therefore cost time but never change the result.

The second filter is broadcast and is capped at `max_filter_words` 64-bit words. Beyond its capacity
of four duplicated texts per word, the false positive rate rises and more rows are shuffled.
"""

import operator
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from hourvane.llm.corpus import WHITESPACE, sanitized_text
from hourvane.operators.key_filter import (
    KEYS_PER_WORD,
    MAX_FILTER_WORDS,
    PROBE_SHIFTS,
    WORD_SHIFT,
    split_by_bloom_filter,
)
from hourvane.operators.ordering import first_per_key
from hourvane.operators.skew import skew_join
from hourvane.sources.scratch import materialize

_KEYS_PER_SHARD = 1 << 24


def exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    The hash is computed on the text without whitespace, so null, empty and blank texts form one
    group. The texts are read once and never shuffled.
    """
    rank = struct(*_dedup_sort_columns(), monotonically_increasing_id().alias("row"))
    digests = materialize(
        docs.select(rank.alias("rank"), _text_digest().alias("digest")), "digests"
    )
    unique, candidates = split_by_bloom_filter(
        digests,
        _digest_key(),
        _find_candidate_duplicate_keys(digests),
        max_filter_words,
    )
    groups = candidates.groupBy("digest").agg(
        F.min("rank").alias("best"), count("*").alias("group_size")
    )
    singletons = unique.withColumns(
        {"best": col("rank"), "group_size": lit(1).cast("long")}
    )
    return singletons.unionByName(skew_join(candidates, groups, ["digest"])).select(
        "rank.doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("rank.row") == col("best.row")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return the full rows that `exact_duplicates` keeps, without shuffling known-unique texts."""
    rows = docs.select(
        struct("*").alias("row"),
        struct(*_dedup_sort_columns()).alias("rank"),
        _text_digest().alias("digest"),
    )
    digests = materialize(rows.select("digest"), "digests")
    unique, candidates = split_by_bloom_filter(
        rows, _digest_key(), _find_candidate_duplicate_keys(digests), max_filter_words
    )
    return unique.unionByName(first_per_key(candidates, ["digest"], ["rank"])).select(
        "row.*"
    )


def _text_digest() -> Column:
    stripped = reduce(
        lambda text, char: replace(text, lit(char)), WHITESPACE, sanitized_text()
    )
    return unhex(sha2(stripped, 256))


def _dedup_sort_columns() -> list[Column]:
    return [
        (-length(sanitized_text())).alias("shortness"),
        isnull("doc_id").alias("unnumbered"),
        col("doc_id").alias("doc_id"),
    ]


def _digest_key() -> Column:
    return xxhash64("digest")


def _find_candidate_duplicate_keys(digests: DataFrame) -> DataFrame:
    """Return every `key` that occurs more than once, plus a few Bloom filter false positives."""
    num_rows = digests.count()
    parallelism = digests.sparkSession.sparkContext.defaultParallelism
    num_shards = max(parallelism, num_rows // _KEYS_PER_SHARD + 1)
    return materialize(
        digests.select(_digest_key().alias("key"))
        .mapInArrow(_cap_key_repeats, "key long")
        .repartition(num_shards, "key")
        .mapInArrow(
            partial(_filter_seen_keys, num_rows // num_shards // KEYS_PER_WORD + 1),
            "key long",
        ),
        "repeats",
    )


def _cap_key_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep at most two copies of each key per batch, so that a hot key does not skew its shard."""
    for batch in batches:
        keys, counts = np.unique(batch["key"].to_numpy(), return_counts=True)
        yield pa.record_batch({"key": np.concatenate([keys, keys[counts > 1]])})


def _filter_seen_keys(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add one shard's keys to its Bloom filter and yield those that may have been seen before."""
    bloom_filter = np.zeros(words, np.int64)
    for batch in batches:
        keys, counts = np.unique(batch["key"].to_numpy(), return_counts=True)
        word_idx = (keys >> WORD_SHIFT) % words
        mask = reduce(
            operator.or_, (1 << ((keys >> shift) & 63) for shift in PROBE_SHIFTS)
        )
        is_candidate = (counts > 1) | (bloom_filter[word_idx] & mask == mask)
        np.bitwise_or.at(bloom_filter, word_idx, mask)
        yield pa.record_batch({"key": keys[is_candidate]})
