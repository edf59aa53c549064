"""Near-duplicate detection using SimHash fingerprints.

Two fingerprints within Hamming distance r match in at least one of any r + 1 disjoint bands, so
only those that share a band are compared. Oversized buckets are split recursively by banding their
remaining bits. This preserves every link and bounds the comparisons per bucket, regardless of the
size of the corpus or of a near-duplicate cluster. Each bucket is searched using bit slicing and
yields a spanning forest instead of all matching pairs. Fingerprints are deduplicated first.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    lower,
    lpad,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from hourvane.llm.bit_slices import find_spanning_edges
from hourvane.llm.corpus import document_key, sanitized_text
from hourvane.operators.components import connected_components
from hourvane.operators.key_filter import MAX_FILTER_WORDS, split_by_bloom_filter
from hourvane.operators.ordering import deduplicate_by_id
from hourvane.operators.skew import skew_join
from hourvane.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_SIZE = 4096

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash: the bits set in over half of the XXH64 hashes of the word shingles.

    ASCII letters are lowercased. A text with fewer than `shingle_words` words forms a single
    shingle, and a text with no words hashes to zero.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = [_simhash(data.as_py(), shingle_words) for data in texts]
        return pa.array(values, pa.int64())

    return simhash(text.cast("binary"))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return `doc_id`, its hex `fingerprint` and `component_id` for each row.

    `component_id` is the smallest id reachable through links of Hamming distance at most
    `max_distance`; it is null only if all reachable ids are null. Texts without words share the
    fingerprint zero and are linked like any others.
    """
    fingerprints = docs.select(
        col("doc_id").alias("member"),
        fingerprint(sanitized_text(), shingle_words).alias("node"),
    )
    return _with_component_representatives(
        fingerprints, max_distance, bucket_size
    ).select(
        col("member").alias("doc_id"),
        lpad(lower(F.hex("node")), 16, "0").alias("fingerprint"),
        col("leader").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
    max_filter_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Keep exactly one full row per `near_duplicates` component, choosing one with the smallest id.

    A Bloom filter of at most `max_filter_words` words holds the keys that have a row to drop. Rows
    that miss the filter are not shuffled, and the rest are resolved by an exact join.
    """
    member = document_key(sanitized_text()).alias("member")
    fingerprints = docs.select(
        member, fingerprint(sanitized_text(), shingle_words).alias("node")
    )
    is_representative = bool_or(col("member") == col("leader"))
    duplicates = materialize(
        _with_component_representatives(fingerprints, max_distance, bucket_size)
        .groupBy("member")
        .agg(is_representative.alias("leads"), count("*").alias("times"))
        .filter(~col("leads") | (col("times") > 1)),
        "losing",
    )
    rows = docs.select(struct("*").alias("row"), member)
    key = xxhash64("member")
    unmatched, candidates = split_by_bloom_filter(
        rows, key, duplicates.select(key.alias("key")), max_filter_words
    )
    representatives = candidates.join(
        duplicates.filter(~col("leads")), "member", "left_anti"
    )
    return unmatched.unionByName(deduplicate_by_id(representatives, "member")).select(
        "row.*"
    )


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) between the distinct fingerprints in `node`.

    The edges yield the same connected components as all pairs within `max_distance` would.
    """
    if not 0 <= max_distance < 64 or bucket_size < 2**max_distance:
        raise ValueError(
            "the distance must be 0 to 63, and a bucket hold 2 ** distance members"
        )
    to_split = nodes.select("node", lit(0).alias("bucket"), col("node").alias("rest"))
    remaining_bits, buckets = 64, []
    while True:
        band_bits = min(32, remaining_bits // (max_distance + 1))
        banded = materialize(
            _explode_bands(to_split, max_distance + 1, band_bits), "bands"
        )
        remaining_bits -= band_bits
        sizes = banded.groupBy("bucket").count()
        can_split = lit(remaining_bits > max_distance)
        oversized = materialize(
            sizes.filter(can_split & (col("count") > bucket_size)), "full-buckets"
        )
        leaf_rows = banded.join(oversized, "bucket", "left_anti")
        buckets.append(
            leaf_rows.groupBy("bucket").agg(collect_list("node").alias("nodes"))
        )
        if oversized.isEmpty():
            break
        to_split = banded.join(oversized, "bucket", "left_semi")
    candidates = (
        reduce(DataFrame.union, buckets).filter(size("nodes") > 1).select("nodes")
    )
    return candidates.mapInArrow(
        partial(_find_bucket_edges, max_distance), "a long, b long"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        ones = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * ones.astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "little", signed=True)


def _with_component_representatives(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Add `leader`, the smallest member of the connected component, to each (`member`, `node`)."""
    fingerprints = materialize(fingerprints, "fingerprints")
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("member").alias("first")), "nodes"
    )
    components = connected_components(
        find_hamming_edges(nodes, max_distance, bucket_size)
    )
    linked_nodes = materialize(components.join(nodes, "node"), "components")
    representatives = linked_nodes.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    labeled_nodes = skew_join(linked_nodes, representatives, ["component"]).select(
        "node", "leader"
    )
    representative_by_node = nodes.join(labeled_nodes, "node", "left").select(
        "node", coalesce("leader", "first").alias("leader")
    )
    return skew_join(fingerprints, representative_by_node, ["node"])


def _explode_bands(df: DataFrame, num_bands: int, band_bits: int) -> DataFrame:
    """Explode each row into one sub-bucket per band, removing that band's bits from `rest`."""

    def build_sub_bucket(band: int) -> Column:
        offset = band * band_bits
        shifted = shiftrightunsigned("rest", offset)
        band_value = shifted.bitwiseAND((1 << band_bits) - 1)
        high_bits = shiftleft(shiftrightunsigned(shifted, band_bits), offset)
        return struct(
            xxhash64("bucket", lit(band), band_value).alias("bucket"),
            high_bits.bitwiseOR(col("rest").bitwiseAND((1 << offset) - 1)).alias(
                "rest"
            ),
        )

    return df.select("node", inline(array(*map(build_sub_bucket, range(num_bands)))))


def _find_bucket_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["nodes"]
        a, b = find_spanning_edges(
            nodes.flatten().to_numpy(), nodes.value_lengths().to_numpy(), radius
        )
        yield pa.record_batch({"a": a, "b": b})
