"""Edit-distance self-join that finds each word sequence's earliest match, in pure Spark SQL.

An edit inserts, deletes or substitutes a word. Two sequences are within k edits if and only if they
share a deletion variant and their deletions together occupy at most k of its slots, where a slot
used by both is a substitution (Bocek, Hunt and Stiller, "Fast similarity search in large
dictionaries", 2007). Sequences with the same variant and slots are therefore equivalent as match
candidates, so each sequence is joined only to the earliest of them.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_union,
    bit_xor,
    col,
    desc,
    get,
    greatest,
    length,
    lit,
    posexplode,
    size,
    transform,
    when,
    xxhash64,
)

from hourvane.functions.columns import any_of
from hourvane.operators.skew import skew_join
from hourvane.sources.scratch import materialize


def find_earliest_neighbours(
    sequences: DataFrame, max_edits: int, max_chars: Column
) -> DataFrame:
    """Return the smallest `earlier` id within `max_edits` for each (`id`, `words`) that has one.

    The edited words in each sequence of a pair total at most that row's `max_chars` characters.
    """
    variants = materialize(
        generate_deletion_variants(sequences, max_edits, max_chars), "variants"
    )
    earliest_ids = variants.groupBy("variant", col("slots").alias("other_slots")).agg(
        F.min("id").alias("earlier")
    )
    num_edits = size(array_union("slots", "other_slots"))
    candidates = (
        skew_join(variants, earliest_ids, ["variant"])
        .filter((col("earlier") < col("id")) & (num_edits <= max_edits))
        .select("id", "earlier")
        .distinct()
    )
    return (
        candidates.join(sequences.toDF("earlier", "earlier_words"), "earlier")
        .join(sequences, "id")
        .filter(is_within_edit_distance(col("words"), col("earlier_words"), max_edits))
        .groupBy("id")
        .agg(F.min("earlier").alias("earlier"))
    )


def generate_deletion_variants(
    sequences: DataFrame, max_edits: int, max_chars: Column
) -> DataFrame:
    """Return `id`, the `variant` hash and `slots` for every deletion of up to `max_edits` words.

    A variant's hash is the XOR of the hashes of its (word, position) pairs. A deletion removes one
    pair and shifts the later ones left. A cumulative XOR computes this delta for all positions in
    one pass, so the cost per variant is independent of sequence length. The deleted words total at
    most `max_chars` characters.
    """
    word_hashes = transform("words", lambda word, pos: xxhash64(word, pos))
    sequence_hash = aggregate(
        word_hashes, lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    levels = [
        sequences.select(
            "id",
            sequence_hash.alias("variant"),
            array().cast("array<int>").alias("slots"),
            lit(-1).alias("last"),
            max_chars.alias("spare"),
        )
    ]
    words = sequences.repartition("id").select(
        "id", posexplode("words").alias("at", "word")
    )
    suffix_window = (
        Window.partitionBy("id")
        .orderBy(desc("at"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    for num_deleted in range(max_edits):
        old_hash, new_hash = (
            xxhash64("word", col("at") - shift)
            for shift in (num_deleted, num_deleted + 1)
        )
        hash_delta = (
            bit_xor(old_hash.bitwiseXOR(new_hash))
            .over(suffix_window)
            .bitwiseXOR(new_hash)
        )
        # Each gap in the variant has `max_edits` slots, which deletions in that gap fill in order.
        slot = greatest((col("at") - num_deleted) * max_edits, array_max("slots") + 1)
        levels.append(
            words.select(
                "id", "at", length("word").alias("chars"), hash_delta.alias("change")
            )
            .join(levels[-1], "id")
            .filter((col("at") > col("last")) & (col("chars") <= col("spare")))
            .select(
                "id",
                col("variant").bitwiseXOR(col("change")).alias("variant"),
                array_append("slots", slot).alias("slots"),
                col("at").alias("last"),
                (col("spare") - col("chars")).alias("spare"),
            )
        )
    return reduce(DataFrame.union, levels).drop("last", "spare")


def is_within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether two arrays are within `max_edits`, using the diagonal transition algorithm."""

    def extend_match(start: Column, diagonal: int) -> Column:
        def advance(pos: Column, _: Column) -> Column:
            return when(
                get(left, pos) == get(right, pos + diagonal), pos + 1
            ).otherwise(pos)

        return aggregate(left, start, advance)

    def extend_with_edit(furthest: dict[int, Column], diagonal: int) -> Column:
        transitions = {diagonal - 1: 0, diagonal: 1, diagonal + 1: 1}
        starts = [
            furthest[origin] + step
            for origin, step in transitions.items()
            if origin in furthest
        ]
        return extend_match(array_max(array(*starts)), diagonal)

    furthest = {0: extend_match(lit(0), 0)}
    for num_edits in range(1, max_edits + 1):
        diagonals = range(-num_edits, num_edits + 1)
        furthest = {
            diagonal: extend_with_edit(furthest, diagonal) for diagonal in diagonals
        }
    length_diff = size(right) - size(left)
    return any_of(
        (length_diff == diagonal) & (pos >= size(left))
        for diagonal, pos in furthest.items()
    )
