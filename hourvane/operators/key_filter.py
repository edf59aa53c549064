"""A Bloom filter over 64-bit keys that lets rows with no possible match skip a shuffle.

All bits for a key fall in one 64-bit word, so the filter is a table of words probed with a single
broadcast join. The table has at most `max_words` rows. Exceeding its capacity (four keys per word)
raises the false positive rate but never causes false negatives.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

MAX_FILTER_WORDS = 1 << 23
KEYS_PER_WORD = 4

# A key's low 24 bits select four bits within a word; the remaining bits select the word.
PROBE_SHIFTS = (0, 6, 12, 18)
WORD_SHIFT = 24


def split_by_bloom_filter(
    df: DataFrame, key: Column, build_keys: DataFrame, max_words: int = MAX_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` is definitely not in `build_keys` and possible matches.

    `build_keys` needs a `key` column and is scanned twice. `df` is scanned once per result.
    """
    n_words = min(max_words, build_keys.count() // KEYS_PER_WORD + 1)
    by_word = build_keys.groupBy(_word_index(col("key"), n_words).alias("word"))
    bloom_filter = by_word.agg(bit_or(_bit_mask(col("key"))).alias("bits"))
    probed = df.join(
        broadcast(bloom_filter), _word_index(key, n_words) == col("word"), "left"
    )
    may_match = col("bits").bitwiseAND(_bit_mask(key)).eqNullSafe(_bit_mask(key))
    return probed.filter(~may_match).select(*df.columns), probed.filter(
        may_match
    ).select(*df.columns)


def _word_index(key: Column, n_words: int) -> Column:
    return shiftrightunsigned(key, WORD_SHIFT) % n_words


def _bit_mask(key: Column) -> Column:
    one = lit(1).cast("long")
    positions = (
        shiftright(key, shift).bitwiseAND(63).cast("int") for shift in PROBE_SHIFTS
    )
    bits = (call_function("shiftleft", one, position) for position in positions)
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
