"""Join wide rows to a large set of compact keys without shuffling rows that cannot match.

A key set too large to broadcast can still fit in a blocked Bloom filter. The filter is a table of 64-bit words with
all of a key's bits in one word, so built-in expressions can test a row with a single broadcast join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.llm.staging import fits_broadcast

# A filter of this size takes about 40 MB as a broadcast hash table.
MAX_FILTER_WORDS = 2**20

# At this load, the false positive rate exceeds 50% and the filter is no longer worth a second scan.
_MAX_KEYS_PER_WORD = 32
_BITS_PER_KEY = 4


def join_keys(
    rows: DataFrame,
    key: Column,
    lookup: DataFrame,
    on: str,
    how: str,
    row_bytes: int = 128,
) -> DataFrame:
    """Inner, semi or anti join ``rows`` by ``key`` to column ``on`` of a materialized lookup of fixed-size rows.

    A small lookup table is broadcast. With up to 33 million keys, only rows that pass a Bloom filter are shuffled;
    beyond that, all rows are. All three strategies give the same result.
    """
    n_keys = lookup.count()
    join_condition = key == lookup[on]
    if fits_broadcast(n_keys * row_bytes):
        return rows.join(lookup.hint("broadcast"), join_condition, how)
    if n_keys > _MAX_KEYS_PER_WORD * MAX_FILTER_WORDS:
        return rows.join(lookup, join_condition, how)

    word_index, mask = _bloom_word_and_mask(lookup[on])
    bloom = (
        lookup.groupBy(word_index.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .hint("broadcast")
    )
    word_index, mask = _bloom_word_and_mask(key)
    might_match = (bloom["word"] == word_index) & (
        bloom["bits"].bitwiseAND(mask) == mask
    )
    joined = rows.join(bloom, might_match, "left_semi").join(
        lookup, join_condition, how
    )
    return (
        joined.union(rows.join(bloom, might_match, "left_anti"))
        if how == "left_anti"
        else joined
    )


def _bloom_word_and_mask(key: Column) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and its bitmask within that word."""
    one = F.lit(1).cast("long")
    bits = (
        F.call_function("shiftleft", one, F.pmod(F.hash(key, F.lit(salt)), 64))
        for salt in range(_BITS_PER_KEY)
    )
    return F.pmod(F.xxhash64(key), MAX_FILTER_WORDS), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )
