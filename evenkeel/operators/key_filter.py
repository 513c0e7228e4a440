"""A blocked Bloom filter of a table's keys, stored as a DataFrame.

It represents the keys of a remote target in a little over three bytes each. Spark's built-in
Bloom filter must fit in one process; this one has a row per 256-bit block, is built by an
aggregation and is probed by a join, so it scales with the table. Each key sets two bits in each
word of one block, giving a false positive rate of about 1 in 2,000.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from evenkeel.functions.columns import all_of, named
from evenkeel.operators.skew import lookup

WORD_COLUMNS = ("_word_0", "_word_1", "_word_2", "_word_3")
KEYS_PER_BLOCK = 12

_BITS_SET_PER_WORD = 2
_BIT_NUMBER_WIDTH = 6


def build_key_filter(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build the filter. Each row has a ``_block``, its four words and the total ``_blocks``."""
    num_blocks = df.count() // KEYS_PER_BLOCK + 1
    word_aggs = [bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()]
    filter_df = df.groupBy(_block(key, num_blocks).alias("_block")).agg(*word_aggs)
    return filter_df.withColumn("_blocks", lit(num_blocks).cast("bigint"))


def find_definitely_missing(
    df: DataFrame, key: Sequence[str], filter_df: DataFrame
) -> DataFrame:
    """Return the rows whose key is definitely not in the Bloom filter.

    False positives may hide a few missing rows. The key must have the same types as when the
    filter was built.
    """
    first_row = filter_df.select("_blocks").first()
    if first_row is None:
        return df
    probed_df = lookup(
        df, filter_df.drop("_blocks"), {"_block": _block(key, first_row[0])}
    )
    might_contain = all_of(
        col(word).bitwiseAND(mask).eqNullSafe(mask)
        for word, mask in _bit_masks(key).items()
    )
    return probed_df.where(~might_contain).drop(*WORD_COLUMNS)


def _block(key: Sequence[str], num_blocks: int) -> Column:
    return pmod(xxhash64(lit("block"), *map(named, key)), lit(num_blocks))


def _bit_masks(key: Sequence[str]) -> dict[str, Column]:
    key_hash = xxhash64(lit("bits"), *map(named, key))
    masks = dict.fromkeys(WORD_COLUMNS, lit(0).cast("bigint"))
    for i, word in enumerate(WORD_COLUMNS * _BITS_SET_PER_WORD):
        bit_index = shiftrightunsigned(key_hash, i * _BIT_NUMBER_WIDTH).bitwiseAND(63)
        bit = call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))
        masks[word] = masks[word].bitwiseOR(bit)
    return masks
