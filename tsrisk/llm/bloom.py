"""A blocked Bloom filter built from native Spark functions, and joins that use it to shuffle only candidate matches.

Each key sets one bit in each of the eight 64-bit words of a single block, so a probe reads one cache line. The filter
is broadcast, and `MAX_BLOCKS` caps its bit array at 32 MB. Exceeding its capacity raises the false positive rate and
shuffles more rows, but does not affect results because an exact join always follows.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsrisk.functions.columns import unique_column_name
from tsrisk.operators.skew import join_lookup

WORDS_PER_BLOCK = 8
BITS_PER_KEY = 12
MAX_BLOCKS = 1 << 19


class BloomFilter:
    """A Bloom filter over a DataFrame's `key` column. The input is scanned more than once, so materialize it first."""

    def __init__(self, df: DataFrame, key: str, max_blocks: int = MAX_BLOCKS):
        self.key = key
        self.n_blocks = min(
            max(math.ceil(df.count() * BITS_PER_KEY / (64 * WORDS_PER_BLOCK)), 1),
            max_blocks,
        )
        words = [F.bit_or(mask).alias(name) for name, mask in self._bits().items()]
        self.blocks = df.groupBy(self._block().alias("number")).agg(*words)

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add `flag_col`, which is false only if the row's key has no match. The key type must match the filter's."""
        block_col = unique_column_name(df, "block")
        block = F.col(block_col)
        blocks_df = F.broadcast(self.blocks.select(F.struct("*").alias(block_col)))
        all_bits_set = reduce(
            operator.and_,
            (block[word].bitwiseAND(mask) != 0 for word, mask in self._bits().items()),
        )
        probed_df = df.join(blocks_df, self._block() == block["number"], "left")
        return probed_df.withColumn(
            flag_col,
            F.coalesce(all_bits_set, F.lit(False)) & F.col(self.key).isNotNull(),
        ).drop(block_col)

    def possible_hits(self, df: DataFrame) -> DataFrame:
        flag_col = unique_column_name(df, "possible")
        return self.mark(df, flag_col).where(F.col(flag_col)).drop(flag_col)

    def _block(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.n_blocks))

    def _bits(self) -> dict[str, Column]:
        """Return a single-bit mask for each word, positioned by six bits of a second hash."""
        second_hash = F.xxhash64(F.xxhash64(self.key))
        one = F.lit(1).cast("long")
        shifts = (
            F.shiftright(second_hash, 6 * word).bitwiseAND(63).cast("int")
            for word in range(WORDS_PER_BLOCK)
        )
        return {
            f"word_{word}": F.call_function("shiftleft", one, shift)
            for word, shift in enumerate(shifts)
        }


def bloom_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Left join to a materialized lookup table with unique keys, without shuffling rows the Bloom filter rejects."""
    flag_col = unique_column_name(df, "possible")
    flagged_df = BloomFilter(lookup_df, key, max_blocks).mark(df, flag_col)
    joined_df = join_lookup(flagged_df.where(F.col(flag_col)), lookup_df, [key], "left")
    return joined_df.unionByName(
        flagged_df.where(~F.col(flag_col)), allowMissingColumns=True
    ).select(
        *(F.col(f"`{name.replace('`', '``')}`") for name in df.columns),
        *lookup_df.drop(key).columns,
    )
