"""Bloom filter pre-filtering, to avoid shuffling a large table when the join keys are too many to broadcast."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.sizing import MAX_BROADCAST_BYTES

# These values give a false positive rate of about 1%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 3

# A word and its index take 16 bytes. Beyond this cap, extra keys add false positives but never false negatives.
MAX_WORDS = MAX_BROADCAST_BYTES // 16


class BloomFilter:
    """A Bloom filter over the rows of `keys_df`, including nulls, stored as a broadcast table of 64-bit words.

    Filtered DataFrames must have key columns with the same names and types. Follow with an exact join to remove
    false positives.
    """

    def __init__(self, keys_df: DataFrame):
        num_words = min(max(math.ceil(keys_df.count() / KEYS_PER_WORD), 1), MAX_WORDS)
        hash_sql = f"xxhash64({', '.join(keys_df.columns)})"
        word_index = f"shiftrightunsigned({hash_sql}, {6 * BITS_PER_KEY}) % {num_words}"
        bit_positions = [
            f"int(shiftrightunsigned({hash_sql}, {6 * i}) & 63)"
            for i in range(BITS_PER_KEY)
        ]
        bitmask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        self._words = F.broadcast(
            keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
                F.expr(f"bit_or({bitmask}) AS _bits")
            )
        )
        self._passes = F.expr(
            " AND ".join(
                [
                    f"{word_index} = _word",
                    *(f"getbit(_bits, {position}) = 1" for position in bit_positions),
                ]
            )
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus any false positives."""
        return df.join(self._words, self._passes, "left_semi")

    def rest(self, df: DataFrame) -> DataFrame:
        """Return the rows that definitely match no key: the complement of `candidates`."""
        return df.join(self._words, self._passes, "left_anti")
