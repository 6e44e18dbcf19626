"""A blocked Bloom filter, built and probed in Spark, that filters out non-matching rows before an exact join.

Each key hashes to one 512-bit block and sets one bit in each of its eight words, so a probe touches one cache line
(Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
"""

from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tendermill.operators.joins import lookup_join
from tendermill.sources.folders import Location, write_and_read

MAX_FILTER_BYTES = 64 << 20
_WORDS_PER_BLOCK = 8
_BYTES_PER_BLOCK = 8 * _WORDS_PER_BLOCK


class BlockedBloomFilter:
    """A Bloom filter over column ``key`` of ``keys_df``, which should be materialized as it is read more than once.

    The filter is broadcast and its bit array is capped at ``max_bytes`` regardless of the number of keys. Beyond
    that, additional keys only increase the false positive rate.
    """

    def __init__(
        self,
        keys_df: DataFrame,
        key: str,
        bits_per_key: int = 16,
        max_bytes: int = MAX_FILTER_BYTES,
    ):
        target_bytes = min(keys_df.count() * bits_per_key / 8, max_bytes)
        self.n_blocks = max(1, ceil(target_bytes / _BYTES_PER_BLOCK))
        key_hash = xxhash64(key)
        block = pmod(key_hash, lit(self.n_blocks))
        masks = self._masks(xxhash64(key_hash))
        words = [bit_or(mask).alias(name) for name, mask in masks.items()]
        self._blocks = broadcast(keys_df.groupBy(block.alias("_block")).agg(*words))
        bits_set = [col(name).bitwiseAND(mask) != 0 for name, mask in masks.items()]
        self._is_hit = reduce(and_, bits_set, block == col("_block"))

    @staticmethod
    def _masks(hash_bits: Column) -> dict[str, Column]:
        """Return a single-bit mask for each word of a block, each derived from a separate six bits of the hash."""
        bit_positions = [
            shiftright(hash_bits, 6 * word).bitwiseAND(63).cast("int")
            for word in range(_WORDS_PER_BLOCK)
        ]
        one = lit(1).cast("long")
        return {
            f"_word_{word}": call_function("shiftleft", one, position)
            for word, position in enumerate(bit_positions)
        }

    def possible_hits(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        # A semi join would be pushed below the projection that computes the key, re-evaluating it for every word.
        return rows.join(self._blocks, self._is_hit).select(*rows.columns)

    def certain_misses(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter, the complement of :meth:`possible_hits`."""
        return (
            rows.join(self._blocks, self._is_hit, "left")
            .filter("_block IS NULL")
            .select(*rows.columns)
        )


def filter_duplicate_keys(rows: DataFrame, key: str, work_dir: Location) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once. Intended for tables in which most keys are unique.

    Only the key column is shuffled for counting. Intermediate tables are written under ``work_dir``.
    """
    rows = write_and_read(rows, work_dir / "all")
    duplicate_keys_df = write_and_read(
        rows.groupBy(key).count().filter("count > 1").select(key), work_dir / "keys"
    )
    candidates_df = BlockedBloomFilter(duplicate_keys_df, key).possible_hits(rows)
    # A semi join would be pushed below the Bloom filter join, causing every row to be shuffled.
    return write_and_read(
        lookup_join(candidates_df, duplicate_keys_df, [key], "inner"),
        work_dir / "shared",
    )
