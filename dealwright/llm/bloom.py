"""A blocked Bloom filter, built and probed with DataFrame functions.

Each key hashes to one 512-bit block and sets one bit in each of the block's eight words (Putze,
Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). A probe is therefore
one lookup in a broadcast table of blocks.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.expressions import alias_columns
from dealwright.llm.tables import materialize_compressed
from dealwright.primitives.frames import attach

# 32 MiB cap. Beyond 17 million keys, false positives increase but there are no false negatives.
MAX_BLOCKS = 2**19
_WORDS_PER_BLOCK = 8


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``size`` blocks on the column ``key``. Only non-empty blocks are stored."""

    blocks: DataFrame
    size: int
    key: str

    @classmethod
    def of(cls, df: DataFrame, key: str, bits_per_key: float = 16) -> "BloomFilter":
        """Build a filter on ``key``. At 16 bits per key, the false positive rate is about 0.1%."""
        num_blocks = min(
            max(math.ceil(df.count() * bits_per_key / (64 * _WORDS_PER_BLOCK)), 1),
            MAX_BLOCKS,
        )
        word_aggs = {
            f"_word{i}": f"bit_or({_bit_mask_sql(i)})" for i in range(_WORDS_PER_BLOCK)
        }
        blocks = (
            _with_bloom_hashes(df, key, num_blocks)
            .groupBy("_block")
            .agg(*alias_columns(**word_aggs))
        )
        return cls(materialize_compressed(blocks), num_blocks, key)

    def possible(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self._probed(df).filter("_passes").select(*df.columns)

    def impossible(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._probed(df).filter("NOT _passes").select(*df.columns)

    def _probed(self, df: DataFrame) -> DataFrame:
        all_bits_set = " AND ".join(
            f"(_word{i} & {_bit_mask_sql(i)}) != 0" for i in range(_WORDS_PER_BLOCK)
        )
        return (
            _with_bloom_hashes(df, self.key, self.size)
            .join(F.broadcast(self.blocks), "_block", "left")
            .withColumn("_passes", F.expr(f"coalesce({all_bits_set}, false)"))
        )


def bloom_left_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Left join using a Bloom filter so that most unmatched rows skip the shuffle.

    ``right`` should already be materialized and match only a minority of the rows in ``left``.
    """
    bloom = BloomFilter.of(right, join_key)
    joined = attach(bloom.possible(left), right, join_key)
    return joined.unionByName(bloom.impossible(left), allowMissingColumns=True)


def _with_bloom_hashes(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    hashes = alias_columns(
        _block=f"pmod(xxhash64({key}), {num_blocks})", _bits=f"xxhash64(1, {key})"
    )
    return df.select("*", *hashes)


def _bit_mask_sql(word_index: int) -> str:
    return f"shiftleft(1L, int(shiftright(_bits, {6 * word_index}) & 63))"
