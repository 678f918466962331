"""A blocked Bloom filter, built with an aggregation and applied with a broadcast join so that it stays in the JVM.

Each key sets a few bits in one 512-bit block (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007). The filter is a table with one row per block, so a membership test is a single lookup.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import exprs
from tillbook.sources.workspace import materialize

WORDS_PER_BLOCK = 8
BITS_PER_BLOCK = 64 * WORDS_PER_BLOCK

# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16
# Caps the broadcast bit array at 64 MB, which sustains BITS_PER_KEY up to 33 million keys. Beyond that there are still
# no false negatives, but the false positive rate rises: 2% at 64 million keys and 40% at 270 million.
MAX_BLOCKS = 2**20


@dataclass(frozen=True)
class BloomFilter:
    """A filter with `block_count` blocks and `probes` bits set per key. Only non-empty `blocks` are materialized."""

    blocks: DataFrame
    block_count: int
    probes: int
    key_type: str

    @classmethod
    def of(cls, df: DataFrame, key: str, expected_keys: int) -> BloomFilter:
        """Build a filter from the `key` column. `expected_keys` is only used for sizing and may be an estimate."""
        expected_keys = max(expected_keys, 1)
        block_count = min(
            math.ceil(expected_keys * BITS_PER_KEY / BITS_PER_BLOCK), MAX_BLOCKS
        )
        optimal_probes = round(
            math.log(2) * block_count * BITS_PER_BLOCK / expected_keys
        )
        probes = min(max(optimal_probes, 1), WORDS_PER_BLOCK)
        hashed_df = df.where(f"{key} IS NOT NULL").selectExpr(
            *_hash_exprs(key, block_count)
        )
        word_exprs = (
            f"bit_or({mask}) AS _word_{index}"
            for index, mask in enumerate(_bit_mask_exprs(probes))
        )
        blocks_df = materialize(
            hashed_df.groupBy(F.expr("_block AS _number")).agg(*exprs(*word_exprs))
        )
        return cls(
            blocks_df, block_count, probes, df.schema[key].dataType.simpleString()
        )

    def passing(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key matches the filter, including false positives. Requires no shuffle."""
        hashed_df = df.selectExpr(
            "*", *_hash_exprs(f"try_cast({key} AS {self.key_type})", self.block_count)
        )
        bit_checks = (
            f"{mask} & ~_word_{index} = 0"
            for index, mask in enumerate(_bit_mask_exprs(self.probes))
        )
        join_condition = F.expr(" AND ".join(["_block = _number", *bit_checks]))
        return hashed_df.join(
            F.broadcast(self.blocks), join_condition, "left_semi"
        ).drop("_block", "_bits")


def _hash_exprs(key: str, block_count: int) -> tuple[str, str]:
    return (
        f"pmod(xxhash64({key}), {block_count}) AS _block",
        f"xxhash64(1, {key}) AS _bits",
    )


def _bit_mask_exprs(probes: int) -> list[str]:
    """Build one bit mask expression per word, using six bits of the key's hash to select the bit.

    If there are fewer probes than words, the top hash bits select which words are used.
    """

    def build_mask(word_index: int) -> str:
        bit_expr = f"shiftleft(1L, int(shiftright(_bits, {6 * word_index}) & 63))"
        is_used = f"(shiftrightunsigned(_bits, 56) + {word_index}) % {WORDS_PER_BLOCK} < {probes}"
        return (
            bit_expr if probes == WORDS_PER_BLOCK else f"if({is_used}, {bit_expr}, 0L)"
        )

    return [build_mask(word_index) for word_index in range(WORDS_PER_BLOCK)]
