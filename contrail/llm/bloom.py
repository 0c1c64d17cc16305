"""Blocked Bloom filters built and probed with Spark expressions.

A block is one 64-bit word: a key sets and tests BITS_PER_KEY bits of a single block.
The filter is one binary constant, so it reaches every task with the plan. Its size
follows the number of keys up to MAX_BLOCKS, 8 MB; with five million keys about one foreign key in a hundred passes. Callers
remove these false hits by an exact join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 20
BITS_PER_KEY = 4


def _mask(key: Column) -> Column:
    """The bits of a block that a 64-bit key hash sets: six bits of the hash name each."""
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        bit = F.shiftright(key, 6 * i).bitwiseAND(F.lit(63).cast("long")).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask


def _block(key: Column, blocks: int) -> Column:
    return F.shiftrightunsigned(key, 6 * BITS_PER_KEY).bitwiseAND(F.lit(blocks - 1).cast("long"))


def blocks_for(keys: int) -> int:
    """Blocks for so many keys: one each, as a power of two up to MAX_BLOCKS."""
    return min(MAX_BLOCKS, 1 << max(6, (max(1, keys) - 1).bit_length()))


def build(hashes: DataFrame, blocks: int) -> Column:
    """The filter of a one-column table of 64-bit key hashes, as a constant for other plans.

    Spark merges the keys of each block; the driver only sees the finished blocks, at most MAX_BLOCKS.
    """
    key = F.col(hashes.columns[0])
    filled = hashes.select(_block(key, blocks).alias("block"), _mask(key).alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("bits"))
    found = filled.toArrow()
    words = np.zeros(blocks, dtype=np.int64)
    words[found.column("block").to_numpy()] = found.column("bits").to_numpy()
    return F.lit(words.astype(">i8").tobytes())


def may_contain(filter_words: Column, blocks: int, key: Column) -> Column:
    """False only if no key with this hash was put into the filter."""
    mask = _mask(key)
    word = F.substring(filter_words, (_block(key, blocks) * 8 + 1).cast("int"), F.lit(8))
    return F.conv(F.hex(word), 16, -10).cast("long").bitwiseAND(mask) == mask
