"""Bloom filter pruning that avoids shuffling rows whose join key cannot be in the lookup table.

The table's keys are stored in a blocked Bloom filter, with one Spark bitmap per block. All bits for a key
are in the same block, so rows are tested with a broadcast join on the block id, entirely within the JVM.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viatica.scratch import materialize

# Spark's bitmaps have 2 ** 15 bits.
_BIT_POSITION_BITS = 15
_BLOCK_BYTES = 2**_BIT_POSITION_BITS // 8
_N_HASHES = 3
# Gives a false positive rate of about 1 in 200.
_BYTES_PER_KEY = 2
# At this load the false positive rate is 1 in 7. Beyond it, the filter isn't worth scanning the input twice.
_MAX_KEYS_PER_BYTE = 2


def split_by_keys(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], max_bytes: int = 32 * 2**20
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in the materialized ``lookup_df`` and rows whose key definitely is not.

    Each row appears in exactly one result. Key types must match on both sides. The filter is capped at
    ``max_bytes``, with a minimum of one block. If there are too many keys to fit, all rows go to the first result.
    """
    n_keys = lookup_df.count()
    if n_keys > _MAX_KEYS_PER_BYTE * max_bytes:
        return df, df.filter(F.lit(False))
    n_blocks = max(min(_BYTES_PER_KEY * n_keys, max_bytes) // _BLOCK_BYTES, 1)
    block_id = F.pmod(F.hash(*on), F.lit(n_blocks))
    positions = [
        F.shiftright(F.xxhash64(*on), _BIT_POSITION_BITS * i).bitwiseAND(
            2**_BIT_POSITION_BITS - 1
        )
        for i in range(_N_HASHES)
    ]
    key_bits = lookup_df.select(
        block_id.alias("_block"), F.explode(F.array(*positions)).alias("place")
    )
    bitmaps = materialize(
        key_bits.groupBy("_block").agg(F.bitmap_construct_agg("place").alias("_bits"))
    )

    joined = df.withColumn("_block", block_id).join(
        F.broadcast(bitmaps), "_block", "left"
    )
    may_match = reduce(
        operator.and_,
        (_is_bit_set(F.col("_bits"), position.cast("int")) for position in positions),
    ).eqNullSafe(True)
    return joined.filter(may_match).drop("_block", "_bits"), joined.filter(
        ~may_match
    ).drop("_block", "_bits")


def _is_bit_set(bitmap: Column, position: Column) -> Column:
    byte = F.conv(
        F.hex(F.substring(bitmap, F.shiftright(position, 3) + 1, 1)), 16, 10
    ).cast("int")
    return F.bit_get(byte, position % 8) == 1
