"""Bloom filter pre-filtering to reduce shuffle when few rows can match a join.

The join keys of the other side are stored in a bounded-size Bloom filter, which is broadcast.
It affects only which rows are shuffled, never the result. The false positive rate grows with
the number of keys, reaching about 5% at ten million.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK_BITS = 18
_WORDS_PER_BLOCK = 4


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` on its columns and rows that definitely do not.

    Null is treated as a key value. Each output rescans ``df``, and neither shuffles it.
    """
    key_hash = F.xxhash64(*keys.columns)
    block_id = F.shiftrightunsigned(key_hash, 64 - _BLOCK_BITS)
    one = F.lit(1).cast("long")
    bit_masks = {
        f"_word_{i}": F.call_function(
            "shiftleft", one, F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        )
        for i in range(_WORDS_PER_BLOCK)
    }
    bloom_filter = keys.groupBy(block_id.alias("_sieve")).agg(
        *(F.bit_or(mask).alias(word) for word, mask in bit_masks.items())
    )
    all_bits_set = reduce(
        and_, (F.col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items())
    )
    is_candidate = F.coalesce(all_bits_set, F.lit(False))
    joined = df.join(F.broadcast(bloom_filter), block_id == F.col("_sieve"), "left")
    return tuple(
        joined.filter(condition).select(*df.columns)
        for condition in (is_candidate, ~is_candidate)
    )
