"""Partitioned Bloom filters (Bloom, 1970) as column expressions: one bitmap per hash function, stored as longs.

At `CAPACITY` keys, a filter uses 24 bits per key and has a false positive rate of about 1 in 8,500.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

CAPACITY = 8192
_N_HASHES = 6
_N_BITS = 32_768  # the size of Spark's bitmaps
_N_WORDS = _N_BITS // 64


def _bit_position_sql(key: str, hash_index: int) -> str:
    return f"(xxhash64({hash_index}, {key}) & {_N_BITS - 1})"


def bloom_filter_agg(key: str) -> Column:
    """Aggregate a group's keys into a Bloom filter."""
    bitmaps = ", ".join(
        f"bitmap_construct_agg({_bit_position_sql(key, hash_index)})"
        for hash_index in range(_N_HASHES)
    )
    words = f"transform(sequence(0, {_N_WORDS - 1}), at -> bigint(conv(hex(substring(bitmap, 8 * at + 1, 8)), 16, -10)))"
    return expr(f"flatten(transform(array({bitmaps}), bitmap -> {words}))")


def might_contain(bloom_filter: str, key: str) -> Column:
    """Test whether `key` may be in the filter. False positives are rare; false negatives never occur."""
    positions = [_bit_position_sql(key, hash_index) for hash_index in range(_N_HASHES)]
    return expr(
        " AND ".join(
            # Words are big-endian: a bitmap's first byte is the most significant byte of its word.
            f"getbit({bloom_filter}[{hash_index * _N_WORDS} + int({position} div 64)], int({position} & 63) ^ 56) = 1"
            for hash_index, position in enumerate(positions)
        )
    )
