"""Pre-filter the few rows that may match a set of keys, so the remaining rows avoid a shuffle.

The keys' 64-bit hashes go into a blocked Bloom filter (Putze et al., 2007) of bounded size, which is broadcast. It has
no false negatives. The false positive rate grows with the number of keys, which affects performance but not correctness.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from hazegrid.storage import snapshot

_WORD_BITS = 19  # at most half a million words; the false positive rate is about 1 in 15 at five million keys
_WORD = f"shiftrightunsigned(_digest, {64 - _WORD_BITS})"
_HASH_BIT_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))" for shift in (0, 6, 12)
)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter, stored sparsely as its non-zero `words`."""

    words: DataFrame

    @classmethod
    def of(cls, hashes: DataFrame) -> Self:
        """Build a Bloom filter from the hashes in the `digest` column."""
        words = hashes.selectExpr("digest AS _digest").groupBy(
            expr(f"{_WORD} AS _word")
        )
        return cls(
            snapshot(words.agg(expr(f"bit_or({_HASH_BIT_MASK}) AS _bits")), "sieve")
        )

    @classmethod
    def of_repeats(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Build a Bloom filter from the `xxhash64` of duplicate keys. Only key hashes are shuffled."""
        return cls.of(
            rows.groupBy(xxhash64(*keys).alias("digest")).count().filter("count > 1")
        )

    def split(self, rows: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into (possible matches, definite non-matches). Rows with equal hashes stay together."""
        # Use an outer join: a semi-join would be pushed down, duplicating the string parsing for every bit.
        joined = rows.withColumn("_digest", key_hash).join(
            broadcast(self.words), expr(f"{_WORD} = _word"), "left"
        )
        may_match = expr(f"(~coalesce(_bits, 0L) & ({_HASH_BIT_MASK})) = 0")
        return tuple(
            joined.filter(condition).drop("_digest", "_word", "_bits")
            for condition in (may_match, ~may_match)
        )
