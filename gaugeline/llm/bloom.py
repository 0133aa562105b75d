"""A Bloom filter of bounded size, built by Spark and probed in NumPy."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, shiftrightunsigned

# Cap at 2^22 64-bit words (32 MiB). Overfilling adds false positives, but never false negatives.
_MAX_ADDRESS_BITS = 22
# The top bits of a hash select a word; the 6 bits at each offset select one bit in that word.
_BIT_PICKS = (16, 22, 28, 34)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes whose lookups may return false positives."""

    words: Broadcast
    address_bits: int

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> "BloomFilter":
        """Build a filter from a column of uniformly distributed 64-bit hashes."""
        address_bits = min(_MAX_ADDRESS_BITS, rows.count().bit_length() + 2)
        bits = (
            f"shiftleft(1L, int(shiftright({column}, {offset}) & 63))"
            for offset in _BIT_PICKS
        )
        mask = " | ".join(bits)
        address = shiftrightunsigned(column, 64 - address_bits).alias("address")
        nonzero_words = (
            rows.groupBy(address).agg(expr(f"bit_or({mask}) AS bits")).toArrow()
        )
        words = np.zeros(1 << address_bits, np.int64)
        words[nonzero_words["address"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(
            rows.sparkSession.sparkContext.broadcast(words.view(np.uint64)),
            address_bits,
        )

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test unsigned ``hashes`` for membership; False means definitely not in the set."""
        words = self.words.value[(hashes >> (64 - self.address_bits)).view(np.int64)]
        matches = np.ones(len(hashes), np.uint64)
        for offset in _BIT_PICKS:
            matches &= words >> (hashes >> offset & 63)
        return matches.astype(bool)

    def admits(self, hashes: Column) -> Column:
        """Apply :meth:`may_hold` to a column of non-null 64-bit integers."""

        @arrow_udf("BOOLEAN")
        def probe(values: pa.Array) -> pa.Array:
            return pa.array(self.may_hold(values.to_numpy().view(np.uint64)))

        return probe(hashes)
