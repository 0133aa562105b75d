"""Bitmap prefiltering to avoid shuffling readings that can't match the other side of a join.

The other side's (series, hour) pairs are hashed into a fixed-size bitmap that can be broadcast
regardless of row count. As in a Bloom filter, collisions cause false positives, which cost extra
work, but never false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    pmod,
    shiftright,
    xxhash64,
)

from gaugeline.functions.time import HOUR, period_index

# Each hour bucket has its own words, so busy recent hours don't saturate older ones. 4 MiB total.
_WORDS_PER_HOUR = 1024
_HOUR_BUCKETS = 512


def prefilter_by_bitmap(readings: DataFrame, other: DataFrame) -> DataFrame:
    """Return the readings whose series and hour occur in ``other``, allowing false positives."""
    return _join_bitmap(readings, other, "semi")


def anti_join_readings(readings: DataFrame, other: DataFrame) -> DataFrame:
    """Perform an exact anti join on series and timestamp, shuffling only the bitmap matches."""
    unmatched = prefilter_by_bitmap(readings, other).join(
        other.select("series", "ts"), ["series", "ts"], "anti"
    )
    return _join_bitmap(readings, other, "anti").unionByName(unmatched)


def _join_bitmap(readings: DataFrame, other: DataFrame, how: str) -> DataFrame:
    bucket_offset = pmod(period_index("ts", HOUR), _HOUR_BUCKETS) * _WORDS_PER_HOUR
    word_index = bucket_offset + pmod(
        shiftright(xxhash64("series"), 6), _WORDS_PER_HOUR
    )
    bit_mask = expr("shiftleft(1L, int(xxhash64(series) & 63))")
    bitmap = other.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return readings.join(broadcast(bitmap), is_bit_set, how)
