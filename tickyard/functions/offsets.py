"""Bitmaps of Kafka offsets or other sequence numbers, stored as 64-bit words.

Offsets are dense and stored nearly in order. Grouping by ``offset_word_index`` and aggregating with
``aggregate_offset_bitmap`` deduplicates like DISTINCT, but shuffles up to 64 times fewer rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, expr, shiftright, when

WORD_BITS = 64
_BLOCK_BITS = 18


def offset_block_index(offset_column: str = "kafka_offset") -> Column:
    """Return the offset's block index (262,144 offsets per block), used to partition tables for offset lookups."""
    return shiftright(offset_column, _BLOCK_BITS)


def offset_word_index(offset_column: str = "kafka_offset") -> Column:
    """Return the index of the bitmap word containing the offset."""
    return shiftright(offset_column, 6).alias("offset_word")


def offset_bitmask(offset_column: str = "kafka_offset") -> Column:
    """Return a 64-bit mask with only the offset's bit set."""
    return expr(f"shiftleft(1L, int({offset_column} & 63))")


def aggregate_offset_bitmap(condition: Column | None = None) -> Column:
    """Aggregate a word's offsets into a bitmap, optionally including only rows that match the condition."""
    return bit_or(
        offset_bitmask()
        if condition is None
        else when(condition, offset_bitmask()).otherwise(0)
    )


def count_distinct_offsets(bitmap_column: str) -> Column:
    """Count distinct offsets by summing the set bits across bitmap words."""
    return F.sum(bit_count(bitmap_column))
