"""Bitmap sets of the seven-digit record keys used in work logs.

There are only ten million possible keys. At 64 keys per row, a bitmap has at most 156,250 rows of two numbers (2.5 MB)
regardless of log size. It can therefore always be broadcast, so claims are checked against it without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS_PER_WORD = 64


def build_key_bitmap(df: DataFrame, key_col: str) -> DataFrame:
    """Build a (word, bits) bitmap of the seven-digit keys in a string column."""
    word_index, bit_offset = _get_bit_position(key_col)
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset))
    return df.groupBy(word_index.alias("word")).agg(bits.alias("bits"))


def with_membership_flag(
    df: DataFrame, key_col: str, bitmap: DataFrame, output_col: str
) -> DataFrame:
    """Flag rows whose key is in the bitmap. Keys compare as strings: '123' and ' 0000123' do not match '0000123'."""
    word_index, bit_offset = _get_bit_position(key_col)
    joined = df.join(F.broadcast(bitmap), word_index == F.col("word"), "left")
    return joined.select(
        *df.columns, F.bit_get("bits", bit_offset).eqNullSafe(1).alias(output_col)
    )


def _get_bit_position(key_col: str) -> tuple[Column, Column]:
    numeric_key = F.when(
        F.col(key_col).rlike(r"\A\d{7}\z"), F.col(key_col).try_cast("int")
    )
    return F.floor(numeric_key / _BITS_PER_WORD), numeric_key % _BITS_PER_WORD
