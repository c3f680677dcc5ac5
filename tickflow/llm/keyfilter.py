"""A bitmap of 64-bit keys of bounded size, to tell in a scan which rows can find a partner.

The bitmap has 1,024 bits or more for each key, but never over 16 MB, so it
may be sent to every executor. It has no false negatives; a false positive only
costs a row that the following join drops.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.llm.storage import frugal

BITS = 27
BUCKET_BYTES = 4096
BITS_PER_KEY = 1 << 10


def key_filter(keys: DataFrame, column: str, bits_per_key: int = BITS_PER_KEY) -> Broadcast:
    """Broadcast the bitmap of ``column``; null keys are left out.

    More ``bits_per_key`` pay off where each row tests many keys, such as all windows of a text.
    """
    place = F.shiftrightunsigned(F.col(column), 64 - BITS) + 1
    with frugal(keys.sparkSession):
        rows = (
            keys.where(F.col(column).isNotNull())
            .select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("position"))
            .groupBy("bucket").agg(F.bitmap_construct_agg("position").alias("bits"))
            .collect()
        )
    bitmap = np.zeros((1 << BITS) // 8, np.uint8)
    for row in rows:
        start = (row.bucket - 1) * BUCKET_BYTES
        bitmap[start:start + BUCKET_BYTES] = np.frombuffer(row.bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(folded(bitmap, bits_per_key))


def folded(bitmap: np.ndarray, bits_per_key: int) -> np.ndarray:
    """The bitmap with each eight neighbouring bits as one, again and again while it stays sparse."""
    while len(bitmap) > 8 and int(np.bitwise_count(bitmap).sum()) * bits_per_key <= len(bitmap):
        bitmap = np.packbits(bitmap != 0, bitorder="little")
    return bitmap


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit key may be among those of the filter."""
    bits = len(bitmap).bit_length() + 2
    place = keys >> np.uint64(64 - bits)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def in_filter(keys: Broadcast, column: Column) -> Column:
    """Whether a row's 64-bit key may be among those of the filter."""
    @F.pandas_udf(T.BooleanType())
    def held(values: pd.Series) -> pd.Series:
        return pd.Series(may_hold(keys.value, values.to_numpy(np.int64).view(np.uint64)))

    return held(column)


def keys_in_filter(keys: Broadcast, column: Column) -> Column:
    """Those 64-bit keys of a row's array that may be among those of the filter."""
    @F.pandas_udf(T.ArrayType(T.LongType()))
    def held(values: pd.Series) -> pd.Series:
        return pd.Series([v[may_hold(keys.value, v.view(np.uint64))] for v in values], dtype=object)

    return held(column)


def split_rows(docs: DataFrame, key: Column, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` in two parts: rows without a mark, and the others left-joined with ``marks`` by ``marks.mark_key``.

    Only rows whose key may be marked are shuffled. The second part has all
    columns of both; a false positive has null marks.
    """
    marked = in_filter(key_filter(marks, "mark_key"), key)
    return docs.where(~marked), docs.where(marked).join(marks, key == F.col("mark_key"), "left")
