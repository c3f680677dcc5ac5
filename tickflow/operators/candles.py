"""Open, high, low and close prices over tumbling windows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.times import floor_div, from_micros, micros
from tickflow.operators.stats import lengths_column
from tickflow.windows import MICROS_PER_SECOND, lengths_of


def price_candles(ticks: DataFrame, lengths=None) -> DataFrame:
    """One candle per symbol, length and window with a tick.

    ``ticks`` holds counted ticks. The tick with the earliest time opens a
    window and the one with the latest closes it; among equal times the
    smallest and the greatest offset count. NaN is greater than any number.

    Ticks are grouped once, into windows of the greatest common length. As
    every longer window consists of whole ones, its candle is put together
    from theirs, so the six lengths cost little more than one. Columns:
    symbol, window, timestamp (window end), open, high, low, close, ticks.
    """
    lengths = lengths_of(lengths)
    step_us = math.gcd(*(seconds for _, seconds in lengths)) * MICROS_PER_SECOND

    def place(price):
        return F.struct(micros("event_time").alias("t_us"), "msg_offset", price)

    steps = ticks.groupBy("symbol", floor_div(micros("event_time"), step_us).alias("step")).agg(
        F.min(place("price")).alias("first"), F.max(place("price")).alias("last"),
        F.max("price").alias("high"), F.min("price").alias("low"), F.count("*").alias("ticks"))
    per_length = steps.select("*", F.inline(lengths_column(lengths)))
    end_us = (floor_div(F.col("step") * step_us, F.col("len_us")) + 1) * F.col("len_us")
    candles = per_length.groupBy("symbol", "window", end_us.alias("end_us")).agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.max("high").alias("high"), F.min("low").alias("low"), F.sum("ticks").alias("ticks"))
    return candles.select(
        "symbol", "window", from_micros("end_us").alias("timestamp"), F.col("first.price").alias("open"),
        "high", "low", F.col("last.price").alias("close"), "ticks")
