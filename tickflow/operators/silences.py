"""Silences: spans of time in which a symbol has no ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.times import from_micros, micros
from tickflow.windows import MICROS_PER_SECOND

LIMIT_SECONDS = 60
DELAY_SECONDS = 10


def silences(activity: DataFrame, limit_seconds: int = LIMIT_SECONDS, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """One row per silence of more than ``limit_seconds``.

    ``activity`` has symbol, first_tick and last_tick, one row per symbol and
    window of at most ``limit_seconds`` with a tick. Longer silences always
    lie between two such windows. A symbol that has not come back is silent
    once its last tick is ``limit_seconds`` older than the watermark, which
    trails the latest tick of all symbols by ``delay_seconds``. Columns:
    symbol, silent_from, resumed_at (null while the silence lasts).
    """
    limit_us = limit_seconds * MICROS_PER_SECOND
    latest = activity.agg(F.max(micros("last_tick"))).scalar()
    next_tick = F.lead(micros("first_tick")).over(Window.partitionBy("symbol").orderBy("first_tick"))
    gaps = activity.select("symbol", micros("last_tick").alias("from_us"), next_tick.alias("next_us"))
    over = F.col("next_us") - F.col("from_us") > limit_us
    lasting = F.col("next_us").isNull() & (F.col("from_us") + limit_us <= latest - delay_seconds * MICROS_PER_SECOND)
    return gaps.where(over | lasting).select(
        "symbol", from_micros("from_us").alias("silent_from"), from_micros("next_us").alias("resumed_at"))
