"""Corrected statistics for windows whose live statistics missed late ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.times import floor_div, from_micros, micros
from tickflow.operators.stats import lengths_column
from tickflow.windows import lengths_of

WINDOW = ["symbol", "window", "end_us"]


def moments(ticks: DataFrame) -> DataFrame:
    """Mergeable statistics of each window: ticks, mean, squares (squared deviations from it), lowest, highest."""
    return ticks.groupBy(*WINDOW).agg(
        F.count("price").alias("ticks"), F.avg("price").alias("mean"), (F.var_pop("price") * F.count("price")).alias("squares"),
        F.min("price").alias("lowest"), F.max("price").alias("highest"))


def merged(a, b):
    """The moments of two disjoint sets of ticks together; ``b`` may be null."""
    ticks = a["ticks"] + b["ticks"]
    apart = b["mean"] - a["mean"]
    both = F.struct(
        ticks.alias("ticks"), (a["mean"] + apart * b["ticks"] / ticks).alias("mean"),
        (a["squares"] + b["squares"] + apart * apart * a["ticks"] * b["ticks"] / ticks).alias("squares"),
        F.least(a["lowest"], b["lowest"]).alias("lowest"), F.greatest(a["highest"], b["highest"]).alias("highest"))
    return F.when(b.isNull(), a).otherwise(both)


def deviation(m):
    """Sample standard deviation: null for one tick, exactly 0 for equal prices."""
    return F.when(m["ticks"] > 1, F.when(m["lowest"] == m["highest"], 0.0).otherwise(F.sqrt(m["squares"] / (m["ticks"] - 1))))


def late_corrections(ticks: DataFrame, lengths=None) -> DataFrame:
    """One row for each window that holds a tick which came too late for the live statistics.

    ``ticks`` has symbol, price, event_time and the ``watermark`` that each
    met on arrival; a tick is late for a length if its window had ended by
    then. Only windows with late ticks are recomputed, from the moments of
    their late ticks merged with those of the others. Columns: symbol,
    window, timestamp (window end), avg_price, std_price, live_avg_price,
    live_std_price (null if all ticks were late), late_ticks.
    """
    per_length = ticks.select("symbol", "price", "watermark", micros("event_time").alias("t_us"), F.inline(lengths_column(lengths_of(lengths))))
    placed = per_length.withColumn("end_us", (floor_div(F.col("t_us"), F.col("len_us")) + 1) * F.col("len_us"))
    is_late = F.coalesce(F.col("end_us") <= micros("watermark"), F.lit(False))
    late = moments(placed.where(is_late))
    live = moments(placed.where(~is_late).join(late.select(*WINDOW), WINDOW, "left_semi"))
    both = late.select(*WINDOW, F.struct(*late.columns[3:]).alias("late")).join(
        live.select(*WINDOW, F.struct(*live.columns[3:]).alias("live")), WINDOW, "left")
    whole = both.withColumn("whole", merged(F.col("late"), F.col("live")))
    return whole.select(
        "symbol", "window", from_micros("end_us").alias("timestamp"),
        F.col("whole.mean").alias("avg_price"), deviation(F.col("whole")).alias("std_price"),
        F.col("live.mean").alias("live_avg_price"), deviation(F.col("live")).alias("live_std_price"),
        F.col("late.ticks").alias("late_ticks"))
