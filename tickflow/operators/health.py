"""How complete and how prompt the feed of each symbol is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.times import floor_div, micros
from tickflow.windows import MICROS_PER_SECOND

DELAY_PERCENTS = {"median_delay": 50, "p99_delay": 99}
SPAN_SECONDS = 900


def exact_percentiles(values: DataFrame, percents: dict[str, int], width: int = MICROS_PER_SECOND) -> DataFrame:
    """For each symbol, the smallest ``value`` that so many percent of its values do not exceed.

    ``values`` has symbol (may be null) and a long ``value``. A histogram
    with bins of ``width`` tells in which bin each percentile lies; only the
    values of that bin are then counted one by one. So a task orders the bins
    of a symbol, or the distinct values of one bin, but never all its values.
    """
    def counted(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
        """Rows of each ``value`` and rows up to it, by ``keys``."""
        up_to = Window.partitionBy(*keys).orderBy(value)
        return rows.groupBy(*keys, value).agg(F.count("*").alias("rows")).withColumn("up_to", F.sum("rows").over(up_to))

    binned = values.withColumn("bin", floor_div(F.col("value"), width))
    bins = counted(binned, ["symbol"], "bin").withColumn("all", F.sum("rows").over(Window.partitionBy("symbol")))
    wanted = F.explode(F.create_map(*(F.lit(x) for item in percents.items() for x in item))).alias("name", "percent")
    needed = F.col("percent") * F.col("all")
    picked = bins.select("*", wanted).where((100 * F.col("up_to") >= needed) & (100 * (F.col("up_to") - F.col("rows")) < needed)).select(
        F.col("symbol").alias("s"), F.col("bin").alias("b"), "name", needed.alias("needed"), (F.col("up_to") - F.col("rows")).alias("before"))
    inside = binned.join(picked, F.col("symbol").eqNullSafe(F.col("s")) & (F.col("bin") == F.col("b")))
    reached = counted(inside, ["symbol", "name", "needed", "before"], "value").where(
        100 * (F.col("before") + F.col("up_to")) >= F.col("needed"))
    return reached.groupBy("symbol").agg(*(F.min(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in percents))


def longest_gaps(times: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """For each symbol, the greatest difference between neighbouring ``t_us``; null for a single row.

    Gaps are found inside spans of 15 minutes and then between the last row
    of one span and the first of the next, so no task orders a whole symbol.
    """
    spans = times.withColumn("span", floor_div(F.col("t_us"), span_seconds * MICROS_PER_SECOND))
    before = F.lag("t_us").over(Window.partitionBy("symbol", "span").orderBy("t_us"))
    edges = spans.withColumn("gap", F.col("t_us") - before).groupBy("symbol", "span").agg(
        F.max("gap").alias("gap"), F.min("t_us").alias("first"), F.max("t_us").alias("last"))
    between = F.col("first") - F.lag("last").over(Window.partitionBy("symbol").orderBy("span"))
    return edges.withColumn("between", between).groupBy("symbol").agg(F.max(F.greatest("gap", "between")).alias("longest_silence"))


def feed_health(ticks: DataFrame) -> DataFrame:
    """One row per symbol exactly as sent; ticks without a symbol form one row.

    Rows that share ``msg_offset`` are copies of one tick. Columns: symbol,
    ticks, copies, null_prices, null_times, and in seconds median_delay,
    p99_delay (arrival minus event time) and longest_silence (between
    neighbouring event times); these are null without event times.
    """
    once = ticks.groupBy("msg_offset").agg(
        F.count("*").alias("rows"), F.first(F.struct("symbol", "price", "event_time", "ingested_at")).alias("tick"),
    ).select("rows", "tick.*")
    counts = once.groupBy("symbol").agg(
        F.count("*").alias("ticks"), F.sum(F.col("rows") - 1).alias("copies"),
        F.count_if(F.col("price").isNull()).alias("null_prices"), F.count_if(F.col("event_time").isNull()).alias("null_times"))
    timed = once.where(F.col("event_time").isNotNull()).select(
        "symbol", micros("event_time").alias("t_us"), (micros("ingested_at") - micros("event_time")).alias("value"))
    parts = (exact_percentiles(timed, DELAY_PERCENTS), longest_gaps(timed))

    def with_part(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnRenamed("symbol", "s")
        return left.join(right, F.col("symbol").eqNullSafe(F.col("s")), "left").drop("s")

    report = reduce(with_part, parts, counts)
    seconds = [(F.col(c) / MICROS_PER_SECOND).alias(c) for c in (*DELAY_PERCENTS, "longest_silence")]
    return report.select("symbol", "ticks", "copies", "null_prices", "null_times", *seconds)
