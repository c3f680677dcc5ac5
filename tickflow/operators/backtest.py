"""What trading on z-scores would have earned: buy stretched falls, sell once the price is back at its mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.times import floor_div, from_micros, micros
from tickflow.operators.alerts import DEFAULT_THRESHOLD, SPAN_SECONDS, finite_scores
from tickflow.windows import MICROS_PER_SECOND


def reversion_trades(scores: DataFrame, threshold: float = DEFAULT_THRESHOLD, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """One row per purchase, with its sale if there was one.

    ``scores`` has msg_offset, symbol, timestamp, window, tick_price and
    zscore_price; null and non-finite scores are skipped. Each symbol and
    window label is traded on its own, in order of time, then offset. While
    nothing is held, a score of at most ``-threshold`` buys. The next score of
    at least 0 sells. Other scores change nothing.

    A purchase is thus the first of several low scores without a sale between
    them. Purchases and sales are found inside spans of 15 minutes first. Only
    the first and last signal of a span depend on other spans, so just those
    are put in order over the whole time, and a busy symbol is spread over its
    spans. Columns: symbol, window, entry_offset, entered, entry_price,
    exit_offset, exited, exit_price, gain (null if never sold or bought at 0).
    """
    series = ["symbol", "window"]
    z = F.col("zscore_price")
    signals = finite_scores(scores).select(
        *series, F.struct(micros("timestamp").alias("t_us"), "msg_offset", F.col("tick_price").alias("price")).alias("tick"),
        F.when(z <= -threshold, True).when(z >= 0, False).alias("low"),
    ).where(F.col("low").isNotNull()).withColumn("span", floor_div(F.col("tick.t_us"), span_seconds * MICROS_PER_SECOND))

    in_span = Window.partitionBy(*series, "span").orderBy("tick")
    turns = signals.withColumn("before", F.lag("low").over(in_span)).where(
        F.col("before").isNull() | (F.col("before") != F.col("low")))
    # Low and high signals now alternate, so the one after a purchase is its sale.
    turns = turns.withColumn("after", F.lead("tick").over(in_span))
    at_edge = F.col("before").isNull() | F.col("after").isNull()

    # Purchases that depend on their own span only keep to a lane for it, so that the scores are read once.
    lane = [*series, "lane"]
    forward = Window.partitionBy(*lane).orderBy("tick")
    later = Window.partitionBy(*lane).orderBy(F.desc("tick")).rowsBetween(Window.unboundedPreceding, -1)
    first_sale = F.when(F.col("low"), F.col("after")).otherwise(F.col("tick"))
    trades = (
        turns.where(at_edge | F.col("low")).withColumn("lane", F.when(~at_edge, F.col("span")))
        # A later signal of a span follows one of the other kind, so only the first can find something held.
        .withColumn("held", F.col("before").isNull() & F.coalesce(F.lag("low").over(forward), F.lit(False)))
        .withColumn("sale", first_sale)
        .withColumn("after", F.coalesce("after", F.last("sale", ignorenulls=True).over(later)))
        .where(F.col("low") & ~F.col("held"))
    )
    bought, sold = F.col("tick.price"), F.col("after.price")
    return trades.select(
        *series, F.col("tick.msg_offset").alias("entry_offset"), from_micros("tick.t_us").alias("entered"),
        bought.alias("entry_price"), F.col("after.msg_offset").alias("exit_offset"),
        from_micros("after.t_us").alias("exited"), sold.alias("exit_price"),
        F.when(bought != 0, sold / F.when(bought != 0, bought) - 1).alias("gain"))


def gains_per_window(trades: DataFrame) -> DataFrame:
    """Purchases, sales and mean gain of each window label."""
    return trades.groupBy("window").agg(
        F.count("*").alias("purchases"), F.count("exit_offset").alias("sales"), F.avg("gain").alias("mean_gain"))
