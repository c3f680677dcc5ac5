"""Alerts on unusual prices: unbroken runs of extreme z-scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.jsonvalues import is_finite
from tickflow.functions.times import floor_div, from_micros, micros
from tickflow.windows import MICROS_PER_SECOND

DEFAULT_THRESHOLD = 3.0
SPAN_SECONDS = 900
SCORE_DECIMALS = 6


def finite_scores(scores: DataFrame) -> DataFrame:
    """Scores that are numbers, rounded to six decimals."""
    return scores.where(F.col("zscore_price").isNotNull() & is_finite(F.col("zscore_price"))).withColumn(
        "zscore_price", F.round("zscore_price", SCORE_DECIMALS))


def zscore_alerts(scores: DataFrame, threshold: float = DEFAULT_THRESHOLD, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Longest runs of scores that are all at least ``threshold`` (high) or all at most its negative (low).

    ``scores`` has msg_offset, symbol, timestamp, window and zscore_price;
    null and non-finite scores are skipped and do not break a run. Scores of
    a symbol and window label are ordered by time, then offset.

    Runs are found inside spans of 15 minutes first. Only the first and last
    run of a span can continue beyond it, so just those are put in order
    over the whole time and joined where they touch. A busy symbol is spread
    over its spans, and the last step sees two rows for each of them.
    Columns: symbol, window, first_offset, direction, started, ended, ticks,
    peak_zscore (the score farthest from 0).
    """
    z = F.col("zscore_price")
    levelled = finite_scores(scores).select(
        "symbol", "window", micros("timestamp").alias("t_us"), "msg_offset", "zscore_price",
        F.when(z >= threshold, 1).when(z <= -threshold, -1).otherwise(0).alias("level"),
    ).withColumn("span", floor_div(F.col("t_us"), span_seconds * MICROS_PER_SECOND))

    def numbered(rows: DataFrame, keys: list[str], order: list[str], breaks) -> DataFrame:
        """``rows`` with ``run``, a number that rises where ``breaks`` holds."""
        ordered = Window.partitionBy(*keys).orderBy(*order)
        starts = rows.withColumn("starts", F.coalesce(breaks(ordered), F.lit(True)).cast("int"))
        return starts.withColumn("run", F.sum("starts").over(ordered)).drop("starts")

    series = ["symbol", "window"]
    span = [*series, "span"]
    place = F.struct("t_us", "msg_offset")
    inside = numbered(levelled, span, ["t_us", "msg_offset"], lambda w: F.col("level") != F.lag("level").over(w))
    runs = inside.groupBy(*span, "run", "level").agg(
        F.min(place).alias("first"), F.max("t_us").alias("ended_us"), F.count("*").alias("ticks"),
        F.min("zscore_price").alias("lowest"), F.max("zscore_price").alias("highest"),
    ).withColumn("last_run", F.max("run").over(Window.partitionBy(*span)))
    at_edge = (F.col("run") == 1) | (F.col("run") == F.col("last_run"))

    # Two runs of one span are apart even if their levels agree: others lie between them.
    # The others keep to a lane for their span, which leaves them apart and the scores to be read once.
    lanes = runs.where(at_edge | (F.col("level") != 0)).withColumn("lane", F.when(~at_edge, F.col("span")))
    joined = numbered(lanes.withColumnRenamed("run", "run_of_span"), [*series, "lane"], ["span", "run_of_span"],
                      lambda w: (F.col("level") != F.lag("level").over(w)) | (F.col("span") == F.lag("span").over(w)))
    alerts = joined.where("level != 0").groupBy(*series, "lane", "run", "level").agg(
        F.min("first").alias("first"), F.max("ended_us").alias("ended_us"), F.sum("ticks").alias("ticks"),
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
    high = F.col("level") == 1
    return alerts.select(
        "symbol", "window", F.col("first.msg_offset").alias("first_offset"),
        F.when(high, "high").otherwise("low").alias("direction"),
        from_micros("first.t_us").alias("started"), from_micros("ended_us").alias("ended"), "ticks",
        F.when(high, F.col("highest")).otherwise(F.col("lowest")).alias("peak_zscore"))
