"""Whether two feeds of quotes agree: each quote beside the other feed's latest one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.times import floor_div, micros
from tickflow.windows import MICROS_PER_SECOND

SPAN_SECONDS = 900


def poller_agreement(quotes: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Quotes of the first poller, each with the second poller's latest quote of that symbol.

    ``quotes`` holds accepted quotes (msg_offset, symbol, price, event_time,
    time_source). The first poller names its time field ``timestamp``, the
    second one ``event_time``; quotes without a time of their own are left
    out. The other quote may be of any age but not later; among equal times
    the greatest offset counts. Without one, its columns are null.

    The latest quote is sought inside spans of 15 minutes. Where a span has
    none so far, the last one of the spans before it counts. Those are found
    from one row per symbol and span, so a busy symbol is spread over its
    spans. Columns: msg_offset, symbol, timestamp, price, other_offset,
    other_time, other_price, difference (price minus other_price).
    """
    quote = F.struct("event_time", "msg_offset", "price")
    placed = quotes.where(F.col("time_source").isin("timestamp", "event_time")).select(
        "symbol", floor_div(micros("event_time"), span_seconds * MICROS_PER_SECOND).alias("span"),
        F.when(F.col("time_source") == "timestamp", quote).alias("own"),
        F.when(F.col("time_source") == "event_time", quote).alias("other"),
        "event_time",
    )
    until_now = Window.partitionBy("symbol", "span").orderBy("event_time").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    spans_before = Window.partitionBy("symbol").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    inside = placed.withColumn("other", F.max("other").over(until_now)).where(F.col("own").isNotNull())
    carried = placed.groupBy("symbol", "span").agg(F.max("other").alias("last")).select(
        "symbol", "span", F.max("last").over(spans_before).alias("earlier"))
    paired = inside.join(carried, ["symbol", "span"], "left").withColumn("other", F.coalesce("other", "earlier"))
    return paired.select(
        F.col("own.msg_offset").alias("msg_offset"), "symbol", F.col("own.event_time").alias("timestamp"),
        F.col("own.price").alias("price"), F.col("other.msg_offset").alias("other_offset"),
        F.col("other.event_time").alias("other_time"), F.col("other.price").alias("other_price"),
        (F.col("own.price") - F.col("other.price")).alias("difference"))
