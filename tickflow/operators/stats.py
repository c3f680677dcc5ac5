"""Per-symbol mean price and sample standard deviation over tumbling windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.times import floor_div, from_micros, micros
from tickflow.windows import MICROS_PER_SECOND, label_for_seconds, lengths_of

GATHERED_SECONDS = 900


def lengths_column(lengths) -> Column:
    """Literal array of (window label, length in microseconds, rank) structs."""
    return F.array(*[
        F.struct(
            F.lit(label).alias("window"),
            F.lit(seconds * MICROS_PER_SECOND).cast("long").alias("len_us"),
            F.lit(rank).alias("rank"),
        )
        for rank, (label, seconds) in enumerate(lengths)
    ])


def window_rank(window: Column, lengths=None) -> Column:
    """Position of a label among the lengths, shortest first."""
    expr = None
    for rank, (label, _) in enumerate(lengths_of(lengths)):
        expr = (F.when(window == label, F.lit(rank)) if expr is None
                else expr.when(window == label, F.lit(rank)))
    return expr


def price_deviation() -> Column:
    """Sample standard deviation of ``price``: exactly 0 when all prices are equal, null for a single tick.

    Merged partial sums can leave a tiny remainder for equal prices, which a
    division would turn into a huge score.
    """
    equal = F.min("price") == F.max("price")
    return F.when(equal, F.when(F.count("price") > 1, F.lit(0.0))).otherwise(F.stddev_samp("price"))


def gathered(ticks: DataFrame, time_us: str = "t_us") -> DataFrame:
    """``ticks`` dealt out by symbol and quarter of an hour.

    Ticks of one window then lie in few tasks, so that partial aggregation
    leaves a row or a few for each window. Else nearly every tick would be
    shuffled once for each length.
    """
    return ticks.repartition("symbol", floor_div(F.col(time_us), GATHERED_SECONDS * MICROS_PER_SECOND))


def window_stats(ticks: DataFrame, lengths=None) -> DataFrame:
    """Mean and sample standard deviation per symbol, length and window.

    ``ticks`` holds counted ticks (symbol, price, event_time). They are
    shuffled once, so that those of a window come together. Each tick is then
    paired with every length and the pairs are grouped by (symbol, window,
    end): partial aggregation leaves a few rows for each group, and a busy
    symbol spreads over its many windows. Columns: symbol, window, timestamp (window end), avg_price,
    std_price (null for a single tick).
    """
    lengths = lengths_of(lengths)
    points = gathered(ticks.select("symbol", "price", micros("event_time").alias("t_us")))
    per_length = points.select("*", F.inline(lengths_column(lengths)))
    end_us = (floor_div(F.col("t_us"), F.col("len_us")) + 1) * F.col("len_us")
    grouped = per_length.groupBy("symbol", "window", end_us.alias("end_us")).agg(
        F.avg("price").alias("avg_price"),
        price_deviation().alias("std_price"),
    )
    return grouped.select(
        "symbol", "window", from_micros("end_us").alias("timestamp"), "avg_price", "std_price"
    )


def window_stats_single_length(ticks: DataFrame, seconds: int = 30) -> DataFrame:
    """Statistics of one window length, labelled as :func:`label_for_seconds` names it."""
    if seconds <= 0:
        raise ValueError("window length must be positive")
    len_us = int(seconds) * MICROS_PER_SECOND
    end_us = (floor_div(micros("event_time"), len_us) + 1) * F.lit(len_us)
    grouped = ticks.groupBy("symbol", end_us.alias("end_us")).agg(
        F.avg("price").alias("avg_price"),
        price_deviation().alias("std_price"),
    )
    return grouped.select(
        "symbol",
        F.lit(label_for_seconds(seconds)).alias("window"),
        from_micros("end_us").alias("timestamp"),
        "avg_price",
        "std_price",
    )


def nest_stats(stats: DataFrame, lengths=None) -> DataFrame:
    """One record per symbol and window end with an entry per length ending there.

    Entries are ordered by length, shortest first; a null deviation stays null.
    A group holds at most one entry per length, so it is small by construction.
    """
    keyed = stats.select(
        "symbol", "timestamp",
        F.struct(
            window_rank(F.col("window"), lengths).alias("rank"),
            "window", "avg_price", "std_price",
        ).alias("entry"),
    )
    nested = keyed.groupBy("symbol", "timestamp").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    return nested.select(
        "symbol", "timestamp",
        F.transform("entries", lambda e: F.struct(
            e["window"].alias("window"), e["avg_price"].alias("avg_price"), e["std_price"].alias("std_price")
        )).alias("stats"),
    )


def flatten_stats(nested: DataFrame) -> DataFrame:
    """Inverse of :func:`nest_stats`."""
    return nested.select("symbol", "timestamp", F.inline("stats")).select(
        "symbol", "window", "timestamp", "avg_price", "std_price"
    )


def reconcile_stats(published: DataFrame, recomputed: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Windows where published statistics and statistics recomputed from ticks disagree.

    ``published`` holds the current statistics of a live job (symbol, window,
    timestamp, avg_price, std_price, msg_offset); ``recomputed`` the same
    windows from :func:`window_stats`. Both are already one row per (symbol,
    window, timestamp), so a full outer join on those keys compares them with
    at most one shuffle per side. Values agree when both are null or they
    differ by at most ``tolerance`` times the larger magnitude (at least 1).
    ``status`` is "unpublished" (ticks but no message: lost or late), "no_ticks"
    (a message but no counted tick) or "differs". Columns: symbol, window,
    timestamp, status, published_avg, recomputed_avg, published_std,
    recomputed_std, msg_offset.
    """
    keys = ["symbol", "window", "timestamp"]
    pub = published.select(*keys, F.col("avg_price").alias("published_avg"),
                           F.col("std_price").alias("published_std"), "msg_offset", F.lit(True).alias("_pub"))
    rec = recomputed.select(*keys, F.col("avg_price").alias("recomputed_avg"),
                            F.col("std_price").alias("recomputed_std"), F.lit(True).alias("_rec"))

    def agree(a: str, b: str):
        scale = F.greatest(F.abs(F.col(a)), F.abs(F.col(b)), F.lit(1.0))
        close = F.abs(F.col(a) - F.col(b)) <= F.lit(tolerance) * scale
        return (F.col(a).isNull() & F.col(b).isNull()) | F.coalesce(close, F.lit(False))

    joined = pub.join(rec, keys, "full_outer")
    status = (F.when(F.col("_pub").isNull(), F.lit("unpublished"))
              .when(F.col("_rec").isNull(), F.lit("no_ticks"))
              .when(~(agree("published_avg", "recomputed_avg") & agree("published_std", "recomputed_std")),
                    F.lit("differs")))
    return joined.select(*keys, status.alias("status"), "published_avg", "recomputed_avg",
                         "published_std", "recomputed_std", "msg_offset").where(F.col("status").isNotNull())
