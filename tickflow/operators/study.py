"""Do stretched prices turn back? Z-scores against the next price moves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.times import from_micros
from tickflow.operators.alerts import finite_scores
from tickflow.operators.moves import DEFAULT_HORIZON_SECONDS, next_move_times
from tickflow.operators.scores import zscore_previous
from tickflow.operators.stats import window_stats

OUTER_BANDS = (-5, 4)


def zscore_move_study(ticks: DataFrame, lengths=None, horizon_seconds: float = DEFAULT_HORIZON_SECONDS) -> DataFrame:
    """Ticks per window label and band of scores, and how many next traded higher or lower first.

    ``ticks`` holds counted ticks. A band is the finite score rounded down;
    all scores below -4 are in band -5 and all from 4 up in band 4. Ticks
    without a move within the horizon, or with both at the same instant,
    count in neither ``higher_first`` nor ``lower_first``.

    Ticks that share symbol, time and price have the same score and the same
    moves. The search for moves returns each such point once with its number
    of ticks, and the points are scored as they are, so scores and moves need
    no join. Columns: window, band, ticks, higher_first, lower_first.
    """
    higher, lower = F.col("higher_us"), F.col("lower_us")
    points = next_move_times(ticks, horizon_seconds, weighted=True).select(
        "symbol", "price", from_micros("t_us").alias("event_time"), "ticks",
        F.when(higher < F.coalesce(lower, higher + 1), "higher").when(lower < F.coalesce(higher, lower + 1), "lower").alias("first"))
    scored = finite_scores(zscore_previous(points, window_stats(ticks, lengths), lengths, keep=("ticks", "first")))
    low, high = OUTER_BANDS
    band = F.greatest(F.lit(low), F.least(F.lit(high), F.floor("zscore_price"))).cast("int")

    def ticks_where(first: str):
        return F.sum(F.when(F.col("first") == first, F.col("ticks")).otherwise(0))

    return scored.groupBy("window", band.alias("band")).agg(
        F.sum("ticks").alias("ticks"), ticks_where("higher").alias("higher_first"), ticks_where("lower").alias("lower_first"))
