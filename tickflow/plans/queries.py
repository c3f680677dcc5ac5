"""Named batch queries over a folder of landed tables.

Each function takes a session and the folder holding the Parquet tables and
returns a DataFrame; nothing is collected. Queries that write (jobs, topic
round trips, the store) live in :mod:`tickflow.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import (agreement, alerts, candles, formats, health, lookalikes, messages,
                                 stats, study, ticks)
from tickflow.plans import jobs
from tickflow.sources import topics
from tickflow.sources.tables import read_table


def counted(spark: SparkSession, folder: str) -> DataFrame:
    """Counted ticks of the ``ticks`` table: usable rows, each offset once."""
    return ticks.counted_ticks(read_table(spark, folder, "ticks"))


def distinct_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """The landed tick table without re-delivered copies."""
    return ticks.distinct_ticks(read_table(spark, folder, "ticks")).select(
        "msg_offset", "symbol", "price", "event_time", "ingested_at"
    )


def symbol_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols of the ``ticks`` table that differ only by case, blanks, invisible characters or punctuation."""
    return ticks.symbol_variants(read_table(spark, folder, "ticks"))


def window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample deviation per symbol over the six tumbling window lengths."""
    return stats.window_stats(counted(spark, folder))


def window_stats_single_length(spark: SparkSession, folder: str, seconds: int = 30) -> DataFrame:
    """Statistics of a single window length (default 30 s)."""
    return stats.window_stats_single_length(counted(spark, folder), seconds)


def window_stats_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics as one record per symbol and window end."""
    return stats.nest_stats(window_stats(spark, folder))


def zscore_move_study(spark: SparkSession, folder: str) -> DataFrame:
    """Per window label and score band: ticks, and how many next traded higher or lower first."""
    return study.zscore_move_study(counted(spark, folder))


def price_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Open, high, low and close price per symbol over the six window lengths."""
    return candles.price_candles(counted(spark, folder))


def feed_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: copies, missing fields, delivery delay and longest silence."""
    return health.feed_health(read_table(spark, folder, "ticks"))


def symbol_lookalikes(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols that differ from a much busier one by one replaced letter or a repeated part."""
    return lookalikes.symbol_lookalikes(read_table(spark, folder, "ticks"))


def message_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and JSON types that the messages of the three topics hold."""
    names = ("tick_payloads", "stat_messages", "zscore_messages")
    return formats.message_formats({name: read_table(spark, folder, name) for name in names})


def stat_messages_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics messages in either form as flat rows with short labels."""
    return messages.decode_stat_messages(read_table(spark, folder, "stat_messages"))


def stat_messages_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Current statistics per symbol, window and end; the latest message wins."""
    return messages.latest_stats(stat_messages_decode(spark, folder))


def window_stats_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Windows whose published statistics are missing, have no ticks, or differ from the recomputed ones."""
    return stats.reconcile_stats(stat_messages_latest(spark, folder), window_stats(spark, folder))


def topic_replay_earliest(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics topic replayed from its first message, in offset order."""
    return topics.replay_table_earliest(read_table(spark, folder, "stat_messages"))


def zscore_messages_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Z-score messages as one flat row per entry."""
    return messages.decode_zscore_messages(read_table(spark, folder, "zscore_messages"))


def zscore_for_window(spark: SparkSession, folder: str, label: str = "30s") -> DataFrame:
    """One window length's first non-null z-score per message."""
    return messages.zscore_for_window(read_table(spark, folder, "zscore_messages"), label)


def tick_messages_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated ticks as tick-topic messages."""
    return messages.encode_ticks(distinct_ticks(spark, folder))


def window_stats_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Nested statistics as statistics-topic messages."""
    return messages.encode_stats(window_stats_nested(spark, folder))


def store_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Z-score messages routed into one collection per window length (the resolved store)."""
    return jobs.store_by_window(spark, folder)
