"""Schemas of the tables and message records, defined once for readers and writers."""

from __future__ import annotations

from pyspark.sql import types as T

TICKS = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

TICK_PAYLOADS = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# stat_messages and zscore_messages share the topic-message layout.
MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

ZSCORE_DOCS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("collection", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("zscore_price", T.DoubleType()),
])

TABLES = {
    "ticks": TICKS,
    "tick_payloads": TICK_PAYLOADS,
    "stat_messages": MESSAGES,
    "zscore_messages": MESSAGES,
    "zscore_docs": ZSCORE_DOCS,
}

STAT_ENTRY = T.StructType([
    T.StructField("window", T.StringType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("std_price", T.DoubleType()),
])

ZSCORE_ENTRY = T.StructType([
    T.StructField("window", T.StringType()),
    T.StructField("zscore_price", T.DoubleType()),
])

# Decoded tick as published on the tick topic.
TICK_RECORD = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
])
