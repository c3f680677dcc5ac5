"""Long-running streaming jobs: sources in, checkpointed queries out.

Every ``start_*`` function takes streaming DataFrames, an output folder and a
checkpoint folder and returns the started query. File sinks are exactly-once
with their checkpoint; outputs that need a per-batch regrouping use
``foreachBatch`` and write each batch to its own folder with overwrite, so a
replayed batch rewrites rather than duplicates. ``trigger`` is passed to
``DataStreamWriter.trigger`` (for example ``{"availableNow": True}`` for a
backfill or ``{"processingTime": "5 seconds"}`` live).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.operators import ingest, messages, moves, silences, stats, store
from tickflow.sources.topics import broker_position, from_broker, print_messages
from tickflow.streaming import transforms
from tickflow.streaming.transforms import DEFAULT_DELAY


ACTIVITY_SCHEMA = "symbol string, first_tick timestamp, last_tick timestamp"


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, name: str | None = None):
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if trigger:
        w = w.trigger(**trigger)
    if name:
        w = w.queryName(name)
    return w


def start_window_stats(ticks: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                       delay: str = DEFAULT_DELAY) -> StreamingQuery:
    """Flat window statistics of a tick stream into a Parquet table."""
    return _writer(transforms.stream_window_stats(ticks, delay=delay), checkpoint, trigger).format("parquet").start(out)


def start_silence_watch(ticks: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                        limit_seconds: int = silences.LIMIT_SECONDS, delay: str = DEFAULT_DELAY) -> StreamingQuery:
    """Each symbol's first and last tick per ``limit_seconds``, into a Parquet table.

    Reading it with :func:`tickflow.operators.silences.silences` gives the
    alerts so far. A silence shows there while it lasts: no later tick of the
    symbol is needed.
    """
    return _writer(transforms.stream_activity(ticks, limit_seconds, delay), checkpoint, trigger).format("parquet").start(out)


def start_moving_stats(ticks: DataFrame, topic: str, checkpoint: str, trigger: dict | None = None,
                       delay: str = DEFAULT_DELAY) -> StreamingQuery:
    """The statistics job: tick stream -> window statistics -> nested JSON messages on a topic.

    All lengths' windows ending at one instant close at the same watermark,
    so they leave the aggregates in the same micro-batch; each batch is
    nested per (symbol, window end) and written to the topic folder under
    its batch id.
    """
    flat = transforms.stream_window_stats(ticks, delay=delay)

    def publish(batch: DataFrame, batch_id: int) -> None:
        encoded = messages.encode_stats(stats.nest_stats(batch))
        encoded.write.mode("overwrite").parquet(os.path.join(topic, f"batch={batch_id}"))

    return _writer(flat, checkpoint, trigger).foreachBatch(publish).start()


def start_zscores(ticks: DataFrame, window_stats: DataFrame, out: str, checkpoint: str, align: str = "previous",
                  trigger: dict | None = None, delay: str = DEFAULT_DELAY) -> StreamingQuery:
    """Live z-scores of a tick stream against a statistics stream, into a Parquet table."""
    scored = transforms.stream_zscores(ticks, window_stats, align=align, delay=delay)
    return _writer(scored, checkpoint, trigger).format("parquet").start(out)


def start_zscore_job(ticks: DataFrame, stat_messages: DataFrame, topic: str, checkpoint: str,
                     trigger: dict | None = None, delay: str = DEFAULT_DELAY) -> StreamingQuery:
    """The z-score job: ticks joined with statistics messages on exact window-end time,
    published as nested z-score messages."""
    entries = messages.decode_stat_messages(stat_messages)
    nested = transforms.stream_message_zscores(ticks, entries, delay=delay)
    return _writer(messages.encode_zscores(nested), checkpoint, trigger).format("parquet").start(topic)


def start_time_to_move(ticks: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                       delay: str = DEFAULT_DELAY) -> StreamingQuery:
    """Live whole-second waits to the next higher and lower price, into a Parquet table."""
    moved = transforms.stream_time_to_move(ticks, delay=delay)
    return _writer(moved, checkpoint, trigger).format("parquet").start(out)


def start_price_moves(ticks: DataFrame, feeds: str, checkpoint: str, trigger: dict | None = None,
                      delay: str = DEFAULT_DELAY) -> StreamingQuery:
    """The time-to-move job: one query publishes both feeds, one folder per feed.

    Both feeds come from the same look-ahead state, so they are written by
    one query partitioned by feed instead of two queries repeating the work.
    """
    moved = transforms.stream_time_to_move(ticks, delay=delay)
    encoded = messages.encode_move_feeds(moves.move_feeds(moved)).select("feed", "value")
    return _writer(encoded, checkpoint, trigger).format("parquet").partitionBy("feed").start(feeds)


def start_ingest(payloads: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Validate a payload stream into a tick table and a quarantine, partitioned by outcome."""
    classified = ingest.classify_payloads(payloads).select(
        "msg_offset",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        "symbol", "price", "event_time", "time_source", "reason",
        F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
    )
    return _writer(classified, checkpoint, trigger).format("parquet").partitionBy("outcome").start(out)


def start_sql(ticks: DataFrame, out: str, checkpoint: str, text: str = transforms.NEXT_MOVES_SQL,
              trigger: dict | None = None, delay: str = DEFAULT_DELAY) -> StreamingQuery:
    """Run SQL text over the tick stream, which it reads as the view ``prices``, into a Parquet table.

    The statement runs in append mode: groups must include ``event_time`` or
    a window over it, and joins must bound it. By default it finds when each
    price is next exceeded and undercut.
    """
    transforms.register_prices(ticks, delay=delay)
    return _writer(ticks.sparkSession.sql(text), checkpoint, trigger).format("parquet").start(out)


def start_broker_ingest(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Validate binary broker records into ticks and a quarantine, see :func:`read_broker_ticks`.

    A broker may deliver a record again at any time. No state is kept to
    recognise it: every delivery is appended, and readers take one row for
    each partition and offset.
    """
    return start_ingest(from_broker(records).withColumnRenamed("ingested_at", "received_at"), out, checkpoint, trigger)


def start_archive(zscore_messages: DataFrame, archive: str, checkpoint: str,
                  trigger: dict | None = None, keep: tuple[str, ...] = ()) -> StreamingQuery:
    """Archive every message unparsed (msg_offset, value and any ``keep`` columns)."""
    raw = zscore_messages.select("msg_offset", *keep, "value")
    return _writer(raw, checkpoint, trigger).format("parquet").start(archive)


def subscribe_after(messages: DataFrame, start, time_column: str = "ingested_at") -> DataFrame:
    """Messages arriving after ``start``, as a reader that starts at the latest position sees them."""
    return messages.where(F.col(time_column) > F.lit(start))


def start_console_echo(stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Print every message of each micro-batch from its tasks."""
    return _writer(stream, checkpoint, trigger).foreachBatch(lambda batch, _: print_messages(batch)).start()


def start_store(zscore_messages: DataFrame, store_path: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Route z-score messages into the per-window store (append; resolved on read)."""
    documents = store.documents_from_messages(zscore_messages).select(*store.DOCUMENT_COLUMNS)
    return _writer(documents, checkpoint, trigger).format("parquet").partitionBy("collection").start(store_path)


def start_store_from_scores(scores: DataFrame, store_path: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Route flat z-scores (with their tick's offset) into the per-window store."""
    documents = store.documents_from_scores(scores).select(*store.DOCUMENT_COLUMNS)
    return _writer(documents, checkpoint, trigger).format("parquet").partitionBy("collection").start(store_path)


# ---------------------------------------------------------------- reading outputs back

STATS_MESSAGE_SCHEMA = (
    "timestamp string, symbol string, stats array<struct<window:string,avg_price:double,std_price:double>>"
)
ZSCORE_MESSAGE_SCHEMA = "timestamp string, symbol string, zscores array<struct<window:string,zscore_price:double>>"
FEED_MESSAGE_FIELDS = ("timestamp", "symbol", "price", "higher_window", "lower_window")


def _time(text):
    """Parse the ISO-8601 UTC text this package writes."""
    return F.to_timestamp(text, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


INGESTED_SCHEMA = ("msg_offset long, value string, symbol string, price double, event_time timestamp, "
                   "time_source string, reason string, outcome string")


WINDOW_STATS_SCHEMA = "symbol string, window string, timestamp timestamp, avg_price double, std_price double"
ZSCORES_SCHEMA = ("msg_offset long, symbol string, timestamp timestamp, window string, window_end timestamp, "
                  "zscore_price double")
MOVES_SCHEMA = "symbol string, timestamp timestamp, price double, higher_window double, lower_window double"
NEXT_MOVES_SCHEMA = ("symbol string, timestamp timestamp, original_price double, higher_time timestamp, "
                     "lower_time timestamp")


def _broker_records(spark, out: str, outcome: str) -> DataFrame:
    written = spark.read.schema(INGESTED_SCHEMA).parquet(out).where(F.col("outcome") == outcome)
    return written.dropDuplicates(["msg_offset"]).select(*broker_position(F.col("msg_offset")), "*")


def read_broker_ticks(spark, out: str) -> DataFrame:
    """Ticks of a broker ingest, one for each record: partition, offset, symbol, price, event_time."""
    return _broker_records(spark, out, "accepted").select("partition", "offset", "symbol", "price", "event_time")


def read_broker_quarantine(spark, out: str) -> DataFrame:
    """Rejected records of a broker ingest, each once: partition, offset, value, reason."""
    return _broker_records(spark, out, "rejected").select("partition", "offset", "value", "reason")


def read_stats_messages(spark, topic: str) -> DataFrame:
    """Published statistics messages decoded: symbol, timestamp, stats."""
    parsed = spark.read.schema("value string").parquet(topic).select(F.from_json("value", STATS_MESSAGE_SCHEMA).alias("m"))
    return parsed.select("m.symbol", _time(F.col("m.timestamp")).alias("timestamp"), "m.stats")


def read_zscore_messages(spark, topic: str) -> DataFrame:
    """Published z-score messages decoded: symbol, timestamp, zscores."""
    parsed = spark.read.schema("value string").parquet(topic).select(F.from_json("value", ZSCORE_MESSAGE_SCHEMA).alias("m"))
    return parsed.select("m.symbol", _time(F.col("m.timestamp")).alias("timestamp"), "m.zscores")


def read_feeds(spark, feeds: str) -> DataFrame:
    """Both published feeds decoded: feed, symbol, timestamp, price, wait.

    Each message is parsed once, also if the caller filters the decoded columns.
    """
    parsed = spark.read.schema("feed string, value string").parquet(feeds).select(
        "feed", F.json_tuple("value", *FEED_MESSAGE_FIELDS).alias(*FEED_MESSAGE_FIELDS))
    wait = F.when(F.col("feed") == "higher", F.col("higher_window")).otherwise(F.col("lower_window"))
    return parsed.select(
        "feed", "symbol", _time(F.col("timestamp")).alias("timestamp"), F.col("price").cast("double").alias("price"),
        wait.cast("double").alias("wait"),
    )
