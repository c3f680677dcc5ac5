"""Message topics kept as folders of Parquet files.

A topic folder holds messages with their key columns and a JSON ``value``.
Batch publishing appends; replaying reads the whole folder from its earliest
message. Streaming readers and writers use the same folders, so a folder can
stand in for a broker topic in tests and backfills. A deployment with a
broker uses the same DataFrames with ``format("kafka")``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


OFFSET_BITS = 48


def from_broker(records: DataFrame) -> DataFrame:
    """Broker records as messages: ``msg_offset``, ``ingested_at`` and ``value``.

    ``records`` has the columns of Spark's Kafka source, of which
    ``partition``, ``offset``, ``timestamp`` and the binary ``value`` are
    used. Offsets are unique only within a partition, so ``msg_offset`` holds
    the partition above its lower 48 bits. It rises in arrival order within
    each partition.
    """
    offset = F.shiftleft(F.col("partition").cast("long"), OFFSET_BITS).bitwiseOR(F.col("offset"))
    return records.select(offset.alias("msg_offset"), F.col("timestamp").alias("ingested_at"),
                          F.col("value").cast("string").alias("value"))


def broker_position(msg_offset: Column) -> tuple[Column, Column]:
    """Partition and offset of a record in the broker, from its ``msg_offset``."""
    return (F.shiftright(msg_offset, OFFSET_BITS).cast("int").alias("partition"),
            msg_offset.bitwiseAND((1 << OFFSET_BITS) - 1).alias("offset"))


def publish(messages: DataFrame, folder: str) -> None:
    """Append messages to a topic folder."""
    messages.write.mode("append").parquet(folder)


def print_messages(messages: DataFrame) -> None:
    """Print every message; each task prints its own, to the log of its executor."""
    messages.foreach(print)


def replay_earliest(spark: SparkSession, folder: str, order_by: str | None = "msg_offset") -> DataFrame:
    """All messages of a topic folder, from the earliest, in offset order when asked."""
    messages = spark.read.parquet(folder)
    return messages.orderBy(order_by) if order_by else messages


def replay_table_earliest(messages: DataFrame) -> DataFrame:
    """A landed message table replayed from its first message, in offset order."""
    return messages.select("msg_offset", "ingested_at", "value").orderBy("msg_offset")


def subscribe(spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None,
              starting_after=None, time_column: str = "ingested_at") -> DataFrame:
    """Stream a topic folder. With ``starting_after``, messages that arrived at or
    before that instant are skipped, as a reader starting at the latest offset would."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(folder)
    if starting_after is not None:
        stream = stream.filter(F.col(time_column) > F.lit(starting_after).cast("timestamp"))
    return stream
