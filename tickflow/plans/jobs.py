"""Whole batch jobs: they write tables, topics and the store, and return what they wrote.

Every job writes below a folder given by the caller; :func:`run_folder`
names a fresh one under the session's ``spark.checkpoint.dir``. Intermediate
results used twice are written once and read back, which also cuts lineage.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.operators import backtest, corrections, ingest, lateness, messages, scores, stats, store, ticks
from tickflow.session import new_folder
from tickflow.sources import topics
from tickflow.sources.tables import read_table


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job."""
    return new_folder(spark, job)


def echo(df: DataFrame, title: str, n: int = 20) -> None:
    """Print the first ``n`` rows of a small report."""
    print(f"-- {title}")
    df.show(n, truncate=False)


# ------------------------------------------------------------------ ingest

@dataclass
class IngestOutput:
    """The classified payloads, in one folder with a partition for each outcome that occurred."""

    path: str
    schema: T.StructType

    def _of(self, spark: SparkSession, outcome: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path).where(F.col("outcome") == outcome)

    def ticks(self, spark: SparkSession) -> DataFrame:
        return self._of(spark, "accepted").select("msg_offset", "symbol", "price", "event_time", "time_source")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return self._of(spark, "rejected").select("msg_offset", "value", "reason")


def ingest_quotes(spark: SparkSession, payloads: DataFrame, out: str) -> IngestOutput:
    """Validate payloads into a tick table and quarantine the rest, in one pass.

    One classified write is partitioned by outcome, so the payloads are
    parsed once; reruns overwrite and never duplicate.
    """
    classified = ingest.classify_payloads(payloads).select(
        "msg_offset",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        "symbol", "price", "event_time", "time_source", "reason",
        F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
    )
    path = os.path.join(out, "classified")
    classified.write.mode("overwrite").partitionBy("outcome").parquet(path)
    return IngestOutput(path, classified.schema)


def ingest_quotes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the landed payloads, quarantine rejects, report counts; returns the tick table."""
    out = ingest_quotes(spark, read_table(spark, folder, "tick_payloads"), run_folder(spark, "ingest"))
    echo(ingest.reject_counts(spark, out.quarantine(spark)), "rejected payloads per reason")
    return out.ticks(spark)


# ------------------------------------------------------------------ corrections

def correct_late_windows(spark: SparkSession, payloads: DataFrame, out: str) -> DataFrame:
    """Recompute the windows whose live statistics missed late ticks; returns them with the live values.

    Writes the ticks with their arrival times, the corrections, and the
    corrected statistics as messages of the statistics topic, where the
    latest message of a window wins.
    """
    arrivals, corrected = os.path.join(out, "arrivals"), os.path.join(out, "corrections")
    accepted = ingest.classify_payloads(payloads).where("reason is null")
    accepted.select("symbol", "price", "event_time", F.col("received_at").alias("ingested_at")).write.mode("overwrite").parquet(arrivals)
    corrections.late_corrections(lateness.with_arrival_watermark(spark.read.parquet(arrivals))).write.mode("overwrite").parquet(corrected)
    windows = spark.read.parquet(corrected)
    topics.publish(messages.encode_stats(stats.nest_stats(windows)), os.path.join(out, "topics", "stats"))
    return windows


def late_correction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected statistics of every window of the landed payloads that holds a late tick."""
    return correct_late_windows(spark, read_table(spark, folder, "tick_payloads"), run_folder(spark, "late-corrections"))


# ------------------------------------------------------------------ backtest

def backtest_reversion(spark: SparkSession, counted: DataFrame, out: str, threshold: float = backtest.DEFAULT_THRESHOLD) -> DataFrame:
    """Write the purchases that z-scores would have led to and report the mean gain per window label."""
    priced = counted.withColumn("tick_price", F.col("price"))
    scored = scores.zscore_previous(priced, stats.window_stats(counted), keep=("msg_offset", "tick_price"))
    path = os.path.join(out, "purchases")
    backtest.reversion_trades(scored, threshold).write.mode("overwrite").parquet(path)
    purchases = spark.read.parquet(path)
    echo(backtest.gains_per_window(purchases), "purchases and mean gain per window length")
    return purchases


def reversion_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases of stretched falls in the landed ticks, each with its sale back at the mean."""
    return backtest_reversion(spark, ticks.counted_ticks(read_table(spark, folder, "ticks")), run_folder(spark, "backtest"))


# ------------------------------------------------------------------ topics

def tick_topic_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Publish deduplicated ticks to a topic folder, replay it from the start and decode."""
    topic = os.path.join(run_folder(spark, "tick-topic"), "ticks")
    topics.publish(messages.encode_ticks(ticks.distinct_ticks(read_table(spark, folder, "ticks"))), topic)
    return messages.decode_ticks(topics.replay_earliest(spark, topic, order_by=None))


def archive_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every z-score message unparsed and print each to the console; returns the archive."""
    archive = os.path.join(run_folder(spark, "archive"), "zscore_messages")
    raw = read_table(spark, folder, "zscore_messages").select("msg_offset", "value")
    raw.write.mode("overwrite").parquet(archive)
    stored = spark.read.parquet(archive)
    topics.print_messages(stored)
    return stored


# ------------------------------------------------------------------ store

def store_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Route z-score messages into one collection per window length; returns the resolved store."""
    path = os.path.join(run_folder(spark, "store"), "zscores")
    documents = store.documents_from_messages(read_table(spark, folder, "zscore_messages"))
    store.append_documents(documents, path)
    return store.read_resolved(spark, path)


def store_inspection_job(spark: SparkSession, folder: str) -> DataFrame:
    """List collections, preview five documents and count documents; returns counts per collection."""
    docs = read_table(spark, folder, "zscore_docs")
    names = [r.collection for r in store.collections(docs).orderBy("collection").collect()]
    print("-- collections:", ", ".join(n if n is not None else "<null>" for n in names))
    echo(store.preview(docs, 5), "first five documents by doc_id", 5)
    print("-- total documents:", docs.count())
    return store.counts(docs)


# ------------------------------------------------------------------ end to end

def payloads_to_store(spark: SparkSession, payloads: DataFrame, out: str) -> str:
    """Payloads -> ticks -> statistics -> previous-window z-scores -> per-window store.

    Writes the tick table and quarantine, the statistics and z-score topics
    and the store; returns the store path. Statistics and scores are written
    once and read back, so each is computed once although used twice.
    """
    ingested = ingest_quotes(spark, payloads, out)
    tick_table = ingested.ticks(spark)

    stats_path = os.path.join(out, "window_stats")
    stats.window_stats(tick_table).write.mode("overwrite").parquet(stats_path)
    window_stats = spark.read.parquet(stats_path)
    topics.publish(messages.encode_stats(stats.nest_stats(window_stats)), os.path.join(out, "topics", "stats"))

    scores_path = os.path.join(out, "zscores")
    scores.zscore_previous_nested(tick_table, window_stats, keep=("msg_offset",)).write.mode("overwrite").parquet(scores_path)
    scored = spark.read.parquet(scores_path)
    published = scored.withColumn("zscores", F.transform("zscores", lambda e: e.dropFields("msg_offset")))
    topics.publish(messages.encode_zscores(published), os.path.join(out, "topics", "zscores"))

    store_path = os.path.join(out, "store")
    store.append_documents(store.documents_from_scores(scores.flatten_zscores(scored)), store_path)
    return store_path


def payloads_to_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """End-to-end batch run over the landed payloads; returns the resolved store."""
    path = payloads_to_store(spark, read_table(spark, folder, "tick_payloads"), run_folder(spark, "payloads-to-store"))
    return store.read_resolved(spark, path)
