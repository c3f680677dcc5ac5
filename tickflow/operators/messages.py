"""JSON message codecs for the tick, statistics, z-score and move topics.

Encoders build one JSON object per row with ``to_json``; times are written as
ISO-8601 UTC text with six fractional digits and ``Z``, and null fields are
left out. Decoders parse with the VARIANT type, accept both the array and the
single-object statistics forms and the long window labels, and skip what
they cannot read instead of failing the job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions import jsonvalues as J
from tickflow.functions.times import iso_utc, parse_iso_time
from tickflow.windows import LONG_LABELS, SHORT_LABELS

def short_label(label: Column) -> Column:
    """Short window label of a short or long label; null for unknown labels."""
    expr = None
    for text, short in [(s, s) for s in SHORT_LABELS] + list(LONG_LABELS.items()):
        expr = F.when(label == text, F.lit(short)) if expr is None else expr.when(label == text, F.lit(short))
    return expr


def _barrier(df: DataFrame, name: str) -> DataFrame:
    """Count decoded messages as an observed metric.

    The metrics node also stops later filters being pushed beneath the
    decoding, where they would repeat the parsing once per condition.
    """
    return df.observe(f"{name}_{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("messages"))


# ---------------------------------------------------------------- encoders

def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Tick messages: msg_offset and value {symbol, price, event_time}; null fields left out."""
    return ticks.select(
        "msg_offset",
        F.to_json(F.struct(
            "symbol", "price", iso_utc(F.col("event_time")).alias("event_time"),
        )).alias("value"),
    )


def encode_stats(nested: DataFrame) -> DataFrame:
    """Statistics messages from nested statistics: symbol, timestamp and value.

    value is {timestamp, symbol, stats: [{window, avg_price, std_price}]} with
    entries in length order and a null deviation left out of its entry.
    """
    return nested.select(
        "symbol", "timestamp",
        F.to_json(F.struct(
            iso_utc(F.col("timestamp")).alias("timestamp"), "symbol", "stats",
        )).alias("value"),
    )


def encode_zscores(nested: DataFrame) -> DataFrame:
    """Z-score messages from nested z-scores: symbol, timestamp and value.

    value is {timestamp, symbol, zscores: [{window, zscore_price}]} in the
    array's order; a null score is left out of its entry.
    """
    return nested.select(
        "symbol", "timestamp",
        F.to_json(F.struct(
            iso_utc(F.col("timestamp")).alias("timestamp"), "symbol", "zscores",
        )).alias("value"),
    )


def encode_move_feeds(feeds: DataFrame) -> DataFrame:
    """Feed messages: value {timestamp, symbol, price, higher_window | lower_window}."""
    ts = iso_utc(F.col("timestamp")).alias("timestamp")
    higher = F.to_json(F.struct(ts, "symbol", "price", F.col("wait").alias("higher_window")))
    lower = F.to_json(F.struct(ts, "symbol", "price", F.col("wait").alias("lower_window")))
    return feeds.select(
        "feed", "symbol", "timestamp", "price",
        F.when(F.col("feed") == "higher", higher).otherwise(lower).alias("value"),
    )


# ---------------------------------------------------------------- decoders

def decode_ticks(messages: DataFrame) -> DataFrame:
    """Tick messages back to msg_offset, symbol, price, event_time; unreadable fields are null."""
    base = ["msg_offset"]
    obj = messages.select(*base, J.parse_object(F.col("value")).alias("_obj"))
    typed = obj.select(
        *base,
        *J.typed_parts(J.field(F.col("_obj"), "symbol"), "_s"),
        *J.typed_parts(J.field(F.col("_obj"), "price"), "_p"),
        *J.typed_parts(J.field(F.col("_obj"), "event_time"), "_t"),
    )
    values = typed.select(
        *base,
        J.string_from_parts("_s").alias("symbol"),
        J.number_from_parts("_p").alias("price"),
        J.string_from_parts("_t").alias("_time_text"),
    )
    return parse_iso_time(values, "_time_text", "event_time").select("msg_offset", "symbol", "price", "event_time")


def _kept(messages: DataFrame) -> list[str]:
    """Columns that decoding hands on: the offset and, in a replay, the watermark that the message met."""
    return [c for c in ("msg_offset", "watermark") if c in messages.columns]


def _message_head(messages: DataFrame, body_key: str) -> DataFrame:
    """msg_offset, symbol, timestamp and the body variant of every message.

    Nothing is filtered here: unreadable messages carry nulls and are
    dropped after the decoding barrier, so no filter is pushed beneath the
    parsing (where it would repeat the parse once per condition).
    """
    kept = _kept(messages)
    obj = messages.select(*kept, J.parse_object(F.col("value")).alias("_obj"))
    typed = obj.select(
        *kept,
        *J.typed_parts(J.field(F.col("_obj"), "symbol"), "_s"),
        *J.typed_parts(J.field(F.col("_obj"), "timestamp"), "_t"),
        J.field(F.col("_obj"), body_key).alias("_body"),
    )
    values = typed.select(
        *kept,
        J.string_from_parts("_s").alias("symbol"),
        J.string_from_parts("_t").alias("_time_text"),
        "_body",
        J.json_type(F.col("_body")).alias("_body_type"),
    )
    return parse_iso_time(values, "_time_text", "timestamp")


def _readable(df: DataFrame) -> DataFrame:
    return df.filter(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())


def _entries(body: Column, body_type: Column, allow_object: bool) -> Column:
    """The body as an array of variants; a single object becomes a one-element array."""
    as_array = F.when(body_type.startswith("ARRAY"), F.try_variant_get(body, "$", "array<variant>"))
    if allow_object:
        as_array = as_array.when(body_type.startswith("OBJECT"), F.array(body))
    return as_array


def _number_field(entry: Column, key: str) -> Column:
    value = J.field(entry, key)
    return F.when(J.json_type(value).rlike(J.NUMERIC_VARIANT_TYPE), F.try_variant_get(value, "$", "double"))


def _label_field(entry: Column) -> Column:
    value = J.field(entry, "window")
    return short_label(F.when(J.json_type(value) == "STRING", F.try_variant_get(value, "$", "string")))


def nested_stat_messages(messages: DataFrame) -> DataFrame:
    """Readable statistics messages with their entries as an array.

    Columns: msg_offset, symbol, timestamp, entries array<struct<entry,
    window, avg_price, std_price>>. ``entry`` is the position in the
    message's array (0 for a single object); entries that are not objects or
    have an unknown label are left out. An array body must hold objects only.
    """
    head = _message_head(messages, "stats")
    arr = _entries(F.col("_body"), F.col("_body_type"), allow_object=True)
    kept = _kept(head)
    with_arr = head.select(*kept, "symbol", "timestamp", arr.alias("_arr"))
    entries = F.transform("_arr", lambda e, i: F.struct(
        i.alias("entry"), J.json_type(e).startswith("OBJECT").alias("is_object"), _label_field(e).alias("window"),
        _number_field(e, "avg_price").alias("avg_price"), _number_field(e, "std_price").alias("std_price"),
    ))
    decoded = with_arr.select(*kept, "symbol", "timestamp", entries.alias("_all"))
    readable = _readable(_barrier(decoded, "stat_messages")).filter(F.forall("_all", lambda e: e["is_object"]))
    return readable.select(
        *kept, "symbol", "timestamp",
        F.transform(F.filter("_all", lambda e: e["window"].isNotNull()), lambda e: F.struct(
            e["entry"].alias("entry"), e["window"].alias("window"),
            e["avg_price"].alias("avg_price"), e["std_price"].alias("std_price"))).alias("entries"),
    )


def decode_stat_messages(messages: DataFrame) -> DataFrame:
    """One flat row per readable statistics entry.

    Columns: msg_offset, entry, symbol, timestamp, window, avg_price, std_price.
    """
    nested = nested_stat_messages(messages)
    kept = _kept(nested)
    return nested.select(
        *kept, "symbol", "timestamp", F.inline("entries")
    ).select(*kept, "entry", "symbol", "timestamp", "window", "avg_price", "std_price")


def latest_stats(decoded: DataFrame) -> DataFrame:
    """One current value per symbol, window and window end: the greatest (msg_offset, entry) wins.

    ``max`` of a struct led by the ordering keys is a partial aggregate, so
    re-sent copies and many revisions of one window collapse map-side.
    """
    best = decoded.groupBy("symbol", "window", "timestamp").agg(
        F.max(F.struct("msg_offset", "entry", "avg_price", "std_price")).alias("best")
    )
    return best.select(
        "symbol", "window", "timestamp",
        F.col("best.avg_price").alias("avg_price"), F.col("best.std_price").alias("std_price"),
        F.col("best.msg_offset").alias("msg_offset"),
    )


def nested_zscore_messages(messages: DataFrame) -> DataFrame:
    """Readable z-score messages with their entries as an array.

    Columns: msg_offset, symbol, timestamp, entries array<struct<entry,
    window, zscore_price>>; entries that are not objects or have an unknown
    label are left out, positions are kept.
    """
    head = _message_head(messages, "zscores")
    arr = _entries(F.col("_body"), F.col("_body_type"), allow_object=False)
    entries = F.transform(arr, lambda e, i: F.struct(
        i.alias("entry"),
        F.when(J.json_type(e).startswith("OBJECT"), _label_field(e)).alias("window"),
        _number_field(e, "zscore_price").alias("zscore_price"),
    ))
    decoded = head.select("msg_offset", "symbol", "timestamp", entries.alias("_all"))
    return _readable(_barrier(decoded, "zscore_messages")).select(
        "msg_offset", "symbol", "timestamp",
        F.filter("_all", lambda e: e["window"].isNotNull()).alias("entries"),
    ).filter(F.col("entries").isNotNull())


def decode_zscore_messages(messages: DataFrame) -> DataFrame:
    """One flat row per readable z-score entry.

    Columns: msg_offset, entry, symbol, timestamp, window, zscore_price.
    """
    return nested_zscore_messages(messages).select(
        "msg_offset", "symbol", "timestamp", F.inline("entries")
    ).select("msg_offset", "entry", "symbol", "timestamp", "window", "zscore_price")


def zscore_for_window(messages: DataFrame, label: str = "30s") -> DataFrame:
    """Per message, the first entry with the label, kept when its score is not null.

    Picked inside each message's array, so no shuffle is needed.
    Columns: msg_offset, symbol, timestamp, zscore_price.
    """
    if label not in SHORT_LABELS:
        label = LONG_LABELS.get(label, label)
    first = F.get(F.filter("entries", lambda e: e["window"] == F.lit(label)), 0)
    picked = nested_zscore_messages(messages).select(
        "msg_offset", "symbol", "timestamp", first["zscore_price"].alias("zscore_price")
    )
    return picked.filter(F.col("zscore_price").isNotNull())


def first_entry_per_label(messages: DataFrame) -> DataFrame:
    """Per message and label, the first entry with that label.

    Columns: msg_offset, symbol, timestamp, window, zscore_price. Computed
    within each message's (small) array before exploding.
    """
    nested = nested_zscore_messages(messages)
    firsts = F.filter(
        "entries",
        lambda e, i: ~F.exists(F.slice("entries", 1, i), lambda prior: prior["window"] == e["window"]),
    )
    return nested.select("msg_offset", "symbol", "timestamp", F.inline(firsts)).select(
        "msg_offset", "symbol", "timestamp", "window", "zscore_price"
    )
