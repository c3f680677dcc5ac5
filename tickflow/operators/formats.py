"""Which fields and types the JSON messages of a topic really hold."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_TYPES = {str: "string", float: "number", bool: "boolean", type(None): "null", tuple: "object", list: "array"}
UNREADABLE = {("", "unreadable")}

_FOUND = pa.schema([("path", pa.string()), ("type", pa.string()), ("messages", pa.int64()),
                    ("first_offset", pa.int64()), ("last_offset", pa.int64())])


def _not_json(constant: str):
    raise ValueError(f"{constant} is not JSON")


# Objects become tuples of pairs, so that repeated keys all count; numbers of any length are read.
_DECODER = json.JSONDecoder(object_pairs_hook=tuple, parse_int=float, parse_constant=_not_json)


def paths_and_types(text: str | None) -> set[tuple[str, str]]:
    """Every path of one message with the types found there.

    Text that is null, no JSON, no object, or nested too deeply for the
    parser gives the single entry ``("", "unreadable")``.
    """
    try:
        top = _DECODER.decode(text) if text is not None else None
    except (ValueError, RecursionError):
        return UNREADABLE
    if not isinstance(top, tuple):
        return UNREADABLE
    found = set()
    unseen = [(key, value) for key, value in top]
    while unseen:
        path, value = unseen.pop()
        found.add((path, JSON_TYPES[type(value)]))
        if isinstance(value, tuple):
            unseen.extend((f"{path}.{key}", inner) for key, inner in value)
        elif isinstance(value, list):
            unseen.extend((f"{path}[]", inner) for inner in value)
    return found


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: dict[tuple[str, str], list[int]] = {}
        for offset, text in zip(batch.column("msg_offset").to_pylist(), batch.column("value").to_pylist()):
            for entry in paths_and_types(text):
                seen.setdefault(entry, []).append(offset)
        yield pa.RecordBatch.from_pylist([
            # Half of a surrogate pair is legal in a JSON key but not in a column of text.
            {"path": path.encode("utf-8", "replace").decode(), "type": kind, "messages": len(offsets),
             "first_offset": min(offsets), "last_offset": max(offsets)}
            for (path, kind), offsets in seen.items()], schema=_FOUND)


def message_formats(topics: dict[str, DataFrame]) -> DataFrame:
    """One row per topic, path and JSON type that occurs in at least one message.

    ``topics`` maps names to messages (msg_offset, value). A path joins the
    keys from the top with ``.`` and has ``[]`` for each step into the
    elements of an array, as in ``stats[].avg_price``. Messages that are no
    JSON object count under the empty path as ``unreadable``.

    Each batch of messages is summed up where it is read, so only a few rows
    per batch are shuffled. Columns: topic, path, type, messages,
    first_offset, last_offset.
    """
    found = [
        messages.select("msg_offset", "value")
        .mapInArrow(_summaries, "path string, type string, messages long, first_offset long, last_offset long")
        .select(F.lit(name).alias("topic"), "*")
        for name, messages in topics.items()
    ]
    return reduce(DataFrame.union, found).groupBy("topic", "path", "type").agg(
        F.sum("messages").alias("messages"), F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"))
