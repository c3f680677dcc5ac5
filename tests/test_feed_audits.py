"""Agreement of two feeds and the audit of message formats. All quotes and messages are made up for the tests."""

import json
import random

import pytest

from tests.helpers import at, seconds_of
from tickflow.operators import agreement, formats, silences

QUOTES = "msg_offset long, symbol string, price double, event_time timestamp, time_source string"
MESSAGES = "msg_offset long, value string"


@pytest.mark.parametrize("span_seconds", [7, 900])
def test_latest_quote_of_the_other_poller(spark, span_seconds):
    rng = random.Random(1)
    rows = [(i, "BUSY" if i % 3 else f"S{i % 4}", float(rng.randrange(9)), rng.randrange(-50, 300),
             rng.choice(["timestamp", "event_time", "received_at"])) for i in range(500)]
    rows += [(900, "ALONE", 1.0, 5, "timestamp"), (901, "alone", 1.0, 4, "event_time"), (902, "FAR", 3.0, 90_000, "timestamp"),
             (903, "FAR", 1.0, -90_000, "event_time"), (904, "FAR", 9.0, 90_001, "event_time")]
    expected = {}
    for offset, symbol, price, t, source in rows:
        if source == "timestamp":
            others = [(r[3], r[0], r[2]) for r in rows if r[4] == "event_time" and r[1] == symbol and r[3] <= t]
            latest = max(others, default=None)
            expected[offset] = (latest[1], latest[2], price - latest[2]) if latest else (None, None, None)
    quotes = spark.createDataFrame([(o, s, p, at(t), source) for o, s, p, t, source in rows], QUOTES)
    got = agreement.poller_agreement(quotes, span_seconds).collect()
    assert len(got) == len(expected)
    assert {r.msg_offset: (r.other_offset, r.other_price, r.difference) for r in got} == expected
    assert expected[900] == (None, None, None) and expected[902] == (903, 1.0, 2.0)


def test_formats_of_odd_messages(spark):
    texts = [
        '{"a": {"b": [1, "x", null, {"c": true}, [2]]}}', '{"a.b": [1.5]}', '{"a": 1, "a": "x", "": {"": {}}}', None, "", "[1]", "7",
        '{"a": NaN}', '{"a": 1} x', "{'a': 1}", '{"a": ' + "9" * 5000 + "}", " {} ", '{"\\ud800": 1, "漢 ": false}',
        '{"a": ' + "[" * 200_000 + "]" * 200_000 + "}",
    ]
    got = formats.message_formats({
        "one": spark.createDataFrame(list(enumerate(texts)), MESSAGES),
        "two": spark.createDataFrame([(5, '{"a": 1}'), (5, '{"a": 1}')], MESSAGES),
        "none": spark.createDataFrame([], MESSAGES),
    }).collect()
    assert {(r.topic, r.path, r.type): (r.messages, r.first_offset, r.last_offset) for r in got} == {
        ("one", "a", "object"): (1, 0, 0), ("one", "a.b", "array"): (2, 0, 1), ("one", "a.b[]", "number"): (2, 0, 1),
        ("one", "a.b[]", "string"): (1, 0, 0), ("one", "a.b[]", "null"): (1, 0, 0), ("one", "a.b[]", "object"): (1, 0, 0),
        ("one", "a.b[]", "array"): (1, 0, 0), ("one", "a.b[].c", "boolean"): (1, 0, 0), ("one", "a.b[][]", "number"): (1, 0, 0),
        ("one", "a", "number"): (2, 2, 10), ("one", "a", "string"): (1, 2, 2), ("one", "", "object"): (1, 2, 2),
        ("one", ".", "object"): (1, 2, 2), ("one", "?", "number"): (1, 12, 12), ("one", "漢 ", "boolean"): (1, 12, 12),
        ("one", "", "unreadable"): (8, 3, 13), ("two", "a", "number"): (2, 5, 5),
    }


def test_paths_lead_to_values():
    message = {"symbol": "A", "stats": [{"avg_price": 1.5}, {"avg_price": None}]}
    assert formats.paths_and_types(json.dumps(message)) == {
        ("symbol", "string"), ("stats", "array"), ("stats[]", "object"), ("stats[].avg_price", "number"), ("stats[].avg_price", "null")}


def test_silences_of_exactly_the_limit(spark):
    rows = [("A", 0, 59), ("A", 119, 119), ("A", 179.000001, 180), ("B", 5, 110), ("C", 5, 110.000001), ("D", 180, 180)]
    activity = spark.createDataFrame([(s, at(a), at(b)) for s, a, b in rows], "symbol string, first_tick timestamp, last_tick timestamp")
    got = {(r.symbol, seconds_of(r.silent_from), r.resumed_at and round(seconds_of(r.resumed_at), 6)) for r in silences.silences(activity).collect()}
    assert got == {("A", 119, 179.000001), ("B", 110, None)}
    assert silences.silences(activity.limit(0)).count() == 0
