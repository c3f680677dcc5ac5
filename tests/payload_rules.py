"""A plain-Python statement of the payload rules, used as a brute-force check."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:?\d{2})?")


def _reject_constant(name):
    raise ValueError(name)


def load_object(value):
    if value is None:
        return None
    try:
        obj = json.loads(value, parse_constant=_reject_constant)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str) and DECIMAL.fullmatch(v):
        x = float(v)
    else:
        return None
    return x if math.isfinite(x) else None


def parse_time(text):
    if not isinstance(text, str):
        return None
    m = ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "").ljust(6, "0")))
    except ValueError:
        return None
    offset = dt.timedelta(0)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hh, mm = int(zone[1:3]), int(zone[-2:])
        if hh > 18 or mm > 59:
            return None
        offset = sign * dt.timedelta(hours=hh, minutes=mm)
    return (base - offset).replace(tzinfo=dt.timezone.utc)


def classify(value, received_at):
    """(reason or None, symbol, price, event_time, time_source)."""
    obj = load_object(value)
    if obj is None:
        return ("malformed_json", None, None, None, None)
    if "symbol" not in obj or "price" not in obj:
        return ("missing_field", None, None, None, None)
    symbol = obj["symbol"]
    if not isinstance(symbol, str) or symbol.strip() == "" or symbol.isspace():
        return ("bad_symbol", None, None, None, None)
    price = number(obj["price"])
    if price is None:
        return ("bad_price", None, None, None, None)
    if obj.get("event_time") is not None:
        source, when = "event_time", parse_time(obj["event_time"])
    elif obj.get("timestamp") is not None:
        source, when = "timestamp", parse_time(obj["timestamp"])
    else:
        source, when = "received_at", received_at
    if when is None:
        return ("bad_time", None, None, None, None)
    return (None, symbol, price, when, source)
