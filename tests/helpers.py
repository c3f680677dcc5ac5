"""Small DataFrames built by the tests."""

from __future__ import annotations

import datetime as dt

from tickflow import schemas

EPOCH_2024 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return EPOCH_2024 + dt.timedelta(microseconds=round(seconds * 1_000_000))


def ticks_frame(spark, rows):
    """rows: (symbol, seconds after 2024-01-01 UTC, price); offsets and arrival times are invented."""
    data = [(i, s, float(p), at(t), at(t)) for i, (s, t, p) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.TICKS)


def utc(value: dt.datetime) -> dt.datetime:
    """Collected timestamps come back naive in the session time zone, which the tests set to UTC."""
    return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value.astimezone(dt.timezone.utc)


def micros_of(value: dt.datetime) -> int:
    value = utc(value)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def seconds_of(value: dt.datetime) -> float:
    return micros_of(value) / 1e6 - micros_of(EPOCH_2024) / 1e6
