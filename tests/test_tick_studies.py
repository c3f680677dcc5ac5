"""Alerts, candles, feed health, lookalikes and corrections against plain Python, with one symbol that holds most ticks.

All ticks are made up for the tests.
"""

import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, seconds_of, utc
from tickflow import schemas
from tickflow.operators import alerts, backtest, candles, corrections, health, lookalikes, study

BUSY = "BUSY"


def series(seed, count=400, span=3600):
    rng = random.Random(seed)
    times = sorted(rng.choice([rng.uniform(0, span), rng.randrange(0, span, 30)]) for _ in range(count))
    return [(i, BUSY if i % 10 else f"S{i % 30}", round(t, 3), rng.choice([10.0, 10.5, 11.0, 12.0, 30.0])) for i, t in enumerate(times)]


@pytest.mark.parametrize("span_seconds", [20, 900])
def test_alert_runs_cross_spans(spark, span_seconds):
    rng = random.Random(1)
    level = 0.0
    rows = []
    for i, symbol, t, _ in series(2):
        level = level if rng.random() < 0.7 else rng.choice([-4.0, 0.0, 3.0, 5.0])
        rows.append((i, symbol, at(t), "30s", rng.choice([level] * 8 + [None, float("nan")])))
    scores = spark.createDataFrame(rows, "msg_offset long, symbol string, timestamp timestamp, window string, zscore_price double")
    expected = set()
    for symbol in {r[1] for r in rows}:
        own = sorted((r[2], r[0], r[4]) for r in rows if r[1] == symbol and r[4] is not None and not math.isnan(r[4]))
        for side, run in itertools.groupby(own, key=lambda r: (r[2] >= 3) - (r[2] <= -3)):
            run = list(run)
            if side:
                expected.add((symbol, run[0][1], {1: "high", -1: "low"}[side], len(run), max((r[2] for r in run), key=abs)))
    got = alerts.zscore_alerts(scores, span_seconds=span_seconds).collect()
    assert {(r.symbol, r.first_offset, r.direction, r.ticks, r.peak_zscore) for r in got} == expected and len(got) == len(expected)


@pytest.mark.parametrize("span_seconds", [5, 60, 7200])
def test_trades_cross_spans(spark, span_seconds):
    rng = random.Random(9)
    rows = [(i, symbol, at(t), "30s", rng.choice([0.0, price]), rng.choice([-5.0, -3.0, -2.9, -1.0, 0.0, 2.0, None, float("nan")]))
            for i, symbol, t, price in series(9)]
    rows += [(900 + i, "HOLD", at(t), "30s", 4.0, z) for i, (t, z) in enumerate([(0, 1.0), (9, -3.0), (700, -4.0), (1500, -1.0)])]
    scores = spark.createDataFrame(
        rows, "msg_offset long, symbol string, timestamp timestamp, window string, tick_price double, zscore_price double")
    expected = set()
    for symbol in {r[1] for r in rows}:
        held = None
        for offset, _, _, _, price, z in sorted((r for r in rows if r[1] == symbol), key=lambda r: (r[2], r[0])):
            if z is None or math.isnan(z):
                continue
            if held is None and z <= -3:
                held = (offset, price)
            elif held and z >= 0:
                expected.add((symbol, held[0], offset, price / held[1] - 1 if held[1] else None))
                held = None
        if held:
            expected.add((symbol, held[0], None, None))
    got = backtest.reversion_trades(scores, span_seconds=span_seconds).collect()
    assert {(r.symbol, r.entry_offset, r.exit_offset, r.gain) for r in got} == expected and len(got) == len(expected)
    assert ("HOLD", 901, None, None) in expected


def test_candles_of_all_lengths(spark):
    rows = [*series(3, 200), (900, BUSY, 0.0, float("nan")), (901, BUSY, 3599.9, 7.0), (902, BUSY, 3599.9, 8.0)]
    ticks = spark.createDataFrame([(i, s, p, at(t)) for i, s, t, p in rows], "msg_offset long, symbol string, price double, event_time timestamp")
    greatest = lambda p: (math.isnan(p), p)
    for label, length in (("30s", 30), ("5m", 300), ("1h", 3600)):
        windows = {}
        for i, s, t, p in sorted(rows, key=lambda r: (r[2], r[0])):
            windows.setdefault((s, t // length * length + length + 0.0), []).append(p)
        expected = {k: (p[0], max(p, key=greatest), min(p, key=greatest), p[-1], len(p)) for k, p in windows.items()}
        got = {(r.symbol, float(seconds_of(r.timestamp))): (r.open, r.high, r.low, r.close, r.ticks)
               for r in candles.price_candles(ticks).where(F.col("window") == label).collect()}
        assert repr(sorted(got.items())) == repr(sorted(expected.items()))


def test_feed_health_of_busy_and_odd_symbols(spark):
    rng = random.Random(4)
    rows = [(i, s, p, at(t), at(t + rng.choice([0.001, 0.5, 2.25, 2.250001, 9.0, 5000.0]))) for i, s, t, p in series(5, 600)]
    rows += rows[3:9] + [(700, None, None, None, at(5)), (701, "ONE", 1.0, at(7), at(6)), (702, "NONE", 1.0, None, at(6))]
    got = {r.symbol: r for r in health.feed_health(spark.createDataFrame(rows, schemas.TICKS)).collect()}
    assert sum(r.ticks + r.copies for r in got.values()) == len(rows)
    for symbol, own in itertools.groupby(sorted(set(r for r in rows if r[1] and r[3]), key=lambda r: r[1]), key=lambda r: r[1]):
        own = list(own)
        delays = sorted((r[4] - r[3]).total_seconds() for r in own)
        times = sorted(r[3] for r in own)
        gap = max(((b - a).total_seconds() for a, b in zip(times, times[1:])), default=None)
        r = got[symbol]
        assert (r.median_delay, r.p99_delay) == (delays[math.ceil(0.5 * len(own)) - 1], delays[math.ceil(0.99 * len(own)) - 1])
        assert r.longest_silence == gap
    assert (got[None].ticks, got[None].null_prices, got[None].null_times, got[None].median_delay) == (1, 1, 1, None)
    assert (got["NONE"].null_times, got["NONE"].longest_silence) == (1, None)


def test_lookalikes(spark):
    names = {"ABCD": 30, "ABXD": 3, "aBCD": 3, "AB D": 3, "ABСD": 2, "ABCDCD": 1, "ABBBBCD": 3, "ABCDABCDABCD": 1, "ACBD": 1, "ABCX": 4, "": 1, "漢BCD": 2, "1BCD": 20}
    rows = [(s, i) for s, n in names.items() for i in range(n)]
    ticks = spark.createDataFrame([(i, s, None, None, at(0)) for i, (s, _) in enumerate(rows)] + [(999, None, 1.0, None, at(0))], schemas.TICKS)
    got = {(r.symbol, r.busy_symbol, r.kind, r.ticks, r.busy_ticks) for r in lookalikes.symbol_lookalikes(ticks.union(ticks)).collect()}
    expected = {(s, "ABCD", kind, names[s], 30) for kind, which in {
        "replaced": ["ABXD", "AB D", "ABСD", "漢BCD"], "repeated": ["ABCDCD", "ABBBBCD", "ABCDABCDABCD"]}.items() for s in which}
    assert got == expected


def test_corrections_merge_late_and_live_ticks(spark):
    rng = random.Random(6)
    rows = [(s, p, at(t), at(t + rng.choice([-5, -5, -5, 40])) if i % 7 else None) for i, s, t, p in series(7)]
    rows += [("LATE", 5.0, at(1), at(500)), ("LATE", 5.0, at(2), at(500)), ("MIXED", 5.0, at(1), None), ("MIXED", 5.0, at(2), at(500))]
    frame = spark.createDataFrame(rows, "symbol string, price double, event_time timestamp, watermark timestamp")
    got = {(r.symbol, seconds_of(r.timestamp)): r for r in corrections.late_corrections(frame, ["30s"]).collect()}
    windows = {}
    for s, p, t, w in rows:
        end = seconds_of(t) // 30 * 30 + 30
        windows.setdefault((s, end), ([], []))[w is not None and end <= seconds_of(w)].append(p)

    def close(value, prices, measure, least):
        return value is None if len(prices) < least else math.isclose(value, measure(prices), rel_tol=1e-9, abs_tol=1e-9)

    assert set(got) == {k for k, (_, late) in windows.items() if late}
    for key, r in got.items():
        live, late = windows[key]
        assert r.late_ticks == len(late)
        assert close(r.avg_price, live + late, statistics.mean, 1) and close(r.std_price, live + late, statistics.stdev, 2)
        assert close(r.live_avg_price, live, statistics.mean, 1) and close(r.live_std_price, live, statistics.stdev, 2)
    assert got["LATE", 30].std_price == 0 and got["MIXED", 30].live_std_price is None


def test_empty_tables(spark):
    ticks = spark.createDataFrame([], schemas.TICKS)
    assert candles.price_candles(ticks).count() == health.feed_health(ticks).count() == lookalikes.symbol_lookalikes(ticks).count() == 0
    assert study.zscore_move_study(ticks).count() == corrections.late_corrections(ticks.withColumn("watermark", F.col("event_time"))).count() == 0


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_scores_are_read_once(spark):
    columns = "msg_offset long, symbol string, timestamp timestamp, window string, tick_price double, zscore_price double"
    rows = spark.createDataFrame([(1, "A", at(1), "30s", 1.0, 4.0)], columns)
    for found in (alerts.zscore_alerts(rows), backtest.reversion_trades(rows)):
        assert plan_of(found).count("LogicalRDD") == 1
