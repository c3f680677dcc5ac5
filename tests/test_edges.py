"""Hand-checked cases: window edges, single ticks, zero deviation, equal prices, the 20 s edge."""

import pytest

from tests.helpers import seconds_of, ticks_frame
from tickflow.operators.ticks import counted_ticks, symbol_variants
from tickflow.plans import queries

EDGE_TICKS = [
    ("A", 0, 100), ("A", 10.9, 102), ("A", 11.1, 104), ("A", 30, 106), ("A", 30.5, 106),
    ("A", 50, 103), ("A", 60, 103), ("A", 80.001, 110),
    ("B", 5, 50), ("B", 15, 50), ("B", 30, 49), ("B", 60, 51),
]

# (symbol, t) -> (whole higher, whole lower, precise higher or None, precise lower or None)
EXPECTED_WAITS = {
    ("A", 0): (10, 20, 10.9, None), ("A", 10.9): (1, 20, 0.2, None), ("A", 11.1): (19, 20, 18.9, None),
    ("A", 30): (20, 20, None, 20.0), ("A", 30.5): (20, 20, None, 19.5), ("A", 50): (20, 20, None, None),
    ("A", 60): (20, 20, None, None), ("A", 80.001): (20, 20, None, None),
    ("B", 5): (20, 20, None, None), ("B", 15): (20, 15, None, 15.0), ("B", 30): (20, 20, None, None),
    ("B", 60): (20, 20, None, None),
}

# (symbol, label, end) -> (avg, std, boundary z-score or "none" when no tick ends there)
EXPECTED_STATS = {
    ("A", "30s", 30): (102, 2, 2), ("A", "30s", 60): (105, 1.732051, -1.154701),
    ("A", "30s", 90): (106.5, 4.949747, "none"), ("A", "1m", 60): (103.5, 2.345208, -0.213201),
    ("A", "1m", 120): (106.5, 4.949747, "none"), ("B", "30s", 30): (50, 0, None),
    ("B", "30s", 60): (49, None, None), ("B", "30s", 90): (51, None, "none"),
    ("B", "1m", 60): (49.666667, 0.57735, 2.309401), ("B", "1m", 120): (51, None, "none"),
}


def key(row):
    return (row.symbol, round(seconds_of(row.timestamp), 3))


def test_symbol_variants_share_a_code(spark):
    # Made-up symbol codes: variants of one busy symbol, a lone symbol, a tie and a null.
    rows = ([("XQKVUSD", t, 100) for t in range(5)]
            + [("xqkvusd", 1, 100), (" XQKVUSD", 2, 100), ("XQKVUSD\u200b", 3, 100), ("XQKV-USD", 4, 100),
               ("\u00c6QKVUSD", 5, 100), ("AGWJFUSD", 1, 5), ("AGWJFUSD", 2, 5), (None, 1, 1),
               ("ab", 1, 1), ("A B", 2, 1)])
    frame = ticks_frame(spark, rows)
    redelivered = frame.union(frame.where("symbol = 'xqkvusd'"))
    got = {(r.code, r.main_symbol, r.symbol, r.ticks, r.variants) for r in symbol_variants(redelivered).collect()}
    assert got == {
        ("XQKVUSD", "XQKVUSD", "XQKVUSD", 5, 5), ("XQKVUSD", "XQKVUSD", "xqkvusd", 1, 5),
        ("XQKVUSD", "XQKVUSD", " XQKVUSD", 1, 5), ("XQKVUSD", "XQKVUSD", "XQKVUSD\u200b", 1, 5),
        ("XQKVUSD", "XQKVUSD", "XQKV-USD", 1, 5),
        ("AB", "ab", "ab", 1, 2), ("AB", "ab", "A B", 1, 2),
    }
