"""Symbols that imitate a much busier one."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.operators.ticks import distinct_ticks

BUSIER = 10

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def unrepeated(symbol: str) -> set[str]:
    """The texts that become ``symbol`` when one part of them is written two or more times in a row."""
    found = set()
    for size in range(1, len(symbol) // 2 + 1):
        for start in range(len(symbol) - 2 * size + 1):
            part, end = symbol[start:start + size], start + 2 * size
            while symbol[end - size:end] == part:
                found.add(symbol[:start + size] + symbol[end:])
                end += size
    return found


@F.pandas_udf(T.ArrayType(T.StringType()))
def _unrepeated(symbols: pd.Series) -> pd.Series:
    return symbols.map(lambda s: sorted(unrepeated(s)))


def symbol_lookalikes(ticks: DataFrame, busier: int = BUSIER) -> DataFrame:
    """Pairs of a symbol and one with at least ``busier`` times its ticks that it may be mistaken for.

    ``replaced``: they differ in one character, where the busy symbol has a
    letter and the other anything but the same ASCII letter in the other
    case. ``repeated``: a part of the busy symbol is written two or more
    times in a row, as ABCDCD is for ABCD. Symbols compare by code point.

    Ticks are counted once per offset. Symbols that differ in one character
    meet by the key that is left when it is blanked, and repeated parts by
    the symbol without the repeats, so symbols are never compared all with
    all. Columns: symbol, busy_symbol, kind, ticks, busy_ticks.
    """
    counts = distinct_ticks(ticks).where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.count("*").alias("ticks"))
    busy = counts.withColumnsRenamed({"symbol": "busy_symbol", "ticks": "busy_ticks"})
    much_busier = F.col("busy_ticks") >= busier * F.col("ticks")

    def blanked(rows: DataFrame, symbol: str, letter: str) -> DataFrame:
        places = rows.where(F.length(symbol) > 0).select("*", F.explode(F.sequence(F.lit(1), F.length(symbol))).alias("place"))
        s, at = F.col(symbol), F.col("place")
        return places.select("*", s.substr(at, F.lit(1)).alias(letter), F.concat(
            s.substr(F.lit(1), at - 1), s.substr(at + 1, F.length(s))).alias("rest"))

    same_letter = (F.lower("letter") == F.lower("busy_letter")) & F.col("letter").rlike("^[A-Za-z]$") & F.col("busy_letter").rlike("^[A-Za-z]$")
    replaced = blanked(counts, "symbol", "letter").join(
        blanked(busy.where(F.col("busy_ticks") >= busier), "busy_symbol", "busy_letter").where(F.col("busy_letter").rlike(r"^\p{L}$")),
        ["place", "rest"]).where(much_busier & (F.col("letter") != F.col("busy_letter")) & ~same_letter)
    repeated = counts.select("*", F.explode(_unrepeated("symbol")).alias("busy_symbol")).join(busy, "busy_symbol").where(much_busier)
    return replaced.withColumn("kind", F.lit("replaced")).select("symbol", "busy_symbol", "kind", "ticks", "busy_ticks").union(
        repeated.withColumn("kind", F.lit("repeated")).select("symbol", "busy_symbol", "kind", "ticks", "busy_ticks"))
