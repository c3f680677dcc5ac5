"""Tick hygiene: which landed ticks count and how re-deliveries are removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """One row per message offset.

    Rows sharing ``msg_offset`` are identical re-deliveries, so any one of
    them stands for the offset. The shuffle is keyed by the offset, which is
    spread evenly whatever the symbol mix.
    """
    return ticks.dropDuplicates(["msg_offset"])


def usable(ticks: DataFrame) -> DataFrame:
    """Ticks with a symbol, a price and an event time."""
    return ticks.filter(
        F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("event_time").isNotNull()
    )


def counted_ticks(ticks: DataFrame) -> DataFrame:
    """Usable ticks, each message offset once.

    Symbols are compared exactly as sent; case, blanks and Unicode variants
    are different symbols.
    """
    return distinct_ticks(usable(ticks.select("msg_offset", "symbol", "price", "event_time")))


# Characters ignored when comparing symbol codes: ASCII whitespace, Unicode
# separators, invisible format characters (zero-width space, joiners,
# byte-order mark) and punctuation such as hyphens, dots and slashes.
IGNORED_IN_CODE = r"[\t\n\x0B\f\r \p{Z}\p{Cf}\p{P}]"


def symbol_code(symbol) -> F.Column:
    """Upper-case code of a symbol with blanks, invisible characters and punctuation removed."""
    return F.upper(F.regexp_replace(symbol, IGNORED_IN_CODE, ""))


def symbol_variants(ticks: DataFrame) -> DataFrame:
    """Symbols that share one code once case, blanks, invisible characters and punctuation are ignored.

    A report for feed owners: every other query keeps such symbols apart, so
    ``"xqkvusd"`` or ``"XQKV-USD"`` never count towards ``"XQKVUSD"``. Ticks
    are counted once per message offset. After the per-symbol partial count
    the window over each code only sees one row per distinct symbol, however
    busy a symbol is. Variants that replace a letter or repeat part of the
    code keep a code of their own and are not listed. Columns: code,
    main_symbol (the busiest symbol of the code), symbol, ticks, variants
    (distinct symbols sharing the code); one row per symbol of a shared code.
    """
    per_symbol = (distinct_ticks(ticks).where(F.col("symbol").isNotNull())
                  .groupBy("symbol").agg(F.count(F.lit(1)).alias("ticks"))
                  .withColumn("code", symbol_code(F.col("symbol"))))
    same_code = Window.partitionBy("code")
    return per_symbol.select(
        "code",
        F.max(F.struct("ticks", "symbol")).over(same_code)["symbol"].alias("main_symbol"),
        "symbol", "ticks",
        F.count(F.lit(1)).over(same_code).alias("variants"),
    ).where(F.col("variants") > 1)
