"""Time helpers that work in epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# ISO-8601 date-time accepted on input: date, 'T' or blank, time, an optional
# fraction of up to six digits and an optional 'Z' or numeric offset.
ISO_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:?\d{2})?\z"
)


def micros(ts: Column | str) -> Column:
    """Epoch microseconds of a timestamp."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def from_micros(us: Column | str) -> Column:
    """Timestamp of epoch microseconds."""
    return F.timestamp_micros(F.col(us) if isinstance(us, str) else us)


def iso_time_parts(text: Column) -> list[Column]:
    """Columns ``_date``, ``_clock``, ``_fraction``, ``_zone`` and ``_iso_ok`` of ISO-8601 text.

    Select these first and pass the result to :func:`iso_time_from_parts`, so
    that each regular expression runs once per row.
    """
    return [
        F.regexp_extract(text, ISO_TIME_PATTERN, 1).alias("_date"),
        F.regexp_extract(text, ISO_TIME_PATTERN, 2).alias("_clock"),
        F.regexp_extract(text, ISO_TIME_PATTERN, 3).alias("_fraction"),
        F.regexp_extract(text, ISO_TIME_PATTERN, 4).alias("_zone"),
        text.rlike(ISO_TIME_PATTERN).alias("_iso_ok"),
    ]


def iso_time_from_parts() -> Column:
    """Timestamp from the columns of :func:`iso_time_parts`; no zone means UTC.

    Null for text that does not match the accepted shape, for fractions
    longer than six digits and for impossible dates or times.
    """
    zone = F.col("_zone")
    offset = (
        F.when((zone == "") | (zone == "Z"), F.lit("+00:00"))
        .when(F.length(zone) == 5, F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
        .otherwise(zone)
    )
    normalised = F.concat(F.col("_date"), F.lit(" "), F.col("_clock"), F.lit("."),
                          F.rpad(F.col("_fraction"), 6, "0"), offset)
    parsed = F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
    return F.when(F.col("_iso_ok"), parsed)


def parse_iso_time(df, text_column: str, out: str):
    """Add column ``out``: the ISO-8601 text in ``text_column`` parsed to a timestamp."""
    cols = df.columns
    staged = df.select(*cols, *iso_time_parts(F.col(text_column)))
    return staged.select(*cols, iso_time_from_parts().alias(out))


def iso_utc(ts: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss.ffffffZ`` in UTC.

    Built from integer arithmetic on epoch microseconds so the text does not
    depend on the session time zone.
    """
    us = F.unix_micros(ts)
    day = F.floor(us / F.lit(MICROS_PER_DAY))
    in_day = us - day * F.lit(MICROS_PER_DAY)
    seconds = F.floor(in_day / F.lit(1_000_000))
    return F.when(
        ts.isNotNull(),
        F.concat(
            F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
            F.lit("T"),
            F.lpad((seconds / 3600).cast("long").cast("string"), 2, "0"),
            F.lit(":"),
            F.lpad(((seconds % 3600) / 60).cast("long").cast("string"), 2, "0"),
            F.lit(":"),
            F.lpad((seconds % 60).cast("string"), 2, "0"),
            F.lit("."),
            F.lpad((in_day % 1_000_000).cast("string"), 6, "0"),
            F.lit("Z"),
        ),
    )


def floor_div(x: Column, divisor: int | Column) -> Column:
    """Exact floor division of longs (also for negative values)."""
    d = F.lit(divisor) if isinstance(divisor, int) else divisor
    return ((x - F.pmod(x, d)) / d).cast("long")
