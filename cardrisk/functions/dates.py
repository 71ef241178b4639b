"""Compact bank dates and UTC calendar helpers, as native column expressions.

Bank tables store dates as integers ``yyMMdd`` that lose leading zeros
(2000-01-09 is ``109``). Years 69 to 99 are the 1900s, 00 to 68 the 2000s.
No time zone shift is applied: the integer is a calendar date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit years at or above this pivot belong to the 1900s.
CENTURY_PIVOT = 69


def compact_date(c: Column) -> Column:
    """Parse an integer ``yyMMdd`` to a DATE; null when negative, above 999999 or not a real date."""
    n = c.cast("bigint")
    text = F.lpad(n.cast("string"), 6, "0")
    century = F.when(F.substring(text, 1, 2).cast("int") >= CENTURY_PIVOT, F.lit("19")).otherwise(F.lit("20"))
    return F.when(n.between(0, 999999), F.try_to_date(F.concat(century, text), "yyyyMMdd"))


def compact_date_prefix(text: Column) -> Column:
    """Parse the first six characters of a text such as ``'930101 00:00:00'`` like a compact date.

    All six must be ASCII digits, otherwise the result is null.
    """
    head = F.substring(text, 1, 6)
    return F.when(head.rlike("^[0-9]{6}$"), compact_date(head.cast("bigint")))


def iso_weekday(d: Column) -> Column:
    """ISO weekday: 1 for Monday to 7 for Sunday."""
    return (F.weekday(d) + 1).cast("bigint")


def iso_week(d: Column) -> Column:
    """ISO 8601 week number, 1 to 53."""
    return F.weekofyear(d).cast("bigint")


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def epoch_to_iso(seconds: Column) -> Column:
    """Epoch seconds as UTC text ``yyyy-MM-ddTHH:mm:ss``, no fraction or offset, whatever the session zone.

    Times outside the years 1 to 9999 give null.
    """
    s = seconds.cast("bigint")
    s = F.when(s.between(-62_135_596_800, 253_402_300_799), s)
    day = F.date_from_unix_date(F.floor(s / F.lit(86400)).cast("int"))
    rest = F.pmod(s, F.lit(86400))
    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.when(
        s.isNotNull(),
        F.concat(
            F.date_format(day, "yyyy-MM-dd"), F.lit("T"),
            two(F.floor(rest / 3600)), F.lit(":"), two(F.floor(F.pmod(rest, 3600) / 60)), F.lit(":"),
            two(F.pmod(rest, 60)),
        ),
    )
