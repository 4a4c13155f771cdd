"""Date and time text that does not depend on the session time zone.

A ``timestamp`` is an instant. Its UTC calendar fields are taken from the epoch
microseconds with integer arithmetic, so the results hold whatever time zone the
session runs in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant; 23:59:59.999 stays on its day."""
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(_DAY_MICROS)).cast("int"))


def iso_timestamp(ts: Column) -> Column:
    """An instant as ISO-8601 UTC text with milliseconds, 'YYYY-MM-DDTHH:MM:SS.fffZ'."""
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(_DAY_MICROS))
    of_day_ms = F.floor((micros - day * F.lit(_DAY_MICROS)) / F.lit(1000)).cast("long")
    return F.when(ts.isNotNull(), F.format_string(
        "%sT%02d:%02d:%02d.%03dZ",
        F.date_from_unix_date(day.cast("int")).cast("string"),
        (of_day_ms / 3_600_000).cast("int"),
        ((of_day_ms % 3_600_000) / 60_000).cast("int"),
        ((of_day_ms % 60_000) / 1000).cast("int"),
        (of_day_ms % 1000).cast("int"),
    ))


def month_key(d: Column) -> Column:
    """A date's calendar month as 'YYYY-MM' text; null stays null."""
    return F.date_format(d, "yyyy-MM")


def utc_text_micros(ts: Column) -> Column:
    """An instant as 'YYYY-MM-DD HH:MM:SS.ffffff' in UTC."""
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(_DAY_MICROS))
    of_day = (micros - day * F.lit(_DAY_MICROS)).cast("long")
    return F.when(ts.isNotNull(), F.format_string(
        "%s %02d:%02d:%02d.%06d",
        F.date_from_unix_date(day.cast("int")).cast("string"),
        (of_day / 3_600_000_000).cast("int"),
        ((of_day % 3_600_000_000) / 60_000_000).cast("int"),
        ((of_day % 60_000_000) / 1_000_000).cast("int"),
        (of_day % 1_000_000).cast("int"),
    ))
