"""Text helpers and parsing of received values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted instant text: date, 'T' or one space, time with an optional fraction of
# 1-6 digits, then optionally 'Z' or a '+HH:MM' / '-HH:MM' offset.
INSTANT_PATTERN = (r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?"
                   r"(Z|[+-]\d{2}:\d{2})?$")


def parse_instant(text: Column) -> Column:
    """Parse received instant text to a timestamp; null for anything not accepted.

    Surrounding spaces are trimmed first. Impossible dates (2026-02-30), hour 24,
    day-first dates, empty text and null all give null, never an error. An offset
    is applied; no zone means UTC.
    """
    s = F.trim(text)
    ok = s.rlike(INSTANT_PATTERN)
    date_part = F.regexp_extract(s, INSTANT_PATTERN, 1)
    time_part = F.regexp_extract(s, INSTANT_PATTERN, 2)
    fraction = F.rpad(F.regexp_extract(s, INSTANT_PATTERN, 3), 6, "0")
    zone = F.regexp_extract(s, INSTANT_PATTERN, 4)
    offset = F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone)
    normal = F.concat(date_part, F.lit(" "), time_part, F.lit("."), fraction, offset)
    parsed = F.try_to_timestamp(normal, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
    return F.when(ok, parsed)


def customer_label(name: Column, cid: Column) -> Column:
    """Display label: the stored name, ' #', then the id; null when the name is null."""
    return F.concat(name, F.lit(" #"), cid.cast("string"))


def stripped(text: Column) -> Column:
    """Text without surrounding white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def email_key(email: Column) -> Column:
    """An email compared without case or surrounding white space."""
    return F.lower(stripped(email))
