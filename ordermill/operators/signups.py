"""Raw customer sign-ups: conforming received text to the customer shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import parse_instant
from ordermill.operators.integrity import apply_defaults


def conform_signups(feed: DataFrame) -> DataFrame:
    """Put raw sign-up rows into the customer columns and types.

    name, email and city stay as received; the omitted country gets its declared
    default; created_at is parsed, and text that is not an accepted instant
    becomes null rather than an error.
    """
    return (apply_defaults(feed)
            .select("seq", "name", "email", "city", "country",
                    parse_instant(F.col("created_at")).alias("created_at")))
