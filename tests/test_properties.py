"""Property tests against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermill.functions.money import round_hundredths
from ordermill.operators.keys import assign_ids
from ordermill.plans import storage
from ordermill.schema import CUSTOMERS, ORDERS, SCHEMAS
from ordermill.sources.tables import scan_table
from tests.conftest import data_dir

SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=40))
def test_round_hundredths_matches_decimal_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.v for r in df.select(round_hundredths(F.col("n"), F.col("d")).alias("v")).collect()]
    want = [(Decimal(n) / Decimal(d)).quantize(Decimal(1), rounding=ROUND_HALF_UP) / 100 for n, d in pairs]
    assert got == [w.quantize(Decimal("0.01")) for w in want]


@SLOW
@given(st.sets(st.integers(-10**9, 10**9), min_size=1, max_size=300), st.integers(1, 9), st.integers(0, 10**6))
def test_dense_ids_match_sorted_enumeration(spark, keys, parts, start):
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    got = {r.k: r.n for r in assign_ids(df, ["k"], "n", start, partitions=parts).collect()}
    assert got == {k: start + i for i, k in enumerate(sorted(keys), start=1)}


def test_scan_by_columns_keeps_every_row(spark):
    root = data_dir("odd")
    whole = scan_table(spark, root, ORDERS)
    part = scan_table(spark, root, ORDERS, ["status_id"])
    assert whole.count() == part.count() and part.columns == ["status_id"]
    assert whole.schema == SCHEMAS[ORDERS]


def test_current_profile_takes_the_last_stored_correction(spark, scratch_dir):
    created = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up customers: id 2 is corrected twice, the last row is current.
    rows = [(1, "Ann", "ann@example.com", "Tartu", "Estonia", created),
            (2, "Bo", "bo@example.com", "Narva", "Estonia", created),
            (2, "Bo Lind", "bo@example.com", "Narva", "Estonia", created),
            (3, "Cy", "cy@example.com", "Oslo", "Norway", created),
            (2, "Bo Lind", "BO@example.com", "Tallinn", "Estonia", created)]
    spark.createDataFrame(rows, SCHEMAS[CUSTOMERS]).coalesce(1).write.parquet(f"{scratch_dir}/{CUSTOMERS}.parquet")
    got = {r.id: (r.name, r.email, r.city) for r in storage.current_customer_profile(spark, scratch_dir).collect()}
    assert got == {1: ("Ann", "ann@example.com", "Tartu"), 2: ("Bo Lind", "BO@example.com", "Tallinn"),
                   3: ("Cy", "cy@example.com", "Oslo")}


def python_instant(text):
    """Plain-Python reading of the accepted instant formats; None when not accepted."""
    import re

    if text is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?",
                     text.strip(" "))
    if not m:
        return None
    y, mo, d, h, mi, sec, frac, zone = m.groups()
    try:
        tz = dt.timezone.utc
        if zone and zone != "Z":
            sign = 1 if zone[0] == "+" else -1
            tz = dt.timezone(sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6])))
        value = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(sec),
                            int((frac or "0").ljust(6, "0")), tz)
    except ValueError:
        return None
    return int(value.timestamp() * 1_000_000)


digits = st.integers(0, 99).map(lambda n: f"{n:02d}")
texts = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone, pad: f"{pad}{y:04d}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{zone}{pad}",
    st.integers(1900, 2100), digits, digits, st.sampled_from(["T", " ", "/"]), digits, digits, digits,
    st.sampled_from(["", ".1", ".123", ".123456", ".1234567"]),
    st.sampled_from(["", "Z", "+03:00", "-05:30", "+14:00", "+3:00"]), st.sampled_from(["", " "]))


@SLOW
@given(st.lists(texts, min_size=1, max_size=30))
def test_parse_instant_matches_plain_python(spark, values):
    from ordermill.functions.text import parse_instant

    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.us for r in df.select(F.unix_micros(parse_instant(F.col("s"))).alias("us")).collect()]
    assert got == [python_instant(v) for v in values]
