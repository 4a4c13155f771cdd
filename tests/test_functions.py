"""Column functions: repeatable draws, money rounding, instant parsing, UTC text."""

from __future__ import annotations

import datetime as dt
import math
import struct
from decimal import Decimal

import pytest
import xxhash
from pyspark.sql import functions as F

from ordermill.functions import draws
from ordermill.functions.money import mean_money, percentage, round_hundredths
from ordermill.functions.text import parse_instant
from ordermill.functions.timefmt import iso_timestamp, utc_date, utc_text_micros

SEED = draws.DEFAULT_SEED


def python_draw(seed: int, tag: str, key: int) -> int:
    """Plain-Python version of the draw: xxHash64 chained over seed, tag and key, low 60 bits."""
    h = xxhash.xxh64_intdigest(struct.pack("<q", seed), 42)
    h = xxhash.xxh64_intdigest(tag.encode("utf-8"), h)
    h = xxhash.xxh64_intdigest(struct.pack("<q", key), h)
    return h & ((1 << 60) - 1)


def test_draw_matches_plain_python(spark):
    keys = list(range(-5, 200)) + [2**40 + 7, 9_007_199_254_740_993]
    df = spark.createDataFrame([(k,) for k in keys], "id bigint")
    got = {r.id: r.d for r in df.select("id", draws.seeded_draw(SEED, "draw", "id").alias("d")).collect()}
    assert got == {k: python_draw(SEED, "draw", k) for k in keys}
    assert all(0 <= v < 2**60 for v in got.values())


def test_draw_depends_on_seed_and_tag(spark):
    df = spark.range(1000)
    a = df.select(draws.seeded_draw(SEED, "draw", "id").alias("x"))
    b = df.select(draws.seeded_draw(SEED + 1, "draw", "id").alias("x"))
    c = df.select(draws.seeded_draw(SEED, "other", "id").alias("x"))
    assert a.intersect(b).count() == 0 and a.intersect(c).count() == 0


def within(share: float, p: float, n: int) -> bool:
    return abs(share - p) <= 4 * math.sqrt(p * (1 - p) / n)


def test_uniform_int_bounds_and_shares(spark):
    n = 20000
    vals = [r.v for r in spark.range(n).select(draws.uniform_int(draws.seeded_draw(SEED, "q", "id"), 1, 5)
                                               .alias("v")).collect()]
    assert set(vals) == {1, 2, 3, 4, 5}
    for v in range(1, 6):
        assert within(vals.count(v) / n, 0.2, n)


def test_weighted_choice_shares(spark):
    n = 20000
    w = [0.05, 0.15, 0.15, 0.60, 0.05]
    vals = [r.v for r in spark.range(n).select(draws.weighted_choice(draws.seeded_draw(SEED, "s", "id"), w)
                                               .alias("v")).collect()]
    for i, p in enumerate(w, start=1):
        assert within(vals.count(i) / n, p, n)


def test_weighted_choice_falls_back_to_last(spark):
    top = F.lit((1 << 60) - 1).cast("long")
    got = spark.range(1).select(draws.weighted_choice(top, [0.3, 0.3, 0.3]).alias("v")).first().v
    assert got == 3


def test_skewed_price_distribution(spark):
    n = 20000
    df = spark.range(n).select(draws.skewed_price(draws.seeded_draw(SEED, "price_a", "id"),
                                                  draws.seeded_draw(SEED, "price_b", "id")).alias("p"))
    stats = df.agg(F.min("p"), F.max("p"), F.avg("p"), F.avg((F.col("p") < 50).cast("int"))).first()
    assert stats[0] >= Decimal("0.99") and stats[1] <= Decimal("1990.99")
    assert abs(float(stats[2]) - 498.49) <= 4 * 439 / math.sqrt(n)
    assert within(float(stats[3]), 0.116, n)


def test_uniform_timestamp_in_span_whole_millis(spark):
    start = int(dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    end = int(dt.datetime(2026, 6, 14, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    df = spark.range(5000).select(draws.uniform_timestamp(draws.seeded_draw(SEED, "c", "id"), start, end).alias("t"))
    row = df.agg(F.min(F.unix_micros("t")), F.max(F.unix_micros("t")),
                 F.max(F.unix_micros("t") % 1000)).first()
    assert start <= row[0] and row[1] < end and row[2] == 0


@pytest.mark.parametrize("n,d,want", [(201, 2, "1.01"), (-201, 2, "-1.01"), (200, 3, "0.67"), (100, 3, "0.33"),
                                      (1005, 10, "1.01"), (0, 5, "0.00")])
def test_round_hundredths_half_away_from_zero(spark, n, d, want):
    got = spark.range(1).select(round_hundredths(F.lit(n), F.lit(d)).alias("v")).first().v
    assert got == Decimal(want)


def test_mean_of_zero_items_is_null(spark):
    assert spark.range(1).select(mean_money(F.lit(10), F.lit(0)).alias("v")).first().v is None


@pytest.mark.parametrize("part,whole,want", [(1, 3, "33.33"), (1, 8, "12.50"), (2, 3, "66.67"), (5, 5, "100.00")])
def test_percentage(spark, part, whole, want):
    got = spark.range(1).select(percentage(F.lit(part), F.lit(whole)).alias("v")).first()
    assert got.v == Decimal(want)


UTC = dt.timezone.utc


@pytest.mark.parametrize("text,want", [
    ("2026-05-15T00:58:21.657Z", dt.datetime(2026, 5, 15, 0, 58, 21, 657000, UTC)),
    ("  2026-05-16 01:16:29 ", dt.datetime(2026, 5, 16, 1, 16, 29, tzinfo=UTC)),
    ("2026-05-24T15:23:10+03:00", dt.datetime(2026, 5, 24, 12, 23, 10, tzinfo=UTC)),
    ("2026-05-24T15:23:10.5-01:30", dt.datetime(2026, 5, 24, 16, 53, 10, 500000, UTC)),
    ("2024-02-29 23:59:59.123456", dt.datetime(2024, 2, 29, 23, 59, 59, 123456, UTC)),
    ("2026-02-30 10:00:00", None), ("13/06/2026", None), ("n/a", None), ("", None), (None, None),
    ("2026-06-1", None), ("2026-06-01 24:00:00", None), ("2026-06-01T10:00:00.1234567Z", None),
])
def test_parse_instant(spark, text, want):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(F.unix_micros(parse_instant(F.col("s"))).alias("us")).first().us
    assert got == (None if want is None else int(want.timestamp() * 1_000_000))


def test_time_text_ignores_session_zone(spark):
    instant = dt.datetime(2023, 7, 1, 23, 59, 59, 999000, UTC)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(instant,), (None,)], "t timestamp")
            rows = df.select(iso_timestamp(F.col("t")).alias("iso"), utc_date(F.col("t")).alias("d"),
                             utc_text_micros(F.col("t")).alias("u")).collect()
            assert rows[0].iso == "2023-07-01T23:59:59.999Z"
            assert rows[0].d == dt.date(2023, 7, 1)
            assert rows[0].u == "2023-07-01 23:59:59.999000"
            assert rows[1].iso is None and rows[1].d is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
