"""Repeatable pseudo-random values, each a pure function of (seed, tag, row key).

Every draw is Spark's built-in 64-bit xxHash of the seed, a tag that names the
column being generated, and the row key, masked to 60 bits. Unlike ``rand(seed)``
it does not depend on partitioning or row order, so a table regenerates
identically on any cluster. All mapping to ranges is integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_SEED = 20260614
DRAW_BITS = 60
_MASK = (1 << DRAW_BITS) - 1
_SPAN = float(1 << DRAW_BITS)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seeded_draw(seed: int, tag: str, *keys: Column | str) -> Column:
    """A repeatable integer in [0, 2^60) for the row key ``keys``."""
    h = F.xxhash64(F.lit(seed).cast("long"), F.lit(tag), *[_col(k).cast("long") for k in keys])
    return h.bitwiseAND(F.lit(_MASK))


def unit_interval(draw: Column) -> Column:
    """A draw mapped to a double in [0, 1)."""
    return draw.cast("double") / F.lit(_SPAN)


def uniform_int(draw: Column, lo: int | Column, hi: int | Column) -> Column:
    """A uniform integer in [lo, hi], both ends included, as a long."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    width = (hi_c - lo_c + F.lit(1)).cast("long")
    return (lo_c.cast("long") + F.pmod(draw, width)).cast("long")


def weighted_choice(draw: Column, weights: Sequence[float]) -> Column:
    """A 1-based index chosen by weights.

    A uniform u in [0, 1) picks the first index whose running total of weights
    exceeds u; if rounding leaves u at or above the total, the last index.
    """
    u = unit_interval(draw)
    running = 0.0
    expr = None
    for i, w in enumerate(weights, start=1):
        running += w
        expr = F.when(u < F.lit(running), F.lit(i)) if expr is None else expr.when(u < F.lit(running), F.lit(i))
    return expr.otherwise(F.lit(len(weights))).cast("int")


def coin_flip(draw: Column, p: float) -> Column:
    """True with probability p."""
    return unit_interval(draw) < F.lit(p)


def pick_vocabulary(draw: Column, words: Sequence[str]) -> Column:
    """A uniform pick from a non-empty word list."""
    index = uniform_int(draw, 1, len(words)).cast("int")
    return F.element_at(F.array(*[F.lit(w) for w in words]), index)


def uniform_timestamp(draw: Column, start_micros: int, end_micros: int) -> Column:
    """A uniform whole-millisecond instant in [start, end)."""
    start_ms = start_micros // 1000
    span_ms = end_micros // 1000 - start_ms
    return F.timestamp_millis(F.lit(start_ms) + F.pmod(draw, F.lit(span_ms)))


def uniform_day(draw: Column, start_day: int, n_days: int) -> Column:
    """A uniform date among ``n_days`` days from ``start_day`` (days since 1970-01-01)."""
    return F.date_from_unix_date((F.lit(start_day) + F.pmod(draw, F.lit(n_days))).cast("int"))


def skewed_price(draw_a: Column, draw_b: Column) -> Column:
    """0.99 + 1990 * u1 * u2 rounded half up to cents, as ``decimal(12,2)``.

    u1 = a / 10^6 and u2 = b / 10^6 for draws a, b taken modulo 10^6, so the cents
    are 99 + (2 * 199000 * a * b + 10^12) div (2 * 10^12), all in 64-bit integers.
    """
    a = F.pmod(draw_a, F.lit(1_000_000))
    b = F.pmod(draw_b, F.lit(1_000_000))
    cents = F.lit(99) + F.call_function(
        "div", F.lit(2 * 199_000) * a * b + F.lit(10 ** 12), F.lit(2 * 10 ** 12))
    return (cents.cast(T.DecimalType(14, 0)) / F.lit(100)).cast(T.DecimalType(12, 2))
