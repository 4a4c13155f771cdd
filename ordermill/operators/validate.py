"""Conforming raw shop tables to the declared rules, with a quarantine.

Tables are assessed parents first. Exact repeats are kept once; then a row is
quarantined when it has a null, when another remaining row of its table shares
its id or a unique value (all such rows go), or when a foreign key matches no kept
parent row. Single columns are shuffled to find the values that repeat or break a rule.
These are few as a rule, and are then broadcast to the rows, which stay where they are.
Every rule is a grouped aggregation, never a window, so a value held by a huge number of
rows does not gather in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import broadcast_limit, estimated_bytes, skew_join
from ordermill.schema import FOREIGN_KEYS, SCHEMAS, unique_checks

RULES_COLUMN = "broken_rules"
COPIES_COLUMN = "_copies"
FEW_BYTES = 32 << 20  # stored size of values that are broadcast, unless the session broadcasts nothing or more

Keep = Callable[[DataFrame], DataFrame]


def _are_few(values: DataFrame) -> bool:
    limit = broadcast_limit(values)
    return limit > 0 and estimated_bytes(values) <= max(limit, FEW_BYTES)


def _shared_values(rows: DataFrame, column: str, keep: Keep) -> DataFrame:
    """Values of ``column`` that more than one row holds, sorted to take less room."""
    counts = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return keep(counts.where(F.col("_n") > 1).select(column).sortWithinPartitions(column))


def _unmatched_values(rows: DataFrame, key: str, parent_ids: DataFrame, keep: Keep) -> DataFrame:
    """Values of ``key`` that are no parent's id, sorted to take less room."""
    values = rows.select(key).where(F.col(key).isNotNull()).distinct()
    return keep(values.join(parent_ids.select(F.col("id").alias(key)), key, "left_anti").sortWithinPartitions(key))


def _marked(rows: DataFrame, values: DataFrame, column: str, mark: str, scan: DataFrame) -> DataFrame:
    """``rows`` with ``mark``, true where ``values`` has the row's ``column`` and null elsewhere."""
    values = values.withColumn(mark, F.lit(True))
    return rows.join(F.broadcast(values), column, "left") if _are_few(values) else skew_join(rows, values, column, "left", scan=scan)


def _without_repeats(rows: DataFrame, keep: Keep) -> tuple[DataFrame, DataFrame]:
    """Distinct rows with their stored copy count, and those of them that can share an id with another."""
    cols = rows.columns
    repeated = _shared_values(rows, "id", keep)
    if not _are_few(repeated):
        distinct = keep(rows.groupBy(*cols).agg(F.count(F.lit(1)).alias(COPIES_COLUMN)))
        return distinct, distinct
    marked = _marked(rows, repeated, "id", "_repeated", rows)
    alone = F.col("id").isNotNull() & F.col("_repeated").isNull()
    others = keep(marked.where(~alone).groupBy(*cols).agg(F.count(F.lit(1)).alias(COPIES_COLUMN)))
    return marked.where(alone).select(*cols, F.lit(1).cast("long").alias(COPIES_COLUMN)).unionByName(others), others


def assess(table: str, rows: DataFrame, kept_parent_ids: dict[str, DataFrame], keep: Keep) -> DataFrame:
    """Distinct rows of ``table`` with their stored copy count and the rules each breaks.

    ``kept_parent_ids`` maps a parent table to the ids of its kept rows. ``keep`` stores an
    intermediate result and reads it back.
    """
    cols = SCHEMAS[table].fieldNames()
    rows = rows.select(*cols)
    distinct, others = _without_repeats(rows, keep)
    broken = [(f"unique:{col}", col, _shared_values(others if col == "id" else distinct, col, keep))
              for t, col in unique_checks() if t == table]
    broken += [(f"foreign_key:{key}", key, _unmatched_values(rows, key, kept_parent_ids[parent], keep))
               for child, key, parent in FOREIGN_KEYS if child == table]
    flags: list[Column] = [F.when(F.greatest(*[F.col(c).isNull() for c in cols]), F.lit("not_null"))]
    assessed = distinct
    for i, (rule, col, values) in enumerate(broken):
        assessed = _marked(assessed, values, col, f"_broken{i}", rows)
        flags.append(F.when(F.col(f"_broken{i}"), F.lit(rule)))
    assessed = assessed.select(*cols, COPIES_COLUMN, F.array_compact(F.array(*flags)).alias(RULES_COLUMN))
    # Kept and quarantined rows are written apart, which should not repeat a shuffle.
    return assessed if all(_are_few(values) for *_, values in broken) else keep(assessed)


def kept(assessed: DataFrame, table: str) -> DataFrame:
    return assessed.where(F.size(RULES_COLUMN) == 0).select(*SCHEMAS[table].fieldNames())


def quarantined(assessed: DataFrame, table: str) -> DataFrame:
    return assessed.where(F.size(RULES_COLUMN) > 0).select(*SCHEMAS[table].fieldNames(), COPIES_COLUMN, RULES_COLUMN)
