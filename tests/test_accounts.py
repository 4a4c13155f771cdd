"""Merged accounts on made-up customers: chains, repeated runs and one address on very many ids."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ordermill.operators.accounts import merged_accounts
from ordermill.operators.components import linked_groups
from ordermill.plans import insights
from ordermill.schema import CUSTOMERS, ORDERS, SCHEMAS
from ordermill.sources.scratch import Scratch
from ordermill.sources.tables import scan_table
from tests.conftest import data_dir


def customers(spark, emails: list[tuple[int, str | None]]):
    return spark.createDataFrame([(i, "Name", e, "Town", "Country", None) for i, e in emails], SCHEMAS[CUSTOMERS])


def test_chains_end_at_the_smallest_id(spark):
    chain = [(i, f"user{i // 2}@example.com") for i in range(60)] + [(i, f" USER{(i + 1) // 2}@example.com\t") for i in range(60)]
    rows = [*chain, (100, ""), (101, " "), (102, None), (103, None), (104, "one@example.com"), (104, "two@example.com"), (90, "TWO@example.com")]
    found = {r.merged_id: r.kept_id for r in merged_accounts(customers(spark, rows), Scratch(spark, "links")).collect()}
    assert found == {**{i: 0 for i in range(1, 60)}, 104: 90}


def test_groups_equal_plain_python(spark):
    draw = random.Random(4)
    links = [(draw.randint(0, 300), draw.randint(0, 300)) for _ in range(220)] + [(i, i + 1) for i in range(1000, 1100)]
    root = {n: n for pair in links for n in pair if pair[0] != pair[1]}
    for _ in range(len(root)):
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    found = linked_groups(spark.createDataFrame(links, "x long, y long"), Scratch(spark, "links")).collect()
    assert len(found) == len(root) and {r.node: r.root for r in found} == root
    assert linked_groups(spark.createDataFrame([(1, 1)], "x long, y long"), Scratch(spark, "links")).count() == 0


def test_one_email_on_many_ids(spark):
    shared = spark.range(1, 30001).select("id", F.lit("all@example.com").alias("email"))
    found = merged_accounts(shared, Scratch(spark, "links"))
    assert found.count() == 29_999 and found.where("kept_id != 1").isEmpty()


def test_a_second_run_merges_nothing_and_no_order_is_lost(spark, scratch_dir):
    root = data_dir("odd")
    merged = {r.merged_id: r.kept_id for r in insights.merge_customer_accounts(spark, root, scratch_dir).collect()}
    assert merged
    before, after = (scan_table(spark, folder, ORDERS).collect() for folder in (root, scratch_dir))
    moved = [(r.id, merged.get(r.customer_id, r.customer_id), r.status_id, r.order_date) for r in before]
    assert sorted(map(str, moved)) == sorted(str(tuple(r)) for r in after)
    kept = [r for r in scan_table(spark, root, CUSTOMERS).collect() if r.id not in merged]
    assert sorted(map(str, kept)) == sorted(map(str, scan_table(spark, scratch_dir, CUSTOMERS).collect()))
    assert insights.merge_customer_accounts(spark, scratch_dir).count() == 0
