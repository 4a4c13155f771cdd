"""The command-line entry runs a job by name and writes its result."""

from __future__ import annotations

import os

import pytest

from ordermill.__main__ import jobs, main
from ordermill.operators.integrity import IntegrityError
from ordermill.plans.integrity import integrity_gate
from ordermill.sources import layout
from tests.conftest import data_dir


def test_catalogue_lists_every_job():
    names = set(jobs())
    assert {"category_revenue", "seed_shop_dataset", "stream_product_sales", "check_unique"} <= names
    assert "scan_orders" in names and len(names) >= 70


def test_run_and_write(spark, scratch_dir):
    out = f"{scratch_dir}/best"
    main(["best_sellers", data_dir("sf0.001"), "--arg", "n=3", "--output", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 3 and rows[0].total_qty >= rows[-1].total_qty


def test_gate_shows_every_count_then_fails(spark, capfd):
    with pytest.raises(IntegrityError):
        main(["integrity_gate", data_dir("sf0.001")])
    shown = [line for line in capfd.readouterr().out.splitlines() if line.startswith("|")]
    assert len(shown) == 1 + integrity_gate(spark, data_dir("sf0.001")).count()


def test_a_new_shop_is_generated_parents_first(spark, scratch_dir, monkeypatch):
    target, save = f"{scratch_dir}/new", layout.save_laid_out

    def after_parents(spark, table, *args):
        parents = {"shop_products": ["shop_categories"], "shop_orders": ["shop_customers", "shop_order_statuses"],
                   "shop_order_items": ["shop_products", "shop_orders"]}[table]
        assert all(os.path.exists(f"{target}/{p}.parquet/_SUCCESS") for p in parents)
        return save(spark, table, *args)

    monkeypatch.setattr(layout, "save_laid_out", after_parents)
    main(["generate_shop_dataset", target, "--arg", "scale=0.001"])
    assert spark.read.parquet(f"{target}/shop_orders.parquet").count() == 700
    main(["integrity_gate", target])
