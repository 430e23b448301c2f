"""Rows of large tables are dealt out by key before they are sorted, so that no task sorts more than fits its memory."""

from __future__ import annotations

import os
import re

import pytest

from basketvault.operators import reports
from basketvault.plans import build, loading
from basketvault.plans.model import VAULT
from basketvault.plans.store import Warehouse
from basketvault.plans.workspace import base_warehouse
from fixture_tables import GOLDEN, golden_tables, write_tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def raw(spark, tmp_path):
    return write_tables(spark, os.path.join(tmp_path, "raw"), golden_tables(shop_orders=GOLDEN["shop_orders"]))


@pytest.mark.parametrize("table", ["hub_order", "link_order_product", "sat_order_product_details"])
def test_large_batches_are_not_sorted_before_the_shuffle(spark, tmp_path, raw, monkeypatch, table):
    appended = []
    monkeypatch.setattr(loading, "SMALL_DELIVERY", 0)
    monkeypatch.setattr(Warehouse, "append_part", lambda self, name, part, rows: appended.append(rows) or True)
    stages = loading.staged_base(spark, raw, loading.LoadContext(), VAULT[table].sources)
    loading.load_table(Warehouse(spark, os.path.join(tmp_path, "vault")), table, stages, "first")
    above, below = plan_of(appended[0]).split("Exchange hashpartitioning")
    assert "Aggregate" in above and "Aggregate" not in below and "Sort" not in below


def over_stored_orders(spark, raw, name):
    """A mart that is not stored, over the stored dimensions."""
    warehouse = base_warehouse(spark, raw)
    make, inputs = build.MARTS[name]
    return make(*[build.stored(warehouse, [n])[n] if n in build.MARTS else build.vault_frame(warehouse, n) for n in inputs])


def test_lines_are_shuffled_once_for_the_fact(raw, spark):
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", plan_of(over_stored_orders(spark, raw, "fct_order_products")))
    assert [re.sub(r"#\d+L?", "", k) for k in keys if "hk_order" in k] in (["hk_order"], ["hk_order"] * 2)


def test_customers_are_counted_by_number(raw, spark):
    _, below = plan_of(over_stored_orders(spark, raw, "dim_users")).split("Exchange", 1)
    assert "md5" not in below


@pytest.mark.parametrize("table", ["hub_order", "link_order_user", "sat_order_details"])
def test_large_redeliveries_meet_stored_rows_in_one_shuffle(spark, tmp_path, raw, monkeypatch, table):
    # Made up: an order repeated, one changed, one handed to another customer and a new one.
    orders = [GOLDEN["shop_orders"][0], (2, 100, "prior", 2, 4, 10, None), (4, 300, "prior", 1, 1, 9, None), (11, 500, "prior", 1, 0, 8, None)]
    again = write_tables(spark, os.path.join(tmp_path, "again"), {"shop_orders": orders})
    found, appended = [], []
    append = Warehouse.append_part
    monkeypatch.setattr(Warehouse, "append_part", lambda self, name, part, rows: appended.append(rows) or append(self, name, part, rows))
    for size in (loading.SMALL_DELIVERY, 0):
        monkeypatch.setattr(loading, "SMALL_DELIVERY", size)
        warehouse = Warehouse(spark, os.path.join(tmp_path, f"vault-{size}"))
        for day, folder in enumerate((raw, again), start=1):
            context = loading.LoadContext(f"2024010{day}", f"2024-01-0{day} 00:00:00")
            loading.load_batch(warehouse, loading.staged_base(spark, folder, context, VAULT[table].sources), context.batch_id(), [table])
        found.append(sorted(map(repr, warehouse.vault_table(table, VAULT[table].schema()).collect())))
    assert found[0] == found[1] and len(found[0]) > len(GOLDEN["shop_orders"])
    _, below = plan_of(appended[-1]).split("Exchange hashpartitioning")
    assert "Join" not in plan_of(appended[-1]) and "md5" not in below


def test_lines_are_not_shuffled_to_their_products(raw, spark):
    settings = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for setting in settings:
        spark.conf.set(setting, "-1")
    try:
        plan = plan_of(over_stored_orders(spark, raw, "fct_order_products"))
    finally:
        for setting in settings:
            spark.conf.unset(setting)
    assert not [keys for keys in re.findall(r"hashpartitioning\((.*?), \d+\)", plan) if "hk_product" in keys]


def test_orders_are_counted_once_per_department_and_hour(raw, spark):
    fact = build.stored(base_warehouse(spark, raw), ["fct_order_products"])["fct_order_products"]
    assert "distinct" not in plan_of(reports.department_demand_by_hour(fact))
