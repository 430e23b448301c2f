"""Loading several batches into the vault, and what the current-state marts show after."""

from __future__ import annotations

import uuid

import pytest

from basketvault.operators import quality
from basketvault.operators.staging import LoadContext, stage
from basketvault.plans import build
from basketvault.plans.loading import load_batch, vault_tables
from basketvault.plans.model import STAGES
from basketvault.plans.store import Warehouse, workspace_root
from basketvault.sources.schemas import SOURCE_SCHEMAS
from fixture_tables import GOLDEN

DAY1 = LoadContext("20240101", "2024-01-01 00:00:00")
DAY2 = LoadContext("20240102", "2024-01-02 00:00:00")
DAY3 = LoadContext("20240103", "2024-01-03 00:00:00")


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, f"{workspace_root(spark)}/tests/{uuid.uuid4().hex}")


def load(warehouse, tables, context):
    spark = warehouse.spark
    staged = {}
    for name, spec in STAGES.items():
        if spec.raw_table in tables:
            df = spark.createDataFrame(tables[spec.raw_table], SOURCE_SCHEMAS[spec.raw_table])
            staged[name] = stage(df, spec.label, context, spec.keys)
    load_batch(warehouse, staged, context.batch_id())


def base_tables(**changes):
    out = {k: list(v) for k, v in GOLDEN.items() if k not in ("product_updates", "order_updates")}
    out.update(changes)
    return out


def counts(warehouse):
    return {name: df.count() for name, df in vault_tables(warehouse).items()}


def products_by_id(warehouse):
    return {r["product_id"]: r for r in build.core_frames(vault_tables(warehouse))["dim_products"].collect()}


def test_replay_adds_nothing(warehouse):
    load(warehouse, base_tables(), DAY1)
    before = counts(warehouse)
    load(warehouse, base_tables(), DAY2)
    assert counts(warehouse) == before
    stamps = {r["load_timestamp"].day for r in vault_tables(warehouse)["hub_product"].collect()}
    assert stamps == {1}


def test_rename_then_restore(warehouse):
    load(warehouse, base_tables(), DAY1)
    renamed = [(10, "green apple", 1, 1)] + [p for p in GOLDEN["products"] if p[0] != 10]
    load(warehouse, {"products": renamed}, DAY2)
    sat = vault_tables(warehouse)["sat_product_details"]
    assert sat.count() == 6
    assert products_by_id(warehouse)[10]["product_name"] == "green apple"
    # Restoring the first name stores nothing new, so the rename stays current.
    load(warehouse, {"products": GOLDEN["products"]}, DAY3)
    assert vault_tables(warehouse)["sat_product_details"].count() == 6
    assert products_by_id(warehouse)[10]["product_name"] == "green apple"


def test_backfill_with_older_date_is_stored_but_not_current(warehouse):
    load(warehouse, base_tables(), DAY2)
    late = LoadContext("20231215", "2024-01-05 00:00:00")
    load(warehouse, {"products": [(10, "old apple", 1, 1)]}, late)
    names = {r["product_name"] for r in vault_tables(warehouse)["sat_product_details"].collect()}
    assert "old apple" in names
    assert products_by_id(warehouse)[10]["product_name"] == "apple"


def test_moved_product_follows_latest_link(warehouse):
    load(warehouse, base_tables(), DAY1)
    load(warehouse, {"products": [(10, "apple", 2, 1)]}, DAY2)
    links = vault_tables(warehouse)["link_product_aisle"].collect()
    assert len(links) == 6
    assert products_by_id(warehouse)[10]["aisle_id"] == 2


def test_line_in_prior_and_train_is_credited_to_prior(warehouse):
    load(warehouse, base_tables(order_products_train=GOLDEN["order_products_train"] + [(1, 10, 1, 0)]), DAY1)
    link = vault_tables(warehouse)["link_order_product"]
    assert link.count() == 13
    from basketvault.functions.hashing import hash_key

    hk = link.sparkSession.createDataFrame([(1, 10)], "o bigint, p bigint")
    key = hk.select(hash_key(hk, ["o", "p"]).alias("k")).first()["k"]
    assert link.filter(link.hk_link_order_product == key).first()["record_source"] == "raw_order_products_prior"


def test_order_handed_to_another_user(warehouse):
    load(warehouse, base_tables(), DAY1)
    load(warehouse, {"shop_orders": [(1, 200, "prior", 1, 0, 8, None)]}, DAY2)
    core = build.core_frames(vault_tables(warehouse))
    assert core["dim_orders"].filter("order_id = 1").count() == 2
    fact = core["fct_order_products"].filter("order_id = 1").collect()
    assert len(fact) == 4 and {r["basket_size"] for r in fact} == {4}
    assert quality.check_unique(core["dim_orders"], ["hk_order", "order_id"]).count() == 2
    assert quality.check_fact_grain(core["fct_order_products"]).count() == 2


def test_faults_are_caught(warehouse):
    tables = base_tables(
        shop_orders=GOLDEN["shop_orders"] + [(10, None, "prior", 1, 7, 9, None)],
        order_products_prior=GOLDEN["order_products_prior"] + [(2, 99, 4, 2), (7, 10, 1, 0), (10, 20, 1, 0)],
    )
    load(warehouse, tables, DAY1)
    core = build.core_frames(vault_tables(warehouse))
    orders, fact = core["dim_orders"], core["fct_order_products"]
    nulls = {r["column_name"] for r in quality.check_not_null(orders, quality.DIM_ORDER_REQUIRED).collect()}
    assert {"hk_user", "user_id", "order_dow_name"} <= nulls
    bad_values = {(r["column_name"], r["value"]) for r in quality.check_accepted_values(
        orders, {"order_dow": list(range(7))}).collect()}
    assert bad_values == {("order_dow", "7")}
    assert quality.check_dim_orders(orders).filter("order_id = 10").count() == 1
    orphan = fact.filter("product_id IS NULL").collect()
    assert len(orphan) == 1 and orphan[0]["reordered"] == 2
    refs = {r["column_name"] for r in quality.check_relationships(fact, [("hk_product", core["dim_products"], "hk_product")]).collect()}
    assert refs == {"hk_product"}
    assert quality.check_fact_metrics(fact).filter("reordered = 2").count() == 1
    overview = build.REPORTS["rpt_order_overview"](fact)
    assert overview.filter("order_id = 7").count() == 0
    assert quality.check_order_overview(overview).filter("order_id = 2").count() == 1


def test_clean_data_passes_row_rules(spark, warehouse):
    load(warehouse, base_tables(), DAY1)
    core = build.core_frames(vault_tables(warehouse))
    tables = {**core, **{n: f(core["fct_order_products"]) for n, f in build.REPORTS.items()}}
    failing = quality.failure_counts(tables, quality.ROW_RULE_CHECKS).filter("failures > 0").collect()
    assert failing == []
