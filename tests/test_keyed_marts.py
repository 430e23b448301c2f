"""Orders and lines are joined on the business keys that the vault keeps; vaults without them give the same marts."""

from __future__ import annotations

import os
import re

import pytest

from basketvault.plans import build
from basketvault.plans.loading import vault_tables
from basketvault.plans.model import VAULT
from basketvault.plans.workspace import base_warehouse
from fixture_tables import GOLDEN, golden_tables, write_tables

MARTS = ["dim_orders", "fct_order_products"]


@pytest.fixture
def warehouse(spark, tmp_path):
    # Made up: an order of two users, one without any, and lines of an unknown order and an unknown product.
    tables = golden_tables(
        shop_orders=[*GOLDEN["shop_orders"], (1, 200, "prior", 1, 0, 8, None), (10, None, "prior", 1, 0, 8, None)],
        order_products_prior=[*GOLDEN["order_products_prior"], (99, 10, 1, 0), (10, 77, 1, 0), (1, 10, 2, None)],
    )
    return base_warehouse(spark, write_tables(spark, os.path.join(tmp_path, "raw"), tables))


@pytest.mark.parametrize("name", MARTS)
def test_no_hash_is_shuffled(warehouse, name):
    marts = build.frames(MARTS, lambda table: build.vault_frame(warehouse, table))
    plan = marts[name]._jdf.queryExecution().executedPlan().toString()
    keys = " ".join(re.findall(r"hashpartitioning\((.*?), \d+\)", plan))
    # hk_aisle and hk_department are of the catalogue.
    assert "hk_order" in keys
    assert not [hk for hk in ("hk_link_order_product",) if hk in keys]


@pytest.mark.parametrize("name", MARTS)
def test_hashes_and_keys_give_the_same_rows(warehouse, name):
    hashed = build.core_frames(vault_tables(warehouse))[name]
    keyed = build.frames([name], lambda table: build.vault_frame(warehouse, table))[name]
    assert keyed.schema.simpleString() == hashed.schema.simpleString()
    assert sorted(map(repr, keyed.collect())) == sorted(map(repr, hashed.collect()))


def test_stored_tables_show_declared_columns_only(warehouse):
    for name, spec in VAULT.items():
        assert warehouse.vault_table_or_empty(name, spec.schema()).columns == spec.schema().fieldNames()


def test_files_leave_out_hashes_that_readers_make_again(spark, warehouse):
    tables = {name: (warehouse.part_paths(name), build.vault_frame(warehouse, name), spec.hk) for name, spec in VAULT.items()}
    for name, (paths, shown, hk) in tables.items():
        assert spark.read.parquet(*paths).where(f"{hk} IS NOT NULL").isEmpty(), name
        assert shown.where(f"{hk} IS NULL OR length({hk}) <> 32").isEmpty() and not shown.isEmpty(), name
