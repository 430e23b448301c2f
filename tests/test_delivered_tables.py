"""Jobs on later deliveries load only the vault tables they read."""

from __future__ import annotations

import os

import pytest

from basketvault.plans import jobs
from basketvault.plans.deliveries import delivered_warehouse
from fixture_tables import golden_tables, write_tables

CATALOGUE = {"hub_aisle", "sat_aisle_details", "hub_department", "sat_department_details"}
PRODUCTS = {"hub_product", "link_product_aisle", "link_product_department", "sat_product_details"}
ORDERS = {"hub_order", "hub_user", "link_order_user", "sat_order_details"}


@pytest.fixture
def folder(spark, tmp_path):
    return write_tables(spark, os.path.join(tmp_path, "raw"), golden_tables())


def loaded(spark, folder):
    """The vault tables that the folder's warehouse of deliveries holds; asking for the aisles loads no others."""
    warehouse = delivered_warehouse(spark, folder, ["hub_aisle"])
    return {t for t in warehouse.fs.list_dirs(f"{warehouse.root}/vault") if not t.startswith("_")}


def test_placement_history_loads_no_orders(spark, folder):
    assert jobs.product_placement_history(spark, folder).count() == 10
    assert loaded(spark, folder) == CATALOGUE | PRODUCTS


def test_current_products_load_no_orders(spark, folder):
    assert jobs.current_products_after_batches(spark, folder).count() == 5
    assert loaded(spark, folder) == CATALOGUE | PRODUCTS


def test_latest_link_loads_products_only(spark, folder):
    assert jobs.latest_link(spark, folder).count() == 5
    assert loaded(spark, folder) == PRODUCTS | {"hub_aisle", "sat_aisle_details"}


def test_latest_satellite_loads_orders_only(spark, folder):
    assert jobs.latest_satellite(spark, folder).count() == 9
    assert loaded(spark, folder) == ORDERS | {"hub_aisle", "sat_aisle_details"}


@pytest.mark.parametrize(("job", "rows", "tables"), [(jobs.order_batch_load, 9, ORDERS), (jobs.product_batch_load, 5, PRODUCTS)])
def test_batch_loads_keep_to_their_tables(spark, folder, job, rows, tables):
    assert job(spark, folder).count() == rows
    assert loaded(spark, folder) == tables | {"hub_aisle", "sat_aisle_details"}


def test_product_history_loads_products_only(spark, folder):
    assert jobs.product_history(spark, folder).count() == 5
    assert loaded(spark, folder) == PRODUCTS | {"hub_aisle", "sat_aisle_details"}


def test_current_orders_load_no_lines(spark, folder):
    assert jobs.current_orders_after_batches(spark, folder).count() == 9
    assert loaded(spark, folder) == ORDERS | {"hub_aisle", "sat_aisle_details"}
