"""Layer flows: the check suite's coverage, and gating in the full build."""

from __future__ import annotations

from collections import Counter

import pytest

from basketvault.plans import jobs
from fixture_tables import GOLDEN, golden_tables, write_tables


@pytest.fixture(scope="module")
def clean(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("clean")), golden_tables())


@pytest.fixture(scope="module")
def duplicated_product(spark, tmp_path_factory):
    # A made-up second delivery row of product 10 with another name: a duplicate key.
    tables = golden_tables(products=GOLDEN["products"] + [(10, "apple, red", 1, 1)])
    return write_tables(spark, str(tmp_path_factory.mktemp("dup")), tables)


def test_check_suite_covers_every_declared_check(spark, clean):
    rows = jobs.check_suite(spark, clean).collect()
    assert Counter(r["layer"] for r in rows) == {"staging": 12, "vault": 46, "core": 79, "reports": 50}
    failing = {(r["layer"], r["table_name"], r["column_name"], r["test"]) for r in rows if r["failures"]}
    assert not [f for f in failing if f[0] in ("staging", "vault") or f[3].startswith("check_")]


def test_check_suite_sees_a_duplicate(spark, duplicated_product):
    rows = jobs.check_suite(spark, duplicated_product).collect()
    bad = {(r["table_name"], r["column_name"], r["test"]): r["failures"] for r in rows if r["failures"]}
    assert bad[("stg_products", "product_id", "unique")] == 1


def test_mart_flow_counts_a_planted_fault(spark, tmp_path):
    # Made up: an order placed at hour 24.
    order = (*GOLDEN["shop_orders"][0][:5], 24, None)
    folder = write_tables(spark, str(tmp_path), golden_tables(shop_orders=[order, *GOLDEN["shop_orders"][1:]]))
    failed = {r["table_name"]: r["failed_checks"] for r in jobs.mart_flow(spark, folder).collect()}
    before = {r["table_name"]: r["failed_checks"] for r in jobs.mart_flow(spark, write_tables(spark, str(tmp_path / "clean"), golden_tables())).collect()}
    # The hour's accepted values and the order's row rule.
    assert failed["dim_orders"] == before["dim_orders"] + 2 and failed["dim_users"] == before["dim_users"]


def test_full_build_builds_everything_on_clean_data(spark, clean):
    rows = jobs.full_build(spark, clean).collect()
    assert {r["status"] for r in rows} == {"built"}
    assert len(rows) == 6 + 14 + 11


def test_full_build_skips_what_depends_on_a_failed_check(spark, duplicated_product):
    status = {r["table_name"]: (r["status"], r["blocked_by"]) for r in jobs.gated_refresh(spark, duplicated_product)
              .join(jobs.full_build(spark, duplicated_product).select("table_name", "status", "blocked_by"), "table_name")
              .collect()}
    for table in ("hub_product", "link_product_aisle", "link_product_department", "sat_product_details"):
        assert status[table] == ("skipped", "stg_products")
    for table in ("dim_products", "fct_order_products", "rpt_product_affinity"):
        assert status[table][0] == "skipped"
    for table in ("hub_order", "dim_aisles", "dim_orders", "dim_users"):
        assert status[table][0] == "built"
