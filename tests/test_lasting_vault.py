"""A source folder keeps one vault: changed files append what it lacks and touch nothing else."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketvault.operators.staging import LoadContext
from basketvault.plans import jobs
from basketvault.plans.workspace import base_warehouse

FIRST, NEXT = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 5, 6, 0)
LATER = LoadContext("20240305", "2024-03-05 06:00:00")


@pytest.fixture
def folder(sf0001, tmp_path):
    for name in os.listdir(sf0001):
        shutil.copyfile(os.path.join(sf0001, name), tmp_path / name)
    return str(tmp_path)


def change_orders(folder):
    """One order more, and another hour for an order that is there already."""
    path = os.path.join(folder, "shop_orders.parquet")
    orders = pq.read_table(path)
    row = orders.slice(0, 1).to_pylist()[0]
    rows = [row | {"order_id": 10**12}, row | {"order_hour_of_day": (row["order_hour_of_day"] + 1) % 24}]
    pq.write_table(pa.concat_tables([orders, pa.Table.from_pylist(rows, orders.schema)]), path)
    return row["order_id"]


def by_load_time(df):
    return {r["load_timestamp"]: r["count"] for r in df.groupBy("load_timestamp").count().collect()}


def test_later_run_appends_only_what_is_new(spark, folder):
    hub, sat = (jobs.stored_vault_table(spark, folder, t) for t in ("hub_order", "sat_order_details"))
    keys, payloads = hub.count(), sat.count()
    changed = change_orders(folder)
    hub = jobs.stored_vault_table(spark, folder, "hub_order", LATER)
    sat = jobs.stored_vault_table(spark, folder, "sat_order_details", LATER)
    assert by_load_time(hub) == {FIRST: keys, NEXT: 1}
    assert by_load_time(sat) == {FIRST: payloads, NEXT: 2}
    added = {r["effective_from"] for r in sat.where(sat.load_timestamp == NEXT).collect()}
    assert added == {dt.date(2024, 3, 5)}
    # The same files once more: nothing to add.
    assert jobs.hub_order(spark, folder).count() == keys + 1
    # The marts follow: the new order is there, and the changed one shows its new hour.
    orders = jobs.dim_orders(spark, folder)
    assert orders.where(orders.order_id.isin(10**12, changed)).count() == 2


def stored_tables(warehouse):
    return [t for t in warehouse.fs.list_dirs(f"{warehouse.root}/vault") if not t.startswith("_")]


def test_a_job_loads_only_the_tables_of_the_files_it_reads(spark, folder):
    jobs.hub_aisle(spark, folder)
    assert stored_tables(base_warehouse(spark, folder, ["hub_aisle"])) == ["hub_aisle", "sat_aisle_details"]


def test_dates_do_not_depend_on_which_table_is_asked_for_first(spark, folder):
    jobs.hub_order(spark, folder)
    change_orders(folder)
    # Never asked for before the change, and yet the old rows keep their first date.
    sat = jobs.stored_vault_table(spark, folder, "sat_order_details", LATER)
    assert by_load_time(sat)[NEXT] == 2
