"""A snapshot stands for the parts of a vault table: same rows, in one step, and loads go on."""

from __future__ import annotations

import pytest

from basketvault.operators.staging import LoadContext
from basketvault.plans import deliveries
from basketvault.plans.loading import load_batch, staged_base
from basketvault.plans.model import VAULT
from basketvault.plans.workspace import BASE_CONTEXT, fresh_warehouse
from basketvault.sources.readers import read_source

TABLE = "sat_order_details"
SCHEMA = VAULT[TABLE].schema()


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def loaded(spark, sf0001):
    """A warehouse with the base orders and a few passes of later deliveries."""
    warehouse = fresh_warehouse(spark, "compaction-test")
    load_batch(warehouse, staged_base(spark, sf0001, BASE_CONTEXT, ["stg_orders"]), "base", [TABLE])
    updates = read_source(spark, sf0001, "order_updates")
    deliveries.load_deliveries(warehouse, updates, "order_updates", per_pass=10, tables=[TABLE])
    return warehouse


def test_loads_go_on_after_compaction(spark, sf0001, loaded):
    before = rows(loaded.vault_table(TABLE, SCHEMA))
    assert len(loaded.part_paths(TABLE)) > 2
    assert loaded.compact(TABLE, SCHEMA) and not loaded.compact(TABLE, SCHEMA)
    assert len(loaded.part_paths(TABLE)) == 1 and rows(loaded.vault_table(TABLE, SCHEMA)) == before
    # All deliveries once more, under another name: every pair is there already.
    orders = staged_base(spark, sf0001, BASE_CONTEXT, ["stg_orders"])
    load_batch(loaded, orders, "again", [TABLE])
    assert rows(loaded.vault_table(TABLE, SCHEMA)) == before
    # Made-up delivery: one order with an hour it never had.
    later = LoadContext("20250101", "2025-01-01 00:00:00")
    changed = staged_base(spark, sf0001, later, ["stg_orders"])["stg_orders"].where("order_id = 1").limit(1)
    load_batch(loaded, {"stg_orders": changed.selectExpr("* except (order_hour_of_day)", "99L as order_hour_of_day")}, "new", [TABLE])
    assert len(rows(loaded.vault_table(TABLE, SCHEMA))) == len(before) + 1
    assert loaded.compact(TABLE, SCHEMA) and len(rows(loaded.vault_table(TABLE, SCHEMA))) == len(before) + 1


def test_a_compaction_that_stops_midway_changes_nothing(spark, loaded):
    before = rows(loaded.vault_table(TABLE, SCHEMA))
    # What a killed job leaves: the list of parts and some rows, but no commit marker.
    stopped = f"{loaded.root}/vault/{TABLE}/_snapshots/99999999-stopped"
    loaded.fs.write_text(f"{stopped}/_replaces", "base")
    loaded.fs.write_text(f"{stopped}/part-0.parquet", "half a file")
    assert rows(loaded.vault_table(TABLE, SCHEMA)) == before
    assert loaded.compact(TABLE, SCHEMA) and rows(loaded.vault_table(TABLE, SCHEMA)) == before


def test_readers_see_nothing_of_an_unfinished_batch(spark, sf0001, loaded):
    before = rows(loaded.vault_table(TABLE, SCHEMA))
    extra = loaded.vault_table(TABLE, SCHEMA).limit(3).selectExpr("* except (hashdiff)", "'made up' as hashdiff").select(*SCHEMA.fieldNames())
    loaded.append_part(TABLE, "unfinished", extra)
    assert rows(loaded.vault_table(TABLE, SCHEMA)) == before
    assert loaded.vault_table(TABLE, SCHEMA, unfinished=True).count() == len(before) + 3
    assert loaded.compact(TABLE, SCHEMA) and rows(loaded.vault_table(TABLE, SCHEMA)) == before
    loaded.mark_batch("unfinished")
    assert len(rows(loaded.vault_table(TABLE, SCHEMA))) == len(before) + 3
