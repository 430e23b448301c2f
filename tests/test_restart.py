"""A load killed part-way and started again ends with exactly the rows of an uninterrupted one."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from basketvault.plans import deliveries, jobs
from basketvault.plans.model import VAULT
from basketvault.plans.workspace import fresh_warehouse


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_cancelled_load_resumes_exactly(spark, sf001):
    expected = {t: rows(jobs.stored_vault_table(spark, sf001, t)) for t in ("hub_order",)}
    whole = deliveries.delivered_warehouse(spark, sf001)
    warehouse = fresh_warehouse(spark, "restart-test")
    cut = deliveries.load_with_cancellation(warehouse, sf001, "product_updates", per_pass=3)
    assert cut, "the first attempt should have been cancelled part-way"
    deliveries.load_all_deliveries(warehouse, sf001, kinds=("product_updates",))
    for table in ("hub_product", "link_product_aisle", "link_product_department", "sat_product_details"):
        schema = VAULT[table].schema()
        assert rows(warehouse.vault_table(table, schema)) == rows(whole.vault_table(table, schema))
    assert expected["hub_order"] == rows(warehouse.vault_table("hub_order", VAULT["hub_order"].schema()))


def test_uncommitted_attempt_is_invisible(spark, sf0001):
    warehouse = fresh_warehouse(spark, "half-written")
    from basketvault.plans.loading import load_base
    from basketvault.plans.workspace import BASE_CONTEXT

    batch = BASE_CONTEXT.batch_id()
    # A made-up half-written part: rows on disk without the commit marker.
    stray = f"{warehouse.root}/vault/hub_aisle/{batch}/00000000T000000000000-stray"
    os.makedirs(stray.replace("file:", ""), exist_ok=True)
    pq.write_table(pa.table({"hk_aisle": ["x"], "aisle_id": [1]}), stray.replace("file:", "") + "/part-0.parquet")
    assert warehouse.vault_table("hub_aisle", VAULT["hub_aisle"].schema()) is None
    load_base(warehouse, sf0001, BASE_CONTEXT)
    hub = warehouse.vault_table("hub_aisle", VAULT["hub_aisle"].schema())
    assert hub.count() == hub.select("aisle_id").distinct().count() == 134
    assert hub.filter("hk_aisle = 'x'").count() == 0
