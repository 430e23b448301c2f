"""Daily runs append to one vault, log it, and date rows by the run that first brought them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from basketvault.operators.staging import LoadContext
from basketvault.plans import daily
from basketvault.plans.loading import load_delivery
from basketvault.plans.model import VAULT
from basketvault.plans.workspace import fresh_warehouse
from basketvault.sources.readers import read_source


def contents(warehouse, table):
    return sorted(map(str, warehouse.vault_table(table, VAULT[table].schema()).collect()))


def test_catching_up_equals_running_day_by_day(spark, sf0001):
    at_once, by_day = (fresh_warehouse(spark, f"daily-{n}") for n in "ab")
    ran = daily.run_days(at_once, sf0001)
    assert len(ran) > 3 and ran == sorted(ran)
    assert daily.run_days(by_day, sf0001, ran[:1]) == ran[:1]
    assert daily.run_days(by_day, sf0001, ran[:2]) == ran[1:2]
    daily.run_days(by_day, sf0001)
    for table in ("hub_product", "hub_order", "sat_order_details", "link_order_user"):
        assert contents(at_once, table) == contents(by_day, table)
    log = sorted(map(str, daily.run_log(at_once).collect()))
    assert len(log) == (len(ran) + 1) * len(VAULT) and log == sorted(map(str, daily.run_log(by_day).collect()))
    # Days that ran append nothing and are not logged again.
    assert daily.run_days(at_once, sf0001) == [] and daily.run_log(at_once).count() == len(log)


def test_lines_delivered_later_keep_their_own_date(spark, sf0001):
    warehouse = fresh_warehouse(spark, "lines-test")
    prior, train = (read_source(spark, sf0001, f"order_products_{kind}") for kind in ("prior", "train"))
    first, second, third = (LoadContext(f"2024010{day}", f"2024-01-0{day} 00:00:00") for day in (1, 2, 3))
    load_delivery(warehouse, {"order_products_prior": prior}, first)
    stored = contents(warehouse, "sat_order_product_details")
    load_delivery(warehouse, {"order_products_train": train}, second)
    # Made-up correction of one line.
    corrected = prior.orderBy("order_id", "product_id").limit(1).withColumn("add_to_cart_order", F.lit(77).cast("long"))
    load_delivery(warehouse, {"order_products_prior": corrected}, third)
    load_delivery(warehouse, {"order_products_prior": corrected}, third)
    now = contents(warehouse, "sat_order_product_details")
    assert set(stored) < set(now)
    sat = warehouse.vault_table("sat_order_product_details", VAULT["sat_order_product_details"].schema())
    latest = sat.where("effective_from = DATE '2024-01-03'").collect()
    assert [(r["add_to_cart_order"], r["load_timestamp"]) for r in latest] == [(77, dt.datetime(2024, 1, 3))]
    assert sat.where("effective_from = DATE '2024-01-02' AND record_source <> 'raw_order_products_train'").count() == 0
