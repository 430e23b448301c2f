"""Held-out ranking quality, recommendations and quarantine on rows made up for the tests."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from basketvault.operators import  validation
from basketvault.plans import jobs
from basketvault.plans.workspace import fresh_warehouse
from basketvault.sources.readers import read_source
from basketvault.sources.schemas import BASE_TABLES


def test_reorder_model_ranks_unseen_customers_well(spark, sf001):
    found = jobs.reorder_prediction_auc(spark, sf001).first()
    orders, prior, train = (read_source(spark, sf001, t) for t in ("shop_orders", "order_products_prior", "order_products_train"))
    for name, df in (("o", orders), ("p", prior), ("t", train)):
        df.createOrReplaceTempView(name)
    held = "(SELECT DISTINCT order_id, user_id FROM o WHERE user_id IS NOT NULL AND eval_set = '{}')"
    candidates = f"""SELECT DISTINCT user_id, product_id FROM p JOIN {held.format('prior')} USING (order_id)
                     WHERE user_id IN (SELECT user_id FROM {held.format('train')})"""
    bought = f"SELECT DISTINCT user_id, product_id FROM t JOIN {held.format('train')} USING (order_id)"
    assert found["candidate_count"] == spark.sql(candidates).count()
    assert found["positive_count"] == spark.sql(f"SELECT * FROM ({candidates}) INTERSECT ({bought})").count()
    assert found["auc"] > 0.7


def test_valid_and_quarantined_rows_are_all_rows(spark, odd_dir):
    warehouse = fresh_warehouse(spark, "quarantine-test")
    tables = {name: read_source(spark, odd_dir, name) for name in BASE_TABLES}
    for name, df in validation.with_broken_rules(tables).items():
        bad, good = warehouse.split_mart(name, df.selectExpr("*", "size(broken_rules) > 0 as bad"), "bad")
        assert good.where("size(broken_rules) > 0").count() == 0 and bad.where("size(broken_rules) = 0").count() == 0
        rows = sorted(map(str, good.union(bad).drop("broken_rules").collect()))
        assert rows == sorted(map(str, tables[name].collect()))
