"""Analytics against brute force on small made-up baskets, and estimates within their bounds."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketvault.operators import  reports
from basketvault.plans import jobs

# Made-up baskets: order -> products (user = order // 10). Order 9 holds only unknown
# products, so its basket is empty.
BASKETS = {
    1: [1, 2, 3], 2: [1, 2], 3: [1, 2, 3, 4], 4: [2, 3], 5: [1, 3], 6: [1, 2, 3], 7: [4], 8: [1, 2, 4],
    9: [None], 10: [2, 3, 4], 11: [1, 2, 3], 12: [3],
}


def fact_of(spark, baskets, eval_set="prior"):
    rows = []
    for order, items in baskets.items():
        for pos, product in enumerate(items, start=1):
            rows.append((order, order // 10 + 1, product, eval_set, pos, 0))
    schema = "order_id bigint, user_id bigint, product_id bigint, eval_set string, add_to_cart_order bigint, reordered bigint"
    return spark.createDataFrame(rows, schema)


def brute_itemsets(baskets, min_support):
    sets = [frozenset(p for p in items if p is not None) for items in baskets.values()]
    n = len(sets)
    universe = sorted(set().union(*sets))
    out = {}
    for size in range(1, len(universe) + 1):
        found = False
        for combo in itertools.combinations(universe, size):
            c = sum(1 for s in sets if set(combo) <= s)
            if c >= min_support * n:
                out[combo] = c
                found = True
        if not found:
            break
    return out, n


def test_basket_pairs_law(spark):
    fact = fact_of(spark, {**BASKETS, 13: [1, 1, 2]})
    pairs = reports.basket_pairs(fact)
    expected = sum(math.comb(len({p for p in items if p is not None}), 2) for items in {**BASKETS, 13: [1, 2]}.values())
    assert pairs.count() == expected
    assert pairs.filter(F.col("product_id_a") >= F.col("product_id_b")).count() == 0


def test_top_affine_products_shape(spark, sf001):
    top = jobs.top_affine_products(spark, sf001)
    per_product = Counter(r["product_id"] for r in top.select("product_id").collect())
    assert per_product and max(per_product.values()) <= 10
    assert top.filter("pair_order_count < 20").count() == 0


def test_customer_clusters_cover_every_customer(spark, sf001):
    clusters = jobs.customer_clusters(spark, sf001)
    behavior = jobs.rpt_customer_behavior(spark, sf001)
    assert clusters.count() == behavior.count()
    assert clusters.select("cluster").distinct().count() > 1
