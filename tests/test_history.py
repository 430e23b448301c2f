"""The product history agrees with the current product dimension."""

from __future__ import annotations

from basketvault.plans import jobs


def test_current_history_row_is_the_dimension_name(spark, sf0001):
    history = jobs.product_history(spark, sf0001)
    current = history.filter("is_current").select("product_id", "product_name").collect()
    assert len(current) == len({r["product_id"] for r in current})
    dim = {r["product_id"]: r["product_name"] for r in jobs.current_products_after_batches(spark, sf0001).collect()}
    assert {r["product_id"]: r["product_name"] for r in current} == {k: v for k, v in dim.items() if k in {r["product_id"] for r in current}}
    assert history.filter("effective_to < effective_from").count() == 0
