"""Reports on a small hand-made data set, against values worked out by hand."""

from __future__ import annotations

import math

import pytest

from basketvault.plans import jobs
from fixture_tables import golden_tables, write_tables


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), golden_tables())


def close(a, b):
    return a is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_order_overview(spark, golden):
    rows = {r["order_id"]: r for r in jobs.rpt_order_overview(spark, golden).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 8, 9]
    assert {o for o, r in rows.items() if r["is_weekend"]} == {1, 3, 8, 9}
    assert close(rows[2]["reorder_rate"], 2 / 3)
    assert rows[3]["reorder_rate"] == 1.0 and rows[5]["reorder_rate"] == 1.0
    assert all(rows[o]["reorder_rate"] == 0.0 for o in (1, 4, 6, 8, 9))
    assert rows[2]["basket_size"] == 3 and rows[2]["distinct_aisle_count"] == 3
    assert rows[2]["order_row_key"] == "2"


def test_customer_behavior(spark, golden):
    rows = {r["user_id"]: r for r in jobs.rpt_customer_behavior(spark, golden).collect()}
    u = rows[100]
    assert (u["total_orders"], u["user_product_line_count"]) == (3, 7)
    assert close(u["avg_days_since_prior_order"], 7) and close(u["repeat_purchase_rate"], 4 / 7)
    assert close(u["repeat_to_new_ratio"], 4 / 3) and close(u["weekend_order_rate"], 2 / 3)
    assert (u["customer_frequency_segment"], u["product_preference_segment"]) == ("high_frequency", "repeat_leaning")
    u = rows[200]
    assert (u["total_orders"], u["user_product_line_count"]) == (2, 2)
    assert close(u["repeat_purchase_rate"], 0.5) and close(u["repeat_to_new_ratio"], 1.0)
    assert (u["customer_frequency_segment"], u["product_preference_segment"]) == ("medium_frequency", "balanced")
    u = rows[300]
    assert u["total_orders"] == 1 and u["avg_days_since_prior_order"] is None
    assert (u["customer_frequency_segment"], u["product_preference_segment"]) == ("single_order", "exploration_leaning")
    assert u["repeat_to_new_ratio"] == 0.0
    u = rows[400]
    assert close(u["avg_days_since_prior_order"], 15) and u["weekend_order_rate"] == 1.0
    assert (u["customer_frequency_segment"], u["customer_order_segment"]) == ("low_frequency", "01_05_orders")


def test_user_dimension_counts_every_order(spark, golden):
    users = {r["user_id"]: r for r in jobs.dim_users(spark, golden).collect()}
    assert users[300]["total_orders"] == 2
    assert (users[300]["first_order_number"], users[300]["latest_order_number"]) == (1, 2)


def test_department_cohort(spark, golden):
    rows = {
        (r["department_id"], r["first_department_order_number"], r["orders_since_first_department_order"]):
        (r["active_user_count"], r["cohort_user_count"])
        for r in jobs.rpt_department_reorder_cohort(spark, golden).collect()
    }
    assert rows == {(1, 1, 0): (3, 3), (1, 1, 1): (2, 3), (1, 1, 2): (1, 3), (2, 1, 0): (1, 1), (2, 2, 0): (2, 2),
                    (2, 2, 1): (1, 2)}


def test_product_affinity(spark, golden):
    rows = {(r["product_id_a"], r["product_id_b"]): r for r in jobs.rpt_product_affinity(spark, golden).collect()}
    expected = {
        (10, 20): (2, 1, 1 / 4, 2 / 5, 2 / 3, 16 / 15),
        (10, 30): (2, 1, 1 / 4, 2 / 5, 2 / 3, 16 / 15),
        (20, 30): (1, 1, 1 / 8, 1 / 3, 1 / 3, 8 / 9),
        (30, 40): (1, 1, 1 / 8, 1 / 3, 1 / 2, 4 / 3),
    }
    assert set(rows) == set(expected)
    for key, (n, users, support, ab, ba, lift) in expected.items():
        r = rows[key]
        assert (r["pair_order_count"], r["pair_user_count"]) == (n, users)
        for got, want in zip((r["support_rate"], r["confidence_a_to_b"], r["confidence_b_to_a"], r["lift"]),
                             (support, ab, ba, lift)):
            assert close(got, want)
    assert rows[(10, 20)]["product_pair_key"] == "10|20" and rows[(10, 20)]["product_name_b"] == "kale"


def test_reorder_ranking(spark, golden):
    rows = {r["product_id"]: r for r in jobs.rpt_product_reorder_ranking(spark, golden).collect()}
    assert sorted(rows) == [10, 20, 30, 40]
    assert rows[10]["product_order_count"] == 5 and close(rows[10]["reorder_rate"], 3 / 5)
    assert close(rows[10]["weighted_reorder_score"], 0.6 * math.log(6))
    assert close(rows[20]["weighted_reorder_score"], math.log(4) / 3)
    for pid, rank in ((10, 1), (20, 2), (30, 3), (40, 4)):
        r = rows[pid]
        assert (r["reorder_rate_rank_overall"], r["weighted_reorder_rank_overall"], r["demand_rank_overall"]) == (rank,) * 3


def test_ranks_differ_by_ordering(spark, tmp_path):
    # Made-up products A=1, B=2, C=3 with (orders, reordered lines) of (1, 1), (4, 3) and (10, 1).
    orders, lines, oid = [], [], 0
    for product, n_orders, n_re in ((1, 1, 1), (2, 4, 3), (3, 10, 1)):
        for i in range(n_orders):
            oid += 1
            orders.append((oid, 1000 + oid, "prior", 2, 1, 10, 3.0))
            lines.append((oid, product, 1, 1 if i < n_re else 0))
    tables = golden_tables(
        products=[(1, "a", 1, 1), (2, "b", 1, 1), (3, "c", 1, 1)], shop_orders=orders,
        order_products_prior=lines, order_products_train=[],
    )
    folder = write_tables(spark, str(tmp_path / "ranks"), tables)
    rows = {r["product_id"]: r for r in jobs.rpt_product_reorder_ranking(spark, folder).collect()}
    def by(col):
        return sorted(rows, key=lambda p: rows[p][col])

    assert by("reorder_rate_rank_overall") == [1, 2, 3]
    assert by("weighted_reorder_rank_overall") == [2, 1, 3]
    assert by("demand_rank_overall") == [3, 2, 1]
    assert rows[1]["reorder_to_first_time_ratio"] is None
    assert [p for p in rows if rows[p]["meets_min_orders_10"]] == [3]
