"""The cohort and department reports on made-up fact rows."""

from basketvault.operators import reports

FACT = (
    "order_id long, user_id long, product_id long, department_id long, department string, order_number long, "
    "eval_set string, order_dow long, order_dow_name string, order_hour_of_day long"
)


def fact(spark):
    return spark.createDataFrame(
        [
            (1, 7, 1, 4, "produce", 1, "prior", 0, "Sunday", 9),
            (2, 7, 1, 4, "produce", 3, "prior", 0, "Sunday", 9),
            (2, 7, 2, 5, "bakery", 3, "prior", 0, "Sunday", 9),
            (3, 7, 1, 4, "produce", None, "prior", 0, "Sunday", 9),
        ],
        FACT,
    )


def test_orders_without_a_number_have_no_offset(spark):
    rows = reports.rpt_department_reorder_cohort(fact(spark)).collect()
    keys = sorted(r["cohort_row_key"] for r in rows)
    assert keys == ["4|1|0", "4|1|2", "5|3|0"]


def test_an_order_counts_once_in_the_total(spark):
    rows = {r["department_id"]: (r["order_count"], r["line_count"]) for r in reports.department_demand_by_hour(fact(spark)).collect()}
    assert rows == {4: (3, 3), 5: (1, 1), None: (3, 4)}
