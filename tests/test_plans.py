"""Plan shape: reports stay inside the JVM and never pair rows without an equi-join key;
results do not depend on the number of shuffle partitions."""

from __future__ import annotations

import pytest

from basketvault.operators import reports
from basketvault.plans import build, jobs

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(build.REPORTS))
def test_reports_have_no_python_or_nested_loops(spark, sf0001, name):
    fact = jobs.fct_order_products(spark, sf0001)
    text = plan_text(build.REPORTS[name](fact))
    assert not [f for f in FORBIDDEN if f in text]


def test_fact_has_no_python_or_nested_loops(spark, sf0001):
    from basketvault.plans.loading import vault_tables
    from basketvault.plans.workspace import base_warehouse

    core = build.core_frames(vault_tables(base_warehouse(spark, sf0001)))
    text = plan_text(core["fct_order_products"])
    assert not [f for f in FORBIDDEN if f in text]


def test_scans_read_only_needed_columns(spark, sf0001):
    fact = jobs.fct_order_products(spark, sf0001)
    plan = reports.basket_pairs(fact)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,eval_set:string>" in plan.replace("\n", " ") or \
        "order_id:bigint,product_id:bigint,eval_set:string" in plan


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    fact = jobs.fct_order_products(spark, sf0001)
    before = sorted(tuple(r) for r in reports.rpt_product_affinity(fact).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = sorted(tuple(r) for r in reports.rpt_product_affinity(fact.repartition(5)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after
