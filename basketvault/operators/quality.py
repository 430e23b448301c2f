"""Data-quality checks. Each returns the violations of a table; an empty result is a pass.

Generic checks (not-null, unique, accepted values, relationships) evaluate every column of a
table in one scan where they can; row-rule checks return the violating rows with all their
columns. A rule that evaluates to NULL is not a violation.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketvault.functions.metrics import WEEKDAY_NAMES, is_bad, outside, weekday_name


def _any_bad(rules: Iterable[Column]) -> Column:
    out = None
    for r in rules:
        out = is_bad(r) if out is None else out | is_bad(r)
    return out


def _value_text(col: Column) -> Column:
    return col.cast("string")


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, null_row_count`` for every named column, in one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, null_row_count)")


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Columns holding at least one NULL, with the number of such rows."""
    return null_counts(df, columns).filter(F.col("null_row_count") > 0)


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, value, row_count`` for each non-NULL value held by more than one row."""
    parts = []
    for c in columns:
        dup = df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("row_count")).filter("row_count > 1")
        parts.append(dup.select(F.lit(c).alias("column_name"), _value_text(F.col(c)).alias("value"), "row_count"))
    return _union(parts)


def check_accepted_values(df: DataFrame, allowed: Mapping[str, Sequence]) -> DataFrame:
    """``column_name, value, row_count`` for each value outside its allowed list; NULL passes."""
    parts = []
    for c, values in allowed.items():
        bad = df.filter(F.col(c).isNotNull() & ~F.col(c).isin(*values))
        parts.append(
            bad.groupBy(c).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(c).alias("column_name"), _value_text(F.col(c)).alias("value"), "row_count")
        )
    return _union(parts)


def check_relationships(child: DataFrame, references: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """``column_name, value, row_count`` for non-NULL child keys with no parent row.

    Child values are counted before the anti-join, so each distinct key is looked up once.
    """
    parts = []
    for col, parent, parent_col in references:
        counts = child.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
        keys = parent.select(F.col(parent_col).alias(col)).filter(F.col(col).isNotNull()).distinct()
        orphans = counts.join(keys, col, "left_anti")
        parts.append(orphans.select(F.lit(col).alias("column_name"), _value_text(F.col(col)).alias("value"), "row_count"))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- row rules ------------------------------------------------------------------------------

def fact_metric_rules() -> list[Column]:
    cart, size, re = F.col("add_to_cart_order"), F.col("basket_size"), F.col("reordered")
    return [cart < 1, size < 1, cart > size, ~re.isin(0, 1), F.col("is_reordered") != (re == 1)]


def dim_order_rules() -> list[Column]:
    dow = F.col("order_dow")
    return [
        F.col("order_number") < 1,
        outside(dow, 0, 6),
        outside(F.col("order_hour_of_day"), 0, 23),
        F.col("days_since_prior_order") < 0,
        F.col("order_dow_name") != weekday_name(dow),
        F.col("is_first_order") != (F.col("order_number") == 1),
    ]


def dim_user_rules() -> list[Column]:
    first, last, total = F.col("first_order_number"), F.col("latest_order_number"), F.col("total_orders")
    return [
        total < 0, first < 1, last < 1, last < first, F.col("avg_days_since_prior_order") < 0,
        (total > 0) & (first.isNull() | last.isNull()),
    ]


def order_overview_rules() -> list[Column]:
    lines, re, ft = F.col("product_line_count"), F.col("reordered_line_count"), F.col("first_time_line_count")
    return [
        F.col("order_number") < 1,
        lines < 1, F.col("distinct_product_count") < 1, F.col("distinct_aisle_count") < 1,
        F.col("distinct_department_count") < 1, F.col("basket_size") < 1,
        re < 0, ft < 0, (re + ft) != lines, outside(F.col("reorder_rate"), 0, 1),
    ]


def customer_behavior_rules() -> list[Column]:
    return [
        F.col("total_orders") < 1, F.col("avg_basket_size") < 1, F.col("avg_product_lines_per_order") < 1,
        F.col("user_product_line_count") < 1, F.col("user_distinct_product_count") < 1,
        F.col("reordered_line_count") < 0, F.col("first_time_line_count") < 0,
        outside(F.col("repeat_purchase_rate"), 0, 1), outside(F.col("new_product_rate"), 0, 1),
        outside(F.col("weekend_order_rate"), 0, 1), F.col("avg_days_since_prior_order") < 0,
    ]


def cohort_rules() -> list[Column]:
    active, cohort = F.col("active_user_count"), F.col("cohort_user_count")
    return [
        F.col("first_department_order_number") < 1, F.col("orders_since_first_department_order") < 0,
        cohort < 1, active < 1, active > cohort, outside(F.col("active_user_retention_rate"), 0, 1),
    ]


def affinity_rules() -> list[Column]:
    return [
        F.col("product_id_a") == F.col("product_id_b"), F.col("pair_order_count") < 1,
        outside(F.col("confidence_a_to_b"), 0, 1), outside(F.col("confidence_b_to_a"), 0, 1),
        outside(F.col("support_rate"), 0, 1), F.col("lift") < 0,
    ]


def ranking_rules() -> list[Column]:
    return [F.col("product_order_count") < 1, F.col("reordered_line_count") < 0, outside(F.col("reorder_rate"), 0, 1)]


def violating_rows(df: DataFrame, rules: Sequence[Column]) -> DataFrame:
    """Rows for which any rule holds, with all their columns."""
    return df.filter(_any_bad(rules))


def check_fact_grain(fact: DataFrame) -> DataFrame:
    """(order, product) pairs on more than one fact row; NULLs group together."""
    return (
        fact.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("row_count")).filter(F.col("row_count") > 1)
    )


def check_fact_metrics(fact: DataFrame) -> DataFrame:
    return violating_rows(fact, fact_metric_rules())


def check_dim_orders(orders: DataFrame) -> DataFrame:
    return violating_rows(orders, dim_order_rules())


def check_dim_users(users: DataFrame) -> DataFrame:
    return violating_rows(users, dim_user_rules())


def check_order_overview(report: DataFrame) -> DataFrame:
    return violating_rows(report, order_overview_rules())


def check_customer_behavior(report: DataFrame) -> DataFrame:
    return violating_rows(report, customer_behavior_rules())


def check_cohort(report: DataFrame) -> DataFrame:
    return violating_rows(report, cohort_rules())


def check_affinity(report: DataFrame) -> DataFrame:
    return violating_rows(report, affinity_rules())


def check_ranking(report: DataFrame) -> DataFrame:
    return violating_rows(report, ranking_rules())


# Allowed values of the order dimension.
ORDER_ACCEPTED_VALUES = {
    "eval_set": ["prior", "train", "test"],
    "order_dow": list(range(7)),
    "order_hour_of_day": list(range(24)),
    "order_dow_name": WEEKDAY_NAMES,
}


# -- declared checks of a layer -------------------------------------------------------------

@dataclass(frozen=True)
class DeclaredCheck:
    """One declared check: a kind (not_null, unique, accepted_values, relationships or a row
    rule), the table it runs on and its column, with the allowed values or parent."""

    table: str
    column: str
    kind: str
    values: tuple = ()
    parent: tuple[str, str] | None = None


def _nn(table: str, *cols: str) -> list[DeclaredCheck]:
    return [DeclaredCheck(table, c, "not_null") for c in cols]


def _un(table: str, *cols: str) -> list[DeclaredCheck]:
    return [DeclaredCheck(table, c, "unique") for c in cols]


STAGING_CHECKS: list[DeclaredCheck] = [
    *_nn("stg_aisles", "aisle_id"), *_un("stg_aisles", "aisle_id"),
    *_nn("stg_departments", "department_id"), *_un("stg_departments", "department_id"),
    *_nn("stg_products", "product_id"), *_un("stg_products", "product_id"),
    *_nn("stg_orders", "order_id"), *_un("stg_orders", "order_id"),
    *_nn("stg_order_products_prior", "order_id", "product_id"),
    *_nn("stg_order_products_train", "order_id", "product_id"),
]


def _vault_checks() -> list[DeclaredCheck]:
    from basketvault.plans.model import VAULT

    out: list[DeclaredCheck] = []
    for name, spec in VAULT.items():
        if spec.kind == "hub":
            out += _nn(name, spec.hk, *spec.keys) + _un(name, spec.hk, *spec.keys)
        elif spec.kind == "link":
            out += _nn(name, spec.hk) + _un(name, spec.hk) + _nn(name, *spec.hubs)
        else:
            out += _nn(name, spec.hk, "hashdiff")
    return out


VAULT_CHECKS = _vault_checks()

DIM_ORDER_REQUIRED = [
    "hk_order", "order_id", "hk_user", "user_id", "eval_set", "order_number", "order_dow", "order_dow_name",
    "order_hour_of_day", "is_first_order",
]
_EVAL_SETS = tuple(ORDER_ACCEPTED_VALUES["eval_set"])
_DOWS = tuple(ORDER_ACCEPTED_VALUES["order_dow"])
_HOURS = tuple(ORDER_ACCEPTED_VALUES["order_hour_of_day"])


def _av(table: str, column: str, values: tuple) -> DeclaredCheck:
    return DeclaredCheck(table, column, "accepted_values", values)


def _rel(table: str, column: str, parent: str) -> DeclaredCheck:
    return DeclaredCheck(table, column, "relationships", parent=(parent, column))


# Declared checks of the core layer: 49 not-null, 11 unique, 8 relationships, 7 accepted values.
CORE_CHECKS: list[DeclaredCheck] = [
    *_nn("dim_aisles", "hk_aisle"), *_un("dim_aisles", "hk_aisle"),
    *_nn("dim_aisles", "aisle_id"), *_un("dim_aisles", "aisle_id"), *_nn("dim_aisles", "aisle"),
    *_nn("dim_departments", "hk_department"), *_un("dim_departments", "hk_department"),
    *_nn("dim_departments", "department_id"), *_un("dim_departments", "department_id"),
    *_nn("dim_departments", "department"),
    *_nn("dim_products", "hk_product"), *_un("dim_products", "hk_product"),
    *_nn("dim_products", "product_id"), *_un("dim_products", "product_id"), *_nn("dim_products", "product_name"),
    *_nn("dim_products", "hk_aisle"), _rel("dim_products", "hk_aisle", "dim_aisles"),
    *_nn("dim_products", "hk_department"), _rel("dim_products", "hk_department", "dim_departments"),
    *_nn("dim_products", "aisle_id", "aisle", "department_id", "department"),
    *_nn("dim_orders", "hk_order"), *_un("dim_orders", "hk_order"),
    *_nn("dim_orders", "order_id"), *_un("dim_orders", "order_id"),
    *_nn("dim_orders", "hk_user"), _rel("dim_orders", "hk_user", "dim_users"),
    *_nn("dim_orders", "user_id", "eval_set"), _av("dim_orders", "eval_set", _EVAL_SETS),
    *_nn("dim_orders", "order_number", "order_dow"), _av("dim_orders", "order_dow", _DOWS),
    *_nn("dim_orders", "order_dow_name", "order_hour_of_day"), _av("dim_orders", "order_hour_of_day", _HOURS),
    *_nn("dim_orders", "is_first_order"),
    *_nn("dim_users", "hk_user"), *_un("dim_users", "hk_user"),
    *_nn("dim_users", "user_id"), *_un("dim_users", "user_id"),
    *_nn("dim_users", "total_orders", "first_order_number", "latest_order_number"),
    *_nn("fct_order_products", "hk_link_order_product"), *_un("fct_order_products", "hk_link_order_product"),
    *_nn("fct_order_products", "hk_order"), _rel("fct_order_products", "hk_order", "dim_orders"),
    *_nn("fct_order_products", "hk_product"), _rel("fct_order_products", "hk_product", "dim_products"),
    *_nn("fct_order_products", "hk_user"), _rel("fct_order_products", "hk_user", "dim_users"),
    *_nn("fct_order_products", "hk_aisle"), _rel("fct_order_products", "hk_aisle", "dim_aisles"),
    *_nn("fct_order_products", "hk_department"), _rel("fct_order_products", "hk_department", "dim_departments"),
    *_nn("fct_order_products", "order_id", "product_id", "user_id", "aisle_id", "department_id", "eval_set"),
    _av("fct_order_products", "eval_set", _EVAL_SETS),
    *_nn("fct_order_products", "order_number", "order_dow"), _av("fct_order_products", "order_dow", _DOWS),
    *_nn("fct_order_products", "order_hour_of_day"), _av("fct_order_products", "order_hour_of_day", _HOURS),
    *_nn("fct_order_products", "add_to_cart_order", "reordered"), _av("fct_order_products", "reordered", (0, 1)),
    *_nn("fct_order_products", "is_reordered", "basket_size"),
]

# Declared checks of the report layer: 39 not-null and 6 unique.
REPORT_CHECKS: list[DeclaredCheck] = [
    *_nn("rpt_order_overview", "order_row_key"), *_un("rpt_order_overview", "order_row_key"),
    *_nn("rpt_order_overview", "order_id"), *_un("rpt_order_overview", "order_id"),
    *_nn("rpt_order_overview", "user_id", "product_line_count", "basket_size", "reorder_rate"),
    *_nn("rpt_customer_behavior", "user_id"), *_un("rpt_customer_behavior", "user_id"),
    *_nn("rpt_customer_behavior", "total_orders", "avg_basket_size", "repeat_purchase_rate", "new_product_rate"),
    *_nn("rpt_department_reorder_cohort", "cohort_row_key"), *_un("rpt_department_reorder_cohort", "cohort_row_key"),
    *_nn("rpt_department_reorder_cohort", "department_id", "department", "first_department_order_number",
         "orders_since_first_department_order", "cohort_user_count", "active_user_count",
         "active_user_retention_rate"),
    *_nn("rpt_product_affinity", "product_pair_key"), *_un("rpt_product_affinity", "product_pair_key"),
    *_nn("rpt_product_affinity", "product_id_a", "product_name_a", "product_id_b", "product_name_b",
         "pair_order_count", "support_rate", "confidence_a_to_b", "confidence_b_to_a", "lift"),
    *_nn("rpt_product_reorder_ranking", "product_id"), *_un("rpt_product_reorder_ranking", "product_id"),
    *_nn("rpt_product_reorder_ranking", "product_name", "department_id", "department", "product_order_count",
         "product_line_count", "reorder_rate", "avg_add_to_cart_order", "weighted_reorder_score",
         "weighted_reorder_rank_overall"),
]

# The nine row-rule checks over the core and report tables, named after the functions that list the rows.
ROW_RULE_CHECKS: list[DeclaredCheck] = [
    DeclaredCheck("fct_order_products", "", "check_fact_grain"),
    DeclaredCheck("fct_order_products", "", "check_fact_metrics"),
    DeclaredCheck("dim_orders", "", "check_dim_orders"),
    DeclaredCheck("dim_users", "", "check_dim_users"),
    DeclaredCheck("rpt_order_overview", "", "check_order_overview"),
    DeclaredCheck("rpt_customer_behavior", "", "check_customer_behavior"),
    DeclaredCheck("rpt_department_reorder_cohort", "", "check_cohort"),
    DeclaredCheck("rpt_product_affinity", "", "check_affinity"),
    DeclaredCheck("rpt_product_reorder_ranking", "", "check_ranking"),
]

_ROW_RULES: dict[str, Callable[[], list[Column]]] = {
    "check_fact_metrics": fact_metric_rules,
    "check_dim_orders": dim_order_rules,
    "check_dim_users": dim_user_rules,
    "check_order_overview": order_overview_rules,
    "check_customer_behavior": customer_behavior_rules,
    "check_cohort": cohort_rules,
    "check_affinity": affinity_rules,
    "check_ranking": ranking_rules,
}

# Everything declared for each layer; a row rule belongs to the layer of the table it reads.
LAYER_CHECKS: dict[str, list[DeclaredCheck]] = {
    "staging": STAGING_CHECKS,
    "vault": VAULT_CHECKS,
    "core": CORE_CHECKS + [c for c in ROW_RULE_CHECKS if not c.table.startswith("rpt_")],
    "reports": REPORT_CHECKS + [c for c in ROW_RULE_CHECKS if c.table.startswith("rpt_")],
}


def _key_value(check: DeclaredCheck) -> Column | None:
    """The value of a row that a check compares with other rows, as text; NULL takes no part. None for other checks."""
    if check.kind == "check_fact_grain":
        return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("order_id", "product_id")])
    value = F.col(check.column or check.kind)
    if check.kind == "accepted_values":
        return F.when(~value.isin(*check.values), value).cast("string")
    return value.cast("string") if check.kind in ("unique", "relationships") else None


def _row_failures(df: DataFrame, checks: Mapping[int, DeclaredCheck]) -> DataFrame:
    """``id, failures`` of checks that look at each row alone, in one aggregate scan."""
    failing = {i: F.col(c.column).isNull() if c.kind == "not_null" else _any_bad(_ROW_RULES[c.kind]()) for i, c in checks.items()}
    stack = ", ".join(f"{i}, c{i}" for i in failing)
    return df.agg(*[F.count_if(bad).alias(f"c{i}") for i, bad in failing.items()]).selectExpr(f"stack({len(failing)}, {stack}) as (id, failures)")


def _key_failures(tables: Mapping[str, DataFrame], checks: Mapping[int, DeclaredCheck]) -> DataFrame:
    """``id, failures`` of checks that compare rows. All values of all tables are counted in one shuffle, next to
    the keys of the parents that relationships point to."""

    def values(df: DataFrame, columns: Mapping[int, Column], held: int) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(i).alias("id"), value.alias("value")) for i, value in columns.items()])
        return df.select(F.explode(pairs).alias("p")).select("p.id", "p.value", F.lit(held).alias("held")).filter("value IS NOT NULL")

    rows = [
        values(tables[table], {i: _key_value(c) for i, c in checks.items() if c.table == table}, 1)
        for table in dict.fromkeys(c.table for c in checks.values())
    ]
    rows += [
        values(tables[parent], {i: F.col(c.parent[1]).cast("string") for i, c in checks.items() if c.parent and c.parent[0] == parent}, 0)
        for parent in dict.fromkeys(c.parent[0] for c in checks.values() if c.parent)
    ]
    counts = _union(rows).groupBy("id", "value").agg(F.sum("held").alias("n"), F.min("held").alias("known"))
    of = {kind: [i for i, c in checks.items() if c.kind == kind] for kind in ("accepted_values", "relationships")}
    failures = (
        F.when(F.col("id").isin(of["relationships"]), F.when(F.col("known") == 1, F.col("n")))
        .when(F.col("id").isin(of["accepted_values"]), 1)
        .otherwise((F.col("n") > 1).cast("int"))
    )
    return counts.groupBy("id").agg(F.sum(failures).alias("failures"))


def failure_counts(tables: Mapping[str, DataFrame], checks: Sequence[DeclaredCheck]) -> DataFrame:
    """``table_name, column_name, test, failures`` for every declared check, passes included.

    Not-null, relationship and row-rule checks count failing rows; unique checks and the fact's grain count distinct
    values held twice, accepted-values checks distinct values outside the set. Each table is read once for the checks
    that look at rows alone, and once for those that compare rows.
    """
    spark = next(iter(tables.values())).sparkSession
    numbered = dict(enumerate(checks))
    comparing = {i: c for i, c in numbered.items() if _key_value(c) is not None}
    parts = [_key_failures(tables, comparing)] if comparing else []
    for table in dict.fromkeys(c.table for c in checks):
        alone = {i: c for i, c in numbered.items() if c.table == table and i not in comparing}
        if alone:
            parts.append(_row_failures(tables[table], alone))
    names = spark.createDataFrame(
        [(i, c.table, c.column, c.kind) for i, c in numbered.items()], "id int, table_name string, column_name string, test string"
    )
    if parts:
        # One row for each check on either side.
        names = names.join(F.broadcast(_union(parts)), "id", "left")
    else:
        names = names.withColumn("failures", F.lit(0))
    return names.select("table_name", "column_name", "test", F.coalesce("failures", F.lit(0)).cast("long").alias("failures"))
