"""Validation of the raw base tables on read.

Each table is read with its declared schema (a file with other columns or types is rejected),
then every rule counts its violating rows. NULL passes every rule except ``not_null``.
Duplicate keys, cart positions and unknown references are found with aggregates and
anti-joins on pre-aggregated keys, so no rule holds a whole key group in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketvault.functions.metrics import is_bad, outside
from basketvault.sources.readers import read_source
from basketvault.sources.schemas import BASE_TABLES

KEYS = {
    "aisles": ["aisle_id"],
    "departments": ["department_id"],
    "products": ["product_id"],
    "shop_orders": ["order_id"],
    "order_products_prior": ["order_id", "product_id"],
    "order_products_train": ["order_id", "product_id"],
}

# Columns allowed to be NULL in clean data.
NULLABLE = {"days_since_prior_order"}


def _row_rules(name: str) -> dict[str, F.Column]:
    if name == "shop_orders":
        return {
            "eval_set": ~F.col("eval_set").isin("prior", "train", "test"),
            "order_number": F.col("order_number") < 1,
            "order_dow": outside(F.col("order_dow"), 0, 6),
            "order_hour_of_day": outside(F.col("order_hour_of_day"), 0, 23),
            "days_since_prior_order": F.col("days_since_prior_order") < 0,
        }
    if name.startswith("order_products_"):
        return {"reordered": ~F.col("reordered").isin(0, 1)}
    return {}


def _count_frame(df: DataFrame, name: str, rule: str, count_col: str = "n") -> DataFrame:
    return df.select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), F.col(count_col).cast("long").alias("violating_rows"))


def _duplicates(df: DataFrame, name: str) -> DataFrame:
    keys = KEYS[name]
    present = df.filter(F.col(keys[0]).isNotNull() & F.col(keys[-1]).isNotNull())
    per_key = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("c")).filter("c > 1")
    return _count_frame(per_key.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n")), name, "duplicate_key")


def _unknown(child: DataFrame, column: str, parent: DataFrame, parent_column: str, name: str, rule: str) -> DataFrame:
    counts = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("c"))
    known = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull()).distinct()
    missing = counts.join(known, column, "left_anti")
    return _count_frame(missing.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n")), name, rule)


def _cart_positions(lines: DataFrame, name: str) -> DataFrame:
    """Lines whose cart position is below 1 or above the number of its order's rows in that
    table. Rows are first counted per (order, position), so the window sees at most one row
    per distinct position of an order."""
    per_pos = (
        lines.filter(F.col("order_id").isNotNull() & F.col("add_to_cart_order").isNotNull())
        .groupBy("order_id", "add_to_cart_order").agg(F.count(F.lit(1)).alias("c"))
    )
    order_rows = lines.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("rows"))
    joined = per_pos.join(order_rows, "order_id")
    bad = joined.filter((F.col("add_to_cart_order") < 1) | (F.col("add_to_cart_order") > F.col("rows")))
    return _count_frame(bad.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n")), name, "add_to_cart_order")


def validate_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """``table_name, rule, violating_rows`` for every rule with violations on the base tables."""
    tables = {name: read_source(spark, source_dir, name) for name in BASE_TABLES}
    parts = []
    for name, df in tables.items():
        required = [c for c in df.columns if c not in NULLABLE]
        any_null = None
        for c in required:
            any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
        rules = {"not_null": any_null, **_row_rules(name)}
        counts = df.agg(*[F.count_if(is_bad(r)).alias(k) for k, r in rules.items()])
        stack = ", ".join(f"'{k}', `{k}`" for k in rules)
        parts.append(
            counts.selectExpr(f"stack({len(rules)}, {stack}) as (rule, violating_rows)")
            .select(F.lit(name).alias("table_name"), "rule", F.col("violating_rows").cast("long"))
        )
        parts.append(_duplicates(df, name))
    for lines in ("order_products_prior", "order_products_train"):
        df = tables[lines]
        parts.append(_cart_positions(df, lines))
        parts.append(_unknown(df, "order_id", tables["shop_orders"], "order_id", lines, "unknown_order"))
        parts.append(_unknown(df, "product_id", tables["products"], "product_id", lines, "unknown_product"))
    parts.append(_unknown(tables["products"], "aisle_id", tables["aisles"], "aisle_id", "products", "unknown_aisle"))
    parts.append(
        _unknown(tables["products"], "department_id", tables["departments"], "department_id", "products", "unknown_department")
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("violating_rows") > 0)


def with_broken_rules(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each raw base table, every row and column, with ``broken_rules``: the names of the rules that the row breaks.

    The rules are those of ``validate_sources`` without duplicate keys, which the vault's loaders collapse. All are
    tested in one pass over a table; references and row counts are taken from the tables as delivered.
    """
    def known(table: str, column: str) -> DataFrame:
        return tables[table].filter(F.col(column).isNotNull()).select(column).distinct().withColumn(f"_known_{column}", F.lit(True))

    def unknown(column: str) -> F.Column:
        return F.col(column).isNotNull() & F.col(f"_known_{column}").isNull()

    marked = {}
    for name, df in tables.items():
        missing = [F.col(c).isNull() for c in df.columns if c not in NULLABLE]
        rules, joined = {"not_null": reduce(Column.__or__, missing), **_row_rules(name)}, df
        if name == "products":
            joined = joined.join(known("aisles", "aisle_id"), "aisle_id", "left").join(known("departments", "department_id"), "department_id", "left")
            rules |= {"unknown_aisle": unknown("aisle_id"), "unknown_department": unknown("department_id")}
        elif name.startswith("order_products_"):
            # One row for each order: how many lines it has here, and whether it is known.
            sizes = df.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"))
            orders = sizes.join(known("shop_orders", "order_id"), "order_id", "left")
            joined = joined.join(orders, "order_id", "left").join(known("products", "product_id"), "product_id", "left")
            place = F.col("add_to_cart_order")
            rules |= {
                "unknown_order": unknown("order_id"), "unknown_product": unknown("product_id"),
                "add_to_cart_order": F.col("order_id").isNotNull() & ((place < 1) | (place > F.col("_lines"))),
            }
        names = F.array(*[F.when(is_bad(rules[r]), r) for r in sorted(rules)])
        marked[name] = joined.select(*df.columns, F.array_compact(names).alias("broken_rules"))
    return marked


def quarantine_summary(quarantined: dict[str, DataFrame]) -> DataFrame:
    """``table_name, record_id, line_product_id, broken_rules, row_count`` of quarantined rows by table."""
    parts = []
    for name, df in quarantined.items():
        product = F.col("product_id") if name.startswith("order_products_") else F.lit(None).cast("long")
        parts.append(df.select(F.lit(name).alias("table_name"), F.col(KEYS[name][0]).alias("record_id"), product.alias("line_product_id"), "broken_rules"))
    rows = reduce(DataFrame.unionByName, parts)
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("row_count"))
