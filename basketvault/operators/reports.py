"""Reports over the line fact: orders, customers, department cohorts, product affinity and
reorder rankings, plus the basket-pair expansion behind affinity work.

Every report takes any DataFrame with the fact's columns and reads only lines of orders whose
``eval_set`` is exactly ``prior`` or ``train``; other spellings, NULL (lines of unknown orders)
and test orders never count. Ratios divide as doubles and give NULL on a zero divisor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketvault.functions.metrics import ratio

REPORTED_EVAL_SETS = ["prior", "train"]


def reported_lines(fact: DataFrame) -> DataFrame:
    """Fact rows that feed the reports."""
    return fact.filter(F.col("eval_set").isin(*REPORTED_EVAL_SETS))


def _count_when(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def group_min_text(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per group, the minimum of each text column, computed over the distinct
    (keys, columns) tuples.

    A text minimum has no fixed-width aggregation buffer, so Spark would sort every input row
    to compute it. Reducing to distinct tuples first is a hash aggregate with text keys, and
    the sort then only sees the few tuples per group.
    """
    return df.select(*keys, *columns).distinct().groupBy(*keys).agg(*[F.min(c).alias(c) for c in columns])


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on keys that may be NULL (NULL matches NULL), keeping one copy of each key."""
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(right[k])
        cond = part if cond is None else cond & part
    return left.join(right, cond, "left").select(left["*"], *[right[c] for c in right.columns if c not in keys])


def _distinct(column: Column | str) -> Column:
    """The number of distinct non-NULL values of a column that can only take a few in one group: an order's or a
    customer's products, at most the catalogue. Several such counts share one pass, where ``count_distinct`` would copy every
    row once for each."""
    return F.size(F.collect_set(column)).cast("long")


def rpt_order_overview(fact: DataFrame) -> DataFrame:
    """Per (order, user): basket size, breadth across products, aisles and departments, and
    reorder share."""
    g = reported_lines(fact).groupBy("order_id", "user_id").agg(
        F.min("eval_set").alias("eval_set"),
        F.min("order_dow_name").alias("order_dow_name"),
        F.min("order_number").alias("order_number"),
        F.min("order_dow").alias("order_dow"),
        F.min("order_hour_of_day").alias("order_hour_of_day"),
        F.min("days_since_prior_order").alias("days_since_prior_order"),
        F.count(F.lit(1)).alias("product_line_count"),
        _distinct("product_id").alias("distinct_product_count"),
        _distinct("aisle_id").alias("distinct_aisle_count"),
        _distinct("department_id").alias("distinct_department_count"),
        F.max("basket_size").alias("basket_size"),
        _count_when(F.col("reordered") == 1).alias("reordered_line_count"),
        _count_when(F.col("reordered") == 0).alias("first_time_line_count"),
        F.avg("add_to_cart_order").alias("avg_add_to_cart_order"),
    )
    return g.select(
        F.col("order_id").cast("string").alias("order_row_key"), "order_id", "user_id", "eval_set", "order_number",
        "order_dow", "order_dow_name", "order_hour_of_day", "days_since_prior_order",
        (F.col("order_number") == 1).alias("is_first_order"), F.col("order_dow").isin(0, 6).alias("is_weekend"),
        "product_line_count", "distinct_product_count", "distinct_aisle_count", "distinct_department_count",
        "basket_size", "reordered_line_count", "first_time_line_count",
        ratio(F.col("reordered_line_count"), F.col("product_line_count")).alias("reorder_rate"),
        "avg_add_to_cart_order",
    )


def rpt_customer_behavior(fact: DataFrame) -> DataFrame:
    """Per customer: order frequency, basket habits, product variety, repeat rates and three
    rule-based segments.

    Order metrics run over distinct order tuples, so a large basket carries no extra weight;
    line metrics run over the fact rows.
    """
    lines = reported_lines(fact).filter(F.col("user_id").isNotNull())
    order_tuple = ["order_id", "user_id", "order_number", "order_dow", "order_hour_of_day", "days_since_prior_order", "basket_size"]
    per_order = (
        lines.select(*order_tuple)
        .distinct()
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.min("order_number").alias("first_order_number"),
            F.max("order_number").alias("latest_order_number"),
            F.avg("days_since_prior_order").alias("avg_days_since_prior_order"),
            F.avg("basket_size").cast("double").alias("avg_basket_size"),
            F.avg("order_hour_of_day").cast("double").alias("avg_order_hour"),
            F.avg(F.when(F.col("order_dow").isin(0, 6), 1.0).otherwise(0.0)).alias("weekend_order_rate"),
        )
    )
    per_line = lines.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("user_product_line_count"),
        _distinct("product_id").alias("user_distinct_product_count"),
        _distinct("aisle_id").alias("user_distinct_aisle_count"),
        _distinct("department_id").alias("user_distinct_department_count"),
        _count_when(F.col("reordered") == 1).alias("reordered_line_count"),
        _count_when(F.col("reordered") == 0).alias("first_time_line_count"),
        _distinct(F.when(F.col("reordered") == 1, F.col("product_id"))).alias("_reordered_products"),
    )
    j = per_order.join(per_line, "user_id")
    orders, gap = F.col("total_orders"), F.col("avg_days_since_prior_order")
    reordered, first_time = F.col("reordered_line_count"), F.col("first_time_line_count")
    return j.select(
        "user_id", "total_orders", "first_order_number", "latest_order_number", "avg_days_since_prior_order",
        "avg_basket_size", ratio(F.col("user_product_line_count"), orders).alias("avg_product_lines_per_order"),
        "avg_order_hour", "weekend_order_rate", "user_product_line_count", "user_distinct_product_count",
        "user_distinct_aisle_count", "user_distinct_department_count", "reordered_line_count",
        "first_time_line_count",
        ratio(reordered, F.col("user_product_line_count")).alias("repeat_purchase_rate"),
        ratio(first_time, F.col("user_product_line_count")).alias("new_product_rate"),
        ratio(F.col("_reordered_products"), F.col("user_distinct_product_count")).alias("repeat_product_coverage"),
        ratio(reordered, first_time).alias("repeat_to_new_ratio"),
        F.when(orders.between(1, 5), "01_05_orders")
        .when(orders.between(6, 10), "06_10_orders")
        .when(orders.between(11, 20), "11_20_orders")
        .otherwise("21_plus_orders")
        .alias("customer_order_segment"),
        F.when(gap.isNull(), "single_order")
        .when(gap <= 7, "high_frequency")
        .when(gap <= 14, "medium_frequency")
        .otherwise("low_frequency")
        .alias("customer_frequency_segment"),
        F.when(reordered > first_time, "repeat_leaning")
        .when(reordered < first_time, "exploration_leaning")
        .otherwise("balanced")
        .alias("product_preference_segment"),
    )


def rpt_department_reorder_cohort(fact: DataFrame) -> DataFrame:
    """Department retention by order sequence.

    A user's cohort in a department is the order number of their first purchase there. Each
    (department, cohort, offset) cell counts the cohort's users and those who bought from the
    department exactly ``offset`` orders after their first purchase there. Offsets without
    activity have no row, and the curve may rise again.
    """
    lines = reported_lines(fact).filter(F.col("user_id").isNotNull() & F.col("department_id").isNotNull())
    # One row per (user, department, order number) the user bought in, and the department's
    # name (a department id carries one name in the fact).
    # An order without a number has no place in the sequence.
    numbered = lines.filter(F.col("order_number").isNotNull())
    activity = numbered.select("user_id", "department_id", "order_number").distinct()
    names = group_min_text(lines, ["department_id"], ["department"])
    first = activity.groupBy("user_id", "department_id").agg(F.min("order_number").alias("first_department_order_number"))
    cells = activity.join(first, ["user_id", "department_id"]).withColumn(
        "orders_since_first_department_order", F.col("order_number") - F.col("first_department_order_number")
    )
    cell_keys = ["department_id", "first_department_order_number", "orders_since_first_department_order"]
    active = cells.groupBy(*cell_keys).agg(F.count(F.lit(1)).alias("active_user_count"))
    cohorts = first.groupBy("department_id", "first_department_order_number").agg(
        F.count(F.lit(1)).alias("cohort_user_count")
    )
    out = active.join(cohorts, ["department_id", "first_department_order_number"]).join(names, "department_id")
    return out.select(
        F.concat_ws(
            "|", F.col("department_id").cast("string"), F.col("first_department_order_number").cast("string"),
            F.col("orders_since_first_department_order").cast("string"),
        ).alias("cohort_row_key"),
        "department_id", "department", "first_department_order_number", "orders_since_first_department_order",
        "cohort_user_count", "active_user_count",
        ratio(F.col("active_user_count"), F.col("cohort_user_count")).alias("active_user_retention_rate"),
    )


def department_demand_by_hour(fact: DataFrame) -> DataFrame:
    """When each department is busy: orders and lines per weekday and hour.

    Rows with ``is_total`` count over all departments, where an order counts once. Missing
    departments, weekdays and hours form groups of their own.
    """
    hour = ["order_dow", "order_dow_name", "order_hour_of_day"]
    lines = reported_lines(fact)

    def demand(keys: list[str]) -> DataFrame:
        # One row per order first, which leaves nothing distinct to count.
        orders = lines.groupBy("order_id", *keys).agg(F.count(F.lit(1)).alias("lines"))
        return orders.groupBy(*keys).agg(F.count("order_id").alias("order_count"), F.sum("lines").alias("line_count"))

    single = ["department_id", *hour]
    by_department = join_on_keys(demand(single), group_min_text(lines, single, ["department"]), single)
    total = demand(hour).withColumns({"department_id": F.lit(None).cast("long"), "department": F.lit(None).cast("string")})
    columns = ["is_total", "department_id", "department", *hour, "order_count", "line_count"]
    return (
        by_department.withColumn("is_total", F.lit(False))
        .select(*columns)
        .union(total.withColumn("is_total", F.lit(True)).select(*columns))
    )


def basket_products(fact: DataFrame) -> DataFrame:
    """Distinct (order, product) of reported lines with a known product."""
    return reported_lines(fact).filter(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()


def basket_pairs(fact: DataFrame) -> DataFrame:
    """Each basket's unordered product pairs: one row per order and products a < b.

    A self equi-join on the order with a theta condition; repeated lines and an order listed
    under two users give no extra rows. An order with k distinct products gives k(k-1)/2 rows,
    which is the output itself. The join is an equi-join, so adaptive execution can split an
    oversized order across tasks.
    """
    items = basket_products(fact)
    a = items.select("order_id", F.col("product_id").alias("product_id_a"))
    b = items.select("order_id", F.col("product_id").alias("product_id_b"))
    return a.join(b, "order_id").filter(F.col("product_id_a") < F.col("product_id_b"))


def baskets(fact: DataFrame) -> DataFrame:
    """Each reported order with its distinct ``products`` in ascending order, at most the catalogue, and its ``users``."""
    return reported_lines(fact).filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.array_sort(F.collect_set("product_id")).alias("products"), F.collect_set("user_id").alias("users")
    )


def pair_counts(orders: DataFrame) -> DataFrame:
    """Per co-bought pair a < b of ``baskets``: orders holding both, and distinct users of those orders.

    Pairs are spelt out where the basket lies, so lines aren't joined with themselves. An order listed under several users
    gives its pairs once for each; the first of them, or none, carries the order count.
    """
    pairs = (
        orders.select("products", F.posexplode_outer("users").alias("_nth", "user_id"))
        .select("_nth", "user_id", "products", F.posexplode("products").alias("_at", "product_id_a"))
        .select("_nth", "user_id", "product_id_a", F.explode(F.slice("products", F.col("_at") + 2, F.size("products"))).alias("product_id_b"))
    )
    return pairs.groupBy("product_id_a", "product_id_b").agg(
        F.count_if(F.coalesce("_nth", F.lit(0)) == 0).alias("pair_order_count"), F.count_distinct("user_id").alias("pair_user_count")
    )


def product_order_stats(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product of reported lines: the ``orders`` (baskets) that hold it, and its ids and names (minimum)."""
    names = ["aisle_id", "department_id", "product_name", "aisle", "department"]
    lines = reported_lines(fact).filter(F.col("product_id").isNotNull())
    counts = orders.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("order_count"))
    return counts.join(group_min_text(lines, ["product_id"], names), "product_id").select(
        "product_id", "order_count", "product_name", "aisle_id", "aisle", "department_id", "department"
    )


def rpt_product_affinity(fact: DataFrame) -> DataFrame:
    """Market-basket statistics for every pair of products bought together.

    ``N`` counts distinct reported orders, single-item ones included; it is a scalar subquery,
    not a cross join. Baskets are gathered once and give the pairs, the orders of each product and N; names
    are attached to the finished counts. There is no minimum support and no top-k.
    """
    from basketvault.plans.store import workspace_root

    workspace_root(fact.sparkSession)
    orders = baskets(fact).checkpoint()
    total = orders.agg(F.count(F.lit(1))).scalar()
    stats = product_order_stats(fact, orders)
    side_a = stats.select([F.col(c).alias(f"{c}_a") for c in stats.columns])
    side_b = stats.select([F.col(c).alias(f"{c}_b") for c in stats.columns])
    j = pair_counts(orders).join(side_a, "product_id_a").join(side_b, "product_id_b")
    nab, na, nb = F.col("pair_order_count").cast("double"), F.col("order_count_a"), F.col("order_count_b")
    return j.select(
        F.concat_ws("|", F.col("product_id_a").cast("string"), F.col("product_id_b").cast("string")).alias("product_pair_key"),
        "product_id_a", "product_name_a", "aisle_id_a", "aisle_a", "department_id_a", "department_a",
        "product_id_b", "product_name_b", "aisle_id_b", "aisle_b", "department_id_b", "department_b",
        "pair_order_count", "pair_user_count",
        ratio(nab, total).alias("support_rate"),
        ratio(nab, na).alias("confidence_a_to_b"),
        ratio(nab, nb).alias("confidence_b_to_a"),
        ratio(nab * total, na.cast("double") * nb.cast("double")).alias("lift"),
    )


RANKING_COLUMNS = [
    "product_id", "product_name", "aisle_id", "aisle", "department_id", "department", "product_line_count",
    "product_order_count", "product_user_count", "reordered_line_count", "first_time_line_count", "reorder_rate",
    "reorder_user_penetration", "first_time_purchase_rate", "first_cart_line_count", "first_cart_rate",
    "avg_add_to_cart_order", "avg_basket_size", "avg_days_since_prior_order", "orders_per_user",
    "avg_lines_per_order", "reorder_to_first_time_ratio", "weighted_reorder_score", "meets_min_orders_10",
    "meets_min_orders_50", "reorder_rate_rank_overall", "weighted_reorder_rank_overall", "demand_rank_overall",
]

# Scores are compared rounded to this many decimals, so mathematically tied scores tie.
SCORE_RANK_DECIMALS = 12


def product_reorder_metrics(fact: DataFrame) -> DataFrame:
    """Per (product, aisle, department): volume and reorder metrics, before ranking."""
    lines = reported_lines(fact)
    keys = ["product_id", "aisle_id", "department_id"]
    # Counted apart: several distinct counts in one aggregate would copy every row once for each of them.
    orders = lines.groupBy(*keys).agg(F.count_distinct("order_id").alias("product_order_count"))
    users = (
        lines.filter(F.col("user_id").isNotNull())
        .groupBy(*keys, "user_id").agg(F.max(F.coalesce(F.col("reordered") == 1, F.lit(False))).alias("_again"))
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("product_user_count"), F.count_if("_again").alias("_reordering_users"))
    )
    numbers = lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("product_line_count"),
        _count_when(F.col("reordered") == 1).alias("reordered_line_count"),
        _count_when(F.col("reordered") == 0).alias("first_time_line_count"),
        _count_when(F.col("add_to_cart_order") == 1).alias("first_cart_line_count"),
        F.avg("add_to_cart_order").alias("avg_add_to_cart_order"),
        F.avg("basket_size").cast("double").alias("avg_basket_size"),
        F.avg("days_since_prior_order").alias("avg_days_since_prior_order"),
    )
    g = numbers
    for part in (orders, users, group_min_text(lines, keys, ["product_name", "aisle", "department"])):
        g = join_on_keys(g, part, keys)
    g = g.fillna(0, ["product_user_count", "_reordering_users"])
    lines_n, orders_n, users_n = F.col("product_line_count"), F.col("product_order_count"), F.col("product_user_count")
    rate = ratio(F.col("reordered_line_count"), lines_n)
    return g.select(
        "product_id", "product_name", "aisle_id", "aisle", "department_id", "department", "product_line_count",
        "product_order_count", "product_user_count", "reordered_line_count", "first_time_line_count",
        rate.alias("reorder_rate"),
        ratio(F.col("_reordering_users"), users_n).alias("reorder_user_penetration"),
        ratio(F.col("first_time_line_count"), lines_n).alias("first_time_purchase_rate"),
        "first_cart_line_count", ratio(F.col("first_cart_line_count"), lines_n).alias("first_cart_rate"),
        "avg_add_to_cart_order", "avg_basket_size", "avg_days_since_prior_order",
        ratio(orders_n, users_n).alias("orders_per_user"),
        ratio(lines_n, orders_n).alias("avg_lines_per_order"),
        ratio(F.col("reordered_line_count"), F.col("first_time_line_count")).alias("reorder_to_first_time_ratio"),
        (rate * F.log(orders_n.cast("double") + 1.0)).alias("weighted_reorder_score"),
        (orders_n >= 10).alias("meets_min_orders_10"),
        (orders_n >= 50).alias("meets_min_orders_50"),
    )


def rpt_product_reorder_ranking(fact: DataFrame) -> DataFrame:
    """Per product: volume, reorder metrics, a volume-weighted reorder score and three global
    ranks (ties share the lowest rank, with gaps; NULLs last when descending).

    The ranks are computed by a distributed global rank (range partitioning plus partition
    offsets), so even a very large catalogue is never sorted in one task.
    """
    from basketvault.operators.ranking import global_rank
    from basketvault.plans.store import workspace_root

    workspace_root(fact.sparkSession)
    m = product_reorder_metrics(fact).withColumn(
        "_score", F.round(F.col("weighted_reorder_score"), SCORE_RANK_DECIMALS)
    ).checkpoint(eager=True)
    rate, orders, pid, score = F.col("reorder_rate"), F.col("product_order_count"), F.col("product_id"), F.col("_score")
    ranks = {
        "reorder_rate_rank_overall": ([rate.desc(), orders.desc(), pid.asc()], ["reorder_rate", "product_order_count", "product_id"]),
        "weighted_reorder_rank_overall": ([score.desc(), orders.desc(), pid.asc()], ["_score", "product_order_count", "product_id"]),
        "demand_rank_overall": ([orders.desc(), rate.desc(), pid.asc()], ["product_order_count", "reorder_rate", "product_id"]),
    }
    for name, (order, tie_keys) in ranks.items():
        m = global_rank(m, order, tie_keys, name).withColumn(name, F.col(name).cast("long"))
    return m.select(*RANKING_COLUMNS)
