"""Jobs: each takes a Spark session and the folder holding the raw tables, runs one piece of
the warehouse and returns its result as a DataFrame read from storage or built lazily.

Staging jobs publish a temporary view and store nothing. Vault jobs load the base delivery
into the folder's stored, append-only vault, append what changed files add, and return the table.
Mart and report jobs rebuild their table from the stored vault and fact, store a new
version, and return it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketvault.functions import hashing
from basketvault.operators import analytics, audit, customers, marts, prediction, quality, reports, validation
from basketvault.operators import vault as vault_ops
from basketvault.operators.staging import LoadContext, stage, stage_deliveries
from basketvault.plans import build, daily, deliveries, flows
from basketvault.plans.loading import load_base, load_batch, staged_base, vault_tables
from basketvault.plans.model import STAGES, VAULT
from basketvault.plans.store import Warehouse, folder_key, root_lock, workspace_root
from basketvault.plans.workspace import BASE_CONTEXT, base_warehouse, fresh_warehouse
from basketvault.sources.readers import read_source
from basketvault.sources.schemas import BASE_TABLES
from basketvault.streaming import streams


# -- staging ---------------------------------------------------------------------------------

def staging_view(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Stage one base table for the base batch and publish it as a temporary view."""
    spec = STAGES[name]
    df = stage(read_source(spark, source_dir, spec.raw_table), spec.label, BASE_CONTEXT, spec.keys)
    df.createOrReplaceTempView(name)
    return df


def stg_aisles(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging_view(spark, source_dir, "stg_aisles")


def stg_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging_view(spark, source_dir, "stg_departments")


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging_view(spark, source_dir, "stg_products")


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging_view(spark, source_dir, "stg_orders")


def stg_order_products_prior(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging_view(spark, source_dir, "stg_order_products_prior")


def stg_order_products_train(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging_view(spark, source_dir, "stg_order_products_train")


# -- vault -----------------------------------------------------------------------------------

def stored_vault_table(spark: SparkSession, source_dir: str, name: str, later: LoadContext | None = None) -> DataFrame:
    """A vault table, first brought up to date with the files in ``source_dir``: rows it lacks
    are appended, dated by ``later`` (now by default) unless they are its first."""
    return base_warehouse(spark, source_dir, [name], later).vault_table_or_empty(name, VAULT[name].schema())


def hub_aisle(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_vault_table(spark, source_dir, "hub_aisle")


def hub_department(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_vault_table(spark, source_dir, "hub_department")


def hub_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_vault_table(spark, source_dir, "hub_product")


def hub_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_vault_table(spark, source_dir, "hub_order")


def hub_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_vault_table(spark, source_dir, "hub_user")


def link_order_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_vault_table(spark, source_dir, "link_order_user")


def link_order_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_vault_table(spark, source_dir, "link_order_product")


def link_product_aisle(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_vault_table(spark, source_dir, "link_product_aisle")


def link_product_department(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_vault_table(spark, source_dir, "link_product_department")


def sat_aisle_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_vault_table(spark, source_dir, "sat_aisle_details")


def sat_department_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_vault_table(spark, source_dir, "sat_department_details")


def sat_product_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_vault_table(spark, source_dir, "sat_product_details")


def sat_order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_vault_table(spark, source_dir, "sat_order_details")


def sat_order_product_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_vault_table(spark, source_dir, "sat_order_product_details")


# -- core marts ------------------------------------------------------------------------------

def stored_marts(spark: SparkSession, source_dir: str, names: Iterable[str], rebuild: Collection[str] = ()) -> dict[str, DataFrame]:
    """The named marts, up to date with the files in ``source_dir``. Only the vault tables below them are
    loaded, and only what changed, or ``rebuild`` names, is built."""
    warehouse = base_warehouse(spark, source_dir, set().union(*map(build.vault_inputs, names)))
    with root_lock(warehouse.root):
        return build.stored(warehouse, names, rebuild)


def stored_mart(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return stored_marts(spark, source_dir, [name])[name]


def dim_aisles(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_mart(spark, source_dir, "dim_aisles")


def dim_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_mart(spark, source_dir, "dim_departments")


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_mart(spark, source_dir, "dim_products")


def dim_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_mart(spark, source_dir, "dim_orders")


def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_mart(spark, source_dir, "dim_users")


def fct_order_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_mart(spark, source_dir, "fct_order_products")


# -- reports ---------------------------------------------------------------------------------

def department_demand_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and lines of each department, and of all together, per weekday and hour."""
    return reports.department_demand_by_hour(fct_order_products(spark, source_dir))


def report(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Rebuild one report from the stored fact, store it and return it."""
    return stored_marts(spark, source_dir, [name], rebuild=[name])[name]


def rpt_order_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return report(spark, source_dir, "rpt_order_overview")


def rpt_customer_behavior(spark: SparkSession, source_dir: str) -> DataFrame:
    return report(spark, source_dir, "rpt_customer_behavior")


def rpt_department_reorder_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return report(spark, source_dir, "rpt_department_reorder_cohort")


def rpt_product_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    return report(spark, source_dir, "rpt_product_affinity")


def rpt_product_reorder_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return report(spark, source_dir, "rpt_product_reorder_ranking")


def basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each reported basket's unordered product pairs, from the stored fact."""

    return reports.basket_pairs(stored_mart(spark, source_dir, "fct_order_products"))


# -- checks ----------------------------------------------------------------------------------

def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of the order dimension's mandatory columns that hold any NULL."""
    return quality.check_not_null(dim_orders(spark, source_dir), quality.DIM_ORDER_REQUIRED)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-dimension key values held by more than one row."""
    return quality.check_unique(dim_orders(spark, source_dir), ["hk_order", "order_id"])


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-dimension values outside the allowed eval sets, weekdays and hours."""
    allowed = {k: quality.ORDER_ACCEPTED_VALUES[k] for k in ("eval_set", "order_dow", "order_hour_of_day")}
    return quality.check_accepted_values(dim_orders(spark, source_dir), allowed)


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact hash keys with no row in the dimension they point to."""
    core = stored_marts(spark, source_dir, build.CORE_TABLES)
    refs = [
        ("hk_order", core["dim_orders"], "hk_order"),
        ("hk_product", core["dim_products"], "hk_product"),
        ("hk_user", core["dim_users"], "hk_user"),
        ("hk_aisle", core["dim_aisles"], "hk_aisle"),
        ("hk_department", core["dim_departments"], "hk_department"),
    ]
    return quality.check_relationships(core["fct_order_products"], refs)


def check_fact_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_fact_grain(fct_order_products(spark, source_dir))


def check_fact_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_fact_metrics(fct_order_products(spark, source_dir))


def check_dim_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_dim_orders(dim_orders(spark, source_dir))


def check_dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_dim_users(dim_users(spark, source_dir))


def check_order_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_order_overview(stored_mart(spark, source_dir, "rpt_order_overview"))


def check_customer_behavior(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_customer_behavior(stored_mart(spark, source_dir, "rpt_customer_behavior"))


def check_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_cohort(stored_mart(spark, source_dir, "rpt_department_reorder_cohort"))


def check_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_affinity(stored_mart(spark, source_dir, "rpt_product_affinity"))


def check_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_ranking(stored_mart(spark, source_dir, "rpt_product_reorder_ranking"))


# -- later deliveries ------------------------------------------------------------------------

def product_batch_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product name satellite after the base delivery and every later product delivery."""
    warehouse = deliveries.delivered_warehouse(spark, source_dir, ["sat_product_details"])
    return warehouse.vault_table_or_empty("sat_product_details", VAULT["sat_product_details"].schema())


def order_batch_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order attribute satellite after the base delivery and every later order delivery."""
    warehouse = deliveries.delivered_warehouse(spark, source_dir, ["sat_order_details"])
    return warehouse.vault_table_or_empty("sat_order_details", VAULT["sat_order_details"].schema())


def delivered_marts(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    """The named marts after every later delivery."""
    warehouse = deliveries.delivered_warehouse(spark, source_dir, set().union(*map(build.vault_inputs, names)))
    with root_lock(warehouse.root):
        return list(build.stored(warehouse, names).values())


def current_products_after_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension after every product delivery."""
    return delivered_marts(spark, source_dir, "dim_products")[0]


def current_orders_after_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order dimension after every order delivery."""
    return delivered_marts(spark, source_dir, "dim_orders")[0]


def fct_after_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The line fact rebuilt after every product and order delivery."""
    return delivered_marts(spark, source_dir, "fct_order_products")[0]


#: The month ends that ``marts_as_of`` reports.
MONTH_ENDS = [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31), dt.date(2024, 4, 30)]


def marts_as_of(spark: SparkSession, source_dir: str, dates: Sequence[dt.date] = MONTH_ENDS, name: str = "rpt_product_reorder_ranking") -> DataFrame:
    """A mart (the product reorder ranking by default) as it stood at the end of each date, by ``as_of_date``."""
    warehouse = deliveries.delivered_warehouse(spark, source_dir)
    with root_lock(warehouse.root):
        past = [build.as_of(warehouse, d, [name])[name].select(F.lit(d).alias("as_of_date"), "*") for d in dates]
    return reduce(DataFrame.unionByName, past)


def raw_deliveries(spark: SparkSession, source_dir: str, base: str, updates: str) -> DataFrame:
    """All rows of a base table and its later deliveries, each with its batch_date and received_at."""
    first = read_source(spark, source_dir, base).withColumns({
        "batch_date": BASE_CONTEXT.event_date(), "received_at": BASE_CONTEXT.load_time()
    })
    later = read_source(spark, source_dir, updates)
    return first.unionByName(later.withColumn("received_at", F.col("received_at").cast("timestamp")))


def product_placement_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every aisle and department each product was ever linked to, and which of them is current."""
    products, aisles, departments = delivered_marts(spark, source_dir, "dim_products", "dim_aisles", "dim_departments")
    vault = vault_tables(deliveries.delivered_warehouse(spark, source_dir, build.vault_inputs("dim_products")))
    raw = raw_deliveries(spark, source_dir, "products", "product_updates")
    parts = [
        audit.placements(vault[f"link_product_{kind}"], products, parents, audit.hashed_ids(raw, f"{kind}_id", f"hk_{kind}"), kind)
        for kind, parents in (("aisle", aisles), ("department", departments))
    ]
    return parts[0].unionByName(parts[1])


def outdated_mart_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products and orders whose current mart values differ from what the source last delivered."""
    products, orders = delivered_marts(spark, source_dir, "dim_products", "dim_orders")
    raw = raw_deliveries(spark, source_dir, "products", "product_updates")
    for kind in ("aisle", "department"):
        # By the link's own id: the dimension shows none for an unknown aisle or department.
        products = products.drop(f"{kind}_id").join(audit.hashed_ids(raw, f"{kind}_id", f"hk_{kind}"), f"hk_{kind}", "left")
    found = [
        ("product", audit.outdated_values(products, raw, "product_id", ["product_name", "aisle_id", "department_id"])),
        ("order", audit.outdated_values(
            orders, raw_deliveries(spark, source_dir, "shop_orders", "order_updates"), "order_id", ["user_id", *marts.ORDER_ATTRIBUTES]
        )),
    ]
    return reduce(DataFrame.unionByName, [rows.select(F.lit(entity).alias("entity"), "*") for entity, rows in found])


def vault_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each vault table after every delivery, compared with all that was ever delivered to it, and its orphans."""
    stored = vault_tables(deliveries.delivered_warehouse(spark, source_dir))
    staged = staged_base(spark, source_dir, BASE_CONTEXT)
    for updates, (label, view, _) in deliveries.DELIVERY_KINDS.items():
        later = stage_deliveries(read_source(spark, source_dir, updates), label)
        staged[view] = staged[view].drop("hashkey").unionByName(later)
    rows = []
    for name, spec in VAULT.items():
        counts = audit.reconcile(stored[name], spec.new_rows(staged, None), spec.key_columns)
        parents = {hk: stored[parent] for hk, parent in spec.parents().items()}
        orphans = audit.orphan_count(stored[name], parents) if parents else spark.range(1).select(F.lit(0).cast("long").alias("orphan_rows"))
        # One row on either side.
        rows.append(counts.select(F.lit(name).alias("table_name"), "*", orphans.scalar().alias("orphan_rows")))
    return reduce(DataFrame.unionByName, rows)


def daily_vault_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each daily run appended to each vault table, and how many rows the table held then. The vault
    lasts: days received since the last call are run, those that ran before append nothing."""
    warehouse = Warehouse(spark, f"{workspace_root(spark)}/daily-{folder_key(spark, source_dir)}")
    with root_lock(warehouse.root):
        daily.run_days(warehouse, source_dir)
    return daily.run_log(warehouse)


def vault_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order attribute satellite after every order delivery was appended on its own and all these
    parts were then replaced by one snapshot. The vault lasts: the next run appends only later deliveries."""
    table = "sat_order_details"
    warehouse = Warehouse(spark, f"{workspace_root(spark)}/compacted-{folder_key(spark, source_dir)}")
    with root_lock(warehouse.root):
        load_batch(warehouse, staged_base(spark, source_dir, BASE_CONTEXT, ["stg_orders"]), BASE_CONTEXT.batch_id(), [table])
        updates = read_source(spark, source_dir, "order_updates")
        deliveries.load_deliveries(warehouse, updates, "order_updates", per_pass=1, tables=[table])
        warehouse.compact(table, VAULT[table].schema())
    return warehouse.vault_table_or_empty(table, VAULT[table].schema())


def vault_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the base delivery, load the same tables again a day later, and report each vault
    table's rows and how many of them the first load wrote. A replay appends nothing."""

    warehouse = fresh_warehouse(spark, "replay")
    load_base(warehouse, source_dir, BASE_CONTEXT)
    load_base(warehouse, source_dir, LoadContext("20240102", "2024-01-02 00:00:00", "raw"))
    first = F.to_timestamp(F.lit(BASE_CONTEXT.load_timestamp))
    parts = [
        warehouse.vault_table_or_empty(name, spec.schema())
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("load_timestamp") == first).alias("first_load_rows"))
        .select(F.lit(name).alias("table_name"), "row_count", "first_load_rows")
        for name, spec in VAULT.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def vault_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the product deliveries, cancel the load's Spark jobs part-way (mid-write), start
    it again with the same inputs, and return the product name satellite at the end."""

    warehouse = fresh_warehouse(spark, "restart")
    updates = read_source(spark, source_dir, "product_updates")
    per_pass = max(1, len(deliveries.delivery_sizes(updates)) // 3)
    deliveries.load_with_cancellation(warehouse, source_dir, "product_updates", per_pass)
    deliveries.load_all_deliveries(warehouse, source_dir, kinds=("product_updates",))
    return warehouse.vault_table_or_empty("sat_product_details", VAULT["sat_product_details"].schema())


# -- flows -----------------------------------------------------------------------------------

def staging_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the six staging views and report the staging layer's twelve checks."""
    return flows.staging_flow(spark, source_dir)


def vault_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the stored vault from the base batch and report rows and failed checks per table."""
    return flows.vault_flow(base_warehouse(spark, source_dir), source_dir)


def mart_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the eleven mart tables from the stored vault and report their rows and failed checks."""
    warehouse = base_warehouse(spark, source_dir)
    with root_lock(warehouse.root):
        return flows.mart_flow(warehouse)


def full_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every layer into a fresh warehouse, gating each table on its inputs' checks."""

    return flows.full_build(fresh_warehouse(spark, "full-build"), source_dir)


def check_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure counts of all 187 declared checks, per layer, table and check."""
    warehouse = base_warehouse(spark, source_dir)
    with root_lock(warehouse.root):
        return flows.check_suite(warehouse, source_dir)


def core_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every check of the dimensions and the line fact, as stored; no other layer is checked."""
    return flows.layer_checks(build.comparable(stored_marts(spark, source_dir, build.CORE_TABLES)), "core")


def report_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every check of the five reports, as stored; no other layer is checked."""
    return flows.layer_checks(stored_marts(spark, source_dir, build.REPORTS), "reports")


def reorder_flag_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose delivered reorder flag disagrees with the customer's own orders."""
    return audit.wrong_reorder_flags(fct_order_products(spark, source_dir))


def validate_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violating rows per (table, rule) of the raw base tables, read with declared schemas."""
    return validation.validate_sources(spark, source_dir)


def source_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store each base table's valid and quarantined rows apart; return which rows are quarantined, and why."""
    warehouse = Warehouse(spark, f"{workspace_root(spark)}/checked-{folder_key(spark, source_dir)}")
    tables = {name: read_source(spark, source_dir, name) for name in BASE_TABLES}
    quarantined = {}
    for name, df in validation.with_broken_rules(tables).items():
        flagged = df.withColumn("quarantined", F.size("broken_rules") > 0)
        quarantined[name], _ = warehouse.split_mart(f"checked_{name}", flagged, "quarantined")
    return validation.quarantine_summary(quarantined)


# -- streams ---------------------------------------------------------------------------------

def stream_warehouse(spark: SparkSession, source_dir: str, label: str) -> Warehouse:
    """The warehouse of one stream over ``source_dir``. It lasts, and so does the stream's checkpoint."""
    return Warehouse(spark, f"{workspace_root(spark)}/stream-{label}-{folder_key(spark, source_dir)}")


def stream_order_lines_vault(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream both line tables into the order-product link and its satellite; return the
    satellite once every available line is processed."""
    warehouse = stream_warehouse(spark, source_dir, "lines")
    with root_lock(warehouse.root):
        streams.stream_lines_into_vault(warehouse, source_dir)
    spec = VAULT["sat_order_product_details"]
    return warehouse.vault_table_or_empty(spec.name, spec.schema())


def stream_order_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-order summaries kept current while order lines stream in."""
    warehouse = stream_warehouse(spark, source_dir, "overview")
    with root_lock(warehouse.root):
        streams.order_overview_stream(warehouse, source_dir)
    return streams.current_order_overview(warehouse)


def stream_product_reorder_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-product line, reorder and distinct-order counters kept current while lines stream in."""
    warehouse = stream_warehouse(spark, source_dir, "counters")
    with root_lock(warehouse.root):
        streams.product_counter_stream(warehouse, source_dir)
    return streams.product_reorder_counts(warehouse)


def stream_order_updates_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the base orders, stream the order deliveries in, and return the order satellite."""
    warehouse = stream_warehouse(spark, source_dir, "order-updates")
    with root_lock(warehouse.root):
        streams.order_updates_stream(warehouse, source_dir)
    spec = VAULT["sat_order_details"]
    return warehouse.vault_table_or_empty(spec.name, spec.schema())


# -- analytics -------------------------------------------------------------------------------

def approx_global_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct orders, customers and products with sales."""
    return analytics.approx_global_counts(fct_order_products(spark, source_dir))


def approx_product_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct orders and customers per product."""
    return analytics.approx_product_reach(fct_order_products(spark, source_dir))


def approx_frequent_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs bought together in at least 0.5% of orders."""
    return analytics.approx_frequent_pairs(fct_order_products(spark, source_dir), 0.005)


def frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product sets of any size bought together in at least 1% of orders."""
    return analytics.frequent_itemsets(fct_order_products(spark, source_dir), 0.01)


def association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rules X => y among the 1% frequent itemsets with confidence of at least 0.3."""
    fact = fct_order_products(spark, source_dir)
    itemsets = analytics.frequent_itemsets(fact, 0.01)
    total = analytics.baskets(fact).agg(F.count(F.lit(1))).scalar()
    return analytics.association_rules(itemsets, total, 0.3)


def top_affine_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, the ten partners with the highest lift among pairs bought together 20 times or more."""
    return analytics.top_affine_products(stored_mart(spark, source_dir, "rpt_product_affinity"), 20, 10)


def customer_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers clustered by k-means on their behaviour metrics."""
    return analytics.customer_clusters(stored_mart(spark, source_dir, "rpt_customer_behavior"))


def reorder_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All raw lines, the current order dimension, and the raw train lines."""
    prior_lines = read_source(spark, source_dir, "order_products_prior")
    train_lines = read_source(spark, source_dir, "order_products_train")
    return prior_lines.unionByName(train_lines), dim_orders(spark, source_dir), train_lines


def reorder_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each test order, the probability that each product its customer bought before is in it."""
    return prediction.reorder_prediction(*reorder_inputs(spark, source_dir))


def reorder_prediction_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the reorder model ranks products for customers whose labels it never saw."""
    tables = [read_source(spark, source_dir, t) for t in ("order_products_prior", "order_products_train", "shop_orders")]
    return prediction.exact_auc(prediction.cross_fitted(prediction.customer_candidates(*tables)))


def product_replenishment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and product: the usual time between purchases, the time since the last, and whether it is due."""
    lines, orders, _ = reorder_inputs(spark, source_dir)
    return customers.replenishment(lines, orders)


def product_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that at least 1% of customers take up after another one, to time offers by."""
    return customers.product_sequences(fct_order_products(spark, source_dir), 100)


def customer_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products for each customer that they never bought, learnt from what similar customers buy."""
    lines, orders, _ = reorder_inputs(spark, source_dir)
    bought = customers.purchases(lines, orders).groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("order_count"))
    return customers.recommendations(bought)


# -- the generic operators, each applied to the raw tables ------------------------------------

def source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the raw orders with their declared schema (other layouts are rejected)."""
    return read_source(spark, source_dir, "shop_orders")


def sink_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish staged orders as a temporary view and read it back by name; nothing is stored."""
    staging_view(spark, source_dir, "stg_orders")
    return spark.table("stg_orders")


def sink_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a new version of the order dimension and read back the current version."""
    return stored_marts(spark, source_dir, ["dim_orders"], rebuild=["dim_orders"])["dim_orders"]


def sink_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append every order delivery to a copy of the base order hub and return only the rows
    appended: keys the hub lacked, stamped with the delivery that first brought them."""

    warehouse = fresh_warehouse(spark, "incremental")
    load_batch(warehouse, staged_base(spark, source_dir, BASE_CONTEXT, ["stg_orders"]), "base", ["hub_order"])
    before = warehouse.part_paths("hub_order")
    updates = read_source(spark, source_dir, "order_updates")
    deliveries.load_deliveries(warehouse, updates, "order_updates", tables=["hub_order"])
    added = [p for p in warehouse.part_paths("hub_order") if p not in before]
    schema = VAULT["hub_order"].schema()
    return warehouse.read_parts(added, schema) if added else spark.createDataFrame([], schema)


def hash_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The surrogate key of each raw order row's business key."""

    orders = read_source(spark, source_dir, "shop_orders")
    return orders.select("order_id", hashing.hash_key(orders, ["order_id"]).alias("hk_order"))


def hash_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change-detection digest of each raw order row's descriptive columns."""

    orders = read_source(spark, source_dir, "shop_orders")
    return orders.select("order_id", hashing.hash_diff(orders, marts.ORDER_ATTRIBUTES).alias("hashdiff"))


def stage_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staging operator on raw orders: every row and column plus the audit columns."""
    spec = STAGES["stg_orders"]
    return stage(read_source(spark, source_dir, spec.raw_table), spec.label, BASE_CONTEXT, spec.keys)


def union_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both staged line tables as one relation of key, payload and audit columns."""

    lines = [staging_view(spark, source_dir, v) for v in ("stg_order_products_prior", "stg_order_products_train")]
    return vault_ops.union_sources(lines, ["order_id", "product_id", "add_to_cart_order", "reordered"])


def require_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order rows whose order and user keys are both present."""

    return vault_ops.require_keys(read_source(spark, source_dir, "shop_orders"), ["order_id", "user_id"])


def _orders_with_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:

    base = stage_orders(spark, source_dir).drop("hashkey")
    later = stage_deliveries(read_source(spark, source_dir, "order_updates"), "orders")
    return base.unionByName(later)


def first_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order key, the first arrival over the base delivery and every order delivery:
    its load time, source and business date."""

    rows = vault_ops.require_keys(_orders_with_deliveries(spark, source_dir), ["order_id"])
    return vault_ops.first_seen(rows, ["order_id"], ["source_event_date"])


def new_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order payloads in the later deliveries that the base order satellite does not hold."""

    later = stage_deliveries(read_source(spark, source_dir, "order_updates"), "orders")
    candidates = vault_ops.load_satellite([later], "hk_order", ["order_id"], marts.ORDER_ATTRIBUTES)
    return vault_ops.new_rows(candidates, stored_vault_table(spark, source_dir, "sat_order_details"), ["hk_order", "hashdiff"])


def load_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hub loader on raw orders: one row per order key, first arrival kept."""

    return vault_ops.load_hub([stage_orders(spark, source_dir)], "hk_order", ["order_id"])


def load_link(spark: SparkSession, source_dir: str) -> DataFrame:
    """The link loader on raw orders: one row per (order, user) relationship."""

    return vault_ops.load_link(
        [stage_orders(spark, source_dir)], "hk_link_order_user", ["order_id", "user_id"],
        {"hk_order": ["order_id"], "hk_user": ["user_id"]},
    )


def load_satellite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The satellite loader on raw orders: one row per (order, distinct payload)."""

    return vault_ops.load_satellite([stage_orders(spark, source_dir)], "hk_order", ["order_id"], marts.ORDER_ATTRIBUTES)


def latest_satellite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current order satellite row per order after every order delivery."""

    warehouse = deliveries.delivered_warehouse(spark, source_dir, ["sat_order_details"])
    sat = warehouse.vault_table_or_empty("sat_order_details", VAULT["sat_order_details"].schema())
    return vault_ops.latest_satellite(sat, "hk_order", marts.ORDER_ATTRIBUTES)


def latest_link(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current aisle link per product after every product delivery."""

    warehouse = deliveries.delivered_warehouse(spark, source_dir, ["link_product_aisle"])
    link = warehouse.vault_table_or_empty("link_product_aisle", VAULT["link_product_aisle"].schema())
    return vault_ops.latest_link(link, "hk_product", "hk_link_product_aisle", ["hk_aisle"])


def gated_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh every layer in order, each checked before the next reads it:
    ``layer, table_name, row_count, failures`` (failed checks; NULL for skipped tables)."""
    return full_build(spark, source_dir).select(
        "layer", "table_name", "row_count", F.col("failed_checks").alias("failures")
    )


def product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every name each product carried after all product deliveries, with validity dates."""

    warehouse = deliveries.delivered_warehouse(spark, source_dir, ["hub_product", "sat_product_details"])
    hub = warehouse.vault_table_or_empty("hub_product", VAULT["hub_product"].schema())
    sat = warehouse.vault_table_or_empty("sat_product_details", VAULT["sat_product_details"].schema())
    return marts.product_history(hub, sat)
