"""Structured Streaming jobs: continuous vault loads and continuously updated summaries.

Every stream reads Parquet files as they land, so its offsets can be replayed. What must be remembered across
micro-batches lies in Spark's state store, next to the offsets in the stream's checkpoint; the session's
``spark.sql.streaming.stateStore.providerClass`` decides where it is held (``basketvault.session`` names one
that isn't bound by memory). A warehouse that lasts keeps the checkpoint too: a stream that was stopped goes on
where it was. Output is committed in parts named after the micro-batch, so one that is repeated
after a failure adds nothing twice. Results don't depend on how rows are split into micro-batches, on repeats
across them, or on restarts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketvault.operators import marts, reports
from basketvault.operators.staging import LoadContext, stage, stage_deliveries
from basketvault.operators.vault import last_by
from basketvault.plans.loading import load_batch, staged_base, vault_tables
from basketvault.plans.model import ORDER_TABLES, STAGES, VAULT
from basketvault.plans.store import Warehouse
from basketvault.plans.workspace import BASE_CONTEXT
from basketvault.sources.readers import check_files, table_path
from basketvault.sources.schemas import ORDER_LINES, ORDER_UPDATES

#: Most new files in one micro-batch.
FILES_PER_TRIGGER = 1000
LINE_SOURCES = {"stg_order_products_prior": "order_products_prior", "stg_order_products_train": "order_products_train"}
LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]


def file_stream(spark: SparkSession, source_dir: str, name: str, schema: T.StructType, files_per_trigger: int) -> DataFrame:
    """Raw table ``name`` as a stream of appended rows: ``<name>.parquet`` (a file, or a folder that files are added to)
    and further files ``<name>-part*.parquet``. Files that are there already must have the declared columns."""
    files = table_path(source_dir, name).removesuffix(".parquet") + "{,-part*}.parquet"
    check_files(spark, files, schema, name)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(files)


def line_stream(spark: SparkSession, source_dir: str, files_per_trigger: int) -> DataFrame:
    """Both line tables as one stream; ``view`` names the staging view of each row."""
    prior, train = (
        file_stream(spark, source_dir, raw, ORDER_LINES, files_per_trigger).withColumn("view", F.lit(view))
        for view, raw in LINE_SOURCES.items()
    )
    return prior.unionByName(train)


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Process everything available now, micro-batch by micro-batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler).outputMode(mode)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def _staged_lines(lines: DataFrame, context: LoadContext) -> dict[str, DataFrame]:
    return {
        view: stage(lines.filter(F.col("view") == view).select(*LINE_COLUMNS), STAGES[view].label, context, STAGES[view].keys)
        for view in LINE_SOURCES
    }


def stream_lines_into_vault(warehouse: Warehouse, source_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Load streamed order lines into ``link_order_product`` and its satellite.

    Each table has a stream of its own, whose state knows the keys that passed: a micro-batch holds only
    lines the table lacks, and the stored table isn't read to find them.
    """
    for table, key in (("link_order_product", LINE_COLUMNS[:2]), ("sat_order_product_details", LINE_COLUMNS)):

        def handle(batch: DataFrame, batch_id: int, table: str = table) -> None:
            part = f"lines-{table}-{batch_id:012d}"
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            context = LoadContext(BASE_CONTEXT.target_date, now.strftime("%Y-%m-%d %H:%M:%S"), BASE_CONTEXT.source_name)
            warehouse.append_part(table, part, VAULT[table].new_rows(_staged_lines(batch, context), None, keep_keys=True))
            warehouse.mark_batch(part)

        unseen = line_stream(warehouse.spark, source_dir, files_per_trigger).dropDuplicates(key)
        run_to_end(unseen, handle, f"{warehouse.root}/_checkpoints/{table}")


def _overview_dimensions(warehouse: Warehouse, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The order and product dimensions that lines are joined to, built once."""
    if warehouse.mart("dim_orders") is None or warehouse.mart("dim_products") is None:
        views = ["stg_aisles", "stg_departments", "stg_products", "stg_orders"]
        load_batch(warehouse, staged_base(warehouse.spark, source_dir, BASE_CONTEXT, views), "static")
        vault = vault_tables(warehouse)
        products = marts.dim_products(
            vault["hub_product"], vault["sat_product_details"], vault["link_product_aisle"], vault["link_product_department"],
            marts.dim_aisles(vault["hub_aisle"], vault["sat_aisle_details"]),
            marts.dim_departments(vault["hub_department"], vault["sat_department_details"]),
        )
        warehouse.write_mart("dim_products", products)
        orders = marts.dim_orders(vault["hub_order"], vault["sat_order_details"], vault["link_order_user"], vault["hub_user"])
        warehouse.write_mart("dim_orders", orders)
    return warehouse.mart("dim_orders"), warehouse.mart("dim_products")


def order_overview_stream(warehouse: Warehouse, source_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Keep per-order summaries current while lines stream in; orders and catalogue are static.

    The state holds each order's distinct lines, a basket at most. A micro-batch receives the whole baskets of the
    orders it touched and no others, and summarises them with the batch report. The newest summary of an order counts.
    """
    orders, products = _overview_dimensions(warehouse, source_dir)
    lines = line_stream(warehouse.spark, source_dir, files_per_trigger).filter("order_id IS NOT NULL AND product_id IS NOT NULL")
    baskets = lines.groupBy("order_id").agg(F.collect_set(F.struct(*LINE_COLUMNS[1:], "view")).alias("lines"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = f"overview-{batch_id:012d}"
        # Read twice below; a basket's lines are few.
        staged = _staged_lines(batch.select("order_id", F.inline("lines")), BASE_CONTEXT)
        tables = [VAULT[t].new_rows(staged, None) for t in ("link_order_product", "sat_order_product_details")]
        touched = orders.join(batch.select("order_id"), "order_id", "left_semi")
        fact = marts.fct_order_products(*tables, touched, products)
        summary = reports.rpt_order_overview(fact).withColumn("_batch", F.lit(batch_id))
        warehouse.append_part("order_overview_log", part, summary)
        warehouse.mark_batch(part)

    run_to_end(baskets, handle, f"{warehouse.root}/_checkpoints/overview", "update")


def current_order_overview(warehouse: Warehouse) -> DataFrame:
    """The newest summary of each (order, user) written by the overview stream."""
    log = warehouse.spark.read.parquet(*warehouse.part_paths("order_overview_log"))
    columns = [c for c in log.columns if c != "_batch"]
    keys = ["order_id", "user_id"]
    latest = last_by(log, keys, ["_batch"], [c for c in columns if c not in keys])
    return latest.select(*columns)


def product_counter_stream(warehouse: Warehouse, source_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Count lines per product, order and reorder flag while they stream in.

    The counts are the stream's state itself, spread by product and order: a hot product never gathers
    its orders in one task. ``product_reorder_counts`` reads them.
    """
    counts = line_stream(warehouse.spark, source_dir, files_per_trigger).groupBy("product_id", "order_id", "reordered").count()
    query = (
        counts.writeStream.format("noop").outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_checkpoints/counters").trigger(availableNow=True).start()
    )
    query.awaitTermination()


def product_reorder_counts(warehouse: Warehouse) -> DataFrame:
    """Current per-product counters, from the state of the counter stream."""
    state = warehouse.spark.read.format("statestore").load(f"{warehouse.root}/_checkpoints/counters")
    counts = state.select("key.*", F.col("value.count").alias("n"))

    def lines_with(flag: int) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("reordered") == flag, F.col("n"))), F.lit(0))

    per_order = counts.groupBy("product_id", "order_id").agg(
        F.sum("n").alias("line_count"), lines_with(1).alias("reordered_line_count"), lines_with(0).alias("first_time_line_count")
    )
    sums = [F.sum(c).alias(c) for c in ("line_count", "reordered_line_count", "first_time_line_count")]
    return per_order.groupBy("product_id").agg(*sums, F.count("order_id").alias("order_count")).withColumn(
        "reorder_rate", F.col("reordered_line_count") / F.col("line_count")
    )


def order_updates_stream(warehouse: Warehouse, source_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Load the base orders, then each order delivery as it streams in.

    A micro-batch may hold several deliveries or part of one: every row keeps its own
    delivery's business date and load time, and keys are stored with the earliest delivery
    that brought them, so the vault equals the one loaded delivery by delivery.
    """
    spark = warehouse.spark
    load_batch(warehouse, staged_base(spark, source_dir, BASE_CONTEXT, ["stg_orders"]), BASE_CONTEXT.batch_id(), ORDER_TABLES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_batch(warehouse, {"stg_orders": stage_deliveries(batch, "orders")}, f"updates-{batch_id:012d}", ORDER_TABLES)

    updates = file_stream(spark, source_dir, "order_updates", ORDER_UPDATES, files_per_trigger)
    run_to_end(updates, handle, f"{warehouse.root}/_checkpoints/order_updates")
