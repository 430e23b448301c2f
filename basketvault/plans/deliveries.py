"""Later deliveries: loading product and order updates batch by batch, in arrival order.

Each distinct ``received_at`` of an update table is one delivery, loaded with its own
business date (``batch_date``) and load time (``received_at``) after the base delivery. A late
delivery with an older business date is stored, but does not become current, because the
marts rank satellite rows by business date first.

The list of deliveries (one small row per delivery) is the only thing read back to the
driver; each delivery's rows are staged, compared with the stored vault and appended by Spark.
"""

from __future__ import annotations

import hashlib
import threading
from typing import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketvault.operators.staging import stage_deliveries
from basketvault.plans.loading import load_base, load_batch, load_files
from basketvault.plans.model import ORDER_TABLES, PRODUCT_TABLES, VAULT
from basketvault.plans.store import Warehouse, folder_key, root_lock, workspace_root
from basketvault.plans.workspace import BASE_CONTEXT
from basketvault.sources.readers import read_source

# Update table -> (label used in record_source, staging view it stands in for, vault tables it feeds).
DELIVERY_KINDS = {
    "product_updates": ("products", "stg_products", PRODUCT_TABLES),
    "order_updates": ("orders", "stg_orders", ORDER_TABLES),
}


def delivery_sizes(updates: DataFrame) -> list[tuple]:
    """The load time and the number of rows of each delivery in an update table, in arrival order."""
    rows = updates.filter(F.col("received_at").isNotNull()).groupBy("received_at").count().orderBy("received_at")
    return [(r["received_at"], r["count"]) for r in rows.collect()]


def delivery_batch_id(received_at, label: str, rows: int) -> str:
    """Names a delivery by its rows too: if more of them arrive later, it is loaded again, which stores
    only what the vault lacks."""
    return f"{received_at.strftime('%Y%m%dT%H%M%S%f')}_{label}_{rows}"


def _part_name(batches: list[str]) -> str:
    """The name of the part that holds ``batches``: it changes with every one of them, so a
    delivery that arrives between a stopped load and its restart is not taken for stored."""
    if len(batches) == 1:
        return batches[0]
    return f"{batches[0]}__{batches[-1]}__{hashlib.sha1(','.join(batches).encode()).hexdigest()[:12]}"


def load_deliveries(
    warehouse: Warehouse,
    updates: DataFrame,
    kind: str,
    per_pass: int | None = None,
    on_part: Callable[[str], None] | None = None,
    tables: list[str] | None = None,
) -> list[str]:
    """Load every pending delivery of ``updates`` (``product_updates`` or ``order_updates``)
    in ``received_at`` order into the vault tables it feeds (or the named ones); deliveries already
    loaded are skipped. Returns the batch ids.

    Pending deliveries are folded into passes of ``per_pass`` deliveries (all in one pass by
    default). A pass gives every row the business date and load time of the earliest delivery
    that brought its key, exactly as loading the deliveries one after another would, but reads
    and shuffles the stored vault once per pass instead of once per delivery. After a pass its
    deliveries are marked loaded in arrival order.
    """
    label, stage_name, fed = DELIVERY_KINDS[kind]
    staged_all = stage_deliveries(updates, label)
    deliveries = [(t, delivery_batch_id(t, label, n)) for t, n in delivery_sizes(updates)]
    loaded = set(warehouse.loaded_batches())
    pending = [(t, b) for t, b in deliveries if b not in loaded]
    step = per_pass or max(1, len(pending))
    for start in range(0, len(pending), step):
        chunk = pending[start:start + step]
        part = _part_name([b for _, b in chunk])
        staged = staged_all.filter(F.col("load_timestamp").isin([t for t, _ in chunk]))
        load_batch(warehouse, {stage_name: staged}, part, tables or fed, covers=[b for _, b in chunk], on_part=on_part)
    return [b for _, b in deliveries]


def load_all_deliveries(warehouse: Warehouse, source_dir: str, kinds=("product_updates", "order_updates")) -> None:
    """Base delivery first, then every later delivery of the named kinds."""
    load_base(warehouse, source_dir, BASE_CONTEXT)
    for kind in kinds:
        load_deliveries(warehouse, read_source(warehouse.spark, source_dir, kind), kind)


def delivered_warehouse(spark: SparkSession, source_dir: str, tables: Iterable[str] | None = None) -> Warehouse:
    """The warehouse that keeps the base files and every later delivery of ``source_dir``.

    It lasts as long as the folder: deliveries that arrive between two runs are appended, and so are
    rows that arrive late under the load time of an earlier one. ``tables`` names the vault tables a job
    needs (all by default); those fed by other files are left for the jobs that read them.
    """
    tables = list(tables or VAULT)
    views = {view for table in tables for view in VAULT[table].sources}
    root = f"{workspace_root(spark)}/delivered-{folder_key(spark, source_dir)}"
    with root_lock(root):
        warehouse = Warehouse(spark, root)
        load_files(warehouse, source_dir, BASE_CONTEXT, tables=tables)
        for kind, (_, view, _) in DELIVERY_KINDS.items():
            if view in views:
                load_deliveries(warehouse, read_source(spark, source_dir, kind), kind)
    return warehouse


class LoadCancelled(RuntimeError):
    """A load was cancelled on purpose part-way."""


def load_with_cancellation(warehouse: Warehouse, source_dir: str, kind: str, per_pass: int) -> bool:
    """Run a delivery load in a worker thread and cancel all of its Spark jobs as soon as the
    first vault part of a delivery pass is committed, killing the writes still in flight.
    Returns True if the load was cut short."""
    spark = warehouse.spark
    group = f"basketvault-cancel-{id(warehouse)}"
    state = {"failed": False, "base_done": False}

    def cancel(table: str) -> None:
        if state["base_done"]:
            threading.Thread(target=lambda: spark.sparkContext.cancelJobGroup(group)).start()

    def work() -> None:
        spark.sparkContext.setJobGroup(group, "load to be cancelled", interruptOnCancel=True)
        try:
            load_base(warehouse, source_dir, BASE_CONTEXT)
            state["base_done"] = True
            load_deliveries(warehouse, read_source(spark, source_dir, kind), kind, per_pass=per_pass, on_part=cancel)
        except Exception:
            state["failed"] = True

    worker = threading.Thread(target=work)
    worker.start()
    worker.join()
    return state["failed"]
