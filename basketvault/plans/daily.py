"""Daily runs into one lasting vault, with a log of what each run appended.

A run loads the rows received on its date, whatever business date they carry: what the vault lacks is
stored with the run's date, and never changes. Days that were missed are caught up in one pass, which stores
each row with the first day that brought it, as running day by day would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketvault.operators.staging import stage_deliveries
from basketvault.plans.deliveries import DELIVERY_KINDS
from basketvault.plans.loading import load_batch, staged_base
from basketvault.plans.model import VAULT
from basketvault.plans.store import Warehouse
from basketvault.plans.workspace import BASE_CONTEXT
from basketvault.sources.readers import read_source

LOG = "run_log"
LOG_SCHEMA = "run_number long, run_date date, table_name string, rows_appended long"


def _logged(warehouse: Warehouse, part: str, days: list[dt.date]) -> None:
    """Add one row to the log for each day and vault table, before readers see the day's rows."""
    spark = warehouse.spark
    appended = {}
    for table, spec in VAULT.items():
        if warehouse.has_part(table, part):
            rows = spark.read.schema(spec.schema()).parquet(warehouse.part_path(table, part))
            counts = rows.groupBy(F.to_date("load_timestamp").alias("day")).count().collect()
            appended |= {(r["day"], table): r["count"] for r in counts}
    done = warehouse.vault_table(LOG, spark.createDataFrame([], LOG_SCHEMA).schema)
    first = 0 if done is None else done.agg(F.max("run_number") + 1).first()[0]
    log = [(first + i, day, table, appended.get((day, table), 0)) for i, day in enumerate(days) for table in VAULT]
    warehouse.append_part(LOG, part, spark.createDataFrame(log, LOG_SCHEMA).coalesce(1))


def first_run(warehouse: Warehouse, source_dir: str) -> None:
    """Load the base tables, once."""
    batch = BASE_CONTEXT.batch_id()
    if not warehouse.batch_loaded(batch):
        day = dt.datetime.strptime(BASE_CONTEXT.target_date, "%Y%m%d").date()
        staged = staged_base(warehouse.spark, source_dir, BASE_CONTEXT)
        load_batch(warehouse, staged, batch, before_mark=lambda: _logged(warehouse, batch, [day]))


def run_days(warehouse: Warehouse, source_dir: str, days: list[dt.date] | None = None) -> list[dt.date]:
    """Load what was received on each of ``days`` (by default all that are not loaded yet), in order.

    A day counts as loaded with the rows it had then: if more of them arrive later, it runs again and
    appends only what is new. Returns the days that ran.
    """
    first_run(warehouse, source_dir)
    received = {
        kind: read_source(warehouse.spark, source_dir, kind).withColumn("run_date", F.to_date("received_at")) for kind in DELIVERY_KINDS
    }
    sizes: dict[dt.date, list[int]] = {}
    for rows in received.values():
        for r in rows.where("run_date IS NOT NULL").groupBy("run_date").count().collect():
            sizes.setdefault(r["run_date"], []).append(r["count"])
    marks = {day: f"day-{day}-{'-'.join(map(str, n))}" for day, n in sorted(sizes.items()) if days is None or day in days}
    loaded = set(warehouse.loaded_batches())
    pending = [day for day, mark in marks.items() if mark not in loaded]
    if pending:
        staged = {}
        for kind, rows in received.items():
            label, view, _ = DELIVERY_KINDS[kind]
            of_days = rows.where(F.col("run_date").isin(pending)).withColumn("received_at", F.col("run_date").cast("timestamp"))
            staged[view] = stage_deliveries(of_days.drop("batch_date"), label, date_column="run_date")
        part = f"days-{pending[0]}-{pending[-1]}-{sum(map(sum, sizes.values()))}"
        covers = [marks[day] for day in pending]
        load_batch(warehouse, staged, part, covers=covers, before_mark=lambda: _logged(warehouse, part, pending))
    return pending


def run_log(warehouse: Warehouse) -> DataFrame:
    """``run_number, run_date, table_name, rows_appended, row_count``: what each run appended to each vault
    table, zeros included, and the rows the table held afterwards."""
    log = warehouse.vault_table_or_empty(LOG, warehouse.spark.createDataFrame([], LOG_SCHEMA).schema)
    so_far = Window.partitionBy("table_name").orderBy("run_number").rowsBetween(Window.unboundedPreceding, 0)
    return log.withColumn("row_count", F.sum("rows_appended").over(so_far))
