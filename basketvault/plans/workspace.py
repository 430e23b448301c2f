"""Warehouses for jobs: a lasting one per source folder, or a fresh one per run."""

from __future__ import annotations

import uuid
from typing import Iterable

from pyspark.sql import SparkSession

from basketvault.operators.staging import LoadContext
from basketvault.plans.loading import load_files
from basketvault.plans.store import Warehouse, folder_key, root_lock, workspace_root

BASE_CONTEXT = LoadContext("20240101", "2024-01-01 00:00:00", "raw")


def base_warehouse(
    spark: SparkSession,
    source_dir: str,
    tables: Iterable[str] | None = None,
    later: LoadContext | None = None,
) -> Warehouse:
    """The warehouse that keeps the vault of ``source_dir``, up to date with the files there.

    A folder has one vault, which only grows. What a vault table finds first is the base
    delivery. If the files have changed since, they are a later delivery (``later``, by default
    dated now), of which only the rows the vault lacks are appended. ``tables`` names the vault
    tables a job needs (all by default); the others are left for the jobs that read them.
    """
    root = f"{workspace_root(spark)}/base-{folder_key(spark, source_dir)}"
    with root_lock(root):
        warehouse = Warehouse(spark, root)
        load_files(warehouse, source_dir, BASE_CONTEXT, later, tables)
    return warehouse


def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """An empty warehouse of its own, for runs that change what they load."""
    return Warehouse(spark, f"{workspace_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}")
