"""Staging: keep every raw row and column and append the audit columns of the load.

A stage is a lazy DataFrame (published as a temporary view by the staging flow); nothing is
stored. The audit columns are, in order: ``hashkey`` (only when business-key columns are
given), ``source_event_date`` (the batch's business date), ``record_source``
(``<source name>_<table>``) and ``load_timestamp`` (the batch's load time, fixed once per run
so that every table of one batch carries the same time).
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketvault.functions.hashing import hash_key

AUDIT_COLUMNS = ["source_event_date", "record_source", "load_timestamp"]


@dataclass(frozen=True)
class LoadContext:
    """When and under which name a batch is loaded.

    ``target_date`` is the business date in ``yyyyMMdd`` form; ``load_timestamp`` is the
    load time as ``yyyy-MM-dd HH:mm:ss[.ffffff]`` in the session time zone.
    """

    target_date: str = "20240101"
    load_timestamp: str = "2024-01-01 00:00:00"
    source_name: str = "raw"

    @staticmethod
    def at(date: _dt.date, load_time: _dt.datetime, source_name: str = "raw") -> "LoadContext":
        return LoadContext(date.strftime("%Y%m%d"), load_time.strftime("%Y-%m-%d %H:%M:%S.%f"), source_name)

    def event_date(self) -> Column:
        return F.to_date(F.lit(self.target_date), "yyyyMMdd")

    def load_time(self) -> Column:
        return F.to_timestamp(F.lit(self.load_timestamp))

    def batch_id(self) -> str:
        stamp = self.load_timestamp.replace("-", "").replace(":", "").replace(" ", "T").replace(".", "")
        return f"{stamp}_{self.target_date}_{self.source_name}"


def record_source(context: LoadContext, table: str) -> str:
    return f"{context.source_name}_{table}"


def stage(df: DataFrame, table: str, context: LoadContext, key_columns: Sequence[str] = ()) -> DataFrame:
    """Stage a raw table for one batch: every row and column, then the audit columns."""
    extra = []
    if key_columns:
        extra.append(hash_key(df, key_columns).alias("hashkey"))
    extra += [
        context.event_date().alias("source_event_date"),
        F.lit(record_source(context, table)).alias("record_source"),
        context.load_time().alias("load_timestamp"),
    ]
    return df.select(*[F.col(c) for c in df.columns], *extra)


def stage_deliveries(
    df: DataFrame,
    table: str,
    source_name: str = "raw",
    date_column: str = "batch_date",
    time_column: str = "received_at",
) -> DataFrame:
    """Stage rows of several deliveries at once: each row keeps its own delivery's business
    date and load time, taken from ``date_column`` and ``time_column``."""
    payload = [c for c in df.columns if c not in (date_column, time_column)]
    return df.select(
        *[F.col(c) for c in payload],
        F.col(date_column).alias("source_event_date"),
        F.lit(f"{source_name}_{table}").alias("record_source"),
        F.col(time_column).cast("timestamp").alias("load_timestamp"),
    )
