"""Generic Data Vault 2.0 loaders: hubs, links and satellites.

The loaders know nothing about groceries. Each one unions its staged sources, keeps rows
whose key parts are all present, keeps the first arrival of each key by
(``load_timestamp``, ``record_source``) ascending, and drops keys the target already holds.
What comes back is the set of rows to append; nothing is ever updated.

A value that changes A -> B -> A is not stored a second time, because the anti-join sees all
history: the current-state marts keep showing B. This is what an insert-only vault
means, and tests pin it.

Scale: "first arrival" and "current row" are aggregates (``min``/``max`` of a struct whose
leading fields are the ordering), not windows. Spark computes them with partial aggregation
before the shuffle, so a key holding a large share of all rows collapses map-side instead of
landing whole in one task. Keys made only of integer columns are grouped on the integers and
hashed once per distinct key, which keeps shuffle rows small; the digest is injective on
such keys.

Where most keys are distinct, aggregating before the shuffle only sorts every row once more, on disk if a task reads many.
Loaders that are told the number of ``tasks`` deal the rows out by the first key column and sort them once, in parts that fit
memory. Rows that share it mostly arrive side by side (an order's lines). They stay so in the shuffle and in the stored files,
where they compress to a fraction.
"""

from __future__ import annotations

from typing import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketvault.functions.hashing import hash_key, hashed_text

ORDER_OF_ARRIVAL = ["load_timestamp", "record_source"]
ORDER_OF_CURRENCY = ["effective_from", "load_timestamp", "hashdiff"]

# Rows of a hub, link or satellite that one task sorts: about 100 MB in memory.
ROWS_PER_TASK = 500_000


def tasks_for(*tables: DataFrame) -> int:
    """Into how many tasks to deal the rows of stored tables, so that each can sort its share in memory; at least one a core."""
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, -(-sum(t.count() for t in tables) // ROWS_PER_TASK))


def dealt(df: DataFrame, tasks: int | None, key_columns: Sequence[str]) -> DataFrame:
    """``df`` with equal keys in the same one of ``tasks`` partitions, or as it is if no number is given."""
    return df.repartition(tasks, *key_columns) if tasks else df


def union_sources(stages: Sequence[DataFrame], columns: Sequence[str], audit: Sequence[str] = ORDER_OF_ARRIVAL) -> DataFrame:
    """Union the named columns plus audit columns of several staged sources."""
    if not stages:
        raise ValueError("union_sources needs at least one staged source")
    wanted = list(dict.fromkeys([*columns, *audit]))
    out = stages[0].select(*wanted)
    for other in stages[1:]:
        out = out.unionByName(other.select(*wanted))
    return out


def require_keys(df: DataFrame, key_columns: Iterable[str]) -> DataFrame:
    """Keep rows whose key parts are all non-NULL (NaN is a value, not a missing key)."""
    cond = None
    for c in key_columns:
        part = F.col(c).isNotNull()
        cond = part if cond is None else cond & part
    return df if cond is None else df.filter(cond)


def first_seen(df: DataFrame, key_columns: Sequence[str], carry: Sequence[str], order: Sequence[str] = ORDER_OF_ARRIVAL) -> DataFrame:
    """One row per key: the values of the row that sorts first by ``order`` (ties broken by
    the carried values), computed as a partial-aggregating ``min``."""
    fields = list(dict.fromkeys([*order, *carry]))
    picked = F.min(F.struct(*[F.col(c) for c in fields])).alias("_first")
    return df.groupBy(*key_columns).agg(picked).select(*key_columns, *[F.col(f"_first.{c}").alias(c) for c in fields])


def last_by(df: DataFrame, key_columns: Sequence[str], order: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """One row per key: the row that sorts last by ``order``, as a partial-aggregating ``max``."""
    fields = list(dict.fromkeys([*order, *carry]))
    picked = F.max(F.struct(*[F.col(c) for c in fields])).alias("_last")
    return df.groupBy(*key_columns).agg(picked).select(*key_columns, *[F.col(f"_last.{c}").alias(c) for c in fields])


def new_rows(rows: DataFrame, existing: DataFrame | None, key_columns: Sequence[str]) -> DataFrame:
    """Rows whose key the target does not hold yet (a correlated NOT EXISTS, as an anti-join)."""
    if existing is None:
        return rows
    return rows.join(existing.select(*key_columns), list(key_columns), "left_anti")


def _beside_stored(
    rows: DataFrame, existing: DataFrame | None, columns: Sequence[str], tasks: int | None
) -> tuple[DataFrame, DataFrame | None]:
    """A large batch with the stored values of ``columns`` beside it, told apart by ``_is_new``, and what is left to compare it with.

    Both are then dealt out by key together, as they are. An anti-join on digests would move these for every row of both sides.
    """
    if not tasks or existing is None or not set(columns) <= set(existing.columns):
        return rows, existing
    stored = existing.select(*columns).withColumn("_is_new", F.lit(False))
    return rows.withColumn("_is_new", F.lit(True)).unionByName(stored, allowMissingColumns=True), None


def _first_new(rows: DataFrame, key_columns: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """The first arrival of each key; none of a key that ``_beside_stored`` has found stored."""
    if "_is_new" not in rows.columns:
        return first_seen(rows, key_columns, carry)
    return first_seen(rows, key_columns, carry, ["_is_new", *ORDER_OF_ARRIVAL]).filter("_is_new").drop("_is_new")


def _integral(df: DataFrame, columns: Iterable[str]) -> bool:
    types = {f.name: f.dataType for f in df.schema.fields}
    return all(isinstance(types[c], (T.LongType, T.IntegerType, T.ShortType, T.ByteType)) for c in columns)


def _distinct_keys(
    df: DataFrame, hk: str, key_columns: Sequence[str], existing: DataFrame | None = None, tasks: int | None = None
) -> DataFrame:
    """First arrival per hash key that ``existing`` lacks; groups on the raw key when that is exact and cheaper."""
    if _integral(df, key_columns):
        df, existing = _beside_stored(df, existing, key_columns, tasks)
        firsts = _first_new(dealt(df, tasks, key_columns[:1]), key_columns, [])
        firsts = firsts.withColumn(hk, hash_key(firsts, key_columns))
    else:
        firsts = first_seen(df.withColumn(hk, hash_key(df, key_columns)), [hk], key_columns)
    return new_rows(firsts, existing, [hk])


def load_hub(
    stages: Sequence[DataFrame], hk: str, business_keys: Sequence[str], existing: DataFrame | None = None, tasks: int | None = None
) -> DataFrame:
    """New hub rows: ``hk, <business keys>, load_timestamp, record_source``."""
    rows = require_keys(union_sources(stages, business_keys), business_keys)
    return _distinct_keys(rows, hk, business_keys, existing, tasks).select(hk, *business_keys, "load_timestamp", "record_source")


def load_link(
    stages: Sequence[DataFrame],
    link_hk: str,
    link_keys: Sequence[str],
    hub_keys: Mapping[str, Sequence[str]],
    existing: DataFrame | None = None,
    keep_keys: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """New link rows: ``link_hk, <one hash per hub>, load_timestamp, record_source``.

    ``hub_keys`` maps each hub hash column to the business-key columns it hashes, for any
    number of hubs. Only the link key columns are required to be non-NULL, and business keys
    are output only with ``keep_keys``, after the other columns.
    """
    rows = require_keys(union_sources(stages, link_keys), link_keys)
    firsts = _distinct_keys(rows, link_hk, link_keys, existing, tasks)
    for hub_hk, cols in hub_keys.items():
        firsts = firsts.withColumn(hub_hk, hash_key(firsts, cols))
    kept = link_keys if keep_keys else []
    return firsts.select(link_hk, *hub_keys.keys(), "load_timestamp", "record_source", *kept)


def load_satellite(
    stages: Sequence[DataFrame],
    parent_hk: str,
    parent_keys: Sequence[str],
    payload: Sequence[str],
    hashdiff_columns: Sequence[str] | None = None,
    existing: DataFrame | None = None,
    keep_keys: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """New satellite rows: ``parent_hk, hashdiff, <payload>, effective_from, load_timestamp,
    record_source``; one per (parent, hashdiff) not stored before.

    ``effective_from`` is the batch's business date (``source_event_date``). The hashdiff
    columns default to the payload and must be among the selected columns. With ``keep_keys``,
    the parent's business keys follow.
    """
    diff_cols = list(hashdiff_columns or payload)
    missing = [c for c in diff_cols if c not in payload]
    if missing:
        raise ValueError(f"hashdiff columns {missing} are not in the payload")
    rows = require_keys(union_sources(stages, [*parent_keys, *payload], [*ORDER_OF_ARRIVAL, "source_event_date"]), parent_keys)
    if _integral(rows, parent_keys):
        rows, existing = _beside_stored(rows, existing, [*parent_keys, *payload], tasks)
        rows = dealt(rows, tasks, parent_keys[:1])
    # Grouped on the text itself: it is mostly shorter than its digest, and compresses.
    rows = rows.withColumn("hashdiff", hashed_text(rows, diff_cols))
    carry = [*payload, "source_event_date"]
    kept = list(parent_keys) if keep_keys else []
    if _integral(rows, parent_keys):
        firsts = _first_new(rows, [*parent_keys, "hashdiff"], carry)
        firsts = firsts.withColumn(parent_hk, hash_key(firsts, parent_keys))
    else:
        rows = rows.withColumn(parent_hk, hash_key(rows, parent_keys))
        firsts = first_seen(rows, [parent_hk, "hashdiff"], [*carry, *kept])
    firsts = firsts.withColumn("hashdiff", F.md5("hashdiff")).withColumnRenamed("source_event_date", "effective_from")
    out = new_rows(firsts, existing, [parent_hk, "hashdiff"])
    return out.select(parent_hk, "hashdiff", *payload, "effective_from", "load_timestamp", "record_source", *kept)


def latest_satellite(sat: DataFrame, parent_hk: str, payload: Sequence[str]) -> DataFrame:
    """Current row per parent: greatest ``effective_from``, then ``load_timestamp``, then
    ``hashdiff``. A late batch with an older business date never displaces a newer one."""
    return last_by(sat, [parent_hk], ORDER_OF_CURRENCY, payload)


def latest_link(link: DataFrame, driving_hk: str, link_hk: str, other_hks: Sequence[str]) -> DataFrame:
    """Current relationship per driving key: greatest ``load_timestamp``, then link hash."""
    return last_by(link, [driving_hk], ["load_timestamp", link_hk], other_hks)
