"""Loading batches into the stored vault.

A batch is one delivery: a set of staged tables sharing a business date and a load time.
``load_batch`` appends, table by table, only the rows each vault table lacks, commits each
table's part on its own, and marks the batch loaded once every table is committed. A batch
already marked is skipped, and a table whose part for the batch is committed is not written
again, so a rerun or a restart after a crash adds no duplicate rows and loses none: the
anti-join of a restarted table runs against exactly the parts committed before it. Readers see
nothing of a batch before it is marked.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from basketvault.operators.staging import LoadContext, stage
from basketvault.operators.vault import tasks_for
from basketvault.plans.model import STAGES, VAULT
from basketvault.plans.store import Warehouse, source_fingerprint
from basketvault.sources.readers import read_source, table_path

# Vault tables of one batch are written by a few concurrent Spark jobs.
PARALLEL_TABLES = 4
# Deliveries of up to this many rows send their keys to the stored table: at most some 15 MB.
SMALL_DELIVERY = 200_000


def staged_base(spark: SparkSession, source_dir: str, context: LoadContext, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """The staging views of the base tables under ``source_dir``, for one batch."""
    out = {}
    for name in names or STAGES:
        spec = STAGES[name]
        out[name] = stage(read_source(spark, source_dir, spec.raw_table), spec.label, context, spec.keys)
    return out


def load_table(warehouse: Warehouse, table: str, stages: Mapping[str, DataFrame], batch: str) -> bool:
    """Append the batch's new rows of one vault table; False if its part was committed before."""
    spec = VAULT[table]
    if warehouse.has_part(table, batch):
        return False
    keyed = warehouse.holds(table, spec.keyed_schema().fieldNames(), unfinished=True)
    existing = warehouse.vault_table(table, spec.keyed_schema() if keyed else spec.schema(), unfinished=True)
    sources = [stages[s] for s in spec.sources]
    small = _is_small(sources)
    if existing is not None and small:
        # The stored table is read for these keys only, and not shuffled.
        keys = spec.new_rows(stages, None).select(*spec.key_columns)
        existing = existing.join(F.broadcast(keys), spec.key_columns, "left_semi")
    tasks = None if small else tasks_for(*sources, *([] if existing is None else [existing]))
    return warehouse.append_part(table, batch, spec.new_rows(stages, existing, keep_keys=True, tasks=tasks))


def _is_small(staged: Sequence[DataFrame]) -> bool:
    """Whether the staged rows together are few; reads no more of them than it takes to know."""
    left = SMALL_DELIVERY
    for rows in staged:
        left -= rows.limit(left + 1).count()
        if left < 0:
            return False
    return True


def load_batch(
    warehouse: Warehouse,
    stages: Mapping[str, DataFrame],
    batch: str,
    tables: Iterable[str] | None = None,
    covers: Sequence[str] | None = None,
    on_part: Callable[[str], None] | None = None,
    before_mark: Callable[[], None] | None = None,
) -> bool:
    """Load staged rows into the named vault tables (all fourteen by default) as part ``batch``.

    ``on_part`` is called with each table whose part was committed, ``before_mark`` once all are, while
    readers still see nothing of the batch.

    ``covers`` lists the deliveries the staged rows hold, in arrival order (by default just
    ``batch``); each is marked loaded, in that order, once every table's part is committed.
    Returns False when all of them were loaded before and nothing was done.
    """
    covered = list(covers or [batch])
    if all(warehouse.batch_loaded(b) for b in covered):
        return False
    names = [t for t in (tables or VAULT) if all(s in stages for s in VAULT[t].sources)]

    def one(table: str) -> None:
        if load_table(warehouse, table, stages, batch) and on_part is not None:
            on_part(table)

    _for_each_table(warehouse.spark, one, names)
    if before_mark is not None:
        before_mark()
    # The part first: once its deliveries are marked, no rerun would come back to show it.
    for b in dict.fromkeys([batch, *covered]):
        warehouse.mark_batch(b)
    return True


def _for_each_table(spark: SparkSession, load: Callable[[str], None], names: Iterable[str]) -> None:
    """Call ``load`` for each table on pool threads that keep the caller's job group."""
    with ThreadPoolExecutor(max_workers=PARALLEL_TABLES) as pool:
        list(pool.map(inheritable_thread_target(spark)(load), names))


def load_base(warehouse: Warehouse, source_dir: str, context: LoadContext = LoadContext()) -> str:
    """Load the six base tables of ``source_dir`` as one batch; returns the batch id."""
    batch = context.batch_id()
    if not warehouse.batch_loaded(batch):
        load_batch(warehouse, staged_base(warehouse.spark, source_dir, context), batch)
    return batch


def load_delivery(warehouse: Warehouse, tables: Mapping[str, DataFrame], context: LoadContext) -> str:
    """Load rows of any raw base tables, given by name, as one delivery dated by ``context``; returns
    the batch id. The same delivery again adds nothing."""
    staged = {}
    for view, spec in STAGES.items():
        if spec.raw_table in tables:
            staged[view] = stage(tables[spec.raw_table], spec.label, context, spec.keys)
    # Vault tables fed by several views take part with the views that came.
    for spec in VAULT.values():
        came = [staged[s] for s in spec.sources if s in staged]
        for view in spec.sources if came else ():
            staged.setdefault(view, came[0].limit(0))
    batch = context.batch_id()
    load_batch(warehouse, staged, batch)
    return batch


def load_files(
    warehouse: Warehouse,
    source_dir: str,
    first: LoadContext,
    later: LoadContext | None = None,
    tables: Iterable[str] | None = None,
) -> None:
    """Bring the named vault tables (all by default) up to date with the base files.

    Tables fed by the same files are loaded together, so the dates of their rows don't depend on which of them is
    asked for first. Each table's part is named after the state of the files it was read from, so files
    that did not change are not read again. What the files hold at first is loaded as ``first``; rows of
    changed files that a table lacks are appended as ``later``, by default a delivery of the current time.
    """
    spark = warehouse.spark
    wanted = {s for t in tables or VAULT for s in VAULT[t].sources}
    names = [t for t, spec in VAULT.items() if wanted & set(spec.sources)]
    state = {
        stage: source_fingerprint(spark, [table_path(source_dir, STAGES[stage].raw_table)])
        for stage in sorted({s for t in names for s in VAULT[t].sources})
    }
    parts = {t: "files-" + "-".join(state[s] for s in VAULT[t].sources) for t in names}
    behind = [t for t in names if not warehouse.has_part(t, parts[t])]
    known_sources = {VAULT[t].sources for t in names if warehouse.part_paths(t)}
    known = {t for t in behind if VAULT[t].sources in known_sources}
    if known and later is None:
        now = spark.range(1).select(F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss")).first()[0]
        later = LoadContext(now[:10].replace("-", ""), now, first.source_name)
    staged = {}
    for context, group in ((first, set(behind) - known), (later, known)):
        sources = sorted({s for t in group for s in VAULT[t].sources})
        views = staged_base(spark, source_dir, context, sources) if sources else {}
        staged.update({t: views for t in group})
    _for_each_table(spark, lambda t: load_table(warehouse, t, staged[t], parts[t]), behind)
    marks = set(parts.values())
    if tables is None:
        marks |= {first.batch_id(), "files-" + "-".join(state.values())}
    for mark in sorted(marks - set(warehouse.loaded_batches())):
        warehouse.mark_batch(mark)


def vault_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Every stored vault table (empty when never loaded)."""
    return {name: warehouse.vault_table_or_empty(name, spec.schema()) for name, spec in VAULT.items()}
