"""Building the marts from a stored vault.

``MARTS`` says what each dimension, the line fact and each report is made of. ``stored`` returns marts as they
are kept and builds those that are missing, or older than a vault table below them, with what they read. Storing
the fact cuts the lineage, so every report scans one Parquet table instead of recomputing the vault joins.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketvault.operators import marts, reports
from basketvault.plans.model import VAULT, undigested
from basketvault.plans.store import Warehouse

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "rpt_order_overview": reports.rpt_order_overview,
    "rpt_customer_behavior": reports.rpt_customer_behavior,
    "rpt_department_reorder_cohort": reports.rpt_department_reorder_cohort,
    "rpt_product_affinity": reports.rpt_product_affinity,
    "rpt_product_reorder_ranking": reports.rpt_product_reorder_ranking,
}

# The function that makes each mart, and the vault tables and marts it takes, in its order.
MARTS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "dim_aisles": (marts.dim_aisles, ("hub_aisle", "sat_aisle_details")),
    "dim_departments": (marts.dim_departments, ("hub_department", "sat_department_details")),
    "dim_products": (
        marts.dim_products,
        ("hub_product", "sat_product_details", "link_product_aisle", "link_product_department", "dim_aisles", "dim_departments"),
    ),
    "dim_orders": (marts.dim_orders, ("hub_order", "sat_order_details", "link_order_user", "hub_user")),
    "dim_users": (marts.dim_users, ("hub_user", "link_order_user", "dim_orders")),
    "fct_order_products": (
        marts.fct_order_products, ("link_order_product", "sat_order_product_details", "dim_orders", "dim_products")
    ),
    **{name: (report, ("fct_order_products",)) for name, report in REPORTS.items()},
}
CORE_TABLES = [name for name in MARTS if name not in REPORTS]


def vault_inputs(name: str) -> set[str]:
    """The vault tables that a mart is made of, directly or through other marts."""
    return {name} if name in VAULT else set().union(*map(vault_inputs, MARTS[name][1]))


def frames(
    names: Iterable[str], vault: Callable[[str], DataFrame], keep: Callable[[str, Callable[[], DataFrame]], DataFrame] | None = None
) -> dict[str, DataFrame]:
    """The named marts over the tables that ``vault`` gives by name.

    ``keep`` gets a mart's name and what computes it; it returns the mart to use, so that later ones build on stored rows.
    """
    found: dict[str, DataFrame] = {}

    def get(name: str) -> DataFrame:
        if name not in found:
            make, inputs = MARTS.get(name, (None, ()))
            compute = lambda: make(*map(get, inputs))
            found[name] = vault(name) if make is None else keep(name, compute) if keep else compute()
        return found[name]

    return {name: get(name) for name in names}


def vault_frame(warehouse: Warehouse, table: str) -> DataFrame:
    """A vault table for the marts: with its business keys, if all of its parts have kept them."""
    keyed = VAULT[table].keyed_schema()
    kept = warehouse.holds(table, keyed.fieldNames())
    return warehouse.vault_table_or_empty(table, keyed if kept else VAULT[table].schema())


def comparable(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Stored tables for checks that count rows: hash keys, which readers make of the business keys, stand undigested."""
    return {name: undigested(df) for name, df in tables.items()}


def comparable_vault(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Every stored vault table, for checks that count rows."""
    return comparable({table: vault_frame(warehouse, table) for table in VAULT})


def core_frames(vault: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The six core tables over vault tables, not stored."""
    return frames(CORE_TABLES, vault.__getitem__)


def stored(warehouse: Warehouse, names: Iterable[str], rebuild: Collection[str] = ()) -> dict[str, DataFrame]:
    """The named marts as stored; those that ``rebuild`` names, or that the vault has outgrown, are built first."""
    parts: dict[str, str] = {}

    def state(name: str) -> str:
        tables = sorted(vault_inputs(name))
        for table in tables:
            if table not in parts:
                parts[table] = ",".join(warehouse.part_paths(table))
        return hashlib.sha1("|".join(parts[t] for t in tables).encode()).hexdigest()[:16]

    def keep(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        current = None if name in rebuild else warehouse.mart(name, state(name))
        return warehouse.write_mart(name, compute(), state(name)) if current is None else current

    return frames(names, lambda table: vault_frame(warehouse, table), keep)


def build_core(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Rebuild and store the six core tables from the stored vault."""
    return stored(warehouse, CORE_TABLES, rebuild=CORE_TABLES)


def build_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Rebuild and store one report from the stored fact."""
    return stored(warehouse, [name], rebuild=[name])[name]


def as_of(warehouse: Warehouse, date: dt.date, names: Iterable[str]) -> dict[str, DataFrame]:
    """The named marts as they would have been built at the end of ``date`` (UTC), whatever was loaded since.

    Vault rows are never changed and keep the time of the delivery that first brought them, so the vault of a past
    day is its rows up to then. What is built is stored apart from the current marts, and used again while the vault stays as it is.
    """
    end = F.to_timestamp(F.lit(f"{date + dt.timedelta(days=1)}T00:00:00Z"))
    past = Warehouse(warehouse.spark, f"{warehouse.root}/as-of/{date}")
    state = hashlib.sha1("|".join(p for t in VAULT for p in warehouse.part_paths(t)).encode()).hexdigest()[:16]

    def vault(table: str) -> DataFrame:
        return vault_frame(warehouse, table).filter(F.col("load_timestamp") < end)

    def keep(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        current = past.mart(name, state)
        return past.write_mart(name, compute(), state) if current is None else current

    return frames(names, vault, keep)
