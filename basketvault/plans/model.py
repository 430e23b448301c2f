"""The grocery warehouse declared on top of the generic loaders: six stages and the fourteen
hubs, links and satellites they feed."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketvault.functions.hashing import hash_key, hashed_text
from basketvault.operators import vault
from basketvault.sources.schemas import SOURCE_SCHEMAS


@dataclass(frozen=True)
class StageSpec:
    """A staging view: the raw table it reads, the label used in ``record_source`` and the
    business key hashed into ``hashkey``."""

    name: str
    raw_table: str
    label: str
    keys: tuple[str, ...]


STAGES: dict[str, StageSpec] = {
    s.name: s
    for s in [
        StageSpec("stg_aisles", "aisles", "aisles", ("aisle_id",)),
        StageSpec("stg_departments", "departments", "departments", ("department_id",)),
        StageSpec("stg_products", "products", "products", ("product_id",)),
        StageSpec("stg_orders", "shop_orders", "orders", ("order_id",)),
        StageSpec("stg_order_products_prior", "order_products_prior", "order_products_prior", ("order_id", "product_id")),
        StageSpec("stg_order_products_train", "order_products_train", "order_products_train", ("order_id", "product_id")),
    ]
}

_STRING = T.StringType()


def _field(name: str, data_type: T.DataType) -> T.StructField:
    return T.StructField(name, data_type, True)

_TS = T.TimestampType()


# A column has one type in all raw tables.
SOURCE_TYPES: dict[str, T.DataType] = {f.name: f.dataType for schema in SOURCE_SCHEMAS.values() for f in schema.fields}


@dataclass(frozen=True)
class VaultSpec:
    """One vault table: kind (hub, link or satellite), staged sources, hash key, business
    key columns, hub hashes of a link, and payload of a satellite."""

    name: str
    kind: str
    sources: tuple[str, ...]
    hk: str
    keys: tuple[str, ...]
    hubs: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    payload: tuple[str, ...] = ()

    @property
    def key_columns(self) -> list[str]:
        return [self.hk, "hashdiff"] if self.kind == "sat" else [self.hk]

    def schema(self) -> T.StructType:
        f = _field
        audit = [f("load_timestamp", _TS), f("record_source", _STRING)]
        if self.kind == "hub":
            cols = [f(self.hk, _STRING)] + [f(k, SOURCE_TYPES[k]) for k in self.keys] + audit
        elif self.kind == "link":
            cols = [f(self.hk, _STRING)] + [f(h, _STRING) for h in self.hubs] + audit
        else:
            cols = (
                [f(self.hk, _STRING), f("hashdiff", _STRING)]
                + [f(p, SOURCE_TYPES[p]) for p in self.payload]
                + [f("effective_from", T.DateType())]
                + audit
            )
        return T.StructType(cols)

    def parents(self) -> dict[str, str]:
        """The hash columns that point to another vault table, and that table."""
        hashes = {"hub": [], "link": list(self.hubs), "sat": [self.hk]}[self.kind]
        return {hk: hk.removeprefix("hk_") if hk.startswith("hk_link_") else f"hub_{hk.removeprefix('hk_')}" for hk in hashes}

    def keyed_schema(self) -> T.StructType:
        """The schema with the business keys that stored links and satellites keep beside their hashes."""
        declared = self.schema()
        return T.StructType(declared.fields + [_field(k, SOURCE_TYPES[k]) for k in self.keys if k not in declared.fieldNames()])

    def new_rows(
        self, stages: Mapping[str, DataFrame], existing: DataFrame | None, keep_keys: bool = False, tasks: int | None = None
    ) -> DataFrame:
        """Rows this table lacks, from the staged sources of one or more batches; with ``keep_keys``, in ``keyed_schema``.
        ``tasks`` says into how many tasks to deal a large batch."""
        inputs = [stages[s] for s in self.sources]
        if self.kind == "hub":
            return vault.load_hub(inputs, self.hk, self.keys, existing, tasks)
        if self.kind == "link":
            return vault.load_link(inputs, self.hk, self.keys, self.hubs, existing, keep_keys, tasks)
        return vault.load_satellite(inputs, self.hk, self.keys, self.payload, existing=existing, keep_keys=keep_keys, tasks=tasks)


_LINES = ("stg_order_products_prior", "stg_order_products_train")
_ORDER_PAYLOAD = ("eval_set", "order_number", "order_dow", "order_hour_of_day", "days_since_prior_order")

VAULT: dict[str, VaultSpec] = {
    v.name: v
    for v in [
        VaultSpec("hub_aisle", "hub", ("stg_aisles",), "hk_aisle", ("aisle_id",)),
        VaultSpec("hub_department", "hub", ("stg_departments",), "hk_department", ("department_id",)),
        VaultSpec("hub_product", "hub", ("stg_products",), "hk_product", ("product_id",)),
        VaultSpec("hub_order", "hub", ("stg_orders",), "hk_order", ("order_id",)),
        VaultSpec("hub_user", "hub", ("stg_orders",), "hk_user", ("user_id",)),
        VaultSpec(
            "link_order_user", "link", ("stg_orders",), "hk_link_order_user", ("order_id", "user_id"),
            {"hk_order": ("order_id",), "hk_user": ("user_id",)},
        ),
        VaultSpec(
            "link_order_product", "link", _LINES, "hk_link_order_product", ("order_id", "product_id"),
            {"hk_order": ("order_id",), "hk_product": ("product_id",)},
        ),
        VaultSpec(
            "link_product_aisle", "link", ("stg_products",), "hk_link_product_aisle", ("product_id", "aisle_id"),
            {"hk_product": ("product_id",), "hk_aisle": ("aisle_id",)},
        ),
        VaultSpec(
            "link_product_department", "link", ("stg_products",), "hk_link_product_department",
            ("product_id", "department_id"), {"hk_product": ("product_id",), "hk_department": ("department_id",)},
        ),
        VaultSpec("sat_aisle_details", "sat", ("stg_aisles",), "hk_aisle", ("aisle_id",), payload=("aisle",)),
        VaultSpec(
            "sat_department_details", "sat", ("stg_departments",), "hk_department", ("department_id",),
            payload=("department",),
        ),
        VaultSpec("sat_product_details", "sat", ("stg_products",), "hk_product", ("product_id",), payload=("product_name",)),
        VaultSpec("sat_order_details", "sat", ("stg_orders",), "hk_order", ("order_id",), payload=_ORDER_PAYLOAD),
        VaultSpec(
            "sat_order_product_details", "sat", _LINES, "hk_link_order_product", ("order_id", "product_id"),
            payload=("add_to_cart_order", "reordered"),
        ),
    ]
}

# The business keys that each hash key is the digest of.
HASHED_KEYS: dict[str, tuple[str, ...]] = {
    hk: keys for spec in VAULT.values() for hk, keys in {spec.hk: spec.keys, **spec.hubs}.items()
}


def _known(df: DataFrame) -> dict[str, Column]:
    """The hash keys of ``df`` whose business keys it has too, and whether a row has them all."""
    found = {hk: keys for hk, keys in HASHED_KEYS.items() if {hk, *keys} <= set(df.columns)}
    return {hk: reduce(Column.__and__, [F.col(k).isNotNull() for k in keys]) for hk, keys in found.items()}


def without_hashes(df: DataFrame) -> DataFrame:
    """``df`` with NULL for each hash key that its business keys can give again."""
    return df.withColumns({hk: F.when(~known, F.col(hk)) for hk, known in _known(df).items()})


def with_hashes(df: DataFrame) -> DataFrame:
    """The rows given to ``without_hashes``."""
    return df.withColumns({hk: F.coalesce(hk, F.when(known, hash_key(df, HASHED_KEYS[hk]))) for hk, known in _known(df).items()})


def undigested(df: DataFrame) -> DataFrame:
    """``df`` with the text that is hashed in place of each hash key. It tells keys apart as well, and takes less room
    when rows are compared."""
    return df.withColumns({
        hk: F.when(known, hashed_text(df, HASHED_KEYS[hk])).otherwise(F.col(hk)) for hk, known in _known(df).items()
    })


# Vault tables fed by each kind of later delivery.
PRODUCT_TABLES = ["hub_product", "link_product_aisle", "link_product_department", "sat_product_details"]
ORDER_TABLES = ["hub_order", "hub_user", "link_order_user", "sat_order_details"]
LINE_TABLES = ["link_order_product", "sat_order_product_details"]
