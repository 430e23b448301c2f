"""A small grocery data set built by the tests, written as raw Parquet tables.

The rows are made up for the tests: three aisles, two departments, five products, nine orders
of four customers and thirteen lines.
"""

from __future__ import annotations

import os

from basketvault.sources.schemas import SOURCE_SCHEMAS

GOLDEN = {
    "aisles": [(1, "fruit"), (2, "greens"), (3, "milk")],
    "departments": [(1, "produce"), (2, "dairy")],
    "products": [(10, "apple", 1, 1), (20, "kale", 2, 1), (30, "milk", 3, 2), (40, "kefir", 3, 2), (50, "cream", 3, 2)],
    "shop_orders": [
        (1, 100, "prior", 1, 0, 8, None), (2, 100, "prior", 2, 3, 10, 7.0), (3, 100, "train", 3, 6, 18, 7.0),
        (4, 200, "prior", 1, 1, 9, None), (5, 200, "train", 2, 2, 23, 14.0),
        (6, 300, "prior", 1, 5, 0, None), (7, 300, "test", 2, 4, 12, 30.0),
        (8, 400, "prior", 1, 6, 7, None), (9, 400, "train", 2, 0, 9, 15.0),
    ],
    "order_products_prior": [
        (1, 10, 1, 0), (1, 20, 2, 0), (2, 10, 1, 1), (2, 20, 2, 1), (2, 30, 3, 0), (4, 10, 1, 0), (6, 40, 1, 0),
        (8, 20, 1, 0),
    ],
    "order_products_train": [(3, 30, 1, 1), (3, 10, 2, 1), (5, 10, 1, 1), (9, 30, 1, 0), (9, 40, 2, 0)],
    "product_updates": [],
    "order_updates": [],
}


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write each table as ``<folder>/<name>.parquet`` with its declared schema."""
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SOURCE_SCHEMAS[name])
        df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def golden_tables(**changes) -> dict:
    """The golden tables with some replaced."""
    out = {k: list(v) for k, v in GOLDEN.items()}
    out.update(changes)
    return out
