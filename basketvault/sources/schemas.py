"""Declared schemas of the raw grocery tables.

Every field is nullable so that dirty deliveries load and the checks can report them.
Update deliveries carry the table's columns plus the business date they are valid for
(``batch_date``) and the time they landed (``received_at``).
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


AISLES = _schema(("aisle_id", _L), ("aisle", _S))
DEPARTMENTS = _schema(("department_id", _L), ("department", _S))
PRODUCTS = _schema(("product_id", _L), ("product_name", _S), ("aisle_id", _L), ("department_id", _L))
ORDERS = _schema(
    ("order_id", _L),
    ("user_id", _L),
    ("eval_set", _S),
    ("order_number", _L),
    ("order_dow", _L),
    ("order_hour_of_day", _L),
    ("days_since_prior_order", _D),
)
ORDER_LINES = _schema(
    ("order_id", _L), ("product_id", _L), ("add_to_cart_order", _L), ("reordered", _L)
)

_DELIVERY = [T.StructField("batch_date", T.DateType(), True), T.StructField("received_at", T.TimestampType(), True)]
PRODUCT_UPDATES = T.StructType(PRODUCTS.fields + _DELIVERY)
ORDER_UPDATES = T.StructType(ORDERS.fields + _DELIVERY)

# Raw table name -> declared schema. The orders table is delivered as ``shop_orders``.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "aisles": AISLES,
    "departments": DEPARTMENTS,
    "products": PRODUCTS,
    "shop_orders": ORDERS,
    "order_products_prior": ORDER_LINES,
    "order_products_train": ORDER_LINES,
    "product_updates": PRODUCT_UPDATES,
    "order_updates": ORDER_UPDATES,
}

# The six tables of the base delivery.
BASE_TABLES = [
    "aisles",
    "departments",
    "products",
    "shop_orders",
    "order_products_prior",
    "order_products_train",
]
