"""Current-state star schema derived from the vault: five dimensions and the line fact.

"Current" is the latest satellite row of a parent (greatest ``effective_from``, then
``load_timestamp``, then ``hashdiff``) and the latest link of a driving key (greatest
``load_timestamp``, then link hash). Every join is a left equi-join on a hash key, so orphans
survive with NULL attributes. ``record_source`` always comes from the driving hub or link.

Links and satellites of orders and lines may come with the business keys that their hashes are made of. Joins then
run on these numbers, which take a fraction of the room in a shuffle, and the hashes are made again at the end. All tables
of orders and lines are then dealt out by order once, into tasks whose share fits memory, and joined where they lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketvault.functions.hashing import hash_diff, hash_key
from basketvault.functions.metrics import weekday_name
from basketvault.operators.vault import ORDER_OF_CURRENCY, dealt, last_by, latest_link, latest_satellite, tasks_for

# A catalogue of up to this many products is sent to every task, which takes some 150 MB, rather than all lines to the products.
SENT_PRODUCTS = 1_000_000
ORDER_ATTRIBUTES = ["eval_set", "order_number", "order_dow", "order_hour_of_day", "days_since_prior_order"]


def _keyed(keys: list[str], *tables: DataFrame) -> bool:
    """Whether every table has these business keys."""
    return all(set(keys) <= set(t.columns) for t in tables)


def _ids_for_hashes(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with each business key in place of its hash, ``hk_order`` for ``order_id``."""
    return df.withColumns({f"hk_{k.removesuffix('_id')}": F.col(k) for k in keys})


def _hash_again(df: DataFrame, *hks: str) -> dict[str, Column]:
    """The hashes of columns in which ids stand; NULL stays NULL."""
    return {hk: F.when(F.col(hk).isNotNull(), hash_key(df, [hk])) for hk in hks}


def _current(sat: DataFrame, keys: list[str], payload: list[str], tasks: int | None = None) -> DataFrame:
    """The current ``payload`` of each parent and when it was loaded, as ``sat_load_timestamp``. With ``tasks``, rows are
    dealt out by the first key."""
    if tasks:
        # The digest of the payload is made again behind the shuffle, where it would take more room than all the rest.
        sat = dealt(sat.select(*keys, *payload, "effective_from", "load_timestamp"), tasks, keys[:1])
        sat = sat.withColumn("hashdiff", hash_diff(sat, payload))
    # Digests sort alike as bytes, in half the room.
    latest = last_by(sat.withColumn("hashdiff", F.unhex("hashdiff")), keys, ORDER_OF_CURRENCY, payload)
    return latest.select(*keys, *payload, F.col("load_timestamp").alias("sat_load_timestamp"))


def _named_dimension(hub: DataFrame, sat: DataFrame, hk: str, key: str, name: str) -> DataFrame:
    current = latest_satellite(sat, hk, [name]).select(hk, name, F.col("load_timestamp").alias("sat_load_timestamp"))
    return hub.join(current, hk, "left").select(
        hk, key, name, "record_source", F.col("load_timestamp").alias("hub_load_timestamp"), "sat_load_timestamp"
    )


def dim_aisles(hub_aisle: DataFrame, sat_aisle_details: DataFrame) -> DataFrame:
    """Each registered aisle with its current name."""
    return _named_dimension(hub_aisle, sat_aisle_details, "hk_aisle", "aisle_id", "aisle")


def dim_departments(hub_department: DataFrame, sat_department_details: DataFrame) -> DataFrame:
    """Each registered department with its current name."""
    return _named_dimension(hub_department, sat_department_details, "hk_department", "department_id", "department")


def dim_products(
    hub_product: DataFrame,
    sat_product_details: DataFrame,
    link_product_aisle: DataFrame,
    link_product_department: DataFrame,
    aisles: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Current name, aisle and department per product, flattened.

    Aisle and department are chosen independently from their own links; the hash comes from
    the link and the id and name from the dimension, so an aisle missing from the aisle
    dimension keeps its hash with a NULL id and name. The aisle and department dimensions are
    broadcast: their sources hold a fixed, small number of rows at every scale.
    """
    name = latest_satellite(sat_product_details, "hk_product", ["product_name"]).select(
        "hk_product", "product_name", F.col("load_timestamp").alias("sat_load_timestamp")
    )
    aisle = latest_link(link_product_aisle, "hk_product", "hk_link_product_aisle", ["hk_aisle"]).select("hk_product", "hk_aisle")
    dept = latest_link(link_product_department, "hk_product", "hk_link_product_department", ["hk_department"]).select(
        "hk_product", "hk_department"
    )
    return (
        hub_product.join(name, "hk_product", "left")
        .join(aisle, "hk_product", "left")
        .join(dept, "hk_product", "left")
        .join(aisles.select("hk_aisle", "aisle_id", "aisle"), "hk_aisle", "left")
        .join(departments.select("hk_department", "department_id", "department"), "hk_department", "left")
        .select(
            "hk_product", "product_id", "product_name", "hk_aisle", "aisle_id", "aisle", "hk_department",
            "department_id", "department", "record_source",
            F.col("load_timestamp").alias("hub_load_timestamp"), "sat_load_timestamp",
        )
    )


def dim_orders(hub_order: DataFrame, sat_order_details: DataFrame, link_order_user: DataFrame, hub_user: DataFrame) -> DataFrame:
    """Current order attributes with the user, weekday name and first-order flag.

    One row per order and user link: an order delivered with two users keeps both links and
    gets two rows; an order without a user link gets one row with a NULL user. Values are not
    repaired.
    """
    keyed = _keyed(["order_id"], sat_order_details, link_order_user) and _keyed(["user_id"], link_order_user)
    tasks = tasks_for(sat_order_details) if keyed else None
    if keyed:
        hub_order, sat_order_details = (_ids_for_hashes(t, "order_id") for t in (hub_order, sat_order_details))
        link_order_user, hub_user = _ids_for_hashes(link_order_user, "order_id", "user_id"), _ids_for_hashes(hub_user, "user_id")
    users = link_order_user.select("hk_order", "hk_user").join(hub_user.select("hk_user", "user_id"), "hk_user", "left")
    orders = (
        dealt(hub_order, tasks, ["hk_order"])
        .join(_current(sat_order_details, ["hk_order"], ORDER_ATTRIBUTES, tasks), "hk_order", "left")
        .join(dealt(users, tasks, ["hk_order"]), "hk_order", "left")
        .select(
            "hk_order", "order_id", "hk_user", "user_id", "eval_set", "order_number", "order_dow",
            weekday_name(F.col("order_dow")).alias("order_dow_name"), "order_hour_of_day",
            "days_since_prior_order", (F.col("order_number") == 1).alias("is_first_order"), "record_source",
            F.col("load_timestamp").alias("hub_load_timestamp"), "sat_load_timestamp",
        )
    )
    return orders.withColumns(_hash_again(orders, "hk_order", "hk_user")) if keyed else orders


def dim_users(hub_user: DataFrame, link_order_user: DataFrame, orders: DataFrame) -> DataFrame:
    """Order statistics per customer over all of their orders, test and empty ones included.

    Each of the user's order links meets every order-dimension row of that order, so an order
    listed twice counts once in ``total_orders`` and twice in the mean gap.
    """
    keyed = _keyed(["order_id", "user_id"], link_order_user)
    if keyed:
        link_order_user, orders = _ids_for_hashes(link_order_user, "order_id", "user_id"), _ids_for_hashes(orders, "order_id")
        hub_user = _ids_for_hashes(hub_user, "user_id")
    per_user = (
        link_order_user.select("hk_user", "hk_order")
        .join(orders.select("hk_order", "order_number", "days_since_prior_order"), "hk_order", "left")
        .groupBy("hk_user")
        .agg(
            F.count_distinct("hk_order").alias("total_orders"),
            F.min("order_number").alias("first_order_number"),
            F.max("order_number").alias("latest_order_number"),
            F.avg("days_since_prior_order").alias("avg_days_since_prior_order"),
        )
    )
    users = hub_user.join(per_user, "hk_user", "left").select(
        "hk_user", "user_id", F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        "first_order_number", "latest_order_number", "avg_days_since_prior_order", "record_source",
        F.col("load_timestamp").alias("hub_load_timestamp"),
    )
    return users.withColumns(_hash_again(users, "hk_user")) if keyed else users


def _current_lines(links: DataFrame, sat: DataFrame, key: list[str], tasks: int | None) -> DataFrame:
    """Each order-product link with its current cart position and reorder flag, if it has any.

    Links and satellite rows are gathered by ``key`` in one go: joined, they would be dealt out by order and product and then
    once more by order. With ``tasks``, the key begins with the order, and its rows stay together.
    """
    payload = ["add_to_cart_order", "reordered"]
    sat = sat.select(*key, *payload, "effective_from", "load_timestamp", *([] if tasks else ["hashdiff"]))
    rows = dealt(links.withColumn("_is_link", F.lit(True)).unionByName(sat, allowMissingColumns=True), tasks, key[:1])
    if tasks:
        rows = rows.withColumn("hashdiff", hash_diff(rows, payload))
    link = F.when(F.col("_is_link"), F.struct(*[c for c in links.columns if c not in key]))
    current = F.when(F.col("_is_link").isNull(), F.struct(*ORDER_OF_CURRENCY, *payload))
    found = rows.groupBy(*key).agg(F.max(link).alias("_link"), F.max(current).alias("_current")).where("_link IS NOT NULL")
    return found.select(
        *key, "_link.*", *[f"_current.{c}" for c in payload], F.col("_current.load_timestamp").alias("sat_load_timestamp")
    )


FACT_COLUMNS = [
    "hk_link_order_product", "hk_order", "hk_product", "hk_user", "hk_aisle", "hk_department", "order_id",
    "user_id", "product_id", "product_name", "aisle_id", "aisle", "department_id", "department", "eval_set",
    "order_number", "order_dow", "order_dow_name", "order_hour_of_day", "days_since_prior_order",
    "add_to_cart_order", "reordered", "is_reordered", "basket_size", "record_source", "link_load_timestamp",
    "sat_load_timestamp",
]


def fct_order_products(
    link_order_product: DataFrame,
    sat_order_product_details: DataFrame,
    orders: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """The wide line fact: one row per order-product link and order-dimension row of its order.

    ``basket_size`` is the number of fact rows sharing the order. They are counted where the order join has put them,
    before the wide catalogue columns come in. An order has one link for each product, so its rows are at most
    the catalogue for each of its users.
    """
    line_key, tasks = ["hk_link_order_product"], None
    keyed = _keyed(["order_id", "product_id"], link_order_product, sat_order_product_details)
    if keyed:
        line_key, tasks = ["hk_order", "hk_product"], tasks_for(link_order_product, sat_order_product_details)
        link_order_product, sat_order_product_details = (
            _ids_for_hashes(t, "order_id", "product_id") for t in (link_order_product, sat_order_product_details)
        )
        # Users, aisles and departments whose ids are known need no hash until the end.
        orders = _ids_for_hashes(orders, "order_id").withColumn("hk_user", F.when(F.col("user_id").isNull(), F.col("hk_user")))
        products = _ids_for_hashes(products, "product_id").withColumns({
            hk: F.when(F.col(known).isNull(), F.col(hk)) for hk, known in (("hk_aisle", "aisle_id"), ("hk_department", "department_id"))
        })
        if products.count() <= SENT_PRODUCTS:
            products = F.broadcast(products)
    order_cols = orders.select(
        "hk_order", "hk_user", "order_id", "user_id", "eval_set", "order_number", "order_dow", "order_dow_name",
        "order_hour_of_day", "days_since_prior_order",
    )
    product_cols = products.select(
        "hk_product", "product_id", "product_name", "hk_aisle", "aisle_id", "aisle", "hk_department",
        "department_id", "department",
    )
    links = link_order_product.select(
        *dict.fromkeys([*line_key, "hk_order", "hk_product"]), "record_source",
        F.col("load_timestamp").alias("link_load_timestamp"),
    )
    fact = (
        _current_lines(links, sat_order_product_details, line_key, tasks)
        .join(dealt(order_cols, tasks, ["hk_order"]), "hk_order", "left")
        .withColumn("basket_size", F.count(F.lit(1)).over(Window.partitionBy("hk_order")))
        # Last, as names and catalogue hashes are the widest.
        .join(product_cols, "hk_product", "left")
        .withColumn("is_reordered", F.col("reordered") == 1)
    )
    if keyed:
        known = {f"hk_{of}": f"{of}_id" for of in ("user", "aisle", "department")}
        fact = fact.withColumns({
            "hk_link_order_product": hash_key(fact, line_key), **_hash_again(fact, "hk_order", "hk_product"),
            **{hk: F.coalesce(hk, F.when(F.col(key).isNotNull(), hash_key(fact, [key]))) for hk, key in known.items()},
        })
    return fact.select(*FACT_COLUMNS)


def product_history(hub_product: DataFrame, sat_product_details: DataFrame) -> DataFrame:
    """Every name a product has carried, with the business dates it was valid.

    Rows run in currency order (``effective_from``, ``load_timestamp``, ``hashdiff``);
    ``effective_to`` is the next row's ``effective_from`` (NULL for the last), and
    ``is_current`` marks the row the product dimension shows. A window per product is
    bounded by the number of deliveries that changed that product, not by data volume.
    """
    order = Window.partitionBy("hk_product").orderBy("effective_from", "load_timestamp", "hashdiff")
    history = sat_product_details.select(
        "hk_product", "hashdiff", "product_name", "effective_from", "load_timestamp",
        F.lead("effective_from").over(order).alias("effective_to"),
        F.lead("hashdiff").over(order).isNull().alias("is_current"),
    )
    return hub_product.select("hk_product", "product_id").join(history, "hk_product").select(
        "hk_product", "product_id", "product_name", "effective_from", "effective_to", "load_timestamp", "is_current"
    )
